"""Points on the globe that are far from all others of their group.

Points become vectors from the centre of a sphere and are binned into cubic cells, so poles and the
antimeridian need no special care. A point's nearest neighbour is looked up in the cells around its own. If it is farther
away than a cell is wide, a nearer one may lie outside them, and the search goes on with cells twice as wide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.session import materialize

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def _cell(side: float, offsets: bool = False) -> list[Column]:
    cells = [F.floor(F.col(a) / F.lit(side)) for a in AXES]
    return [(c + F.col(f"step.{a}") if offsets else c).alias(f"c{a}") for c, a in zip(cells, AXES)]


def _distance_km() -> Column:
    """Along the sphere between the vectors p and q; exact for very near and for opposite points alike."""
    p, q = ([F.col(f"{s}.{a}") for a in AXES] for s in "pq")
    cross = [p[i] * q[j] - p[j] * q[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    return F.lit(EARTH_KM) * F.atan2(F.sqrt(sum(c * c for c in cross)), sum(a * b for a, b in zip(p, q)))


def isolated_points(points: DataFrame, group: str, lat: str, lon: str, beyond_km: float, id_col: str = "id") -> DataFrame:
    """`(id, group, nearest_km)` for each point whose nearest other point of its group is more than `beyond_km` away.

    Ids must be unique. Points of a null group and those without a coordinate are ignored; the only point of a group has no neighbour
    and no row.

    Two points in a cell whose diagonal spans `beyond_km` of the surface settle each other, so only points alone in such a cell are looked up. Points
    that are still sought in a round lie at least half a cell apart, so only a few of them look at any other point, however many
    points a group has.
    """
    p, q = F.radians(lat), F.radians(lon)
    vector = [(F.lit(EARTH_KM) * v).alias(a) for a, v in zip(AXES, (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)))]
    usable = points.where(F.col(group).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull())
    places = usable.select(F.col(group).alias("g"), F.col(id_col).alias("id"), *vector)
    # Records at one place are one neighbour to all others.
    places = materialize(places.groupBy("g", *AXES).agg(F.min("id").alias("id"), F.count("*").alias("n")))
    diagonal = 2 * EARTH_KM * math.sin(min(beyond_km / (2 * EARTH_KM), math.pi / 2))
    alone = places.groupBy("g", *_cell(diagonal / 3**0.5)).agg(F.sum("n").alias("n"), F.min(F.struct("id", *AXES)).alias("p"))
    sought = materialize(alone.where("n = 1").select("g", "p.*"))

    around = F.array(*[F.struct(*[F.lit(s).alias(a) for s, a in zip((i, j, k), AXES)]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    side, found = float(beyond_km), None
    while True:
        cells = [f"c{a}" for a in AXES]
        p = sought.withColumn("step", F.explode(around)).select("*", *_cell(side, offsets=True)).alias("p")
        q = places.select("*", *_cell(side)).alias("q")
        same = [F.col(f"p.{c}") == F.col(f"q.{c}") for c in ("g", *cells)]
        near = p.join(q, [*same, F.col("p.id") != F.col("q.id")]).groupBy("p.id").agg(F.min(_distance_km()).alias("nearest_km"))
        near = materialize(sought.join(near, "id", "left").select(*sought.columns, "nearest_km"))
        last = side >= 2 * EARTH_KM
        certain = near.where(F.col("nearest_km").isNotNull() if last else F.col("nearest_km") <= side)
        certain = certain.where(F.col("nearest_km") > beyond_km).select(F.col("id").alias(id_col), F.col("g").alias(group), "nearest_km")
        found = certain if found is None else found.union(certain)
        sought = near.where(F.col("nearest_km").isNull() | (F.col("nearest_km") > side)).drop("nearest_km")
        if last or sought.isEmpty():
            return found
        side *= 2
