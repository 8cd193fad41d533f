"""Point-in-polygon geocoding as a blocked equi-join.

Polygon edges are clipped to grid cells, so a point is tested against the edges
in its own cell only, however many a polygon has, by even-odd ray casting (so
holes work). The test uses half-open boundaries: a point on a south or west edge
is inside, on a north or east edge outside. When several polygons contain a
point the least country code wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.session import materialize

DEFAULT_CELL_DEGREES = 5.0
# The polygon index is broadcast only while it has no more cells, edges and turns than this.
MAX_BROADCAST_EDGES = 5_000_000


def _ring_edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.get(ring, i)["lon"].alias("x1"),
            F.get(ring, i)["lat"].alias("y1"),
            F.get(ring, F.pmod(i + 1, n))["lon"].alias("x2"),
            F.get(ring, F.pmod(i + 1, n))["lat"].alias("y2"),
        ),
    )


def polygon_edges(countries: DataFrame) -> DataFrame:
    """`(_poly_id, _code, x1, y1, x2, y2)`: every edge of every polygon but the horizontal ones, which no ray crosses.

    Each ring is closed implicitly: the last vertex links back to the first.
    """
    polys = countries.where(F.size("rings") > 0).select(F.xxhash64(*countries.columns).alias("_poly_id"), F.col("countryCode").alias("_code"), "rings")
    rings = polys.dropDuplicates(["_poly_id"]).select("_poly_id", "_code", F.explode("rings").alias("_ring")).where(F.size("_ring") > 0)
    return rings.select("_poly_id", "_code", F.inline(_ring_edges(F.col("_ring")))).where("y1 <> y2")


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def polygon_index(countries: DataFrame, cell: float) -> DataFrame:
    """`(_cx, _cy, _code, near, turns)` for each grid cell that a polygon covers or touches.

    A ray running east from a point crosses two kinds of edges. Those that reach into the point's own cell are listed in `near`. Of those that lie
    wholly east of it, a ray at height y crosses an edge if just one of its ends is at or below y. So only the number of
    such ends matters, and whether it is odd: ends that two edges share cancel out, which leaves a few heights per cell, `turns`,
    at which the count changes from even to odd or back.
    """
    low, high = F.least("x1", "x2"), F.greatest("x1", "x2")
    bands = F.sequence(_cell(F.least("y1", "y2"), cell), _cell(F.greatest("y1", "y2"), cell))
    edges = polygon_edges(countries).withColumns({"_west": _cell(low, cell), "_east": _cell(high, cell), "_cy": F.explode(bands)})
    near = edges.withColumn("_cx", F.explode(F.sequence("_west", "_east"))).groupBy("_poly_id", "_cx", "_cy").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("near"))
    # Ends below the band count for all its heights, those above it for none.
    end = F.when(_cell(F.col("y"), cell) == F.col("_cy"), F.col("y")).otherwise(F.lit(float("-inf")))
    ends = edges.withColumn("y", F.explode(F.array("y1", "y2"))).where(_cell(F.col("y"), cell) <= F.col("_cy"))
    odd = ends.groupBy("_poly_id", "_cy", "_west", end.alias("y")).agg((F.count("*") % 2).alias("odd")).where("odd = 1")
    odd = odd.groupBy("_poly_id", "_cy").agg(F.collect_list(F.struct("_west", "y")).alias("_odd"))
    spans = edges.groupBy("_poly_id", "_code", "_cy").agg(F.min("_west").alias("_first"), F.max("_east").alias("_last"))
    cells = spans.join(odd, ["_poly_id", "_cy"], "left").withColumn("_cx", F.explode(F.sequence("_first", "_last")))
    beyond = F.filter(F.coalesce("_odd", F.array().cast("array<struct<_west:bigint,y:double>>")), lambda e: e["_west"] > F.col("_cx"))
    cells = cells.join(near, ["_poly_id", "_cx", "_cy"], "left").withColumn("turns", F.transform(beyond, lambda e: e["y"]))
    return cells.select("_cx", "_cy", "_code", F.coalesce("near", F.array().cast(near.schema["near"].dataType)).alias("near"), "turns")


def contains(near: Column, turns: Column, x: Column, y: Column) -> Column:
    """Even-odd rule: an odd number of edges cross the ray running east from (x, y)."""
    crossing = F.filter(
        near,
        lambda e: ((e["y1"] > y) != (e["y2"] > y))
        & (x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]),
    )
    return (F.size(crossing) + F.size(F.filter(turns, lambda t: t <= y))) % 2 == 1


def stored_index(countries: DataFrame, cell: float) -> tuple[DataFrame, bool]:
    """The stored polygon index and whether it is small enough to be broadcast."""
    index = materialize(polygon_index(countries, cell))
    size = index.agg(F.coalesce(F.sum(F.size("near") + F.size("turns") + 1), F.lit(0))).first()[0]
    return index, size <= MAX_BROADCAST_EDGES


def with_country(df: DataFrame, index: DataFrame, lat: str, lon: str, out: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Add `out`, the least country code whose polygon contains each row's point, NULL for none.

    For a small polygon index: it is broadcast with one row per grid cell, so that the rows of `df` stay where they are.
    """
    x, y = F.col(lon), F.col(lat)
    cells = index.groupBy("_cx", "_cy").agg(F.collect_list(F.struct("_code", "near", "turns")).alias("_polygons"))
    found = df.withColumns({"_cx": _cell(x, cell), "_cy": _cell(y, cell)}).join(F.broadcast(cells), ["_cx", "_cy"], "left")
    around = F.filter("_polygons", lambda p: contains(p["near"], p["turns"], x, y))
    return found.withColumn(out, F.array_min(F.transform(around, lambda p: p["_code"]))).drop("_cx", "_cy", "_polygons")


def geocode(points: DataFrame, countries: DataFrame, lat: str, lon: str, keys: list[str],
            out: str = "countryCode", cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """`(*keys, out)`: the least country code whose polygon contains each point; points in none are absent.

    `points` holds the key columns and the `lat`/`lon` doubles. The polygon index is stored, and its size is checked before it is
    broadcast; beyond the limit both sides are shuffled on the cell instead.
    """
    index, small = stored_index(countries, cell)
    x, y = F.col(lon), F.col(lat)
    keyed = points.select(*dict.fromkeys([*keys, lat, lon])).withColumns({"_cx": _cell(x, cell), "_cy": _cell(y, cell)})
    hits = keyed.join(F.broadcast(index) if small else index, ["_cx", "_cy"])
    return hits.where(contains(F.col("near"), F.col("turns"), x, y)).groupBy(*keys).agg(F.min("_code").alias(out))


def geocode_points(points: DataFrame, countries: DataFrame, lat: str = "latitude", lon: str = "longitude",
                   cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """`(latitude, longitude, countryCode)` for distinct points; NULL code for points in no polygon."""
    pts = points.select(F.col(lat).alias("latitude"), F.col(lon).alias("longitude")).distinct()
    found = geocode(pts, countries, "latitude", "longitude", ["latitude", "longitude"], cell=cell)
    return pts.join(found, ["latitude", "longitude"], "left")
