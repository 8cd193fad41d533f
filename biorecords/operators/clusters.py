"""Connected groups of nearby records, without comparing all pairs.

Points are binned into cells whose side equals the link distance. Two points
in one cell are always linked, so a cell is one node of the graph. Cells link
when some pair across them is within the distance: for side neighbours that
follows from the cells' coordinate extremes; for corner neighbours the cells'
distinct points are compared. Linked cells are then joined into connected
components, in about as many steps as the logarithm of a chain's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.operators.components import connected_components
from biorecords.session import materialize


def _cell(v: Column, step: float) -> Column:
    return F.floor(v / F.lit(step)).cast("long")


def cluster_points(points: DataFrame, keys: list[str], lat: str, lon: str, distance: float,
                   id_col: str = "id") -> DataFrame:
    """`(id, cluster_id)`: each point's component under links of |dlat| <= d and |dlon| <= d within equal keys.

    `cluster_id` is the least id of the component.
    """
    pts = points.select(id_col, *keys, lat, lon).withColumns(
        {"_cx": _cell(F.col(lon), distance), "_cy": _cell(F.col(lat), distance)}
    )
    cell_key = [*keys, "_cx", "_cy"]
    cells = materialize(
        pts.groupBy(*cell_key).agg(
            F.min(id_col).alias("_label"),
            F.min(lat).alias("_lat_lo"),
            F.max(lat).alias("_lat_hi"),
            F.min(lon).alias("_lon_lo"),
            F.max(lon).alias("_lon_hi"),
        )
    )
    a = cells.alias("a")
    b = cells.alias("b")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]

    def cond(dx: int, dy: int) -> Column:
        c = (F.col("b._cx") == F.col("a._cx") + dx) & (F.col("b._cy") == F.col("a._cy") + dy)
        for s in same:
            c = c & s
        return c

    ends = [F.col(f"a.{k}").alias(k) for k in keys]
    east = a.join(b, cond(1, 0)).where(F.col("b._lon_lo") - F.col("a._lon_hi") <= distance)
    north = a.join(b, cond(0, 1)).where(F.col("b._lat_lo") - F.col("a._lat_hi") <= distance)
    edge_cols = [*ends, F.col("a._cx").alias("_ax"), F.col("a._cy").alias("_ay"),
                 F.col("b._cx").alias("_bx"), F.col("b._cy").alias("_by")]
    edges = [east.select(*edge_cols), north.select(*edge_cols)]
    distinct_pts = pts.select(*cell_key, lat, lon).distinct()
    p = distinct_pts.alias("p")
    q = distinct_pts.alias("q")
    for dy in (1, -1):
        c = (F.col("q._cx") == F.col("p._cx") + 1) & (F.col("q._cy") == F.col("p._cy") + dy)
        for k in keys:
            c = c & F.col(f"p.{k}").eqNullSafe(F.col(f"q.{k}"))
        near = (F.abs(F.col(f"q.{lat}") - F.col(f"p.{lat}")) <= distance) & (
            F.abs(F.col(f"q.{lon}") - F.col(f"p.{lon}")) <= distance
        )
        corner = p.join(q, c).where(near).select(
            *[F.col(f"p.{k}").alias(k) for k in keys],
            F.col("p._cx").alias("_ax"), F.col("p._cy").alias("_ay"),
            F.col("q._cx").alias("_bx"), F.col("q._cy").alias("_by"),
        ).distinct()
        edges.append(corner)
    e = edges[0]
    for x in edges[1:]:
        e = e.unionByName(x)
    # A cell is named by its least id.
    for end in ("a", "b"):
        place = [F.col("_cx").alias(f"_{end}x"), F.col("_cy").alias(f"_{end}y")]
        named = cells.select(*keys, *place, F.col("_label").alias(f"_{end}"))
        e = e.join(named, [*keys, f"_{end}x", f"_{end}y"])
    groups = connected_components(e, "_a", "_b").select(F.col("node").alias("_label"), "component")
    labels = cells.select(*cell_key, "_label").join(groups, "_label", "left")
    labels = labels.select(*cell_key, F.coalesce("component", "_label").alias("_label"))
    return pts.join(labels, cell_key).select(id_col, F.col("_label").alias("cluster_id"))
