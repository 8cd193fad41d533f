"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biorecords.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges `(high, low)` with high > low."""
    around = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("next"))
    )
    least = around.groupBy("node").agg(F.min("next").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    large = around.join(least, "node").where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
    large = large.distinct()
    root = large.groupBy("high").agg(F.min("low").alias("root"))
    small = large.join(root, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return small.union(root.select("high", F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`(node, component)` for every node that an edge names; the component is its smallest node.

    Alternates large-star and small-star steps until the edges stay the same, which takes about as many
    steps as the logarithm of the longest path. Nodes may be of any orderable type; edges with a null end
    and loops join nothing.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    current = materialize(
        ends.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        now = current.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if now == state or now[0] == 0:
            break
        state = now
        current = materialize(_stars(current))
    return nodes.join(current.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
