"""Walking the backbone's links: synonym chains, ancestor paths and subtree totals.

Each walk advances every unfinished row one link per round with a join against
the backbone; finished rows leave the frontier, and the frontier is stored in
the checkpoint folder every round so the plan stays small. Every walk ends, as
rows that were seen before stop it; the longest chain sets the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biorecords.session import materialize


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_synonyms(taxa: DataFrame) -> DataFrame:
    """`(taxonKey, resolvedKey, steps, cyclic, broken)` for every row with an `acceptedKey`.

    Follows accepted-name links until a row without one. A chain that revisits
    a row is cyclic, one that reaches a key missing from the table is broken;
    both have a NULL `resolvedKey`, and `steps` counts the links followed.
    """
    links = taxa.select(F.col("taxonKey").alias("_k"), F.col("acceptedKey").alias("_next"))
    frontier = materialize(
        taxa.where(F.col("acceptedKey").isNotNull()).select(
            "taxonKey",
            F.col("acceptedKey").alias("_cur"),
            F.lit(1).alias("steps"),
            F.array("taxonKey").alias("_seen"),
        )
    )
    done = []
    while not frontier.isEmpty():
        j = frontier.join(links, frontier["_cur"] == links["_k"], "left")
        absent = F.col("_k").isNull()
        revisit = F.array_contains("_seen", F.col("_cur"))
        resolved = ~absent & ~revisit & F.col("_next").isNull()
        seen = F.array_append(F.col("_seen"), F.col("_cur"))
        finished = j.where(absent | resolved | revisit).select(
            "taxonKey",
            F.when(resolved, F.col("_cur")).alias("resolvedKey"),
            "steps",
            revisit.alias("cyclic"),
            absent.alias("broken"),
        )
        done.append(materialize(finished))
        frontier = materialize(
            j.where(~(absent | resolved | revisit)).select(
                "taxonKey", F.col("_next").alias("_cur"), (F.col("steps") + 1).alias("steps"), seen.alias("_seen")
            )
        )
    if not done:
        return taxa.where(F.lit(False)).select(
            "taxonKey",
            F.lit(None).cast("bigint").alias("resolvedKey"),
            F.lit(0).alias("steps"),
            F.lit(False).alias("cyclic"),
            F.lit(False).alias("broken"),
        )
    return _union(done)


def lineages(taxa: DataFrame) -> DataFrame:
    """`(taxonKey, lineage, cyclic)`: keys from the topmost ancestor reached by `parentKey` down to the row.

    A chain that reaches a key missing from `taxa` stops at the last present
    row; one that would revisit a row stops before the repeat and is cyclic.
    """
    parents = taxa.select(F.col("taxonKey").alias("_k"), F.col("parentKey").alias("_up"))
    frontier = materialize(
        taxa.select("taxonKey", F.col("parentKey").alias("_cur"), F.array("taxonKey").alias("lineage"))
    )
    done = []
    while not frontier.isEmpty():
        stop_now = frontier.where(F.col("_cur").isNull()).select("taxonKey", "lineage", F.lit(False).alias("cyclic"))
        moving = frontier.where(F.col("_cur").isNotNull())
        j = moving.join(parents, moving["_cur"] == parents["_k"], "left")
        absent = F.col("_k").isNull()
        revisit = ~absent & F.array_contains(F.col("lineage"), F.col("_cur"))
        ended = j.where(absent | revisit).select("taxonKey", "lineage", revisit.alias("cyclic"))
        done.append(materialize(stop_now.unionByName(ended)))
        frontier = materialize(
            j.where(~(absent | revisit)).select(
                "taxonKey", F.col("_up").alias("_cur"), F.concat(F.array("_cur"), F.col("lineage")).alias("lineage")
            )
        )
    return _union(done)


def taxon_lineage(taxa: DataFrame) -> DataFrame:
    """`(taxonKey, lineage, depth, root_rank, cyclic)` for every backbone row."""
    lin = lineages(taxa)
    ranks = taxa.select(F.col("taxonKey").alias("_rk"), F.col("rank").alias("root_rank"))
    out = lin.join(ranks, F.get(F.col("lineage"), 0) == F.col("_rk"), "left")
    return out.select(
        "taxonKey", "lineage", (F.size("lineage") - 1).alias("depth"), "root_rank", "cyclic"
    )


def subtree_counts(taxa: DataFrame, attached: DataFrame, key: str = "acceptedKey") -> DataFrame:
    """`(taxonKey, rank, direct_records, subtree_records, descendants)` over the accepted-taxon tree.

    The tree is the `parentKey` links among rows without an `acceptedKey`.
    `attached` holds one row per record with the key it attaches to. Each
    taxon's ancestor path is exploded into (ancestor, taxon) pairs, whose count
    is the total path length rather than a product of group sizes.
    """
    accepted = taxa.where(F.col("acceptedKey").isNull())
    lin = lineages(accepted)
    direct = attached.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("taxonKey")).agg(
        F.count(F.lit(1)).alias("direct_records")
    )
    nodes = accepted.select("taxonKey", "rank").join(direct, "taxonKey", "left").select(
        "taxonKey", "rank", F.coalesce("direct_records", F.lit(0).cast("long")).alias("direct_records")
    )
    pairs = lin.select(F.col("taxonKey").alias("_node"), F.explode("lineage").alias("_anc"))
    weighted = pairs.join(nodes.select(F.col("taxonKey").alias("_node"), "direct_records"), "_node")
    totals = weighted.groupBy(F.col("_anc").alias("taxonKey")).agg(
        F.sum("direct_records").alias("subtree_records"), (F.count(F.lit(1)) - 1).alias("descendants")
    )
    return nodes.join(totals, "taxonKey", "left").select(
        "taxonKey",
        "rank",
        "direct_records",
        F.coalesce("subtree_records", F.col("direct_records")).alias("subtree_records"),
        F.coalesce("descendants", F.lit(0).cast("long")).alias("descendants"),
    )
