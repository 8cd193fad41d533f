"""Scientific-name matching against a taxon backbone, as joins over distinct names.

Tiers, the first with a candidate decides: EXACT (a SPECIES row with the
canonical name, synonyms included), FUZZY (SPECIES rows of the same genus within
`max_distance` edits, nearest only), HIGHER_RANK (the GENUS row named as the
first word), else NONE. One-word forms start at HIGHER_RANK. Several best
candidates give AMBIGUOUS and no key. Fuzzy candidates are found by an equi-join on
the genus and on what is left of a name without some of its characters, so no name
is compared with a whole genus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.text import WS_CLASS, clean, once
from biorecords.session import materialize

CLASSIFICATION_RANKS = ("kingdom", "phylum", "class", "order", "family", "genus")
TIER_NAMES = {1: "EXACT", 2: "FUZZY", 3: "HIGHER_RANK"}


def with_canonical_form(df: DataFrame, name_col: str, out: str) -> DataFrame:
    """Add the canonical form of `name_col`: its first word, capitalised, plus the second if that is all lower-case a-z and not sp or spp.

    The name is cleaned and split once, wherever Catalyst moves the expression.
    """

    def form(words: Column) -> Column:
        first, second = F.get(words, 0), F.get(words, 1)
        first_cap = F.concat(F.upper(first.substr(1, 1)), F.lower(first.substr(2, 1 << 30)))
        with_epithet = F.coalesce(second.rlike("^[a-z]+$") & ~second.isin("sp", "spp"), F.lit(False))
        return F.when(first.isNotNull() & (first != ""), F.when(with_epithet, F.concat_ws(" ", first_cap, second)).otherwise(first_cap))

    # Only the first two words matter; what follows stays in one piece.
    return df.withColumn(out, once(F.split(clean(F.col(name_col)), f"{WS_CLASS}+", 3), form))


def _first_word(c: Column) -> Column:
    return F.get(F.split(c, " "), 0)


def classification(row_prefix: str = "") -> Column:
    """`(rank, name)` of a backbone row's non-NULL kingdom..genus, then its own name if a species."""
    p = row_prefix
    entries = [
        F.struct(F.lit(r.upper()).alias("rank"), F.col(f"`{p}{r}`").alias("name")) for r in CLASSIFICATION_RANKS
    ]
    own = F.when(
        F.col(f"{p}rank") == "SPECIES",
        F.array(F.struct(F.lit("SPECIES").alias("rank"), F.col(f"{p}canonicalName").alias("name"))),
    ).otherwise(F.array().cast("array<struct<rank:string,name:string>>"))
    return F.concat(F.filter(F.array(*entries), lambda e: e["name"].isNotNull()), own)


def shortened(name: Column, most: int) -> Column:
    """Hashes of all texts that remain of `name` after leaving out up to `most` characters."""
    texts = F.array(name)
    for _ in range(most):
        texts = F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, lambda t: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(t)), lambda i: i > 0),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))))
    return F.transform(texts, lambda t: F.xxhash64(t))


def match_forms(forms: DataFrame, taxa: DataFrame, max_distance: int = 1, form_col: str = "canonicalName") -> DataFrame:
    """Match distinct canonical forms to the backbone.

    Returns `(form, taxonKey, acceptedKey, matchedName, rank, matchType, distance,
    classification)`, one row per distinct form. `acceptedKey` follows a
    synonym's link one step; `classification` is the accepted row's.
    """
    f = forms.select(F.col(form_col).alias("_form")).where(F.col("_form").isNotNull()).distinct()
    f = f.withColumns({"_genus": _first_word(F.col("_form")), "_binomial": F.col("_form").contains(" ")})
    # Every tier reads the distinct forms; store them once rather than recompute them per tier.
    f = materialize(f)
    species = taxa.where(F.col("rank") == "SPECIES").select(
        F.col("taxonKey").alias("_key"),
        F.col("canonicalName").alias("_name"),
        F.coalesce(F.col("genus"), _first_word(F.col("canonicalName"))).alias("_sgenus"),
    )
    genera = taxa.where(F.col("rank") == "GENUS").select(
        F.col("taxonKey").alias("_key"), F.col("canonicalName").alias("_gname")
    )
    two = f.where("_binomial")
    exact = two.join(species, two["_form"] == species["_name"]).select(
        "_form", F.lit(1).alias("_tier"), F.lit(0).alias("_dist"), "_key"
    )
    # Names within the distance have a shortened form in common.
    near = two.withColumn("_short", F.explode(shortened(F.col("_form"), max_distance))).join(
        species.select("*", F.explode(shortened(F.col("_name"), max_distance)).alias("_sshort")),
        (F.col("_genus") == F.col("_sgenus")) & (F.col("_short") == F.col("_sshort")),
    )
    fuzzy = (
        near.dropDuplicates(["_form", "_key"])
        .withColumn("_dist", F.levenshtein(F.col("_form"), F.col("_name"), max_distance))
        .where(F.col("_dist") >= 1)
        .select("_form", F.lit(2).alias("_tier"), "_dist", "_key")
    )
    higher = f.join(genera, f["_genus"] == genera["_gname"]).select(
        "_form", F.lit(3).alias("_tier"), F.lit(None).cast("int").alias("_dist"), "_key"
    )
    cands = exact.unionByName(fuzzy).unionByName(higher)
    per_level = cands.groupBy("_form", "_tier", "_dist").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_key").alias("_key")
    )
    best = per_level.groupBy("_form").agg(F.min(F.struct("_tier", "_dist", "_n", "_key")).alias("_b"))
    tier = F.col("_b._tier")
    ambiguous = F.col("_b._n") > 1
    match_type = (
        F.when(tier.isNull(), F.lit("NONE"))
        .when(ambiguous, F.lit("AMBIGUOUS"))
        .otherwise(F.element_at(F.create_map(*[x for k, v in TIER_NAMES.items() for x in (F.lit(k), F.lit(v))]), tier))
    )
    matched = f.join(best, "_form", "left").select(
        F.col("_form"),
        F.when(~ambiguous, F.col("_b._key")).alias("taxonKey"),
        match_type.alias("matchType"),
        F.when(match_type == "EXACT", F.lit(0)).when(match_type == "FUZZY", F.col("_b._dist")).alias("distance"),
    )
    rows = taxa.select(
        F.col("taxonKey").alias("_mkey"),
        F.col("acceptedKey").alias("_macc"),
        F.col("canonicalName").alias("matchedName"),
        F.col("rank").alias("matchedRank"),
    )
    accepted = taxa.select(
        F.col("taxonKey").alias("_akey"),
        F.col("rank").alias("a_rank"),
        F.col("canonicalName").alias("a_canonicalName"),
        *[F.col(f"`{r}`").alias(f"a_{r}") for r in CLASSIFICATION_RANKS],
    )
    with_row = matched.join(rows, matched["taxonKey"] == rows["_mkey"], "left")
    with_row = with_row.withColumn(
        "acceptedKey", F.when(F.col("taxonKey").isNotNull(), F.coalesce(F.col("_macc"), F.col("taxonKey")))
    )
    full = with_row.join(accepted, with_row["acceptedKey"] == accepted["_akey"], "left")
    return full.select(
        F.col("_form").alias(form_col),
        "taxonKey",
        "acceptedKey",
        "matchedName",
        F.col("matchedRank").alias("rank"),
        "matchType",
        "distance",
        classification("a_").alias("classification"),
    )
