"""Basic aspect: controlled terms normalised against a vocabulary, and the count typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biorecords.functions.text import clean, col_or_null, issue_if, issues_of, norm, parse_int, snake_upper
from biorecords.session import materialize

BASIC_TERMS = ("basisOfRecord", "sex", "lifeStage", "establishmentMeans", "typeStatus")

# Default controlled vocabularies: canonical values, each its own alias, plus
# the extra aliases listed after it.
DEFAULT_VOCABULARY = {
    "basisOfRecord": {
        "PRESERVED_SPECIMEN": ["specimen"],
        "FOSSIL_SPECIMEN": ["fossil"],
        "LIVING_SPECIMEN": [],
        "MATERIAL_SAMPLE": [],
        "HUMAN_OBSERVATION": [],
        "MACHINE_OBSERVATION": [],
        "OCCURRENCE": [],
    },
    "sex": {"MALE": ["m"], "FEMALE": ["f"], "HERMAPHRODITE": []},
    "lifeStage": {"EGG": [], "LARVA": ["larvae"], "PUPA": [], "JUVENILE": ["juv"], "ADULT": ["ad"]},
    "establishmentMeans": {
        "NATIVE": [],
        "INTRODUCED": [],
        "NATURALISED": ["naturalized"],
        "INVASIVE": [],
        "MANAGED": [],
    },
    "typeStatus": {"HOLOTYPE": [], "PARATYPE": [], "LECTOTYPE": [], "NEOTYPE": [], "SYNTYPE": []},
}


def default_vocabulary(spark: SparkSession) -> DataFrame:
    """`DEFAULT_VOCABULARY` as a `(field, alias, canonical)` table."""
    rows = [
        (field, alias, canonical)
        for field, values in DEFAULT_VOCABULARY.items()
        for canonical, aliases in values.items()
        for alias in (canonical, *aliases)
    ]
    return spark.createDataFrame(rows, "field string, alias string, canonical string")


def vocabulary_lookup(vocab: DataFrame) -> DataFrame:
    """`(key, <one column per controlled term>)` from a `(field, alias, canonical)` table.

    A key is a normalised alias, its columns hold the canonical value it has in
    each term; when it has several the least one wins. The table is stored, so
    that the planner knows its size and can broadcast it when it is small.
    """
    keyed = vocab.select("field", norm(F.col("alias")).alias("key"), "canonical").where("key != ''")
    canonical = [F.min(F.when(F.col("field") == t, F.col("canonical"))).alias(t) for t in BASIC_TERMS]
    return materialize(keyed.groupBy("key").agg(*canonical))


def with_basic(df: DataFrame, lookup: DataFrame, name: str = "basic") -> DataFrame:
    """Add the basic aspect struct, joining each controlled term to the vocabulary."""
    columns = df.columns
    staged = df.withColumns(
        {f"_bc_{t}": clean(col_or_null(t, columns)) for t in (*BASIC_TERMS, "individualCount")}
    )
    for t in BASIC_TERMS:
        canonical = lookup.where(F.col(t).isNotNull()).select(F.col("key").alias(f"_bk_{t}"), F.col(t).alias(f"_bv_{t}"))
        staged = staged.join(canonical, norm(F.col(f"_bc_{t}")) == F.col(f"_bk_{t}"), "left")
    staged = staged.withColumn("_bv_individualCount", parse_int(F.col("_bc_individualCount")))
    fields = []
    issues = []
    for term in BASIC_TERMS:
        raw, value = F.col(f"_bc_{term}"), F.col(f"_bv_{term}")
        fields.append(F.when(raw.isNotNull(), value).alias(term))
        issues.append(issue_if(raw.isNotNull() & value.isNull(), f"{snake_upper(term)}_INVALID"))
    raw_count, count = F.col("_bc_individualCount"), F.col("_bv_individualCount")
    count = F.when(count >= 0, count)
    fields.append(count.alias("individualCount"))
    issues.append(issue_if(raw_count.isNotNull() & count.isNull(), "INDIVIDUAL_COUNT_INVALID"))
    aspect = F.struct(*fields, issues_of(*issues).alias("issues"))
    helper = [c for c in staged.columns if c.startswith(("_bc_", "_bk_", "_bv_"))]
    return staged.withColumn(name, aspect).drop(*helper)


def interpret_basic(df: DataFrame, vocab: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Add a `basic` struct column: canonical controlled terms, typed count and issues.

    A term is looked up by `norm(value)`; a miss gives NULL and `<TERM>_INVALID`.
    `individualCount` must be a non-negative 32-bit integer, else NULL and
    `INDIVIDUAL_COUNT_INVALID`. Missing values give NULL and no issue.
    """
    if lookup is None:
        lookup = vocabulary_lookup(vocab if vocab is not None else default_vocabulary(df.sparkSession))
    return with_basic(df, lookup)
