"""Duplicate-id filtering of raw records, before any interpretation.

All policies are one `groupBy(id)` whose aggregates (count, least copy, and the
range of the copies' digests) combine map-side, so a hot id collapses before the
shuffle and never gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biorecords.functions.text import is_blank

POLICIES = ("drop_conflicts", "keep_one", "drop_all")


def term_columns(df: DataFrame, id_col: str = "id", time_col: str | None = "ingested_at") -> list[str]:
    """Columns on which copies of an id are compared: all but the id and the landing time."""
    return [c for c in df.columns if c not in (id_col, time_col)]


def with_valid_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose id is neither NULL nor only white space."""
    return df.where(~is_blank(F.col(id_col)))


def _digest(cols: list[str]) -> Column:
    """SHA-256 of the terms as JSON, where NULL and empty text differ and no value runs into the next."""
    terms = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return F.unhex(F.sha2(terms, 256))


def _copies(df: DataFrame, id_col: str, time_col: str | None, compare: bool = True) -> DataFrame:
    """Per id the number of copies, the least one and, with `compare`, whether all agree on their terms."""
    cols = term_columns(df, id_col, time_col)
    least = cols + ([time_col] if time_col else [])
    aggs = [F.count(F.lit(1)).alias("_copies"), F.min(F.struct(*[F.col(f"`{c}`") for c in least])).alias("_least")]
    valid = with_valid_id(df, id_col)
    if compare:
        valid = valid.withColumn("_digest", _digest(cols))
        aggs.append((F.min("_digest") == F.max("_digest")).alias("_agree"))
    return valid.groupBy(id_col).agg(*aggs)


def dedup_by_id(
    df: DataFrame,
    policy: str = "drop_conflicts",
    id_col: str = "id",
    time_col: str | None = "ingested_at",
) -> DataFrame:
    """Leave at most one row per id.

    Rows with a NULL or blank id are dropped. Copies are compared on every column
    but `id_col` and `time_col`, NULL equal to NULL.

    - `drop_conflicts`: identical copies collapse to the one with the earliest
      `time_col`; ids whose copies disagree are dropped.
    - `keep_one`: the least copy by the columns in table order (NULL first), and
      the earliest `time_col` among equal copies.
    - `drop_all`: only ids that occur exactly once survive.

    The output has the input's columns in the input's order.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown duplicate policy {policy!r}; expected one of {POLICIES}")
    time_col = time_col if time_col in df.columns else None
    order = df.columns
    agg = _copies(df, id_col, time_col, compare=policy == "drop_conflicts")
    if policy == "drop_conflicts":
        agg = agg.where("_agree")
    elif policy == "drop_all":
        agg = agg.where(F.col("_copies") == 1)
    out = agg.select(F.col(id_col), "_least.*")
    return out.select(*[F.col(f"`{c}`") for c in order])


def latest_by_id(df: DataFrame, id_col: str = "id", time_col: str = "ingested_at") -> DataFrame:
    """The copy with the latest `time_col` per id; ties go to the least copy by columns in table order."""
    order = df.columns
    cols = term_columns(df, id_col, time_col)
    key = F.struct(
        (-F.unix_micros(F.col(time_col))).alias("_neg_t"),
        *[F.col(f"`{c}`") for c in cols],
        F.col(time_col),
    )
    out = with_valid_id(df, id_col).groupBy(id_col).agg(F.min(key).alias("_best")).select(id_col, "_best.*")
    return out.select(*[F.col(f"`{c}`") for c in order])


def duplicate_audit(df: DataFrame, id_col: str = "id", time_col: str = "ingested_at") -> DataFrame:
    """Every id on two or more rows: copy count, distinct versions, verdict and differing terms.

    Versions are counted after collapsing identical copies per (id, terms) — a
    hash aggregate that combines map-side — so no id's copies are gathered in one task.
    """
    cols = term_columns(df, id_col, time_col)
    versions = with_valid_id(df, id_col).groupBy(id_col, *cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
    )
    aggs = [
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    ]
    for c in cols:
        # A term holds one value across versions when it is NULL in all of them, or
        # non-NULL in all of them with least equal to greatest (NULL counts as a value).
        aggs += [
            F.count(F.col(f"`{c}`")).alias(f"_nn_{c}"),
            F.min(F.col(f"`{c}`")).alias(f"_mn_{c}"),
            F.max(F.col(f"`{c}`")).alias(f"_mx_{c}"),
        ]
    per_id = versions.groupBy(id_col).agg(*aggs).where(F.col("copies") >= 2)

    def one_value(c: str) -> Column:
        nn = F.col(f"_nn_{c}")
        return (nn == 0) | ((nn == F.col("versions")) & (F.col(f"_mn_{c}") == F.col(f"_mx_{c}")))

    differing = F.filter(F.array(*[F.when(~one_value(c), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return per_id.select(
        F.col(id_col),
        F.col("copies"),
        F.col("versions"),
        F.when(F.col("versions") == 1, F.lit("IDENTICAL")).otherwise(F.lit("CONFLICT")).alias("verdict"),
        F.array_sort(differing).alias("differing_terms"),
        F.col("first_ingested_at"),
        F.col("last_ingested_at"),
    )


def quarantine(df: DataFrame, id_col: str = "id", time_col: str = "ingested_at") -> DataFrame:
    """Every raw row that `dedup_by_id(policy="drop_conflicts")` does not keep, with a reason.

    BLANK_ID for a NULL or blank id, CONFLICT for rows of an id whose copies
    differ, COPY for identical copies other than the kept one. Together with the
    kept records this accounts for every input row.
    """
    order = df.columns
    cols = term_columns(df, id_col, time_col)
    blank = df.where(is_blank(F.col(id_col))).withColumn("reason", F.lit("BLANK_ID"))
    valid = with_valid_id(df, id_col)
    repeated = _copies(df, id_col, time_col).where("_copies >= 2")
    status = repeated.select(F.col(id_col).alias("_qid"), "_agree", F.col("_least").alias("_kept"))
    row = F.struct(*[F.col(f"`{c}`") for c in cols + [time_col]])
    joined = valid.join(status, valid[id_col] == status["_qid"], "inner")
    rejected = joined.where(~F.col("_agree") | ~row.eqNullSafe(F.col("_kept"))).withColumn(
        "reason", F.when(F.col("_agree"), F.lit("COPY")).otherwise(F.lit("CONFLICT"))
    )
    # Among identical copies sharing the earliest time, all but one go to quarantine.
    # They are equal rows, so counting them is enough.
    kept_twins = (
        joined.where(F.col("_agree") & row.eqNullSafe(F.col("_kept")))
        .groupBy(*[F.col(f"`{c}`") for c in order])
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .withColumn("_twin", F.explode(F.sequence(F.lit(2), "_n")))
        .withColumn("reason", F.lit("COPY"))
    )
    keep = order + ["reason"]
    return (
        blank.select(*keep)
        .unionByName(rejected.select(*keep))
        .unionByName(kept_twins.select(*keep))
    )
