"""The verbatim part of a document: raw terms and raw extension rows, unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VERBATIM_EXCLUDED = ("id", "ingested_at")


def raw_terms(df: DataFrame, exclude=VERBATIM_EXCLUDED) -> list[str]:
    """String columns of a raw record that carry published terms."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in exclude and not f.name.startswith("_")
    ]


def _non_null_map(pairs: list[tuple[str, Column]]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    items = []
    for k, v in pairs:
        items += [F.lit(k), v]
    return F.map_filter(F.create_map(*items), lambda k, v: v.isNotNull())


def _row_map(fields: list[str]):
    def to_map(r: Column) -> Column:
        return _non_null_map([(f, r[f]) for f in fields])

    return to_map


def verbatim_struct(df: DataFrame, extensions=("multimedia",), exclude=VERBATIM_EXCLUDED) -> Column:
    """`struct<core map<string,string>, extensions map<string,array<map<string,string>>>>`.

    NULL values are left out of the maps; values are not cleaned. Extension rows
    come from the nested `ext_<name>` columns.
    """
    core = _non_null_map([(c, F.col(f"`{c}`")) for c in raw_terms(df, exclude)])
    ext_items = []
    for name in extensions:
        col = f"ext_{name}"
        if col not in df.columns:
            continue
        fields = df.schema[col].dataType.elementType.fieldNames()
        ext_items += [F.lit(name), F.transform(F.col(col), _row_map(fields))]
    ext = F.create_map(*ext_items) if ext_items else F.create_map().cast("map<string,array<map<string,string>>>")
    return F.struct(core.alias("core"), ext.alias("extensions"))


def with_verbatim(df: DataFrame, extensions=("multimedia",)) -> DataFrame:
    """Add the `verbatim` struct column (raw record, keyed by its row's id)."""
    return df.withColumn("verbatim", verbatim_struct(df, extensions))


def verbatim_records(df: DataFrame, id_col: str = "id", exclude=VERBATIM_EXCLUDED) -> DataFrame:
    """`(id, term, value)` for every non-NULL raw string term of every record."""
    terms = raw_terms(df, exclude)
    long = df.unpivot(id_col, terms, "term", "value")
    return long.where(F.col("value").isNotNull())
