"""Full outer merge of per-aspect keyed tables into one row per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def default_value(dtype: DataType) -> Column:
    """The empty default of an aspect: NULL scalars, empty arrays and maps, nested structs likewise."""
    if isinstance(dtype, StructType):
        return F.struct(*[default_value(f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return F.array().cast(dtype)
    if isinstance(dtype, MapType):
        return F.create_map().cast(dtype)
    return F.lit(None).cast(dtype)


def merge_by_id(tables: dict[str, DataFrame], id_col: str = "id") -> DataFrame:
    """Merge `(id, <name>)` tables, one per aspect, into `(id, <name>...)`.

    One `unionByName` and one `groupBy(id)`, i.e. a single shuffle however many
    aspects there are. Every id found in any input appears once; an aspect the
    id lacks gets its default. An id held twice by one aspect table fails the
    job with a message naming the id and the aspect. The result does not depend
    on the order of the inputs.
    """
    if not tables:
        raise ValueError("merge_by_id needs at least one aspect table")
    names = sorted(tables)
    types = {n: tables[n].schema[n].dataType for n in names}
    tagged = None
    for n in names:
        part = tables[n].select(F.col(id_col), F.col(n))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    aggs = []
    for n in names:
        aggs += [F.first(F.col(n), ignorenulls=True).alias(n), F.count(F.col(n)).alias(f"_n_{n}")]
    grouped = tagged.groupBy(id_col).agg(*aggs)
    checks = F.lit(None)
    for n in names:
        msg = F.concat(F.lit("duplicate id '"), F.col(id_col), F.lit(f"' in aspect '{n}'"))
        checks = F.coalesce(checks, F.when(F.col(f"_n_{n}") > 1, F.raise_error(msg)))
    checked = grouped.where(checks.isNull())
    return checked.select(
        F.col(id_col), *[F.coalesce(F.col(n), default_value(types[n])).alias(n) for n in names]
    )
