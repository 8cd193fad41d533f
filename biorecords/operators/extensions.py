"""Nesting extension rows under their core record, and finding orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_extension(ext: DataFrame, name: str, coreid: str = "coreid") -> DataFrame:
    """`(<name>_coreid, ext_<name>)`: each core id's rows as a sorted array of raw structs.

    `collect_list` is a partial aggregate, so rows are combined per task before
    the shuffle; sorting makes the array independent of file and row order.
    """
    fields = [c for c in ext.columns if c != coreid]
    return ext.groupBy(coreid).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in fields]))).alias(f"ext_{name}")
    ).withColumnRenamed(coreid, f"_{name}_coreid")


def attach_extensions(core: DataFrame, extensions: dict[str, DataFrame], id_col: str = "id",
                      coreid: str = "coreid") -> DataFrame:
    """Add one `ext_<name>` array column per extension to the core records.

    A record without rows gets `[]`; rows whose core id matches no record are
    dropped. The left join on the id reuses the hash partitioning that the
    duplicate filter already gave the core, so only the extension side moves.
    """
    out = core
    for name, ext in extensions.items():
        nested = nest_extension(ext, name, coreid)
        key = f"_{name}_coreid"
        elem = nested.schema[f"ext_{name}"].dataType
        out = out.join(nested, out[id_col] == nested[key], "left").drop(key)
        out = out.withColumn(f"ext_{name}", F.coalesce(F.col(f"ext_{name}"), F.array().cast(elem)))
    return out


def orphan_rows(core: DataFrame, extensions: dict[str, DataFrame], id_col: str = "id",
                coreid: str = "coreid") -> DataFrame:
    """`(extension, coreid, rows)` for extension rows whose core id matches no core id exactly."""
    ids = core.select(F.col(id_col).alias("_core_id")).where(F.col("_core_id").isNotNull()).distinct()
    parts = []
    for name, ext in extensions.items():
        counted = ext.groupBy(coreid).agg(F.count(F.lit(1)).alias("rows"))
        orphans = counted.join(ids, counted[coreid] == ids["_core_id"], "left_anti")
        parts.append(orphans.select(F.lit(name).alias("extension"), F.col(coreid).alias("coreid"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
