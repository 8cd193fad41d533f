"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from biorecords.session import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under `spark.checkpoint.dir` and go on from the written copy.

    Later readers take only the columns they need, and no lost executor takes the rows with it.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
