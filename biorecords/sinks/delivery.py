"""Resumable delivery of stored bulk request batches to a search index."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from biorecords.session import path_exists
from biorecords.sources.files import locate

ACK_SCHEMA = "batch_id long, n_docs int, acked_at timestamp"
_ACKS = pa.schema([("batch_id", pa.int64()), ("n_docs", pa.int32()), ("acked_at", pa.timestamp("us", tz="UTC"))])
# A task records what it has sent after this many requests, and at its end.
RECORD_EVERY = 50
# Requests that a Python task receives at once; each has megabytes.
REQUESTS_AT_ONCE = 8
_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


@dataclass
class Delivered(WriterCommitMessage):
    """What one task has sent."""

    batches: int
    documents: int


class _Sender(DataSourceWriter):
    """Sends the requests of a task and records them in files of its own, which outlast a failure of the task or the job."""

    def __init__(self, send: Callable[[str], None], acks_path: str):
        self.send, self.acks_path = send, acks_path.rstrip("/")

    def write(self, iterator: Iterator[Row]) -> Delivered:
        sent: list[tuple[int, int, dt.datetime]] = []
        done = Delivered(0, 0)
        try:
            for row in iterator:
                self.send(row["body"])
                sent.append((row["batch_id"], row["n_docs"], dt.datetime.now(dt.timezone.utc)))
                done.batches, done.documents = done.batches + 1, done.documents + row["n_docs"]
                if len(sent) == RECORD_EVERY:
                    self.record(sent)
                    sent = []
        finally:
            if sent:
                self.record(sent)
        return done

    def record(self, sent: list[tuple[int, int, dt.datetime]]) -> None:
        """Write a file of acknowledgements under a hidden name and show it when it is complete."""
        system, folder = locate(self.acks_path)
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.parquet"
        table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*sent), _ACKS)], schema=_ACKS)
        with system.open_output_stream(posixpath.join(folder, f"_{name}")) as out:
            pq.write_table(table, out)
        system.move(posixpath.join(folder, f"_{name}"), posixpath.join(folder, name))


def acknowledged(spark: SparkSession, acks_path: str) -> DataFrame:
    if path_exists(spark, acks_path):
        return spark.read.schema(ACK_SCHEMA).parquet(acks_path)
    return spark.createDataFrame([], ACK_SCHEMA)


def deliver(batches: DataFrame, send: Callable[[str], None], acks_path: str) -> None:
    """Send every stored batch that is not yet acknowledged, in one job.

    `batches` should be a stored table (see `write_bulk`), so that batch ids are the same on every run. Tasks record in `acks_path` what
    they have sent, also when the job fails later. So a stop loses the record of at most RECORD_EVERY requests per task in flight;
    these are sent again on the next run. `send` must raise on failure; a resent body indexes the same ids again and changes nothing.
    """
    spark = batches.sparkSession

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return "bulk-delivery"

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
            return _Sender(send, acks_path)

    spark.dataSource.register(Delivery)
    # The ids are broadcast, one for up to a thousand documents, so that the bodies are not shuffled.
    done = F.broadcast(acknowledged(spark, acks_path).select("batch_id").distinct())
    pending = batches.join(done, "batch_id", "left_anti").select("batch_id", "n_docs", "body")
    before = spark.conf.get(_AT_ONCE)
    spark.conf.set(_AT_ONCE, REQUESTS_AT_ONCE)
    try:
        pending.write.format(Delivery.name()).mode("append").save()
    finally:
        spark.conf.set(_AT_ONCE, before)
