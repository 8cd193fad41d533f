"""Session helpers: a local session for development, and the shared work folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders that this process has written copies to.
_stored: list[str] = []


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session with AQE on, the UI off and UTC as the session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("biorecords")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    When the setting is absent on a local session a fresh folder is made for
    it; a cluster session must name a shared folder, since a machine-local one
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster session")
        conf = tempfile.mkdtemp(prefix="biorecords-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (shared storage, not the driver's disk)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a directory on its file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, folder: str, folders: bool = False) -> list[str]:
    """Sorted names of the files, or of the folders, right inside `folder`."""
    p = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(f.getPath().getName() for f in found if f.isDirectory() == folders)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, such as a descriptor, from the driver to any storage."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark._jsc.hadoopConfiguration()).create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small file, such as a descriptor, as text."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    source = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def local_path(path: str) -> str:
    """A `file:` URI or plain path as a local path, for tasks that open files directly."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.path.abspath(path)


def materialize(df):
    """Write `df` as Parquet to the shared checkpoint folder and continue from the written copy.

    Cuts the lineage, so later branches read the stored rows instead of
    recomputing them, and the copy survives the loss of any executor. Readers
    take only the columns they need, and the planner knows the copy's size.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stored")
    df.write.parquet(path)
    _stored.append(path)
    return spark.read.schema(df.schema).parquet(path)


def delete_stored(spark: SparkSession) -> None:
    """Delete the copies that `materialize` has made in this process; DataFrames that read them stop working."""
    while _stored:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
