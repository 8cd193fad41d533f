import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sample_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="biorecords-test-"))
    yield s


@pytest.fixture(scope="session")
def base(spark, tmp_path_factory):
    """A folder with the made-up tables of `sample_tables`."""
    root = str(tmp_path_factory.mktemp("tables"))
    write_tables(spark, root)
    return root


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
