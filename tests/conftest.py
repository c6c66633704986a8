import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are converted in the process time zone; the tests state them in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    checkpoints = tempfile.mkdtemp(prefix="wxspark-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wxspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def work(tmp_path) -> str:
    return str(tmp_path)
