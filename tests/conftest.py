import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from boxtally.session import RECOMMENDED_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    warehouse = tempfile.mkdtemp(prefix="boxtally-warehouse-")
    session = builder.config("spark.sql.warehouse.dir", warehouse).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boxtally-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_dir() -> str | None:
    """The small tables with NULLs, repeated rows and repeated keys, if present."""
    for candidate in (os.path.join(data_root(), "odd"), os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None
