import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


def build_session() -> SparkSession:
    """The local test session, with a checkpoint folder when none is configured."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linkrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="linkrank-test-ck-"))
    return session


@pytest.fixture(scope="session")
def spark():
    yield build_session()


@pytest.fixture()
def tmp_out(tmp_path):
    """A fresh folder path for a test's output (not created)."""
    return str(tmp_path / "out")
