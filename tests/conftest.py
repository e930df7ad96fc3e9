import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quaywork.catalog.tables import create_database
from quaywork.session import JOB_SETTINGS, settings
from tests.awkward_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quaywork-tests")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=JOB_SETTINGS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def db(spark, tmp_path) -> str:
    """Create an empty, isolated database for the test and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "warehouse"))
    return name


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice, with automatic broadcast joins enabled and disabled."""
    threshold = "10m" if request.param == "broadcast" else "-1"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> Path:
    """Run a test against the sample, edge-case and empty tables."""
    return request.getfixturevalue(request.param)
