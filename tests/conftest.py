import os

import pytest

from tests.datasets import write_edge_case_dataset, write_dataset
from tests.support import (
    NON_UTC_TIMEZONE_CONF,
    FORCE_SKEW_HANDLING_CONF,
    session_settings,
)
from tierworks import Lakehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def split_small_keys(spark):
    """Lower the hot key threshold to a few rows and force shuffle joins to simulate large tables."""
    with session_settings(spark, FORCE_SKEW_HANDLING_CONF):
        yield


@pytest.fixture
def far_from_utc(spark):
    with session_settings(spark, NON_UTC_TIMEZONE_CONF):
        yield


@pytest.fixture
def many_small_tasks(spark):
    """Split small shuffles and files across multiple partitions to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with session_settings(spark, settings):
        yield
