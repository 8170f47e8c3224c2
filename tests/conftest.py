"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from bankfolio.session import GROUP_ROWS_SETTING
from tests.odd_bank import write_edge_case_bank
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparison")

_QUICK_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
TINY_TASKS = {
    GROUP_ROWS_SETTING: 30,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Disable the optimising JIT and call-site capture to speed up thousands of tiny Spark jobs.
        .config("spark.driver.extraJavaOptions", _QUICK_JVM)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving to expose jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(settings):
    """Lower the per-task row threshold to 30 so that small tables use the large-scale plans."""
    settings(TINY_TASKS)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_bank() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_bank() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory) -> str:
    return write_edge_case_bank(tmp_path_factory.mktemp("odd_bank"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_bank"))
