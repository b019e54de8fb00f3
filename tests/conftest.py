"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelftrace.operators.skew import MIN_HEAVY_ROWS
from shelftrace.session import build_session
from shelftrace.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Update metrics after every task so that tests can read them immediately.
        "spark.ui.liveUpdate.period": "0",
    }
    # Use four cores and allow one retry, so that failed tasks are retried as on a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_groups_are_heavy(configure: Callable) -> None:
    """Lower the skew threshold so that small groups exercise the skew-handling code paths."""
    configure({MIN_HEAVY_ROWS: "3"})


@pytest.fixture(params=["whole", "sliced"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test with and without skew handling."""
    if request.param == "sliced":
        request.getfixturevalue("small_groups_are_heavy")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the shared sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with skew, nulls, ties and boundary values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
