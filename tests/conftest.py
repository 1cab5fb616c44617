"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linemill.runtime.session import build_local_session
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import LARGE_DATA_SETTINGS, session_settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a DST time zone to catch results that depend on the time zone."""
    session = build_local_session(
        cores=8,
        memory="6g",
        conf={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting and treat any key with more than two rows as a hot key."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default and the large-data settings."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a small, realistic sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with the edge-case tables."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES, copies=True
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
