"""Shared test fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from emberline.operators.slicing import HEAVY_ROWS_SETTING
from emberline.session import build_session, configured
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session with task retries and a non-UTC zone to expose time zone bugs."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("emberline-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Lower the skewed-key threshold so that even small tables are sliced."""
    with configured(spark, {HEAVY_ROWS_SETTING: "24"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with one night of telemetry from about 200 racks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory of edge cases: ties, boundary values and dirty data."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
