"""Spark settings for the text operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from emberline.session import configured


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Make small tables span several Arrow batches, in an odd number of partitions."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, settings):
        yield
