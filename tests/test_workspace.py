"""Test that intermediate tables are materialized in the shared directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from emberline.operators.graphs import shortest_paths
from emberline.workspace import (
    CHECKPOINT_SETTING,
    materialized,
    scratch,
    get_shared_root,
)


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_removes_only_tables_materialized_in_its_scope(spark):
    persistent_dir = get_input_dir(materialized(spark.range(3)))
    with scratch(spark):
        temp_dir = get_input_dir(materialized(spark.range(3)))
        assert temp_dir.is_relative_to(urlparse(get_shared_root(spark)).path)
    assert persistent_dir.exists()
    assert not temp_dir.exists()


def test_iterative_algorithm_cleans_up_intermediate_tables(spark):
    edges_df = spark.range(5).selectExpr("id AS src", "id + 1 AS dst", "1 AS length")
    with scratch(spark):
        result_dir = get_input_dir(
            shortest_paths(spark.range(1).toDF("node"), edges_df)
        )
        assert list(result_dir.parent.iterdir()) == [result_dir]


def test_cluster_requires_configured_shared_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_root(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_root(mock_spark) == "hdfs:///shared"
