"""Test that slicing distributes heavy (skewed) keys evenly without changing results."""

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberline.operators import slicing
from emberline.operators.folds import (
    max_fold,
    min_fold,
    nearest_non_null_fold,
    count_fold,
    sum_fold,
)
from emberline.operators.slicing import SLICE, find_split_points
from emberline.operators.timeline import Timeline

KEYS, ORDER = ["key"], ["time", "id"]


@pytest.fixture
def window(spark):
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


@pytest.fixture
def rows(spark):
    """Create rows with two heavy keys (one null), many light keys, tied times and sparse values."""
    return spark.range(1500).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'heavy' WHEN id % 3 = 1 THEN string(id % 200) END AS key",
        "nullif(hash(id) % 20, 0) AS time",
        "id",
        "if(hash(id, 1) % 15 = 0, hash(id, 2) % 100, NULL) AS value",
    )


def assert_rows_equal(actual_df, expected_df):
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def get_slice_sizes(timeline: Timeline) -> list[int]:
    return [
        row["count"]
        for row in timeline.rows.groupBy(*timeline.keys, SLICE).count().collect()
    ]


@pytest.mark.parametrize("kept", ["true", "value IS NOT NULL"])
def test_lag_spans_short_and_empty_slices(sliced, rows, window, kept):
    timeline = Timeline.of(rows.union(rows), KEYS, ORDER, has_copies=True)
    assert timeline.cuts.count > 50
    lagged = timeline.where(kept).lag(["one", "two", "three"], ["id"])
    expected_df = rows.where(kept).select(
        "id", *[F.lag("id", offset).over(window) for offset in (1, 2, 3)]
    )
    lagged_ids = [F.col(name)["id"] for name in ("one", "two", "three")]
    assert_rows_equal(lagged.frame("id", *lagged_ids), expected_df)


@pytest.mark.parametrize("backward", [False, True])
def test_folds_match_native_window_aggregates(sliced, rows, window, backward):
    timeline = Timeline.of(rows.union(rows), KEYS, ORDER, has_copies=True)
    value = F.col("value")
    folds = {
        "n": count_fold(),
        "sum": sum_fold(value),
        "min": min_fold(value),
        "max": max_fold(value),
    }
    aggregated = (timeline.after if backward else timeline.before)(
        **folds, near=nearest_non_null_fold(value)
    )

    bounds = (
        (1, Window.unboundedFollowing) if backward else (Window.unboundedPreceding, -1)
    )
    nearest_non_null = (F.first if backward else F.last)(value, True)
    native_aggs = [
        F.sum(F.lit(1)),
        F.sum(value),
        F.min(value),
        F.max(value),
        nearest_non_null,
    ]
    expected_df = rows.select(
        "id", *[agg.over(window.rowsBetween(*bounds)) for agg in native_aggs]
    )
    assert_rows_equal(aggregated.frame("id", *folds, "near"), expected_df)


def test_results_are_unchanged_by_task_retries(sliced, rows, window):
    @F.pandas_udf("long")
    def fail_first_attempt(ids: pd.Series) -> pd.Series:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return ids

    flaky_df = rows.repartition(2).withColumn("id", fail_first_attempt("id"))
    lagged = Timeline.of(flaky_df, KEYS, ORDER).lag(["previous"], ["id"])
    expected_df = rows.select("id", F.lag("id").over(window))
    assert_rows_equal(lagged.frame("id", F.col("previous")["id"]), expected_df)


def test_heavy_key_filter_is_pushed_down_and_input_is_scanned_once(spark, tmp_path):
    skewed_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "id"
    )
    skewed_df.write.parquet(str(tmp_path / "input"))
    df = spark.read.parquet(str(tmp_path / "input"))
    timeline = Timeline.of(df, KEYS, ["id"])
    result_df = (
        timeline.lag(["previous"], ["id"])
        .before(earlier=count_fold())
        .after(later=count_fold())
        .frame()
    )

    filter_plan = (
        df.where(timeline.cuts.is_heavy)._jdf.queryExecution().executedPlan().toString()
    )
    assert "EqualTo(key,-1)" in filter_plan
    leaves = result_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    relations = [
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    ]
    assert sum("/input/" in relation.inputFiles()[0] for relation in relations) == 1


def test_light_keys_are_not_split(spark):
    assert (
        find_split_points(
            spark.range(900_000).selectExpr("id % 50 AS key", "id"), KEYS, ["id"]
        )
        is None
    )


def test_heavy_key_with_identical_timestamps_is_split(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "0 AS time", "id"
    )
    assert max(get_slice_sizes(Timeline.of(df, KEYS, ORDER))) < 100_000


def test_duplicates_are_removed_before_slicing(spark):
    df = spark.range(900_000).selectExpr(
        "1 AS key", "0 AS time", "if(id % 3 = 0, 0, id) AS id"
    )
    sizes = get_slice_sizes(Timeline.of(df, KEYS, ORDER, has_copies=True))
    assert sum(sizes) == 600_001
    assert max(sizes) < 100_000


def test_scales_to_tens_of_thousands_of_slices(spark, sliced):
    timeline = Timeline.of(
        spark.range(150_000).selectExpr("1 AS key", "id"), KEYS, ["id"]
    )
    assert timeline.cuts.count > 20_000
    result_df = timeline.lag(["previous"], ["id"]).before(earlier=count_fold()).frame()
    assert result_df.where("previous.id = id - 1 AND earlier = id").count() == 149_999


def test_split_point_count_is_bounded_regardless_of_input_size(
    spark, sliced, monkeypatch
):
    monkeypatch.setattr(slicing, "MAX_HEAVY_KEYS", 10)
    split_points = find_split_points(spark.range(200_000), [], ["id"])
    assert 0 < split_points.count < 2 * 10 * slicing.SLICES_PER_HEAVY_KEY
