"""Throttle a sequence so that the retained rows are a minimum interval apart."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import shift_timestamp
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.graphs import find_reachable_nodes
from emberline.operators.slicing import HEAVY_ROWS_SETTING
from emberline.operators.timeline import Timeline
from emberline.workspace import materialized

# A key with at most this many distinct timestamps is processed in a single sequential scan.
WALKED_INSTANTS = 2000


def throttle_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], min_interval: timedelta
) -> DataFrame:
    """Keep each key's first row, then every row at least `min_interval` after the last one kept.

    Each decision depends on all earlier ones, but no single task scans all rows of a hot key.
    """
    time_col = order[0]
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order)).alias("_first")
    deduplicated = materialized(
        df.groupBy(*keys, time_col).agg(first_row).select("_first.*")
    )
    hot_threshold = int(
        df.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(WALKED_INSTANTS))
    )
    hot_keys = (
        deduplicated.groupBy(*keys)
        .count()
        .where(F.col("count") > min(WALKED_INSTANTS, hot_threshold))
    )
    if hot_keys.isEmpty():
        return _throttle_by_scan(deduplicated, keys, time_col, min_interval)
    regular_rows, hot_rows = (
        deduplicated.join(hot_keys, list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    combined = _throttle_by_scan(
        regular_rows, keys, time_col, min_interval
    ).unionByName(_throttle_by_pointer_jumping(hot_rows, keys, time_col, min_interval))
    return combined.select(*df.columns)


def _throttle_by_scan(
    df: DataFrame, keys: Sequence[str], time_col: str, min_interval: timedelta
) -> DataFrame:
    def append_if_due(acc: Column, row: Column) -> Column:
        is_due = row[time_col] >= shift_timestamp(
            F.element_at(acc, -1)[time_col], min_interval
        )
        return F.when(is_due, F.array_append(acc, row)).otherwise(acc)

    sorted_rows = F.sort_array(
        F.collect_list(F.struct(time_col, F.struct("*").alias("_row")))
    )["_row"]
    grouped = df.groupBy(*keys).agg(sorted_rows.alias("_rows"))
    return grouped.select(
        F.inline(F.aggregate("_rows", F.slice("_rows", 1, 1), append_if_due))
    )


def _throttle_by_pointer_jumping(
    df: DataFrame, keys: Sequence[str], time_col: str, min_interval: timedelta
) -> DataFrame:
    """Link each timestamp to the first one at least `min_interval` later, then follow the chain."""
    # Emit each timestamp at its own time and again `min_interval` later, as a probe that sorts first.
    is_original = F.col("_own")
    points = df.select(
        *keys,
        F.col(time_col).alias("node"),
        F.explode(F.lit([False, True])).alias("_own")
    ).withColumn(
        "_at",
        F.when(is_original, F.col("node")).otherwise(
            shift_timestamp("node", min_interval)
        ),
    )
    nearest_timestamp = nearest_non_null_fold(F.when(is_original, F.col("node")))
    linked = (
        Timeline.of(points, keys, ["_at", "_own"])
        .after(next=nearest_timestamp)
        .where(~is_original)
    )
    chains = linked.before(previous=nearest_non_null_fold(F.col("node"))).frame(
        *keys, "node", "next", F.col("previous").isNull().alias("reached")
    )
    retained_timestamps = find_reachable_nodes(chains, keys).withColumnRenamed(
        "node", time_col
    )
    return df.join(retained_timestamps, [*keys, time_col], "left_semi")
