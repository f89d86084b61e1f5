"""Range-partition the rows of hot keys into slices that fit one task.

A window partitioned by key sends all rows of a key to one task. Salting would destroy their
order, and time buckets fail on a burst or a stuck clock. Instead, sampling detects the keys that
would overload a task and picks evenly spaced split points in their sort order. The rows between
two split points form a slice, and windows run per key and slice. Split points never affect results.

Hot-key rows are materialized once. However many operations follow, the input is thus read three
times: once to sample the keys, once for the hot-key rows, and once for the remaining rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from emberline.workspace import materialized

# The slices of a hot key are numbered from 1. All other rows are in slice 0.
SLICE = "_slice"

# A key is hot if it has at least half the average number of rows per core. This threshold is
# clamped to the range below, or fixed by the setting, unless MAX_HEAVY_KEYS raises it.
HEAVY_ROWS_RANGE = (100_000, 10_000_000)
HEAVY_ROWS_SETTING = "spark.emberline.heavyKeyRows"

# Number of slices for the smallest hot key, and number of sampled rows per slice.
SLICES_PER_HEAVY_KEY = 4
SAMPLES_PER_SLICE = 16

# A hot key holds at least 1/MAX_HEAVY_KEYS of the rows. So regardless of input size, there are
# only about MAX_HEAVY_KEYS * SLICES_PER_HEAVY_KEY split points, and they are safe to broadcast.
MAX_HEAVY_KEYS = 16_384


@dataclass(frozen=True)
class SplitPoints:
    """The slice boundaries for hot keys.

    A position is a hash of the key followed by the order columns; keys whose hashes collide
    merely share split points. `table` has one row, with the `count` positions in a sorted array.
    `is_heavy` selects the hot-key rows, and `heavy_rows` is a materialized table of them.
    `flooded` is true if the duplicates of a single row would fill a slice.
    """

    position: Column
    is_heavy: Column
    heavy_rows: DataFrame
    table: DataFrame
    count: int
    flooded: bool

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID: for a hot key, 1 + the number of split points at or before it.

        This is a binary search with one projection per step, which Spark compiles. The split points
        come from a scalar subquery, so a task holds them once rather than once per row.
        """
        split_points = self.table.select("cuts").scalar()
        offset = F.col("_slice_passed")
        initial_values = {"_slice_position": self.position, "_slice_passed": F.lit(0)}
        search_df = self.heavy_rows.withColumns(initial_values)
        for power in reversed(range(self.count.bit_length())):
            should_advance = F.col("_slice_position") >= F.get(
                split_points, offset + (2**power - 1)
            )
            stride = F.when(should_advance, 2**power).otherwise(0)
            search_df = search_df.withColumn("_slice_passed", offset + stride)
        # The generator is an optimizer barrier that prevents inlining the steps into each other.
        sliced_df = search_df.select(
            *rows.columns, F.explode(F.array(offset + 1)).alias(SLICE)
        )
        return rows.where(~self.is_heavy).withColumn(SLICE, F.lit(0)).union(sliced_df)


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Sample `rows` and return split points for the hot keys, or None if there are none."""
    spark = rows.sparkSession
    setting = spark.conf.get(HEAVY_ROWS_SETTING, None)
    min_rows, max_rows = (int(setting), int(setting)) if setting else HEAVY_ROWS_RANGE
    # Target number of sampled rows for the smallest hot key.
    target_samples = min(SLICES_PER_HEAVY_KEY * SAMPLES_PER_SLICE, min_rows)
    fraction = target_samples / min_rows

    key_hash = (F.xxhash64(*keys) if keys else F.lit(0)).alias("_key")
    sample_size, candidate_keys = _find_hot_keys(
        rows.sample(fraction, seed=0), keys, key_hash, target_samples
    )
    half_core_load = sample_size / spark.sparkContext.defaultParallelism / 2
    hot_threshold = max(
        target_samples,
        min(half_core_load, max_rows * fraction),
        sample_size / MAX_HEAVY_KEYS,
    )
    hot_keys = [key for key in candidate_keys if key.weight >= hot_threshold]
    if not hot_keys:
        return None

    position = F.struct(key_hash, *order)
    is_hot = key_hash.isin([key.hash for key in hot_keys])
    # Parquet can skip row groups by the values of a key, but not by its hash.
    if None not in (leading_values := {key.leading for key in hot_keys}):
        is_hot &= F.col(keys[0]).isNotNull() & F.col(keys[0]).isin(leading_values)
    hot_rows = materialized(rows.where(is_hot))
    hot_sample = hot_rows.sample(fraction * target_samples / hot_threshold, seed=0)
    stride = max(1, target_samples // SLICES_PER_HEAVY_KEY)
    split_points = _select_split_points(
        hot_sample.select(position.alias("position")), stride
    )
    # Collect to the driver so that a retried task sees the same split points as its first attempt.
    arrow_table = split_points.toArrow()
    distinct_count = len(arrow_table["cuts"][0])
    selected_count = arrow_table["picked"][0].as_py()
    table = spark.createDataFrame(arrow_table, split_points.schema)
    return (
        SplitPoints(
            position,
            is_hot,
            hot_rows,
            table,
            distinct_count,
            distinct_count < selected_count,
        )
        if distinct_count
        else None
    )


def _find_hot_keys(
    sample: DataFrame, keys: Sequence[str], key_hash: Column, min_samples: int
) -> tuple[int, list[Row]]:
    """Return the sample size and each candidate hot key's `hash` and sampled row count (`weight`).

    `leading` is the value of the key's first column, if that is an integer or a string.
    """
    supports_pushdown = keys and isinstance(
        sample.schema[keys[0]].dataType, IntegralType | StringType
    )
    leading_key = F.col(keys[0]) if supports_pushdown else F.lit(None).cast("int")
    key_counts = (
        sample.select(key_hash.alias("hash"), leading_key.alias("leading"))
        .groupingSets([("hash", "leading"), ()], "hash", "leading")
        .agg(F.count("*").alias("weight"))
        .where(F.col("weight") >= min_samples)
    )
    top_counts = (
        key_counts.orderBy(F.desc("weight"), "hash").limit(MAX_HEAVY_KEYS + 1).collect()
    )
    return (top_counts[0].weight, top_counts[1:]) if top_counts else (0, [])


def _select_split_points(sample: DataFrame, stride: int) -> DataFrame:
    """Select every `stride`-th sampled position per key and return the distinct ones as `cuts`."""
    row_number = F.row_number().over(
        Window.partitionBy("position._key").orderBy("position")
    )
    selected = sample.withColumn("place", row_number).where(
        F.col("place") % stride == 0
    )
    split_points = F.sort_array(F.collect_set("position"))
    return selected.agg(split_points.alias("cuts"), F.count("*").alias("picked"))
