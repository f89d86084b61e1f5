"""Data quality checks for feed issues that can cause missed or false warnings."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import (
    ALLOWED_DELAY,
    POWER,
    TEMPERATURE,
    is_finite,
    is_kind,
    is_late,
    measure_for_kind,
)
from emberline.functions.times import HOUR, gap_us, period_start, shift_timestamp
from emberline.operators.folds import max_fold
from emberline.operators.runs import label_runs
from emberline.operators.timeline import Timeline
from emberline.sources.telemetry import is_event, reading_timeline

# Approximate number of distinct rows each task holds during deduplication.
ROWS_PER_TASK = 500_000


def build_quality_report(
    telemetry: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Count rows, duplicates and distinct rows failing each check, per `rack_id` (including null).

    Range partitioning by rack and `seq` co-locates duplicates and splits skewed racks, while most
    other racks stay in one partition. The partition count scales with the row count, so per-task
    memory does not grow with the table.
    """
    is_known_kind = is_kind(TEMPERATURE) | is_kind(POWER)
    other_measure = F.when(is_kind(POWER), F.col("temperature")).otherwise(
        F.col("voltage")
    )
    checks = {
        "missing_ts": F.col("ts").isNull(),
        "unknown_kind": ~is_known_kind,
        "bad_measure": is_known_kind & ~is_finite(measure_for_kind()),
        "stray_measure": is_known_kind & other_measure.isNotNull(),
        "late_rows": is_late(allowed_delay),
        "clock_ahead": F.col("ts") > F.col("arrived_at"),
    }
    bits = {name: 1 << index for index, name in enumerate(checks)}
    flags = sum(F.when(checks[name], bit).otherwise(0) for name, bit in bits.items())
    parallelism = telemetry.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(telemetry.count() / ROWS_PER_TASK))
    row_counts = (
        telemetry.select("rack_id", "seq", flags.alias("flags"))
        .repartitionByRange(num_partitions, "rack_id", "seq")
        .groupBy("rack_id", "seq", "flags")
        .count()
    )
    return row_counts.groupBy("rack_id").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.col("count") - 1).alias("repeats"),
        *[
            F.count_if(F.col("flags").bitwiseAND(bits[name]) > 0).alias(name)
            for name in checks
        ],
    )


def find_events_behind_watermark(
    telemetry: DataFrame, delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Find late events that a global watermark (max event time seen minus `delay`) would drop.

    The whole feed is treated as one sequence, which `Timeline` splits like any other skewed key.
    """
    events = telemetry.where(is_event()).select("seq", "rack_id", "ts", "arrived_at")
    watermarked = (
        Timeline.of(events, [], ["arrived_at", "seq"], has_copies=True)
        .before(latest_ts=max_fold(F.col("ts")))
        .with_columns(watermark_ts=shift_timestamp("latest_ts", -delay))
    )
    return watermarked.where(F.col("ts") <= F.col("watermark_ts")).frame(
        "seq",
        "rack_id",
        "ts",
        "watermark_ts",
        gap_us("ts", "watermark_ts").alias("behind_us"),
    )


def find_stuck_sensors(telemetry: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs of at least `min_readings` consecutive readings with the same temperature."""
    readings = reading_timeline(telemetry).lag(["previous"], ["temperature"])
    has_changed = ~F.col("temperature").eqNullSafe(F.col("previous.temperature"))
    labelled = label_runs(
        readings, has_changed, first_seq=F.col("seq"), started_at=F.col("ts")
    )
    # Most readings differ from the previous one, so only the unchanged ones need to be grouped.
    runs = (
        labelled.where(~has_changed)
        .frame()
        .groupBy("rack_id", "first_seq", "started_at")
    )
    return runs.agg(
        F.max("ts").alias("ended_at"),
        (F.count("*") + 1).alias("readings"),
        F.max("temperature").alias("temperature"),
    ).where(F.col("readings") >= min_readings)


def heavy_racks(telemetry: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find heavy hitters: racks with at least 1/`share_denominator` of an arrival hour's rows.

    Counts include duplicates and are exact: partial aggregation leaves one row per task, rack and
    hour to shuffle.
    """
    counts = (
        telemetry.where(F.col("rack_id").isNotNull())
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"), "rack_id")
        .agg(F.count("*").alias("rows_estimate"))
    )
    totals = counts.groupBy("hour_start").agg(
        F.sum("rows_estimate").alias("total_rows")
    )
    return (
        counts.join(totals, "hour_start")
        .where(F.col("rows_estimate") * share_denominator >= F.col("total_rows"))
        .select("hour_start", "rack_id", "total_rows", "rows_estimate")
    )
