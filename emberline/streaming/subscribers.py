"""Windowed aggregations over the live monitor's warnings. They do not read the raw feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import MICROSECOND, MINUTE, to_interval_string
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import EVENT_ORDER
from emberline.streaming.monitors import FLAGGED_WARNING_SCHEMA
from emberline.streaming.turns import get_published_log


def read_warning_feed(spark: SparkSession, monitor_output: str) -> DataFrame:
    """Read a running event-time monitor's warnings as a watermarked stream.

    Warnings arrive in event-time order. The monitor's heartbeats, which have a null `seq`, advance
    the watermark when there are no warnings.
    """
    feed = get_published_log(monitor_output).follow(spark, FLAGGED_WARNING_SCHEMA)
    return feed.withWatermark("ts", "1 millisecond")


def site_windows(
    warnings: DataFrame,
    racks: DataFrame,
    window_duration: timedelta = timedelta(minutes=5),
    slide_duration: timedelta = MINUTE,
) -> DataFrame:
    """Compute warning and alert counts and the peak average per site and closed sliding window."""
    aggregated = (
        with_rack_columns(warnings, racks, "site")
        .groupBy(
            "site",
            F.window(
                "ts",
                to_interval_string(window_duration),
                to_interval_string(slide_duration),
            ),
        )
        .agg(
            F.count("seq").alias("warnings"),
            F.count_if("is_alert").alias("alerts"),
            F.max("average_temperature").alias("peak_average"),
        )
    )
    return aggregated.where(F.col("warnings") > 0).select(
        "site",
        F.col("window.start").alias("window_start"),
        "warnings",
        "alerts",
        "peak_average",
    )


def warning_episodes(warnings: DataFrame, quiet: timedelta = MINUTE) -> DataFrame:
    """Sessionize each rack's warnings into episodes that close after a gap of at least `quiet`."""
    # Spark merges adjacent sessions, so shorten the window to split on a gap of exactly `quiet`.
    session_window = F.session_window("ts", to_interval_string(quiet - MICROSECOND))
    episodes = warnings.groupBy("rack_id", session_window).agg(
        F.min_by("seq", F.struct(*EVENT_ORDER)).alias("first_seq"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("seq").alias("warnings"),
        F.count_if("is_alert").alias("alerts"),
    )
    return episodes.where(F.col("warnings") > 0).drop("session_window")
