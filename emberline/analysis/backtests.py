"""Backtest the monitor against recorded shutdowns, for both recall and precision."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import is_thermal
from emberline.functions.times import MICROSECOND, is_gap_below, gap_us
from emberline.operators.folds import min_fold, count_fold
from emberline.operators.ranges import as_of_join, aggregate_trailing_window
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import EVENT_ORDER, RACK
from emberline.workspace import materialized

# A warning counts as predicting a shutdown if it precedes it by at most this long.
MAX_LEAD_TIME = timedelta(seconds=120)


def backtest_shutdowns(
    warnings: DataFrame, shutdowns: DataFrame, max_lead: timedelta = MAX_LEAD_TIME
) -> DataFrame:
    """Count the warnings and alerts at most `max_lead` before each shutdown.

    `lead_us` is the lead time of the earliest of those alerts.
    """
    probes = shutdowns.select(
        "rack_id",
        "cause",
        F.col("tripped_at").alias("ts"),
        F.col("shutdown_id").alias("seq"),
    )
    folds = {
        "warnings": count_fold(),
        "alerts": count_fold(F.col("is_alert")),
        "first_alert_at": min_fold(F.when(F.col("is_alert"), F.col("ts"))),
    }
    facts = materialized(warnings)
    return aggregate_trailing_window(
        probes, facts, RACK, EVENT_ORDER, max_lead + MICROSECOND, folds
    ).select(
        F.col("seq").alias("shutdown_id"),
        "rack_id",
        "cause",
        F.zeroifnull("warnings").alias("warnings"),
        F.zeroifnull("alerts").alias("alerts"),
        gap_us("first_alert_at", "ts").alias("lead_us"),
    )


def add_shutdown_labels(
    warnings: DataFrame, shutdowns: DataFrame, max_lead: timedelta = MAX_LEAD_TIME
) -> DataFrame:
    """Add `tripped`: whether the rack has a thermal shutdown at most `max_lead` after a warning."""
    thermal_shutdowns = shutdowns.where(is_thermal()).withColumn(
        "ts", F.col("tripped_at")
    )
    joined = as_of_join(
        materialized(warnings),
        thermal_shutdowns,
        RACK,
        EVENT_ORDER,
        "tripped_at",
        upcoming=True,
    )
    tripped = is_gap_below("ts", "tripped_at", max_lead + MICROSECOND)
    return joined.frame(*warnings.columns, tripped.alias("tripped"))


def compute_hit_rates(
    warnings: DataFrame,
    shutdowns: DataFrame,
    racks: DataFrame,
    max_lead: timedelta = MAX_LEAD_TIME,
) -> DataFrame:
    """Compute the share of warnings and alerts that predicted a thermal shutdown, by rack model."""
    tripped = F.col("tripped")
    is_alert = F.col("is_alert")
    labelled = with_rack_columns(
        add_shutdown_labels(warnings, shutdowns, max_lead), racks, "model"
    )
    return labelled.groupBy("model").agg(
        F.count("*").alias("warnings"),
        F.avg(tripped.cast("int")).alias("warning_hit_rate"),
        F.count_if(is_alert).alias("alerts"),
        F.avg(F.when(is_alert, tripped).cast("int")).alias("alert_hit_rate"),
    )
