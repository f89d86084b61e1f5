"""Analyze the monitor's warnings and alerts: source readings, recovery, escalation and muting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import below, finite_temperature
from emberline.functions.times import MINUTE, is_gap_below, gap_us
from emberline.monitor import (
    ALERT_COLUMNS,
    DEFAULT_RULES,
    Rules,
    find_warnings,
    flag_alerts,
    is_rising,
    monitor,
    build_monitor_timeline,
    warning_average,
)
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.patterns import Pattern, find_matches, mark_matches
from emberline.operators.ranges import min_over_covering_intervals
from emberline.operators.timeline import Timeline
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import EVENT_ORDER, RACK
from emberline.workspace import materialized


def pair_consecutive_warnings(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pair each warning with its rack's previous one within the alert window, and add `trend`."""
    warnings = find_warnings(build_monitor_timeline(telemetry), rules).settled()
    first = F.col("earlier.average_temperature")
    second = F.col("later.average_temperature")
    trend = (
        F.when(is_rising(), "rising")
        .when(below(second, first), "falling")
        .otherwise("level")
    )
    return find_matches(warnings, rules.alert_pattern).frame(
        *ALERT_COLUMNS,
        F.col("earlier.ts").alias("first_ts"),
        F.col("earlier.seq").alias("first_seq"),
        first.alias("first_average"),
        second.alias("second_average"),
        trend.alias("trend"),
    )


def get_alert_readings(telemetry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each alert's source readings: four, or three if its two warnings share one."""
    warnings = find_warnings(
        build_monitor_timeline(telemetry), rules, "first", "second"
    ).settled()
    alerts = find_matches(warnings, rules.alert_pattern).where(is_rising())
    readings = F.array("earlier.first", "earlier.second", "later.first", "later.second")
    exploded = alerts.frame(
        "rack_id",
        F.col("seq").alias("alert_seq"),
        F.posexplode(F.array_distinct(readings)).alias("index", "reading"),
    )
    reading_no = (F.col("index") + 1).alias("reading_no")
    return exploded.select(
        "alert_seq",
        reading_no,
        "rack_id",
        "reading.seq",
        "reading.ts",
        "reading.temperature",
    )


def find_alert_recoveries(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES, deadline: timedelta = MINUTE
) -> DataFrame:
    """Match each alert to its rack's next reading below the threshold.

    The alert is `overdue` unless that reading occurs less than `deadline` after it.
    """
    is_cool = below(finite_temperature(), rules.threshold)
    warnings = (
        mark_matches(
            build_monitor_timeline(telemetry), rules.warning_pattern, ["temperature"]
        )
        .where(F.col("matched") | is_cool)
        .select("matched", warning_average().alias("average_temperature"))
        .after(
            recovery=nearest_non_null_fold(
                F.when(~F.col("matched"), F.struct(*EVENT_ORDER))
            )
        )
        .where("matched")
        .select("average_temperature", "recovery")
    )
    alerts = flag_alerts(warnings, rules).where("is_alert")
    return alerts.frame(
        *ALERT_COLUMNS,
        F.col("recovery.seq").alias("recovery_seq"),
        gap_us("ts", "recovery.ts").alias("recovery_us"),
        (~is_gap_below("ts", "recovery.ts", deadline)).alias("overdue"),
    )


def find_alert_escalations(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES, within: timedelta = MINUTE
) -> DataFrame:
    """Find three consecutive alerts on a rack `within` a time limit, with their overall `rise`."""
    alerts = flag_alerts(
        find_warnings(build_monitor_timeline(telemetry), rules), rules
    ).where("is_alert")
    pattern = Pattern({"first": None, "second": None, "third": None}, within)
    rise = F.col("third.average_temperature") - F.col("first.average_temperature")
    return find_matches(alerts, pattern, ["average_temperature"]).frame(
        *ALERT_COLUMNS, F.col("first.seq").alias("first_seq"), rise.alias("rise")
    )


def find_aisle_alert_pairs(
    telemetry: DataFrame,
    racks: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: timedelta = MINUTE,
) -> DataFrame:
    """Find consecutive alerts in an aisle that come from different racks `within` a time limit."""
    aisle_alerts = with_rack_columns(_get_alerts(telemetry, rules), racks, "aisle_id")
    aisle_alerts = materialized(aisle_alerts.dropna(subset="aisle_id"))
    by_aisle = Timeline.of(aisle_alerts, ["aisle_id"], EVENT_ORDER)
    pairs = find_matches(by_aisle, Pattern({"first": None, "second": None}, within))
    return pairs.where(F.col("first.rack_id") != F.col("rack_id")).frame(
        "aisle_id",
        *ALERT_COLUMNS,
        F.col("first.rack_id").alias("first_rack_id"),
        F.col("first.seq").alias("first_seq"),
    )


def flag_muted_alerts(
    telemetry: DataFrame, maintenance: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all alerts, flagging those inside a maintenance window as `muted`.

    If several windows cover an alert, the lowest `window_id` is reported.
    """
    alerts = min_over_covering_intervals(
        _get_alerts(telemetry, rules),
        maintenance,
        RACK,
        "ts",
        ("starts_at", "ends_at"),
        "window_id",
    )
    is_muted = F.col("window_id").isNotNull()
    return alerts.select(*ALERT_COLUMNS, is_muted.alias("muted"), "window_id")


def _get_alerts(telemetry: DataFrame, rules: Rules) -> DataFrame:
    return monitor(telemetry, rules).where("is_alert").select(*ALERT_COLUMNS)
