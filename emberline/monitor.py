"""Warning and alert patterns for the rack monitor.

Two consecutive hot readings raise a warning with their mean temperature. A warning is also an alert
if the rack's previous warning is recent and has a lower mean. Shared by batch and streaming jobs.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import HOT_TEMPERATURE, below, is_hot, pair_average
from emberline.functions.times import is_gap_below
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.patterns import Pattern, find_matches, mark_matches
from emberline.operators.timeline import Timeline
from emberline.sources.telemetry import event_timeline

WARNING, ALERT = "warning", "alert"

ALERT_COLUMNS = ("rack_id", "ts", "seq")
WARNING_COLUMNS = (*ALERT_COLUMNS, "average_temperature")
ALERT_SCHEMA = "rack_id BIGINT, ts TIMESTAMP, seq BIGINT"
WARNING_SCHEMA = f"{ALERT_SCHEMA}, average_temperature DOUBLE"

# A warning starts a new episode if its rack has had no warnings for at least this long.
ONSET_QUIET_PERIOD = timedelta(seconds=120)


@dataclass(frozen=True)
class Rules:
    """Monitor settings. The threshold is inclusive and both time bounds are exclusive.

    Pass a Column as `threshold` to use a per-event threshold.
    """

    threshold: float | Column = HOT_TEMPERATURE
    warning_within: timedelta = timedelta(seconds=10)
    alert_within: timedelta = timedelta(seconds=20)

    def __post_init__(self) -> None:
        if min(self.warning_within, self.alert_within) <= timedelta(0):
            raise ValueError("both time bounds must be positive")

    @property
    def reach(self) -> timedelta:
        """How long an event can affect later warnings and alerts."""
        return self.warning_within + self.alert_within

    @property
    def warning_pattern(self) -> Pattern:
        """The pattern matching two consecutive hot events, `first` and `second`."""
        hot_condition = is_hot(self.threshold)
        return Pattern(
            {"first": hot_condition, "second": hot_condition}, self.warning_within
        )

    @property
    def alert_pattern(self) -> Pattern:
        """The pattern matching two consecutive warnings, `earlier` and `later`."""
        return Pattern({"earlier": None, "later": None}, self.alert_within)


DEFAULT_RULES = Rules()


def warning_average() -> Column:
    """Return the mean temperature of a warning pattern match."""
    return pair_average(F.col("first.temperature"), F.col("second.temperature"))


def is_rising() -> Column:
    """Return whether the mean temperature strictly increased in an alert pattern match."""
    return below(
        F.col("earlier.average_temperature"), F.col("later.average_temperature")
    )


def build_monitor_timeline(telemetry: DataFrame) -> Timeline:
    """Build a per-rack event timeline with the columns the monitor needs."""
    return event_timeline(telemetry, "kind", "temperature")


def find_warnings(
    events: Timeline, rules: Rules, *extra_cols: Column | str
) -> Timeline:
    """Return a warning at each match's second event, with `average_temperature` and `extra_cols`.

    `extra_cols` can reference the second event's columns and the `first` and `second` structs.
    """
    pairs = find_matches(events, rules.warning_pattern, capture=["temperature"])
    return pairs.select(warning_average().alias("average_temperature"), *extra_cols)


def flag_alerts(warnings: Timeline, rules: Rules) -> Timeline:
    """Add an `is_alert` flag to each warning."""
    pairs = mark_matches(
        warnings.settled(), rules.alert_pattern, capture=["average_temperature"]
    )
    return pairs.select(
        *warnings.payload, (F.col("matched") & is_rising()).alias("is_alert")
    )


def flag_events(events: Timeline, rules: Rules) -> Timeline:
    """Add `is_warning` and `is_alert` flags to every event without dropping any rows."""
    warning = F.struct("ts", warning_average().alias("average_temperature"))
    paired = (
        mark_matches(events, rules.warning_pattern, capture=["temperature"])
        .select(*events.payload, F.when(F.col("matched"), warning).alias("later"))
        .before(earlier=nearest_non_null_fold(F.col("later")))
    )
    is_alert = is_gap_below("earlier.ts", "later.ts", rules.alert_within) & is_rising()
    is_warning = F.col("later").isNotNull().alias("is_warning")
    return paired.select(*events.payload, is_warning, is_alert.alias("is_alert"))


def find_onsets(
    warnings: Timeline, quiet_period: timedelta = ONSET_QUIET_PERIOD
) -> Timeline:
    """Return each rack's first warning and those at least `quiet_period` after the previous one."""
    with_previous = warnings.settled().lag(["previous"], ["ts"])
    return with_previous.where(~is_gap_below("previous.ts", "ts", quiet_period)).select(
        *warnings.payload
    )


def monitor(telemetry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all warnings in raw telemetry: rack_id, ts, seq, average_temperature and is_alert."""
    return flag_alerts(
        find_warnings(build_monitor_timeline(telemetry), rules), rules
    ).frame()


def to_records(warnings: DataFrame) -> DataFrame:
    """Return one row per warning and an additional row per alert, identified by `record_type`."""
    warning_and_alert = F.lit([WARNING, ALERT])
    warning_only = F.lit([WARNING])
    record_types = F.when(F.col("is_alert"), warning_and_alert).otherwise(warning_only)
    average = F.when(F.col("record_type") == WARNING, F.col("average_temperature"))
    records = warnings.select(
        F.explode(record_types).alias("record_type"), *WARNING_COLUMNS
    )
    return records.withColumn("average_temperature", average)
