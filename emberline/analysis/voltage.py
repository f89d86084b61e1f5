"""Pattern matching on power events, which in the monitor only interrupt temperature sequences."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import POWER, is_hot, is_surge
from emberline.functions.times import is_gap_below, gap_us
from emberline.monitor import DEFAULT_RULES, Rules, warning_average
from emberline.operators.callbacks import (
    make_udf_condition,
    flat_map_matches,
    map_matches,
)
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.patterns import Pattern, find_matches, mark_matches
from emberline.sources.telemetry import EVENT_ORDER, RACK, event_timeline

# The stable voltage range, and the outer thresholds for classifying sags and spikes.
STABLE_LOW, STABLE_HIGH = 90.0, 110.0
SAG_BELOW, SPIKE_ABOVE = 80.0, 120.0


def find_surges_before_overheating(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find surges immediately followed by two hot readings, all within the warning window."""
    is_hot_reading = is_hot(rules.threshold)
    pattern = Pattern(
        {"surge": is_surge(), "first": is_hot_reading, "second": is_hot_reading},
        rules.warning_within,
    )
    events = event_timeline(telemetry, "kind", "temperature", "voltage")
    return find_matches(events, pattern, ["temperature", "voltage"]).frame(
        *RACK,
        *EVENT_ORDER,
        F.col("surge.seq").alias("surge_seq"),
        F.col("surge.ts").alias("surge_ts"),
        "surge.voltage",
        F.col("first.temperature").alias("first_temperature"),
        F.col("second.temperature").alias("second_temperature"),
    )


def find_warnings_after_surges(
    telemetry: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Match each surge to its rack's next warning in the `within` window, skipping other events."""
    events = event_timeline(
        telemetry,
        "kind",
        "temperature",
        F.when(is_surge(), F.col("voltage")).alias("surge"),
    )
    has_surge = F.col("surge").isNotNull()
    warning = F.struct(*EVENT_ORDER, warning_average().alias("average_temperature"))
    with_next_warning = (
        mark_matches(events, rules.warning_pattern, ["temperature"])
        .where(F.col("matched") | has_surge)
        .select("surge", F.when(F.col("matched"), warning).alias("own_warning"))
        .settled()
        .after(warning=nearest_non_null_fold(F.col("own_warning")))
    )
    return with_next_warning.where(
        has_surge & is_gap_below("ts", "warning.ts", within)
    ).frame(
        "rack_id",
        F.col("seq").alias("surge_seq"),
        F.col("ts").alias("surge_ts"),
        F.col("surge").alias("voltage"),
        F.col("warning.seq").alias("warning_seq"),
        "warning.average_temperature",
        gap_us("ts", "warning.ts").alias("lag_us"),
    )


def find_unstable_voltage(
    telemetry: DataFrame, within: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Classify pairs of consecutive unstable power readings.

    The condition, map and flat map steps all use Python callbacks.
    """
    unstable_condition = make_udf_condition(is_unstable, ["kind", "voltage"])
    pattern = Pattern(
        {"first": unstable_condition, "second": unstable_condition}, within
    )
    matches = find_matches(
        event_timeline(telemetry, "kind", "voltage"), pattern, ["voltage"]
    )
    key_cols = [*RACK, *EVENT_ORDER]
    swings = map_matches(
        matches.frame(*key_cols, *pattern.steps), voltage_swing, "swing DOUBLE"
    )
    findings = flat_map_matches(
        swings, voltage_findings, "finding STRING", [*key_cols, "swing"]
    )
    return findings.select(*key_cols, "finding", "swing")


def is_unstable(events: pd.DataFrame) -> pd.Series:
    """Return whether each event is a finite power reading outside the stable voltage range."""
    voltage = events["voltage"]
    is_valid_reading = (events["kind"] == POWER) & np.isfinite(voltage)
    return is_valid_reading & ~voltage.between(STABLE_LOW, STABLE_HIGH)


def voltage_swing(matches: pd.DataFrame) -> pd.DataFrame:
    """Compute the voltage change from the first to the second reading of each match."""
    return pd.DataFrame({"swing": matches["second_voltage"] - matches["first_voltage"]})


def voltage_findings(matches: pd.DataFrame) -> pd.DataFrame:
    """Return one row per match and applicable finding (sag, spike or flip)."""
    min_voltage = np.minimum(matches["first_voltage"], matches["second_voltage"])
    max_voltage = np.maximum(matches["first_voltage"], matches["second_voltage"])
    finding_masks = {
        "sag": min_voltage < SAG_BELOW,
        "spike": max_voltage > SPIKE_ABOVE,
        "flip": (min_voltage < STABLE_LOW) & (max_voltage > STABLE_HIGH),
    }
    return pd.concat(
        pd.DataFrame({"finding": finding}, index=matches.index[mask])
        for finding, mask in finding_masks.items()
    )
