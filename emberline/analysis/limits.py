"""Per-rack thresholds that operators set and change over time."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import HOT_TEMPERATURE
from emberline.monitor import DEFAULT_RULES, Rules, find_warnings
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.ranges import as_of_join
from emberline.operators.timeline import Timeline
from emberline.sources.telemetry import EVENT_ORDER, RACK, is_event

HISTORY_SCHEMA = "rack_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, threshold DOUBLE, change_id BIGINT"


def get_effective_changes(
    changes: DataFrame, default: float = HOT_TEMPERATURE
) -> DataFrame:
    """Return the latest change per rack and `valid_from`. Null or NaN thresholds use `default`."""
    threshold = F.coalesce(F.nanvl("threshold", F.lit(default)), F.lit(default))
    return changes.groupBy("rack_id", "valid_from").agg(
        F.max_by(threshold, "change_id").alias("threshold"),
        F.max("change_id").alias("change_id"),
    )


def build_limit_history(
    changes: DataFrame, default: float = HOT_TEMPERATURE
) -> DataFrame:
    """Build the SCD Type 2 threshold history. No-op changes do not start a new interval."""
    timeline = Timeline.of(
        get_effective_changes(changes, default), RACK, ["valid_from"]
    )
    intervals = (
        timeline.lag(["previous"], ["threshold"])
        .where(~F.col("threshold").eqNullSafe(F.col("previous.threshold")))
        .after(valid_to=nearest_non_null_fold(F.col("valid_from")))
    )
    return intervals.frame(
        "rack_id", "valid_from", "valid_to", "threshold", "change_id"
    )


def find_limit_warnings(
    telemetry: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> Timeline:
    """Find warnings using each rack's `threshold` as of the event time.

    Falls back to `rules.threshold` when no change is in effect.
    """
    events = telemetry.where(is_event()).select(
        *RACK, *EVENT_ORDER, "kind", "temperature"
    )
    thresholds = get_effective_changes(changes, rules.threshold).withColumnRenamed(
        "valid_from", "ts"
    )
    joined = as_of_join(
        events, thresholds, RACK, EVENT_ORDER, "threshold"
    ).with_columns(threshold=F.coalesce("threshold", F.lit(rules.threshold)))
    return find_warnings(
        joined, replace(rules, threshold=F.col("threshold")), "threshold"
    )
