"""Learn a threshold for each rack model from its historical temperatures."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import HOT_TEMPERATURE
from emberline.functions.times import timestamp_literal
from emberline.monitor import ALERT_COLUMNS, DEFAULT_RULES, Rules, find_warnings
from emberline.operators.joins import lookup_join
from emberline.operators.ranks import order_statistic
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import deduplicate_events, event_timeline, is_reading


def learn_thresholds(
    history: DataFrame, racks: DataFrame, percentile: int = 90, min_readings: int = 50
) -> DataFrame:
    """Return each rack model's reading count and exact `percentile` temperature as its threshold.

    Models with fewer than `min_readings` readings fall back to `HOT_TEMPERATURE`.
    """

    def nearest_rank(reading_count: Column) -> Column:
        return F.call_function("div", reading_count * percentile + 99, F.lit(100))

    readings = deduplicate_events(history.where(is_reading()), "rack_id", "temperature")
    readings_with_model = with_rack_columns(readings, racks, "model")
    percentiles = order_statistic(
        readings_with_model, ["model"], "temperature", nearest_rank
    )
    count = F.col("group_size")
    threshold = F.when(count >= min_readings, F.col("temperature")).otherwise(
        HOT_TEMPERATURE
    )
    return percentiles.select(
        "model", count.alias("readings"), threshold.alias("threshold")
    )


def find_warnings_by_model(
    telemetry: DataFrame,
    racks: DataFrame,
    thresholds: DataFrame,
    start: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find warnings from `start` on using per-model thresholds, defaulting to `rules.threshold`.

    Pairs are first matched at the minimum threshold, so only candidates need the rack model join.
    """
    (min_threshold,) = thresholds.agg(
        F.least(F.min("threshold"), F.lit(rules.threshold))
    ).first()
    input_events = telemetry.where(
        F.col("ts") > timestamp_literal(start - rules.warning_within)
    )
    min_temperature = F.least("first.temperature", "second.temperature").alias("cooler")
    candidates = find_warnings(
        event_timeline(input_events, "kind", "temperature"),
        replace(rules, threshold=min_threshold),
        min_temperature,
    ).where(F.col("ts") >= timestamp_literal(start))

    candidates_with_model = with_rack_columns(candidates.frame(), racks, "model")
    joined = lookup_join(candidates_with_model, thresholds, ["model"], "left").fillna(
        {"threshold": rules.threshold}
    )
    return joined.where(F.col("cooler") >= F.col("threshold")).select(
        *ALERT_COLUMNS, "model", "threshold", "average_temperature"
    )
