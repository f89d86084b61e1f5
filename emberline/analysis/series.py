"""Per-rack time series analysis: event numbering, aggregation, resampling and integration."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import (
    HOT_TEMPERATURE,
    finite_temperature,
    finite_voltage,
)
from emberline.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    is_gap_below,
    gap_us,
    to_micros,
    period_index,
    period_start,
    shift_timestamp,
)
from emberline.operators.folds import nearest_non_null_fold, count_fold
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import (
    EVENT_ORDER,
    deduplicate_events,
    event_timeline,
    is_event,
    is_reading,
    reading_timeline,
)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_timestamped_measure(measure: Column) -> Column:
    """Build a (ts, seq, value) struct, or null if `measure` is null. `max` selects the latest."""
    return F.when(measure.isNotNull(), F.struct(*EVENT_ORDER, measure.alias("value")))


def number_events(telemetry: DataFrame) -> DataFrame:
    """Number the events per rack, adding the previous event's seq and the time elapsed since it."""
    with_previous = event_timeline(telemetry).before(
        earlier=count_fold(),
        previous_seq=nearest_non_null_fold(F.col("seq")),
        previous_ts=nearest_non_null_fold(F.col("ts")),
    )
    return with_previous.frame(
        "seq",
        "rack_id",
        "ts",
        (F.zeroifnull("earlier") + 1).alias("event_no"),
        "previous_seq",
        gap_us("previous_ts", "ts").alias("gap_us"),
    )


def compute_minute_stats(
    telemetry: DataFrame, threshold: float = HOT_TEMPERATURE
) -> DataFrame:
    """Aggregate counts, temperature and voltage for each rack and minute that has events."""
    events = deduplicate_events(
        telemetry,
        "rack_id",
        "ts",
        finite_temperature().alias("temperature"),
        finite_voltage().alias("voltage"),
    )
    return events.groupBy(
        "rack_id", period_start("ts", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("event_count"),
        F.count("temperature").alias("readings"),
        F.count_if(F.col("temperature") >= threshold).alias("hot_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.max(build_timestamped_measure(F.col("temperature")))["value"].alias(
            "last_temperature"
        ),
        F.avg("voltage").alias("mean_voltage"),
    )


def resample_to_grid(
    telemetry: DataFrame,
    step: timedelta = timedelta(seconds=10),
    stale_after: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Forward-fill each rack's temperature and voltage to every multiple of `step` until stale.

    Only the latest value at or before a grid point can appear in the output, so events are reduced
    to those values first. Each is then exploded to the few grid points where it is not yet stale.
    """
    measures = {"temperature": finite_temperature(), "voltage": finite_voltage()}
    next_tick = period_index(shift_timestamp("ts", step - MICROSECOND), step)
    latest_per_tick = (
        telemetry.where(is_event() & F.coalesce(*measures.values()).isNotNull())
        .groupBy("rack_id", next_tick.alias("tick"))
        .agg(
            *[
                F.max(build_timestamped_measure(measure)).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    ticks = F.sequence("tick", F.col("tick") + (stale_after - MICROSECOND) // step)
    candidates = latest_per_tick.withColumn("shown", F.explode(ticks)).withColumn(
        "grid_ts", F.timestamp_micros(F.col("shown") * to_micros(step))
    )

    def get_latest_fresh_value(name: str) -> Column:
        is_fresh = is_gap_below(f"{name}.ts", "grid_ts", stale_after)
        return F.max_by(f"{name}.value", F.when(is_fresh, F.col("tick"))).alias(name)

    grid = candidates.groupBy("rack_id", "grid_ts").agg(
        *map(get_latest_fresh_value, measures)
    )
    return grid.dropna(how="all", subset=list(measures))


def time_above_threshold(
    telemetry: DataFrame,
    threshold: float = HOT_TEMPERATURE,
    max_hold: timedelta = MINUTE,
) -> DataFrame:
    """Compute time covered, time at or above `threshold` and degree-seconds per rack and hour.

    Each reading is carried forward until the next one, for at most `max_hold`.
    """
    intervals = reading_timeline(telemetry).after(
        next_ts=nearest_non_null_fold(F.col("ts"))
    )
    intervals = intervals.with_columns(
        until=F.least("next_ts", shift_timestamp("ts", max_hold))
    ).frame()
    hours = F.sequence(period_index("ts", HOUR), period_index("until", HOUR))
    hour_end = shift_timestamp("hour_start", HOUR)
    overlap_us = gap_us(F.greatest("ts", "hour_start"), F.least("until", hour_end))
    hourly_intervals = (
        intervals.withColumn("hour", F.explode(hours))
        .withColumn("hour_start", F.timestamp_micros(F.col("hour") * to_micros(HOUR)))
        .withColumn("held_us", overlap_us)
        .where(F.col("held_us") > 0)
    )
    hot_us = F.when(F.col("temperature") >= threshold, F.col("held_us"))
    degree_seconds = (F.col("temperature") - threshold) * (hot_us / to_micros(SECOND))
    return hourly_intervals.groupBy("rack_id", "hour_start").agg(
        F.sum("held_us").alias("covered_us"),
        F.zeroifnull(F.sum(hot_us)).alias("hot_us"),
        F.zeroifnull(F.sum(degree_seconds)).alias("degree_seconds"),
    )


def compute_temperature_quantiles(telemetry: DataFrame, racks: DataFrame) -> DataFrame:
    """Compute the reading count and approximate temperature percentiles per rack model and hour."""
    readings = deduplicate_events(
        telemetry.where(is_reading()),
        "rack_id",
        "temperature",
        period_start("ts", HOUR).alias("hour_start"),
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "temperature", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        with_rack_columns(readings, racks, "model")
        .groupBy("model", "hour_start")
        .agg(
            F.count("*").alias("readings"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
