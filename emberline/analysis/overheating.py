"""Overheating patterns not covered by the monitor's rule of two consecutive readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import HOT_TEMPERATURE, POWER, is_hot, is_kind
from emberline.functions.times import MINUTE, is_gap_below
from emberline.monitor import (
    DEFAULT_RULES,
    Rules,
    build_monitor_timeline,
    warning_average,
)
from emberline.operators.folds import min_fold, count_fold
from emberline.operators.patterns import find_matches, mark_matches
from emberline.operators.ranges import aggregate_trailing_window
from emberline.operators.ranks import with_row_number
from emberline.operators.runs import label_runs, number_within_runs
from emberline.operators.timeline import Timeline
from emberline.sources.telemetry import (
    EVENT_ORDER,
    RACK,
    is_event,
    is_reading,
    reading_timeline,
)


def find_relaxed_warnings(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find warnings, allowing power events between the two readings (counted in `skipped`)."""
    events = with_row_number(build_monitor_timeline(telemetry), "event_no").where(
        ~is_kind(POWER)
    )
    pairs = find_matches(
        events, rules.warning_pattern, capture=["temperature", "event_no"]
    )
    skipped = F.col("second.event_no") - F.col("first.event_no") - 1
    return pairs.frame(*_build_pair_columns(), skipped.alias("skipped"))


def find_disjoint_warnings(
    telemetry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find non-overlapping warnings by pairing readings 1-2, 3-4 and so on in each hot run."""
    numbered = number_within_runs(
        _get_hot_readings(telemetry, rules), ~F.col("matched"), "place"
    )
    return numbered.where(F.col("place") % 2 == 0).frame(*_build_pair_columns())


def find_hot_runs(telemetry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find runs of two or more consecutive hot readings, with their length, peak and mean."""
    labelled = label_runs(
        _get_hot_readings(telemetry, rules), ~F.col("matched"), first_seq=F.col("seq")
    )
    runs = labelled.frame().groupBy("rack_id", "first_seq")
    return runs.agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("temperature").alias("peak_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    ).where(F.col("readings") >= 2)


def count_hot_pairs(telemetry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each hot reading, count earlier ones within the warning window, consecutive or not."""
    hot_events = telemetry.where(is_event() & is_hot(rules.threshold)).select(
        *RACK, *EVENT_ORDER
    )
    folds = {"partners": count_fold(), "earliest": min_fold(F.struct(*EVENT_ORDER))}
    lookback = rules.warning_within
    counts = aggregate_trailing_window(
        hot_events, hot_events, RACK, EVENT_ORDER, lookback, folds, with_ties=True
    )
    return counts.where(F.col("partners") > 0).select(
        *hot_events.columns,
        "partners",
        F.col("earliest.seq").alias("first_partner_seq")
    )


def temperature_jumps(
    telemetry: DataFrame, min_rise: float = 25.0, lookback: timedelta = MINUTE
) -> DataFrame:
    """Find readings at least `min_rise` above their rack's minimum over the `lookback` window."""
    readings = telemetry.where(is_reading()).select(*RACK, *EVENT_ORDER, "temperature")
    folds = {"baseline": min_fold(F.col("temperature")), "compared": count_fold()}
    with_baseline = aggregate_trailing_window(
        readings, readings, RACK, EVENT_ORDER, lookback, folds
    )
    rise = F.col("temperature") - F.col("baseline")
    return with_baseline.where(rise >= min_rise).select(
        *readings.columns, "baseline", rise.alias("rise"), "compared"
    )


def heat_peaks(
    telemetry: DataFrame,
    threshold: float = HOT_TEMPERATURE,
    max_gap: timedelta = timedelta(seconds=20),
    min_steps: int = 2,
) -> DataFrame:
    """Find local maxima: hot readings that end a rising run and start a falling run."""

    def get_direction(start: Column, end: Column) -> Column:
        sign = F.signum(end["temperature"] - start["temperature"])
        return F.when(is_gap_below(start["ts"], end["ts"], max_gap), sign).otherwise(0)

    fields = [*EVENT_ORDER, "temperature"]
    previous = F.col("previous")
    is_rising = F.col("direction") > 0
    steps = (
        reading_timeline(telemetry)
        .lag(["previous", "earlier"], fields)
        .with_columns(direction=get_direction(previous, F.struct(*fields)))
        .with_columns(
            turns=F.col("direction") != get_direction(F.col("earlier"), previous)
        )
        .where(F.col("direction") != 0)
    )
    labelled = label_runs(steps, F.col("turns"), origin_seq=previous["seq"]).frame()
    runs = labelled.groupBy("rack_id", "origin_seq", "direction").agg(
        F.count("*").alias("steps"),
        F.min(previous["ts"]).alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.max("temperature").alias("highest"),
        F.max_by("seq", "temperature").alias("highest_seq"),
    )
    # A peak is both a rising run's highest reading and the next falling run's origin, so grouping
    # by its `seq` pairs the two runs.
    peak_seq = F.when(is_rising, F.col("highest_seq")).otherwise(F.col("origin_seq"))
    peaks = (
        runs.where(F.col("steps") >= min_steps)
        .groupBy("rack_id", peak_seq.alias("seq"))
        .agg(
            F.max(F.when(is_rising, F.col("ended_at"))).alias("ts"),
            F.max(F.when(is_rising, F.col("highest"))).alias("temperature"),
            F.max(F.when(is_rising, F.col("steps"))).alias("rises"),
            F.max(F.when(~is_rising, F.col("steps"))).alias("falls"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    return peaks.where(
        (F.col("temperature") >= threshold) & F.col("falls").isNotNull()
    ).select(*RACK, *fields, "rises", "falls", "started_at", "ended_at")


def _get_hot_readings(telemetry: DataFrame, rules: Rules) -> Timeline:
    """Return the hot readings, with `matched` set on those that continue a run."""
    marked = mark_matches(
        build_monitor_timeline(telemetry), rules.warning_pattern, ["temperature"]
    )
    return marked.where(is_hot(rules.threshold)).settled()


def _build_pair_columns() -> list[Column | str]:
    first_seq = F.col("first.seq").alias("first_seq")
    return [
        *RACK,
        *EVENT_ORDER,
        first_seq,
        warning_average().alias("average_temperature"),
    ]
