"""Analyse event transitions and mine the sequential patterns that precede warnings."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.conditions import (
    POWER,
    SURGE_VOLTAGE,
    finite_temperature,
    finite_voltage,
    is_kind,
)
from emberline.functions.times import is_gap_below
from emberline.monitor import DEFAULT_RULES, Rules, find_onsets
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.patterns import Pattern, find_matches, mark_matches
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import event_timeline
from emberline.workspace import materialized

WARM_TEMPERATURE = 90.0

# Hot, Warm or Cool for temperatures, Surge or Power for voltages, X for anything else.
EVENT_SYMBOLS = "HWCSPX"


def compute_state_transitions(
    telemetry: DataFrame, racks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate a Markov chain per rack model over the states hot, cool, power and other.

    A transition is a pair of adjacent events within `rules.warning_within`.
    """
    state = (
        F.when(finite_temperature() >= rules.threshold, "hot")
        .when(finite_temperature().isNotNull(), "cool")
        .when(is_kind(POWER), "power")
        .otherwise("other")
    )
    transition_pattern = Pattern({"origin": None, "target": None}, rules.warning_within)
    pairs = find_matches(
        event_timeline(telemetry, state.alias("state")), transition_pattern
    ).frame(
        "rack_id",
        F.col("origin.state").alias("from_state"),
        F.col("state").alias("to_state"),
    )
    counts = (
        with_rack_columns(pairs.groupBy(*pairs.columns).count(), racks, "model")
        .groupBy("model", "from_state", "to_state")
        .agg(F.sum("count").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("model", "from_state")
    )
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def mine_warning_precursors(
    telemetry: DataFrame,
    rules: Rules = DEFAULT_RULES,
    history_length: int = 8,
    pattern_lengths: range = range(2, 5),
    support_denominator: int = 10,
) -> DataFrame:
    """Find subsequences of onset histories with support of at least 1 / `support_denominator`.

    A history encodes up to `history_length` events before the onset's first reading, one symbol
    per event. Subsequences need not be contiguous.
    """
    lag_names = [f"back_{offset}" for offset in range(1, history_length + 2)]
    history = F.concat_ws("", *[f"{name}.letter" for name in reversed(lag_names[1:])])
    events = event_timeline(
        telemetry, "kind", "temperature", _encode_event_symbol(rules).alias("letter")
    )
    warnings = (
        mark_matches(events, rules.warning_pattern, capture=[])
        .lag(lag_names, ["letter"])
        .where("matched")
        .select(history.alias("history"))
    )
    histories = materialized(find_onsets(warnings).frame().groupBy("history").count())

    # Extend each pattern at the first occurrence of a symbol in the remaining suffix, so each
    # pattern is counted once per history that contains it.
    symbol, suffix = F.col("letter"), F.col("rest")
    candidates = histories.select(
        "count", F.lit("").alias("pattern"), F.col("history").alias("rest")
    )
    pattern_dfs = []
    for length in range(1, max(pattern_lengths) + 1):
        candidates = (
            candidates.withColumn("letter", F.explode(F.lit(list(EVENT_SYMBOLS))))
            .where(suffix.contains(symbol))
            .withColumn("pattern", F.concat("pattern", symbol))
            .withColumn("rest", F.substr(suffix, F.position(symbol, suffix) + 1))
        )
        if length in pattern_lengths:
            pattern_dfs.append(candidates)
    patterns = reduce(DataFrame.union, pattern_dfs)
    counts = patterns.groupBy("pattern").agg(F.sum("count").alias("histories"))
    total_histories = histories.agg(F.sum("count")).scalar()
    frequent_patterns = counts.where(
        F.col("histories") * support_denominator >= total_histories
    )
    return frequent_patterns.withColumn("support", F.col("histories") / total_histories)


def fit_voltage_temperature_regression(
    telemetry: DataFrame, racks: DataFrame, max_age: timedelta = timedelta(seconds=300)
) -> DataFrame:
    """Fit a least-squares line of temperature on the rack's preceding voltage, per rack model."""
    measures = [
        finite_temperature().alias("temperature"),
        finite_voltage().alias("voltage"),
    ]
    voltage_reading = F.when(F.col("voltage").isNotNull(), F.struct("ts", "voltage"))
    pairs = (
        event_timeline(telemetry, *measures)
        .before(supply=nearest_non_null_fold(voltage_reading))
        .where(
            F.col("temperature").isNotNull() & is_gap_below("supply.ts", "ts", max_age)
        )
        .frame("rack_id", "temperature", "supply.voltage")
    )

    def stddev_or_null(measure: str) -> Column:
        return F.when(F.min(measure) < F.max(measure), F.stddev_pop(measure))

    covariance = F.covar_pop("temperature", "voltage")
    slope = F.try_divide(covariance, stddev_or_null("voltage") ** 2)
    correlation = F.try_divide(
        covariance, stddev_or_null("voltage") * stddev_or_null("temperature")
    )
    return (
        with_rack_columns(pairs, racks, "model")
        .groupBy("model")
        .agg(
            F.count("*").alias("pairs"),
            slope.alias("slope"),
            (F.avg("temperature") - slope * F.avg("voltage")).alias("intercept"),
            correlation.alias("correlation"),
        )
    )


def _encode_event_symbol(rules: Rules) -> Column:
    temperature = finite_temperature()
    voltage = finite_voltage()
    return (
        F.when(temperature >= rules.threshold, "H")
        .when(temperature >= WARM_TEMPERATURE, "W")
        .when(temperature.isNotNull(), "C")
        .when(voltage >= SURGE_VOLTAGE, "S")
        .when(voltage.isNotNull(), "P")
        .otherwise("X")
    )
