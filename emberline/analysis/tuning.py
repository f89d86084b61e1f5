"""Backtest multiple monitor configurations with a single shuffle of the historical events."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import is_hot, is_late, pair_average
from emberline.functions.times import SECOND, is_gap_below, gap_us, to_micros
from emberline.monitor import (
    DEFAULT_RULES,
    Rules,
    find_warnings,
    flag_alerts,
    is_rising,
    build_monitor_timeline,
)
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.patterns import mark_matches
from emberline.sources.telemetry import deduplicate_events, event_timeline
from emberline.workspace import constant_rows

THRESHOLDS = (90, 95, 100, 105, 110)
BOUNDS_S = (5, 10, 20)
DELAYS_S = (1, 5, 30, 300, 3600)


def threshold_sweep(
    telemetry: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    bounds_s: Sequence[int] = BOUNDS_S,
) -> DataFrame:
    """Count warnings, alerts and alerted racks for each threshold and warning window combination.

    The alert window is twice the warning window. Event adjacency is independent of the settings,
    so the most permissive rules yield a superset of all warnings. Only those candidates are
    evaluated against the parameter grid.
    """
    param_grid = list(product(thresholds, bounds_s))
    loosest_rules = Rules(
        min(thresholds), max(bounds_s) * SECOND, 2 * max(bounds_s) * SECOND
    )
    candidates = find_warnings(
        build_monitor_timeline(telemetry),
        loosest_rules,
        F.least("first.temperature", "second.temperature").alias("cooler"),
        gap_us("first.ts", "ts").alias("gap_us"),
    ).settled()

    settings = F.array(
        *[
            F.struct(F.lit(t).alias("threshold"), F.lit(b).alias("bound_s"))
            for t, b in param_grid
        ]
    )
    bound_us = F.col("bound_s").cast("long") * to_micros(SECOND)
    warnings = (
        candidates.select(*candidates.payload, F.inline(settings))
        .where((F.col("cooler") >= F.col("threshold")) & (F.col("gap_us") < bound_us))
        .split_by("threshold", "bound_s")
    )
    pairs = mark_matches(
        warnings, loosest_rules.alert_pattern, ["average_temperature"]
    ).frame()
    is_alert = is_rising() & (gap_us("earlier.ts", "ts") < 2 * bound_us)
    all_settings = constant_rows(telemetry.sparkSession, F.inline(settings))
    counts = (
        pairs.groupBy("rack_id", "threshold", "bound_s")
        .agg(F.count("*").alias("warnings"), F.count_if(is_alert).alias("alerts"))
        .unionByName(all_settings, allowMissingColumns=True)
    )
    return counts.groupBy("threshold", "bound_s").agg(
        F.zeroifnull(F.sum("warnings")).alias("warnings"),
        F.zeroifnull(F.sum("alerts")).alias("alerts"),
        F.count_if(F.col("alerts") > 0).alias("alerted_racks"),
    )


def lateness_impact(
    telemetry: DataFrame,
    delays_s: Sequence[int] = DELAYS_S,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count dropped events and false or missed warnings and alerts for each allowed delay."""
    delays = [delay_s * SECOND for delay_s in delays_s]
    exploded_delays = F.posexplode(F.lit(list(delays_s))).alias("variant", "delay_s")
    variant, baseline = F.col("variant"), len(delays)

    def is_only_in(
        variants_col: str, present: Column | int, absent: Column | int
    ) -> Column:
        return F.array_contains(variants_col, present) & ~F.array_contains(
            variants_col, absent
        )

    differences = (
        _find_warnings_per_variant(telemetry, delays, rules)
        .groupBy("rack_id", "seq")
        .agg(
            F.collect_list("variant").alias("warned"),
            F.collect_list(F.when(F.col("is_alert"), variant)).alias("alerted"),
        )
        .select("warned", "alerted", exploded_delays)
        .select(
            "delay_s",
            is_only_in("warned", variant, baseline).alias("false_warnings"),
            is_only_in("warned", baseline, variant).alias("missed_warnings"),
            is_only_in("alerted", variant, baseline).alias("false_alerts"),
            is_only_in("alerted", baseline, variant).alias("missed_alerts"),
        )
    )
    late_events = deduplicate_events(
        telemetry.where(is_late(min(delays))), "ts", "arrived_at"
    )
    is_dropped = gap_us("ts", "arrived_at") > F.col("delay_s").cast("long") * to_micros(
        SECOND
    )
    drop_flags = late_events.select("*", exploded_delays).select(
        "delay_s", is_dropped.alias("dropped_events")
    )
    all_delays = constant_rows(telemetry.sparkSession, exploded_delays).select(
        "delay_s"
    )

    flags = drop_flags.unionByName(differences, allowMissingColumns=True)
    counts = [F.count_if(name).alias(name) for name in flags.drop("delay_s").columns]
    return (
        flags.unionByName(all_delays, allowMissingColumns=True)
        .groupBy("delay_s")
        .agg(*counts)
    )


def _find_warnings_per_variant(
    telemetry: DataFrame, delays: Sequence[timedelta], rules: Rules
) -> DataFrame:
    """Find the warnings for each allowed delay, indexed by `variant`.

    The last variant is the baseline and drops no events. To avoid duplicating events per variant,
    each event looks up its predecessor in every variant.
    """
    variant_filters = [*(~is_late(delay) for delay in delays), F.lit(True)]
    hot_temperature = F.when(is_hot(rules.threshold), F.col("temperature"))
    events = event_timeline(telemetry, "arrived_at", hot_temperature.alias("heat"))
    previous_cols = [f"previous_{variant}" for variant in range(len(variant_filters))]
    event = F.struct("ts", "heat")
    with_previous = events.before(
        **{
            name: nearest_non_null_fold(F.when(is_included, event))
            for name, is_included in zip(previous_cols, variant_filters, strict=True)
        }
    )
    averages = [
        F.when(
            is_included & is_gap_below(f"{name}.ts", "ts", rules.warning_within),
            pair_average(F.col(f"{name}.heat"), F.col("heat")),
        )
        for name, is_included in zip(previous_cols, variant_filters, strict=True)
    ]
    warnings = (
        with_previous.where(F.col("heat").isNotNull())
        .select(
            F.posexplode(F.array(*averages)).alias("variant", "average_temperature")
        )
        .where(F.col("average_temperature").isNotNull())
        .split_by("variant")
    )
    return flag_alerts(warnings, rules).frame()
