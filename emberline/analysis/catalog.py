"""Evaluate a table of user-defined sequence rules, batching many rules per pass over the events.

Each rule in a batch is assigned one bit. For every distance from the end of a match, an event has a
bitmask of the rules it satisfies at that position. A rule's match ends at an event if its bit is
set in that event's mask for distance 0, in the previous event's mask for distance 1, and so on.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from itertools import batched
from operator import eq, ge, lt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberline.functions.conditions import measure_for_kind
from emberline.functions.times import gap_us
from emberline.operators.timeline import Timeline
from emberline.sources.telemetry import EVENT_ORDER, RACK, event_timeline
from emberline.workspace import empty_dataframe

MATCH_SCHEMA = (
    "rule_id BIGINT, rack_id BIGINT, ts TIMESTAMP, seq BIGINT, first_seq BIGINT"
)

# Number of usable bits in a mask. Larger catalogs are fetched and evaluated in multiple passes.
RULES_PER_PASS = 63

_ANY_EVENT = Row(kind=None, low=None, high=None)


def get_active_rules(rules: DataFrame) -> DataFrame:
    """The rules that are enabled and have at least one step."""
    return rules.where(F.col("enabled") & (F.array_size("steps") > 0))


def get_max_lookback(rules: DataFrame) -> tuple[int, timedelta]:
    """Return the maximum lookback across active rules, as (preceding event count, duration)."""
    steps, within_ms = (
        get_active_rules(rules).agg(F.max(F.size("steps")), F.max("within_ms")).first()
    )
    return (steps or 1) - 1, timedelta(milliseconds=within_ms or 0)


def find_catalog_matches(telemetry: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per match of an active rule on consecutive events within its time limit."""
    measure = F.nanvl(measure_for_kind(), F.lit(None))
    events = event_timeline(telemetry, "kind", measure.alias("measure"))
    rule_batches = batched(get_active_rules(rules).toLocalIterator(), RULES_PER_PASS)
    match_dfs = [_match_rules(events, batch) for batch in rule_batches]
    if not match_dfs:
        return empty_dataframe(telemetry.sparkSession, MATCH_SCHEMA)
    return reduce(DataFrame.unionByName, match_dfs)


def _match_rules(events: Timeline, rules: Sequence[Row]) -> DataFrame:
    distances = range(max(len(rule.steps) for rule in rules))
    masks = {
        f"mask_{distance}": _build_step_mask(rules, distance) for distance in distances
    }
    lag_columns = [f"back_{distance}" for distance in distances]
    fields = [*EVENT_ORDER, *masks]
    lagged = events.with_columns(**masks).lag(lag_columns[1:], fields)
    lagged = lagged.with_columns(back_0=F.struct(*fields))

    # Lags before a rack's first event default to all bits set. Rules that look back that far get a
    # null start timestamp and are dropped by the time filter below.
    aligned_masks = [
        F.coalesce(f"back_{lag}.mask_{lag}", F.lit(-1)) for lag in distances
    ]
    candidates = lagged.frame(
        *RACK,
        *EVENT_ORDER,
        reduce(lambda left, right: left.bitwiseAND(right), aligned_masks).alias(
            "ended"
        ),
        F.array(*[f"{name}.ts" for name in lag_columns]).alias("times"),
        F.array(*[f"{name}.seq" for name in lag_columns]).alias("seqs"),
    )
    rule_structs = [
        F.struct(
            F.lit(bit).alias("bit"),
            F.lit(rule.rule_id).cast("long").alias("rule_id"),
            F.lit(len(rule.steps) - 1).alias("reach"),
            F.lit(rule.within_ms * 1000).cast("long").alias("within_us"),
        )
        for bit, rule in enumerate(rules)
    ]
    return (
        candidates.where(F.col("ended") != 0)
        .select("*", F.inline(F.array(*rule_structs)))
        .where(F.bit_get("ended", "bit") == 1)
        .where(gap_us(F.get("times", "reach"), "ts") < F.col("within_us"))
        .select(
            "rule_id", *RACK, *EVENT_ORDER, F.get("seqs", "reach").alias("first_seq")
        )
    )


def _build_step_mask(rules: Sequence[Row], distance: int) -> Column:
    """Build a bitmask of the rules an event satisfies `distance` steps before their last step."""
    steps = [
        rule.steps[-1 - distance] if distance < len(rule.steps) else None
        for rule in rules
    ]
    kinds, lows, highs = zip(*(step or _ANY_EVENT for step in steps), strict=True)
    measure = F.col("measure")
    range_mask = _build_condition_mask(measure, ge, lows).bitwiseAND(
        _build_condition_mask(measure, lt, highs)
    )
    return _build_condition_mask(F.col("kind"), eq, kinds).bitwiseAND(range_mask)


def _build_condition_mask(
    value: Column, compare: Callable, operands: Sequence[str | float | None]
) -> Column:
    """Build a bitmask of the operands for which `compare(value, operand)` is true.

    A None operand always matches, and a NaN operand never does.
    """

    def mask_for(target: str | float | None) -> Column:
        bits = (1 << bit for bit, operand in enumerate(operands) if operand == target)
        return F.lit(sum(bits)).cast("long")

    mask = mask_for(None)
    for operand in dict.fromkeys(operands):
        if operand is not None and not (
            isinstance(operand, float) and math.isnan(operand)
        ):
            mask = mask.bitwiseOR(
                F.when(compare(value, operand), mask_for(operand)).otherwise(0)
            )
    return mask
