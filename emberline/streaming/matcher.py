"""Pattern matching on a live feed. The output is also a feed, so patterns can be chained."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from emberline.monitor import (
    ALERT_COLUMNS,
    DEFAULT_RULES,
    Rules,
    is_rising,
    warning_average,
)
from emberline.operators.patterns import Pattern, match_pattern
from emberline.sources.telemetry import EVENT_ORDER, RACK
from emberline.streaming.turns import MicroBatchContext, MicroBatchJob


def match_stream(
    feed: DataFrame,
    pattern: Pattern,
    select_fn: Callable[[DataFrame], DataFrame],
    output: str,
    keys: Sequence[str] = RACK,
    order: Sequence[str] = EVENT_ORDER,
    idle_after: timedelta | None = None,
    capture: Sequence[str] | None = None,
) -> DataStreamWriter:
    """Apply `select_fn` to the pattern's matches and publish the result to `feed` under `output`.

    The input comes from `telemetry_feed`, `arrival_feed` or `ordered_feed`, with the first column
    of `order` as its time column. Matches have the output schema of `match_pattern`, so `select_fn`
    can use the adapters in `operators.callbacks`. It must preserve the time column. With
    `idle_after`, an idle feed's pending matches are emitted and its partial matches expire; see
    `MicroBatchJob`. `capture` lists the step columns `select_fn` reads; the rest are not shuffled.
    """
    if pattern.within is None:
        raise ValueError(
            "on a stream, a pattern needs a time bound after which to forget rows"
        )

    def process_batch(batch: DataFrame, ctx: MicroBatchContext) -> None:
        lookback_rows = len(pattern.steps) - 1
        events = ctx.with_tail(
            "rows", batch.drop("feed"), pattern.within, lookback_rows, keys
        )
        matches = match_pattern(events, pattern, keys, order, capture)
        ctx.publish(select_fn(matches.where(ctx.is_new)))

    return MicroBatchJob(
        process_batch, output, order=order, idle_after=idle_after
    ).writer(feed)


def warning_stream(
    events: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Match only the monitor's warning pattern on an event feed and publish a warning feed."""

    def select_warnings(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            *ALERT_COLUMNS, warning_average().alias("average_temperature")
        )

    return match_stream(events, rules.warning_pattern, select_warnings, output)


def alert_stream(
    warnings: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Match only the monitor's alert pattern on a warning feed and publish an alert feed."""

    def select_alerts(pairs: DataFrame) -> DataFrame:
        return pairs.where(is_rising()).select(*ALERT_COLUMNS)

    return match_stream(warnings, rules.alert_pattern, select_alerts, output)
