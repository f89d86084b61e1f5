"""Streaming monitors for a live feed. Each returns a `DataStreamWriter` that is ready to start."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.analysis.catalog import find_catalog_matches, get_max_lookback
from emberline.analysis.limits import find_limit_warnings
from emberline.functions.conditions import ALLOWED_DELAY
from emberline.functions.printing import format_alert, format_warning
from emberline.monitor import (
    ALERT_COLUMNS,
    DEFAULT_RULES,
    WARNING,
    WARNING_SCHEMA,
    Rules,
    to_records,
    find_warnings,
    flag_alerts,
    build_monitor_timeline,
)
from emberline.operators.ranks import get_last_n_rows
from emberline.sources import tables
from emberline.sources.tables import EVENT_COLUMNS
from emberline.sources.telemetry import RACK, use_arrival_as_event_time
from emberline.streaming.turns import (
    MAIN_FEED,
    MicroBatchContext,
    MicroBatchJob,
    ordered_feed,
    telemetry_feed,
)
from emberline.workspace import materialized

FLAGGED_WARNING_SCHEMA = f"{WARNING_SCHEMA}, is_alert BOOLEAN"
CONSOLE_OUTPUT_SCHEMA = (
    "record_type STRING, rack_id BIGINT, ts TIMESTAMP, seq BIGINT, line STRING"
)

_LIMITS_FEED = "limits"


def find_new_warnings(
    batch: DataFrame, ctx: MicroBatchContext, rules: Rules
) -> DataFrame:
    """Return the warnings completed by this micro-batch's events, with an `is_alert` flag.

    The state kept between micro-batches is at most the last event and last warning per rack.
    """
    batch = batch.select(*EVENT_COLUMNS)
    timeline = build_monitor_timeline(
        ctx.with_tail("events", batch, rules.warning_within)
    )
    all_warnings = (
        find_warnings(timeline, rules)
        .frame()
        .union(ctx.recall("warnings", WARNING_SCHEMA))
    )
    flagged_warnings = materialized(
        flag_alerts(timeline.alike(all_warnings), rules).frame()
    )
    ctx.remember("warnings", ctx.tail(flagged_warnings, rules.alert_within))
    return flagged_warnings.where(ctx.is_new)


def live_monitor(
    telemetry: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    echo: bool = False,
    idle_after: timedelta | None = None,
) -> DataStreamWriter:
    """Monitor by arrival time, writing formatted warnings and alerts as they occur.

    Lines go to the `warnings` and `alerts` text outputs, and the `printed` table stores each with
    its triggering event. `echo` also prints them to stdout, which only suits small feeds and prints
    duplicates when a micro-batch is retried. With `idle_after`, pending lines are flushed when the
    feed goes idle, without waiting for a later row; see `MicroBatchJob`.
    """

    def process_batch(batch: DataFrame, ctx: MicroBatchContext) -> None:
        is_warning = F.col("record_type") == WARNING
        line = (
            F.when(is_warning, format_warning()).otherwise(format_alert()).alias("line")
        )
        records = to_records(find_new_warnings(batch, ctx, rules))
        formatted = records.select("record_type", *ALERT_COLUMNS, line)
        ctx.append("printed", formatted)
        ctx.append("warnings", formatted.where(is_warning).select("line"), "text")
        ctx.append("alerts", formatted.where(~is_warning).select("line"), "text")
        if echo:
            for row in formatted.orderBy(
                "ts", "seq", F.desc("record_type")
            ).toLocalIterator():
                print(row.line)

    arrival_time_feed = telemetry_feed(
        use_arrival_as_event_time(telemetry), allowed_delay=timedelta(0)
    )
    return MicroBatchJob(process_batch, output, idle_after=idle_after).writer(
        arrival_time_feed
    )


def event_time_monitor(
    telemetry: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    allowed_delay: timedelta = ALLOWED_DELAY,
    history: DataFrame | None = None,
) -> DataStreamWriter:
    """Monitor by event time, appending to the `warnings` and `alerts` tables.

    Warnings are also published to the `feed` output for subscribers, with one heartbeat per
    micro-batch whose `ts` marks the time up to which they are complete.

    `history` is stored telemetry that arrived before the stream's. It is backfilled as a batch
    into the same tables, and its open partial matches become the stream's initial state.
    """

    def process_batch(batch: DataFrame, ctx: MicroBatchContext) -> None:
        warnings = find_new_warnings(batch, ctx, rules)
        ctx.append("warnings", warnings)
        ctx.append("alerts", warnings.where("is_alert").select(*ALERT_COLUMNS))
        ctx.publish(warnings)

    job = MicroBatchJob(process_batch, output)
    if history is not None:
        job.load_history(telemetry_feed(history, allowed_delay))
    return job.writer(telemetry_feed(telemetry, allowed_delay))


def limit_monitor(
    telemetry: DataFrame,
    limit_changes: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> DataStreamWriter:
    """Append to `warnings` using thresholds from a change stream ordered by `valid_from`.

    Events are buffered until `limit_changes` advances past their timestamp, so it must send
    heartbeats when idle: rows with only `valid_from` set.
    """

    def process_batch(batch: DataFrame, ctx: MicroBatchContext) -> None:
        is_change = F.col("feed") == _LIMITS_FEED
        limits = batch.where(is_change).select(
            "change_id", "rack_id", "ts", "threshold"
        )
        limits = limits.unionByName(ctx.recall("limits", limits.schema))
        # Events kept in state are re-evaluated, so retain the thresholds in effect at their time.
        is_recent = ctx.is_within(rules.warning_within)
        effective_limits = get_last_n_rows(
            limits.where(~is_recent), RACK, ["ts", "change_id"]
        )
        ctx.remember("limits", effective_limits.unionByName(limits.where(is_recent)))

        batch = batch.where(~is_change).select(*EVENT_COLUMNS)
        events = ctx.with_tail("events", batch, rules.warning_within)
        warnings = find_limit_warnings(
            events, limits.withColumnRenamed("ts", "valid_from"), rules
        )
        ctx.append("warnings", warnings.frame())

    changes_with_ts = limit_changes.withColumnRenamed("valid_from", "ts")
    limits_feed = ordered_feed(changes_with_ts, _LIMITS_FEED, "change_id")
    events_feed = telemetry_feed(telemetry, allowed_delay)
    combined_feed = events_feed.unionByName(limits_feed, allowMissingColumns=True)
    return MicroBatchJob(process_batch, output, [MAIN_FEED, _LIMITS_FEED]).writer(
        combined_feed
    )


def catalog_monitor(
    telemetry: DataFrame,
    rules_path: str,
    output: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> DataStreamWriter:
    """Evaluate the rules stored at `rules_path` and append the results to `matches`.

    The catalog is reloaded every micro-batch, so adding a rule needs no restart. A new rule finds
    every match that starts in or after the first micro-batch following its addition. Matches that
    started earlier are found only if their events were retained in state for the previous rules.
    """

    def process_batch(batch: DataFrame, ctx: MicroBatchContext) -> None:
        rules = materialized(
            tables.read(batch.sparkSession, "pattern_rules", rules_path)
        )
        lookback_rows, lookback_duration = get_max_lookback(rules)
        events = ctx.with_tail(
            "events", batch.select(*EVENT_COLUMNS), lookback_duration, lookback_rows
        )
        ctx.append("matches", find_catalog_matches(events, rules).where(ctx.is_new))

    return MicroBatchJob(process_batch, output).writer(
        telemetry_feed(telemetry, allowed_delay)
    )
