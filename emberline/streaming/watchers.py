"""Streaming jobs that monitor each rack: paging, alarms, silences and partial matches."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.conditions import (
    ALLOWED_DELAY,
    below,
    finite_temperature,
    is_hot,
)
from emberline.functions.times import (
    MINUTE,
    is_gap_below,
    timestamp_literal,
    to_micros,
    shift_timestamp,
    utc_hour_label,
)
from emberline.monitor import (
    ALERT_COLUMNS,
    DEFAULT_RULES,
    WARNING_COLUMNS,
    WARNING_SCHEMA,
    Rules,
)
from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.patterns import mark_matches
from emberline.operators.ranks import get_last_n_rows
from emberline.operators.spacing import throttle_rows
from emberline.operators.timeline import Timeline
from emberline.sinks.versioned import VersionedTable, rack_bucketed_table
from emberline.sources.tables import EVENT_COLUMNS
from emberline.sources.telemetry import EVENT_ORDER, RACK, event_timeline
from emberline.streaming.monitors import find_new_warnings
from emberline.streaming.turns import MicroBatchContext, MicroBatchJob, telemetry_feed
from emberline.workspace import materialized

ALARM_TRANSITION_SCHEMA = (
    "rack_id BIGINT, ts TIMESTAMP, seq BIGINT, temperature DOUBLE, alarm_on BOOLEAN"
)
OUTCOME_SCHEMA = (
    "rack_id BIGINT, ts TIMESTAMP, seq BIGINT, outcome STRING, closed_at TIMESTAMP"
)
SILENCE_SCHEMA = (
    "rack_id BIGINT, last_seq BIGINT, last_seen TIMESTAMP, resumed_at TIMESTAMP"
)

_POSITION_TYPE = "STRUCT<ts: TIMESTAMP, seq: BIGINT>"
_LAST_SEEN_SCHEMA = f"rack_id BIGINT, latest {_POSITION_TYPE}, earlier {_POSITION_TYPE}"


def pager(
    telemetry: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    allowed_delay: timedelta = ALLOWED_DELAY,
    wait: timedelta = MINUTE,
) -> DataStreamWriter:
    """Append alerts to `outbox`, throttled so that a rack's pages are at least `wait` apart."""

    def process_batch(df: DataFrame, ctx: MicroBatchContext) -> None:
        alerts = (
            find_new_warnings(df, ctx, rules).where("is_alert").select(*WARNING_COLUMNS)
        )
        candidates = alerts.union(ctx.recall("pages", WARNING_SCHEMA))
        pages = throttle_rows(candidates, RACK, EVENT_ORDER, wait)
        ctx.append("outbox", pages.where(ctx.is_new))
        ctx.remember("pages", ctx.tail(pages, wait))

    return MicroBatchJob(process_batch, output).writer(
        telemetry_feed(telemetry, allowed_delay)
    )


def alarm_switcher(
    telemetry: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    allowed_delay: timedelta = ALLOWED_DELAY,
    off_below: float = 90.0,
) -> DataStreamWriter:
    """Append each rack's alarm transitions to `switches`: on at a warning, off below `off_below`.

    The hysteresis between the threshold and `off_below` keeps the alarm from flapping.
    """

    def process_batch(df: DataFrame, ctx: MicroBatchContext) -> None:
        df = df.select(*EVENT_COLUMNS)
        events = ctx.with_tail("events", df, rules.warning_within)
        # An active alarm keeps its original timestamp, so it sorts before all of its rack's events.
        active_alarms = ctx.recall(
            "alarms", "rack_id BIGINT, ts TIMESTAMP, alarm_on BOOLEAN"
        )
        combined = events.unionByName(active_alarms, allowMissingColumns=True)
        timeline = Timeline.of(combined, RACK, EVENT_ORDER, has_copies=True)

        signal = F.when(F.col("matched"), True).when(
            below(finite_temperature(), off_below), False
        )
        alarm_states = (
            mark_matches(timeline, rules.warning_pattern, capture=[])
            .select("temperature", F.coalesce("alarm_on", signal).alias("alarm_on"))
            .where(F.col("alarm_on").isNotNull())
            .before(was_on=nearest_non_null_fold(F.col("alarm_on")))
        )
        changes = alarm_states.where(
            F.col("alarm_on") != F.coalesce("was_on", F.lit(False))
        )
        transitions = materialized(
            changes.frame(*ALERT_COLUMNS, "temperature", "alarm_on")
        )
        ctx.append("switches", transitions.where(ctx.is_new))
        latest = get_last_n_rows(transitions, RACK, EVENT_ORDER)
        ctx.remember("alarms", latest.where("alarm_on").select(*active_alarms.columns))

    return MicroBatchJob(process_batch, output).writer(
        telemetry_feed(telemetry, allowed_delay)
    )


def partial_match_tracker(
    telemetry: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> DataStreamWriter:
    """Append each hot event's partial match result to `outcomes`: matched, broken or expired.

    An expiry is emitted as soon as the watermark passes it. Only open matches are kept in state.
    """
    timeout = rules.warning_within

    def process_batch(df: DataFrame, ctx: MicroBatchContext) -> None:
        df = df.select(*ALERT_COLUMNS, is_hot(rules.threshold).alias("hot"))
        events = event_timeline(df.union(ctx.recall("open", df.schema)), "hot")
        with_next = events.after(next=nearest_non_null_fold(F.struct("ts", "hot")))
        partial_matches = materialized(with_next.where("hot").frame())

        has_next_in_time = is_gap_below("ts", "next.ts", timeout)
        is_open = F.col("next").isNull() & ctx.is_within(timeout)
        match_result = F.when(F.col("next.hot"), "matched").otherwise("broken")
        outcome = F.when(has_next_in_time, match_result).otherwise("expired")
        closed_at = F.when(has_next_in_time, F.col("next.ts")).otherwise(
            shift_timestamp("ts", timeout)
        )
        closed_matches = partial_matches.where(~is_open).select(
            *ALERT_COLUMNS, outcome.alias("outcome"), closed_at.alias("closed_at")
        )
        ctx.append("outcomes", closed_matches)
        ctx.remember("open", partial_matches.where(is_open).select(*df.columns))

    return MicroBatchJob(process_batch, output).writer(
        telemetry_feed(telemetry, allowed_delay)
    )


def silence_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of silences that `silence_detector` maintains under `output`."""
    return VersionedTable(
        spark, f"{output}/silences", SILENCE_SCHEMA, utc_hour_label("last_seen")
    )


def silence_detector(
    telemetry: DataFrame,
    output: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    quiet: timedelta = timedelta(seconds=300),
) -> DataStreamWriter:
    """Upsert a silence once a rack has sent no events for `quiet`, and update it on resumption.

    Silence is measured against the other racks' events, so a feed outage reports nothing.
    Each rack's latest event is stored in the `last` table. A micro-batch sorts only the racks with
    new events and rewrites only their buckets. It also stores each such rack's last event from
    before the batch, in case the batch is retried.
    """
    silences = silence_table(telemetry.sparkSession, output)
    last_seen = rack_bucketed_table(
        telemetry.sparkSession, f"{output}/last", _LAST_SEEN_SCHEMA
    )

    def process_batch(df: DataFrame, ctx: MicroBatchContext) -> None:
        df = df.select(*ALERT_COLUMNS)
        batch_latest = materialized(get_last_n_rows(df, RACK, EVENT_ORDER))
        is_retry = F.col("latest.ts") >= timestamp_literal(ctx.start_us)
        event = F.when(is_retry, F.col("earlier")).otherwise(F.col("latest"))
        stored = (
            last_seen.read()
            .select("rack_id", event.alias("event"))
            .select("rack_id", "event.*")
        )
        ts_us = F.unix_micros("ts")
        latest_times = [
            F.max(F.when(condition, ts_us)) for condition in (~ctx.is_new, ctx.is_new)
        ]
        prior_max_us, batch_max_us = (
            stored.union(batch_latest).agg(*latest_times).first()
        )
        if batch_max_us is None:
            return

        is_silent = ts_us <= batch_max_us - to_micros(quiet)
        is_reported = (
            F.lit(False)
            if prior_max_us is None
            else ts_us <= prior_max_us - to_micros(quiet)
        )
        prior = stored.dropna().join(batch_latest, "rack_id", "left_semi")
        with_next = event_timeline(df.union(prior)).after(
            resumed_at=nearest_non_null_fold(F.col("ts"))
        )
        gaps = with_next.where(
            is_silent & ~is_gap_below("ts", "resumed_at", quiet)
        ).frame()
        newly_silent = stored.where(is_silent & ~is_reported).join(
            batch_latest, "rack_id", "left_anti"
        )
        updates = gaps.unionByName(newly_silent, allowMissingColumns=True).select(
            "rack_id",
            F.col("seq").alias("last_seq"),
            F.col("ts").alias("last_seen"),
            "resumed_at",
        )
        ctx.defer(partial(silences.upsert, materialized(updates), ["last_seq"]))
        latest, earlier = (
            events.select("rack_id", F.struct(*EVENT_ORDER).alias(name))
            for events, name in ((batch_latest, "latest"), (prior, "earlier"))
        )
        ctx.defer(
            partial(last_seen.upsert, latest.join(earlier, "rack_id", "left"), RACK)
        )

    return MicroBatchJob(process_batch, output).writer(
        telemetry_feed(telemetry, allowed_delay)
    )
