"""Join the live shutdown feed with live telemetry."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.conditions import (
    ALLOWED_DELAY,
    HOT_TEMPERATURE,
    is_hot,
    is_thermal,
)
from emberline.functions.times import MICROSECOND, MINUTE, period_index, shift_timestamp
from emberline.streaming.turns import (
    MAIN_FEED,
    MicroBatchContext,
    MicroBatchJob,
    ordered_feed,
    telemetry_feed,
)

CONTEXT_SCHEMA = (
    "shutdown_id BIGINT, rack_id BIGINT, tripped_at TIMESTAMP,"
    " seq BIGINT, ts TIMESTAMP, temperature DOUBLE"
)

_SHUTDOWN_FEED = "shutdowns"


def shutdown_context(
    telemetry: DataFrame,
    shutdowns: DataFrame,
    output: str,
    threshold: float = HOT_TEMPERATURE,
    allowed_delay: timedelta = ALLOWED_DELAY,
    lookback: timedelta = MINUTE,
) -> DataStreamWriter:
    """Append each thermal shutdown to `context` with its rack's hot events within `lookback`.

    Shutdowns must arrive in `tripped_at` order, with heartbeats when idle. A shutdown is buffered
    until telemetry advances past it. Hot events stay in state only while they can still match one.
    """

    def process_batch(batch: DataFrame, ctx: MicroBatchContext) -> None:
        hot_events = batch.where(is_hot(threshold)).select(
            "rack_id", "seq", "ts", "temperature"
        )
        hot_events = hot_events.union(ctx.recall("hot", hot_events.schema)).distinct()
        ctx.remember("hot", hot_events.where(ctx.is_within(lookback + MICROSECOND)))
        thermal_shutdowns = batch.where(is_thermal()).select(
            "shutdown_id", "rack_id", F.col("ts").alias("tripped_at")
        )
        ctx.append(
            "context",
            _join_lookback_events(thermal_shutdowns.distinct(), hot_events, lookback),
        )

    shutdown_events = shutdowns.select(
        "shutdown_id", "rack_id", "cause", F.col("tripped_at").alias("ts")
    )
    combined_feed = telemetry_feed(telemetry, allowed_delay).unionByName(
        ordered_feed(shutdown_events, _SHUTDOWN_FEED, "shutdown_id"),
        allowMissingColumns=True,
    )
    return MicroBatchJob(process_batch, output, [MAIN_FEED, _SHUTDOWN_FEED]).writer(
        combined_feed
    )


def _join_lookback_events(
    shutdowns: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Range join on rack and time bucket, limiting each shutdown to two buckets of events."""
    shutdown_period = period_index("tripped_at", lookback)
    matched_events = (
        shutdowns.withColumn(
            "period", F.explode(F.array(shutdown_period - 1, shutdown_period))
        )
        .join(
            events.withColumn("period", period_index("ts", lookback)),
            ["rack_id", "period"],
        )
        .where(
            F.col("ts").between(
                shift_timestamp("tripped_at", -lookback), F.col("tripped_at")
            )
        )
        .select("shutdown_id", "seq", "ts", "temperature")
    )
    return shutdowns.join(matched_events, "shutdown_id", "left")
