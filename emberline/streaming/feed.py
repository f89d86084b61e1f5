"""Streaming queries over the raw feed whose results do not depend on per-rack event order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline import files
from emberline.analysis.series import QUANTILE_ACCURACY, build_timestamped_measure
from emberline.functions.conditions import (
    HOT_TEMPERATURE,
    at_least,
    finite_temperature,
    finite_voltage,
)
from emberline.functions.times import (
    MAX_TIMESTAMP_US,
    MINUTE,
    gap_us,
    timestamp_literal,
    to_interval_string,
    utc_date,
)
from emberline.sinks.versioned import rack_bucketed_table
from emberline.sinks.writing import add_to_folders, write_unless_empty
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import (
    deduplicate_events,
    is_event,
    is_heartbeat,
    get_rejected_rows,
    nullify_mismatched_measures,
)
from emberline.streaming.turns import (
    MicroBatchContext,
    MicroBatchJob,
    ordered_feed,
    get_published_log,
)
from emberline.workspace import materialized, read_existing, scratch

_DELAY_SCHEMA = "site STRING, ts TIMESTAMP, delay_us BIGINT"
_TIMESTAMPED_VALUE_TYPE = "STRUCT<ts: TIMESTAMP, seq: BIGINT, value: DOUBLE>"
_STATUS_SCHEMA = f"rack_id BIGINT, last_seen TIMESTAMP, temperature {_TIMESTAMPED_VALUE_TYPE}, voltage {_TIMESTAMPED_VALUE_TYPE}"


def archiver(telemetry: DataFrame, output: str) -> DataStreamWriter:
    """Write each event once to `archive`, by UTC date, and each rejected row once to `quarantine`.

    Rows are written immediately, in any delivery order, with no in-memory state. Duplicates share
    an arrival time, so a `ledger` of per-batch high-water marks identifies the earlier
    micro-batches that may contain one. For an in-order feed there is at most one such batch.
    """

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if files.exists(spark, f"{output}/ledger/{batch_id}.json"):
            return
        arrived_us = F.coalesce(F.unix_micros("arrived_at"), F.lit(-MAX_TIMESTAMP_US))
        min_arrival_us, max_arrival_us = batch.agg(
            F.min(arrived_us), F.max(arrived_us)
        ).first()
        if min_arrival_us is None:
            min_arrival_us = MAX_TIMESTAMP_US
            max_arrival_us = -MAX_TIMESTAMP_US
        overlapping_paths = []
        for earlier_id in reversed(range(batch_id)):
            entry = files.read_json(spark, f"{output}/ledger/{earlier_id}.json")
            max_arrival_us = max(max_arrival_us, entry["reached_us"])
            if entry["reached_us"] < min_arrival_us:
                break
            overlapping_paths += [f"{output}/{folder}" for folder in entry["folders"]]

        arrived_at = F.col("arrived_at")
        existing = read_existing(spark, batch.schema, *overlapping_paths)
        existing = existing.where(
            arrived_at.isNull() | (arrived_at >= timestamp_literal(min_arrival_us))
        )
        new_events = (
            batch.where(is_event()).distinct().join(existing, "seq", "left_anti")
        )
        dated_events = nullify_mismatched_measures(new_events).withColumn(
            "event_date", utc_date("ts")
        )
        written_paths = add_to_folders(
            dated_events, "event_date", f"{output}/archive", f"batch={batch_id}"
        )
        quarantine_path = f"quarantine/batch-{batch_id}"
        rejected = get_rejected_rows(batch).subtract(get_rejected_rows(existing))
        write_unless_empty(rejected, f"{output}/{quarantine_path}")
        entry = {
            "reached_us": max_arrival_us,
            "folders": [
                quarantine_path,
                *(f"archive/{path}" for path in written_paths),
            ],
        }
        files.write_json(spark, f"{output}/ledger/{batch_id}.json", entry)

    writer = telemetry.where(~is_heartbeat()).writeStream.foreachBatch(archive_batch)
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def delay_publisher(
    telemetry: DataFrame,
    racks: DataFrame,
    output: str,
    allowed_lateness: timedelta = MINUTE,
) -> DataStreamWriter:
    """Publish each event's site and delay once, timestamped by arrival, for `delay_quantiles`.

    Rows delivered more than `allowed_lateness` out of order go to `quarantine`.
    """

    def process_batch(batch: DataFrame, ctx: MicroBatchContext) -> None:
        delay_us = gap_us("ts", "arrived_at").alias("delay_us")
        events = deduplicate_events(
            batch, "rack_id", F.col("arrived_at").alias("ts"), delay_us
        )
        ctx.publish(
            with_rack_columns(events, racks, "site").select("site", "ts", "delay_us")
        )

    arrivals = ordered_feed(telemetry, time="arrived_at", disorder=allowed_lateness)
    return MicroBatchJob(process_batch, output).writer(arrivals)


def delay_quantiles(
    spark: SparkSession,
    publisher_output: str,
    window_duration: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute event delay quantiles per site and arrival window, emitted when the window closes.

    The streaming state holds one quantile sketch per site and open window.
    """
    delays = get_published_log(publisher_output).follow(spark, _DELAY_SCHEMA)
    delay_us = F.col("delay_us")
    probabilities = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    aggregated = (
        delays.withWatermark("ts", "1 millisecond")
        .groupBy("site", F.window("ts", to_interval_string(window_duration)))
        .agg(
            F.count(delay_us).alias("event_count"),
            F.percentile_approx(
                delay_us, list(probabilities.values()), QUANTILE_ACCURACY
            ).alias("delays"),
            F.max(delay_us).alias("max_us"),
        )
        .where(F.col("event_count") > 0)
    )
    quantiles = [
        F.col("delays")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    window_start = F.col("window.start").alias("window_start")
    return aggregated.select("site", window_start, "event_count", *quantiles, "max_us")


def status_keeper(telemetry: DataFrame, output: str) -> DataStreamWriter:
    """Upsert each rack's latest values into the `status` table.

    The merge keeps the later of the stored and incoming values, so late rows never overwrite newer
    ones, and the upsert is idempotent for duplicate rows and retried micro-batches.
    """
    status_table = rack_bucketed_table(
        telemetry.sparkSession, f"{output}/status", _STATUS_SCHEMA
    )

    def get_latest_per_rack(df: DataFrame) -> DataFrame:
        return df.groupBy("rack_id").agg(
            *[F.max(name).alias(name) for name in df.columns[1:]]
        )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with scratch(batch.sparkSession):
            updates = materialized(get_latest_per_rack(batch))
            if affected_partitions := status_table.partitions_of(updates):
                status_table.replace(
                    get_latest_per_rack(
                        updates.unionByName(status_table.read(affected_partitions))
                    ),
                    affected_partitions,
                )

    status_events = telemetry.where(is_event()).select(
        "rack_id",
        F.col("ts").alias("last_seen"),
        build_timestamped_measure(finite_temperature()).alias("temperature"),
        build_timestamped_measure(finite_voltage()).alias("voltage"),
    )
    writer = status_events.writeStream.foreachBatch(upsert)
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def read_rack_status(
    spark: SparkSession, output: str, threshold: float = HOT_TEMPERATURE
) -> DataFrame:
    """Read the table that `status_keeper` maintains under `output`, with one row per rack."""
    return (
        rack_bucketed_table(spark, f"{output}/status", _STATUS_SCHEMA)
        .read()
        .select(
            "rack_id",
            "last_seen",
            F.col("temperature.value").alias("temperature"),
            F.col("temperature.ts").alias("temperature_ts"),
            F.col("voltage.value").alias("voltage"),
            F.col("voltage.ts").alias("voltage_ts"),
            at_least(F.col("temperature.value"), threshold).alias("is_hot"),
        )
    )
