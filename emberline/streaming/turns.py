"""Run order-dependent DataFrame code over an out-of-order feed, one micro-batch at a time.

Spark's keyed state would pass all events of a rack through one task. Here each micro-batch is an
ordinary Spark job instead, so the batch operators apply unchanged, including skewed-key slicing.

Every feed has a watermark: the time before which it accepts no more rows. The minimum across feeds
is the global watermark. Each micro-batch processes the rows that the global watermark has just
passed, whose order is final, and buffers later rows. State needed by the next micro-batch is saved
in small tables. A job may also advance the watermark by processing time while the feed is idle.

All writes are keyed by batch id and idempotent. When Spark retries a micro-batch after a failure,
the retry reads the same input and state, and writes only the missing outputs.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from emberline import files
from emberline.functions.conditions import ALLOWED_DELAY, is_late
from emberline.functions.times import MAX_TIMESTAMP_US, timestamp_literal, to_micros
from emberline.operators.ranks import get_last_n_rows
from emberline.session import configured
from emberline.sinks.batch_log import BatchLog
from emberline.sinks.writing import run_concurrently, write_unless_empty
from emberline.sources.telemetry import (
    EVENT_ORDER,
    RACK,
    is_heartbeat,
    rejection_reason,
)
from emberline.workspace import cached, constant_rows, read_existing, scratch

MAIN_FEED = "main"
LATE = "late"
OUT_OF_ORDER = "delivered out of order"

_HISTORY_BATCH = -1
# The feed that carries processing time, and the state key for the global watermark's offset from
# processing time when rows last arrived.
_TICKS, _LEAD = "_ticks", "_lead_us"
# A micro-batch is cached only while it is processed, so compression is not worth the cost.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def telemetry_feed(
    telemetry: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Prepare telemetry, delivered in arrival order, as the input of a `MicroBatchJob`.

    The watermark is based on gateway arrival time, not rack event time. A rack whose clock runs
    ahead therefore cannot make other racks' events late, and lateness does not depend on batching.
    """
    watermark_us = F.unix_micros("arrived_at") - to_micros(allowed_delay)
    reason = F.coalesce(rejection_reason(), F.when(is_late(allowed_delay), LATE))
    # A rejected row also waits for the watermark, so all its duplicates land in one micro-batch.
    due_us = F.when(reason.isNull(), F.unix_micros("ts"))
    due_us = due_us.when(~is_heartbeat(), F.zeroifnull(watermark_us))
    return telemetry.withColumns(
        {
            "feed": F.lit(MAIN_FEED),
            "clock_us": watermark_us,
            "due_us": due_us,
            "reason": reason,
        }
    )


def ordered_feed(
    df: DataFrame,
    name: str = MAIN_FEED,
    id_column: str = "seq",
    time: str = "ts",
    disorder: timedelta = timedelta(0),
) -> DataFrame:
    """Prepare an input ordered by `time`, with rows out of order by at most `disorder`.

    Rows with a null `id_column` are heartbeats.
    """
    time_us = F.unix_micros(time)
    return df.withColumns(
        {
            "feed": F.lit(name),
            "clock_us": time_us - to_micros(disorder),
            "due_us": F.when(F.col(id_column).isNotNull(), time_us),
            "reason": F.lit(None).cast("string"),
        }
    )


def arrival_feed(telemetry: DataFrame) -> DataFrame:
    """Prepare telemetry for a job that orders events by arrival time and does not need `ts`."""
    reason = F.when(F.col("rack_id").isNull(), rejection_reason())
    return ordered_feed(telemetry, time="arrived_at").withColumn("reason", reason)


def get_published_log(output: str) -> BatchLog:
    """Return the feed that the job writing to `output` publishes for downstream jobs."""
    return BatchLog(f"{output}/feed")


class MicroBatchContext:
    """The time range [`start_us`, `end_us`), state and outputs of one micro-batch.

    The first column of `order` is the time column. Writes are deferred and run concurrently after
    the job's callback returns. Empty writes leave no files.
    """

    def __init__(
        self,
        spark: SparkSession,
        time_range_us: tuple[int, int],
        batch_id: int,
        output: str,
        order: Sequence[str],
    ) -> None:
        self.start_us, self.end_us = time_range_us
        self._spark = spark
        self._batch_id = batch_id
        self._output = output
        self._order = order
        self._writes: list[Callable[[], None]] = []

    @property
    def is_new(self) -> Column:
        """Whether a row's timestamp belongs to this micro-batch rather than an earlier one."""
        return F.col(self._order[0]) >= timestamp_literal(self.start_us)

    def is_within(self, max_gap: timedelta) -> Column:
        """Check whether a later micro-batch can still contain a row less than `max_gap` later."""
        return F.col(self._order[0]) > timestamp_literal(
            self.end_us - to_micros(max_gap)
        )

    def recall(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the state that the previous micro-batch saved under `name`."""
        return _read_state(self._spark, self._output, self._batch_id - 1, name, schema)

    def remember(self, name: str, df: DataFrame) -> None:
        """Save `df` as state for the next micro-batch. State that is not saved again is dropped."""
        path = f"{_state_path(self._output, self._batch_id)}/{name}"
        self.defer(partial(write_unless_empty, df, path))

    def append(self, table: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Append `df` to one of the job's output tables."""
        log = BatchLog(f"{self._output}/{table}", file_format)
        self.defer(partial(log.append, df, self._batch_id))

    def publish(self, df: DataFrame | None = None) -> None:
        """Append `df` to the job's published feed, with a heartbeat carrying the watermark."""
        feed_df = constant_rows(
            self._spark, timestamp_literal(self.end_us).alias(self._order[0])
        )
        if df is not None:
            feed_df = df.unionByName(feed_df, allowMissingColumns=True)
        self.defer(
            partial(get_published_log(self._output).append, feed_df, self._batch_id)
        )

    def defer(self, write: Callable[[], None]) -> None:
        """Queue `write` to run with the micro-batch's other writes. It must be idempotent."""
        self._writes.append(write)

    def finish(self) -> None:
        """Run all deferred writes concurrently."""
        run_concurrently(self._spark, self._writes)

    def tail(
        self,
        df: DataFrame,
        ttl: timedelta,
        num_rows: int = 1,
        keys: Sequence[str] = RACK,
    ) -> DataFrame:
        """Return partial matches: each key's last `num_rows` rows within `ttl` of the watermark."""
        return get_last_n_rows(
            df.where(self.is_within(ttl)), keys, self._order, num_rows
        )

    def with_tail(
        self,
        name: str,
        df: DataFrame,
        ttl: timedelta,
        num_rows: int = 1,
        keys: Sequence[str] = RACK,
    ) -> DataFrame:
        """Union `df` with the tail from earlier micro-batches, and save the new tail as state."""
        combined = df.unionByName(self.recall(name, df.schema))
        self.remember(name, self.tail(combined, ttl, num_rows, keys))
        return combined


class MicroBatchJob:
    """A streaming job that calls `process_batch` on each batch's due rows and writes to `output`.

    Its input has the columns `feed`, `clock_us`, `due_us` (null for heartbeats) and `reason` (null
    for valid rows). Rejected rows go to the `late` and `quarantine` outputs.

    With `idle_after`, a feed that has been idle for that long is assumed to be up to date, and the
    watermark advances with processing time. Rows that then arrive behind it are quarantined.
    """

    def __init__(
        self,
        process_batch: Callable[[DataFrame, MicroBatchContext], None],
        output: str,
        feeds: Sequence[str] = (MAIN_FEED,),
        order: Sequence[str] = EVENT_ORDER,
        idle_after: timedelta | None = None,
    ) -> None:
        self._advance = process_batch
        self._output = output
        self._feeds = feeds
        self._order = order
        self._idle_after = idle_after

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger. The query resumes from its checkpoint."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with configured(
                batch_df.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS
            ), cached(batch_df):
                self._take_turn(batch_df, batch_id)

        if self._idle_after is not None:
            stream = stream.unionByName(
                _read_tick_stream(stream.sparkSession), allowMissingColumns=True
            )
        writer = stream.writeStream.foreachBatch(run_batch)
        return writer.option("checkpointLocation", f"{self._output}/checkpoint")

    def load_history(self, history: DataFrame) -> None:
        """Backfill historical rows once, as a batch preceding the stream's first micro-batch."""
        spark = history.sparkSession
        is_loaded = files.exists(spark, self._clocks_file(_HISTORY_BATCH))
        if not is_loaded and files.exists(spark, f"{self._output}/checkpoint"):
            raise ValueError("history must be loaded before the stream first starts")
        self._take_turn(history, _HISTORY_BATCH)

    def _take_turn(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if files.exists(spark, self._clocks_file(batch_id)):
            return
        state_dir = _state_path(self._output, batch_id)
        # The backfill's state is retained as a marker that the history has been loaded.
        if batch_id >= 0 and not files.exists(spark, state_dir):
            files.register_owned_paths(state_dir)

        buffered = _read_state(
            spark, self._output, batch_id - 1, "waiting", batch_df.schema
        )
        pending = batch_df.unionByName(buffered)
        stats_df = pending.groupBy("feed", "reason").agg(
            F.max("clock_us").alias("clock_us"),
            F.min("due_us").alias("first_us"),
            F.max("due_us").alias("last_us"),
        )
        stats = stats_df.collect()
        previous_watermarks = self._previous_clocks(spark, batch_id)
        watermarks = self._moved(previous_watermarks, stats)
        time_range_us = self._frontier(previous_watermarks), self._frontier(watermarks)
        ctx = MicroBatchContext(
            spark, time_range_us, batch_id, self._output, self._order
        )
        with scratch(spark):
            self._play(pending.drop("clock_us"), stats, ctx, batch_id)
            ctx.finish()
        files.write_json(spark, self._clocks_file(batch_id), watermarks)
        for stale_batch_id in files.list_owned_paths(f"{self._output}/memory") - {
            str(batch_id)
        }:
            files.remove_owned_path(
                spark, _state_path(self._output, int(stale_batch_id))
            )

    def _play(
        self,
        pending: DataFrame,
        stats: list[Row],
        ctx: MicroBatchContext,
        batch_id: int,
    ) -> None:
        """Process valid due rows, buffer rows not yet due, and route rejected rows to side outputs.

        `stats` shows which categories of row are present, so no Spark job runs for empty ones.
        """
        spark = pending.sparkSession
        due_us = F.col("due_us")
        reason = F.col("reason")
        time_ranges = [row for row in stats if row.first_us is not None]
        reasons = {row.reason for row in time_ranges if row.first_us < ctx.end_us}
        out_of_order_reason = F.when(due_us < ctx.start_us, OUT_OF_ORDER)
        due_df = pending.where(due_us < ctx.end_us)
        due_df = due_df.withColumn(
            "reason", F.coalesce(reason, out_of_order_reason)
        ).drop("due_us")
        if any(row.last_us >= ctx.end_us for row in time_ranges):
            ctx.remember("waiting", pending.where(due_us >= ctx.end_us))
        if LATE in reasons:
            ctx.append("late", due_df.where(reason == LATE).distinct())
        if reasons - {None, LATE} or any(
            row.first_us < ctx.start_us for row in time_ranges
        ):
            ctx.append("quarantine", due_df.where(reason != LATE).distinct())

        state_entries = files.list_directory(
            spark, _state_path(self._output, batch_id - 1)
        )
        if None in reasons or set(state_entries) - {"waiting", "clocks.json"}:
            self._advance(due_df.where(reason.isNull()).drop("reason"), ctx)
        elif ctx.end_us > ctx.start_us and files.list_directory(
            spark, get_published_log(self._output).path
        ):
            ctx.publish()

    def _moved(self, previous: dict[str, int], stats: list[Row]) -> dict[str, int]:
        """Return the updated per-feed watermarks after a micro-batch."""
        observed = sorted(
            (row.clock_us, row.feed) for row in stats if row.clock_us is not None
        )
        latest = {feed: watermark_us for watermark_us, feed in observed}
        now_us = latest.pop(_TICKS, None)
        watermarks = previous | {
            feed: max(previous[feed], latest[feed]) for feed in latest
        }
        if now_us is not None and latest:
            watermarks[_LEAD] = self._frontier(watermarks) - now_us
        elif now_us is not None and _LEAD in watermarks:
            idle_watermark_us = now_us + watermarks[_LEAD] - to_micros(self._idle_after)
            watermarks |= {
                feed: max(watermarks[feed], idle_watermark_us) for feed in self._feeds
            }
        return watermarks

    def _frontier(self, watermarks: dict[str, int]) -> int:
        return min(watermarks[feed] for feed in self._feeds)

    def _previous_clocks(self, spark: SparkSession, batch_id: int) -> dict[str, int]:
        if batch_id <= 0 and not files.exists(spark, self._clocks_file(batch_id - 1)):
            return dict.fromkeys(self._feeds, -MAX_TIMESTAMP_US)
        return files.read_json(spark, self._clocks_file(batch_id - 1))

    def _clocks_file(self, batch_id: int) -> str:
        return f"{_state_path(self._output, batch_id)}/clocks.json"


def _state_path(output: str, batch_id: int) -> str:
    return f"{output}/memory/{batch_id}"


def _read_state(
    spark: SparkSession, output: str, batch_id: int, name: str, schema: StructType | str
) -> DataFrame:
    return read_existing(spark, schema, f"{_state_path(output, batch_id)}/{name}")


def _read_tick_stream(spark: SparkSession) -> DataFrame:
    """Emit one row per micro-batch with the batch timestamp, which is stable across retries."""
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    now_us = F.unix_micros(F.current_timestamp())
    return ticks.select(F.lit(_TICKS).alias("feed"), now_us.alias("clock_us"))
