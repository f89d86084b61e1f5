"""Replay stored tables through streaming jobs in arrival order."""

import math
import time
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline import files
from emberline.functions.times import MAX_TIMESTAMP_US
from emberline.session import configured
from emberline.sinks.batch_log import BatchLog
from emberline.sinks.writing import run_concurrently
from emberline.workspace import constant_rows, new_scratch_path

# Larger tables are split into more parts to bound the micro-batch size.
ROWS_PER_CORE = 1_000_000

# Each row group is read by one task. Small ones let all cores read a part written by few tasks.
ROW_GROUP_BYTES = 4 << 20

# Number of parts a task writes concurrently before it falls back to sorting its rows by part.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def run_available(*queries: DataStreamWriter) -> None:
    """Run the streaming queries sequentially, each until it has processed all available input."""
    for query in queries:
        query.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class _ReplayFeed:
    rows: DataFrame
    clock: str
    folder: str

    def stage(self, upper_bounds_us: list[int], with_heartbeats: bool) -> None:
        """Stage all parts in one pass, range-partitioning rows by the exclusive upper bounds."""
        rows = self.rows.withColumn(
            "part", _find_part_index(F.unix_micros(self.clock), upper_bounds_us)
        )
        if with_heartbeats:
            bounds_df = constant_rows(
                self.rows.sparkSession, F.posexplode(F.lit(upper_bounds_us))
            )
            heartbeats = bounds_df.select("pos", F.timestamp_micros("col")).toDF(
                "part", self.clock
            )
            rows = rows.unionByName(heartbeats, allowMissingColumns=True)
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.partitionBy("part").parquet(f"{self.folder}/staged")

    def deliver(self, part: int) -> bool:
        """Atomically publish a part to the source directory. Return whether it had any files."""
        spark = self.rows.sparkSession
        staged_path = f"{self.folder}/staged/part={part}"
        if has_files := files.exists(spark, staged_path):
            files.publish(spark, staged_path, f"{self.folder}/inbox/batch-{part}")
        return has_files


class Replay:
    """Replays tables into source directories in at least `deliveries` parts of similar size.

    Like a gateway, it ends each part with a timestamp-only heartbeat. The final heartbeat signals
    end of stream so that jobs can flush pending state. If `silence` is set, no heartbeats are sent
    and the feed stays idle for that duration after the last part.
    """

    def __init__(
        self, spark: SparkSession, deliveries: int = 2, silence: timedelta | None = None
    ) -> None:
        self._spark = spark
        self._deliveries = deliveries
        self._silence = silence
        self._feeds: list[_ReplayFeed] = []

    def stream(self, df: DataFrame, time_column: str = "arrived_at") -> DataFrame:
        """Register `df` and return the stream that will replay it in `time_column` order."""
        feed = _ReplayFeed(df, time_column, new_scratch_path(self._spark, "replay"))
        self._feeds.append(feed)
        return BatchLog(f"{feed.folder}/inbox").follow(self._spark, df.schema)

    def run(self, *queries: DataStreamWriter) -> None:
        """Deliver all parts. After each one, the queries resume, process the new input and stop."""
        upper_bounds_us = self._ends_us(self._feeds[0])
        staging_tasks = [
            partial(feed.stage, upper_bounds_us, self._silence is None)
            for feed in self._feeds
        ]
        with configured(self._spark, _CONCURRENT_WRITER_SETTINGS):
            run_concurrently(self._spark, staging_tasks)
        for part in range(len(upper_bounds_us)):
            delivered = [feed.deliver(part) for feed in self._feeds]
            if any(delivered):
                run_available(*queries)
        if self._silence is not None:
            time.sleep(self._silence.total_seconds())
            run_available(*queries)
        for feed in self._feeds:
            files.remove_owned_path(self._spark, feed.folder)

    def _ends_us(self, feed: _ReplayFeed) -> list[int]:
        """Return each part's upper bound, using quantiles to avoid skew from bursts or outliers."""
        rows_per_part = ROWS_PER_CORE * self._spark.sparkContext.defaultParallelism
        num_parts = max(self._deliveries, math.ceil(feed.rows.count() / rows_per_part))
        probabilities = [(part + 1) / num_parts for part in range(num_parts)]
        quantiles = F.percentile_approx(
            F.unix_micros(feed.clock), probabilities, 20 * num_parts
        )
        (upper_bounds_us,) = feed.rows.agg(quantiles).first()
        return [*(upper_bounds_us or [])[:-1], MAX_TIMESTAMP_US]


def _find_part_index(
    timestamp_us: Column, upper_bounds_us: list[int], offset: int = 0
) -> Column:
    """Binary search for the index of the first part whose upper bound exceeds `timestamp_us`."""
    mid = len(upper_bounds_us) // 2
    if not mid:
        return F.lit(offset)
    left = _find_part_index(timestamp_us, upper_bounds_us[:mid], offset)
    right = _find_part_index(timestamp_us, upper_bounds_us[mid:], offset + mid)
    return F.when(timestamp_us >= upper_bounds_us[mid - 1], right).otherwise(left)
