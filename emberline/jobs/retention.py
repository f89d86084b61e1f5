"""Downsample old partitions of the telemetry archive without changing replay results.

Warnings come from adjacent hot events, so it is enough to retain each hot event and the event
that follows it, which may separate it from the next hot event.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.conditions import HOT_TEMPERATURE, is_hot
from emberline.functions.times import utc_date
from emberline.sinks.versioned import VersionedTable
from emberline.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA
from emberline.sources.telemetry import deduplicate_events, event_timeline
from emberline.workspace import materialized, scratch


class EventArchive:
    """Deduplicated events partitioned by UTC date. Stays consistent and readable after a crash."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._day = utc_date("ts").cast("string")
        self._events = VersionedTable(
            spark, path, EVENT_SCHEMA, self._day, "event_date"
        )

    def create(self, telemetry: DataFrame) -> None:
        """Create the archive from the deduplicated events of `telemetry` if it does not exist."""
        if not self._events.exists():
            self._events.replace(deduplicate_events(telemetry, *EVENT_COLUMNS[1:]))

    def read(self) -> DataFrame:
        """Return the archived events with an `event_date` column."""
        return self._events.read().withColumn("event_date", utc_date("ts"))

    def thin(self, cutoff: date, threshold: float = HOT_TEMPERATURE) -> list[str]:
        """Retain only hot events and their immediate successors for dates before `cutoff`.

        Partitions that lose events are compacted and replaced atomically. No other files are
        touched, so the operation is idempotent. Returns the superseded directories written by
        earlier runs, which can now be expired.
        """
        old_events = self._events.read(
            [day for day in self._events.partitions() if day < str(cutoff)]
        )
        timeline = event_timeline(old_events, "kind", "temperature", "voltage")
        lagged = timeline.with_columns(hot=is_hot(threshold)).lag(["previous"], ["hot"])
        should_retain = (
            F.col("hot") | F.col("previous.hot") | (utc_date("ts") >= cutoff)
        )
        with scratch(self._spark):
            retained = materialized(lagged.where(should_retain).frame(*EVENT_COLUMNS))
            old_counts, new_counts = (
                dict(df.groupBy(self._day).count().collect())
                for df in (old_events, retained)
            )
            if changed_dates := [
                day for day in old_counts if old_counts[day] != new_counts.get(day)
            ]:
                self._events.replace(
                    retained.where(self._day.isin(changed_dates)).hint("rebalance"),
                    changed_dates,
                )
        return self._events.prune()
