"""Apply corrections, additions and deletions to telemetry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import utc_hour_label
from emberline.operators.ranks import get_last_n_rows
from emberline.sinks.versioned import VersionedTable
from emberline.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA, SCHEMAS
from emberline.workspace import materialized, scratch

UPSERT, DELETE = "upsert", "delete"

_FIX_COLUMNS = ("fix_id", "issued_at", "fix_type")
_STORED_SCHEMA = f"{EVENT_SCHEMA}, fix_id BIGINT, issued_at TIMESTAMP, fix_type STRING"


def is_valid_fix() -> Column:
    """Return a predicate that is true when `fix_type` is a supported type."""
    return F.coalesce(F.col("fix_type").isin(UPSERT, DELETE), F.lit(False))


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix per `seq` by `issued_at`, breaking ties by highest `fix_id`."""
    return _get_latest_versions(fixes.where(is_valid_fix()))


def apply_fixes(telemetry: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Return the events after applying the fixes selected by `get_latest_fixes`."""
    unchanged = telemetry.join(latest_fixes, "seq", "left_anti").select(*EVENT_COLUMNS)
    return unchanged.union(
        latest_fixes.where(F.col("fix_type") == UPSERT).select(*EVENT_COLUMNS)
    )


class TelemetryTable:
    """Telemetry table keyed by `seq` that supports merging fixes.

    Each row records the fix that produced it, and deleted rows are kept as tombstones, so merges
    are idempotent and order-independent. A merge rewrites only the affected hourly partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        hour_partition = F.coalesce(utc_hour_label("ts"), F.lit("untimed"))
        self._spark = spark
        self._rows = VersionedTable(
            spark, f"{path}/telemetry", _STORED_SCHEMA, hour_partition
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", f"{SCHEMAS['telemetry_fixes']}, reason STRING"
        )

    def create(self, telemetry: DataFrame) -> None:
        """Create the table from the distinct rows of `telemetry` if it does not exist."""
        if not self._rows.exists():
            events = telemetry.select(*EVENT_COLUMNS)
            self._rows.replace(events.distinct(), self._rows.partitions_of(events))

    def read(self) -> DataFrame:
        """Return the current events, each with the `fix_id` applied to it, if any."""
        active_rows = self._rows.read().where(~F.col("fix_type").eqNullSafe(DELETE))
        return active_rows.select(*EVENT_COLUMNS, "fix_id")

    def merge(self, fixes: DataFrame) -> None:
        """Apply valid fixes atomically and quarantine invalid ones."""
        invalid_fixes = fixes.where(~is_valid_fix()).distinct()
        self.quarantine.upsert(
            invalid_fixes.withColumn("reason", F.lit("unknown fix_type")), ["fix_id"]
        )
        with scratch(self._spark):
            latest_fixes = materialized(get_latest_fixes(fixes))
            target_rows = materialized(
                self._rows.read().join(latest_fixes, "seq", "left_semi")
            )
            latest_versions = _get_latest_versions(
                latest_fixes.unionByName(target_rows)
            )
            updates = materialized(
                latest_versions.join(target_rows, ["seq", "fix_id"], "left_anti")
            )
            old_partitions = self._rows.partitions_of(
                target_rows.join(updates, "seq", "left_semi")
            )
            self._rows.upsert(updates, ["seq"], old_partitions)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    projected = versions.select(*EVENT_COLUMNS, *_FIX_COLUMNS)
    return get_last_n_rows(projected, ["seq"], ["issued_at", "fix_id"])
