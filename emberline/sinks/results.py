"""Storage for the warning and alert tables maintained by the batch jobs."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emberline import files
from emberline.functions.times import utc_hour_label
from emberline.monitor import ALERT, ALERT_COLUMNS, WARNING, WARNING_SCHEMA
from emberline.sinks.writing import (
    partitioned_writer,
    run_concurrently,
    write_if_absent,
)

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_TABLES = {WARNING: "warnings", ALERT: "alerts"}
_TABLE_SCHEMA = f"{WARNING_SCHEMA}, threshold DOUBLE, hour STRING"
_REVISION_SCHEMA = f"record_type STRING, {_TABLE_SCHEMA}, change_type STRING"
_RECORD_KEY = ["record_type", *ALERT_COLUMNS]


class ResultStore:
    """Two plain Parquet tables, `warnings` and `alerts`, partitioned by UTC hour.

    Each record has a record_type, rack_id, ts, seq, average_temperature and the threshold that
    triggered it. A revision is staged in `pending` with the full contents of its partitions,
    applied to the tables, then moved to `revisions`. Interrupted revisions resume from `pending`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        for table in _TABLES.values():
            files.create_directory(spark, f"{path}/{table}")

    def read(self, hours: Collection[str] | None = None) -> DataFrame:
        """Read the records from both tables, optionally filtered to the given hours."""
        warnings, alerts = (
            self._spark.read.schema(_TABLE_SCHEMA)
            .parquet(f"{self._path}/{table}")
            .select(F.lit(record_type).alias("record_type"), "*")
            for record_type, table in _TABLES.items()
        )
        records = warnings.union(alerts)
        if hours is not None:
            records = records.where(F.col("hour").isin(list(hours)))
        return records.drop("hour")

    def overwrite(self, records: DataFrame) -> None:
        """Overwrite both tables with `records`, which is evaluated once per table."""
        writes = [
            partial(self._write, records, record_type, "static")
            for record_type in _TABLES
        ]
        run_concurrently(self._spark, writes)

    def recover(self) -> None:
        """Finish applying any interrupted revisions. Every writer calls this first."""
        for name in files.list_directory(self._spark, f"{self._path}/pending"):
            self._apply(name)

    def revisions(self) -> list[str]:
        """Return the names of the completed revisions."""
        return files.list_directory(self._spark, f"{self._path}/revisions")

    def revise(self, name: str, existing: DataFrame, updates: DataFrame) -> None:
        """Upsert `updates` and delete unmatched `existing` records marked `superseded`.

        `existing` must contain all records for the affected hours. Only changed partitions are
        rewritten.
        """
        values = F.struct("average_temperature", "threshold")
        old, new = F.col("old"), F.col("new")
        joined = existing.select(*_RECORD_KEY, "superseded", values.alias("old")).join(
            updates.select(*_RECORD_KEY, values.alias("new")), _RECORD_KEY, "full"
        )
        change_type = (
            F.when(old.isNull(), INSERT)
            .when(new.isNull() & F.col("superseded"), DELETE)
            .when(old != new, UPDATE)
        )
        hour = utc_hour_label("ts").alias("hour")
        revision = joined.withColumn("values", F.coalesce(new, old)).select(
            *_RECORD_KEY, "values.*", hour, change_type.alias("change_type")
        )
        write_if_absent(revision, f"{self._path}/pending/{name}")
        self._apply(name)

    def changes(self, *names: str) -> DataFrame:
        """Return the records changed by the given revisions, with `change_type` and `revision`."""
        paths = [f"{self._path}/revisions/{name}" for name in names]
        revision = F.regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+$", 1)
        rows = self._spark.read.schema(_REVISION_SCHEMA).parquet(*paths)
        return (
            rows.withColumn("revision", revision)
            .dropna(subset="change_type")
            .drop("hour")
        )

    def _apply(self, name: str) -> None:
        pending_path = f"{self._path}/pending/{name}"
        revision = self._spark.read.schema(_REVISION_SCHEMA).parquet(pending_path)
        is_retained = ~F.col("change_type").eqNullSafe(DELETE)
        changed_hours = (
            revision.groupBy("record_type", "hour")
            .agg(
                F.count("change_type").alias("changes"),
                F.count_if(is_retained).alias("remaining"),
            )
            .where(F.col("changes") > 0)
            .collect()
        )
        records = revision.where(is_retained).drop("change_type")
        writes = [
            partial(self._replace_hours, records, kind, changed_hours)
            for kind in _TABLES
        ]
        run_concurrently(self._spark, writes)
        files.create_directory(self._spark, f"{self._path}/revisions")
        files.publish(self._spark, pending_path, f"{self._path}/revisions/{name}")

    def _replace_hours(
        self, records: DataFrame, record_type: str, changed_hours: Sequence[Row]
    ) -> None:
        row_counts = {
            row.hour: row.remaining
            for row in changed_hours
            if row.record_type == record_type
        }
        if any(row_counts.values()):
            self._write(
                records.where(F.col("hour").isin(*row_counts)), record_type, "dynamic"
            )
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        for hour in (hour for hour, count in row_counts.items() if count == 0):
            empty_df = _to_table_rows(records, record_type).drop("hour").limit(0)
            empty_df.write.parquet(
                f"{self._path}/{_TABLES[record_type]}/hour={hour}", "overwrite"
            )

    def _write(self, records: DataFrame, record_type: str, overwrite_mode: str) -> None:
        writer = partitioned_writer(_to_table_rows(records, record_type), "hour")
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(f"{self._path}/{_TABLES[record_type]}")


def _to_table_rows(records: DataFrame, record_type: str) -> DataFrame:
    rows = records.where(F.col("record_type") == record_type).drop("record_type")
    if record_type == ALERT:
        rows = rows.drop("average_temperature")
    return rows.withColumn("hour", utc_hour_label("ts"))
