"""Explicit schemas and readers for the input tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

_EVENT_FIELDS = (
    "rack_id BIGINT, ts TIMESTAMP, kind STRING, temperature DOUBLE, voltage DOUBLE"
)
EVENT_SCHEMA = f"seq BIGINT, {_EVENT_FIELDS}"
EVENT_COLUMNS = ("seq", "rack_id", "ts", "kind", "temperature", "voltage")

BATCH_BYTES = 16 << 30

SCHEMAS = {
    "telemetry": f"{EVENT_SCHEMA}, arrived_at TIMESTAMP",
    "telemetry_fixes": (
        f"fix_id BIGINT, seq BIGINT, issued_at TIMESTAMP, fix_type STRING, {_EVENT_FIELDS}"
    ),
    "feed_lines": "line_id BIGINT, received_at TIMESTAMP, line_format STRING, body STRING",
    "console_lines": "line_id BIGINT, logged_at TIMESTAMP, body STRING",
    "probe_uploads": (
        "upload_id BIGINT, rack_id BIGINT, received_at TIMESTAMP,"
        " temperatures ARRAY<STRUCT<ts: TIMESTAMP, temperature: DOUBLE>>,"
        " voltages ARRAY<STRUCT<ts: TIMESTAMP, voltage: DOUBLE>>"
    ),
    "racks": "rack_id BIGINT, site STRING, aisle_id BIGINT, model STRING, remark STRING",
    "airflow_links": (
        "link_id BIGINT, from_rack_id BIGINT, to_rack_id BIGINT, air_share DOUBLE, travel_s INT"
    ),
    "rack_limits": "change_id BIGINT, rack_id BIGINT, valid_from TIMESTAMP, threshold DOUBLE",
    "maintenance_windows": (
        "window_id BIGINT, rack_id BIGINT, starts_at TIMESTAMP, ends_at TIMESTAMP, remark STRING"
    ),
    "shutdowns": (
        "shutdown_id BIGINT, rack_id BIGINT, tripped_at TIMESTAMP, cause STRING, remark STRING"
    ),
    "pattern_rules": (
        "rule_id BIGINT, rule_name STRING, enabled BOOLEAN, within_ms INT,"
        " steps ARRAY<STRUCT<kind: STRING, low: DOUBLE, high: DOUBLE>>"
    ),
    # The event log stores timestamps without a time zone; declaring TIMESTAMP reads them as UTC.
    "events": (
        "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE,"
        " props STRING"
    ),
}


def read(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at `path` with the schema of `table`."""
    return spark.read.schema(SCHEMAS[table]).format(file_format).load(path)


def read_stream(
    spark: SparkSession,
    table: str,
    source_dir: str,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Stream files from `source_dir` and its subdirectories with the schema of `table`.

    Each micro-batch reads the oldest unprocessed files, up to `batch_bytes`, and defers the rest.
    """
    reader = (
        spark.readStream.schema(SCHEMAS[table]).format(file_format).options(**options)
    )
    return reader.load(
        source_dir, recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load `table` from `data_dir`."""
    return read(spark, table, table_path(data_dir, table))
