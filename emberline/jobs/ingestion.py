"""Load raw collector messages into a typed telemetry table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import utc_date
from emberline.sinks.writing import partitioned_writer, run_concurrently
from emberline.sources.messages import OK, parse_messages
from emberline.sources.tables import EVENT_COLUMNS, EVENT_SCHEMA
from emberline.workspace import materialized, scratch


def load_messages(lines: DataFrame, output_path: str) -> None:
    """Overwrite `telemetry` (partitioned by UTC date) and `quarantine` under `output_path`."""
    spark = lines.sparkSession
    is_ok = F.col("status") == OK
    # Only quarantined lines need to keep the raw body.
    messages = parse_messages(lines).withColumn("body", F.when(~is_ok, F.col("body")))
    with scratch(spark):
        parsed = materialized(messages)
        events = parsed.where(is_ok).select("line_id", *EVENT_COLUMNS)
        event_writer = partitioned_writer(
            events.withColumn("event_date", utc_date("ts")), "event_date"
        )
        rejected = parsed.where(~is_ok).drop(*EVENT_COLUMNS)
        writes = [
            lambda: event_writer.parquet(f"{output_path}/telemetry", "overwrite"),
            lambda: rejected.write.parquet(f"{output_path}/quarantine", "overwrite"),
        ]
        run_concurrently(spark, writes)


def read_line_outcomes(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the `status` and parsed event, if any, of each line loaded into `output_path`."""
    events = spark.read.schema(f"line_id BIGINT, {EVENT_SCHEMA}").parquet(
        f"{output_path}/telemetry"
    )
    rejected = spark.read.schema("line_id BIGINT, status STRING").parquet(
        f"{output_path}/quarantine"
    )
    loaded = events.select("line_id", F.lit(OK).alias("status"), *EVENT_COLUMNS)
    return loaded.unionByName(rejected, allowMissingColumns=True)
