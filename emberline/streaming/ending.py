"""Signal end of stream to a streaming job without writing to its source directories."""

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.times import MAX_TIMESTAMP_US, timestamp_literal
from emberline.sinks.batch_log import BatchLog
from emberline.workspace import constant_rows


def with_final_heartbeat(stream: DataFrame, time_column: str, output: str) -> DataFrame:
    """Add a final heartbeat in `time_column` to `stream` once `signal_end_of_stream` is called."""
    end_signal = BatchLog(f"{output}/end").follow(stream.sparkSession, "at TIMESTAMP")
    return stream.unionByName(end_signal.toDF(time_column), allowMissingColumns=True)


def signal_end_of_stream(spark: SparkSession, output: str) -> None:
    """Permanently end the feeds of the job under `output`. Any later rows are quarantined."""
    BatchLog(f"{output}/end").append(
        constant_rows(spark, timestamp_literal(MAX_TIMESTAMP_US).alias("at")), 0
    )
