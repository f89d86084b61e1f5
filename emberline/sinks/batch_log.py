"""An append-only sink with one directory per non-empty micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline import files
from emberline.sinks.writing import write_unless_empty


@dataclass(frozen=True)
class BatchLog:
    """A log of micro-batches with atomic, idempotent appends."""

    path: str
    file_format: str = "parquet"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch."""
        write_unless_empty(rows, f"{self.path}/batch-{batch_id}", self.file_format)

    def read(
        self, spark: SparkSession, schema: StructType | str = "value STRING"
    ) -> DataFrame:
        """Read all committed batches."""
        files.create_directory(spark, self.path)
        return spark.read.load(
            self.path, self.file_format, schema, recursiveFileLookup=True
        )

    def follow(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the log as a streaming DataFrame for downstream jobs."""
        files.create_directory(spark, self.path)
        return spark.readStream.load(
            self.path, self.file_format, schema, recursiveFileLookup=True
        )
