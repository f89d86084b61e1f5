"""Schemas and reader for the text tables."""

from pyspark.sql import DataFrame, SparkSession

from emberline.session import set_defaults
from emberline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def configure_text_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for Python workers unless the batch size is already configured.

    With Spark's 64 MB default, each task holds several times that amount, all of it off-heap.
    """
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
