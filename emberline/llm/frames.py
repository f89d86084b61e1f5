"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import configured
from emberline.workspace import materialized

Batches = Iterator[pa.RecordBatch]

# The columns that identify a document in intermediate tables; see `doc_key`.
IDENTITY = ("doc_id", "doc_key")
IDENTITY_SCHEMA = "doc_id BIGINT, doc_key BIGINT"

BROADCAST_BYTES = 32 << 20
# Array sums use two-stage aggregation when there are at least twice this many shuffle partitions.
PARTITIONS_PER_SUM = 256

_VALUES_PER_ROW = 1 << 14


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and clean up the upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialized(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_batches(batches: Batches, rows: int) -> Batches:
    """Split batches into slices of at most `rows` rows."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def doc_key() -> Column:
    """Return a hash of a document's ID and text.

    The key distinguishes documents with null or colliding IDs and spreads them across partitions.
    Rows with the same ID and text are treated as duplicates of one document.
    """
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc_id`, `doc_key` and `text` of each row."""
    return docs.select(F.col("doc_id").cast("long"), doc_key().alias("doc_key"), "text")


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_join_hint(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a join hint based on estimated size. This scans `df`, so it should be cheap to read.

    Uses a broadcast join up to `BROADCAST_BYTES`. Above that, `df` is the build side of a shuffle
    hash join.
    """
    (total_bytes,) = df.agg(F.sum(F.lit(row_bytes))).first()
    return df.hint(
        "broadcast" if (total_bytes or 0) <= BROADCAST_BYTES else "shuffle_hash"
    )


def join_as_struct(
    docs: DataFrame, metadata: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join `metadata` to `docs` as a single struct column `name`, which must not already exist.

    `metadata` must have the identity columns and at most one row per document.
    """
    struct_df = metadata.select(F.struct(*metadata.columns).alias(name))
    struct = F.col(name)
    condition = (doc_key() == struct["doc_key"]) & F.col("doc_id").eqNullSafe(
        struct["doc_id"]
    )
    return docs.join(struct_df, condition, how)


def sum_partition_arrays(
    rows: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that `partition_fn` returns for each partition, all of the given `shape`.

    The arrays are shuffled in chunks and summed incrementally, so no process holds more than one
    array, regardless of the number of partitions.
    """
    schema = "start BIGINT, piece BINARY"

    def to_batches(chunks: dict[int, np.ndarray]) -> Batches:
        for start, chunk in chunks.items():
            if chunk.any():
                yield pa.record_batch({"start": [start], "piece": [chunk.tobytes()]})

    def compute_chunks(batches: Batches) -> Batches:
        flat = partition_fn(batches).astype(np.float64).ravel()
        starts = range(0, len(flat), _VALUES_PER_ROW)
        return to_batches(
            {start: flat[start : start + _VALUES_PER_ROW] for start in starts}
        )

    def sum_chunks(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(
                batch["start"].to_pylist(), batch["piece"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(chunk.as_buffer())
        return to_batches(sums)

    total = np.zeros(prod(shape))
    chunks_df = rows.mapInArrow(compute_chunks, schema)
    if (num_groups := get_shuffle_partitions(rows) // PARTITIONS_PER_SUM) > 1:
        salted_df = chunks_df.withColumn("group", F.spark_partition_id() % num_groups)
        chunks_df = salted_df.repartition("start", "group").mapInArrow(
            sum_chunks, schema
        )
    for start, chunk in (
        chunks_df.repartition("start").mapInArrow(sum_chunks, schema).collect()
    ):
        total[start : start + _VALUES_PER_ROW] = np.frombuffer(chunk)
    return total.reshape(shape)
