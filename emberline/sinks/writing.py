"""File-writing helpers shared by the sinks in this package."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberline import files
from emberline.session import ROCKSDB_STATE, set_defaults


def partitioned_writer(rows: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer that partitions the output by `partition_col`.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    return rows.hint("rebalance", F.col(partition_col)).write.partitionBy(partition_col)


def write_if_absent(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Atomically write `rows` to `path` unless it already exists."""
    spark = rows.sparkSession
    if not files.exists(spark, path):
        staging_path = files.make_staging_path(path)
        rows.write.format(file_format).save(staging_path)
        files.publish(spark, staging_path, path)


def write_unless_empty(
    rows: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write like `write_if_absent`, but create no directory if `rows` is empty."""
    spark = rows.sparkSession
    if not files.exists(spark, path):
        staging_path = files.make_staging_path(path)
        # Spark writes only non-empty partitions, so this detects empty input without a second job.
        rows.withColumn("written", F.lit(1)).write.save(
            staging_path, file_format, partitionBy="written"
        )
        for partition_dir in files.list_directory(spark, staging_path):
            files.publish(spark, f"{staging_path}/{partition_dir}", path)
        files.remove_owned_path(spark, staging_path)


def add_to_folders(
    rows: DataFrame, partition_col: str, table_path: str, name: str
) -> list[str]:
    """Append `rows` by `partition_col`, writing a `name` subdirectory in each partition.

    Output from earlier attempts is preserved. Returns the output paths, relative to `table_path`.
    """
    spark = rows.sparkSession
    staging_path = files.make_staging_path(f"{table_path}/{name}")
    partitioned_writer(rows, partition_col).parquet(staging_path)
    partition_dirs = files.list_directory(spark, staging_path)
    for partition_dir in partition_dirs:
        if not files.exists(spark, f"{table_path}/{partition_dir}/{name}"):
            files.create_directory(spark, f"{table_path}/{partition_dir}")
            files.publish(
                spark,
                f"{staging_path}/{partition_dir}",
                f"{table_path}/{partition_dir}/{name}",
            )
    files.remove_owned_path(spark, staging_path)
    return [f"{partition_dir}/{name}" for partition_dir in partition_dirs]


def write_version(
    spark: SparkSession, base_dir: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next numbered version under `base_dir` using `write_fn` and return its path.

    Each version is published atomically. Reruns preserve earlier versions for active readers.
    """
    staging_path = files.make_staging_path(f"{base_dir}/version")
    write_fn(staging_path)
    path = f"{base_dir}/version-{_get_latest_version_number(spark, base_dir) + 1}"
    files.publish(spark, staging_path, path)
    return path


def get_latest_version_path(spark: SparkSession, base_dir: str) -> str:
    """Return the path of the latest version that `write_version` published under `base_dir`."""
    return f"{base_dir}/version-{_get_latest_version_number(spark, base_dir)}"


def write_lines(rows: DataFrame, line: Column, base_dir: str) -> str:
    """Write one text `line` per row as a new version under `base_dir` and return its path."""
    return write_version(rows.sparkSession, base_dir, rows.select(line).write.text)


def append_stream_writer(
    stream: DataFrame, output_dir: str, table: str
) -> DataStreamWriter:
    """Return a writer that appends `stream` exactly once to the Parquet `table` in `output_dir`.

    If the session has no state store configured, uses RocksDB to keep aggregation state on disk.
    """
    set_defaults(stream.sparkSession, ROCKSDB_STATE)
    return stream.writeStream.format("parquet").options(
        path=f"{output_dir}/{table}",
        checkpointLocation=f"{output_dir}/checkpoint-{table}",
    )


def run_concurrently(spark: SparkSession, writes: Iterable[Callable[[], None]]) -> None:
    """Run independent writes concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in writes
        ]
        for future in futures:
            future.result()


def _get_latest_version_number(spark: SparkSession, base_dir: str) -> int:
    suffixes = (
        name.removeprefix("version-") for name in files.list_directory(spark, base_dir)
    )
    return max(map(int, filter(str.isdecimal, suffixes)), default=0)
