"""Shared storage for job checkpoints and intermediate tables."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    Only a local session may omit the setting; it gets a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="emberline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table in the shared directory and read it back.

    The table survives executor loss and truncates the lineage. Unlike a checkpoint, it also
    gives the planner accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = f"{_scratch_folder.get() or get_shared_root(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        files.remove_owned_path(table.sparkSession, _table_paths.pop(table))


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the state it was derived from."""
    materialized_df = materialized(next_df)
    release(previous_df)
    return materialized_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the `with` block when it exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        files.remove_owned_path(spark, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def constant_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return one row of constant `columns`, or several rows if a column uses `explode`."""
    return spark.range(1, numPartitions=1).select(*columns)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_existing(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet data from `paths`, skipping missing ones. No other directory is listed."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*existing_paths, recursiveFileLookup=True)
