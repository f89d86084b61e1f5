"""Hadoop FileSystem helpers that resolve each path using Spark's Hadoop configuration."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Paths created by this process that are safe to delete. Files from other runs are never deleted.
_owned_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create_directory(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they are missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to `path`, hidden from Spark readers until published."""
    return f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staging path `draft` to `path`, which must not already exist."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], target):
        raise OSError(f"could not rename {draft} to {path}")


def register_owned_paths(*paths: str) -> None:
    """Register `paths` as created by this run, so later jobs in the same run may delete them."""
    _owned_paths.update(paths)


def list_owned_paths(folder: str) -> set[str]:
    """Return the paths still registered under `folder`, relative to it."""
    prefix = f"{folder}/"
    return {
        path.removeprefix(prefix)
        for path in _owned_paths.copy()
        if path.startswith(prefix)
    }


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`, which the caller must have created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    _owned_paths.discard(path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write `value` to a new, small JSON file."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
