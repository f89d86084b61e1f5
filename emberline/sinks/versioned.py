"""A versioned Parquet table that remains readable during updates."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import files
from emberline.sinks.writing import partitioned_writer
from emberline.workspace import empty_dataframe

# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
FEW_PARTITIONS = 8

RACK_BUCKETS = 32


class VersionedTable:
    """A table that replaces partitions by writing new directories, then committing a manifest.

    Readers use the latest manifest, so an interrupted write leaves the previous version current.
    `partition` maps each row to a path-safe value, and its directory is named `<label>=<value>`.
    Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        label: str = "part",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = F.lit("all") if partition is None else partition
        self._label = label

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest()[0] > 0

    def partitions(self) -> list[str]:
        """Return the names of the current partitions."""
        return sorted(self._newest()[1])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        paths = [
            f"{self._path}/{data_dir}/{self._label}={name}"
            for name, data_dir in self._newest()[1].items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in `rows`."""
        return {name for (name,) in rows.select(self._partition).distinct().collect()}

    def upsert(
        self, rows: DataFrame, key_cols: Sequence[str], moved_from: Collection[str] = ()
    ) -> None:
        """Upsert `rows`, matching existing rows on `key_cols`.

        Only the partitions of `rows` and those in `moved_from` are scanned for matches.
        """
        affected_partitions = self.partitions_of(rows).union(moved_from)
        if affected_partitions:
            unmatched = self.read(affected_partitions).join(
                rows.select(*key_cols), list(key_cols), "left_anti"
            )
            self.replace(unmatched.unionByName(rows), affected_partitions)

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with `rows`."""
        version, old_manifest = self._newest()
        data_dir = f"data-{uuid.uuid4().hex}"
        partition_col = self._label
        df = rows.withColumn(partition_col, self._partition)
        skip_rebalance = partitions is not None and len(partitions) <= FEW_PARTITIONS
        writer = (
            df.write.partitionBy(partition_col)
            if skip_rebalance
            else partitioned_writer(df, partition_col)
        )
        writer.parquet(f"{self._path}/{data_dir}")

        partition_dirs = files.list_directory(self._spark, f"{self._path}/{data_dir}")
        new_entries = {
            name.removeprefix(f"{partition_col}="): data_dir for name in partition_dirs
        }
        replaced = old_manifest if partitions is None else partitions
        new_manifest = {
            name: path for name, path in old_manifest.items() if name not in replaced
        } | new_entries
        files.write_json(
            self._spark, f"{self._path}/{_manifest_path(version + 1)}", new_manifest
        )
        files.register_owned_paths(
            *(
                f"{self._path}/{path}"
                for path in self._paths_of(version + 1, new_entries)
            )
        )
        # Streams write a version per micro-batch. Clean up, retaining the previous one for readers.
        self._keep_only(
            self._paths_of(version, old_manifest)
            | self._paths_of(version + 1, new_manifest)
        )

    def prune(self) -> list[str]:
        """Delete superseded files written by this run. They must have no active readers.

        Returns the superseded directories from other runs, which their owners must expire.
        """
        live_paths = self._paths_of(*self._newest())
        self._keep_only(live_paths)
        return [
            f"{self._path}/{directory}/{name}"
            for directory in files.list_directory(self._spark, self._path)
            for name in files.list_directory(self._spark, f"{self._path}/{directory}")
            if directory.startswith("data-") and f"{directory}/{name}" not in live_paths
        ]

    def _paths_of(self, version: int, manifest: dict[str, str]) -> set[str]:
        partition_paths = (
            f"{data_dir}/{self._label}={name}" for name, data_dir in manifest.items()
        )
        return {_manifest_path(version), *manifest.values(), *partition_paths}

    def _keep_only(self, live_paths: set[str]) -> None:
        for stale_path in files.list_owned_paths(self._path) - live_paths:
            files.remove_owned_path(self._spark, f"{self._path}/{stale_path}")

    def _newest(self) -> tuple[int, dict[str, str]]:
        manifest_files = files.list_directory(self._spark, f"{self._path}/versions")
        if not manifest_files:
            return 0, {}
        manifest = files.read_json(
            self._spark, f"{self._path}/versions/{manifest_files[-1]}"
        )
        return int(manifest_files[-1].removesuffix(".json")), manifest


def rack_bucketed_table(spark: SparkSession, path: str, schema: str) -> VersionedTable:
    """Return a table hash-bucketed by `rack_id`, so updates rewrite only the affected buckets."""
    bucket = F.pmod(F.hash("rack_id"), F.lit(RACK_BUCKETS)).cast("string")
    return VersionedTable(spark, path, schema, bucket, "bucket")


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"
