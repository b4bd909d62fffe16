"""A versioned Parquet table with atomic merges.

Spark's partition overwrite deletes before it renames, so a crash can lose data when a table is rewritten from itself.
Instead, each commit writes the affected partitions to a new directory and then publishes a numbered manifest that maps
every partition to its current directory. Readers see the previous version until the manifest is published.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from piptide.functions.sql import extend, project
from piptide.sources import files
from piptide.sources.tables import (
    read_current_manifest,
    limit_listing_parallelism,
    disable_partition_coalescing,
)
from piptide.sources.workspace import cached

_PARTITION_COLUMN = "part"
KEY_BUCKETS = 4


def partition_by_quarter(date_column: str) -> str:
    """Return a quarterly partition expression for tables updated on recent dates. Years are clamped to 1990-2090."""
    return f"least(greatest(year({date_column}), 1990), 2090) * 10 + quarter({date_column})"


def partition_by_hash(key: str, buckets: int = 8) -> str:
    """Return a hash partition expression for undated tables. Large buckets are still read and written in parallel."""
    return f"pmod(xxhash64({key}), {buckets})"


class VersionedTable:
    """A single-writer versioned table. `partition` must be a non-null integer expression of bounded cardinality.

    If `bucket_key` is set, each partition is hash-bucketed by that column and only affected buckets are rewritten.
    The number of `buckets` is fixed when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str,
        bucket_key: str | None = None,
        buckets: int = KEY_BUCKETS,
    ):
        self._spark = spark
        self._path = path
        self._partition = partition
        self._bucket_key = bucket_key
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        empty_manifest = {
            "version": 0,
            "batch_id": None,
            "folders": {},
            "buckets": buckets if bucket_key else 1,
        }
        self._current = read_current_manifest(spark, path) or empty_manifest

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._current["version"]

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a crash."""
        return (
            self._current["batch_id"] is not None
            and batch_id <= self._current["batch_id"]
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the full table, or only the given partitions or buckets."""
        folders = self._current["folders"]
        requested = set(folders if partitions is None else partitions)
        names = [
            name
            for name in folders
            if name in requested or name.partition("_")[0] in requested
        ]
        with limit_listing_parallelism(self._spark):
            return self._spark.read.schema(self._schema).parquet(
                *(self._folder(folders[name], name) for name in names)
            )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that `df` maps to, also pruning buckets if `df` has the bucket key."""
        return self.read(self._partitions_of(df) if self.version else ())

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        cleared_partitions: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df` and drop the existing rows of `cleared_partitions`."""
        folder = uuid.uuid4().hex
        retained_folders = {
            name: location
            for name, location in self._current["folders"].items()
            if name not in cleared_partitions
        }
        output_df = project(
            df, *self._schema.names, **{_PARTITION_COLUMN: self._place_of(df)}
        )
        with disable_partition_coalescing(self._spark):
            output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(self._folder(folder))
        next_manifest = self._current | {
            "version": self.version + 1,
            "batch_id": self._current["batch_id"] if batch_id is None else batch_id,
            "folders": retained_folders
            | dict.fromkeys(self._partitions_in(folder), folder),
        }
        files.write_json_atomic(
            self._spark,
            f"{self._path}/versions/{next_manifest['version']:012d}.json",
            next_manifest,
        )
        self._current = next_manifest

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`."""
        with cached(changes):
            # Consume replayed batches too: a stream only commits its state for batches that are fully read.
            affected_partitions = self._partitions_of(changes)
            if affected_partitions and not (
                batch_id is not None and self.has_applied(batch_id)
            ):
                self.replace(
                    merge_fn(self.read(affected_partitions), changes),
                    batch_id,
                    affected_partitions,
                )

    def upsert(
        self, changes: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert `changes`, replacing existing rows with the same key."""
        self.merge(
            changes,
            lambda existing, updates: existing.join(
                updates, list(key), "left_anti"
            ).unionByName(updates),
            batch_id,
        )

    def exchange(
        self, deletes: DataFrame, upserts: DataFrame, key: Sequence[str]
    ) -> None:
        """Delete the rows whose key appears in `deletes` and apply `upserts` in a single commit."""

        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return existing.join(changes, list(key), "left_anti").unionByName(
                changes.filter("stays").drop("stays")
            )

        self.merge(
            extend(upserts, stays="true").unionByName(
                deletes, allowMissingColumns=True
            ),
            apply_changes,
        )

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference. They can be deleted once older readers finish."""
        return [
            self._folder(folder, name)
            for folder in files.list_names(self._spark, self._folder())
            for name in self._partitions_in(folder)
            if self._current["folders"].get(name) != folder
        ]

    def _folder(self, *names: str) -> str:
        return "/".join((self._path, "data", *names))

    def _place_of(self, df: DataFrame) -> str:
        buckets = self._current.get("buckets", 1)
        if buckets == 1 or self._bucket_key not in df.columns:
            return self._partition
        return f"concat_ws('_', {self._partition}, {partition_by_hash(self._bucket_key, buckets)})"

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            f"{_PARTITION_COLUMN}={row[0]}"
            for row in project(df, self._place_of(df)).distinct().collect()
        ]

    def _partitions_in(self, folder: str) -> list[str]:
        names = files.list_names(self._spark, self._folder(folder))
        return [name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")]
