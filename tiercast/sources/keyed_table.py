"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.types import StructType

from tiercast.sources import filesystem

PARTITION_BY_WEEK = "ds"
PARTITION_BY_STORE = "pmod(xxhash64(cast(store as bigint)), 32)"

# A "snapshot" version replaces the whole table; a "merged" version replaces only the partitions it contains.
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{9})-(?:snapshot|merged|changes)")
_PARTITION_COLUMN = "part"


def with_hash_join_hint(batch_df: DataFrame) -> DataFrame:
    """Hint the file-backed ``batch_df`` as the build side of a hash join, so the other side is streamed, not sorted.

    A batch small enough to broadcast is returned unchanged, since broadcasting also avoids shuffling the other side.
    """
    spark = batch_df.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmgt]?)", threshold.lower()).groups()
    folders = {
        unquote(re.sub(rf"(/{_PARTITION_COLUMN}=[^/]*)?/[^/]*$", "", file))
        for file in batch_df.inputFiles()
    }
    size_bytes = sum(filesystem.get_folder_size(spark, folder) for folder in folders)
    return (
        batch_df
        if size_bytes <= int(number) * 1024 ** "bkmgt".index(unit or "b")
        else batch_df.hint("shuffle_hash")
    )


class KeyedTable:
    """A merge-on-read table with one row per key. Each partition is a base snapshot plus subsequent changes.

    An upsert writes only its own rows to a new version folder, which is committed once Spark writes ``_SUCCESS``. Files
    are never overwritten, so a failed write leaves the table unchanged and does not affect readers. A partition is
    compacted into a new snapshot after ``max_changes`` upserts, without rewriting the other partitions.

    ``partition`` is a numeric or date SQL expression determined by the keys, such as the week. Keys must not be null,
    and concurrent writers are not supported. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        partition: str = "0",
        max_changes: int = 16,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition
        self.max_changes = max_changes
        self.options = options or {}

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the current version, pruned to the partitions of ``touched_by`` if given. Later upserts are not visible."""
        if touched_by is None or not self.exists():
            return self._read(self._live())
        return self._read(
            {
                f"{_PARTITION_COLUMN}={value}"
                for (value,) in touched_by.select(self._part()).distinct().collect()
            }
        )

    def exists(self) -> bool:
        return bool(self._live())

    def replace(self, df: DataFrame, prepartitioned: bool = False) -> None:
        """Replace the table contents with ``df``. See ``upsert`` for ``prepartitioned``."""
        self._write(df, "snapshot", prepartitioned)

    def upsert(self, df: DataFrame, prepartitioned: bool = False) -> None:
        """Insert or replace rows by key, leaving other keys unchanged. ``df`` must have at most one row per key.

        Set ``prepartitioned`` to skip the shuffle when each task already holds only a few of the table's partitions.
        """
        self._write(df, "changes", prepartitioned)
        if partitions_to_compact := [
            partition
            for partition, folders in self._live().items()
            if len(folders) > self.max_changes
        ]:
            self._write(self._read(partitions_to_compact), "merged")

    def insert_new(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and insert the rows whose keys are not yet in the table."""
        # The semi-join lets Spark broadcast a small batch, so the table's partitions are scanned without a shuffle.
        existing_df = self.read(df).join(df, self.keys, "left_semi")
        self.upsert(
            df.dropDuplicates(self.keys).join(existing_df, self.keys, "left_anti")
        )

    def superseded_folders(self) -> list[str]:
        """Return the version folders that new readers no longer use, for the caller's retention policy to expire."""
        active_folders = {
            folder for folders in self._live().values() for folder in folders
        }
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if name < max(active_folders, default="") and name not in active_folders
        ]

    def _part(self) -> Column:
        return expr(self.partition).cast("string").alias(_PARTITION_COLUMN)

    def _read(self, partitions: Collection[str]) -> DataFrame:
        active_folders = self._live()
        partition_paths = [
            [f"{self.path}/{name}/{partition}" for name in active_folders[partition]]
            for partition in active_folders
            if partition in partitions
        ]
        if not partition_paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        snapshot_df = self.spark.read.schema(self.schema).parquet(
            *(paths[0] for paths in partition_paths)
        )
        if not (
            change_paths := [path for paths in partition_paths for path in paths[1:]]
        ):
            return snapshot_df
        latest_row = max_by(struct(*self.schema.names), "_metadata.file_path").alias(
            "row"
        )
        changes_df = self.spark.read.schema(self.schema).parquet(*change_paths)
        latest_changes_df = (
            changes_df.groupBy(*self.keys).agg(latest_row).select("row.*")
        )
        unchanged_df = snapshot_df.join(
            with_hash_join_hint(changes_df.select(*self.keys)), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_changes_df).select(*self.schema.names)

    def _write(
        self, df: DataFrame, version_type: str, prepartitioned: bool = False
    ) -> None:
        version = (
            max(
                (
                    int(_VERSION_FOLDER_PATTERN.match(name)[1])
                    for name in self._folders()
                ),
                default=0,
            )
            + 1
        )
        typed_df = df.selectExpr(
            *(
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self.schema
            )
        )
        output_df = typed_df.select("*", self._part())
        writer = (
            output_df
            if prepartitioned
            else output_df.hint("rebalance", _PARTITION_COLUMN)
        ).write.partitionBy(_PARTITION_COLUMN)
        writer.options(**self.options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{version:09d}-{version_type}")

    def _folders(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]

    def _live(self) -> dict[str, list[str]]:
        """Map each partition to its active, committed version folders, oldest first."""
        active_folders: dict[str, list[str]] = {}
        for folder in self._folders():
            names = filesystem.list_names(self.spark, f"{self.path}/{folder}")
            if "_SUCCESS" in names:
                active_folders = {} if folder.endswith("snapshot") else active_folders
                for partition in (
                    name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")
                ):
                    active_folders[partition] = (
                        [*active_folders.get(partition, []), folder]
                        if folder.endswith("changes")
                        else [folder]
                    )
        return active_folders
