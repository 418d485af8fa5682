"""Upserts on plain Parquet folders.

Every write adds a numbered version folder, which becomes visible only once Spark has written its `_SUCCESS` marker.
An upsert writes only the changed keys, so its cost is proportional to the changes, and it is atomic for readers.
A single writer is assumed. Nothing is ever deleted; `obsolete_folders` lists the folders that are safe to remove.

Tables that grow over time are partitioned by a year or month derived from the key, so a lookup reads only the
partitions that contain its keys.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from climaloom.sources.filesystem import Location

# Compact the latest versions once a read would need more folders than this.
MAX_FOLDERS_READ = 16

_PARTITION_COLUMN = "part"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{12})-(\d{4})-since-(\d+)")


class _Version(NamedTuple):
    """A folder with the changes from version `since` through `number`. If `since` is 0, it is a full snapshot."""

    number: int
    attempt: int
    since: int
    path: str


class KeyedTable:
    """A versioned table in which the latest version containing a key holds all current rows for that key.

    `partition` is a low-cardinality integer SQL expression over the key columns, such as `year`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        partition: str | None = None,
    ):
        self._spark = spark
        self._location = location
        self._partition = partition and f"coalesce(int({partition}), 0)"
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _removed boolean, _version bigint"
        )
        self._columns = self._stored_schema.names[:-2]
        self._key = list(key)
        self._same_key = " AND ".join(
            f"stored.{column} <=> other.{column}" for column in key
        )

    def next_version(self) -> int:
        """Return the version number for the next write, or 0 if the table has never been written."""
        versions = self._versions()
        return versions[0].number + 1 if versions else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        return self._read(before)

    def read_around(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but scan only the partitions that the rows of `lookup_df` belong to."""
        return self._read(
            before,
            self._partitions_of(lookup_df).__contains__ if self._partition else None,
        )

    def read_onward(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but scan only the partitions at or after the earliest one in `lookup_df`."""
        min_partition = min(self._partitions_of(lookup_df), default=math.inf)
        return self._read(before, lambda partition: partition >= min_partition)

    def read_keys(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only the rows whose key appears in `lookup_df`."""
        stored = self.read_around(lookup_df, before).alias("stored")
        keys = lookup_df.select(*self._key).distinct()
        return stored.join(keys.alias("other"), expr(self._same_key), "left_semi")

    def written_in(self, version: int) -> DataFrame:
        """Return the rows passed to `upsert` or `replace` for the given version, including tombstones."""
        return (
            self._scan(self._versions(version + 1)[:1])
            .filter(f"_version = {version:d}")
            .select(*self._columns)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the entire table with `df`."""
        version = self.next_version() if version is None else version
        self._write(self._stamp(df, version, None), version, since=0)

    def upsert(
        self, df: DataFrame, version: int | None = None, removed: Column | None = None
    ) -> None:
        """Replace all stored rows for the keys in `df`. A row where `removed` is true is a tombstone for its key.

        Streaming jobs pass the batch id as `version`, so a retried batch supersedes its earlier attempt.
        """
        version = self.next_version() if version is None else version
        self._write(self._stamp(df, version, removed), version, since=version)
        versions = self._versions(version + 1)
        if len(versions) > MAX_FOLDERS_READ:
            self._fold(versions)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Delete the keys in `old_df` and write the rows of `new_df` in a single `upsert`."""
        tombstones = old_df.select(*self._key, lit(True).alias("_gone"))
        self.upsert(
            new_df.unionByName(tombstones, allowMissingColumns=True),
            version,
            removed=col("_gone"),
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders that are no longer needed to read the table or to retry its last write."""
        latest = self.next_version() - 1
        required = {*self._versions(), *self._versions(latest)}
        return [
            folder.path
            for folder in self._folders()
            if folder.number <= latest and folder not in required
        ]

    def _read(
        self, before: int | None, part_filter: Callable[[int], bool] | None = None
    ) -> DataFrame:
        return (
            self._newest_rows(self._versions(before), part_filter)
            .filter("NOT _removed")
            .select(*self._columns)
        )

    def _partitions_of(self, df: DataFrame) -> set[int]:
        return {
            partition
            for (partition,) in df.selectExpr(self._partition).distinct().collect()
        }

    def _fold(self, versions: Sequence[_Version]) -> None:
        """Compact the latest folders. A large older folder is rewritten only once newer changes reach half its size."""
        sizes = [
            Location(self._spark, version.path).size_bytes() for version in versions
        ]
        n_to_compact = next(
            (n for n in range(2, len(sizes)) if sizes[n] > 2 * sum(sizes[:n])),
            len(sizes),
        )
        latest_version = versions[0].number
        compacted_df = self._newest_rows(versions[:n_to_compact])
        if n_to_compact == len(versions):
            compacted_df = compacted_df.filter(
                f"NOT _removed OR _version = {latest_version:d}"
            )
        self._write(compacted_df, latest_version, versions[n_to_compact - 1].since)

    def _stamp(self, df: DataFrame, version: int, removed: Column | None) -> DataFrame:
        is_tombstone = lit(False) if removed is None else removed.eqNullSafe(True)
        return df.select(
            *self._columns,
            is_tombstone.alias("_removed"),
            expr(f"{version:d}L AS _version"),
        )

    def _write(self, df: DataFrame, version: int, since: int) -> None:
        """Write each attempt at a version to its own folder. Readers use the latest committed attempt."""
        latest = next(
            (folder for folder in self._folders() if folder.number <= version), None
        )
        attempt = latest.attempt + 1 if latest and latest.number == version else 0
        df = df.to(self._stored_schema)
        writer = df.write
        if self._partition:
            rebalanced = df.withColumn(_PARTITION_COLUMN, expr(self._partition)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            writer = rebalanced.sortWithinPartitions(
                _PARTITION_COLUMN, *self._key
            ).write.partitionBy(_PARTITION_COLUMN)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(
            f"{self._location}/{version:012d}-{attempt:04d}-since-{since}",
            compression="zstd",
        )

    def _folders(self) -> Iterator[_Version]:
        for name in Location(self._spark, self._location).names_descending():
            if match := _FOLDER_NAME_PATTERN.fullmatch(name):
                yield _Version(*map(int, match.groups()), f"{self._location}/{name}")

    def _versions(self, before: int | None = None) -> list[_Version]:
        """Return the committed version folders that make up the snapshot, latest first."""
        versions = []
        for folder in self._folders():
            if before == 0:
                break
            if (before is None or folder.number < before) and Location(
                self._spark, f"{folder.path}/_SUCCESS"
            ).exists():
                versions.append(folder)
                before = folder.since
        return versions

    def _scan(
        self,
        versions: Sequence[_Version],
        part_filter: Callable[[int], bool] | None = None,
    ) -> DataFrame:
        paths = [version.path for version in versions]
        if part_filter:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in Location(self._spark, path).names_descending()
                if name.startswith(f"{_PARTITION_COLUMN}=")
                and part_filter(int(name.partition("=")[2]))
            ]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._stored_schema
            )
            return self._spark.range(1).select(*null_columns).filter(lit(False))
        return self._spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest_rows(
        self,
        versions: Sequence[_Version],
        part_filter: Callable[[int], bool] | None = None,
    ) -> DataFrame:
        """Return the latest rows for each key. The oldest folder, usually the largest, is scanned only once."""
        stored = self._scan(versions, part_filter)
        if len(versions) <= 1:
            return stored
        latest = (
            self._scan(versions[:-1], part_filter)
            .groupBy(*self._key)
            .agg(F.max("_version").alias("_version"))
        )
        is_superseded = expr(f"{self._same_key} AND stored._version < other._version")
        return stored.alias("stored").join(
            latest.alias("other"), is_superseded, "left_anti"
        )
