"""A Parquet-backed store with atomic multi-table commits.

Every write goes to a new folder under ``data/``. A small numbered manifest in ``commits/`` then
lists the folders that make up each table. Readers use the latest manifest, so they never see
partial output from a failed job. Data is never overwritten or deleted. A store supports only
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from scholarweave.plans.combining import union_all
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.sources import files
from scholarweave.sources.keyed import BucketedFiles, KeyedTable, write_bucketed

# The version of the commit that wrote a row.
VERSION_COLUMN = "version"
# This many appended folders of one generation are compacted into one folder of the next.
FOLDERS_PER_MERGE = 16

# Merges a table's oldest folder, usually by far the largest, with all newer ones.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def keep_all(oldest: DataFrame, newer: DataFrame) -> DataFrame:
    """Union all rows. This is the merge function for append-only tables."""
    return oldest.union(newer)


def merge_latest(*key: str) -> MergeFunction:
    """Return a merge function that keeps the latest row for each key (last write wins).

    While the newer rows are few, Spark broadcasts their keys and avoids shuffling the oldest.
    """

    def merge(oldest: DataFrame, newer: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, VERSION_COLUMN).alias(name)
            for name in newer.columns
            if name not in key
        ]
        return oldest.join(newer, list(key), "anti").unionByName(
            newer.groupBy(*key).agg(*latest_values)
        )

    return merge


def merge_sums(*key: str) -> MergeFunction:
    """Return a merge function that sums the value columns for each key."""

    def merge(oldest: DataFrame, newer: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in newer.columns
            if name not in (*key, VERSION_COLUMN)
        ]
        return (
            oldest.union(newer)
            .groupBy(*key)
            .agg(*sums, F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
        )

    return merge


@dataclass(frozen=True)
class Table:
    """A table definition: its schema, the merge function across commits, and its file layout.

    Setting ``key`` enables key lookups. The merge function must then not combine different keys.
    """

    name: str
    schema: str
    merge: MergeFunction = keep_all
    partition_by: str | None = None
    key: str | None = None


class Store:
    """The tables at one location, as of the latest commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._known = {"version": 0, "batch_id": None, "notes": {}, "tables": {}}
        self._folders = lru_cache(partial(BucketedFiles, spark))
        commit_paths = files.glob_paths(spark, f"{location}/commits/*.json")
        if commit_paths:
            self._known = json.loads(files.read_text(spark, commit_paths[-1]))

    @property
    def progress(self) -> str:
        """The checkpoint location of the stream that writes to this store."""
        return f"{self.location}/progress"

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self._head()["version"] > 0

    def notes(self) -> dict[str, Any]:
        """Return the key-value metadata committed alongside the tables."""
        return self._head()["notes"]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed. Spark only replays the last one."""
        last_batch_id = self._head()["batch_id"]
        if batch_id is None or last_batch_id is None:
            return False
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.location} is at batch {last_batch_id}; the stream lost its progress"
            )
        return batch_id == last_batch_id

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the result."""
        return self._merged(table, self._head()["tables"].get(table.name, [])).drop(
            VERSION_COLUMN
        )

    def keyed(self, table: Table) -> KeyedTable:
        """Return the current snapshot of a table for lookups and joins on its key."""

        def open_parts(*parts: dict) -> BucketedFiles:
            paths = tuple(self._data_path(part["folder"]) for part in parts)
            layouts = [part.get("layout", {"size": 0}) for part in parts]
            layout = layouts[0] | {"size": sum(layout["size"] for layout in layouts)}
            return self._folders(
                paths, f"{table.schema}, {VERSION_COLUMN} bigint", table.key, **layout
            )

        def merge(scans: list[DataFrame]) -> DataFrame:
            oldest, *newer = scans
            return (table.merge(oldest, union_all(newer)) if newer else oldest).drop(
                VERSION_COLUMN
            )

        oldest, *newer = self._head()["tables"][table.name]
        small_parts = [
            part for part in newer if part.get("layout", {}).get("buckets") == 1
        ]
        separate_files = [
            open_parts(part) for part in (oldest, *newer) if part not in small_parts
        ]
        return KeyedTable(
            (
                [*separate_files, open_parts(*small_parts)]
                if small_parts
                else separate_files
            ),
            merge,
        )

    def commit(
        self,
        *,
        replace: Mapping[Table, DataFrame] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
        batch_id: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace or append to several tables.

        Each DataFrame must already be merged according to its table's merge function.
        """
        head, replace, append = self._head(), replace or {}, append or {}
        if any(table.partition_by for table in append):
            raise ValueError("a partitioned table can only be replaced")
        version = head["version"] + 1
        tables = dict(head["tables"])
        changes = {**replace, **append}
        writes = (
            partial(self._write, table, df.withColumn(VERSION_COLUMN, lit(version)))
            for table, df in changes.items()
        )
        for table, part in zip(
            changes, run_in_parallel(self.spark, writes), strict=True
        ):
            if table in replace or table.name not in tables:
                tables[table.name] = [part | {"generation": None}]
            else:
                parts = [*tables[table.name], part | {"generation": 0}]
                tables[table.name] = self._tidied(table, parts)
        manifest = {
            "version": version,
            "batch_id": head["batch_id"] if batch_id is None else batch_id,
            "notes": {**head["notes"], **(notes or {})},
            "tables": tables,
        }
        files.write_text_atomic(
            self.spark, self._commit_path(version), json.dumps(manifest)
        )
        self._known = manifest

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest commit, for a retention job to expire by age."""
        referenced = {
            part["folder"]
            for parts in self._head()["tables"].values()
            for part in parts
        }
        paths = files.glob_paths(self.spark, self._data_path("*"))
        return [path for path in paths if path.rsplit("/", 1)[-1] not in referenced]

    def _head(self) -> dict:
        while files.exists(
            self.spark, path := self._commit_path(self._known["version"] + 1)
        ):
            self._known = json.loads(files.read_text(self.spark, path))
        return self._known

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"

    def _data_path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _write(self, table: Table, df: DataFrame) -> dict:
        folder = f"{table.name}-{uuid.uuid4().hex}"
        df = df.to(_stored_schema(table))
        path = self._data_path(folder)
        if table.key:
            return {"folder": folder, "layout": write_bucketed(df, path, table.key)}
        df.write.parquet(path, partitionBy=table.partition_by)
        return {"folder": folder}

    def _merged(self, table: Table, parts: list[dict]) -> DataFrame:
        schema = _stored_schema(table)
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        oldest, *newer = (self._data_path(part["folder"]) for part in parts)
        read = self.spark.read.schema(schema).parquet
        df = table.merge(read(oldest), read(*newer)) if newer else read(oldest)
        return df.select(*schema.names)

    def _tidied(self, table: Table, parts: list[dict]) -> list[dict]:
        """Compact folders so their count is logarithmic in the number of appends.

        The first folder is never rewritten.
        """
        while len(recent := parts[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE:
            generation = recent[-1]["generation"]
            if any(part["generation"] != generation for part in recent):
                break
            compacted = self._write(table, self._merged(table, recent))
            parts = [
                *parts[:-FOLDERS_PER_MERGE],
                compacted | {"generation": generation + 1},
            ]
        return parts


def _stored_schema(table: Table) -> StructType:
    return StructType.fromDDL(f"{table.schema}, {VERSION_COLUMN} bigint")
