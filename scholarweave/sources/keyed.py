"""Parquet directories optimized for lookups by a single 64-bit key.

Rows are hash-bucketed by Spark, sorted by key, and written with small pages and Bloom filters.
Small key sets are pushed down as a filter that prunes buckets, then row groups, then pages. Large
key sets are joined, in which case bucketing avoids shuffling the table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, expr, lit, pmod

from scholarweave.plans import limits
from scholarweave.plans.combining import union_all
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import SALT_COLUMN, HotKeys
from scholarweave.plans.workspace import materialize, materialize_measured
from scholarweave.sources import files

_BUCKET_COLUMN = "bucket"
# Parquet prunes pages by individual IN-list values only for lists up to this configured length.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_IN_FILTER = 64
# Key lookups beat a full scan while they read at most 1 / _SCAN_SPEEDUP of the table's pages.
_SCAN_SPEEDUP = 4


def _next_power_of_two(minimum: int) -> int:
    return 1 << (minimum - 1).bit_length()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
    deletes no files.
    """
    table_name = f"scholarweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str) -> dict[str, int | bool]:
    """Write a new bucketed directory and return the metadata ``BucketedFiles`` needs to read it."""
    spark = df.sparkSession
    num_rows, num_keys = df.agg(count("*"), approx_count_distinct(key)).first()
    num_buckets = (
        _next_power_of_two(estimate_partitions(spark, num_rows))
        if num_rows > limits.MIN_ROWS_PER_TASK
        else 1
    )
    hot_keys = HotKeys.find(df, [key], size=num_rows)
    # Each bucket is one file, unless salting a hot key splits it into several.
    bucketed = hot_keys.split(df).withColumn(
        _BUCKET_COLUMN, pmod(F.hash(key), lit(num_buckets))
    )
    bucketed = bucketed.repartition(
        num_buckets, *((_BUCKET_COLUMN, SALT_COLUMN) if hot_keys else (key,))
    ).drop(SALT_COLUMN)
    options = {
        "parquet.enable.dictionary": False,
        "parquet.page.row.count.limit": limits.ROWS_PER_PAGE,
        "parquet.page.size": 2**15,
        "parquet.page.size.row.check.min": 4,
        f"parquet.bloom.filter.expected.ndv#{key}": num_keys // num_buckets + 1,
        f"parquet.bloom.filter.expected.ndv#{_BUCKET_COLUMN}": 1,
    }
    if num_buckets == 1:
        bucketed.sortWithinPartitions(key).write.options(**options).parquet(path)
    else:
        writer = (
            bucketed.write.options(**options).bucketBy(num_buckets, key).sortBy(key)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )
    return {"size": num_rows, "buckets": num_buckets, "hot": bool(hot_keys)}


@dataclass(frozen=True)
class BucketedFiles:
    """One bucketed directory, or any number of single-bucket directories."""

    spark: SparkSession
    paths: tuple[str, ...]
    schema: str
    key: str
    size: int = 0
    buckets: int = 1
    hot: bool = False

    @cached_property
    def _plain(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {_BUCKET_COLUMN} int").parquet(
            *self.paths
        )

    @cached_property
    def _bucketed(self) -> DataFrame:
        if self.buckets == 1:
            return self._plain
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}, {_BUCKET_COLUMN} int) USING parquet "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS "
                "LOCATION :path",
                {"path": files.qualify_path(self.spark, *self.paths)},
            )
            return self.spark.table(table_name)

    def whole(self) -> DataFrame:
        """Return all rows, using a bucketed scan unless it would send a hot key to a single task."""
        return (self._plain if self.hot else self._bucketed).drop(_BUCKET_COLUMN)

    def having(self, keys: Sequence[Row]) -> DataFrame:
        """Return the rows matching any of ``keys``, given as ``(hash, key)`` pairs."""
        return self._bucketed.filter(self._one_of(keys)).drop(_BUCKET_COLUMN)

    def _one_of(self, keys: Sequence[Row]) -> Column:
        """Build a predicate that matches any of ``keys``.

        Each IN list is restricted to its buckets, so a file is probed mostly for its own keys.
        """
        pairs = sorted((key_hash % self.buckets, key) for key_hash, key in keys)
        predicates = ["false"]
        for start in range(0, len(pairs), _KEYS_PER_IN_FILTER):
            buckets, values = zip(
                *pairs[start : start + _KEYS_PER_IN_FILTER], strict=True
            )
            buckets, values = ", ".join(map(str, set(buckets))), ", ".join(
                f"{v}L" for v in values
            )
            predicates.append(
                f"{_BUCKET_COLUMN} IN ({buckets}) AND {self.key} IN ({values})"
            )
        return expr(" OR ".join(predicates))


@dataclass(frozen=True)
class KeyedTable:
    """A table's directories, oldest first, and the function that merges their rows."""

    parts: Sequence[BucketedFiles]
    merge: Callable[[list[DataFrame]], DataFrame]

    @property
    def key(self) -> str:
        return self.parts[0].key

    @property
    def size(self) -> int:
        """The total row count across all directories."""
        return sum(part.size for part in self.parts)

    def join(self, df: DataFrame, how: str = "inner", keys: int = 0) -> DataFrame:
        """Join the table on its key to ``df``, which should be cheap to scan; see ``near``."""
        candidates = self.near(df, keys)
        hot_keys = HotKeys((self.key,))
        if any(part.hot for part in self.parts):
            hot_keys = HotKeys.find(candidates, [self.key])
        return hot_keys.join(candidates, df, how)

    def near(self, df: DataFrame, keys: int = 0) -> DataFrame:
        """Return the rows matching the keys in ``df``, or all rows if a full scan is cheaper.

        Passing an estimated key count as ``keys`` can avoid the cost of counting them.
        """
        max_lookup_keys = self.size // (_SCAN_SPEEDUP * limits.ROWS_PER_PAGE)
        if self.size > limits.MIN_ROWS_PER_TASK and keys <= max_lookup_keys:
            lookup_keys = (
                df.select(F.hash(self.key).alias("code"), self.key).dropna().distinct()
            )
            lookup_keys, keys = materialize_measured(lookup_keys)
            if keys <= max_lookup_keys:
                return self._looked_up(lookup_keys, keys)
        return self.merge([part.whole() for part in self.parts])

    def having(self, keys: Sequence[Row]) -> DataFrame:
        """Return the merged rows matching any of ``keys``, given as ``(hash, key)`` pairs."""
        return self.merge(
            [part.having(keys) if part.size else part.whole() for part in self.parts]
        )

    def _looked_up(self, lookup_keys: DataFrame, num_keys: int) -> DataFrame:
        """Look up keys through pushdown filters, in bounded batches aligned with the buckets."""
        num_batches = _next_power_of_two(
            max(1, math.ceil(num_keys / limits.KEYS_PER_LOOKUP))
        )
        batch_index = pmod("code", lit(num_batches))
        conf = self.parts[0].spark.conf
        original_threshold = conf.get(_IN_FILTER_THRESHOLD_CONF)
        conf.set(_IN_FILTER_THRESHOLD_CONF, _KEYS_PER_IN_FILTER)
        try:
            batches = (
                lookup_keys.filter(batch_index == i).collect()
                for i in range(num_batches)
            )
            return union_all([materialize(self.having(keys)) for keys in batches])
        finally:
            conf.set(_IN_FILTER_THRESHOLD_CONF, original_threshold)
