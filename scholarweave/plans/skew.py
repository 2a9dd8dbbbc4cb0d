"""Joins and per-key aggregates for tables with skewed keys.

The rows of a hot key are spread across salt buckets, and the other side of a join is replicated to
each bucket. Other keys are unaffected, so a table without hot keys gets the regular unsalted plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    to_json,
    xxhash64,
)

from scholarweave.plans import limits

SALT_COLUMN = "_slice"
_SALT_COUNT_COLUMN = "_slices"


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys and their salt bucket counts. Falsy if no key is hot."""

    key: tuple[str, ...]
    slices: DataFrame | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: Sequence[str],
        rows_per_slice: int | None = None,
        size: int | None = None,
    ) -> HotKeys:
        """Detect hot keys by counting rows per key, unless the known ``size`` rules them out."""
        rows_per_slice = rows_per_slice or limits.ROWS_PER_SLICE
        if size is not None and size <= rows_per_slice:
            return cls(tuple(key))
        buckets = least(
            ceil(col(_SALT_COUNT_COLUMN) / rows_per_slice), lit(limits.MAX_SALT_BUCKETS)
        )
        hot_keys = (
            df.groupBy(*key)
            .agg(count("*").alias(_SALT_COUNT_COLUMN))
            .filter(col(_SALT_COUNT_COLUMN) > rows_per_slice)
            .orderBy(desc(_SALT_COUNT_COLUMN))
            .limit(limits.MAX_HOT_KEYS)
            .withColumn(_SALT_COUNT_COLUMN, buckets.cast("int"))
            .toArrow()
        )
        if not hot_keys.num_rows:
            return cls(tuple(key))
        return cls(tuple(key), broadcast(df.sparkSession.createDataFrame(hot_keys)))

    def __bool__(self) -> bool:
        return self.slices is not None

    @property
    def sliced_key(self) -> list[str]:
        """The partition and join key for ``split`` and ``copy`` output, including any salt."""
        return [*self.key, SALT_COLUMN] if self else list(self.key)

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt bucket by hashing its contents, so retries are deterministic."""
        if not self:
            return df
        hash_cols = [
            to_json(name) if "map<" in dtype else name for name, dtype in df.dtypes
        ]
        return self._with_slice(
            df, pmod(xxhash64(*hash_cols), self._count()).cast("int")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        if not self:
            return df
        return self._with_slice(df, explode(sequence(lit(0), self._count() - 1)))

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        how: str = "inner",
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join with ``df`` as the skewed side.

        Set ``num_partitions`` when rows take far more memory than their shuffle size suggests.
        """
        df, other = self.split(df), self.copy(other)
        if num_partitions:
            df, other = (
                side.repartition(num_partitions, *self.sliced_key)
                for side in (df, other)
            )
        return df.join(other, self.sliced_key, how).drop(SALT_COLUMN)

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregates to each row. The key must not be null.

        A window needs only one shuffle but processes each key in a single task, so it is used only
        when no key is hot.
        """
        if not self:
            window = Window.partitionBy(*self.key)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        totals = df.groupBy(*self.key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return self.join(df, totals).select(*df.columns, *aggregates)

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(self.slices, list(self.key), "left")
        return joined.select(*df.columns, salt.alias(SALT_COLUMN))

    @staticmethod
    def _count() -> Column:
        return coalesce(_SALT_COUNT_COLUMN, lit(1))


def salted_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], size: int, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which has at most ``size`` rows, to ``other``, salting any hot keys."""
    return HotKeys.find(df, key, size=size).join(df, other, how)


def salted_fanout_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    count_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform a high-fanout inner join, salted to limit the output rows per task.

    Both sides must have ``count_col``, the number of rows in ``df`` with that key. This allows
    every large key to be salted, no matter how many there are.
    """
    buckets = least(
        ceil(col(count_col) / limits.CROWD_SIZE), lit(limits.MAX_SALT_BUCKETS)
    )
    salted = df.withColumn(SALT_COLUMN, pmod(xxhash64(*df.columns), buckets))
    if num_partitions:
        salted = salted.repartition(num_partitions, key, SALT_COLUMN)
    replicated = other.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), buckets - 1))
    ).drop(count_col)
    return salted.join(replicated, [key, SALT_COLUMN]).drop(SALT_COLUMN)
