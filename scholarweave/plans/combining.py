"""Helpers for combining DataFrames with unions and joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def append_missing(df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append the distinct rows of ``new_df`` whose key is not already in ``df``."""
    return df.unionByName(new_df.distinct().join(df, list(key), "anti"))


def filter_new_rows(
    batch: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a small batch whose key is not in a large history table.

    A direct anti join would shuffle the history. Filtering it to the batch's keys first lets Spark
    broadcast the batch, if it is small enough, and only scan the history.
    """
    existing_keys = history.select(*key).join(batch.select(*key), list(key), "semi")
    return batch.join(existing_keys, list(key), "anti")


def sum_counts_with_zero_fill(
    counts: DataFrame, expected: Iterable[Sequence[str]]
) -> DataFrame:
    """Sum ``n`` grouped by all other columns, filling in zero for missing ``expected`` keys."""
    key = [column for column in counts.columns if column != "n"]
    key_structs = [
        struct(
            *(lit(value).alias(name) for name, value in zip(key, values, strict=True))
        )
        for values in expected
    ]
    zeros = counts.sparkSession.range(0, 1, 1, 1).select(
        inline(array(*key_structs)), lit(0)
    )
    return (
        counts.select(*key, "n").union(zeros).groupBy(*key).agg(F.sum("n").alias("n"))
    )
