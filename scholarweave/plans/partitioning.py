"""Partitioning and scan helpers for work that Spark cannot size from input bytes alone."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scholarweave.plans import limits
from scholarweave.plans.workspace import materialize


def estimate_partitions(spark: SparkSession, size: int) -> int:
    """Choose a partition count for ``size`` rows so that cores are busy and tasks fit in memory."""
    cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size / limits.MIN_ROWS_PER_TASK),
    )
    return max(2, cores, math.ceil(size / limits.MAX_ROWS_PER_TASK))


def is_small(scan: DataFrame) -> bool:
    """Return whether a scan is too small to use all cores, which makes it cheap to shuffle."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.rdd.getNumPartitions() < limits.MIN_PARTITIONS_PER_CORE * cores


def repartition_if_small(scan: DataFrame, *key: str) -> DataFrame:
    """Repartition a small scan across all cores for costly per-row work; keep a large one as is."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores, *key) if is_small(scan) else scan


def make_probe_preparer(scan: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prepares a typically small set of keys for a join with ``scan``.

    For a large scan, the keys are deduplicated and materialized first. Spark then knows their size,
    broadcasts them if possible, and does not start an unnecessary shuffle of the scan.
    """
    if is_small(scan):
        return lambda keys: keys
    return lambda keys: materialize(keys.distinct())


def build_pushdown_filters(batch: DataFrame, size: int) -> dict[str, Column]:
    """Build an IN predicate from the values of each column in a batch of ``size`` rows.

    Applied before a join with a small batch, it lets Parquet skip non-matching data in a table
    sorted by that column. For a large batch, every predicate is a literal true.
    """
    if size > limits.MAX_FILTER_KEYS:
        return dict.fromkeys(batch.columns, lit(True))
    values = batch.toArrow().to_pydict()
    return {name: col(name).isin(set(values[name])) for name in batch.columns}
