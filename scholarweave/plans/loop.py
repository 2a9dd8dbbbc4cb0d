"""Support for iterative jobs whose state is a table keyed by ``id``.

Static tables are partitioned once and cached. The state keeps its partitioning across checkpoints,
so an iteration shuffles only the messages it sends. Adaptive query execution would repartition the
state, so each loop disables it in a separate session and leaves the caller's configuration
unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import SALT_COLUMN, HotKeys
from scholarweave.plans.workspace import (
    materialize,
    get_checkpoint_dir,
    short_lived_shuffles,
)

# Materialize the state as a table at this interval. This bounds recomputation after an executor
# failure and resets Spark's size estimates, which every join multiplies.
ITERATIONS_PER_TABLE = 12

_LOOP_SPARK_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    # Every iteration is replanned, so keep planning cheap and reuse previously compiled code.
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": False,
}
_ID_KEY = HotKeys(("id",))


@dataclass(frozen=True)
class CachedTable:
    """A cached table partitioned by key, with its hot keys salted."""

    rows: DataFrame
    hot: HotKeys

    def join(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``values`` without shuffling the cached table."""
        replicated = self.hot.copy(values).hint("shuffle_hash")
        return self.rows.join(replicated, self.hot.sliced_key, how).drop(SALT_COLUMN)


class Loop:
    """Context manager for one iterative job over tables of about ``size`` rows."""

    def __init__(self, spark: SparkSession, size: int):
        get_checkpoint_dir(spark)
        self.partitions = estimate_partitions(spark, size)
        self._caller = spark
        self._session = spark.newSession()
        # A new session inherits the application's config, but not the caller's runtime overrides.
        overrides = dict(spark.conf.getAll.items() - self._session.conf.getAll.items())
        conf = {
            **overrides,
            **_LOOP_SPARK_CONF,
            "spark.sql.shuffle.partitions": self.partitions,
        }
        for name, value in conf.items():
            self._session.conf.set(name, value)
        self._cached: list[DataFrame | RDD] = []
        self._iterations = 0

    def __enter__(self) -> Loop:
        return self

    def __exit__(self, *_: object) -> None:
        for dataset in self._cached:
            dataset.unpersist()

    def pin(self, df: DataFrame, hot: HotKeys = _ID_KEY) -> CachedTable:
        """Partition ``df`` (by ``id`` by default) and cache it until the loop ends."""
        salted = _bind_to_session(hot.split(df), self._session)
        cached = salted.repartition(self.partitions, *hot.sliced_key).persist()
        self._cached.append(cached)
        return CachedTable(cached, hot)

    def join_in_place(self) -> None:
        """Allow shuffle-free joins of tables co-partitioned on a subset of the join keys."""
        self._session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)

    def keep(self, blocks: RDD) -> RDD:
        """Cache an RDD of array blocks until the loop ends."""
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        return blocks

    def advance(self, state: DataFrame) -> DataFrame:
        """End an iteration with a lazy checkpoint, which is computed by the next ``save``."""
        return self._next(state).checkpoint(eager=False)

    def save(
        self, state: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """End an iteration with an eager checkpoint and observe a metric (row count by default).

        Only a saved state may be used after the loop. Its shuffle files are deleted immediately.
        """
        observation = Observation()
        metric = count("*") if metric is None else metric
        with short_lived_shuffles(self._session):
            saved = (
                self._next(state)
                .observe(observation, metric.alias("value"))
                .checkpoint()
            )
        return _bind_to_session(saved, self._caller), observation.get["value"]

    def _next(self, state: DataFrame) -> DataFrame:
        self._iterations += 1
        state = _bind_to_session(state, self._session)
        if self._iterations % ITERATIONS_PER_TABLE:
            return state
        return materialize(state).repartition(self.partitions, "id")


def _bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session`` so that it is planned with that session's configuration."""
    if df.sparkSession is session:
        return df
    dataset_cls = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )
