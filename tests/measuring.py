"""Helpers for measuring rows read, intermediate results and shuffle file sizes."""

from __future__ import annotations

import random
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.network import Network
from scholarweave.plans import loop
from scholarweave.sources.keyed import BucketedFiles
from scholarweave.sources.store import Store


@contextmanager
def lookups_of(store: Store) -> Iterator[Counter]:
    """Count rows read per keyed table: decoded Parquet rows for lookups, all for full scans."""
    rows_read = Counter()
    original_having = BucketedFiles.having
    original_whole = BucketedFiles.whole

    def record_read(table: BucketedFiles, num_rows: int) -> None:
        rows_read[
            table.paths[0].removeprefix(f"{store.location}/data/").split("-")[0]
        ] += num_rows

    def tracked_lookup(table: BucketedFiles, keys):
        df = original_having(table, keys)
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        record_read(table, scan.metrics().apply("numOutputRows").value())
        return df

    def tracked_scan(table: BucketedFiles):
        record_read(table, table.size)
        return original_whole(table)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BucketedFiles, "having", tracked_lookup)
        patch.setattr(BucketedFiles, "whole", tracked_scan)
        yield rows_read


def make_random_network(
    spark: SparkSession, num_groups: int, group_size: int
) -> Network:
    """Build ``num_groups`` equal-sized groups, sampled from a pool of ``num_groups`` members."""
    rng = random.Random(num_groups)
    rows = [
        (id_, group)
        for group in range(num_groups)
        for id_ in rng.sample(range(num_groups), group_size)
    ]
    return Network.of(spark.createDataFrame(rows, "id long, group long"))


@contextmanager
def results_of(owner: object, name: str) -> Iterator[list]:
    """Spy on a function of a module or class, recording the return value of each call."""
    results, original = [], getattr(owner, name)

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield results


def retained_shuffle_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Return the size of a job's shuffle files still on disk after its result is collected."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getAbsolutePath()) for local_dir in disk_manager.localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    result = job()
    retained_bytes = 0
    result.collect()
    # Spark deletes shuffle files asynchronously.
    time.sleep(1)
    for path in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            retained_bytes += path.stat().st_size
    return retained_bytes


def total_shuffle_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Return the size of a job's shuffle files, including those its loops normally clean up."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loop, "short_lived_shuffles", nullcontext)
        patch.setattr(RDD, "cleanShuffleDependencies", lambda _: None)
        return retained_shuffle_bytes(spark, job)


def session_without_broadcast_joins(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_random_bibliography(
    spark: SparkSession, num_articles: int, authors_per_article: int
) -> Bibliography:
    """Build a single-field bibliography with authorships from ``make_random_network``.

    Every other article is dated 2025.
    """
    # The names are synthetic test data.
    entities = spark.range(num_articles).selectExpr(
        "id", "sha2(string(id), 256) AS name"
    )
    added_at_expr = "if(group % 2 = 0, timestamp'2025-01-01', null) AS added_at"
    memberships = make_random_network(
        spark, num_articles, authors_per_article
    ).memberships
    return Bibliography(
        {
            "authors": entities,
            "articles": entities,
            "research_fields": entities.filter("id = 0"),
            "authorships": memberships.selectExpr(
                "id AS author_id", "group AS article_id", added_at_expr
            ),
            "article_fields": entities.selectExpr("0L AS field_id", "id AS article_id"),
        }
    )
