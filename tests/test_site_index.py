"""Tests that graph store lookups match the raw tables and scan only a small part of the store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from scholarweave.operators import search
from scholarweave.operators.bibliography import ARTICLE, AUTHOR, Bibliography
from scholarweave.plans import limits
from scholarweave.queries import graph
from scholarweave.sources.adjacency import Adjacency
from scholarweave.sources.graph_store import GraphStore
from scholarweave.sources.search_index import POSTINGS
from scholarweave.sources.store import Store, Table, merge_latest
from scholarweave.sources.tables import read_table
from tests.comparing import sorted_column, get_physical_plan, sorted_rows, run_sql
from tests.measuring import lookups_of

NUM_AUTHORS = 60_000


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build an indexed graph store with synthetic names and three articles per author."""
    ids_df = spark.range(NUM_AUTHORS)
    tables = {
        "authors": ids_df.selectExpr("id", "conv(abs(xxhash64(id)), 10, 36) AS name"),
        "articles": ids_df.selectExpr(
            "id", "if(id % 2 = 0, 'Note', string(id)) AS name"
        ),
        "research_fields": spark.range(1).selectExpr("id", "'Optics' AS name"),
        "authorships": ids_df.selectExpr(
            "id author_id", "explode(sequence(id, id + 2)) article_id"
        ),
        "article_fields": ids_df.selectExpr("0L AS field_id", "id AS article_id"),
    }
    store = GraphStore(spark, str(tmp_path_factory.mktemp("large")))
    store.load_if_absent(Bibliography(tables))
    store.index_if_unindexed()
    return store, dict(tables["authors"].filter("id IN (7, 51234)").collect())


def test_index_raises_on_incomplete_store(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "data" / "vertices-0"))
    with pytest.raises(FileNotFoundError):
        GraphStore(spark, str(tmp_path)).index()


def test_rare_keywords_read_only_their_postings(large):
    store, names_by_id = large
    with lookups_of(store.store) as rows_read:
        results_df = store.index().search(
            AUTHOR, f"({'|'.join(name[2:9] for name in names_by_id.values())})"
        )
        assert sorted_column(results_df, "id") == sorted(names_by_id)
    assert 0 < rows_read["postings"] < store.store.keyed(POSTINGS).size / 50
    assert 0 < rows_read["names"] < NUM_AUTHORS / 50


def test_small_lookups_prune_buckets_and_large_lookups_avoid_edge_shuffle(spark, large):
    store, _ = large
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    authors_df = session.range(0, NUM_AUTHORS, 3).toDF("author_id")
    articles_df = Adjacency(Store(session, store.store.location)).hop(
        authors_df, AUTHOR, ARTICLE
    )
    assert "Bucketed: true" in get_physical_plan(articles_df)
    assert get_physical_plan(articles_df).count("hashpartitioning") == 1
    assert articles_df.count() == NUM_AUTHORS
    assert not spark.catalog.listTables()

    # The physical plan reports bucket pruning only when it uses a bucketed scan.
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
    postings = Store(session, store.store.location).keyed(POSTINGS)
    keys = spark.range(7, 8).select(F.hash("id"), "id").collect()
    assert "SelectedBucketsCount: 1 out of" in get_physical_plan(postings.having(keys))


def test_batched_lookups_across_multiple_folders_with_hot_key(
    spark, tmp_path, monkeypatch
):
    limit_overrides = dict(
        MIN_ROWS_PER_TASK=50, ROWS_PER_SLICE=200, ROWS_PER_PAGE=4, KEYS_PER_LOOKUP=3
    )
    for name, value in limit_overrides.items():
        monkeypatch.setattr(limits, name, value)
    table = Table(
        "values",
        "key long, item long, value int",
        merge_latest("key", "item"),
        key="key",
    )
    store = Store(spark, str(tmp_path / "it's a store"))
    skewed_df = spark.range(2_000).selectExpr(
        "if(id % 3 = 0, -9223372036854775808L, id) key", "id item"
    )
    for value, predicate in enumerate(["true", "item < 400", "item < 5", "item = 1"]):
        store.commit(
            append={table: skewed_df.filter(predicate).withColumn("value", lit(value))}
        )
    keys = [-(2**63), 1, 2, 301, 1_999, 3, None]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    results_df = store.keyed(table).near(keys_df)
    assert sorted_rows(results_df, "key", "item", "value") == sorted_rows(
        store.read(table).join(keys_df, "key")
    )
    assert store.keyed(table).join(skewed_df.select("key").distinct()).count() == 2_000
