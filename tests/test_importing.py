"""Tests that a stored graph and its derived data match a full rebuild after imports."""

from __future__ import annotations

import pytest
from scholarweave.operators.bibliography import (
    ARTICLE,
    AUTHOR,
    GRAPH_TABLES,
    Bibliography,
)
from scholarweave.operators.pagerank import TOLERANCE
from scholarweave.operators.property_graph import PropertyGraph
from scholarweave.sources.graph_store import GraphStore
from scholarweave.sources.tables import SCHEMAS
from scholarweave.streaming.arrivals import read_file_stream
from scholarweave.streaming.graph_updates import ingest_authorships
from tests import brute_force, sites
from tests.comparing import sorted_column, sorted_rows, run_sql

# Synthetic rows to add to the small site.
NEW_ROWS = {
    "authors": [(0, "Zed Newman"), (9, None)],
    "articles": [(107, "Graph Bridges")],
    "research_fields": [(203, "Optics")],
    "authorships": [(0, 107, None), (4, 107, None), (5, 107, None), (3, 102, None)],
    "article_fields": [(203, 107), (203, 101)],
}
# Rows an import must ignore: duplicates, existing records, null ids and unknown foreign keys.
DIRTY_ROWS = {
    "authors": [(0, "Zed Newman"), (0, "A. Lesser"), (1, "Renamed"), (None, "Nobody")],
    "articles": [],
    "research_fields": [],
    "authorships": [(0, 107, None), (1, 101, None), (None, 101, None), (107, 1, None)],
    "article_fields": [(201, 101), (204, 107)],
}


def _tables(spark, folder, *sources) -> dict:
    folder.mkdir()
    rows_by_table = {
        name: [row for source in sources for row in source[name]]
        for name in GRAPH_TABLES
    }
    bibliography = Bibliography.read(spark, sites.write_site(folder, rows_by_table))
    return {name: bibliography.tables[name] for name in GRAPH_TABLES}


def _assert_ranks_match(ranks, links, iterations: int = 120) -> None:
    ranks = dict(ranks.select("id", "pagerank").collect())
    expected = brute_force.pagerank(
        list(ranks), brute_force.cooccurrence_counts(links), iterations
    )
    assert ranks == pytest.approx(expected, rel=TOLERANCE)


def _assert_matches_rebuild(graph_store: GraphStore, rebuilt: Bibliography) -> None:
    actual = graph_store.graph().project()
    expected = PropertyGraph.of(rebuilt)
    assert sorted_rows(actual.vertices, "label", "id", "name") == sorted_rows(
        expected.vertices
    )
    assert sorted_rows(actual.edges) == sorted_rows(expected.edges)


def test_streamed_authorships_update_page_index(spark, small, tmp_path):
    graph_store = GraphStore(spark, str(tmp_path / "graph"))
    input_dir = str(tmp_path / "inbox")
    graph_store.load_if_absent(small)
    rows = [(8, 106, None), (8, 106, None), (8, 999, None), (1, 101, None)]
    spark.createDataFrame(rows, SCHEMAS["authorships"]).coalesce(1).write.parquet(
        input_dir
    )
    ingest_authorships(
        read_file_stream(spark, input_dir, "authorships"), graph_store, interval=None
    ).awaitTermination()
    assert sorted_column(
        graph_store.index().linked(AUTHOR, ARTICLE, "王 伟"), "name"
    ) == ["Orphan Note"]
