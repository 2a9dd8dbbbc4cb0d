"""Tests for table storage: commits, the graph store, dumps, and the review store."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from scholarweave.operators.bibliography import AUTHOR, FIELD, Bibliography
from scholarweave.operators.property_graph import PropertyGraph
from scholarweave.queries import graph, recommenders
from scholarweave.sources import graph_dump, store
from scholarweave.sources.graph_store import GraphStore, PartialGraphError
from scholarweave.sources.store import Store, Table, merge_latest, merge_sums
from scholarweave.sources.tables import read_table
from tests import sites
from tests.comparing import sorted_column, get_physical_plan, sorted_rows

LATEST_TABLE = Table("latest", "id bigint, value bigint", merge_latest("id"))
SUMS_TABLE = Table("sums", "id bigint, value bigint", merge_sums("id"))


def _with_failing_column(df, column):
    return df.withColumn(
        column, raise_error("disk full").cast(df.schema[column].dataType)
    )


def _read_json_lines(folder):
    lines = (
        line for path in folder.glob("*.json") for line in path.read_text().splitlines()
    )
    return sorted(tuple(json.loads(line).items()) for line in lines)


class TestStore:
    def test_appends_use_per_table_merge_strategy(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
        writer = Store(spark, str(tmp_path))
        for value in range(1, 6):
            batch_df = spark.range(6 - value).withColumn("value", lit(value))
            writer.commit(append={LATEST_TABLE: batch_df, SUMS_TABLE: batch_df})
        reader = Store(spark, str(tmp_path))
        assert sorted_rows(reader.read(LATEST_TABLE)) == [
            (0, 5),
            (1, 4),
            (2, 3),
            (3, 2),
            (4, 1),
        ]
        assert sorted_rows(reader.read(SUMS_TABLE)) == [
            (0, 15),
            (1, 10),
            (2, 6),
            (3, 3),
            (4, 1),
        ]
        assert (
            len(list((tmp_path / "data").iterdir())) - len(reader.unused_folders()) == 4
        )

    def test_failed_commit_leaves_tables_unchanged(self, spark, tmp_path):
        table_store = Store(spark, str(tmp_path))
        batch_df = spark.range(1).withColumn("value", lit(1))
        table_store.commit(append={LATEST_TABLE: batch_df, SUMS_TABLE: batch_df})
        with pytest.raises(PySparkException):
            table_store.commit(
                append={
                    SUMS_TABLE: batch_df,
                    LATEST_TABLE: _with_failing_column(batch_df, "value"),
                },
                batch_id=0,
            )
        assert sorted_rows(table_store.read(SUMS_TABLE)) == [(0, 1)]
        assert not table_store.has_batch(0)

    def test_has_batch_raises_after_checkpoint_loss(self, spark, tmp_path):
        table_store = Store(spark, str(tmp_path))
        table_store.commit(batch_id=3)
        assert table_store.has_batch(3)
        assert not table_store.has_batch(4)
        with pytest.raises(RuntimeError, match="progress"):
            table_store.has_batch(0)


class TestGraphStore:
    def test_load_if_absent_skips_only_after_complete_load(
        self, spark, small, tmp_path, caplog
    ):
        graph_store = GraphStore(spark, str(tmp_path))
        source_graph = PropertyGraph.of(small, types=["WRITE"])
        with pytest.raises(PySparkException):
            graph_store.write(
                PropertyGraph(
                    source_graph.vertices,
                    _with_failing_column(source_graph.edges, "weight"),
                )
            )
        assert graph_store.load_if_absent(small)
        written_paths = sorted(tmp_path.rglob("*"))
        assert not graph_store.load_if_absent(small, labels=[FIELD])
        assert sorted(tmp_path.rglob("*")) == written_paths
        assert "Skipped" in caplog.text
        totals_df = graph_store.graph().census().groupBy("kind").sum("n")
        assert sorted_rows(totals_df) == [("edge", 50), ("vertex", 16)]

        author_graph = graph_store.graph().project([AUTHOR])
        assert author_graph.vertices.count() == 8
        assert sorted_column(author_graph.edges, "type") == ["coauthor"] * 10
        assert "PartitionFilters" in get_physical_plan(author_graph.vertices)
        assert graph_store.graph().undirected("contain").count() == 12
        with pytest.raises(ValueError, match="cites"):
            graph_store.graph().project(types=["cites"])

    def test_partial_graph_cannot_replace_full_graph(self, spark, small_dir, tmp_path):
        location = str(tmp_path)
        graph.vertex_scan(spark, small_dir, location=location)
        for job in (
            graph.graph_load_if_absent,
            recommenders.recommendations_from_store,
        ):
            with pytest.raises(PartialGraphError, match="without WRITE"):
                job(spark, small_dir, location=location)

        edge_count = graph.graph_build(spark, small_dir, location=location).count()
        with pytest.raises(PartialGraphError, match="would lose"):
            graph.graph_projection(spark, small_dir, location=location)
        assert GraphStore(spark, location).graph().edges.count() == edge_count

    def test_invalid_rows_are_quarantined_with_reason(self, spark, tmp_path):
        authorships = [
            (1, 101, None),
            (1, 101, sites.at(3, 1)),
            (None, 101, None),
            (1, 999, None),
        ]
        data_dir = sites.write_site(
            tmp_path / "site", {**sites.SMALL_SITE, "authorships": authorships}
        )
        graph_store = GraphStore(spark, str(tmp_path / "graph"))
        graph_store.load(Bibliography.read(spark, data_dir))
        invalid_rows = [
            ("null_id", '{"author_id":null,"article_id":101,"added_at":null}'),
            ("unknown_id", '{"author_id":1,"article_id":999,"added_at":null}'),
        ]
        assert sorted_rows(graph_store.set_aside(), "finding", "row") == invalid_rows

        graph.graph_integrity_report(spark, data_dir, location=str(tmp_path / "repair"))
        violations_df = spark.read.parquet(str(tmp_path / "repair")).filter(
            "table_name = 'authorships'"
        )
        duplicate_row = (
            '{"author_id":1,"article_id":101,"added_at":"2024-03-01T00:00:00.000000Z"}'
        )
        assert sorted_rows(violations_df, "finding", "row") == sorted(
            [*invalid_rows, ("repeat", duplicate_row)]
        )


class TestDump:
    def test_malformed_records_are_reported(self, spark, small, tmp_path):
        graph_dump.dump_graph(small, str(tmp_path / "dump"))
        # These malformed records are synthetic test data.
        malformed_records = [
            '{"label":"author","id":',
            '{"label":"author","id":"x"}',
            '{"label":"x","id":1}',
        ]
        (tmp_path / "dump" / "vertices" / "part-damaged.json").write_text(
            "\n".join(malformed_records)
        )
        restored_store = GraphStore(spark, str(tmp_path / "graph"))
        assert graph_dump.restore_graph(str(tmp_path / "dump"), restored_store) == 3
        assert sorted_column(restored_store.set_aside(), "row") == sorted(
            malformed_records
        )
        assert sorted_rows(restored_store.graph().vertices) == sorted_rows(
            small.vertices()
        )
        assert sorted_rows(restored_store.bibliography().links(FIELD)) == sorted_rows(
            small.links(FIELD)
        )

    def test_restore_raises_on_incomplete_dump(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            graph_dump.restore_graph(
                str(tmp_path), GraphStore(spark, str(tmp_path / "graph"))
            )


def test_backtest_saves_precision_and_recall(spark, tmp_path):
    holdout_authorships = [(1, 106, sites.at(11, 1)), (4, 106, sites.at(11, 1))]
    site = {
        **sites.SMALL_SITE,
        "authorships": [*sites.SMALL_SITE["authorships"], *holdout_authorships],
    }
    location = str(tmp_path / "scores")
    recommenders.recommender_backtest(
        spark, sites.write_site(tmp_path, site), location=location
    )
    expected = [
        ("pagerank", round(2 / 14, 6), 1.0),
        ("similarity", round(2 / 6, 6), 1.0),
    ]
    assert sorted_rows(spark.read.parquet(location)) == expected


def test_author_network_export_writes_nodes_and_links(spark, small_dir, tmp_path):
    graph.author_network_export(
        spark, small_dir, name="Ed Moss", location=str(tmp_path)
    )
    assert _read_json_lines(tmp_path / "nodes") == [
        (("id", 5), ("name", "Ed Moss"), ("radius", 0.0)),
        (("id", 6), ("name", "Bo Chen"), ("radius", 0.0)),
    ]
    assert _read_json_lines(tmp_path / "links") == [
        (("source", 5), ("target", 6), ("weight", 1))
    ]
