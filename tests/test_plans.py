"""Tests for the scaling utilities: the shared checkpoint directory, loops, hot keys and top-k."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit

from scholarweave.operators.components import compute_member_components
from scholarweave.operators.neighbourhoods import Neighbourhoods
from scholarweave.operators.network import Network
from scholarweave.operators.pagerank import pagerank
from scholarweave.operators.similarity import find_most_similar
from scholarweave.plans import workspace
from scholarweave.plans.loop import Loop
from scholarweave.plans.ranking import top_n, top_n_per_group
from scholarweave.plans.skew import HotKeys
from scholarweave.sources import files
from tests.comparing import sorted_column, get_physical_plan, sorted_rows


class TestSharedFolder:
    def test_intermediate_tables_are_written_to_checkpoint_dir(self, spark):
        df = workspace.materialize(spark.range(3))
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
        )

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

    def test_only_short_lived_tables_are_deleted(self, spark):
        retained_df = workspace.materialize(spark.range(3))
        with workspace.short_lived_tables(spark):
            temp_files = workspace.materialize(spark.range(3)).inputFiles()
        assert not any(files.exists(spark, path) for path in temp_files)
        assert retained_df.count() == 3


class TestLoop:
    def test_does_not_modify_caller_session(self, spark):
        original_conf = spark.conf.getAll
        with Loop(spark, 10) as loop:
            pinned = loop.pin(spark.range(10))
            state, size = loop.save(pinned.rows)
            assert spark.conf.getAll == original_conf
        assert not pinned.rows.storageLevel.useMemory
        assert state.sparkSession is spark
        assert state.count() == size == 10

    def test_inherits_caller_runtime_config(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        with Loop(session, 10) as loop:
            loop_conf = loop.pin(session.range(10)).rows.sparkSession.conf
            assert loop_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"

    def test_preserves_state_partitioning(self, spark):
        with Loop(spark, 10) as loop:
            nodes = loop.pin(spark.range(10))
            state, _ = loop.save(
                spark.range(30).groupBy((col("id") % 10).alias("id")).count()
            )
            for _ in range(3):
                next_state = state.join(nodes.join(state.select("id")), "id")
                assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
                    nodes.join(next_state)
                )
                state, _ = loop.save(next_state)


class TestHotKeys:
    @pytest.fixture
    def rows(self, spark):
        return spark.range(3_000).withColumn(
            "key", expr("if(id % 3 = 0, -1, id % 100)")
        )

    def test_salting_distributes_hot_key_evenly(self, rows):
        hot_keys = HotKeys.find(rows, ["key"], rows_per_slice=100)
        assert sorted_rows(hot_keys.slices) == [(-1, 10)]
        assert (
            max(
                sorted_column(
                    hot_keys.split(rows).groupBy(*hot_keys.sliced_key).count(), "count"
                )
            )
            < 150
        )

    def test_salting_preserves_results(self, rows):
        hot_keys = HotKeys.find(rows, ["key"], rows_per_slice=100)
        no_hot_keys = HotKeys.find(rows, ["key"])
        assert hot_keys
        assert not no_hot_keys
        salted_df, unsalted_df = (
            keys.with_totals(rows, n=count("*")) for keys in (hot_keys, no_hot_keys)
        )
        assert "Window" not in get_physical_plan(salted_df)
        assert sorted_rows(salted_df) == sorted_rows(unsalted_df)


def test_top_k_limit_is_applied_before_shuffle(spark):
    df = spark.range(1_000).withColumn("key", col("id") % 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_n(df, [desc("id")], 3))
    assert "3, Partial" in get_physical_plan(top_n_per_group(df, ["key"], ["id"], 3))


def test_scales_linearly_with_large_group_and_high_degree_hub(spark):
    """Expanding either the group or the hub into pairs would produce about 900 million rows."""
    size, hub_id = 30_000, -1
    large_group = spark.range(size).withColumn("group", lit(0))
    spokes = spark.range(size, 2 * size).select(col("id").alias("group"))
    pairs = spokes.select(explode(array("group", lit(hub_id))).alias("id"), "group")
    network = Network.of(large_group.union(pairs))

    components = (
        compute_member_components(network).select("component", "n_members").distinct()
    )
    assert sorted_rows(components) == [(hub_id, size + 1), (0, size)]
    ranks = pagerank(network, spark.range(hub_id, 2 * size), iterations=1)
    expected = [0.15 + 0.85 * size, 1.0, 0.15 + 0.85 / size]
    actual = ranks.filter(col("id").isin(hub_id, 0, size)).orderBy("id").collect()
    assert [row.pagerank for row in actual] == pytest.approx(expected)
    matches = find_most_similar(Neighbourhoods.of(network), count=1)
    last_member_matches = matches.filter(col("node1").isin(size - 1, 2 * size - 1))
    assert sorted_rows(last_member_matches, "node2", "similarity") == [
        (0, 0.999933),
        (size, 0.333333),
    ]
