"""Tests for connected components and communities, especially with long paths or large groups."""

from __future__ import annotations

import random
from itertools import pairwise
from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from scholarweave.operators import components as contraction
from scholarweave.operators.communities import detect_communities
from scholarweave.operators.components import merge_groups, find_roots
from scholarweave.operators.link_list import Digraph
from scholarweave.operators.network import Network
from scholarweave.operators.strong_components import (
    find_strong_component_of,
    find_strong_components,
)
from scholarweave.plans import limits
from tests import brute_force, sites
from tests.comparing import sorted_column, sorted_rows

_NODES = st.integers(-12, 12)
_FEW_EXAMPLES = settings(max_examples=3, deadline=None, derandomize=True, database=None)


def _strong_components(spark, edges):
    graph = Digraph.of(spark.createDataFrame(edges, "src long, dst long"))
    return dict(find_strong_components(graph).select("id", "component").collect())


def test_long_chain_across_partitions_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(limits, "MEMBERSHIPS_PER_CONTRACTION", 2_000)
    chain = spark.range(1, 5_000).repartition(16).select(array("id", col("id") + 1))
    components = merge_groups(chain.toDF("members"))
    assert sorted_rows(components.groupBy("component", "n_members").count()) == [
        (1, 5_000, 5_000)
    ]


def test_small_graph_is_contracted_in_one_level(spark, monkeypatch):
    materialize_spy = Mock(wraps=contraction.materialize_measured)
    monkeypatch.setattr(contraction, "materialize_measured", materialize_spy)
    chain = spark.range(1, 500).repartition(16).select(array("id", col("id") + 1))
    roots, size = find_roots(chain.toDF("members"))
    assert (size, materialize_spy.call_count) == (500, 1)
    assert sorted_column(roots.groupBy("root").count(), "count") == [500]


@_FEW_EXAMPLES
@given(st.lists(st.lists(_NODES, min_size=1, max_size=3), min_size=8, max_size=20))
def test_components_match_reachability(spark, groups):
    ties = brute_force.cooccurrence_counts(
        (id_, group_id) for group_id, group in enumerate(groups) for id_ in group
    )
    reachable_by_id = {
        id_: brute_force.reachable(ties, id_) for group in groups for id_ in group
    }
    groups_df = spark.createDataFrame(
        [(group,) for group in groups], "members array<bigint>"
    )
    expected = sorted(
        (id_, min(reachable), len(reachable))
        for id_, reachable in reachable_by_id.items()
    )
    assert sorted_rows(merge_groups(groups_df)) == expected


@_FEW_EXAMPLES
@given(st.lists(st.tuples(_NODES, _NODES), min_size=20, max_size=35))
@example([(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 6), (7, 1)])
def test_strong_components_match_mutual_reachability(spark, edges):
    assert _strong_components(spark, edges) == brute_force.strong_components(edges)


def test_strong_components_of_long_cycle_and_long_path(spark):
    edges = [*pairwise([*range(600), 0]), (0, 1_000), *pairwise(range(1_000, 1_400))]
    expected = {
        **dict.fromkeys(range(600), 0),
        **{node: node for node in range(1_000, 1_400)},
    }
    assert _strong_components(spark, edges) == expected


@pytest.mark.parametrize(
    ("node", "expected"), [("c", ["b", "c"]), ("z", ["z"]), ("?", [])]
)
def test_finds_strong_component_of_given_node(spark, node, expected):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("z", "z")]
    graph = Digraph.of(spark.createDataFrame(edges, ["src", "dst"]))
    assert sorted_column(find_strong_component_of(graph, node), "id") == expected


def test_subgraphs_too_large_for_one_task_are_split_again(spark):
    rng = random.Random(3)
    triangles = [
        (3 * i + offset, 3 * i + (offset + 1) % 3)
        for i in range(15)
        for offset in range(3)
    ]
    edges = triangles + [tuple(sorted(rng.sample(range(45), 2))) for _ in range(70)]
    with sites.tight_limits():
        assert _strong_components(spark, edges) == brute_force.strong_components(edges)


def test_label_propagation_with_large_groups_matches_brute_force(spark, tight_limits):
    memberships = sites.make_skewed_memberships(6)
    members = sorted({member for member, _ in memberships})
    network = Network.of(spark.createDataFrame(memberships, "id long, group long"))
    actual = detect_communities(
        network, network.memberships.select("id").distinct(), iterations=3
    )
    expected = brute_force.label_propagation(
        members, brute_force.cooccurrence_counts(memberships), 3
    )
    assert dict(actual.select("id", "community").collect()) == expected
