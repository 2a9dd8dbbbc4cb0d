"""Tests for fixed-iteration PageRank on array blocks."""

from __future__ import annotations

import pytest

from scholarweave.operators.network import Network
from scholarweave.operators.pagerank import pagerank
from scholarweave.plans import limits
from tests import brute_force
from tests.measuring import results_of, make_random_network


@pytest.mark.parametrize(
    "rows_per_task", [1_000, 1_000_000], ids=["many blocks", "two blocks"]
)
def test_articles_are_ranked_without_expanding_pairwise_ties(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(limits, "MAX_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(limits, "CROWD_SIZE", 11)
    network = make_random_network(spark, 200, 7).transposed()
    with results_of(Network, "ties") as expanded_ties:
        ranks = dict(pagerank(network, spark.range(205), 3).collect())
    assert network.crowds is not None
    assert not expanded_ties
    neighbours = brute_force.cooccurrence_counts(network.memberships.collect())
    assert ranks == pytest.approx(
        brute_force.pagerank(list(range(205)), neighbours, 3), rel=1e-12
    )
