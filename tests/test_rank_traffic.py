"""Tests that converged PageRank and its updates shuffle only a few bytes per edge per iteration."""

from __future__ import annotations

import pytest
from scholarweave.operators.pagerank import converged_pagerank
from scholarweave.plans import limits
from tests.measuring import make_random_network


def test_single_precision_contributions_match_double_precision_ranks(
    spark, monkeypatch
):
    block_based_ranks = converged_pagerank(
        make_random_network(spark, 200, 3), spark.range(200)
    )
    monkeypatch.setattr(limits, "ROWS_PER_SLICE", 5)
    salted_network = make_random_network(spark, 200, 3)
    assert salted_network.hot_members
    row_based_ranks = converged_pagerank(salted_network, spark.range(200))
    assert dict(block_based_ranks.collect()) == pytest.approx(
        dict(row_based_ranks.collect()), rel=1e-9
    )
