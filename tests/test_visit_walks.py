"""Tests for when visit recommendations are restricted to the visited authors' local subgraph."""

from __future__ import annotations

from dataclasses import replace

from scholarweave.operators.bibliography import AUTHOR, Bibliography
from scholarweave.operators.recommend import recommend_for_visits
from tests.measuring import results_of, make_random_bibliography


def test_subgraph_is_used_only_for_small_visit_batches(spark):
    ranks = {AUTHOR: spark.range(300).selectExpr("id", "1D AS pagerank")}
    bibliography = replace(make_random_bibliography(spark, 300, 3), ranks=ranks)
    visit_exprs = (
        "id AS visit_id",
        "'author' AS page",
        "string(id) AS entity_id",
        "'2' AS method",
    )
    with results_of(Bibliography, "around") as subgraphs:
        large_batch_rows = recommend_for_visits(
            bibliography, spark.range(100).selectExpr(*visit_exprs)
        ).collect()
        assert not subgraphs
        small_batch_rows = recommend_for_visits(
            bibliography, spark.range(2).selectExpr(*visit_exprs)
        ).collect()
        assert subgraphs
    assert small_batch_rows
    assert sorted(small_batch_rows) == sorted(
        row for row in large_batch_rows if row.visit_id < 2
    )
