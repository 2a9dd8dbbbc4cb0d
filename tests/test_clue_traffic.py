"""Efficiency tests for finding co-authors shared by authors with the same name."""

from __future__ import annotations

from scholarweave.learning import disambiguation
from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.network import Network
from tests.measuring import results_of


def test_ties_are_computed_once_and_unshared_coauthors_are_filtered_early(
    spark, sample_dir
):
    with (
        results_of(Network, "ties") as ties,
        results_of(disambiguation, "_coauthor_clues") as coauthor_features,
    ):
        disambiguation.disambiguate(Bibliography.read(spark, sample_dir))
    assert len(ties) == 1
    assert (
        coauthor_features[0].groupBy("clue").count().groupBy().min("count").first()[0]
        == 2
    )
