"""Tests that shuffle size, disk usage and rows per task stay within bounds."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import explode, lower
from scholarweave.learning import disambiguation
from scholarweave.operators import search, similarity, triangles
from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.neighbourhoods import Neighbourhoods
from scholarweave.operators.similarity import find_most_similar
from scholarweave.plans import limits
from scholarweave.sources.search_index import POSTINGS, build_index_rows
from tests.comparing import get_physical_plan
from tests.measuring import results_of, make_random_network


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(limits, "MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr(limits, "MAX_ROWS_PER_TASK", 500)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("everyone", [True, False])
def test_similar_pairs_are_generated_in_bounded_tasks_and_never_shuffled(
    spark, everyone
):
    neighbourhoods = Neighbourhoods.of(make_random_network(spark, 300, 3))
    matches = find_most_similar(neighbourhoods, None if everyone else spark.range(200))
    assert not re.search(
        r"hashpartitioning\(node1#\d+L, node2", get_physical_plan(matches)
    )
    assert matches.rdd.getNumPartitions() >= 20


@pytest.mark.usefixtures("small_tasks")
def test_partitions_are_sized_by_output_edge_count(spark):
    edges = make_random_network(spark, 200, 10).edges()
    assert edges.count() / edges.rdd.getNumPartitions() <= 500


def test_similarity_search_with_few_sources_prunes_unrelated_entries(spark):
    network = make_random_network(spark, 2_000, 3)
    neighbourhoods = Neighbourhoods.of(network)
    source = network.memberships.orderBy("id").limit(1)
    with results_of(similarity, "_within_reach") as pruned:
        matches = find_most_similar(neighbourhoods, source)
    assert pruned[0].entries.count() < neighbourhoods.count / 20
    assert not set(matches.inputFiles()) & set(neighbourhoods.entries.inputFiles())
    expected = find_most_similar(neighbourhoods).filter(f"node1 = {source.first().id}")
    assert sorted(matches.collect()) == sorted(expected.collect())


def test_topics_not_shared_by_same_name_authors_are_filtered_early(spark, sample_dir):
    with results_of(disambiguation, "_topic_clues") as topic_features:
        disambiguation.disambiguate(Bibliography.read(spark, sample_dir))
    assert (
        topic_features[0].groupBy("clue").count().groupBy().min("count").first()[0] == 2
    )


def test_postings_are_built_without_exploding_ngrams(spark):
    # The names are synthetic test data.
    texts = ["", "a", "Banana", "\0\0a", "İÉß 图谱", None]
    rows = [
        (label, i - 2, text) for label in ("a", "b") for i, text in enumerate(texts)
    ]
    names = spark.createDataFrame(
        [*rows, ("c", 0, "")], "label string, id long, name string"
    )
    with results_of(search, "with_grams") as exploded_ngrams:
        postings = build_index_rows(names)[0][POSTINGS].select("gram", explode("ids"))
    assert not exploded_ngrams
    ngrams = search.with_grams(names.dropna(), lower("name"), search.NGRAM_WIDTHS)
    expected = ngrams.select("gram", "id").distinct()
    assert sorted(postings.collect()) == sorted(expected.collect())


def test_triangle_count_uses_one_row_per_tie(spark):
    network = make_random_network(spark, 100, 8)
    with results_of(triangles, "_walks_through_small_groups") as walks:
        triangles.count_triangles(network, spark.range(100))
    assert walks[0].count() <= network.ties(with_self=True).count() + 100
