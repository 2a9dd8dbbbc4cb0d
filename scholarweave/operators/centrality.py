"""Rank authors and articles by PageRank centrality: overall, per component and per field."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scholarweave.operators.bibliography import ARTICLE, AUTHOR, Bibliography
from scholarweave.operators.components import (
    connected_components,
    filter_to_seed_component,
)
from scholarweave.operators.pagerank import pagerank, pagerank_within_components
from scholarweave.operators.search import find_first_by_name
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.ranking import top_n, top_n_per_group
from scholarweave.plans.workspace import materialize

DEFAULT_TOP_N = 10
# Number of PageRank iterations when ranking a whole network.
GLOBAL_ITERATIONS = {AUTHOR: 6, ARTICLE: 10}
# Ranks equal to this many decimals are tied, so summation order cannot affect the ranking.
RANK_DECIMALS = 6

_REPORT_COLUMNS = ["position", "id", "name", "pagerank"]


def _rank_order() -> list[Column]:
    return [F.round("pagerank", RANK_DECIMALS).desc(), col("id")]


def compute_global_ranks(bibliography: Bibliography, label: str) -> DataFrame:
    """Return ``(id, pagerank)`` for all authors or articles, ranked over the whole network."""
    if label in bibliography.ranks:
        return bibliography.ranks[label]
    network = bibliography.network(label)
    entities = bibliography.entities(label)
    return pagerank(network, entities, GLOBAL_ITERATIONS[label])


def get_top_ranked(
    ranks: DataFrame, entities: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return ``(position, id, name, pagerank)`` for the top ``count`` of the given entities."""
    return top_n(entities.join(ranks, "id"), _rank_order(), count).select(
        *_REPORT_COLUMNS
    )


def top_ranked_overall(
    bibliography: Bibliography, label: str, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top-ranked authors or articles in the whole network."""
    return get_top_ranked(
        compute_global_ranks(bibliography, label), bibliography.entities(label), count
    )


def top_ranked_in_component(
    bibliography: Bibliography, label: str, name: str, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top-ranked entities in the component of the first entity matching ``name``."""
    network = bibliography.network(label)
    entities = bibliography.entities(label)
    components = connected_components(network, entities.select("id"))
    members = materialize(
        filter_to_seed_component(components, find_first_by_name(entities, name))
    )
    return get_top_ranked(pagerank(network.among(members), members), entities, count)


def top_ranked_per_component(
    bibliography: Bibliography, label: str, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top-ranked entities per ``component``, ranking each component independently."""
    network = bibliography.network(label)
    entities = bibliography.entities(label)
    algorithms = (connected_components, pagerank_within_components)
    components, ranks = run_in_parallel(
        network.spark, (partial(fn, network, entities) for fn in algorithms)
    )
    top_ranked = top_n_per_group(
        components.join(ranks, "id"), ["component"], _rank_order(), count
    )
    return top_ranked.select("component", *_REPORT_COLUMNS)


def top_articles_per_field(
    bibliography: Bibliography, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top articles per ``field_id`` by global PageRank."""
    bibliography.check_all_links()
    members = bibliography.classifications.toDF("field_id", "id")
    return _top_ranked_per_field(bibliography, ARTICLE, members, count).select(
        "field_id", *_REPORT_COLUMNS
    )


def top_authors_per_field(
    bibliography: Bibliography, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top authors per ``field_id`` by global PageRank, with ``n_articles`` in the field."""
    bibliography.check_all_links()
    members = (
        bibliography.authorships.join(bibliography.classifications, "article_id")
        .groupBy("field_id", col("author_id").alias("id"))
        .agg(F.count("*").alias("n_articles"))
    )
    top_ranked = _top_ranked_per_field(bibliography, AUTHOR, members, count)
    return top_ranked.select("field_id", *_REPORT_COLUMNS, "n_articles")


def _top_ranked_per_field(
    bibliography: Bibliography, label: str, members: DataFrame, count: int
) -> DataFrame:
    ranked = members.join(compute_global_ranks(bibliography, label), "id")
    top_ranked = top_n_per_group(ranked, ["field_id"], _rank_order(), count)
    return top_ranked.join(bibliography.entities(label), "id")
