"""Author recommendations for visitors to an author's page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, lit

from scholarweave.operators.bibliography import AUTHOR, Bibliography
from scholarweave.operators.centrality import top_ranked_overall
from scholarweave.operators.neighbourhoods import Neighbourhoods
from scholarweave.operators.search import filter_by_names, filter_visits_by_page
from scholarweave.operators.similarity import (
    MAX_MATCHES,
    SIMILARITY_MAX_HOPS,
    find_most_similar,
)
from scholarweave.plans.combining import append_missing, union_all
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

PAGERANK, SIMILARITY = "pagerank", "similarity"
# The value the page's form submits for each recommendation method.
METHOD_CODES = {PAGERANK: "1", SIMILARITY: "2"}
# Approximate number of authors within SIMILARITY_MAX_HOPS of a given author.
_NEARBY_AUTHOR_COUNT = 100


def with_match_names(
    matches: DataFrame, entities: DataFrame, source_col: str
) -> DataFrame:
    """Rename ``node1`` to ``source_col`` and ``node2`` to ``id``, and add the match's ``name``."""
    return matches.withColumnsRenamed({"node1": source_col, "node2": "id"}).join(
        entities, "id"
    )


def find_similar_by_name(
    bibliography: Bibliography, authors: DataFrame, limit: int = MAX_MATCHES
) -> DataFrame:
    """Return ``(page_name, position, author_id, id, name, similarity)`` for the given authors.

    Authors with the same name share a page: their top matches are pooled, and the best ``limit``
    are kept.
    """
    matches = find_most_similar(
        Neighbourhoods.of(bibliography.coauthors), authors, limit
    )
    candidates = with_match_names(matches, bibliography.authors, "author_id").join(
        authors.select("id", "name").toDF("author_id", "page_name"), "author_id"
    )
    order_by = [desc("similarity"), asc_nulls_last("name"), "id", "author_id"]
    top_matches = top_n_per_group(candidates, ["page_name"], order_by, limit)
    return top_matches.select(
        "page_name", "position", "author_id", "id", "name", "similarity"
    )


def find_similar_to_author(
    bibliography: Bibliography, name: str, limit: int = MAX_MATCHES
) -> DataFrame:
    """Run ``find_similar_by_name`` for one name, using only the surrounding subgraph."""
    authors = filter_by_names(bibliography.authors, name)
    return find_similar_by_name(
        bibliography.around(authors, SIMILARITY_MAX_HOPS), authors, limit
    )


def recommend(
    bibliography: Bibliography,
    name: str,
    method: str = SIMILARITY,
    limit: int = MAX_MATCHES,
) -> DataFrame:
    """Return ``(position, id, name, score)``, by similarity to ``name`` or by global PageRank."""
    if method == SIMILARITY:
        recommendations = find_similar_to_author(bibliography, name, limit)
    elif method == PAGERANK:
        recommendations = top_ranked_overall(bibliography, AUTHOR, limit)
    else:
        raise ValueError(
            f"unknown method {method!r}; choose from {', '.join(METHOD_CODES)}"
        )
    return recommendations.select("position", "id", "name", col(method).alias("score"))


def recommend_for_visits(
    bibliography: Bibliography, visits: DataFrame, limit: int = MAX_MATCHES
) -> DataFrame:
    """Return ``(visit_id, method, position, id, name, score)`` for each recommendation request.

    Each list is computed once, however many visits request it. The similarity search is limited to
    the subgraph around the visited names, unless that would cover nearly all authors.
    """
    authors = bibliography.authors
    method = col("method")
    requests = filter_visits_by_page(visits, AUTHOR).filter(
        method.isin(*METHOD_CODES.values())
    )
    requests, num_requests = materialize_measured(
        requests.select("visit_id", "method", "id").distinct()
    )
    requests = salted_join(requests, authors, ["id"], num_requests)
    requests = materialize(
        requests.select("visit_id", "method", col("name").alias("page_name"))
    )

    top_ranked = top_ranked_overall(bibliography, AUTHOR, limit).withColumn(
        "method", lit(METHOD_CODES[PAGERANK])
    )
    by_rank = requests.join(broadcast(materialize(top_ranked)), "method")
    requests = requests.filter(method == METHOD_CODES[SIMILARITY])
    names = requests.select(col("page_name").alias("name")).distinct()
    matched_authors, num_matched = materialize_measured(
        authors.join(names, "name", "semi")
    )
    if num_matched * _NEARBY_AUTHOR_COUNT < authors.count():
        bibliography = bibliography.around(matched_authors, SIMILARITY_MAX_HOPS)
    similar = find_similar_by_name(bibliography, matched_authors, limit)
    by_similarity = salted_join(requests, similar, ["page_name"], num_requests)
    return union_all(
        df.select(
            "visit_id",
            "method",
            "position",
            "id",
            "name",
            col(score_col).alias("score"),
        )
        for df, score_col in ((by_rank, PAGERANK), (by_similarity, SIMILARITY))
    )


def append_recommendations(
    search_results: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return ``(id, name, origin)`` for search results plus recommended authors not among them."""
    return append_missing(
        search_results.select("id", "name", lit("search").alias("origin")),
        recommendations.select("id", "name", lit("recommended").alias("origin")),
        ["id"],
    )
