"""Search and drill-down queries served from a stored graph alone, using a few key lookups each."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, explode, lit, xxhash64

from scholarweave.functions.keywords import escape_query
from scholarweave.functions.text import parse_id
from scholarweave.operators.bibliography import ARTICLE, AUTHOR, FIELD, Bibliography
from scholarweave.operators.search import (
    PAGE_LABELS,
    QUERY_KEY,
    MAX_RESULTS,
    extract_form_queries,
)
from scholarweave.plans.combining import union_all
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured
from scholarweave.sources.adjacency import Adjacency
from scholarweave.sources.search_index import (
    Changes,
    build_index_rows,
    build_incremental_index_rows,
    search_index,
)
from scholarweave.sources.store import Store, Table, merge_latest

log = logging.getLogger(__name__)

# Withdrawing an article removes its name here and its links, making it unreachable in the index.
NAMES_BY_ID = Table(
    "names",
    "id bigint, label string, name string",
    merge_latest("id", "label"),
    key="id",
)
IDS_BY_NAME = Table(
    "ids", "name_hash bigint, label string, name string, id bigint", key="name_hash"
)

# The neighbour labels listed on each type of page.
_NEIGHBOUR_LABELS = {AUTHOR: (ARTICLE,), ARTICLE: (AUTHOR, FIELD)}
_RESULT_COLUMNS = ["kind", "term", "n_requests", "via_id", "id", "name"]
_MAX_LOGGED_EXAMPLES = 5


def _with_name_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("name_hash", xxhash64("label", "name"))


def build_lookup_rows(bibliography: Bibliography) -> Changes:
    """Build the lookup tables and metadata that ``SiteIndex`` needs besides the adjacency lists."""
    pages = bibliography.vertices(PAGE_LABELS)
    postings, metadata = build_index_rows(pages)
    return {
        NAMES_BY_ID: bibliography.vertices(),
        IDS_BY_NAME: _with_name_hash(pages.dropna()),
        **postings,
    }, metadata


def build_incremental_lookup_rows(
    store: Store, vertices: DataFrame, row_count: int
) -> Changes:
    """Build the lookup rows to append for ``row_count`` new ``(label, id, name)`` vertices."""
    pages = vertices.filter(col("label").isin(*PAGE_LABELS))
    postings, metadata = build_incremental_index_rows(store, pages, row_count)
    return {
        NAMES_BY_ID: vertices,
        IDS_BY_NAME: _with_name_hash(pages.dropna()),
        **postings,
    }, metadata


@dataclass(frozen=True)
class SiteIndex:
    """Read-only lookups against a single store."""

    store: Store
    tiers: int

    def search(
        self, label: str, query: str, literal: bool = False, count: int = MAX_RESULTS
    ) -> DataFrame:
        """Return ``(id, name)`` of the first authors or articles matching the keywords in order."""
        query_col = escape_query(lit(query)) if literal else lit(query)
        queries = (
            self.store.spark.range(0, 1, 1, 1)
            .select(lit(label), query_col)
            .toDF(*QUERY_KEY)
        )
        results = self.search_many(queries, count)
        if not results.filter(col("status") != "ok").isEmpty():
            raise ValueError(
                f"{query!r} is no regular expression; search for it literally"
            )
        return results.select("id", "name").orderBy("id")

    def search_many(self, queries: DataFrame, count: int = MAX_RESULTS) -> DataFrame:
        """Search each ``(label, query)``, returning ``(label, query, position, status, id, name)``."""
        return search_index(self.store, self.tiers, self.with_names, queries, count)

    def with_names(self, df: DataFrame, row_count: int) -> DataFrame:
        """Join ``name`` on ``label`` and ``id``, dropping unmatched rows.

        ``df`` must be materialized, and ``row_count`` is its size.
        """
        return salted_join(
            df, self.store.keyed(NAMES_BY_ID).near(df), ["id", "label"], row_count
        )

    def linked(self, src_label: str, dst_label: str, *names: str) -> DataFrame:
        """Return the one-hop neighbours of all authors or articles with the given names.

        The result has columns ``(term, <src_label>_id, id, name)``.
        """
        term_col = explode(lit(sorted(set(names))).cast("array<string>")).alias("term")
        terms = self.store.spark.range(0, 1, 1, 1).select(term_col)
        return self._hop(self._named(terms, src_label), src_label, dst_label)

    def answer_searches(
        self, requests: DataFrame, count: int = MAX_RESULTS
    ) -> DataFrame:
        """Return ``(kind, term, n_requests, via_id, id, name)`` for each distinct logged query.

        Invalid queries return no rows and are logged as a warning.
        """
        queries = extract_form_queries(requests).groupBy(*QUERY_KEY)
        queries = materialize(
            queries.agg(count_distinct("request_id").alias("n_requests"))
        )
        results = self.search_many(queries, count)
        invalid = results.filter(col("status") != "ok").select("query")
        if examples := [row.query for row in invalid.take(_MAX_LOGGED_EXAMPLES)]:
            log.warning(
                "Skipped %d invalid queries, such as %s", invalid.count(), examples
            )
        matches = results.filter(col("status") == "ok").join(queries, QUERY_KEY)
        kind = concat("label", lit("_search"))
        return matches.select(kind, "query", "n_requests", "id", "id", "name").toDF(
            *_RESULT_COLUMNS
        )

    def answer_visits(self, visits: DataFrame) -> DataFrame:
        """Return each visited author's articles and each visited article's authors and fields.

        The schema matches ``answer_searches``. A page is resolved by id but populated by name,
        so it includes every entity with that name, each as a separate ``via_id``.
        """
        page_key = col("page").alias("label"), parse_id(col("entity_id")).alias("id")
        page_visits = visits.filter(col("page").isin(*PAGE_LABELS)).groupBy(*page_key)
        page_visits = materialize_measured(
            page_visits.agg(count_distinct("visit_id").alias("visits"))
        )
        by_name = (
            self.with_names(*page_visits)
            .dropna()
            .groupBy("label", col("name").alias("term"))
        )
        terms = materialize(by_name.agg(F.sum("visits").alias("n_requests")))

        def build_page_results(src_label: str) -> DataFrame:
            sources = self._named(
                terms.filter(col("label") == src_label).drop("label"), src_label
            )
            return union_all(
                self._hop(sources, src_label, dst_label)
                .select(lit(f"{dst_label}s"), "*")
                .toDF(*_RESULT_COLUMNS)
                for dst_label in _NEIGHBOUR_LABELS[src_label]
            )

        return union_all(
            run_in_parallel(
                self.store.spark,
                [partial(build_page_results, label) for label in _NEIGHBOUR_LABELS],
            )
        )

    def _named(self, terms: DataFrame, label: str) -> DataFrame:
        """Return one row per ``<label>_id`` whose name equals ``term``. Terms must be distinct."""
        lookup_keys = _with_name_hash(
            terms.withColumns({"label": lit(label), "name": col("term")})
        )
        candidates = self.store.keyed(IDS_BY_NAME).join(
            lookup_keys.drop("label", "name")
        )
        matches = candidates.filter(
            (col("label") == label) & (col("name") == col("term"))
        )
        return materialize(
            matches.select(*terms.columns, col("id").alias(f"{label}_id"))
        )

    def _hop(self, sources: DataFrame, src_label: str, dst_label: str) -> DataFrame:
        neighbours = (
            Adjacency(self.store)
            .hop(sources, src_label, dst_label)
            .withColumnRenamed(f"{dst_label}_id", "id")
        )
        named = self.with_names(
            *materialize_measured(neighbours.withColumn("label", lit(dst_label)))
        )
        return named.select(*sources.columns, "id", "name")
