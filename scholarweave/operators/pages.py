"""Build author and article page content, either for all entities or for logged visits."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lit

from scholarweave.operators.bibliography import ARTICLE, AUTHOR, FIELD, Bibliography
from scholarweave.operators.neighbourhoods import Neighbourhoods
from scholarweave.operators.recommend import (
    METHOD_CODES,
    find_similar_by_name,
    with_match_names,
)
from scholarweave.operators.search import filter_visits_by_page
from scholarweave.operators.similarity import MAX_MATCHES, find_most_similar
from scholarweave.operators.traversal import join_author_articles, join_linked_entities
from scholarweave.plans.combining import union_all
from scholarweave.plans.parcels import map_blocks
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize

# An entry with a name uses about as much memory as this many id-only rows.
_ROWS_PER_ENTRY = 4


def build_article_pages(bibliography: Bibliography) -> DataFrame:
    """Return every article with the ids and names of its authors and fields, sorted by id."""
    sections = {
        label: bibliography.links(label)
        .toDF("id", "owner")
        .join(bibliography.entities(label), "id")
        .withColumn("position", col("id"))
        for label in (AUTHOR, FIELD)
    }
    num_links = sum(bibliography.link_rows(label).count() for label in sections)
    return _with_section_lists(
        bibliography.articles, sections, num_links + bibliography.articles.count()
    )


def build_author_pages(bibliography: Bibliography) -> DataFrame:
    """Return every author with their articles (by id) and related authors (most similar first)."""
    articles = bibliography.authorships.toDF("owner", "id").join(
        bibliography.articles, "id"
    )
    matches = find_most_similar(Neighbourhoods.of(bibliography.coauthors))
    sections = {
        ARTICLE: articles.withColumn("position", col("id")),
        "related": with_match_names(matches, bibliography.authors, "owner"),
    }
    max_rows = (
        bibliography.coauthors.size + (MAX_MATCHES + 1) * bibliography.authors.count()
    )
    return _with_section_lists(bibliography.authors, sections, max_rows)


def _with_section_lists(
    owners: DataFrame, sections: Mapping[str, DataFrame], max_rows: int
) -> DataFrame:
    """Add ``SECTION_ids`` and ``SECTION_names`` arrays from ``(owner, position, id, name)`` rows.

    Owners and entries, at most ``max_rows`` in total, are shuffled once to the task that builds
    their page. Each page is a single row, so its arrays must fit in one task's memory. The
    ``build_visited_*`` functions return the same content with one row per entry, avoiding this
    limit.
    """
    section_names, zero = list(sections), lit(0)
    headers = owners.withColumnRenamed("id", "owner").withColumns(
        {"position": zero, "id": zero}
    )
    entries = union_all(
        df.select(lit(section_id).alias("section"), "owner", "position", "id", "name")
        for section_id, df in enumerate([headers, *sections.values()])
    )

    def assemble_pages(_: int, table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        section_ids = table["section"].to_numpy()
        pages = (
            table.filter(section_ids == 0)
            .select(["owner", "name"])
            .rename_columns(["id", "name"])
        )
        owner_ids = np.unique(table["owner"].to_numpy())
        owner_indices = np.searchsorted(owner_ids, pages["id"].to_numpy())
        for section_id, section in enumerate(section_names, 1):
            section_rows = table.filter(section_ids == section_id)
            offsets = np.append(
                np.searchsorted(section_rows["owner"].to_numpy(), owner_ids),
                len(section_rows),
            )
            for field in ("id", "name"):
                lists = pa.ListArray.from_arrays(
                    offsets, section_rows[field].combine_chunks()
                )
                pages = pages.append_column(
                    f"{section}_{field}s", lists.take(owner_indices)
                )
        return pages

    array_fields = (
        f"{section}_ids array<bigint>, {section}_names array<string>"
        for section in section_names
    )
    schema = ", ".join(["id bigint, name string", *array_fields])
    num_partitions = estimate_partitions(
        owners.sparkSession, _ROWS_PER_ENTRY * max_rows
    )
    return map_blocks(entries, array("owner"), num_partitions, assemble_pages, schema)


def build_visited_article_pages(
    bibliography: Bibliography, visits: DataFrame
) -> DataFrame:
    """Return ``(title, visits, article_id, label, id, name)`` for visited article titles.

    A page is looked up by id but populated by title, so it covers all articles with that title.
    """
    articles = bibliography.articles.toDF("article_id", "title")
    visits_by_id = (
        filter_visits_by_page(visits, ARTICLE)
        .groupBy(col("id").alias("article_id"))
        .agg(count_distinct("visit_id").alias("visits"))
    )
    visits_by_title = (
        visits_by_id.join(articles, "article_id").groupBy("title").agg(F.sum("visits"))
    )
    visits_by_title = materialize(visits_by_title.toDF("title", "visits"))
    matched_articles = salted_join(
        articles, visits_by_title, ["title"], articles.count()
    )
    entries = union_all(
        join_linked_entities(bibliography, matched_articles, label).withColumn(
            "label", lit(label)
        )
        for label in (AUTHOR, FIELD)
    )
    return entries.select("title", "visits", "article_id", "label", "id", "name")


def build_visited_author_pages(
    bibliography: Bibliography, visits: DataFrame
) -> DataFrame:
    """Return ``(page_name, author_id, section, id, name, similarity)`` for visited author names.

    A page covers all authors with the same name. It lists their articles, plus similar authors if
    any visit requested recommendations.
    """
    wants_recommendations = col("method").isin(*METHOD_CODES.values())
    visits_by_id = (
        filter_visits_by_page(visits, AUTHOR)
        .groupBy("id")
        .agg(F.max(wants_recommendations).alias("asked"))
    )
    visits_by_name = (
        visits_by_id.join(bibliography.authors, "id")
        .groupBy("name")
        .agg(F.max("asked"))
    )
    visits_by_name = materialize(visits_by_name.toDF("name", "asked"))
    authors = bibliography.authors
    matched_authors = materialize(
        salted_join(authors, visits_by_name, ["name"], authors.count())
    )
    owners = matched_authors.select("name", "id").toDF("page_name", "author_id")
    articles = join_author_articles(bibliography, owners)
    related = find_similar_by_name(bibliography, matched_authors.filter("asked")).drop(
        "position"
    )
    entries = related.withColumn("section", lit("related")).unionByName(
        articles.withColumn("section", lit(ARTICLE)), allowMissingColumns=True
    )
    return entries.select(
        "page_name", "author_id", "section", "id", "name", "similarity"
    )
