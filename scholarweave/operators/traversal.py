"""Single-hop traversal between articles and their authors or fields.

Source rows are joined first, so only their links are validated and deduplicated. With few sources,
a hop takes one scan of the links and one scan of the entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scholarweave.operators.bibliography import ARTICLE, AUTHOR, Bibliography
from scholarweave.plans.partitioning import make_probe_preparer


def join_author_articles(bibliography: Bibliography, authors: DataFrame) -> DataFrame:
    """Join on ``author_id`` to get one row per article, with its ``id`` and ``name``."""
    return _hop(bibliography, bibliography.link_rows(AUTHOR), authors, AUTHOR, ARTICLE)


def join_linked_entities(
    bibliography: Bibliography, articles: DataFrame, label: str
) -> DataFrame:
    """Join on ``article_id`` to get one row per author or field, with its ``id`` and ``name``."""
    return _hop(bibliography, bibliography.link_rows(label), articles, ARTICLE, label)


def _hop(
    bibliography: Bibliography,
    link_rows: DataFrame,
    sources: DataFrame,
    src_label: str,
    dst_label: str,
) -> DataFrame:
    join_key = f"{src_label}_id"
    links = link_rows.select(join_key, f"{dst_label}_id").toDF(join_key, "id")
    prepare_probe = make_probe_preparer(link_rows)
    linked = prepare_probe(prepare_probe(sources).join(links, join_key).distinct())
    return linked.join(bibliography.entities(dst_label), "id").select(
        *sources.columns, "id", "name"
    )
