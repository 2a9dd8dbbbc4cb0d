"""Tests for record linkage with a second catalogue. All people and misspellings are fictional."""

from __future__ import annotations

from pyspark.sql.functions import expr

from scholarweave.learning.linkage import match_records
from scholarweave.operators.bibliography import Bibliography
from scholarweave.plans.workspace import materialize
from tests.comparing import run_sql

# (author name, name of a record sharing a co-author, whether they are the same person)
NAME_PAIRS = [
    ("Kim Veyland", "Veyland, Kim", True),
    ("Ora T. Belmis", "O. BELMIS (ed.)", True),
    ("José Ordel", "Jose\u00a0Ordel", True),
    ("Piq Yekraq", "Piq Yeraq", True),
    ("Tam Sorvane", "Tam Srovane", True),
    ("王 伟", "王伟", True),
    ("Ada Quill", "Ava Quill", False),
    ("Bo Li", "Bo Lu", False),
]


def test_precision_and_recall_on_authors_split_between_two_catalogues(
    spark, larger_sample_dir
):
    """Build the second catalogue by moving half of some authors' articles and all of others'."""
    bibliography = Bibliography.read(spark, larger_sample_dir)
    links = bibliography.authorships.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY author_id) AS articles",
        "row_number() OVER (PARTITION BY author_id ORDER BY xxhash64(article_id)) % 2 = 1 AS odd",
        "pmod(xxhash64(author_id), 8) AS lot",
    )
    is_moved = expr("articles > 1 AND (lot = 0 OR lot = 1 AND odd)")
    moved_links = links.filter(is_moved).select("author_id", "article_id")
    remaining_links = links.filter(~is_moved).select("author_id", "article_id")
    imported_authors = bibliography.authors.join(
        moved_links.toDF("id", "article_id"), "id", "semi"
    )
    new_authors = imported_authors.join(
        remaining_links.toDF("id", "article_id"), "id", "anti"
    )
    tables = {
        "authors": bibliography.authors.join(new_authors, "id", "anti"),
        "authorships": remaining_links,
    }
    tables = {name: materialize(df) for name, df in tables.items()}

    first_catalogue = Bibliography({**bibliography.tables, **tables})
    rows = match_records(
        first_catalogue, materialize(imported_authors), materialize(moved_links)
    ).collect()
    is_correct = [row.author_id == row.id for row in rows if row.author_id is not None]
    precision = sum(is_correct) / len(is_correct)
    recall = sum(is_correct) / (len(rows) - new_authors.count())
    assert precision >= 0.98
    assert recall >= 0.68
