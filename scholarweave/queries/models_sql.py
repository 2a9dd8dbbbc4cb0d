"""SQL equivalents of the model-independent columns of the jobs in ``models``."""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import (
    COAUTHORS,
    FIELD_LINKS,
    LINKS,
    before_day,
    edges,
    links,
    build_statement,
)

FREQUENT_WORDS = r"""
    SELECT word, count(*) AS n_reviews, any_value(polarity) AS listed_polarity
    FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}'']+'))) AS word
          FROM stored_reviews)
    LEFT JOIN sentiment_lexicon USING (word) GROUP BY word HAVING count(*) >= 20"""

TITLED_ARTICLES = build_statement(
    FIELD_LINKS,
    """SELECT id, id IN (SELECT article_id FROM field_links) AS labelled
    FROM articles WHERE name IS NOT NULL""",
)

OPEN_PAIRS = build_statement(
    LINKS,
    COAUTHORS,
    links("old_links", before_day("added_at", defaults.PREDICTION_DAY)),
    edges("past", "author_id", "article_id", "old_links"),
    """SELECT src, dst, mutual, weight IS NOT NULL AS collaborated
    FROM (SELECT a.dst AS src, b.dst, count(*) AS mutual
          FROM past a JOIN past b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL)
    ANTI JOIN past USING (src, dst) LEFT JOIN coauthors USING (src, dst)""",
)
