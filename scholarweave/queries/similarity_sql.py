"""SQL equivalents of the jobs in ``similarity``, where the result is deterministic."""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import (
    AUTHOR_PAIRS,
    TOP_AUTHOR_MATCHES,
    TOP_MATCHES_BY_NAME,
    FIELD_LINKS,
    LINKS,
    SAMEAUTHOR,
    top_ten_matches,
    jaccard,
    matches_keywords,
    build_statement,
)
from scholarweave.queries.ranking_sql import CORE_AUTHORS_GLOBAL

_RECOMMENDED = f"""{TOP_MATCHES_BY_NAME},
    recommended AS (SELECT * FROM pooled WHERE page_name = '{defaults.AUTHOR_NAME}')"""

SIMILAR_AUTHORS = build_statement(
    _RECOMMENDED,
    """SELECT place AS position, author_id AS a1id, page_name AS author1, id AS a2id,
           name AS author2, similarity
    FROM recommended""",
)

RECOMMEND_AUTHORS = f"""
    SELECT 'similarity' AS method, position, a2id AS id, author2 AS name, similarity AS score
    FROM ({SIMILAR_AUTHORS})
    UNION ALL SELECT 'pagerank', * FROM ({CORE_AUTHORS_GLOBAL})"""

_NAME_MATCHES = matches_keywords("name", f"'{defaults.FAMILY_KEYWORDS}'")

MERGE_AUTHOR_RESULTS = build_statement(
    _RECOMMENDED,
    f"found AS (SELECT id, name FROM authors WHERE {_NAME_MATCHES} ORDER BY id LIMIT 15)",
    """SELECT id, name, 'search' AS origin FROM found
    UNION SELECT id, name, 'recommended' FROM recommended WHERE id NOT IN (SELECT id FROM found)""",
)

NODE_SIMILARITY = build_statement(
    TOP_AUTHOR_MATCHES, "SELECT node1, node2, similarity, position FROM best"
)

NEW_COLLABORATOR_SUGGESTIONS = build_statement(
    AUTHOR_PAIRS,
    top_ten_matches("best", "pairs ANTI JOIN coauthors ON src = node1 AND dst = node2"),
    """SELECT node1 AS author_id, position, id, name, similarity, shared AS mutual
    FROM best JOIN authors ON id = node2""",
)

SIMILAR_AUTHORS_APPROX = build_statement(
    AUTHOR_PAIRS,
    "SELECT node1, node2, similarity FROM pairs WHERE node1 < node2 AND similarity >= 0.5",
)

SIMILAR_ARTICLES = build_statement(
    LINKS,
    FIELD_LINKS,
    SAMEAUTHOR,
    jaccard(
        "pairs",
        """SELECT article_id, 'author', author_id FROM links
        UNION ALL SELECT article_id, 'field', field_id FROM field_links
        UNION ALL SELECT src, 'article', dst FROM sameauthor""",
        f"id IN (SELECT id FROM articles WHERE name = '{defaults.TITLE}')",
    ),
    top_ten_matches("best", "pairs"),
    """SELECT node1 AS article_id, position, id, name, similarity
    FROM best JOIN articles ON id = node2""",
)

SIMILAR_FIELDS = build_statement(
    FIELD_LINKS,
    jaccard("pairs", "SELECT field_id, 'article', article_id FROM field_links"),
    top_ten_matches("best", "pairs"),
    """SELECT node1 AS field_id, position, id, name, shared, similarity
    FROM best JOIN research_fields ON id = node2""",
)
