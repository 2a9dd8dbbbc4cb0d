"""SQL equivalents of the jobs in ``lookup``.

The search form results have no SQL equivalent because they depend on Java regex semantics.
"""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import (
    TOP_AUTHOR_MATCHES,
    TOP_MATCHES_BY_NAME,
    FIELD_LINKS,
    LINKS,
    VERTICES,
    VISITS,
    matches_keywords,
    build_statement,
)


def _keyword_search_sql(table: str, keywords: str) -> str:
    condition = matches_keywords("name", f"'{keywords}'")
    return f"SELECT id, name FROM {table} WHERE {condition} ORDER BY id LIMIT 15"


SEARCH_AUTHORS = _keyword_search_sql("authors", defaults.AUTHOR_KEYWORDS)

# DuckDB lacks the possessive quantifier in "C++", which here matches the same titles as "C+".
SEARCH_ARTICLES = _keyword_search_sql("articles", "C+ graph")

SEARCH_ARTICLES_LITERAL = _keyword_search_sql("articles", r"C\+\+ graph")

RESOLVE_NAME = build_statement(
    VERTICES,
    """SELECT label, name, min(id) AS id, count(*) AS n_matches
    FROM vertices WHERE label <> 'field' AND name IS NOT NULL GROUP BY ALL""",
)

NAMESAKE_REPORT = build_statement(
    LINKS,
    """names AS (
        SELECT name, count(*) AS n_authors, min(id) AS first_id
        FROM authors GROUP BY name HAVING count(*) > 1)""",
    """SELECT name, n_authors, first_id, count(DISTINCT article_id) AS n_articles,
           count(DISTINCT article_id) - count(article_id) FILTER (id = first_id) AS n_foreign
    FROM names JOIN authors USING (name) LEFT JOIN links ON author_id = id GROUP BY ALL""",
)

LOOKUP_BY_ID = build_statement(
    VERTICES,
    VISITS,
    """SELECT visit_id, page, visits.id,
           CASE WHEN coalesce(page, '') NOT IN ('author', 'article') THEN 'bad_page'
                WHEN visits.id IS NULL THEN 'bad_id'
                WHEN label IS NULL THEN 'not_found' ELSE 'found' END AS status,
           name
    FROM visits LEFT JOIN vertices v ON label = page AND v.id = visits.id AND label <> 'field'""",
)

ARTICLES_OF_AUTHOR = build_statement(
    LINKS,
    f"""SELECT author_id, id, name FROM links JOIN articles ON id = article_id
    WHERE author_id IN (SELECT id FROM authors WHERE name = '{defaults.AUTHOR_NAME}')""",
)

_ARTICLE_NEIGHBOURS = f"""{LINKS}, {FIELD_LINKS}, {VERTICES},
    entries AS (
        SELECT articles.name AS title, article_id, label, vertices.id, vertices.name
        FROM (SELECT 'author' AS label, author_id AS id, article_id FROM links
              UNION ALL SELECT 'field', field_id, article_id FROM field_links)
        JOIN vertices USING (label, id) JOIN articles ON articles.id = article_id)"""

_NEIGHBOURS_BY_TITLE = (
    f"SELECT * EXCLUDE (label) FROM entries WHERE title IN {defaults.TITLES}"
)

AUTHORS_OF_ARTICLE = build_statement(
    _ARTICLE_NEIGHBOURS, f"{_NEIGHBOURS_BY_TITLE} AND label = 'author'"
)

FIELDS_OF_ARTICLE = build_statement(
    _ARTICLE_NEIGHBOURS, f"{_NEIGHBOURS_BY_TITLE} AND label = 'field'"
)

ARTICLE_DETAIL = build_statement(
    _ARTICLE_NEIGHBOURS,
    """SELECT a.id, a.name,
           coalesce(list(e.id ORDER BY e.id) FILTER (label = 'author'), []) AS author_ids,
           coalesce(list(e.name ORDER BY e.id) FILTER (label = 'author'), []) AS author_names,
           coalesce(list(e.id ORDER BY e.id) FILTER (label = 'field'), []) AS field_ids,
           coalesce(list(e.name ORDER BY e.id) FILTER (label = 'field'), []) AS field_names
    FROM articles a LEFT JOIN entries e ON article_id = a.id GROUP BY a.id, a.name""",
)

AUTHOR_PROFILE = build_statement(
    TOP_AUTHOR_MATCHES,
    """written AS (
        SELECT author_id, list(id ORDER BY id) AS ids, list(name ORDER BY id) AS names
        FROM links JOIN articles ON id = article_id GROUP BY ALL)""",
    """related AS (
        SELECT node1, list(id ORDER BY position) AS ids, list(name ORDER BY position) AS names
        FROM best JOIN authors ON id = node2 GROUP BY ALL)""",
    """SELECT id, name,
           coalesce(written.ids, []) AS article_ids, coalesce(written.names, []) AS article_names,
           coalesce(related.ids, []) AS related_ids, coalesce(related.names, []) AS related_names
    FROM authors LEFT JOIN written ON author_id = id LEFT JOIN related ON node1 = id""",
)

VISITED_ARTICLE_PAGES = build_statement(
    _ARTICLE_NEIGHBOURS,
    VISITS,
    """titles AS (
        SELECT name AS title, count(*) AS visits FROM visits JOIN articles USING (id)
        WHERE page = 'article' GROUP BY ALL)""",
    "SELECT title, visits, article_id, label, id, name FROM titles JOIN entries USING (title)",
)

VISITED_AUTHOR_PAGES = build_statement(
    TOP_MATCHES_BY_NAME,
    VISITS,
    "visited AS (SELECT name, method FROM visits JOIN authors USING (id) WHERE page = 'author')",
    """SELECT a.name AS page_name, author_id, 'article' AS section, articles.id, articles.name,
           NULL::DOUBLE AS similarity
    FROM links JOIN authors a ON a.id = author_id JOIN articles ON articles.id = article_id
    WHERE a.name IN (SELECT name FROM visited)
    UNION ALL
    SELECT page_name, author_id, 'related', id, name, similarity FROM pooled
    WHERE page_name IN (SELECT name FROM visited WHERE method IN ('1', '2'))""",
)

# Only valid for search terms that DuckDB interprets the same way once "++" is replaced with "+".
_NAME_MATCHES_TERM = matches_keywords("name", "replace(term, '++', '+')")

SITE_LOOKUPS_FROM_STORE = build_statement(
    LINKS,
    FIELD_LINKS,
    VERTICES,
    VISITS,
    """typed AS (
        SELECT label, term, count(DISTINCT request_id) AS n_requests
        FROM (SELECT request_id, unnest(['author', 'article']) AS label,
                     unnest([author_query, article_query]) AS term FROM search_requests)
        WHERE term <> '' GROUP BY ALL)""",
    """visited AS (
        SELECT label, name AS term, count(*) AS n_requests
        FROM visits JOIN vertices USING (id) WHERE label = page GROUP BY ALL)""",
    """hops(start_label, via_id, end_label, end_id) AS (
        SELECT 'author', author_id, 'article', article_id FROM links
        UNION ALL SELECT 'article', article_id, 'author', author_id FROM links
        UNION ALL SELECT 'article', article_id, 'field', field_id FROM field_links)""",
    f"""SELECT label || '_search' AS kind, term, n_requests, id AS via_id, id, name
    FROM typed JOIN vertices USING (label) WHERE TRY({_NAME_MATCHES_TERM})
    QUALIFY row_number() OVER (PARTITION BY label, term ORDER BY id) <= 15
    UNION ALL
    SELECT end_label || 's', term, n_requests, via_id, found.id, found.name
    FROM visited JOIN vertices via ON via.label = visited.label AND via.name = term
    JOIN hops ON start_label = via.label AND via_id = via.id
    JOIN vertices found ON found.label = end_label AND found.id = end_id""",
)
