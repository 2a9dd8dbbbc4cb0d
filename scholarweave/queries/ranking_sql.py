"""SQL equivalents of the jobs in ``ranking``."""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import (
    CONNECTED_ARTICLES,
    CONNECTED_AUTHORS,
    COAUTHORS,
    FIELD_LINKS,
    LINKS,
    DEFAULT_ARTICLE_ID,
    DEFAULT_AUTHOR_ID,
    SAMEAUTHOR,
    matches_keywords,
    pagerank,
    build_statement,
)


def _top_ranked_sql(
    source: str, group_col: str = "", count: int = 10, more: str = ""
) -> str:
    select_prefix, partition_by = (
        (f"{group_col},", f"PARTITION BY {group_col}") if group_col else ("", "")
    )
    return f"""SELECT {select_prefix}
        row_number() OVER ({partition_by} ORDER BY round(pagerank, 6) DESC, id)::INT AS position,
        id, name, pagerank {more}
    FROM {source} QUALIFY position <= {count}"""


def _component_pagerank_sql(seed_id: str, edge_table: str) -> str:
    return f"""members AS (
        SELECT id FROM components
        WHERE component = (SELECT component FROM components WHERE id = {seed_id})),
    {pagerank("members", edge_table, 10)}"""


_AUTHOR_RANKS = f"{LINKS}, {COAUTHORS}, {pagerank('authors', 'coauthors', 6)}"
_ARTICLE_RANKS = f"{LINKS}, {SAMEAUTHOR}, {pagerank('articles', 'sameauthor', 10)}"
_SCALED_BY_COMPONENT = """scaled AS (
    SELECT id, component, rank / avg(rank) OVER (PARTITION BY component) AS pagerank
    FROM unscaled JOIN components USING (id))"""

AUTHOR_PAGERANK = build_statement(
    _AUTHOR_RANKS, "SELECT id, name, pagerank FROM authors JOIN ranks USING (id)"
)

CORE_AUTHORS_GLOBAL = build_statement(
    _AUTHOR_RANKS, _top_ranked_sql("ranks JOIN authors USING (id)")
)

CORE_ARTICLES_GLOBAL = build_statement(
    _ARTICLE_RANKS, _top_ranked_sql("ranks JOIN articles USING (id)")
)

CORE_AUTHORS_IN_COMPONENT = build_statement(
    CONNECTED_AUTHORS,
    _component_pagerank_sql(DEFAULT_AUTHOR_ID, "coauthors"),
    _top_ranked_sql("ranks JOIN authors USING (id)"),
)

CORE_ARTICLES_IN_COMPONENT = build_statement(
    CONNECTED_ARTICLES,
    _component_pagerank_sql(DEFAULT_ARTICLE_ID, "sameauthor"),
    _top_ranked_sql("ranks JOIN articles USING (id)"),
)

CORE_AUTHORS_PER_COMPONENT = build_statement(
    CONNECTED_AUTHORS,
    pagerank("authors", "coauthors", 10),
    _SCALED_BY_COMPONENT,
    _top_ranked_sql("scaled JOIN authors USING (id)", "component"),
)

CORE_ARTICLES_PER_COMPONENT = build_statement(
    CONNECTED_ARTICLES,
    pagerank("articles", "sameauthor", 10),
    _SCALED_BY_COMPONENT,
    _top_ranked_sql("scaled JOIN articles USING (id)", "component"),
)

CORE_AUTHORS_PER_FIELD = build_statement(
    _AUTHOR_RANKS,
    FIELD_LINKS,
    """members AS (
        SELECT field_id, author_id AS id, count(*) AS n_articles
        FROM links JOIN field_links USING (article_id) GROUP BY ALL)""",
    _top_ranked_sql(
        "members JOIN ranks USING (id) JOIN authors USING (id)",
        "field_id",
        more=", n_articles",
    ),
)

CORE_ARTICLES_PER_FIELD = build_statement(
    _ARTICLE_RANKS,
    FIELD_LINKS,
    _top_ranked_sql(
        "ranks JOIN articles USING (id) JOIN field_links ON article_id = id", "field_id"
    ),
)

_NAME_MATCHES = matches_keywords("name", f"'{defaults.AUTHOR_KEYWORDS}'")

SEARCH_AUTHORS_RANKED = build_statement(
    _AUTHOR_RANKS,
    _top_ranked_sql(f"ranks JOIN authors USING (id) WHERE {_NAME_MATCHES}", count=15),
)

_IS_SOURCE_VERTEX = f"coalesce(id = {DEFAULT_AUTHOR_ID}, false)::INT"

PERSONALIZED_PAGERANK = build_statement(
    LINKS,
    COAUTHORS,
    pagerank(
        "authors",
        "coauthors",
        10,
        start=_IS_SOURCE_VERTEX,
        reset=f"0.15 * {_IS_SOURCE_VERTEX}",
    ),
    "SELECT id, name, rank AS pagerank FROM unscaled JOIN authors USING (id) WHERE rank > 0",
)
