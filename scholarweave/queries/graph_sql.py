"""Reference SQL queries for the jobs in ``graph``."""

from scholarweave.queries.common_sql import (
    COAUTHORS,
    DISTANCES,
    FIELD_LINKS,
    LINKS,
    SAMEAUTHOR,
    VERTICES,
    build_statement,
)

_GRAPH_CTES = f"""{LINKS}, {FIELD_LINKS}, {COAUTHORS}, {SAMEAUTHOR}, {VERTICES},
    edges(type, src_label, src, dst_label, dst, weight) AS (
        SELECT * FROM (
            SELECT 'coauthor', 'author', src, 'author', dst, weight FROM coauthors
            UNION ALL SELECT 'sameauthor', 'article', src, 'article', dst, weight FROM sameauthor
            UNION ALL SELECT 'WRITE', 'author', author_id, 'article', article_id, 1 FROM links
            UNION ALL SELECT 'WRITTEN', 'article', article_id, 'author', author_id, 1 FROM links
            UNION ALL SELECT 'contain', 'field', field_id, 'article', article_id, 1 FROM field_links
            UNION ALL SELECT 'belong', 'article', article_id, 'field', field_id, 1 FROM field_links
        ))"""

GRAPH_BUILD = build_statement(_GRAPH_CTES, "SELECT * FROM edges")

GRAPH_LOAD_IF_ABSENT = build_statement(
    _GRAPH_CTES,
    """SELECT 'vertex' AS kind, t.name, (SELECT count(*) FROM vertices WHERE label = t.name) AS n
    FROM unnest(['author', 'article', 'field']) t(name)
    UNION ALL
    SELECT 'edge', name, (SELECT coalesce(sum(weight), 0) FROM edges WHERE type = name)::BIGINT
    FROM unnest(['WRITE', 'WRITTEN', 'contain', 'belong', 'coauthor', 'sameauthor']) t(name)""",
)

GRAPH_DUMP_RESTORE = build_statement(
    _GRAPH_CTES,
    """SELECT label, id, name, count(src) AS n_links
    FROM vertices LEFT JOIN (SELECT * FROM edges WHERE src_label <> dst_label)
        ON src_label = label AND src = id
    GROUP BY ALL""",
)

GRAPH_SUMMARY = build_statement(
    _GRAPH_CTES,
    """SELECT 'TotalGraph' AS graph_name, (SELECT count(*) FROM vertices) AS node_count,
        (SELECT coalesce(sum(weight), 0) FROM edges)::BIGINT AS relationship_count""",
)

GRAPH_PROJECTION = build_statement(
    _GRAPH_CTES,
    """SELECT * FROM edges WHERE type IN ('WRITE', 'contain', 'coauthor')
        AND src_label IN ('author', 'article') AND dst_label IN ('author', 'article')""",
)

VERTEX_SCAN = build_statement(
    VERTICES, "SELECT * FROM vertices WHERE label IN ('author', 'field')"
)

GRAPH_INTEGRITY_REPORT = build_statement(
    LINKS,
    FIELD_LINKS,
    """link_counts(table_name, total, nulls, known, valid) AS (
        SELECT * FROM (
            SELECT 'authorships', count(*),
                   count(*) FILTER (author_id IS NULL OR article_id IS NULL),
                   count(links.author_id), (SELECT count(*) FROM links)
            FROM authorships LEFT JOIN links USING (author_id, article_id)
            UNION ALL
            SELECT 'article_fields', count(*),
                   count(*) FILTER (field_id IS NULL OR article_id IS NULL),
                   count(field_links.field_id), (SELECT count(*) FROM field_links)
            FROM article_fields LEFT JOIN field_links USING (field_id, article_id)))""",
    """entities(table_name, name, linked) AS (
        SELECT * FROM (
            SELECT 'authors', name, id IN (SELECT author_id FROM links) FROM authors
            UNION ALL
            SELECT 'research_fields', name, id IN (SELECT field_id FROM field_links)
            FROM research_fields
            UNION ALL
            SELECT 'articles', name,
                   id IN (SELECT article_id FROM links UNION SELECT article_id FROM field_links)
            FROM articles))""",
    """SELECT table_name, unnest(['null_id', 'unknown_id', 'valid', 'repeat']) AS finding,
           unnest([nulls, total - nulls - known, valid, known - valid]) AS n
    FROM link_counts
    UNION ALL
    SELECT table_name, unnest(['no_name', 'unlinked']),
           unnest([count(linked) FILTER (coalesce(name, '') = ''), count(*) FILTER (NOT linked)])
    FROM unnest(['authors', 'articles', 'research_fields']) t(table_name)
    LEFT JOIN entities USING (table_name) GROUP BY table_name""",
)

COAUTHOR_EDGES = build_statement(LINKS, COAUTHORS, "SELECT * FROM coauthors")

SAMEAUTHOR_EDGES = build_statement(LINKS, SAMEAUTHOR, "SELECT * FROM sameauthor")

_IN_DEGREE = "SELECT dst AS id, sum(weight)::BIGINT AS in_degree FROM {} GROUP BY dst"

AUTHOR_DEGREE = build_statement(LINKS, COAUTHORS, _IN_DEGREE.format("coauthors"))

ARTICLE_DEGREE = build_statement(LINKS, SAMEAUTHOR, _IN_DEGREE.format("sameauthor"))

AUTHOR_NETWORK_EXPORT = build_statement(
    LINKS,
    COAUTHORS,
    DISTANCES,
    "nearby AS (SELECT id FROM distances WHERE distance <= 2)",
    "drawn AS (SELECT * FROM coauthors WHERE src IN (FROM nearby) AND dst IN (FROM nearby))",
    """SELECT src, dst, weight, 10 * ln(count(*) OVER (PARTITION BY src)) AS src_radius,
           10 * ln(count(*) OVER (PARTITION BY dst)) AS dst_radius
    FROM drawn QUALIFY src < dst""",
)
