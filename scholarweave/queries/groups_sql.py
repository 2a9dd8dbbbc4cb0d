"""SQL equivalents of the jobs in ``groups``, with exact results for the approximate jobs."""

from scholarweave.queries.common_sql import (
    CONNECTED_ARTICLES,
    CONNECTED_AUTHORS,
    COAUTHORS,
    DISTANCES,
    FIELD_LINKS,
    LINKS,
    DEFAULT_AUTHOR_ID,
    build_statement,
)

AUTHOR_COMPONENTS = build_statement(
    CONNECTED_AUTHORS,
    "SELECT id, name, component FROM authors JOIN components USING (id)",
)

ARTICLE_COMPONENTS = build_statement(
    CONNECTED_ARTICLES,
    "SELECT id, name, component FROM articles JOIN components USING (id)",
)

COMPONENT_MEMBERS = build_statement(
    CONNECTED_AUTHORS,
    f"""SELECT id, name, component FROM authors JOIN components USING (id)
    WHERE component = (SELECT component FROM components WHERE id = {DEFAULT_AUTHOR_ID})""",
)

COMPONENT_SUMMARY = build_statement(
    CONNECTED_AUTHORS,
    FIELD_LINKS,
    "people AS (SELECT component, count(*) AS n_authors FROM components GROUP BY ALL)",
    """placed AS (
        SELECT DISTINCT component, article_id FROM links JOIN components ON id = author_id)""",
    "written AS (SELECT component, count(*) AS n_articles FROM placed GROUP BY ALL)",
    """paired AS (
        SELECT component, count(*) AS n_pairs FROM coauthors JOIN components ON id = src
        WHERE src < dst GROUP BY ALL)""",
    """main AS (
        SELECT component, field_id FROM placed JOIN field_links USING (article_id)
        GROUP BY component, field_id
        QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, field_id) = 1)""",
    """SELECT component, n_authors, coalesce(n_articles, 0) AS n_articles,
           coalesce(n_pairs, 0) AS n_pairs, field_id AS top_field_id
    FROM people LEFT JOIN written USING (component) LEFT JOIN paired USING (component)
    LEFT JOIN main USING (component)""",
)

AUTHOR_COMMUNITIES = build_statement(
    LINKS,
    COAUTHORS,
    "voters AS MATERIALIZED (FROM (FROM coauthors UNION ALL SELECT id, id, 1 FROM authors))",
    "labels0 AS (SELECT id, id AS community FROM authors)",
    *(f"""labels{iteration + 1} AS MATERIALIZED (
            SELECT dst AS id, community FROM labels{iteration} JOIN voters ON src = id
            GROUP BY dst, community
            QUALIFY row_number() OVER (PARTITION BY dst ORDER BY sum(weight) DESC, community) = 1
        )""" for iteration in range(10)),
    "SELECT id, community, count(*) OVER (PARTITION BY community) AS n_members FROM labels10",
)

COLLABORATION_DISTANCE = build_statement(
    LINKS,
    COAUTHORS,
    DISTANCES,
    """introductions AS (
        SELECT far.id, min(near.id) AS via_id
        FROM coauthors JOIN distances near ON near.id = src JOIN distances far ON far.id = dst
        WHERE far.distance = near.distance + 1 GROUP BY ALL)""",
    """SELECT id, distance, via_id
    FROM authors LEFT JOIN distances USING (id) LEFT JOIN introductions USING (id)""",
)

EXACT_FIELD_SIZES = build_statement(
    LINKS,
    FIELD_LINKS,
    """SELECT id AS field_id, name, count(DISTINCT article_id) AS n_articles,
           count(DISTINCT author_id) AS n_authors
    FROM research_fields LEFT JOIN field_links ON field_id = id LEFT JOIN links USING (article_id)
    GROUP BY id, name ORDER BY id""",
)

AUTHOR_TRIANGLES = build_statement(
    LINKS,
    COAUTHORS,
    "circles AS (SELECT src AS id, count(*) AS size FROM coauthors GROUP BY src)",
    """corners AS (
        SELECT unnest([a.src, a.dst, b.dst]) AS id
        FROM coauthors a JOIN coauthors b ON b.src = a.dst
        JOIN coauthors c ON c.src = a.src AND c.dst = b.dst
        WHERE a.src < a.dst AND b.src < b.dst)""",
    """SELECT id, name, coalesce(size, 0) AS n_coauthors, coalesce(closed, 0) AS n_triangles,
           CASE WHEN size > 1 THEN n_triangles / (size * (size - 1) / 2) END AS clustering
    FROM authors LEFT JOIN circles USING (id)
    LEFT JOIN (SELECT id, count(*) AS closed FROM corners GROUP BY id) USING (id)""",
)
