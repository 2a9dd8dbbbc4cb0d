"""SQL equivalents of the jobs in ``updates``, computed by comparing two full rebuilds."""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import (
    TOP_AUTHOR_MATCHES,
    COAUTHORS,
    CONNECTED_AUTHORS,
    LINKS,
    author_sets,
    before_day,
    top_ten_matches,
    components,
    edges,
    jaccard,
    links,
    build_statement,
)

_OLD_LINKS = links("old_links", before_day("added_at", defaults.IMPORT_DAY))
_OLD_COAUTHORS = edges("old_coauthors", "author_id", "article_id", "old_links")

COAUTHOR_EDGES_MERGE = build_statement(
    LINKS,
    COAUTHORS,
    _OLD_LINKS,
    _OLD_COAUTHORS,
    """SELECT src, dst, now.weight, coalesce(earlier.weight, 0) AS old_weight,
           CASE WHEN old_weight = 0 THEN 'inserted' WHEN now.weight > old_weight THEN 'updated'
                ELSE 'kept' END AS action
    FROM coauthors now LEFT JOIN old_coauthors earlier USING (src, dst)""",
)

AUTHOR_COMPONENTS_UPDATE = build_statement(
    CONNECTED_AUTHORS,
    _OLD_LINKS,
    _OLD_COAUTHORS,
    components("earlier", "authors", "old_coauthors"),
    """compared AS (
        SELECT id, earlier.component AS old_component, now.component
        FROM components now JOIN earlier USING (id))""",
    """SELECT id, old_component, component, n_merged FROM compared JOIN (
        SELECT component, count(DISTINCT old_component) AS n_merged FROM compared GROUP BY ALL
    ) USING (component)""",
)

SIMILAR_AUTHORS_REFRESH = build_statement(
    TOP_AUTHOR_MATCHES,
    _OLD_LINKS,
    _OLD_COAUTHORS,
    jaccard("old_pairs", author_sets("old_links", "old_coauthors")),
    top_ten_matches("earlier", "old_pairs"),
    """SELECT node1, node2,
           CASE WHEN earlier.similarity IS NULL THEN 'inserted'
                WHEN best.similarity IS NULL THEN 'deleted' ELSE 'updated' END AS action,
           earlier.similarity AS old_similarity, best.similarity
    FROM earlier FULL JOIN best USING (node1, node2)
    WHERE earlier.similarity IS DISTINCT FROM best.similarity""",
)

# The columns of ``article_withdrawal`` that match exactly. Its ranks only match within a tolerance.
GROUPS_AROUND_WITHDRAWAL = build_statement(
    CONNECTED_AUTHORS,
    f"withdrawn AS (SELECT id FROM articles WHERE name IN {defaults.TITLES})",
    links("kept_links", "article_id NOT IN (FROM withdrawn)"),
    edges("kept_coauthors", "author_id", "article_id", "kept_links"),
    components("later", "authors", "kept_coauthors"),
    """SELECT id,
           (SELECT coalesce(sum(weight), 0) FROM coauthors WHERE dst = id)::BIGINT AS old_degree,
           (SELECT coalesce(sum(weight), 0) FROM kept_coauthors WHERE dst = id)::BIGINT AS degree,
           components.component AS old_component, later.component
    FROM components JOIN later USING (id)""",
)

# The columns of ``graph_import`` that match exactly.
GROUPS_AROUND_IMPORT = build_statement(
    CONNECTED_AUTHORS,
    _OLD_LINKS,
    _OLD_COAUTHORS,
    f"""old_authors AS (
        SELECT id FROM authors EXCEPT SELECT author_id FROM authorships GROUP BY ALL
        HAVING NOT bool_or({before_day("added_at", defaults.IMPORT_DAY)}))""",
    components("earlier", "old_authors", "old_coauthors"),
    """standing AS (
        SELECT id, component AS old_component,
               (SELECT coalesce(sum(weight), 0) FROM old_coauthors WHERE dst = id) AS old_degree
        FROM earlier)""",
    """SELECT id, old_degree::BIGINT AS old_degree,
           (SELECT coalesce(sum(weight), 0) FROM coauthors WHERE dst = id)::BIGINT AS degree,
           old_component, component
    FROM components LEFT JOIN standing USING (id)""",
)
