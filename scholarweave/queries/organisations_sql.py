"""SQL equivalents of the jobs in ``organisations``."""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import pagerank, build_statement

_EDGES = """edges AS MATERIALIZED (
        SELECT source AS src, target AS dst, count(*) AS weight FROM graph_links
        WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY ALL),
    nodes AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edges)"""

_STRONG_COMPONENTS = f"""{_EDGES},
    paths(id, reached) AS (
        SELECT id, id FROM nodes UNION SELECT id, dst FROM paths JOIN edges ON src = reached),
    components AS (
        SELECT there.id, min(there.reached) AS component, count(*) AS n_members
        FROM paths there JOIN paths back ON there.id = back.reached AND there.reached = back.id
        GROUP BY ALL)"""

EDGE_SCAN_UNDIRECTED = f"""
    SELECT unnest([source, target]) AS src, unnest([target, source]) AS dst, weight, color,
           unnest([false, true]) AS reversed
    FROM graph_links
    WHERE type = '{defaults.LINK_TYPE}' AND source IS NOT NULL AND target IS NOT NULL"""

VERTICES_FROM_EDGES = build_statement(_EDGES, "SELECT id AS name FROM nodes")

VERTEX_TOTAL_DEGREE = build_statement(
    _EDGES,
    """SELECT name, sum(weight)::BIGINT AS degree, 10 * ln(sum(weight)) AS radius
    FROM (SELECT unnest([src, dst]) AS name, weight FROM edges) GROUP BY name""",
)

PAGERANK_DIRECTED = build_statement(
    _EDGES, pagerank("nodes", "edges", 10), "SELECT id AS name, pagerank FROM ranks"
)

SCC_DIRECTED = build_statement(
    _STRONG_COMPONENTS, "SELECT id AS name, component, n_members FROM components"
)

INDUCED_SUBGRAPH = build_statement(
    _EDGES,
    f"seed AS (SELECT id FROM nodes WHERE id = '{defaults.ORGANISATION}')",
    "ahead(id) AS (FROM seed UNION SELECT dst FROM ahead JOIN edges ON src = id)",
    "behind(id) AS (FROM seed UNION SELECT src FROM behind JOIN edges ON dst = id)",
    "members AS (SELECT id FROM ahead JOIN behind USING (id))",
    """SELECT src, dst, weight AS n_edges FROM edges
    WHERE src IN (FROM members) AND dst IN (FROM members)""",
)
