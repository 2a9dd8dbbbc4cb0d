"""SQL equivalents of the jobs in ``recommenders``."""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import (
    TOP_MATCHES_BY_NAME,
    COAUTHORS,
    LINKS,
    VISITS,
    author_sets,
    before_day,
    top_ten_matches,
    edges,
    jaccard,
    links,
    pagerank,
    build_statement,
)

RECOMMENDATIONS_FROM_STORE = build_statement(
    TOP_MATCHES_BY_NAME,
    VISITS,
    pagerank("authors", "coauthors", 6),
    """central AS (
        SELECT row_number() OVER (ORDER BY round(pagerank, 6) DESC, id)::INT AS position,
               id, name, pagerank AS score
        FROM ranks JOIN authors USING (id) QUALIFY position <= 10)""",
    """asking AS (
        SELECT visit_id, method, name AS page_name
        FROM visits JOIN authors USING (id) WHERE page = 'author')""",
    """SELECT visit_id, method, central.* FROM asking, central WHERE method = '1'
    UNION ALL SELECT visit_id, method, place, id, name, similarity
    FROM asking JOIN pooled USING (page_name) WHERE method = '2'""",
)

RECOMMENDER_BACKTEST = build_statement(
    LINKS,
    COAUTHORS,
    links("old_links", before_day("added_at", defaults.PREDICTION_DAY)),
    edges("old_coauthors", "author_id", "article_id", "old_links"),
    pagerank("authors", "old_coauthors", 6),
    jaccard("pairs", author_sets("old_links", "old_coauthors")),
    top_ten_matches("best", "pairs"),
    "partners AS (SELECT * FROM coauthors ANTI JOIN old_coauthors USING (src, dst, weight))",
    """tested AS (
        SELECT src, count(*) AS n_partners FROM partners
        WHERE src IN (SELECT author_id FROM old_links) GROUP BY src)""",
    "central AS (SELECT id, round(pagerank, 6) AS score FROM ranks ORDER BY 2 DESC, id LIMIT 11)",
    """listed AS (
        SELECT src, 'pagerank' AS method, id AS dst,
               row_number() OVER (PARTITION BY src ORDER BY score DESC, id)::INT AS position
        FROM tested JOIN central ON id <> src QUALIFY position <= 10
        UNION ALL SELECT node1, 'similarity', node2, position FROM best)""",
    """SELECT src AS author_id, method, n_partners, count(position) AS n_listed,
           count(weight) AS n_hits, min(position) FILTER (weight IS NOT NULL) AS first_hit
    FROM (SELECT *, unnest(['pagerank', 'similarity']) AS method FROM tested)
    LEFT JOIN (listed LEFT JOIN partners USING (src, dst)) USING (src, method)
    GROUP BY src, method, n_partners""",
)
