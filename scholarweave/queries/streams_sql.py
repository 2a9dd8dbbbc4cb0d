"""SQL equivalents of the jobs in ``streams`` after all available input has been processed."""

from scholarweave.queries import defaults
from scholarweave.queries.common_sql import (
    TOP_AUTHOR_MATCHES,
    COAUTHORS,
    REVIEW_LINES,
    LINKS,
    SENTIMENT,
    VISITS,
    before_day,
    scores,
    build_statement,
)
from scholarweave.queries.reviews_sql import REVIEW_STORE_BACKFILL

_SCORED = f"""{REVIEW_LINES}, {scores("lines")},
    scored AS (SELECT seq, sent_at, line_no, text, polarity FROM lines JOIN scores USING (text))"""

STREAM_REVIEW_LINES = build_statement(
    REVIEW_LINES, "SELECT seq, line_no, text FROM lines"
)

STREAM_REVIEW_SENTIMENT = build_statement(
    _SCORED, "SELECT seq, line_no, text, polarity FROM scored"
)

STREAM_REVIEW_UPSERT = f"SELECT text, polarity FROM ({REVIEW_STORE_BACKFILL})"

STREAM_REVIEW_RESTART = build_statement(
    _SCORED,
    f"""runs AS (
        SELECT text, polarity,
               max(CASE WHEN {before_day("sent_at", defaults.RESTART_DAY)} THEN 1 ELSE 2 END)
                   AS last_run
        FROM scored GROUP BY ALL)""",
    """SELECT text, CASE last_run WHEN 1 THEN polarity ELSE polarity / 2 END AS polarity, last_run
    FROM runs""",
)

STREAM_TEXT_SINK = build_statement(
    _SCORED, "SELECT text, polarity, count(*) AS n FROM scored GROUP BY ALL"
)

STREAM_SENTIMENT_BY_DAY = build_statement(
    _SCORED,
    f"""SELECT make_timestamp(epoch_us(sent_at))::DATE AS day, {SENTIMENT} AS sentiment,
           count(*) AS n_lines, avg(polarity) AS mean_polarity
    FROM (SELECT DISTINCT * FROM scored WHERE sent_at IS NOT NULL) GROUP BY ALL""",
)

STREAM_COAUTHOR_EDGES = build_statement(
    LINKS, COAUTHORS, "SELECT * FROM coauthors WHERE src < dst"
)

STREAM_SIMILAR_AUTHORS = build_statement(
    TOP_AUTHOR_MATCHES,
    VISITS,
    """SELECT visit_id, node1 AS author_id, position, authors.id, name, similarity
    FROM visits JOIN best ON node1 = visits.id JOIN authors ON authors.id = node2
    WHERE page = 'author' AND method = '2'""",
)
