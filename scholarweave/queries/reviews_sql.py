"""SQL equivalents of the jobs in ``reviews``, or of the data they summarise."""

from scholarweave.queries.common_sql import (
    REVIEW_LINES,
    SENTIMENT,
    scores,
    build_statement,
)

_SCORED = f"""{scores("review_submissions")},
    scored AS (
        SELECT DISTINCT seq, polarity, subjectivity
        FROM review_submissions LEFT JOIN scores USING (text))"""

REVIEW_POLARITY = build_statement(_SCORED, "SELECT seq, polarity FROM scored")

REVIEW_SUBJECTIVITY = build_statement(_SCORED, "SELECT seq, subjectivity FROM scored")

REVIEW_SENTIMENT_LABEL = build_statement(
    _SCORED, f"SELECT seq, {SENTIMENT} AS sentiment FROM scored"
)

REVIEW_CUSTOM_SCORER = build_statement(
    scores("review_submissions"), "SELECT text, polarity FROM scores"
)

SORTED_POLARITIES_BY_MONTH = build_statement(
    scores("review_submissions"),
    """SELECT strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m') AS month,
           list(polarity ORDER BY polarity) AS polarities
    FROM (SELECT DISTINCT * FROM review_submissions) JOIN scores USING (text)
    WHERE sent_at IS NOT NULL GROUP BY ALL""",
)

LIST_REVIEWS = "SELECT text, polarity FROM stored_reviews"

REVIEW_STORE_BACKFILL = build_statement(
    REVIEW_LINES,
    scores("lines"),
    """SELECT text, coalesce(scores.polarity, earlier.polarity) AS polarity,
           CASE WHEN scores.polarity IS NULL THEN 'kept'
                WHEN earlier.polarity IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM stored_reviews earlier FULL JOIN scores USING (text)""",
)

REVIEW_STORE_RESCORE = build_statement(
    scores("stored_reviews"),
    """SELECT text, earlier.polarity AS old_polarity, scores.polarity,
           sign(earlier.polarity) <> sign(scores.polarity) AS flipped
    FROM stored_reviews earlier JOIN scores USING (text)""",
)
