"""Split review submissions into lines and summarise their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx, posexplode

from scholarweave.functions.dates import utc_month
from scholarweave.functions.text import lines

PERCENTILES = (10, 50, 90)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def split_review_lines(submissions: DataFrame) -> DataFrame:
    """Explode ``text`` into lines with a zero-based ``line_no``. Null text produces no rows."""
    other_cols = [column for column in submissions.columns if column != "text"]
    return submissions.select(
        *other_cols, posexplode(lines(col("text"))).alias("line_no", "text")
    )


def monthly_percentiles(scored_reviews: DataFrame) -> DataFrame:
    """Compute approximate ``polarity`` percentiles for each UTC month of ``sent_at``.

    The output columns are ``(month, n_reviews, p10, p50, p90)``.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    monthly_stats = scored_reviews.groupBy(
        utc_month(col("sent_at")).alias("month")
    ).agg(
        count("*").alias("n_reviews"),
        percentile_approx("polarity", quantiles, PERCENTILE_ACCURACY).alias("values"),
    )
    percentile_cols = [
        col("values")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(PERCENTILES)
    ]
    return monthly_stats.select("month", "n_reviews", *percentile_cols)
