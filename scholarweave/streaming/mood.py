"""Daily totals of negative, neutral and positive review lines.

Submissions can be redelivered and arrive arbitrarily late, so a watermark would drop or
double-count rows. Processed submissions are therefore tracked in a table alongside the totals
instead of in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from scholarweave.functions.dates import utc_day
from scholarweave.functions.sentiment import sentiment_label
from scholarweave.operators.reviews import split_review_lines
from scholarweave.operators.scoring import Scorer
from scholarweave.sources.store import Store, Table, merge_sums
from scholarweave.streaming.repeats import deduplicate_batch
from scholarweave.streaming.running import BATCH_INTERVAL, for_each_batch

PROCESSED_SUBMISSIONS = Table("counted", "seq bigint")
DAILY_TOTALS = Table(
    "totals",
    "day date, sentiment string, n_lines bigint, polarity_sum double",
    merge_sums("day", "sentiment"),
)


class DailySentimentStore:
    """Stored totals by UTC submission date and sentiment."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    def totals(self) -> DataFrame:
        """Return the daily totals as ``(day, sentiment, n_lines, mean_polarity)``."""
        mean = (col("polarity_sum") / col("n_lines")).alias("mean_polarity")
        return self.store.read(DAILY_TOTALS).select("day", "sentiment", "n_lines", mean)

    def add(
        self, submissions: DataFrame, scorer: Scorer, batch_id: int | None = None
    ) -> None:
        """Add the lines of unprocessed, timestamped submissions to the totals."""
        if self.store.has_batch(batch_id):
            return
        valid_submissions = submissions.dropna(subset=["sent_at", "text"])
        new_submissions = deduplicate_batch(
            valid_submissions, self.store.read(PROCESSED_SUBMISSIONS), "seq"
        )
        day = utc_day(col("sent_at")).alias("day")
        increments = (
            scorer(split_review_lines(new_submissions))
            .groupBy(day, sentiment_label(col("polarity")).alias("sentiment"))
            .agg(count("*").alias("n_lines"), F.sum("polarity").alias("polarity_sum"))
        )
        self.store.commit(
            append={PROCESSED_SUBMISSIONS: new_submissions, DAILY_TOTALS: increments},
            batch_id=batch_id,
        )


def update_daily_sentiment(
    submissions: DataFrame,
    scorer: Scorer,
    sentiment_store: DailySentimentStore,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that incrementally updates the daily sentiment totals."""
    return for_each_batch(
        submissions,
        lambda batch, batch_id: sentiment_store.add(batch, scorer, batch_id),
        sentiment_store.store.progress,
        interval,
    )
