"""Streaming review jobs: split submissions into lines, score them, and store the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scholarweave.operators.reviews import split_review_lines
from scholarweave.operators.scoring import Scorer
from scholarweave.plans.partitioning import repartition_if_small
from scholarweave.sources.review_store import ReviewStore
from scholarweave.sources.store import Store, Table
from scholarweave.streaming.running import BATCH_INTERVAL, for_each_batch, start

PREVIEW_LINES = 10
PREVIEW_WIDTH = 80

LINE_SCHEMA = "seq bigint, line_no int, text string"
SCORED_LINES = Table("scored_lines", f"{LINE_SCHEMA}, polarity double")


def _to_review_lines(submissions: DataFrame) -> DataFrame:
    return split_review_lines(submissions.select("seq", "text"))


def preview_batch(lines: DataFrame, scorer: Scorer, batch_id: int) -> None:
    """Print the first lines of a batch with their scores."""
    print(f"Batch {batch_id}")
    scorer(lines.limit(PREVIEW_LINES)).show(PREVIEW_LINES, truncate=PREVIEW_WIDTH)


def split_into_lines(
    submissions: DataFrame, location: str, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Append one record for each incoming line to a Parquet table."""
    writer = (
        _to_review_lines(submissions)
        .writeStream.format("parquet")
        .option("path", f"{location}/lines")
    )
    return start(writer, f"{location}/progress", interval)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``(seq, line_no, text)`` records committed by ``split_into_lines``."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{location}/lines")


def score_lines(
    submissions: DataFrame,
    scorer: Scorer,
    store: Store,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append every incoming line with its polarity to ``SCORED_LINES``, and preview each batch."""

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        if not store.has_batch(batch_id):
            preview_batch(lines, scorer, batch_id)
            scored = scorer(repartition_if_small(lines, "seq"))
            store.commit(append={SCORED_LINES: scored}, batch_id=batch_id)

    return for_each_batch(
        _to_review_lines(submissions), append_batch, store.progress, interval
    )


def upsert_reviews(
    submissions: DataFrame,
    scorer: Scorer,
    review_store: ReviewStore,
    interval: str | None = BATCH_INTERVAL,
    run_id: int | None = None,
) -> StreamingQuery:
    """Upsert incoming lines into the review store, keyed by text, and preview each batch."""

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        preview_batch(lines, scorer, batch_id)
        review_store.upsert(lines, scorer, batch_id, run_id)

    return for_each_batch(
        _to_review_lines(submissions),
        upsert_batch,
        review_store.store.progress,
        interval,
    )
