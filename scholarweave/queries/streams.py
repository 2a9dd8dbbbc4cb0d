"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``location`` resumes from its checkpoint. ``scholarweave.services``
runs the same jobs continuously.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from scholarweave.incremental.coauthor_table import CoauthorTable
from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.scoring import Lexicon, scale_scorer
from scholarweave.plans.workspace import new_scratch_path
from scholarweave.queries import defaults
from scholarweave.sources.review_store import ReviewStore
from scholarweave.sources.store import Store
from scholarweave.sources.tables import read_table
from scholarweave.streaming import graph_updates, mood, reviews, text_files
from scholarweave.streaming.arrivals import replay_table, stream_table
from scholarweave.streaming.running import AVAILABLE_NOW


def _stream_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "review_submissions")


def stream_review_lines(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Split the stream of submitted reviews into one record per line."""
    location = location or new_scratch_path(spark, "lines")
    reviews.split_into_lines(
        _stream_submissions(spark, data_dir), location, AVAILABLE_NOW
    ).awaitTermination()
    return reviews.read_lines(spark, location)


def stream_review_sentiment(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Score every line of the review stream as it arrives, with a preview of each micro-batch."""
    store = Store(spark, location or new_scratch_path(spark, "scored"))
    scorer = Lexicon.read(spark, data_dir).with_polarity
    reviews.score_lines(
        _stream_submissions(spark, data_dir), scorer, store, AVAILABLE_NOW
    ).awaitTermination()
    return store.read(reviews.SCORED_LINES)


def stream_review_upsert(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Score each incoming line, upsert it by text, and return all stored reviews."""
    stored_reviews = read_table(spark, data_dir, "stored_reviews")
    store = ReviewStore.seeded(
        stored_reviews, location or new_scratch_path(spark, "reviews")
    )
    scorer = Lexicon.read(spark, data_dir).with_polarity
    submissions = _stream_submissions(spark, data_dir)
    reviews.upsert_reviews(submissions, scorer, store, AVAILABLE_NOW).awaitTermination()
    return store.reviews().select("text", "polarity")


def stream_review_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    restart_day: date = defaults.RESTART_DAY,
    factor: float = 0.5,
) -> DataFrame:
    """Replay reviews, restart with a scaled scorer, and report which run last wrote each review."""
    store = ReviewStore(spark, new_scratch_path(spark, "reviews"))
    scorer = Lexicon.read(spark, data_dir).with_polarity
    streams = replay_table(
        spark, data_dir, "review_submissions", "sent_at", [restart_day]
    )
    for run, run_scorer in enumerate([scorer, scale_scorer(scorer, factor)], start=1):
        reviews.upsert_reviews(
            next(streams), run_scorer, store, AVAILABLE_NOW, run
        ).awaitTermination()
    return store.reviews().withColumnRenamed("run", "last_run")


def stream_batch_archive(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Archive each micro-batch of scored lines in a timestamped directory, and read them back."""
    archive = text_files.BatchArchive(
        spark, location or new_scratch_path(spark, "archive")
    )
    scorer = Lexicon.read(spark, data_dir).with_polarity
    submissions = _stream_submissions(spark, data_dir)
    text_files.archive_batches(
        submissions, scorer, archive, AVAILABLE_NOW
    ).awaitTermination()
    return archive.read()


def stream_text_sink(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Append each scored line to text files exactly once, and count the records by text."""
    location = location or new_scratch_path(spark, "text")
    scorer = Lexicon.read(spark, data_dir).with_polarity
    submissions = _stream_submissions(spark, data_dir)
    text_files.append_to_text_files(
        submissions, scorer, location, AVAILABLE_NOW
    ).awaitTermination()
    records = text_files.read_text_files(spark, location)
    return records.groupBy("text", "polarity").agg(count("*").alias("n"))


def stream_sentiment_by_day(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Maintain daily counts of negative, neutral and positive review lines."""
    store = mood.DailySentimentStore(spark, location or new_scratch_path(spark, "mood"))
    scorer = Lexicon.read(spark, data_dir).with_polarity
    mood.update_daily_sentiment(
        _stream_submissions(spark, data_dir), scorer, store, AVAILABLE_NOW
    ).awaitTermination()
    return store.totals()


def stream_coauthor_edges(
    spark: SparkSession, data_dir: str, *, stops: Sequence[date] = defaults.REPLAY_STOPS
) -> DataFrame:
    """Replay the authorships into the co-author table, restarting at each date in ``stops``."""
    bibliography = Bibliography.read(spark, data_dir)
    table = CoauthorTable(spark, new_scratch_path(spark, "coauthors"))
    for authorships in replay_table(spark, data_dir, "authorships", "added_at", stops):
        graph_updates.update_coauthor_edges(
            authorships, bibliography, table, AVAILABLE_NOW
        ).awaitTermination()
    return table.pairs()


def stream_similar_authors(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Recommend similar authors for each streamed visit that requests them."""
    store = Store(spark, location or new_scratch_path(spark, "answers"))
    visits = stream_table(spark, data_dir, "page_visits")
    bibliography = Bibliography.read(spark, data_dir)
    graph_updates.recommend_for_visits(
        visits, bibliography, store, AVAILABLE_NOW
    ).awaitTermination()
    return store.read(graph_updates.VISIT_RECOMMENDATIONS)
