"""Entry points that run the streaming jobs as long-running services.

Each service watches the ``inbox`` directory for Parquet files, reads its static tables from
``data_dir``, and writes its output and checkpoint to ``location``. It resumes from there on restart.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scholarweave.incremental.coauthor_table import CoauthorTable
from scholarweave.learning.polarity import PolarityModel
from scholarweave.maintenance import prepare_lookups
from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.scoring import Lexicon
from scholarweave.sources.graph_store import GraphStore
from scholarweave.sources.review_store import ReviewStore
from scholarweave.sources.store import Store
from scholarweave.sources.tables import read_table
from scholarweave.streaming import graph_updates, mood, reviews, text_files
from scholarweave.streaming.arrivals import read_file_stream, read_socket_stream
from scholarweave.streaming.running import BATCH_INTERVAL


def _stream_submissions(spark: SparkSession, inbox: str) -> DataFrame:
    return read_file_stream(spark, inbox, "review_submissions")


def serve_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
    model: str | None = None,
    run: int | None = None,
) -> StreamingQuery:
    """Score incoming reviews and upsert them into the review store.

    Scoring uses the trained model saved at ``model`` if given, otherwise the lexicon. ``inbox`` may
    also be ``tcp://HOST:PORT``, a socket source that sends one review per line.
    """
    inbox_url = urlsplit(inbox)
    if inbox_url.scheme == "tcp":
        submissions = read_socket_stream(spark, inbox_url.hostname, inbox_url.port)
    else:
        submissions = _stream_submissions(spark, inbox)
    scorer = (
        PolarityModel.load(model) if model else Lexicon.read(spark, data_dir)
    ).with_polarity
    store = ReviewStore.seeded(read_table(spark, data_dir, "stored_reviews"), location)
    return reviews.upsert_reviews(submissions, scorer, store, interval, run)


def serve_scored_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Store every incoming review line with its polarity."""
    scorer = Lexicon.read(spark, data_dir).with_polarity
    return reviews.score_lines(
        _stream_submissions(spark, inbox), scorer, Store(spark, location), interval
    )


def serve_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Archive each micro-batch of scored review lines in a timestamped directory."""
    scorer = Lexicon.read(spark, data_dir).with_polarity
    archive = text_files.BatchArchive(spark, location)
    return text_files.archive_batches(
        _stream_submissions(spark, inbox), scorer, archive, interval
    )


def serve_text_files(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append scored review lines to text files."""
    scorer = Lexicon.read(spark, data_dir).with_polarity
    return text_files.append_to_text_files(
        _stream_submissions(spark, inbox), scorer, location, interval
    )


def serve_mood(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Update the daily sentiment totals as reviews arrive."""
    scorer = Lexicon.read(spark, data_dir).with_polarity
    store = mood.DailySentimentStore(spark, location)
    return mood.update_daily_sentiment(
        _stream_submissions(spark, inbox), scorer, store, interval
    )


def serve_coauthors(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Update the co-author table as authorships arrive."""
    authorships = read_file_stream(spark, inbox, "authorships")
    bibliography = Bibliography.read(spark, data_dir)
    table = CoauthorTable(spark, location)
    return graph_updates.update_coauthor_edges(
        authorships, bibliography, table, interval
    )


def serve_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Update the stored graph and its pages, components and ranks as authorships arrive."""
    prepare_lookups(spark, data_dir, location)
    authorships = read_file_stream(spark, inbox, "authorships")
    return graph_updates.ingest_authorships(
        authorships, GraphStore(spark, location), interval
    )


def serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    location: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Recommend similar authors for incoming page visits."""
    visits = read_file_stream(spark, inbox, "page_visits")
    bibliography = Bibliography.read(spark, data_dir)
    return graph_updates.recommend_for_visits(
        visits, bibliography, Store(spark, location), interval
    )
