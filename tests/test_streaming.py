"""Tests for streaming jobs across micro-batches, restarts and replays. The reviews are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from scholarweave import services
from scholarweave.operators.scoring import Lexicon, scale_scorer
from scholarweave.queries import streams, streams_sql
from scholarweave.sources.review_store import ReviewStore
from scholarweave.sources.store import Store
from scholarweave.streaming import graph_updates, mood, reviews, text_files
from scholarweave.streaming.arrivals import read_file_stream, read_socket_stream
from scholarweave.streaming.running import AVAILABLE_NOW
from tests.comparing import assert_same_table, sorted_column, sorted_rows, run_sql
from tests.sites import at, deliver


class StreamHarness:
    """Writes batches to an input directory and restarts the streaming query for each one."""

    def __init__(self, spark, folder: Path, table: str, start):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.start = start

    def send(self, *rows: tuple) -> None:
        deliver(self.folder / "inbox", self.table, rows)
        self._catch_up()

    def crash_and_replay(self) -> None:
        """Replay the last batch by simulating a crash between its write and its checkpoint commit."""
        commits_dir = self.folder / "job" / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)
        assert self._catch_up().recentProgress[0].batchId == last_batch_id

    def _catch_up(self):
        query = self.start(
            read_file_stream(self.spark, str(self.folder / "inbox"), self.table)
        )
        query.awaitTermination()
        return query


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path):
    return lambda start, table="review_submissions": StreamHarness(
        spark, tmp_path, table, start
    )


@pytest.fixture(scope="module")
def scorer(spark, small_dir):
    return Lexicon.read(spark, small_dir).with_polarity


def test_upserts_keep_latest_write(spark, feed, location, scorer):
    store = ReviewStore(spark, location)
    first_harness = feed(
        lambda stream: reviews.upsert_reviews(stream, scorer, store, AVAILABLE_NOW)
    )
    first_harness.send((1, None, "good"), (2, None, "bad"), (3, None, "good"))
    first_harness.send()
    first_harness.send((4, None, "Good\r\nnot good"), (5, None, ""))
    scaled_scorer = scale_scorer(scorer, 0.5)
    second_harness = feed(
        lambda stream: reviews.upsert_reviews(
            stream, scaled_scorer, store, AVAILABLE_NOW
        )
    )
    second_harness.crash_and_replay()
    second_harness.send((6, None, "good"))
    expected = [
        ("", 0.0),
        ("Good", 0.6),
        ("bad", -0.6),
        ("good", 0.3),
        ("not good", -0.3),
    ]
    assert sorted_rows(store.reviews(), "text", "polarity") == expected


def test_each_batch_is_previewed_and_stored_exactly_once(
    spark, feed, location, scorer, capsys
):
    store = Store(spark, location)
    harness = feed(
        lambda stream: reviews.score_lines(stream, scorer, store, AVAILABLE_NOW)
    )
    harness.send((1, None, "\n".join(["good"] * 12)))
    assert capsys.readouterr().out.count("good") == 10
    harness.crash_and_replay()
    assert sorted_column(store.read(reviews.SCORED_LINES), "line_no") == list(range(12))


def test_archive_has_one_folder_per_non_empty_batch(spark, feed, location, scorer):
    archive = text_files.BatchArchive(spark, location)
    harness = feed(
        lambda stream: text_files.archive_batches(
            stream, scorer, archive, AVAILABLE_NOW
        )
    )
    harness.send((1, None, "good\ngood"))
    harness.send((2, None, None))
    harness.send((3, None, "bad"))
    harness.crash_and_replay()
    folders = sorted(path.name for path in Path(location, "batches").iterdir())
    assert all(re.match(r"\d{8}-\d{6}-", folder) for folder in folders)
    first_folder, last_folder = folders
    assert sorted_rows(archive.read()) == [
        ("bad", -0.6, last_folder),
        *[("good", 0.6, first_folder)] * 2,
    ]


@pytest.mark.parametrize("site", ["sample_dir", "awkward_dir"])
def test_archive_round_trips_every_line(request, spark, site):
    data_dir = request.getfixturevalue(site)
    expected = run_sql(data_dir, streams_sql.STREAM_REVIEW_SENTIMENT).select(
        ["text", "polarity"]
    )
    assert_same_table(
        streams.stream_batch_archive(spark, data_dir).drop("folder").toArrow(), expected
    )


@pytest.mark.parametrize("fixtures", [[], ["tight_limits"]], ids=["inline", "joined"])
def test_text_sink_writes_each_record_exactly_once(
    request, spark, small_dir, feed, location, fixtures
):
    list(map(request.getfixturevalue, fixtures))
    scorer = Lexicon.read(spark, small_dir).with_polarity
    harness = feed(
        lambda stream: text_files.append_to_text_files(
            stream, scorer, location, AVAILABLE_NOW
        )
    )
    harness.send((1, None, "good"), (1, None, "good"))
    harness.crash_and_replay()
    harness.send((2, None, "bad"))
    assert sorted_column(text_files.read_text_files(spark, location), "text") == [
        "bad",
        "good",
        "good",
    ]


def test_daily_totals_include_late_rows_and_ignore_duplicates(
    spark, feed, location, scorer
):
    store = mood.DailySentimentStore(spark, location)
    harness = feed(
        lambda stream: mood.update_daily_sentiment(stream, scorer, store, AVAILABLE_NOW)
    )
    harness.send((1, at(1, 1, 23), "good"), (2, at(11, 5), "bad\n"), (3, None, "good"))
    harness.send(
        (1, at(1, 1, 23), "good"), (4, at(1, 1), "best"), (4, at(1, 1), "best")
    )
    harness.crash_and_replay()
    harness.send((5, None, None))
    assert sorted_rows(store.totals()) == [
        (at(1, 1).date(), "Positive", 2, 0.8),
        (at(11, 5).date(), "Negative", 1, -0.6),
        (at(11, 5).date(), "Neutral", 1, 0.0),
    ]


def test_visit_recommendations_are_written_exactly_once(spark, feed, location, small):
    store = Store(spark, location)
    visited_at = at(1, 1)
    harness = feed(
        lambda stream: graph_updates.recommend_for_visits(
            stream, small, store, AVAILABLE_NOW
        ),
        "page_visits",
    )
    harness.send(
        (1, visited_at, "author", " 05", "2"), (2, visited_at, "author", "5", "1")
    )
    harness.send(
        (1, visited_at, "author", " 05", "2"), (3, visited_at, "author", "6", "2")
    )
    harness.crash_and_replay()
    recommendations_df = store.read(graph_updates.VISIT_RECOMMENDATIONS)
    assert sorted_rows(recommendations_df, "visit_id", "author_id", "id") == [
        (1, 5, 6),
        (3, 6, 5),
    ]


def test_review_service_runs_until_stopped(spark, awkward_dir, location, tmp_path):
    inbox = tmp_path / "inbox"
    deliver(inbox, "review_submissions", [(1, None, "good")])
    query = services.serve_reviews(
        spark,
        awkward_dir,
        inbox=str(inbox),
        location=location,
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        deliver(inbox, "review_submissions", [(2, None, "best")])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    polarity_by_text = dict(
        sorted_rows(ReviewStore(spark, location).reviews(), "text", "polarity")
    )
    assert (
        polarity_by_text["good"],
        polarity_by_text["best"],
        polarity_by_text["bad"],
    ) == (0.6, 1.0, -0.2)


def test_socket_source_schema_matches_file_source(spark, tmp_path):
    socket_df = read_socket_stream(spark, "localhost", 9999)
    assert (
        socket_df.dtypes
        == read_file_stream(spark, str(tmp_path), "review_submissions").dtypes
    )
