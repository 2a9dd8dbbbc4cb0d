"""Batch jobs that score reviews and maintain the review store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarweave.functions.sentiment import sentiment_label
from scholarweave.operators.reviews import monthly_percentiles, split_review_lines
from scholarweave.operators.scoring import Lexicon, python_scorer
from scholarweave.plans.partitioning import repartition_if_small
from scholarweave.plans.workspace import new_scratch_path
from scholarweave.sources.review_store import ReviewStore
from scholarweave.sources.tables import read_table


def _open_review_store(
    spark: SparkSession, data_dir: str, location: str | None
) -> ReviewStore:
    stored_reviews = read_table(spark, data_dir, "stored_reviews")
    return ReviewStore.seeded(
        stored_reviews, location or new_scratch_path(spark, "reviews")
    )


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "review_submissions"), "seq"
    )


def review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of every submitted review, from -1 to 1."""
    scored = Lexicon.read(spark, data_dir).with_polarity(
        _read_submissions(spark, data_dir)
    )
    # Deduplicate after scoring to avoid shuffling the review text.
    return scored.select("seq", "polarity").dropDuplicates(["seq"])


def review_subjectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the subjectivity of every submitted review, from 0 to 1."""
    scored = Lexicon.read(spark, data_dir).with_subjectivity(
        _read_submissions(spark, data_dir)
    )
    return scored.select("seq", "subjectivity").dropDuplicates(["seq"])


def review_sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every submitted review as Negative, Neutral or Positive."""
    label = sentiment_label(col("polarity")).alias("sentiment")
    return review_polarity(spark, data_dir).select("seq", label)


def review_custom_scorer(
    spark: SparkSession, data_dir: str, *, score: Callable[[str], float] | None = None
) -> DataFrame:
    """Score each distinct review text with a Python function, lexicon-based by default."""
    texts = (
        read_table(spark, data_dir, "review_submissions")
        .select("text")
        .dropna()
        .distinct()
    )
    scorer = (
        python_scorer(score)
        if score
        else Lexicon.read(spark, data_dir).with_python_polarity
    )
    return scorer(texts)


def review_polarity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of review polarity for each month."""
    scored = Lexicon.read(spark, data_dir).with_polarity(
        _read_submissions(spark, data_dir).dropna()
    )
    return monthly_percentiles(scored.drop("text").dropDuplicates(["seq"]))


def list_reviews(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Return the text and polarity of every stored review, as shown on the home page."""
    return (
        _open_review_store(spark, data_dir, location)
        .reviews()
        .select("text", "polarity")
    )


def review_store_backfill(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Backfill the review store from the submissions and return the merge action for each text."""
    lines = split_review_lines(read_table(spark, data_dir, "review_submissions"))
    scorer = Lexicon.read(spark, data_dir).with_polarity
    return _open_review_store(spark, data_dir, location).backfill(lines, scorer)


def review_store_rescore(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Rescore all stored reviews and flag those whose polarity changed sign."""
    scorer = Lexicon.read(spark, data_dir).with_polarity
    return _open_review_store(spark, data_dir, location).rescore(scorer)
