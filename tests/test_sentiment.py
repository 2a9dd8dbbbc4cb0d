"""Tests for sentiment scoring. The reviews and the lexicon are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from scholarweave.functions.sentiment import sentiment_label
from scholarweave.operators.reviews import split_review_lines
from scholarweave.operators.scoring import Lexicon, python_scorer
from tests.comparing import get_physical_plan, sorted_rows

EXAMPLES = {
    "good": (0.6, 0.5, "Positive"),
    "Good!": (0.75, 0.5, "Positive"),
    "very good": (0.9, 0.75, "Positive"),
    "very best": (1.0, 0.6, "Positive"),
    "very": (0.1, 0.2, "Positive"),
    "not good": (-0.3, 0.5, "Negative"),
    "not very good": (-0.2, 0.333333, "Negative"),
    "not.\nbest!": (-0.5, 0.4, "Negative"),
    "isn't bad": (0.3, 0.7, "Positive"),
    "isn’t bad": (-0.6, 0.7, "Negative"),
    "good and bad": (0.0, 0.6, "Neutral"),
    "很好": (0.0, 0.0, "Neutral"),
    "": (0.0, 0.0, "Neutral"),
    None: (None, None, None),
}


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(text,) for text in EXAMPLES], "text string")


@pytest.fixture(params=["inline", "joined"])
def lexicon(request, spark, small_dir):
    if request.param == "joined":
        request.getfixturevalue("tight_limits")
    return Lexicon.read(spark, small_dir)


def test_scores_and_labels_match_examples(lexicon, texts):
    scored_df = lexicon.with_subjectivity(lexicon.with_polarity(texts))
    labelled_df = scored_df.withColumn("label", sentiment_label(col("polarity")))
    assert {row[0]: row[1:] for row in sorted_rows(labelled_df)} == EXAMPLES


def test_small_lexicon_avoids_shuffle_and_python_udf(spark, small_dir, texts):
    plan = get_physical_plan(Lexicon.read(spark, small_dir).with_polarity(texts))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_python_polarity_matches_examples(lexicon, texts):
    scores = dict(sorted_rows(lexicon.with_python_polarity(texts)))
    assert scores == {text: polarity for text, (polarity, _, _) in EXAMPLES.items()}


def test_python_scorer_applies_custom_function_and_skips_nulls(texts):
    scores = dict(python_scorer(len)(texts).collect())
    assert scores == {text: None if text is None else len(text) for text in EXAMPLES}


def test_lines_split_only_on_cr_and_lf(spark):
    reviews = [(1, "a\r\nb\r c\n"), (2, ""), (3, None), (4, "x\u2028y\x0bz")]
    lines_df = split_review_lines(
        spark.createDataFrame(reviews, "seq long, text string")
    )
    assert sorted_rows(lines_df) == [
        (1, 0, "a"),
        (1, 1, "b"),
        (1, 2, " c"),
        (1, 3, ""),
        (2, 0, ""),
        (4, 0, "x\u2028y\x0bz"),
    ]
