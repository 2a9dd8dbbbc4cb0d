"""Tests that models are accurate on held-out rows and free of data leakage."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from scholarweave.learning.polarity import (
    PolarityModel,
    cross_validate,
    word_polarities,
)
from tests.comparing import sorted_rows, run_sql


def _area_under_curve(positive_scores, negative_scores) -> float:
    ranks = (
        pd.Series([*positive_scores, *negative_scores])
        .rank()
        .to_numpy()[: len(positive_scores)]
    )
    return (ranks.mean() - (len(positive_scores) + 1) / 2) / len(negative_scores)


class TestPolarity:

    def test_cross_validation_does_not_leak_labels(self, spark):
        rng = random.Random(1)
        unique_words = ["".join(letters) for letters in combinations("abcdefghij", 3)]
        reviews = [(word, rng.choice([-1.0, 1.0])) for word in unique_words]
        _, predictions = cross_validate(
            spark.createDataFrame(reviews, ["text", "polarity"])
        )
        predictions_pdf = predictions.toPandas()
        assert len(predictions_pdf) == len(reviews)
        assert (predictions_pdf.polarity - predictions_pdf.predicted).abs().mean() > 0.9

    def test_each_word_has_its_own_weight(self, spark):
        rng = random.Random(2)
        expected = {
            "".join(w): rng.choice([-0.5, 0.5]) for w in product("abcdefghi", repeat=4)
        }
        reviews = [
            (word + suffix, polarity)
            for word, polarity in expected.items()
            for suffix in ".?"
        ]
        learned = word_polarities(
            spark.createDataFrame(reviews, ["text", "polarity"]), 2
        )
        assert dict(sorted_rows(learned, "word", "learned_polarity")) == pytest.approx(
            expected, abs=0.05
        )

    def test_feature_count_is_configurable(self, spark):
        reviews = spark.createDataFrame(
            [("good", 1.0), ("bad", -1.0)], ["text", "polarity"]
        )
        assert PolarityModel.train(reviews, features=100).regression.numFeatures == 100
