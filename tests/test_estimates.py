"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from scholarweave.queries import reviews, reviews_sql
from tests import brute_force


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)


def test_monthly_percentiles_are_within_error_bounds(spark, data_dir):
    polarities_by_month = dict(
        brute_force.sql_rows(data_dir, reviews_sql.SORTED_POLARITIES_BY_MONTH)
    )
    actual = reviews.review_polarity_quantiles_approx(spark, data_dir).collect()
    assert {row.month: row.n_reviews for row in actual} == {
        m: len(v) for m, v in polarities_by_month.items()
    }
    for row in actual:
        values = polarities_by_month[row.month]
        for percent in (10, 50, 90):
            low, high = (
                values[math.ceil(len(values) * (percent + d) / 100) - 1]
                for d in (-1, 1)
            )
            assert low - 1e-11 <= row[f"p{percent}"] <= high + 1e-11
