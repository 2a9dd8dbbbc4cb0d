"""Shuffle size tests for backtesting recommendations against later collaborations."""

from __future__ import annotations

from datetime import date

from scholarweave.operators.backtest import backtest
from tests.measuring import (
    total_shuffle_bytes,
    session_without_broadcast_joins,
    make_random_bibliography,
)


def test_author_recommendations_are_not_replicated_per_article(spark):
    outcomes = backtest(
        make_random_bibliography(session_without_broadcast_joins(spark), 1_000, 10),
        date(2024, 1, 1),
    )
    assert total_shuffle_bytes(spark, lambda: outcomes) < 1_000_000
