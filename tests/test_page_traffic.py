"""Shuffle size tests for building all author pages."""

from __future__ import annotations

from scholarweave.operators.pages import build_author_pages
from tests.measuring import (
    total_shuffle_bytes,
    session_without_broadcast_joins,
    make_random_bibliography,
)


def test_page_entries_are_compressed_during_shuffle(spark):
    pages = build_author_pages(
        make_random_bibliography(session_without_broadcast_joins(spark), 2_000, 3)
    )
    assert total_shuffle_bytes(spark, lambda: pages) < 2_000_000
    assert pages.count() == 2_000
