"""Tests for detecting link rows with null or unknown foreign keys."""

from __future__ import annotations

from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.integrity import find_broken_links
from scholarweave.plans import limits
from tests.comparing import get_physical_plan
from tests.measuring import session_without_broadcast_joins


def test_links_are_sorted_only_when_unknown_ids_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    bibliography = Bibliography.read(
        session_without_broadcast_joins(spark), awkward_dir
    )
    broadcast_df = find_broken_links(bibliography)
    assert "Sort" not in get_physical_plan(broadcast_df)
    monkeypatch.setattr(limits, "MAX_BROADCAST_IDS", 0)
    sort_merge_df = find_broken_links(bibliography)
    assert "Sort" in get_physical_plan(sort_merge_df)
    broken_links = broadcast_df.collect()
    assert {row.finding for row in broken_links} == {"null_id", "unknown_id"}
    assert sorted(broken_links) == sorted(sort_merge_df.collect())
