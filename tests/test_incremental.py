"""Tests that stored results match a full rebuild after any sequence of incremental imports."""

from __future__ import annotations

import random

import pytest
from scholarweave.incremental.component_table import ComponentTable
from scholarweave.sources.tables import read_table
from tests import brute_force


@pytest.fixture(scope="module")
def links(awkward_dir):
    return sorted(brute_force.authorships(awkward_dir))


@pytest.fixture(scope="module")
def imports(spark, links):
    """Return two overlapping batches, then two identical batches with the last link of a chain."""
    last_link = (31, 30)
    shuffled = random.Random(5).sample(
        [link for link in links if link != last_link], len(links) - 1
    )
    batches = [shuffled[:40], shuffled[30:], [last_link], [last_link]]
    return [
        spark.createDataFrame(batch, "author_id long, article_id long")
        for batch in batches
    ]


def test_incremental_components_match_full_rebuild(
    spark, awkward_dir, links, imports, tmp_path
):
    table = ComponentTable(spark, str(tmp_path))
    for batch in imports:
        table.merge(batch)
    coauthors = brute_force.cooccurrence_counts(links)
    for author in table.components(read_table(spark, awkward_dir, "authors")).collect():
        assert author.component == min(brute_force.reachable(coauthors, author.id))
