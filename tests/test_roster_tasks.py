"""Tests for the tasks that build the neighbour-to-members inverted index for similarity search."""

from __future__ import annotations

import re

from scholarweave.operators.neighbourhoods import Neighbourhoods
from scholarweave.operators.similarity import find_most_similar
from scholarweave.plans import limits
from tests.comparing import get_physical_plan
from tests.measuring import make_random_network


def test_inverted_index_is_built_in_bounded_tasks_without_joining_sources(
    spark, monkeypatch
):
    neighbourhoods = Neighbourhoods.of(make_random_network(spark, 300, 3))
    expected = find_most_similar(neighbourhoods).filter("node1 < 100").collect()
    monkeypatch.setattr(limits, "MAX_ROWS_PER_TASK", 300)
    matches = find_most_similar(neighbourhoods, spark.range(100))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(kind#\d+, key#\d+L, (\d+)\)", get_physical_plan(matches)
    )
    assert neighbourhoods.count / int(num_partitions) <= 300
    assert "Join" not in get_physical_plan(matches)
    assert sorted(matches.collect()) == sorted(expected)
