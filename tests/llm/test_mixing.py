"""Tests that source mixing meets its targets and samples deterministically."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from scholarweave.llm import mixing, queries
from scholarweave.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.comparing import sorted_rows
from tests.llm import brute_force, corpora


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(6)
    sources = (
        ["hot"] * 300
        + ["B"] * 60
        + ["a"] * 8
        + ["🙂"] * 90
        + ["\uffff"] * 3
        + [None] * 70
    )
    rows = [
        (doc_id, corpora.random_text(rng, int(rng.lognormvariate(3, 1.2))), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, None, "wordless"),
        (901, " ", "wordless"),
        (None, "no id", ""),
        *rows[:4],
    ]
    return corpora.with_colliding_columns(corpora.table(spark, rows))


def _assert_meets_targets(plan_rows: list, get_source) -> None:
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[get_source(row)].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in brute_force.mixing_targets(sizes).items():
        rows, rate = by_source[source], target / (sizes[source] or 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert {row.copies for row in rows} <= {
            math.floor(rate),
            min(3, math.ceil(rate)),
        }
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 1
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - target) <= 1.05 * max(row.size for row in rows)


def test_each_source_meets_target_within_tolerance(documents):
    plan_rows = plan_mix(documents, assign_cyclic_weights(documents)).collect()
    assert len(plan_rows) == documents.count()
    assert all(row.size == len(brute_force.words(row.text)) for row in plan_rows)
    assert {row.copies for row in plan_rows if row.source == "a"} == {3}
    _assert_meets_targets(plan_rows, lambda row: row.source)
    corpora.assert_colliding_columns_preserved(plan_rows)


def test_sampling_matches_reference_cumulative_sum(documents):
    plan_df = plan_mix(documents, assign_cyclic_weights(documents)).withColumns(
        {
            "own_lot": xxhash64("doc_id", coalesce("text", lit("")), lit(0)),
            "offset": xxhash64(mixing._source_join_key(), lit(0)),
        }
    )
    scale = 2**mixing._DECIMAL_PLACES
    running_totals = {}
    expected = Counter()
    actual = Counter()
    for row in sorted(plan_df.collect(), key=_cumulative_sum_order):
        start = running_totals.get(row.source, row.offset % scale)
        running_totals[row.source] = start + round(
            row.target / (row.source_size or 1) * scale
        )
        expected[row.doc_id] += running_totals[row.source] // scale - start // scale
        actual[row.doc_id] += row.copies
    assert actual == expected


def _cumulative_sum_order(row) -> tuple[int, int]:
    size_class = math.log(row.size + 1) / math.log(2) * mixing._CLASSES_PER_DOUBLING
    return math.floor(size_class), row.own_lot


def test_handles_very_long_text_and_existing_output_columns(spark):
    df = corpora.table(spark, [(1, "word " * 300_000, "a"), (2, "two words", "b")])
    df = corpora.with_colliding_columns(df, "size", "target", "copies")
    plan_df = plan_mix(df, assign_cyclic_weights(df))
    assert sorted_rows(plan_df, "size", "target", "copies") == [
        (2, 6, 3),
        (300_000, 299_996, 1),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(documents, monkeypatch):
    def sample(df, seed):
        return sorted_rows(
            plan_mix(df, assign_cyclic_weights(df), seed=seed), "doc_id", "copies"
        )

    baseline = sample(documents, 0)
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RANGE", 6)
    assert sample(documents.repartition(5), 0) == baseline
    assert sample(documents, 1) != baseline


def test_output_row_counts_match_planned_copies(spark, documents):
    weight_rows = [
        ("hot", 1.0),
        ("B", 0.5),
        ("B", 0.5),
        ("a", -1.0),
        (None, None),
        ("absent", 9.0),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    plan_rows = plan_mix(documents, weights, share=0.25).collect()
    mixed = mix_sources(documents, weights, share=0.25)
    assert mixed.schema.names == documents.schema.names
    output_counts = Counter(row.doc_id for row in mixed.collect())
    assert output_counts == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    half = sum(row.size for row in plan_rows) * 0.25 / 2
    assert {row.source: row.target for row in plan_rows if row.target} == {
        "hot": half,
        "B": half,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = corpora.table(spark, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df)).collect() == []


def test_source_mix_query_meets_targets(spark, larger_sample_dir):
    sources = {
        row["doc_id"]: row["source"] for row in brute_force.read_rows(larger_sample_dir)
    }
    plan_rows = queries.source_mix(spark, larger_sample_dir).collect()
    assert sorted(row.doc_id for row in plan_rows) == sorted(sources)
    assert all(row.taken == row.copies * row.size for row in plan_rows)
    _assert_meets_targets(plan_rows, lambda row: sources[row.doc_id])
