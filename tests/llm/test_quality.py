"""Tests for quality metrics and filtering decisions. All texts are synthetic."""

from __future__ import annotations

import random

import pytest

from scholarweave.llm import queries
from scholarweave.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparing import get_physical_plan, sorted_rows
from tests.llm import brute_force, corpora

RULES = QualityRules(max_line_documents=2, max_line_share=0.1)


def _random_body(seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(4)
    texts = [corpora.random_text(rng, size, vocabulary=2) for size in range(0, 90, 3)]
    texts += [*corpora.EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "same line\n" * 30_000]
    documents = corpora.with_colliding_columns(
        corpora.table(spark, [(None, t) for t in texts])
    )
    rows = evaluate_quality(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(
            row[name] for name in QUALITY_METRICS
        ) == brute_force.quality_metrics(row.text)
        assert row.clean_text == row.text
        assert row.kept == (not row.base_failed)
    corpora.assert_colliding_columns_preserved(rows)


def test_thresholds_are_inclusive(spark):
    repetitive = f"{_random_body(1, 15)} {_random_body(2, 70)} {_random_body(1, 15)}"
    texts = [
        _random_body(0, 19),
        _random_body(0, 20),
        repetitive,
        repetitive.replace(_random_body(2, 1), "", 1),
    ]
    evaluated_df = evaluate_quality(corpora.table(spark, enumerate(texts)))
    assert sorted_rows(evaluated_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


@pytest.mark.parametrize("fixtures", [[], ["tight_limits"]], ids=["plain", "hot"])
def test_lines_are_counted_per_host(request, spark, fixtures):
    list(map(request.getfixturevalue, fixtures))
    legal_notice = _random_body(99, 80)
    rows = [
        (1, f"Page 1 of 3\n{_random_body(1)}\n\n{legal_notice}\nend", None),
        (2, f"{_random_body(2, 90)}\n PAGE  22 of 300\t\n{legal_notice}", None),
        (2, f"{_random_body(2, 90)}\n PAGE  22 of 300\t\n{legal_notice}", None),
        (
            None,
            f"page 3 of 3\n{_random_body(3, 90)}\npage 3 of 3\n{legal_notice}",
            None,
        ),
        (4, f"Page 1 of 3\n{_random_body(4)}", "two"),
        (5, f"Page 2 of 3\nPage 2 of 3\n{_random_body(5)}", "two"),
        *((10 + i, _random_body(6), "copies") for i in range(9)),
        *(
            (20 + n, "rare enough\n" * (n < 3) + _random_body(20 + n), "large")
            for n in range(30)
        ),
    ]
    evaluated_rows = evaluate_quality(corpora.table(spark, rows), rules=RULES).collect()
    changed_rows = [row for row in evaluated_rows if row.n_removed_lines]
    assert sorted(
        (row.doc_id or 0, row.clean_text, row.kept) for row in changed_rows
    ) == [
        (0, _random_body(3, 90), True),
        (1, f"{_random_body(1)}\n\nend", False),
        (2, _random_body(2, 90), True),
        (2, _random_body(2, 90), True),
    ]
    assert sum(row.kept for row in evaluated_rows) == len(rows) - 1


def test_filter_preserves_columns_and_uses_no_python_udfs(spark):
    documents = corpora.table(spark, [(1, _random_body(1)), (2, None)])
    documents = documents.withColumnsRenamed({"lang": "kept", "n_chars": "clean_text"})
    filtered_df = filter_by_quality(documents)
    assert sorted_rows(filtered_df) == sorted_rows(documents.where("doc_id = 1"))
    assert not any(
        node in get_physical_plan(filtered_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(corpora.table(spark, [])).collect() == []


def test_boilerplate_removal_counts_match_reference(spark, larger_sample_dir):
    rows = brute_force.read_rows(larger_sample_dir)
    rows = [row | {"source": [None, "a", "a"][row["doc_id"] % 3]} for row in rows]
    expected_counts = brute_force.boilerplate_removal_counts(rows)
    assert any(n_lines for n_lines, _ in expected_counts.values())
    documents = corpora.table(
        spark, [(row["doc_id"], row["text"], row["source"]) for row in rows]
    )
    for row in evaluate_quality(documents).collect():
        assert (row.n_removed_lines, row.n_removed_chars) == expected_counts.pop(
            row.doc_id
        )
        assert row.kept == (
            not row.base_failed and 10 * row.n_removed_chars <= 7 * row.word_chars
        )
    assert not expected_counts


def test_sample_corpus_matches_reference(spark, larger_sample_dir):
    rows = brute_force.read_rows(larger_sample_dir)
    evaluated_rows = queries.document_quality(spark, larger_sample_dir).collect()
    expected = [
        (row["doc_id"], *brute_force.quality_metrics(row["text"])) for row in rows
    ]
    assert sorted(row[:6] for row in evaluated_rows) == sorted(expected)
    for row in evaluated_rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert sum(row.kept for row in evaluated_rows) >= 0.99 * sum(
        not row.base_failed for row in evaluated_rows
    )
