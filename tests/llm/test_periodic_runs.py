"""Tests for periodic run detection against a brute-force search of every period. All texts are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarweave.llm import synchronising
from scholarweave.llm.corpus import read_corpus
from scholarweave.llm.periodic_runs import find_periodic_runs, summarise_runs
from scholarweave.llm.words import rolling_hashes
from tests.comparing import get_physical_plan, sorted_rows
from tests.llm import brute_force, corpora


def _make_nested_repeats(
    rng: random.Random, depth: int, alphabet_size: int = 3
) -> list[int]:
    """Generate nested repeats, many of them just too short to be a run or interrupted by one symbol."""
    if not depth:
        return [rng.randrange(alphabet_size) for _ in range(rng.randint(1, 5))]
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in _make_nested_repeats(rng, depth - 1)
    ]
    length = rng.choice(
        [len(unit), 4 * len(unit) - 1, 4 * len(unit), 5 * len(unit) + 2]
    )
    symbols = (unit * 8)[:length]
    if rng.random() < 0.2:
        symbols[rng.randrange(length)] = alphabet_size
    return symbols


def _find_sorted_runs(symbols: list[int], min_scale: int) -> list[tuple]:
    runs = synchronising.find_runs(
        np.array(symbols, np.int32), len(symbols), min_scale
    ).tolist()
    return sorted((start, end - start, period) for start, end, period in runs)


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(),
    depth=st.integers(1, 3),
    lowest_scale=st.sampled_from([1, 2, 4, 16]),
)
def test_runs_match_brute_force_at_every_scale(seed, depth, lowest_scale):
    symbols = _make_nested_repeats(random.Random(seed), depth)
    assert _find_sorted_runs(symbols, lowest_scale) == sorted(
        brute_force.periodic_runs(symbols, min_words=0)
    )


def test_every_period_is_found_with_exactly_four_repeats():
    for period in [*range(1, 140), 255, 256, 257, 1_023, 1_024]:
        for unit in (list(range(period)), [0] * (period - 1) + [1]):
            assert (1, 4 * period, period) in _find_sorted_runs([-1, *unit * 4, -2], 16)
            assert all(
                run[2] != period for run in _find_sorted_runs((unit * 4)[1:], 16)
            )


def test_sync_positions_are_consistent_and_sparse():
    scale, rng = 32, np.random.default_rng(0)
    passage = rng.integers(1_000, size=3_000)
    symbols = np.concatenate([passage, [7, 8] * 2_000, passage]).astype(np.uint64)
    short_period_runs = synchronising.find_short_period_runs(symbols, scale)
    positions = synchronising.select_sync_positions(
        rolling_hashes(symbols, scale), scale, short_period_runs
    )
    assert list(positions[positions <= 3_000 - 2 * scale]) == list(
        positions[positions >= 7_000] - 7_000
    )
    assert np.diff(positions[positions < 3_000]).max() <= scale
    assert not any((positions >= 3_000) & (positions <= 7_000 - 2 * scale))
    assert len(positions) < 3 * 6_000 / scale


def _assert_runs_match_reference(rows) -> None:
    for row in rows:
        words = brute_force.words(row.text)
        runs = brute_force.periodic_runs(words)
        assert list(map(tuple, row.runs)) == runs
        assert brute_force.words(row.collapsed) == brute_force.collapsed(words, runs)
        assert runs or row.collapsed == row.text
        top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *top_run)
        assert row.exponent_milli == (
            1_000 * top_run[1] // top_run[2] if runs else None
        )


def test_edge_case_rows_match_reference_without_shuffle(spark):
    rng, whitespace = random.Random(11), " \n\t"
    texts = [
        "".join(
            f"é{symbol}{rng.choice(whitespace)}"
            for symbol in _make_nested_repeats(rng, 2)
        )
        for _ in range(150)
    ]
    texts += [
        *corpora.EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "a " * 5,
        "a A " * 3,
        "x " * 6 + "y " * 6,
    ]
    documents = corpora.table(spark, [(None, text) for text in texts])
    documents = documents.withColumnsRenamed({"lang": "runs", "n_chars": "Period"})
    summary_df = summarise_runs(
        find_periodic_runs(corpora.with_colliding_columns(documents))
    )
    rows = summary_df.collect()
    assert len(rows) == len(texts)
    _assert_runs_match_reference(rows)
    corpora.assert_colliding_columns_preserved(rows)
    assert "Exchange" not in get_physical_plan(summary_df)


def test_collapsing_preserves_remaining_whitespace(spark):
    documents = corpora.table(
        spark, [(1, " Title\n\n" + "buy  now\n" * 4 + "buy later ")]
    )
    assert sorted_rows(find_periodic_runs(documents), "collapsed") == [
        (" Title\n\nbuy  now later ",)
    ]
    assert sorted_rows(find_periodic_runs(documents, min_repeats=5), "runs") == [([],)]
    with pytest.raises(ValueError, match="at least 4"):
        find_periodic_runs(documents, min_repeats=3)


def test_finds_runs_in_very_long_texts(spark):
    unit = " ".join(f"w{i}" for i in range(70_001))
    texts = [(1, f"before {f'{unit} ' * 4}after"), (2, "la " * 400_000)]
    runs_df = find_periodic_runs(corpora.table(spark, texts))
    assert sorted_rows(runs_df, "doc_id", "runs", "collapsed") == [
        (1, [(1, 280_004, 70_001)], f"before {unit} after"),
        (2, [(0, 400_000, 1)], "la "),
    ]


def test_empty_input_returns_no_rows(spark):
    assert summarise_runs(find_periodic_runs(corpora.table(spark, []))).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = summarise_runs(find_periodic_runs(read_corpus(spark, sample_dir))).collect()
    assert len(rows) == len(brute_force.read_rows(sample_dir))
    _assert_runs_match_reference(rows)
