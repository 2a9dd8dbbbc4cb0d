"""Tests for substring deduplication against a brute-force reference that stores every window."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarweave.llm import passage_routes, queries, substring_dedup, suffix_automaton
from scholarweave.llm.substring_dedup import remove_repeated_passages
from tests.comparing import sorted_rows
from tests.llm import brute_force, corpora

_SHORT_TEXTS = st.text("abc", max_size=25)


@settings(max_examples=300, deadline=None, database=None)
@given(
    references=st.lists(_SHORT_TEXTS, max_size=5),
    text=st.text("abcd"),
    doc_id=st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(references, text, doc_id):
    packed = suffix_automaton.build(
        enumerate(" ".join(reference).encode() for reference in references)
    )
    words = [letter.encode() for letter in text]
    expected = [
        max(
            n
            for n in range(end + 1)
            if text[end - n : end] in "|".join(references[:doc_id])
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        suffix_automaton.SuffixAutomaton(packed).matching_statistics(words, doc_id)
        == expected
    )


def _make_overlapping_texts(seed: int, width: int) -> dict[int, str | None]:
    """Generate texts that share overlapping passages of about ``width`` words."""
    rng = random.Random(seed)
    texts = corpora.EDGE_CASE_TEXTS * 2
    sources = [corpora.random_text(rng, 25 * width).split(), ["again"] * 3 * width]
    for _ in range(70):
        words = []
        for source in rng.choices(sources, k=rng.randrange(1, 4)):
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([width - 1, width, width + 1, 9 * width])
            ]
            words += corpora.random_text(rng, rng.randrange(3)).split()
        sources.append(words)
        texts.append(
            "".join(word + rng.choice(["\n", " \t", " ", " "]) for word in words)
        )
    texts += [" ".join(sources[0][: 2 * width])] * 40
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def _assert_matches_reference(spark, texts: dict[int, str | None], width: int) -> None:
    expected = brute_force.words_after_dedup(texts, width)
    rows = remove_repeated_passages(
        corpora.table(spark, texts.items()), width
    ).collect()
    assert {row.doc_id: brute_force.words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(brute_force.words(texts[row.doc_id]))
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert row.n_removed or row.text == texts[row.doc_id]


@pytest.mark.parametrize("width", [1, 50])
def test_dedup_matches_reference(spark, width):
    _assert_matches_reference(
        spark, _make_overlapping_texts(width, max(width, 4)), width
    )


@pytest.mark.usefixtures("tight_limits", "relays")
def test_dedup_matches_reference_across_many_chunks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(passage_routes, "WINDOWS_PER_PIECE", 5)
    monkeypatch.setattr(substring_dedup, "PIECES_PER_SHARD", 4)
    monkeypatch.setattr(substring_dedup, "PIECES_PER_BUNDLE", 6)
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_BYTES", 0)
    _assert_matches_reference(spark, _make_overlapping_texts(3, 7), 7)


def test_deduplicates_very_long_texts(spark):
    rng = random.Random(4)
    text = corpora.random_text(rng, 120_000)
    _assert_matches_reference(
        spark,
        {-(2**63): text, 2**63 - 1: corpora.apply_random_edits(rng, text, 500)},
        50,
    )


def test_handles_null_ids_duplicate_ids_and_whitespace(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (3, "a b c x"), (3, "a b c y")]
    rows += [(2, " x\ty\na b\nc z  a b c "), (4, "p q r p q r"), (5, "a b c")]
    documents = corpora.table(spark, rows)
    documents = corpora.with_colliding_columns(documents, "n_words", "removed_spans")
    cleaned = remove_repeated_passages(documents, 3).orderBy("doc_id", "text").collect()
    assert [
        (row.doc_id, row.text, list(map(tuple, row.removed_spans))) for row in cleaned
    ] == [
        (None, "a b c", []),
        (1, "a b c", []),
        (1, "a b c", []),
        (2, "x\ty\nz", [(2, 5), (6, 9)]),
        (3, "a b c x", []),
        (3, "y", [(0, 3)]),
        (4, "p q r p q r", []),
        (5, "", [(0, 3)]),
    ]
    corpora.assert_colliding_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpora.table(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, larger_sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in brute_force.read_rows(larger_sample_dir)
    }
    expected = []
    for doc_id, remaining_words in brute_force.words_after_dedup(texts, 50).items():
        n_words = len(brute_force.words(texts[doc_id]))
        digest = hashlib.sha256(" ".join(remaining_words).encode())
        expected.append(
            (doc_id, n_words, n_words - len(remaining_words), digest.hexdigest())
        )
    assert sorted_rows(queries.repeated_passages(spark, larger_sample_dir)) == expected
