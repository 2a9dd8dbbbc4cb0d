"""Tests for spelling variant grouping against brute-force word comparison. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import chain, combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest

from scholarweave.llm import spelling
from scholarweave.llm.corpus import read_corpus
from scholarweave.llm.kd_tree import KdTree
from scholarweave.llm.one_edit import EncodedWords, find_one_edit_pairs
from scholarweave.llm.spelling import group_spelling_variants, find_one_edit_neighbours
from tests.comparing import sorted_rows
from tests.llm import brute_force, corpora


def _expected_groups(texts) -> list[tuple]:
    return brute_force.spelling_groups(
        chain.from_iterable(map(brute_force.letter_runs, texts))
    )


@pytest.mark.parametrize("gains", [0, 1])
def test_range_search_has_full_recall_and_few_false_positives(gains):
    rng = np.random.default_rng(12)
    points = np.unique(rng.multinomial(8, [1 / 12] * 12, 4_000), axis=0).astype(np.int8)
    query_vectors = rng.multinomial(9 - gains, [1 / 12] * 12, 300).astype(np.int8)
    tree = KdTree.build(points)
    leaves = tree.leaf_of(points).tolist()
    candidates = [
        pair
        for batch in tree.within(query_vectors, 1, gains)
        for pair in zip(*batch, strict=True)
    ]
    in_range = np.argwhere(
        np.abs(query_vectors[:, None] - points).sum(axis=2) <= 1 + gains
    )
    assert len(set(leaves)) == len(points)
    assert (
        len(set(candidates)) == len(candidates) < len(points) * len(query_vectors) / 50
    )
    assert (
        set(candidates)
        >= {(query_idx, leaves[point_idx]) for query_idx, point_idx in in_range}
        != set()
    )


def test_anagrams_are_not_compared_pairwise():
    """An all-pairs comparison of these two sets of anagrams would evaluate 1.6 billion pairs."""
    left = ["unchanging" + "".join(letters) for letters in permutations("bdefjklm")]
    right = [word.replace("m", "o") for word in left]
    left_idx, right_idx = find_one_edit_pairs(
        *(EncodedWords(pa.array(w), spelling.LATIN_ALPHABET) for w in (left, right))
    )
    assert sorted(left_idx) == list(range(len(left)))
    assert (left_idx == right_idx).all()


@pytest.mark.parametrize("fixtures", [[], ["tight_limits"]], ids=["plain", "hot"])
def test_one_edit_pairs_are_emitted_once_across_cells_and_tiles(
    request, spark, monkeypatch, fixtures
):
    if list(map(request.getfixturevalue, fixtures)):
        monkeypatch.setattr(spelling, "WORDS_PER_CELL", 60)
        monkeypatch.setattr(spelling, "SAMPLE_PER_CELL", 20)
        monkeypatch.setattr(spelling, "LETTERS_PER_SLICE", 300)
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(900)}
    words |= set(map("".join, product("xy", repeat=8)))
    pairs_df = find_one_edit_neighbours(
        spark.createDataFrame([(word, 1) for word in words], "word string, n long")
    )
    all_pairs = combinations(sorted(words), 2)
    expected = [pair for pair in all_pairs if brute_force.is_one_edit_apart(*pair)]
    assert (
        sorted(tuple(sorted(pair)) for pair in sorted_rows(pairs_df, "word", "other"))
        == expected
    )


def test_resolves_canonical_forms_roots_and_ties(spark):
    counts = {"colourful": 2_000, "colorful": 200, "colorfull": 20, "collorfull": 2}
    counts |= {"tiedÀÀÀ": 20, "tiedaaa": 20, "tiedÀÀa": 20, "tiedÀaa": 2}
    counts |= {
        "colourfu": 201,
        "onceonly": 1,
        "shorty": 9,
        "SHOUTING": 1,
        "shouting": 1,
    }
    documents = corpora.table(
        spark, [(1, f"{word}, " * n) for word, n in counts.items()]
    )
    assert sorted_rows(group_spelling_variants(documents)) == [
        ("collorfull", "colorfull", "colourful", 2, 1, 20),
        ("colorful", "colourful", "colourful", 200, 2, 2_000),
        ("colorfull", "colorful", "colourful", 20, 2, 200),
        ("colourfu", None, "colourfu", 201, 1, None),
        ("colourful", None, "colourful", 2_000, 2, None),
        ("shouting", None, "shouting", 2, 0, None),
        ("tiedaaa", None, "tiedaaa", 20, 1, None),
        ("tiedÀaa", "tiedaaa", "tiedaaa", 2, 2, 20),
        ("tiedÀÀa", None, "tiedÀÀa", 20, 2, None),
        ("tiedÀÀÀ", None, "tiedÀÀÀ", 20, 1, None),
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "a" * 60_000
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        f"{long_word} " * 10,
        f"{long_word}a {long_word[1:]}b b{long_word}b ÉÉÉÉÉÉÉ×é",
    ] * 2
    documents = corpora.table(spark, [(None, text) for text in texts])
    documents = documents.withColumnsRenamed({"lang": "word", "n_chars": "n"})
    groups_df = group_spelling_variants(corpora.with_colliding_columns(documents))
    assert sorted_rows(groups_df) == _expected_groups(texts)


def test_supports_custom_alphabet(spark):
    documents = corpora.table(spark, [(1, "молоко " * 20 + "малоко milk малоко")])
    groups_df = group_spelling_variants(documents, min_length=3, alphabet="молка")
    assert sorted_rows(groups_df, "word", "root") == [
        ("малоко", "молоко"),
        ("молоко", "молоко"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_spelling_variants(corpora.table(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = _expected_groups(
        row["text"] for row in brute_force.read_rows(sample_dir)
    )
    assert (
        sorted_rows(group_spelling_variants(read_corpus(spark, sample_dir))) == expected
    )
