"""Tests that the suffix tree model matches the reference implementation and generalises to unseen text."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql.functions import col, lit, when

from scholarweave.llm import queries, suffix_tree_model
from scholarweave.llm.suffix_tree_model import SuffixTreeModel, fit_and_score
from tests.comparing import sorted_rows
from tests.llm import brute_force, corpora


def _make_context_dependent_text(rng: random.Random) -> str:
    """Generate synthetic text in which the word after ``and then`` is the plural of the word before it."""
    words = []
    for animal in rng.choices(["Cat", "dog", "owl"], k=rng.randrange(12)):
        words += [
            animal,
            "and",
            "then",
            f"{animal}s",
            corpora.random_text(rng, 1, vocabulary=300),
        ]
    return " ".join(words)


def _assert_scores(
    scored_rows, texts: list[tuple], reference: brute_force.SuffixTree
) -> None:
    columns = ("doc_id", "n_tokens", "n_known", "base_score", "score")
    expected = sorted((doc_id, *reference.scores(text)) for doc_id, text in texts)
    actual = sorted(tuple(row[name] for name in columns) for row in scored_rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[3:] == pytest.approx(expected_row[3:], rel=1e-10)


def test_scores_match_reference_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_model, "BLOCK_BYTES", 1)
    monkeypatch.setattr(suffix_tree_model, "REQUEST_BYTES_PER_TASK", 500)
    rng = random.Random(8)
    train_texts = [
        *(_make_context_dependent_text(rng) for _ in range(300)),
        *corpora.EDGE_CASE_TEXTS,
        "twice",
        "twice",
    ]
    documents = corpora.with_colliding_columns(
        corpora.table(spark, [(None, t) for t in train_texts])
    )
    model = SuffixTreeModel.fit(documents, max_depth=4, min_count=5)
    reference = brute_force.SuffixTree(train_texts, depth=4, min_count=5)
    assert ("cat", "and", "then") in reference.retained
    assert (
        model.contexts.filter("retained").count()
        == len(reference.retained)
        < model.contexts.count()
    )
    assert (
        model.contexts.count()
        == sum(total >= 5 for total in reference.totals.values()) - 1
    )

    unseen_texts = [_make_context_dependent_text(rng) for _ in range(30)]
    texts = list(
        enumerate(
            [
                *unseen_texts,
                *corpora.EDGE_CASE_TEXTS,
                corpora.random_text(rng, 150_000),
                "end",
            ]
        )
    )
    texts.append(texts[0])
    scored_rows = model.score(
        corpora.with_colliding_columns(corpora.table(spark, texts))
    ).collect()
    _assert_scores(scored_rows, texts, reference)
    unseen_rows = [row for row in scored_rows if row.doc_id < len(unseen_texts)]
    assert sum(row.score for row in unseen_rows) > 0.6 * sum(
        row.base_score for row in unseen_rows
    )


@pytest.mark.usefixtures("relays")
def test_scores_held_out_texts_with_multi_stage_shuffle(spark):
    rng = random.Random(9)
    texts = list(
        enumerate(
            [
                *(_make_context_dependent_text(rng) for _ in range(200)),
                *corpora.EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    reference = brute_force.SuffixTree(
        (text for doc_id, text in texts if doc_id % 3), depth=3, min_count=5
    )
    documents = corpora.with_colliding_columns(
        corpora.table(spark, texts), "score", "counted"
    )
    is_training = when(col("doc_id") % 3 > 0, True)
    _assert_scores(
        fit_and_score(documents, is_training, 3, min_count=5).collect(),
        texts,
        reference,
    )


def test_min_context_count_does_not_grow_with_corpus_size(spark):
    # Synthetic text: in 600,000 tokens of filler, two phrases occur 20 times each and one 19 times.
    phrases = ["red fox runs far north", "old fox runs far south", "shy owl sleeps"]
    train_texts = [*phrases, "la " * 30_000] * 20
    train_texts.remove(phrases[-1])
    reference = brute_force.SuffixTree(train_texts, depth=4, min_count=20)
    assert ("red", "fox", "runs", "far") in reference.retained
    assert ("owl",) not in reference.retained
    model = SuffixTreeModel.fit(
        corpora.table(spark, enumerate(train_texts)).repartition(7)
    )
    texts = list(enumerate(phrases))
    _assert_scores(model.score(corpora.table(spark, texts)).collect(), texts, reference)


def test_handles_empty_input_and_null_ids(spark):
    empty_df = corpora.table(spark, [])
    model = SuffixTreeModel.fit(empty_df)
    assert model.n_training_tokens == 0
    assert (
        model.score(empty_df).collect()
        == fit_and_score(empty_df, lit(True)).collect()
        == []
    )
    assert sorted_rows(model.score(corpora.table(spark, [(None, "a b")]))) == [
        (None, 3, 0, 0.0, 0.0)
    ]


def test_sample_corpus_matches_reference(spark, larger_sample_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in brute_force.read_rows(larger_sample_dir)
    ]
    held_out_ids = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = (text for doc_id, text in texts if doc_id not in held_out_ids)
    reference = brute_force.SuffixTree(train_texts, depth=4, min_count=20)
    scored_rows = queries.language_model_scores(spark, larger_sample_dir).collect()
    _assert_scores(scored_rows, texts, reference)
    assert {row.train_tokens for row in scored_rows} == {reference.totals[()]}
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
