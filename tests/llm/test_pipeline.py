"""Tests for the corpus pipeline stages on inputs with known outcomes. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from scholarweave.llm.corpus import StagedResult, read_corpus
from scholarweave.plans.workspace import materialize, get_checkpoint_dir
from scholarweave.sources import files
from tests.comparing import sorted_rows
from tests.executors import simulate_executor_loss
from tests.llm import corpora

BOILERPLATE_LINE = "Subscribe to our letter"


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(10)

    def random_text(n_words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))

    clean_texts = {doc_id: random_text(150) for doc_id in range(40)}
    passage = random_text(60)
    return clean_texts | {
        **{100 + n: f"{BOILERPLATE_LINE}\n{random_text(80)}" for n in range(30)},
        200: "too short",
        201: "over and over " * 50,
        202: clean_texts[1],
        203: clean_texts[2].upper() + " and a little more",
        204: f"{random_text(100)} {passage}",
        205: f"{passage} {clean_texts[3][:200]}",
        206: clean_texts[4][:419],
        207: random_text(60_000),
    }


@pytest.fixture(scope="module")
def documents(spark, planted):
    rows = [
        (doc_id, text, [None, "web"][doc_id % 2]) for doc_id, text in planted.items()
    ]
    rows += [(300 + i, text) for i, text in enumerate(corpora.EDGE_CASE_TEXTS)]
    rows += [rows[0], (None, planted[5])]
    return corpora.with_colliding_columns(corpora.table(spark, rows))


def test_each_stage_transforms_previous_stage_output(
    spark, documents, planted, tokenizer
):
    df, results = documents, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents.dtypes
        df = materialize(stage(spark, df, "unused"))
        results.append(df.collect())
        corpora.assert_colliding_columns_preserved(results[-1])
    filtered, deduplicated, trimmed, mixed, encoded = results
    assert all(row.n_chars == len(row.text) for rows in results[:4] for row in rows)

    expected = {
        doc_id: text.removeprefix(f"{BOILERPLATE_LINE}\n")
        for doc_id, text in planted.items()
    }
    del expected[200], expected[201]
    assert Counter(row[:2] for row in filtered) == Counter(
        [*expected.items(), (0, expected[0]), (None, expected[5])]
    )
    del expected[202], expected[203]
    assert sorted(row[:2] for row in deduplicated) == sorted(expected.items())
    del expected[206]
    expected[205] = planted[3][:200]
    assert sorted(row[:2] for row in trimmed) == sorted(expected.items())

    assert set(mixed) < set(trimmed)
    assert max(Counter(row.doc_id for row in mixed).values()) == 3
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, tokenizer.encode(row.text).ids) for row in mixed
    )


def test_keeps_one_document_per_near_duplicate_group_and_removes_boilerplate(spark):
    rng = random.Random(3)

    def random_text(n_words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))

    texts = {doc_id: random_text(60) for doc_id in range(500)}
    expected = dict(texts)
    for first_id, n_copies in ((1_000, 10), (2_000, 11), (3_000, 3_000)):
        lines = [random_text(25) for _ in range(8)]
        for doc_id in range(first_id, first_id + n_copies):
            idx = rng.randrange(len(lines))
            texts[doc_id] = "\n".join(
                [*lines[:idx], f"{lines[idx]} {random_text(1)}", *lines[idx + 1 :]]
            )
        expected[first_id] = texts[first_id]
    rows = [
        (n, f"{text}\n{BOILERPLATE_LINE}", "ab"[n >= 3_000 or n < 100])
        for n, text in texts.items()
    ]
    df = corpora.table(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:2]:
        df = materialize(stage(spark, df, "unused"))
    assert dict(sorted_rows(df, "doc_id", "text")) == expected


def test_pipeline_survives_executor_loss_and_cleans_up_intermediate_tables(
    spark, sample_dir, tokenizer_dir, monkeypatch
):
    def list_scratch_tables() -> set[str]:
        return set(files.glob_paths(spark, f"{get_checkpoint_dir(spark)}/scratch-*/*"))

    tables_before = list_scratch_tables()
    baseline_df = corpus_pipeline.run(spark, sample_dir)
    assert len(list_scratch_tables() - tables_before) == 1
    assert 0 < baseline_df.count() < 3 * read_corpus(spark, sample_dir).count()

    original_keep = StagedResult.keep

    def keep_after_executor_loss(result, df):
        df.count()
        simulate_executor_loss(spark)
        return original_keep(result, df)

    monkeypatch.setattr(StagedResult, "keep", keep_after_executor_loss)
    assert sorted_rows(corpus_pipeline.run(spark, sample_dir)) == sorted_rows(
        baseline_df
    )


def test_empty_input_returns_no_rows(spark, tokenizer_dir, tmp_path):
    corpora.table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
