"""Tests that the tokenization automaton matches pairwise BPE merging and that its ids decode."""

from __future__ import annotations

import hashlib
import json
import random
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarweave.llm import bpe, byte_level, queries
from scholarweave.llm.arrays import lengths_to_offsets
from scholarweave.llm.bpe_automaton import TokenAutomaton
from tests.comparing import get_physical_plan, sorted_rows
from tests.llm import brute_force, corpora


@pytest.fixture(scope="module")
def encode(tokenizer):
    automaton = bpe.compile_tokenizer(json.loads(tokenizer.to_str()))
    pattern = bpe.word_pattern()
    added_tokens = {"<|endoftext|>": 50256}
    encoder = partial(
        bpe.encode_texts, automaton=automaton, pattern=pattern, added=added_tokens
    )

    def encode_batch(texts):
        block = [pa.array(texts, pa.string())]
        return next(byte_level.encode_block(block, encoder, automaton.size)).to_pylist()

    return encode_batch


@pytest.fixture(scope="module")
def codec(spark, tokenizer_dir):
    return bpe.BpeCodec(spark)


def _reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _apply_merges(word: list[int], merges) -> list[int]:
    for left, right, merged in merges:
        pos = 0
        while pos < len(word):
            if word[pos : pos + 2] == [left, right]:
                word[pos : pos + 2] = [merged]
            pos += 1
    return word


@pytest.mark.parametrize("seed", range(40))
def test_compiled_automaton_matches_pairwise_merging(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    token_pool = [*b"aab"]
    while len(merges) < 14:
        left, right = rng.choices(token_pool, k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            token_pool.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile(vocab, range(256), merges)
    words = [
        b"".join(vocab[token] for token in rng.choices(token_pool, k=5))
        for _ in range(200)
    ]
    data = np.frombuffer(b"".join(words), np.uint8)
    expected = [token for word in words for token in _apply_merges(list(word), merges)]
    assert (
        automaton.encode(data, lengths_to_offsets(list(map(len, words)))).tolist()
        == expected
    )


_TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000'aZé7.王🙂",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]
_TEXTS = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(
    max_size=30
)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(_TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference(encode, tokenizer, texts):
    assert encode(texts) == _reference_token_ids(tokenizer, texts)


def test_splitting_of_newer_unicode_letters_matches_reference(encode, tokenizer):
    code_points = [
        cp for cp in range(0, sys.maxunicode // 5, 7) if not 0xD800 <= cp < 0xE000
    ]
    texts = ["".join(f"{chr(cp)}'s " for cp in code_points)]
    assert encode(texts) == _reference_token_ids(tokenizer, texts)


def test_very_long_word_encodes_in_few_iterations(encode, tokenizer, monkeypatch):
    rng = random.Random(3)
    texts = [corpora.random_text(rng, 500), "".join(rng.choices("abet", k=200_000))]
    calls, has_arc = [], TokenAutomaton.has_arc
    monkeypatch.setattr(
        TokenAutomaton, "has_arc", lambda *args: calls.append(1) or has_arc(*args)
    )
    assert encode(texts) == _reference_token_ids(tokenizer, texts)
    assert 0 < len(calls) < 100


def test_edge_case_rows_round_trip(spark, codec, tokenizer):
    long_texts = [
        corpora.random_text(random.Random(1), 150_000),
        "ab" * 5_000,
        " " * 3_000,
    ]
    texts = [*corpora.EDGE_CASE_TEXTS, *long_texts, "twice", "twice"]
    documents = corpora.table(spark, [(None, text) for text in texts])
    documents = corpora.with_colliding_columns(
        documents, "token_ids", "n_tokens", "decoded"
    )
    rows = codec.decode(codec.encode(documents)).collect()
    assert [row.token_ids for row in rows] == _reference_token_ids(tokenizer, texts)
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    corpora.assert_colliding_columns_preserved(rows)


def test_decoding_arbitrary_ids_matches_reference(spark, codec, tokenizer):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(256), 50256, 60_000], k=size) for size in range(60)
    ]
    rows = [(ids,) for ids in [*sequences, None, [None, -4, 64]]]
    decoded = codec.decode(spark.createDataFrame(rows, "token_ids array<int>"))
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.decoded for row in decoded.collect()] == [*expected, "", "a"]


def test_empty_input_round_trips_without_shuffle(spark, codec):
    decoded = codec.decode(codec.encode(corpora.table(spark, [])))
    assert decoded.collect() == []
    assert "Exchange" not in get_physical_plan(decoded)


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(spark, f"{tokenizer_dir}/word_bpe_49k.json")


def test_bpe_digests_query_matches_reference(spark, sample_dir, tokenizer):
    expected = []
    for row in brute_force.read_rows(sample_dir):
        (ids,) = _reference_token_ids(tokenizer, [row["text"]])
        contents = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted_rows(queries.bpe_digests(spark, sample_dir)) == sorted(expected)
