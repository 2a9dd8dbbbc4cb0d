"""Tests for token file round trips, reads by document ID and corruption detection."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from scholarweave.llm import queries
from scholarweave.llm.seekable import DamagedFile, SeekableReader, SeekableWriter
from scholarweave.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.comparing import sorted_rows
from tests.llm import brute_force, corpora

EOS_TOKEN_ID = 2


def _expected_token_rows(tokenizer, rows, eos_id=EOS_TOKEN_ID) -> list[tuple]:
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        for _, text in sorted_docs
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(
            sorted_docs, offsets, sequences, strict=False
        )
    ]


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    rng = random.Random(3)
    rows = [(10 * i, text) for i, text in enumerate(corpora.EDGE_CASE_TEXTS * 3)]
    rows += [
        (-(2**63), "first"),
        (2**63 - 1, corpora.random_text(rng, 120_000)),
        (None, "no id"),
    ]
    rows += [(7, "twice"), (7, "twice"), (7, "and another")]
    rng.shuffle(rows)
    output_dir = tmp_path_factory.mktemp("token files")
    write_token_files(
        corpora.with_colliding_columns(corpora.table(spark, rows)),
        str(output_dir),
        EOS_TOKEN_ID,
    )
    return output_dir, _expected_token_rows(tokenizer, rows)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, written):
    output_dir, expected = written
    assert len(list(output_dir.glob("*.zst"))) > 1
    assert sorted_rows(read_token_files(spark, str(output_dir))) == expected


def test_reads_only_requested_documents(spark, written):
    output_dir, expected = written
    doc_ids = [7, 7, 8, 10, 20, 200, None, -(2**63)]
    doc_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in doc_ids], "doc_id bigint"
    )
    result_df = read_token_files(spark, str(output_dir), doc_ids_df)
    assert sorted_rows(result_df) == [row for row in expected if row[0] in doc_ids]


def test_ignores_orphan_files_from_failed_tasks(spark, written):
    output_dir, expected = written
    (output_dir / "tokens-0-unfinished.zst").write_bytes(b"made up for the test")
    assert read_token_files(spark, str(output_dir)).count() == len(expected)


def test_committed_output_is_not_overwritten(spark, written):
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            corpora.table(spark, [(1, "more")]), str(written[0]), EOS_TOKEN_ID
        )


def test_supports_custom_tokenizer_and_token_ids_over_16_bits(
    spark, tokenizer_dir, tmp_path
):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = list(enumerate(corpora.EDGE_CASE_TEXTS))
    write_token_files(corpora.table(spark, rows), str(tmp_path), 70_000, path)
    expected = _expected_token_rows(Tokenizer.from_file(path), rows, 70_000)
    assert sorted_rows(read_token_files(spark, str(tmp_path))) == expected


def test_empty_input_round_trip(spark, tokenizer_dir, tmp_path):
    write_token_files(corpora.table(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert (
        read_token_files(spark, str(tmp_path), spark.range(3).toDF("doc_id")).count()
        == 0
    )


class TestFormat:
    FRAMES = [
        bytes(range(200)),
        b"\x07\x00" * 40,
        np.array([2, 11, 12], "<i8").tobytes(),
    ]

    @pytest.fixture
    def content(self):
        stream = pa.BufferOutputStream()
        writer = SeekableWriter(stream, level=3)
        for frame in self.FRAMES:
            writer.add(frame)
        writer.finish()
        return bytearray(stream.getvalue().to_pybytes())

    def test_standard_zstd_decompressor_reads_entire_file(self, content):
        reader = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        assert reader.read() == b"".join(self.FRAMES)

    def test_corruption_is_isolated_to_one_document(self, content):
        # Deliberately flip one bit in the first document.
        content[100] ^= 1
        token_file = TokenFile(pa.BufferReader(content))
        assert next(token_file.read([12]))["n_tokens"].to_pylist() == [40]
        with pytest.raises(DamagedFile, match="frame 0"):
            next(token_file.read([11]))

    @pytest.mark.parametrize("part", [slice(None, -1), slice(1, None), slice(0, 3)])
    def test_rejects_truncated_file(self, content, part):
        with pytest.raises(DamagedFile):
            SeekableReader(pa.BufferReader(content[part]))


def test_sample_corpus_index_matches_reference(spark, sample_dir, tokenizer):
    rows = [(row["doc_id"], row["text"]) for row in brute_force.read_rows(sample_dir)]
    expected = [
        (*entry, zlib.crc32(token_bytes))
        for *entry, token_bytes in _expected_token_rows(tokenizer, rows)
    ]
    assert sorted_rows(queries.token_file_index(spark, sample_dir)) == expected
