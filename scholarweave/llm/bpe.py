"""BPE encoding and decoding of text DataFrames using a tokenization automaton.

Both directions are map-only and need no shuffle. The automaton is broadcast to executors once, and
its size depends only on the vocabulary.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from scholarweave.llm import byte_level
from scholarweave.llm.arrays import (
    SLICE_BYTES,
    iter_blocks,
    lengths_to_offsets,
    split_ranges_by_size,
    find_runs,
    texts_to_buffers,
)
from scholarweave.llm.bpe_automaton import TokenAutomaton

# Words are deduplicated and encoded together in blocks of about this many bytes.
_BLOCK_BYTES = 16 * 2**20
from scholarweave.llm.corpus import text_or_empty

# The pre-tokenization regex that byte-level tokenizers use to split text into words.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@cache
def word_pattern() -> regex.Pattern:
    """Compile the pre-tokenization regex with the letter and number classes of ``tokenizers``.

    That library may use an older Unicode version than ``regex``, in which case it treats newer
    letters and numbers as punctuation.
    """
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unsupported = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        "".join(alphanumerics)
    )
    if not unsupported:
        return regex.compile(_WORD_PATTERN)
    runs = find_runs(
        np.array(
            [ord(character) - index for index, character in enumerate(unsupported)]
        )
    )
    ranges = "".join(
        f"{unsupported[start]}-{unsupported[start + size - 1]}"
        for start, size in zip(*runs, strict=True)
    )
    pattern = _WORD_PATTERN.replace(r"\p{L}", rf"[a-zA-Z[\p{{L}}--[{ranges}]]]")
    return regex.compile(
        pattern.replace(r"\p{N}", rf"[\p{{N}}--[{ranges}]]"), regex.VERSION1
    )


def compile_tokenizer(spec: dict[str, Any]) -> TokenAutomaton:
    """Compile the parsed JSON of a byte-level BPE tokenizer into an automaton."""
    if not byte_level.is_byte_level(spec):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    vocab = spec["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    labels = byte_level.token_labels(spec)
    alphabet = [token for token in vocab.values() if len(labels[token]) == 1]
    return TokenAutomaton.compile(labels, alphabet, merges)


def encode_texts(
    texts: list[str],
    automaton: TokenAutomaton,
    pattern: regex.Pattern,
    added: dict[str, int],
) -> np.ndarray:
    """Encode texts into a flat id array. ``added`` tokens are extracted before pre-tokenization."""
    added_pattern = regex.compile(r"(\L<added>)", added=list(added))
    words, added_word_indices, added_ids = [], [], []
    for text in texts:
        first, *rest = added_pattern.split(text) if added else [text]
        words += pattern.findall(first)
        for token, following in zip(rest[::2], rest[1::2], strict=True):
            added_word_indices.append(len(words))
            added_ids.append(added[token])
            words += pattern.findall(following)
    data, offsets = texts_to_buffers(pa.array(words, pa.string()))
    ids = automaton.encode(data, offsets)
    insert_positions = np.searchsorted(
        lengths_to_offsets(automaton.size[ids]), offsets[added_word_indices]
    )
    return np.insert(ids, insert_positions, added_ids)


def decode_ids(ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """Decode each list of token ids by concatenating the tokens' bytes and reading them as UTF-8."""
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    decoded = []
    for start, end in split_ranges_by_size(offsets, SLICE_BYTES):
        flat_ids = ids[start:end].flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(labels))
        data, byte_offsets = texts_to_buffers(
            labels.take(pa.array(flat_ids, mask=is_unknown))
        )
        bounds = byte_offsets[offsets[start + 1 : end] - offsets[start]]
        texts = [
            text.tobytes().decode(errors="replace") for text in np.split(data, bounds)
        ]
        decoded.append(pa.array(texts, pa.string()))
    return pa.chunked_array(decoded, pa.string()).combine_chunks()


class BpeCodec:
    """A byte-level BPE tokenizer whose output matches the ``tokenizers`` library.

    It does not insert special tokens, truncate or pad. A special token that appears literally in
    a text is encoded as that token.

    Each row is processed whole and independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through unchanged, including nulls, unless they share a name
    with an output column.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        spec = json.loads(byte_level.read_tokenizer(spark, tokenizer_path))
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._tables = spark.sparkContext.broadcast(vars(compile_tokenizer(spec)))
        self._labels = pa.array(byte_level.token_labels(spec), pa.binary())

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` for ``text``. A null or empty text has no tokens."""
        encoded = documents.withColumn("token_ids", self._ids_of(text_or_empty()))
        return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))

    def decode(self, documents: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the text of ``token_ids``.

        A null array decodes to an empty string. Null and unknown ids are skipped, and invalid
        UTF-8 bytes become the Unicode replacement character.
        """
        labels = self._labels

        @arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return decode_ids(ids, labels)

        return documents.withColumn("decoded", decode("token_ids"))

    def _ids_of(self, text: Column) -> Column:
        tables = self._tables
        pattern = word_pattern()
        added = self._added

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = TokenAutomaton(**tables.value)
            encoder = partial(
                encode_texts, automaton=automaton, pattern=pattern, added=added
            )
            for texts in batches:
                for block in iter_blocks(
                    [pa.record_batch({"text": texts})], _BLOCK_BYTES
                ):
                    slices = [batch_slice["text"] for batch_slice in block]
                    yield from byte_level.encode_block(slices, encoder, automaton.size)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for every use of the ids.
        return encode.asNondeterministic()(text)
