"""Load byte-level tokenizer files and encode blocks of text, encoding each distinct word once.

These tokenizers pre-tokenize text with a regex before merging bytes, and no match spans a
transition from non-whitespace to whitespace. Text can therefore be split at those transitions into
chunks that tokenize independently of their context.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from scholarweave.llm.arrays import (
    SLICE_BYTES,
    buffers_to_array,
    lengths_to_offsets,
    split_ranges_by_size,
    texts_to_buffers,
)
from scholarweave.llm.words import is_space
from scholarweave.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_CHUNKS_PER_TEXT = 64

# Encodes a list of texts into one flat array of token ids.
Encoder = Callable[[list[str]], np.ndarray]


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer's JSON from a local path or URI, or by default from ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return files.read_text(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )


def is_byte_level(spec: dict[str, Any]) -> bool:
    """Return whether a tokenizer is plain byte-level BPE with the standard pre-tokenization regex."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(character in model["vocab"] for character in _byte_alphabet())
        and all(_is_standalone_token(token) for token in spec["added_tokens"])
    )


def _is_standalone_token(token: dict[str, Any]) -> bool:
    is_context_sensitive = token["single_word"] or token["lstrip"] or token["rstrip"]
    return not is_context_sensitive and token["content"].split() == [token["content"]]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Printable Latin-1 bytes other than space represent themselves; the rest use code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def token_labels(spec: dict[str, Any]) -> list[bytes]:
    """Return the bytes of each token, indexed by id. Unused ids map to empty bytes."""
    alphabet = _byte_alphabet()
    labels = {
        token_id: bytes(
            alphabet[character] for character in token_text if character in alphabet
        )
        for token_text, token_id in spec["model"]["vocab"].items()
    }
    labels |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return [labels.get(token_id, b"") for token_id in range(max(labels) + 1)]


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets ``0..len(data)``, true where whitespace follows non-whitespace."""
    is_whitespace = is_space(data)
    can_split = np.zeros(len(data) + 1, bool)
    can_split[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(can_split[1:] & (data >= 0x80)) + 1
    can_split[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return can_split


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the chunks of all texts, and each text's offsets into that array."""
    data, bounds = texts_to_buffers(texts)
    splits = _safe_split_mask(data)
    splits[bounds] = True
    splits = np.flatnonzero(splits)
    return buffers_to_array(data, splits), np.searchsorted(splits, bounds)


def _encode_chunks(
    chunks: pa.Array, encode: Encoder, token_sizes: np.ndarray
) -> pa.ListArray:
    """Concatenate chunks into longer texts, encode those, and split the ids back out per chunk."""
    data, bounds = texts_to_buffers(chunks)
    is_text_boundary = ~_safe_split_mask(data)[bounds]
    is_text_boundary[::_CHUNKS_PER_TEXT] = True
    ids = encode(
        buffers_to_array(data, bounds[is_text_boundary]).cast(pa.string()).to_pylist()
    )
    offsets = np.searchsorted(lengths_to_offsets(token_sizes[ids]), bounds)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def encode_block(
    block: Sequence[pa.Array], encode: Encoder, token_sizes: np.ndarray
) -> Iterator[pa.ListArray]:
    """Yield the token ids of every text, one list array per input array. ``token_sizes`` are in bytes."""
    chunks, text_offsets = zip(*map(_split_into_chunks, block), strict=True)
    dict_encoded = pc.dictionary_encode(pa.chunked_array(chunks))
    del chunks
    distinct_chunks = (
        dict_encoded.chunk(0).dictionary
        if len(dict_encoded)
        else pa.array([], pa.binary())
    )
    codes = pa.chunked_array([part.indices for part in dict_encoded.chunks], pa.int32())
    chunk_token_ids = [
        _encode_chunks(distinct_chunks[start:end], encode, token_sizes)
        for start, end in split_ranges_by_size(
            texts_to_buffers(distinct_chunks)[1], SLICE_BYTES
        )
    ]
    ids_by_code = pa.chunked_array(
        chunk_token_ids, pa.list_(pa.int32())
    ).combine_chunks()
    for offsets in text_offsets:
        ids = ids_by_code.take(codes[: offsets[-1]].combine_chunks())
        codes = codes[offsets[-1] :]
        yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
