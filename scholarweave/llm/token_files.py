"""Store tokenized documents in compressed files with random access to each document.

Files use the seekable Zstandard format, with one frame per document that holds its token ids as
little-endian unsigned integers. A final index frame holds 64-bit integers: the bytes per token id
(2 or 4), followed by every ``doc_id``.

Executors write one file per ``doc_id`` range, and a Parquet manifest lists the files in order.
Each task attempt uses a unique file name and Spark commits the manifest, so readers never see
orphaned files from a lost executor.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list
from tokenizers import Tokenizer

from scholarweave.llm import byte_level
from scholarweave.llm.arrays import (
    buffers_to_array,
    iter_blocks,
    lengths_to_offsets,
    split_ranges_by_size,
    find_runs,
)
from scholarweave.llm.corpus import resolve_file_system, text_or_empty, total_text_bytes
from scholarweave.llm.seekable import SeekableReader, SeekableWriter
from scholarweave.sources import files

_MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

_BLOCK_BYTES = 32 * 2**20
_REQUEST_BYTES = 4 * 2**20


def _load_task_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a single-threaded tokenizer with truncation and padding disabled.

    The word cache is disabled too: each thread would retain one for every task it has run.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    token_sizes: np.ndarray | None,
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield the ``doc_id`` values and token ids for each slice of documents.

    ``token_sizes`` is set for byte-level tokenizers, which encode each distinct word once per block.
    """

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_flattened(texts: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(encode_texts(texts)), np.int32)

    for block in iter_blocks(batches, _BLOCK_BYTES):
        texts = [batch["text"] for batch in block]
        if token_sizes is None:
            encoded = (
                pa.array(encode_texts(chunk.to_pylist()), pa.list_(pa.int32()))
                for chunk in texts
            )
        else:
            encoded = byte_level.encode_block(texts, encode_flattened, token_sizes)
        yield from zip([batch["doc_id"] for batch in block], encoded, strict=True)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer_json: str,
    token_sizes: np.ndarray | None,
    end_id: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    tokenizer = _load_task_tokenizer(tokenizer_json)
    bytes_per_id = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    file_name = f"tokens-{first_batch['doc_id'][0]}-{uuid.uuid4().hex}.zst"
    fs, path = resolve_file_system(folder)
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(f"{path}/{file_name}", None, _REQUEST_BYTES) as stream:
        writer = SeekableWriter(stream, level)
        for batch_doc_ids, tokens in _tokenize(
            chain([first_batch], batches), tokenizer, token_sizes
        ):
            offsets = tokens.offsets.to_numpy()
            tokens_with_eos = np.insert(
                tokens.values.to_numpy().astype(f"<u{bytes_per_id}"),
                offsets[1:],
                end_id,
            )
            for start, end in pairwise((offsets + np.arange(len(offsets))).tolist()):
                writer.add(tokens_with_eos[start:end].tobytes())
            doc_ids += batch_doc_ids.to_pylist()
            n_tokens += len(tokens_with_eos)
        writer.add(np.array([bytes_per_id, *doc_ids], "<i8").tobytes())
        writer.finish()
    entry = {"file": file_name, "first_id": doc_ids[0], "last_id": doc_ids[-1]}
    yield pa.RecordBatch.from_pylist(
        [entry | {"n_documents": len(doc_ids), "n_tokens": n_tokens}]
    )


def write_token_files(
    documents: DataFrame,
    location: str,
    end_id: int,
    tokenizer_path: str | None = None,
    text_bytes_per_file: int = 128 * 2**20,
    level: int = 3,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids sorted by ``doc_id``.

    ``location`` must be accessible to all executors and must not already contain token files.

    A null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all written,
    sorted by text. Rows with a null ``doc_id`` are dropped because they cannot be looked up. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    spark = documents.sparkSession
    tokenizer_json = byte_level.read_tokenizer(spark, tokenizer_path)
    spec = json.loads(tokenizer_json)
    token_sizes = None
    if byte_level.is_byte_level(spec):
        token_sizes = np.array([len(label) for label in byte_level.token_labels(spec)])
    write_partition = partial(
        _write_file,
        folder=files.as_uri(spark, location),
        tokenizer_json=tokenizer_json,
        token_sizes=token_sizes,
        end_id=end_id,
        level=level,
    )
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    n_cores = spark.sparkContext.defaultParallelism
    partitions_per_core = max(
        1, math.ceil(total_text_bytes(texts) / (text_bytes_per_file * n_cores))
    )
    partitioned = texts.repartitionByRange(partitions_per_core * n_cores, "doc_id")
    manifest = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{location}/manifest")


class TokenFile:
    """Reader for a single token file. It does not require Spark, so training loops can use it."""

    def __init__(self, file: pa.NativeFile):
        self._frames = SeekableReader(file)
        index_frame = len(self._frames.sizes) - 1
        index = np.frombuffer(self._frames.read(index_frame, index_frame + 1)[0], "<i8")
        self._width, self.doc_ids = index[0], index[1:]
        self.offsets = lengths_to_offsets(
            self._frames.sizes[:index_frame] // self._width
        )

    def read(
        self, requested_ids: Iterable[int] | None = None, base_offset: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield all documents, or only ``requested_ids``, with the ``read_token_files`` schema."""
        indices = np.arange(len(self.doc_ids))
        if requested_ids is not None:
            indices = indices[
                np.isin(self.doc_ids, np.fromiter(requested_ids, np.int64))
            ]
        run_starts, run_lengths = find_runs(indices - np.arange(len(indices)))
        for run_start, run_length in zip(indices[run_starts], run_lengths, strict=True):
            run_offsets = self.offsets[run_start : run_start + run_length + 1]
            for start, end in split_ranges_by_size(
                run_offsets, _REQUEST_BYTES // self._width
            ):
                yield self._documents(run_start + start, run_start + end, base_offset)

    def _documents(self, start: int, end: int, base_offset: int) -> pa.RecordBatch:
        token_ids = np.frombuffer(
            b"".join(self._frames.read(start, end)), f"<u{self._width}"
        )
        offsets = self.offsets[start : end + 1]
        packed = buffers_to_array(
            token_ids.astype("<u4").view(np.uint8), 4 * (offsets - offsets[0])
        )
        columns = [
            self.doc_ids[start:end],
            base_offset + offsets[:-1],
            np.diff(offsets),
            packed,
        ]
        return pa.record_batch(
            columns, names=["doc_id", "start", "n_tokens", "token_ids"]
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            yield from TokenFile(file).read(entry.get("wanted"), entry["start"])


def _group_ids_by_file(requested_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return ``(first_id, wanted)``: the requested ids within each file's ``doc_id`` range."""
    ranges = manifest.select("first_id", "last_id").toArrow().sort_by("first_id")
    first_ids = ranges["first_id"].combine_chunks()
    last_ids = ranges["last_id"].to_numpy()

    @arrow_udf("long")
    def lookup_first_id(doc_ids: pa.Array) -> pa.Array:
        file_indices = np.searchsorted(last_ids, doc_ids.to_numpy())
        return first_ids.take(
            pa.array(file_indices, mask=file_indices == len(last_ids))
        )

    distinct_ids = requested_ids.select(col("doc_id").cast("long")).dropna().distinct()
    assigned = distinct_ids.withColumn(
        "first_id", lookup_first_id.asNondeterministic()("doc_id")
    )
    in_range = assigned.filter(col("doc_id") >= col("first_id"))
    return in_range.groupBy("first_id").agg(collect_list("doc_id").alias("wanted"))


def read_token_files(
    spark: SparkSession, location: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)`` for all documents, or only ``requested_ids``.

    ``token_ids`` are packed as little-endian unsigned 32-bit integers, and ``start`` is their global
    token offset across all files. Only the frames of the selected documents are read. Unknown, null
    and duplicate ``doc_id`` values in ``requested_ids`` add no rows. A frame checksum mismatch
    fails the job.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    n_files = manifest.count()
    # The manifest has only one row per file, so an unpartitioned window is safe.
    running_total = F.sum("n_tokens").over(Window.orderBy("first_id"))
    entries = manifest.select(
        "file", "first_id", (running_total - col("n_tokens")).alias("start")
    )
    if requested_ids is not None:
        entries = entries.join(_group_ids_by_file(requested_ids, manifest), "first_id")
    read_partition = partial(_read_files, folder=files.as_uri(spark, location))
    return entries.repartition(max(1, n_files)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )
