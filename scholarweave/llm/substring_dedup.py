"""Substring deduplication: remove passages found in an earlier document, using suffix automata.

The reference text is split into shards of bounded size, and one suffix automaton is built per
shard. Documents are streamed through the automata to compute matching statistics, and every
maximal match of at least the minimum length is removed.

The corpus is matched against itself, so streaming all of it through every shard would take
quadratic time. Instead, shards contain only text that a later document may repeat, and each piece
of a document is matched only against the shards it is routed to. The automata are broadcast if
their measured size is small enough. Otherwise each is shuffled only to the tasks that need it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from scholarweave.llm import passage_routes, suffix_automaton
from scholarweave.llm.arrays import iter_slices
from scholarweave.llm.corpus import (
    get_texts_by_id,
    hint_shuffle_hash,
    staged_work,
    text_or_empty,
    unwrap_rows,
)
from scholarweave.llm.words import WordSpans
from scholarweave.plans.skew import HotKeys
from scholarweave.plans.workspace import materialize_measured

# Average number of pieces per shard. A single automaton is capped at twice this number.
PIECES_PER_SHARD = 256
# The query pieces routed to a shard are split into bundles of about this size.
PIECES_PER_BUNDLE = 2_048
MAX_BROADCAST_BYTES = 16 * 2**20

# Colocate consecutive pieces so that a duplicate of them need not be routed to several shards.
_MAX_CONSECUTIVE_PIECES = 16
_PIECE_KEY = ["doc_id", "piece"]
_MATCHES_SCHEMA = "doc_id bigint, start bigint, end bigint"
_REMOVAL_SCHEMA = (
    "n_words bigint, spans array<struct<start: bigint, end: bigint>>, rest string"
)


def _build_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by(
        [("doc_id", "ascending"), ("piece", "ascending")]
    ).combine_chunks()
    automata = []
    for batch in shard.to_batches(2 * PIECES_PER_SHARD):
        doc_ids = batch["doc_id"]
        texts = batch["text"].cast(pa.large_binary())
        passages = zip(doc_ids.to_pylist(), texts.to_pylist(), strict=True)
        automata.append(suffix_automaton.build(passages))
    return pa.table({"shard": shard["shard"][: len(automata)], "automaton": automata})


def _match_bundles(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, bundle in zip(batch["automaton"], batch["bundle"], strict=True):
            automaton = suffix_automaton.SuffixAutomaton(serialized.as_py())
            spans = []
            for query in bundle.values.to_pylist():
                doc_id = query["doc_id"]
                word_offset = query["words_before"]
                match_lengths = automaton.matching_statistics(
                    query["text"].split(), doc_id
                )
                for start, end in suffix_automaton.maximal_spans(
                    match_lengths, min_words
                ):
                    spans.append((doc_id, word_offset + start, word_offset + end))
            columns = np.array(spans, np.int64).reshape(-1, 3).T
            yield pa.record_batch(list(columns), names=["doc_id", "start", "end"])


def _build_automata(
    pieces: DataFrame, routes: DataFrame, n_shards: int
) -> tuple[DataFrame, int]:
    """Return ``(shard, automaton)`` rows for the route targets, and their total size in bytes."""
    references = (
        routes.select("to_id", "to_piece", "shard")
        .toDF(*_PIECE_KEY, "shard")
        .distinct()
    )
    # Shards are small but CPU-heavy, so set the partition count to stop Spark coalescing by size.
    sharded = pieces.join(hint_shuffle_hash(references), _PIECE_KEY).repartition(
        math.ceil(n_shards / 3), "shard"
    )
    automata = sharded.groupBy("shard").applyInArrow(
        _build_shard, "shard bigint, automaton binary"
    )
    return materialize_measured(automata, coalesce(F.sum(length("automaton")), lit(0)))


def _find_matches(texts: DataFrame, min_words: int) -> DataFrame:
    """Return matches as ``(doc_id, start, end)`` in word offsets. Matches may overlap."""
    pieces, routes = passage_routes.build_pieces_and_routes(texts, min_words)
    target_hash = xxhash64("to_id", "to_piece")
    routes, n_targets = materialize_measured(routes, approx_count_distinct(target_hash))
    n_shards = max(1, math.ceil(n_targets / PIECES_PER_SHARD))
    shard_hash = xxhash64("to_id", floor(col("to_piece") / _MAX_CONSECUTIVE_PIECES))
    routes = routes.withColumn("shard", pmod(shard_hash, lit(n_shards)))
    automata, automata_bytes = _build_automata(pieces, routes, n_shards)

    queries, n_queries = materialize_measured(
        routes.select(*_PIECE_KEY, "shard").distinct()
    )
    bundle_counts = queries.groupBy("shard").agg(
        ceil(count("*") / PIECES_PER_BUNDLE).alias("parts")
    )
    queries = HotKeys.find(queries, ["shard"], size=n_queries).join(
        queries, bundle_counts
    )
    query_struct = struct(
        "doc_id",
        (col("piece").cast("long") * passage_routes.WINDOWS_PER_PIECE).alias(
            "words_before"
        ),
        col("text").cast("binary").alias("text"),
    )
    bundles = (
        pieces.join(hint_shuffle_hash(queries), _PIECE_KEY)
        .groupBy("shard", pmod(xxhash64(*_PIECE_KEY), "parts").alias("part"))
        .agg(collect_list(query_struct).alias("bundle"))
    )
    if automata_bytes <= MAX_BROADCAST_BYTES:
        joined = bundles.join(broadcast(automata), "shard")
    else:
        part_ids = explode(sequence(lit(0), col("parts") - 1))
        replicated_automata = automata.join(bundle_counts, "shard").withColumn(
            "part", part_ids
        )
        joined = bundles.join(replicated_automata, ["shard", "part"])
    match_bundles = partial(_match_bundles, min_words=min_words)
    return joined.select("automaton", "bundle").mapInArrow(
        match_bundles, _MATCHES_SCHEMA
    )


def _merged(matches: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent matches into disjoint spans. The input must be sorted."""
    spans = []
    for match in matches:
        if spans and match["start"] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], match["end"]))
        else:
            spans.append((match["start"], match["end"]))
    return spans


def _remove_spans(rows: pa.RecordBatch) -> pa.StructArray:
    """Remove matched spans and return ``(n_words, spans, rest)``. ``rest`` is null if unchanged."""
    words = WordSpans.of(rows["text"])
    all_spans = [_merged(matches or []) for matches in rows["matches"].to_pylist()]
    cleaned_texts = []
    for doc_start, doc_end, spans in zip(
        words.offsets[:-1], words.offsets[1:], all_spans, strict=True
    ):
        if not spans:
            cleaned_texts.append(None)
            continue
        bounds = [
            doc_start,
            *(doc_start + bound for span in spans for bound in span),
            doc_end,
        ]
        kept_ranges = [
            (a, b) for a, b in zip(bounds[::2], bounds[1::2], strict=True) if a < b
        ]
        # Preserve trailing whitespace on every segment except the last.
        segments = [
            words.data[words.starts[a] : words.starts[b]].tobytes()
            for a, b in kept_ranges[:-1]
        ]
        cleaned_texts.append(
            b"".join([*segments, *(words.stretch(a, b) for a, b in kept_ranges[-1:])])
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = [
        np.diff(words.offsets),
        pa.array(all_spans, spans_type),
        pa.array(cleaned_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "spans", "rest"])


def _remove_spans_in_batch(texts: pa.Array, matches: pa.Array) -> pa.Array:
    slices = iter_slices([pa.record_batch({"text": texts, "matches": matches})])
    return pa.concat_arrays([_remove_spans(rows) for rows in slices])


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that occurs in a smaller ``doc_id``.

    Runs are matched exactly, word by word, against the original input. The first document with a
    passage therefore keeps it, and repeats within one document are preserved. Adds the columns
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based ``[start, end)``
    word offsets). Modified texts are trimmed, but otherwise keep their whitespace.

    Texts are not truncated, and null or short texts are unchanged. Every row is returned. Rows with
    a null id are neither modified nor used as references. Among rows with the same id, only those
    with the maximum text are processed, and they are not deduplicated against each other. Other
    columns pass through unless an added column has the same name. Empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    with staged_work(documents.sparkSession) as result:
        texts = get_texts_by_id(documents)
        sorted_matches = sort_array(collect_set(struct("start", "end"))).alias(
            "matches"
        )
        matches = _find_matches(texts, min_words).groupBy("doc_id").agg(sorted_matches)
        matches = result.keep(matches.join(texts.select("doc_id", text_hash), "doc_id"))

    rows = documents.select(
        col("doc_id").cast("long"), text_hash, struct("*").alias("row")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_in_batch, _REMOVAL_SCHEMA
    ).asNondeterministic()
    rows = rows.join(hint_shuffle_hash(matches), ["doc_id", "text_hash"], "left")
    rows = rows.select(
        "row", remove_spans_udf(text_or_empty("row.text"), "matches").alias("cut")
    )
    n_removed = aggregate(
        "cut.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    new_columns = {
        "text": coalesce("cut.rest", "row.text"),
        "n_words": col("cut.n_words"),
    }
    return unwrap_rows(
        rows, new_columns | {"n_removed": n_removed, "removed_spans": col("cut.spans")}
    )
