"""Score documents with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is the sequence of up to a few tokens preceding a token. It is a candidate if it occurs a
minimum number of times in the training text, and it is retained if its next-token distribution
diverges from that of its parent (the same context without its oldest token). Each token is scored
using its longest retained context.

The tree grows with the corpus, so it is never loaded into a single process. Contexts and their
next-token counts are hash-partitioned into buckets by context and token. Each block of documents
queries the buckets once per depth for its distinct (context, token) pairs, so even the most
frequent pair costs only one request per block. ``kinds`` refers to the number of distinct tokens
that follow a context.

Tokens are words with A-Z lowercased, plus an end-of-text token after each text. They are
identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, sequence

from scholarweave.llm.arrays import iter_blocks
from scholarweave.llm.context_tree import (
    COUNTS,
    GAINS,
    REPLIES,
    REQUESTS,
    TOTALS,
    UNNUMBERED,
    Block,
    Smoothing,
    unpack_by_sender,
    count_pairs,
    hash_pairs,
    assign_buckets,
    encode_distinct_counts,
    pack_block,
)
from scholarweave.llm.corpus import hint_shuffle_hash, staged_work, text_or_empty
from scholarweave.llm.parcels import (
    PARCEL_SCHEMA,
    Exchange,
    RecordLayout,
    Records,
    get_bucket_count,
    select,
    with_constant_column,
)
from scholarweave.plans.combining import union_all
from scholarweave.plans.workspace import materialize, materialize_measured

MAX_DEPTH, MIN_COUNT, MIN_DIVERGENCE = 4, 20, 0.01

BLOCK_BYTES = 14 * 2**20
# A bucket's requests are split across tasks above this size.
REQUEST_BYTES_PER_TASK = 32 * 2**20

# Sizing estimates: tokens per request at one depth, and maximum bytes per serialized request.
_TOKENS_PER_REQUEST, _REQUEST_BYTES = 2, 8
_BLOCK_SCHEMA = (
    "vocabulary binary, codes binary, size long, counted long, "
    "doc_ids array<long>, block long, task long"
)
_MESSAGE_SCHEMA = f"{PARCEL_SCHEMA}, step bigint"
_REPLY_SCHEMA = f"{_MESSAGE_SCHEMA}, totals boolean"
_ROUTING_KEY = ["bucket", "step"]
_CONTEXT_SCHEMA = (
    "context long, parent long, kinds long, retained boolean, bucket int, step long"
)
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _tokenize(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_index, block in enumerate(iter_blocks(batches, block_bytes)):
        ids = pa.array(
            [pa.Table.from_batches(block)["doc_id"].to_pylist()], pa.list_(pa.int64())
        )
        id_columns = {
            "doc_ids": ids,
            "block": [block_index],
            "task": [TaskContext.get().partitionId()],
        }
        yield pa.record_batch(pack_block(block) | id_columns)


def _send_records(
    exchange: Exchange,
    records: Records,
    sender: int,
    destinations: np.ndarray,
    step: int,
) -> pa.RecordBatch:
    with_sender = {**records, "sender": np.full(len(destinations), sender, np.int32)}
    return with_constant_column(exchange.send(with_sender, destinations), "step", step)


class _ReplyRouter:
    """Routes replies from buckets to a given number of blocks, with ``totals`` in separate rows."""

    def __init__(self, blocks: int):
        self._exchanges = {
            False: Exchange.to(REPLIES, blocks),
            True: Exchange.to(TOTALS, blocks),
        }
        self.has_relays = self._exchanges[True].has_relays

    def send(
        self, requests: pa.Table, senders: np.ndarray, replies: Records
    ) -> pa.Table:
        """Serialize replies within a bucket's task. Requests for ``kinds`` get only totals."""
        bucket, step = (
            requests[name][0].as_py() if requests.num_rows else 0
            for name in _ROUTING_KEY
        )
        return pa.Table.from_batches(
            with_constant_column(
                _send_records(exchange, replies, bucket, senders, step),
                "totals",
                is_totals,
            )
            for is_totals, exchange in self._exchanges.items()
            if is_totals or step >= 0
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Route sent messages so that ``bucket`` holds the id of the destination block."""
        if not self.has_relays:
            return messages
        exchanges = self._exchanges.items()
        return union_all(
            exchange.deliver(messages.where(col("totals") == flag))
            for flag, exchange in exchanges
        )


class _TokenizedBlocks:
    """A DataFrame of tokenized document blocks, plus the buckets' replies for their pairs."""

    def __init__(
        self,
        texts: DataFrame,
        max_depth: int,
        min_count: int,
        buckets: int | None = None,
        on_file: bool = False,
    ):
        if min_count < 2 or max_depth < 1:
            raise ValueError("min_count must be at least 2, and max_depth at least 1")
        blocks = texts.mapInArrow(
            partial(_tokenize, block_bytes=BLOCK_BYTES), _BLOCK_SCHEMA
        )
        metrics = array(
            F.sum("size"), F.sum("counted"), F.max("task") + 1, F.max("block") + 1
        )
        blocks, metrics = materialize_measured(blocks, metrics)
        self.n_tokens, self.n_counted, n_tasks, blocks_per_task = (
            n or 0 for n in metrics
        )
        self._blocks = blocks.withColumn("block", col("block") * n_tasks + col("task"))
        self.buckets = buckets or get_bucket_count(self.n_tokens // _TOKENS_PER_REQUEST)
        self.max_depth = max_depth
        self.min_count = min_count
        self.on_file = on_file
        self.back = _ReplyRouter(max(1, n_tasks * blocks_per_task))
        self.replies: list[DataFrame] = []

    def send(
        self, layout: RecordLayout, get_records: Callable, *kinds: DataFrame
    ) -> DataFrame:
        """Route each block's records to their buckets and return the delivered messages."""
        exchange = Exchange.to(layout, self.buckets)

        def emit_records(block: Block) -> Iterator[pa.RecordBatch]:
            for step, records, bucket_ids in get_records(block):
                yield _send_records(
                    exchange, records, block.row["block"][0].as_py(), bucket_ids, step
                )

        return exchange.deliver(self._apply(emit_records, _MESSAGE_SCHEMA, *kinds))

    def requests(self, depth: int) -> DataFrame:
        """Return one depth's requests. The last also requests all ``kinds`` and is materialized."""
        messages = self.send(REQUESTS, partial(Block.requests, depth=depth))
        return materialize(messages) if depth == self.max_depth else messages

    def received(self, replies: DataFrame) -> DataFrame:
        """Deliver already materialized replies to their blocks."""
        return (
            materialize(self.back.deliver(replies)) if self.back.has_relays else replies
        )

    def scores(self, smoothing: Smoothing, kinds: DataFrame) -> DataFrame:
        """Score all documents, given replies in which only retained contexts have ``kinds``."""

        def score_block(block: Block) -> Iterator[pa.RecordBatch]:
            ids = block.row["doc_ids"].combine_chunks().flatten()
            yield pa.record_batch({"doc_id": ids, **block.scores(smoothing)})

        return self._apply(score_block, _SCORE_SCHEMA, kinds)

    def _apply(
        self,
        func: Callable[[Block], Iterator[pa.RecordBatch]],
        schema: str,
        *kinds: DataFrame,
    ) -> DataFrame:
        settings = self.buckets, self.min_count, self.max_depth, self.on_file

        def apply_without_replies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield from func(
                        Block(pa.table(batch.slice(row_index, 1)), None, *settings)
                    )

        def apply_with_replies(row: pa.Table, replies: pa.Table) -> pa.Table:
            return pa.Table.from_batches(func(Block(row, replies, *settings)))

        if not self.replies:
            return self._blocks.mapInArrow(apply_without_replies, schema)
        replies = union_all([*self.replies, *kinds]).withColumn(
            "block", col("bucket").cast("long")
        )
        cogrouped = self._blocks.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(apply_with_replies, schema)


def _count(
    blocks: _TokenizedBlocks, requests: DataFrame, depth: int
) -> tuple[DataFrame, int]:
    """Count the pairs at one depth; return the buckets' messages and the number of distinct pairs.

    Rows with a non-null ``size`` belong to the bucket itself, and hold the serialized counts if
    ``on_file`` is set. Blocks send no further requests after the last depth, so at that depth the
    buckets report the ``kinds`` instead.
    """
    reply_router = blocks.back
    buckets = blocks.buckets
    on_file = blocks.on_file
    kinds_exchange = Exchange.to(REQUESTS, buckets)
    is_last_depth = depth == blocks.max_depth
    count_threshold = math.inf if is_last_depth else blocks.min_count if depth else 1

    def count_bucket(request_rows: pa.Table) -> pa.Table:
        bucket = request_rows["bucket"][0].as_py()
        requests = unpack_by_sender(REQUESTS, request_rows["parcel"])
        (pair_counts, replies), packed_counts = (
            count_pairs(requests, count_threshold),
            b"",
        )
        if on_file:
            # Sort by context for better compression.
            packed_counts = COUNTS.pack(
                select(pair_counts, np.argsort(pair_counts["context"], kind="stable"))
            )
        bucket_row = {
            "bucket": np.int32([bucket]),
            "parcel": [packed_counts],
            "step": [depth],
        }
        bucket_row = pa.table(bucket_row | {"size": [len(pair_counts["count"])]})
        messages = [
            bucket_row,
            reply_router.send(request_rows, requests["sender"], replies),
        ]
        if is_last_depth:
            kinds = encode_distinct_counts(
                *np.unique(pair_counts["context"], return_counts=True)
            )
            bucket_ids = assign_buckets(kinds["context"], buckets)
            messages.append(
                pa.table(
                    _send_records(kinds_exchange, kinds, bucket, bucket_ids, -depth)
                )
            )
        return pa.concat_tables(messages, promote_options="default")

    by_bucket = requests.where(col("step") == depth).groupBy("bucket")
    return materialize_measured(
        by_bucket.applyInArrow(count_bucket, f"{_REPLY_SCHEMA}, size long"),
        F.sum("size"),
    )


def _sum_distinct_counts(parcels: pa.Table) -> pa.Table:
    """Sum the ``kinds`` reported for one bucket and step, and serialize them as ``COUNTS``."""
    counts, _ = count_pairs(REQUESTS.unpack_all(parcels["parcel"]), math.inf)
    return parcels.select(_ROUTING_KEY)[:1].append_column(
        "parcel", pa.array([COUNTS.pack(counts)])
    )


def _lookup_counts(
    blocks: _TokenizedBlocks, requests: DataFrame, counts: DataFrame
) -> DataFrame:
    """Look up requests in the stored counts. Missing pairs get count 0 and ``UNNUMBERED``."""
    reply_router = blocks.back

    def lookup_bucket(request_rows: pa.Table, on_file: pa.Table) -> pa.Table:
        stored = COUNTS.unpack_all(on_file["parcel"])
        requested = unpack_by_sender(REQUESTS, request_rows["parcel"])
        lookup_table = {
            "count": np.append(stored["count"], 0),
            "number": np.append(stored["number"], UNNUMBERED),
            "first": np.zeros(len(stored["count"]) + 1, bool),
        }
        lookup_table["alone"] = lookup_table["count"] == 0
        indices = pd.Index(hash_pairs(stored)).get_indexer(hash_pairs(requested))
        return reply_router.send(
            request_rows, requested["sender"], select(lookup_table, indices)
        )

    estimated_bytes = max(1, blocks.n_tokens) * _REQUEST_BYTES
    n_parts = math.ceil(estimated_bytes / (blocks.buckets * REQUEST_BYTES_PER_TASK))
    requests = requests.withColumn("part", pmod(F.hash("parcel"), lit(n_parts)))
    counts = counts.withColumn("part", explode(sequence(lit(0), lit(n_parts - 1))))
    cogrouped = requests.groupBy(*_ROUTING_KEY, "part").cogroup(
        counts.groupBy(*_ROUTING_KEY, "part")
    )
    return blocks.received(
        materialize(cogrouped.applyInArrow(lookup_bucket, _REPLY_SCHEMA))
    )


class _Trainer:
    """Counts (context, token) pairs depth by depth, then selects the contexts to retain."""

    def __init__(self, blocks: _TokenizedBlocks, min_divergence: float):
        self.pair_counts = []
        n_pairs_by_depth = []
        step = col("step")
        for depth in range(blocks.max_depth + 1):
            requests = blocks.requests(depth)
            messages, n_pairs = _count(blocks, requests, depth)
            self.pair_counts.append(
                messages.dropna(subset="size").drop("size", "totals")
            )
            messages = messages.where(col("size").isNull()).drop("size")
            blocks.replies.append(blocks.received(messages.where(step == depth)))
            n_pairs_by_depth.append(n_pairs or 0)
        self.smoothing = Smoothing(blocks.n_counted, n_pairs_by_depth[0])
        self.kinds_requests = requests.where(step < 0)
        partial_kinds = messages.where(step < 0).drop("totals")
        partial_kinds = Exchange.to(REQUESTS, blocks.buckets).deliver(partial_kinds)
        partial_kinds = partial_kinds.union(self.kinds_requests).groupBy(*_ROUTING_KEY)
        kinds = _lookup_counts(
            blocks,
            self.kinds_requests,
            partial_kinds.applyInArrow(_sum_distinct_counts, _MESSAGE_SCHEMA),
        )
        gains = blocks.send(
            GAINS, partial(Block.gains, smoothing=self.smoothing), kinds
        )
        self.contexts = _mark_retained_contexts(gains, blocks.max_depth, min_divergence)
        retained = self.contexts.where("retained").groupBy(*_ROUTING_KEY)
        self.retained_kinds = retained.applyInArrow(
            _pack_retained_contexts, _MESSAGE_SCHEMA
        )


def _mark_retained_contexts(
    gains: DataFrame, max_depth: int, min_divergence: float
) -> DataFrame:
    """Return all frequent contexts, marking divergent ones and their suffixes as ``retained``."""

    def evaluate_contexts(parcels: pa.Table) -> pa.Table:
        # Sort so that floating-point sums are deterministic across task retries.
        gains = pd.DataFrame(GAINS.unpack_all(parcels.sort_by("parcel")["parcel"]))
        sums = gains.astype({"gain": float}).groupby("context", as_index=False).sum()
        sums["retained"] = sums["gain"] >= min_divergence * sums["total"]
        columns = {
            name: sums[name].to_numpy()
            for name in ("context", "parent", "kinds", "retained")
        }
        return pa.table(
            columns
            | {name: pa.repeat(parcels[name][0], len(sums)) for name in _ROUTING_KEY}
        )

    candidates = materialize(
        gains.groupBy(*_ROUTING_KEY).applyInArrow(evaluate_contexts, _CONTEXT_SCHEMA)
    )
    levels = [candidates.where(col("step") == -max_depth)]
    for depth in range(max_depth - 1, 0, -1):
        parents = (
            levels[-1]
            .where("retained")
            .select(col("parent").alias("context"))
            .distinct()
        )
        required_parents = hint_shuffle_hash(parents.withColumn("needed", lit(True)))
        level = candidates.where(col("step") == -depth).join(
            required_parents, "context", "left"
        )
        level = level.withColumn(
            "retained", col("retained") | col("needed").isNotNull()
        )
        levels.append(materialize(level.drop("needed")))
    return union_all(levels)


def _pack_retained_contexts(contexts: pa.Table) -> pa.Table:
    """Serialize the retained contexts of one bucket and step as ``COUNTS``."""
    entries = encode_distinct_counts(
        contexts["context"].to_numpy(), contexts["kinds"].to_numpy()
    )
    payload = COUNTS.pack({**entries, "number": np.full(contexts.num_rows, UNNUMBERED)})
    return contexts.select(_ROUTING_KEY)[:1].append_column(
        "parcel", pa.array([payload])
    )


def _texts(documents: DataFrame, ids: Column, counted: Column) -> DataFrame:
    columns = ids.cast("long"), text_or_empty(), coalesce(counted, lit(False))
    return documents.select(*columns).toDF("doc_id", "text", "counted")


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model. ``contexts`` and ``counts`` are materialized in the shared directory."""

    contexts: DataFrame
    counts: DataFrame
    smoothing: Smoothing
    buckets: int
    max_depth: int
    min_count: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_depth: int = MAX_DEPTH,
        *,
        min_count: int = MIN_COUNT,
        min_divergence: float = MIN_DIVERGENCE,
    ) -> SuffixTreeModel:
        """Fit on each row's full ``text``. Null is treated as empty, and duplicate rows all count.

        A context needs ``min_count`` occurrences regardless of corpus size. It is retained, along
        with its suffixes, if it diverges from its parent by at least ``min_divergence`` nats. The
        divergence is a leave-one-out estimate, since a context would otherwise overfit to every
        rare word that happened to follow it.

        A model fitted on empty input has an empty vocabulary and scores every text as 0.
        """
        texts = _texts(documents, lit(None), lit(True))
        with staged_work(documents.sparkSession) as result:
            blocks = _TokenizedBlocks(texts, max_depth, min_count, on_file=True)
            trainer = _Trainer(blocks, min_divergence)
            contexts = result.keep(trainer.contexts)
            counts = result.keep(
                union_all([*trainer.pair_counts, trainer.retained_kinds])
            )
        return cls(
            contexts, counts, trainer.smoothing, blocks.buckets, max_depth, min_count
        )

    @property
    def n_training_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.smoothing.total

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each row's full ``text``.

        ``score`` is the log10 probability of the text, and ``base_score`` is its unigram (no
        context) equivalent. ``n_known`` counts tokens seen in training; out-of-vocabulary tokens
        share the probability of a single unknown token. A null or empty text consists of just the
        end-of-text token. Rows with null or duplicate ids are scored normally, other columns are
        ignored, and empty input gives empty output.
        """
        texts = _texts(documents, col("doc_id"), lit(False))
        step = col("step")
        with staged_work(documents.sparkSession) as result:
            blocks = _TokenizedBlocks(
                texts, self.max_depth, self.min_count, self.buckets
            )
            for depth in range(self.max_depth + 1):
                requests, counts = blocks.requests(depth), self.counts.where(
                    step == depth
                )
                blocks.replies.append(
                    _lookup_counts(blocks, requests.where(step == depth), counts)
                )
            kinds = _lookup_counts(
                blocks, requests.where(step < 0), self.counts.where(step < 0)
            )
            return result.keep(blocks.scores(self.smoothing, kinds))


def fit_and_score(
    documents: DataFrame,
    is_training: Column,
    max_depth: int = MAX_DEPTH,
    *,
    min_count: int = MIN_COUNT,
    min_divergence: float = MIN_DIVERGENCE,
) -> DataFrame:
    """Fit on the rows where ``is_training`` is true, score all rows, and add ``train_tokens``.

    Scores and edge-case handling match ``SuffixTreeModel`` at half the cost: non-training rows go
    through the same counting pass as pairs with count 0, and no model is persisted.
    """
    texts = _texts(documents, col("doc_id"), is_training)
    with staged_work(documents.sparkSession) as result:
        blocks = _TokenizedBlocks(texts, max_depth, min_count)
        trainer = _Trainer(blocks, min_divergence)
        kinds = _lookup_counts(blocks, trainer.kinds_requests, trainer.retained_kinds)
        scores = blocks.scores(trainer.smoothing, kinds)
        return result.keep(
            scores.withColumn("train_tokens", lit(blocks.n_counted).cast("long"))
        )
