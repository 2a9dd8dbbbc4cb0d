"""Task-local parts of a distributed probabilistic suffix tree: per-block and per-bucket logic.

A pair is a context and the token that follows it. A frequent pair is assigned an ID and becomes a
context at the next depth. Pairs with the empty context are unigrams, and all of them get an ID.

Blocks send requests to the buckets in steps. Step d looks up the pairs at depth d, and step -d
looks up the number of distinct tokens that follow each context at that depth.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scholarweave.llm.arrays import run_start_mask, stable_argsort
from scholarweave.llm.parcels import RecordLayout, Records, select
from scholarweave.llm.words import WordSpans, combine_hashes

# The ID of the empty context, and the sentinel for entries without an ID (rare pairs, unknown tokens).
ROOT = UNNUMBERED = 0
# The end-of-text token and its code in every block. It also serves as the start-of-text token, the
# earliest possible context.
END, _END_CODE = np.uint64(1), 0

COUNTS = RecordLayout(context=np.int64, token=np.int64, count=np.int64, number=np.int64)
REQUESTS = RecordLayout(
    context=np.int64, token=np.int64, count=np.int32, sender=np.int32
)
# ``first`` is set for exactly one of the blocks that contain a counted pair. ``alone`` is set when
# no other block contributes to the pair's count or needs to read it.
REPLIES = RecordLayout(number=np.int64, first=np.bool_, alone=np.bool_, sender=np.int32)
# Counts are sent separately from the other replies because building deeper levels does not need them.
TOTALS = RecordLayout(count=np.int64, sender=np.int32)
GAINS = RecordLayout(
    context=np.int64, parent=np.int64, total=np.int64, kinds=np.int64, gain=np.float32
)

_ALL = slice(None)
_VOCABULARY_LAYOUT = RecordLayout(token=np.uint64)
_TEXT_LAYOUT = RecordLayout(code=np.int32, counted=np.bool_)


def pack_block(batches: list[pa.RecordBatch]) -> dict[str, list]:
    """Dictionary-encode batches of ``text`` and ``counted`` as one row of vocabulary and token codes."""
    hashes, counted = [np.full(1, END)], []
    for batch in batches:
        words = WordSpans.of(pc.ascii_lower(batch["text"]))
        hashes.append(np.insert(words.hashes(), words.offsets[1:], END))
        counted.append(
            np.repeat(batch["counted"].to_numpy(False), np.diff(words.offsets) + 1)
        )
    (codes, vocabulary), counted = pd.factorize(np.concatenate(hashes)), np.concatenate(
        counted
    )
    return {
        "vocabulary": [_VOCABULARY_LAYOUT.pack({"token": vocabulary})],
        "codes": [_TEXT_LAYOUT.pack({"code": codes[1:], "counted": counted})],
        "size": [len(counted)],
        "counted": [counted.sum()],
    }


def assign_buckets(values: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket of each hash or ID, in a dtype wide enough for the sum of two bucket indices."""
    values = values.view(np.uint64)
    return (values - values // buckets * buckets).astype(
        np.min_scalar_type(2 * buckets)
    )


def hash_pairs(pairs: Records) -> np.ndarray:
    """Return the hash of each (context, token) pair."""
    return combine_hashes(
        pairs["context"].view(np.uint64), pairs["token"].view(np.uint64)
    )


def encode_distinct_counts(
    contexts: np.ndarray, distinct_counts: np.ndarray
) -> Records:
    """Encode each context's number of distinct next tokens as a pair count record."""
    return {
        "context": contexts,
        "token": np.zeros(len(contexts), np.int64),
        "count": distinct_counts,
    }


def unpack_by_sender(layout: RecordLayout, payloads: pa.ChunkedArray) -> Records:
    """Unpack records ordered by sender and then by send order, regardless of arrival order."""
    records = layout.unpack_all(payloads)
    return select(records, stable_argsort(records["sender"]))


def count_pairs(requests: Records, min_count: float) -> tuple[Records, Records]:
    """Return a bucket's ``COUNTS`` and replies. Pairs that reach ``min_count`` are ranked from 1."""
    pair_idx, keys = pd.factorize(hash_pairs(requests))
    counts = np.bincount(pair_idx, requests["count"]).astype(np.int64)
    frequent = np.flatnonzero(counts >= min_count)
    ranks = np.full(len(keys), UNNUMBERED, np.int64)
    # Giving the most frequent pairs the smallest IDs improves compression.
    ranks[frequent[np.argsort(-counts[frequent], kind="stable")]] = (
        np.arange(len(frequent)) + 1
    )
    is_exclusive = np.bincount(pair_idx) == 1
    replies = {
        "count": counts[pair_idx],
        "number": ranks[pair_idx],
        "alone": is_exclusive[pair_idx],
    }
    is_first = (np.diff(np.maximum.accumulate(pair_idx), prepend=-1) > 0) & (
        replies["count"] > 0
    )
    return select({**requests, **replies}, np.flatnonzero(is_first)), {
        **replies,
        "first": is_first,
    }


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: the total and distinct token counts of the training text.

    The empty context uses add-one smoothing. Every other context is interpolated with its parent,
    which is weighted by the number of distinct next tokens (Witten and Bell, 1991).
    """

    total: int
    kinds: int

    def at_root(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities of tokens with the given counts."""
        return (counts + 1) / (self.total + self.kinds + 1)


@dataclass(frozen=True)
class Level:
    """The tokens of a block that have a frequent context at a given depth.

    The suffix of a frequent context is also frequent, so these tokens are all in the parent level too.
    """

    depth: int
    # The distinct contexts, their counts in the training text, and whether this block owns them.
    contexts: np.ndarray
    totals: np.ndarray
    owned: np.ndarray
    # Per distinct pair: its context index, its token code, and the index of the corresponding pair
    # in the parent level, which has the shorter context.
    states: np.ndarray
    codes: np.ndarray
    shorter: np.ndarray
    # The pairs that the block must request, and the mapping from codes to tokens.
    asked: np.ndarray | slice
    vocabulary: np.ndarray
    # Per token: its position in the parent level, its pair index, and whether it is used for training.
    at: np.ndarray
    pair: np.ndarray
    counted: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the training count of each pair in this block."""
        return np.bincount(self.pair[self.counted], minlength=len(self.codes))

    def homes(self, buckets: int) -> np.ndarray:
        """Return the bucket of each requested pair."""
        context_buckets = assign_buckets(self.contexts, buckets)
        token_buckets = assign_buckets(self.vocabulary, buckets)
        sums = (context_buckets.take(self.states) + token_buckets.take(self.codes))[
            self.asked
        ]
        return np.minimum(sums, sums - buckets)


@dataclass(frozen=True)
class Block:
    """A ``pack_block`` row and the replies received so far, as ``(step, totals, parcel)`` rows.

    Replies do not include the request keys, so a block recomputes its levels in the same order.
    This costs time, but a materialized level would soon be larger than the block itself.

    A rare pair that occurs in no other block can only be extended locally, so its extensions are
    not requested, unless ``on_file`` requires the buckets to store every pair.
    """

    row: pa.Table
    replies: pa.Table | None
    buckets: int
    min_count: int
    max_depth: int
    on_file: bool

    def requests(self, depth: int) -> Iterator[tuple[int, Records, np.ndarray]]:
        """Yield ``(step, requests, buckets)`` for the pairs at ``depth``, with their local counts.

        At the maximum depth, also yield all contexts, counting the pairs for which this block is ``first``.
        """
        level = self._root()
        is_last = depth == self.max_depth
        while level.depth < depth:
            replies = self._answered(level, with_totals=not level.depth)
            if is_last and level.depth:
                yield self._kinds_request(level, level.states[replies["first"]])
            level = self._below(level, replies)
        if is_last:
            # The buckets report the requested pairs, so count only the local-only ones here.
            is_local_only = level.counts() > 0
            is_local_only[level.asked] = False
            yield self._kinds_request(level, level.states[is_local_only])
        contexts = level.contexts[level.states]
        tokens = level.vocabulary[level.codes]
        pairs = {"context": contexts, "token": tokens, "count": level.counts()}
        yield depth, select(pairs, level.asked), level.homes(self.buckets)

    def gains(self, smoothing: Smoothing) -> Iterator[tuple[int, Records, np.ndarray]]:
        """Yield ``(step, GAINS records, buckets)`` for the pairs for which this block is ``first``.

        Only the block that owns a context fills in its other statistics. Summed over all blocks,
        ``gain`` is the context's divergence from its parent multiplied by its total count.
        """
        levels = self._descend()
        parent_level, replies = next(levels)
        probs = smoothing.at_root(replies["count"] - 1)
        for level, replies in levels:
            leave_one_out_counts = replies["count"] - 1
            parent_probs = probs[level.shorter]
            distinct_counts = self._kinds(level)
            weight = np.maximum(
                distinct_counts[level.states] - (leave_one_out_counts == 0), 1
            )
            probs = (leave_one_out_counts + weight * parent_probs) / (
                level.totals[level.states] - 1 + weight
            )
            owned_pairs = np.flatnonzero(replies["first"])
            gains = replies["count"][owned_pairs] * np.log(
                probs[owned_pairs] / parent_probs[owned_pairs]
            )
            gains = np.bincount(level.states[owned_pairs], gains, len(level.contexts))

            sample_pairs = np.searchsorted(level.states, np.arange(len(level.contexts)))
            parents = parent_level.contexts[
                parent_level.states[level.shorter[sample_pairs]]
            ]
            parent_level = level
            context_stats = {
                "parent": parents,
                "total": level.totals,
                "kinds": distinct_counts,
            }
            partial_sums = {
                name: values * level.owned for name, values in context_stats.items()
            }
            partial_sums |= {"context": level.contexts, "gain": gains}
            partial_sums = select(
                partial_sums, np.flatnonzero(level.owned | (gains != 0))
            )
            yield -level.depth, partial_sums, assign_buckets(
                partial_sums["context"], self.buckets
            )

    def scores(self, smoothing: Smoothing) -> Mapping[str, np.ndarray]:
        """Return each text's token count, in-vocabulary count, unigram score and full-model score."""
        levels = self._descend()
        root, replies = next(levels)
        probs = smoothing.at_root(replies["count"])
        is_end = root.pair == _END_CODE
        text_idx = np.cumsum(is_end) - is_end
        text_stats = {
            "n_tokens": np.bincount(text_idx),
            "n_known": np.bincount(text_idx, (replies["count"] > 0)[root.pair]).astype(
                np.int64
            ),
            "base_score": np.bincount(text_idx, np.log10(probs)[root.pair]),
        }
        score = text_stats["base_score"].copy()
        for level, replies in levels:
            # At scoring time, distinct counts are stored only for retained contexts.
            parent_probs = probs[level.shorter]
            distinct_counts = self._kinds(level)[level.states]
            interpolated = (replies["count"] + distinct_counts * parent_probs) / (
                level.totals[level.states] + distinct_counts
            )
            probs = np.where(distinct_counts > 0, interpolated, parent_probs)
            text_idx = text_idx[level.at]
            score += np.bincount(
                text_idx, np.log10(probs / parent_probs)[level.pair], len(score)
            )
        return {**text_stats, "score": score}

    def _kinds_request(
        self, level: Level, states: np.ndarray
    ) -> tuple[int, Records, np.ndarray]:
        records = encode_distinct_counts(
            level.contexts, np.bincount(states, minlength=len(level.contexts))
        )
        return -level.depth, records, assign_buckets(level.contexts, self.buckets)

    def _descend(self) -> Iterator[tuple[Level, Records]]:
        level = self._root()
        yield level, (replies := self._answered(level))
        while level.depth < self.max_depth:
            level = self._below(level, replies)
            yield level, (replies := self._answered(level))

    def _root(self) -> Level:
        hashes = _VOCABULARY_LAYOUT.unpack_all(self.row["vocabulary"])["token"].view(
            np.int64
        )
        pair_idx, counted = _TEXT_LAYOUT.unpack_all(self.row["codes"]).values()
        root_context = np.full(1, ROOT)
        codes = np.arange(len(hashes))
        pair_idx = pair_idx.astype(np.int64)
        pair_fields = 0 * codes, codes, codes
        return Level(
            0,
            root_context,
            root_context,
            root_context,
            *pair_fields,
            _ALL,
            hashes,
            codes[:0],
            pair_idx,
            counted,
        )

    def _below(self, level: Level, replies: Records) -> Level:
        """Build the next level, in which each frequent pair is the context of the following token."""
        totals = replies["count"]
        pair_ids = replies["number"]
        is_frequent = (
            pair_ids != UNNUMBERED if level.depth else totals >= self.min_count
        )
        frequent = np.flatnonzero(is_frequent)
        frequent = (
            frequent[level.codes[frequent] != _END_CODE] if level.depth else frequent
        )
        frequent = frequent[np.argsort(pair_ids[frequent])]
        state_by_pair = np.full(len(totals), -1, np.int32)
        state_by_pair[frequent] = np.arange(len(frequent))
        # The end token of the block's last text wraps around to precede its first text.
        states = np.roll(state_by_pair.take(level.pair), 1)
        positions = np.flatnonzero(states >= 0)

        bits = len(totals).bit_length()
        keys, pair_idx = _unique_with_inverse(
            states.take(positions).astype(np.int64) << bits | level.pair.take(positions)
        )
        parent_pairs = keys & (2**bits - 1)
        counted = level.counted.take(positions)
        requested = _ALL
        if level.depth and not self.on_file:
            requested = np.flatnonzero(
                (is_frequent | ~replies["alone"]).take(parent_pairs)
            )
        return Level(
            level.depth + 1,
            *(pair_ids[frequent], totals[frequent], replies["first"][frequent]),
            *(
                keys >> bits,
                level.codes.take(parent_pairs) if level.depth else parent_pairs,
                parent_pairs,
            ),
            requested,
            level.vocabulary if level.depth else pair_ids,
            *(positions, pair_idx, counted),
        )

    def _answered(self, level: Level, with_totals: bool = True) -> Records:
        """Return the replies for every pair, including those that can be computed locally."""
        num_pairs = len(level.codes)
        all_requested = isinstance(level.asked, slice)
        local_counts = (
            np.zeros(num_pairs, np.int64) if all_requested else level.counts()
        )
        replies = {"count": local_counts, "number": np.full(num_pairs, UNNUMBERED)}
        replies |= {"first": local_counts > 0, "alone": np.ones(num_pairs, bool)}
        send_order = stable_argsort(level.homes(self.buckets))
        send_order = send_order if all_requested else level.asked.take(send_order)
        self._fill_in(replies, send_order, level.depth, totals=False)
        if with_totals:
            self._fill_in(replies, send_order, level.depth, totals=True)
        return replies

    def _kinds(self, level: Level) -> np.ndarray:
        distinct_counts = np.empty_like(level.contexts)
        bucket_ids = assign_buckets(level.contexts, self.buckets)
        self._fill_in(
            {"count": distinct_counts},
            stable_argsort(bucket_ids),
            -level.depth,
            totals=True,
        )
        return distinct_counts

    def _fill_in(
        self, out: Records, send_order: np.ndarray, step: int, totals: bool
    ) -> None:
        """Scatter the replies of one step and type into ``out``, at the positions of their requests."""
        conditions = pc.equal(self.replies["step"], step), pc.equal(
            self.replies["totals"], totals
        )
        payloads = self.replies["parcel"].filter(pc.and_(*conditions))
        replies = dict((TOTALS if totals else REPLIES).unpack_all(payloads))
        positions = np.empty_like(send_order)
        senders = replies.pop("sender")
        positions[stable_argsort(senders)] = send_order
        if not totals:
            # Each bucket ranks its own pairs from 1, so convert the ranks to globally unique IDs.
            ranks = replies["number"]
            replies["number"] = ranks * self.buckets + senders * (ranks != UNNUMBERED)
        for name, values in replies.items():
            out[name][positions] = values


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:
        # Sorting keys with their indices packed into the low bits is several times faster than argsort.
        order = keys << bits | np.arange(len(keys))
        order.sort()
        keys = order >> bits
        order &= 2**bits - 1
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_run_start = run_start_mask(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return keys.take(np.flatnonzero(is_run_start)), inverse.astype(np.int64)
