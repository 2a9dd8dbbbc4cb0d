"""Find word pairs at edit distance one between two bounded lists, each of a single word length.

Anagrams map to the same letter-count point in a k-d tree. Each pair of adjacent points determines
which letter is removed and which is added. Letter order is then verified by applying that edit at
every possible position, so the anagrams of two points are never compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from scholarweave.llm.arrays import (
    lengths_to_offsets,
    positions_in_segments,
    split_ranges_by_size,
)
from scholarweave.llm.kd_tree import KdTree
from scholarweave.llm.words import combine_hashes

# Maximum number of candidate edits per chunk, and approximate maximum of letters compared at once.
_CHUNK_SIZE = 2**18


class EncodedWords:
    """A non-empty list of equal-length words, encoded as indices into a sorted alphabet."""

    def __init__(self, words: pa.Array | pa.ChunkedArray, alphabet: str):
        word_bytes, alphabet_bytes = (
            "".join(part).encode("utf-32-le") for part in (words.to_pylist(), alphabet)
        )
        letters = np.searchsorted(
            np.frombuffer(alphabet_bytes, "<u4"), np.frombuffer(word_bytes, "<u4")
        )
        self.letters = letters.astype(np.min_scalar_type(len(alphabet))).reshape(
            len(words), -1
        )
        self.length = self.letters.shape[1]
        self._width = len(alphabet)

    def counts(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the letter-count vector of each selected word."""
        letters = self.letters[indices]
        counts = np.zeros(
            len(letters) * self._width, np.min_scalar_type(-self.length - 1)
        )
        flat_idx = np.arange(len(letters))[:, None] * self._width + letters
        np.add.at(counts, flat_idx.ravel(), counts.dtype.type(1))
        return counts.reshape(-1, self._width)

    @cached_property
    def by_letter(self) -> np.ndarray:
        """Each word's character positions, sorted by letter."""
        return np.argsort(self.letters, axis=1, kind="stable")

    @cached_property
    def anagrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Word indices ordered by anagram group, and the offsets of the groups."""
        sorted_letters = np.sort(self.letters, axis=1)
        keys = sorted_letters.view(f"V{sorted_letters.strides[0]}").ravel()
        _, group_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        return np.argsort(group_ids, kind="stable"), lengths_to_offsets(sizes)

    @cached_property
    def points(self) -> np.ndarray:
        """The letter-count vector of each anagram group."""
        order, offsets = self.anagrams
        return self.counts(order[offsets[:-1]])


def _find_adjacent_points(
    source_points: np.ndarray, target_points: np.ndarray, n_additions: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the source index, removed letter and any added letter for points one edit apart."""
    tree = KdTree.build(target_points)
    leaf_to_point = np.zeros(len(tree.left), np.int64)
    leaf_to_point[tree.leaf_of(target_points)] = np.arange(len(target_points))
    active_dims = np.flatnonzero(source_points.any(axis=0) | target_points.any(axis=0))
    source_counts = source_points[:, active_dims].copy(order="C")
    target_counts = target_points[:, active_dims].copy(order="C")
    for point, leaf in tree.within(source_points, 1, n_additions):
        delta = target_counts.take(leaf_to_point[leaf], axis=0) - source_counts.take(
            point, axis=0
        )
        adjacent = np.flatnonzero(
            np.abs(delta).sum(axis=1, dtype=np.int32) == 1 + n_additions
        )
        delta = delta[adjacent]
        yield point[adjacent], active_dims[delta.argmin(axis=1)], active_dims[
            delta.argmax(axis=1)
        ]


def _candidate_edits(
    source: EncodedWords, target: EncodedWords
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(word, position, letter)`` edits that make a source word an anagram of a target."""
    order, offsets = source.anagrams
    letter_offsets = (
        np.cumsum(source.points, axis=1, dtype=source.points.dtype) - source.points
    )
    n_additions = int(source.length == target.length)
    for point, removed, added in _find_adjacent_points(
        source.points, target.points, n_additions
    ):
        n_positions = source.points[point, removed].astype(np.int64)
        n_edits = (offsets[point + 1] - offsets[point]) * n_positions
        for start, end in split_ranges_by_size(
            lengths_to_offsets(n_edits), _CHUNK_SIZE
        ):
            pair = np.repeat(np.arange(start, end), n_edits[start:end])
            member, occurrence = np.divmod(
                positions_in_segments(n_edits[start:end]), n_positions[pair]
            )
            word = order[offsets[point[pair]] + member]
            yield word, source.by_letter[
                word, letter_offsets[point[pair], removed[pair]] + occurrence
            ], added[pair]


def find_one_edit_pairs(
    source: EncodedWords, target: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of source and target words that differ by one substitution or deletion.

    Target words must be distinct, and either as long as the source words or one letter shorter.
    Each edited word is looked up by a hash that can be updated in constant time, and hash matches
    are verified letter by letter.
    """
    is_substitution = source.length == target.length
    weights = combine_hashes(
        np.arange(source.length, dtype=np.uint64), np.uint64(1)
    ) | np.uint64(1)
    hashes = (target.letters * weights[: target.length]).sum(axis=1)
    hash_order = np.argsort(hashes)
    hashes = hashes[hash_order]
    terms = source.letters * weights
    # Hash each source word with each of its positions left out in turn.
    suffix_terms = terms if is_substitution else source.letters * np.roll(weights, 1)
    partial_hashes = (
        np.cumsum(terms - suffix_terms, axis=1)
        - terms
        + suffix_terms.sum(axis=1, keepdims=True)
    )

    pairs = [np.empty((2, 0), np.int64)]
    columns = np.arange(target.length)
    for word, position, letter in _candidate_edits(source, target):
        edited_hashes = partial_hashes[word, position]
        if is_substitution:
            edited_hashes += letter.astype(np.uint64) * weights[position]
        hash_idx = np.minimum(np.searchsorted(hashes, edited_hashes), len(hashes) - 1)
        is_hit = hashes[hash_idx] == edited_hashes
        if not is_substitution:
            # Deleting any letter in a run of repeats gives the same word, so keep only the first.
            is_hit &= (position == 0) | (
                source.letters[word, position] != source.letters[word, position - 1]
            )
        hits = np.flatnonzero(is_hit)
        for chunk in np.array_split(hits, len(hits) * source.length // _CHUNK_SIZE + 1):
            source_words = source.letters[word[chunk]]
            target_idx = hash_order[hash_idx[chunk]]
            edit_position = position[chunk, None]
            if is_substitution:
                edited = np.where(
                    columns == edit_position, letter[chunk, None], source_words
                )
            else:
                edited = np.where(
                    columns < edit_position, source_words[:, :-1], source_words[:, 1:]
                )
            is_match = (edited == target.letters[target_idx]).all(axis=1)
            pairs.append(np.stack([word[chunk], target_idx])[:, is_match])
    source_words, target_idx = np.concatenate(pairs, axis=1)
    return source_words, target_idx
