"""Shingle sets and adaptive prefix filtering for set similarity joins.

Given a global ordering of shingles, if two sets have an overlap of ``o``, their first ``l`` common
shingles fall within the first ``size - o + l`` elements of each set. A longer prefix produces more
postings, but lets the join require ``l`` matches instead of one. Each document uses the ``l`` with
the lowest estimated cost (Wang, Li and Feng, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scholarweave.llm.arrays import run_start_mask
from scholarweave.llm.words import WordSpans, rolling_hashes

# Frequencies are counted in a fixed-size table indexed by the high bits of the shingle hash.
_CELL_BITS = 22
MAX_MATCHES = 8


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = WordSpans.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = rolling_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            sets.append(rolling_hashes(word_hashes[start:end], end - start))
    return sets


def shingle_to_cell(shingles: np.ndarray) -> np.ndarray:
    """Map each shingle hash to its cell in the frequency table."""
    return (shingles >> (64 - _CELL_BITS)).astype(np.int32)


def frequency_classes(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each cell's frequency class: the log2 of its count in excess of the median."""
    table = np.zeros(2**_CELL_BITS, np.float32)
    table[cells] = counts
    return np.log2(np.maximum(table - np.median(table), 1)).astype(np.uint8)


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter that orders shingles by frequency class, then by hash.

    Any global ordering gives correct results; this one keeps the cost low.
    """

    threshold: Fraction
    classes: np.ndarray

    def prefix(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a set's prefix and the matches it requires from a set of equal or smaller size."""
        size = len(shingles)
        if not size:
            return shingles, 1
        classes = self.classes[shingle_to_cell(shingles)]
        order = np.argsort(classes, kind="stable")
        # Minimum overlap needed to reach the threshold with a smaller set and with a larger set.
        min_overlap_smaller = math.ceil(self.threshold * size)
        min_overlap_larger = math.ceil(2 * size * self.threshold / (1 + self.threshold))
        max_unmatched = size - min_overlap_smaller

        # Requiring l matches means scanning all postings of the prefix, then verifying at most one
        # candidate per l postings. Each verification costs as much as ``size`` postings.
        match_counts = np.arange(1, min(MAX_MATCHES, min_overlap_smaller) + 1)
        postings = np.cumsum(
            np.exp2(classes[order[: max_unmatched + len(match_counts)]], dtype=float)
        )[max_unmatched:]
        required_matches = int(
            match_counts[np.argmin(postings * (1 + size / match_counts))]
        )
        prefix_length = max(
            max_unmatched + required_matches, size - min_overlap_larger + MAX_MATCHES
        )
        return shingles[order[:prefix_length]], required_matches
