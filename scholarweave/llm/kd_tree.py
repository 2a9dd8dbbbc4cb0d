"""A k-d tree over letter-count vectors (Bentley, 1975) with batched range search.

A single edit removes at most one letter from a word and adds at most one. A search therefore only
visits bounding boxes within one removal and one addition of the query, an L1 distance of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from scholarweave.llm.arrays import find_runs

# Maximum number of branches that a search processes in one batch.
_BRANCHES = 2**16
_LEAF = -1


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as arrays indexed by node id, with the root at 0.

    Each node splits on ``letter``: counts up to and including ``cut`` go to child ``left``, and
    larger ones to ``left + 1``. ``bounds`` holds that letter's min and max in the node's own box.
    """

    letter: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int = 1) -> KdTree:
        """Split at the mean of the highest-variance letter until every box is small or uniform.

        ``points`` must not be empty. The boxes cover the whole space, so any vector maps to a leaf.
        """
        active_dims = np.flatnonzero(points.any(axis=0))
        points, node = points[:, active_dims], np.zeros(len(points), np.int64)
        boxes = np.full((1, len(active_dims), 2), [0, np.iinfo(np.int32).max], np.int32)
        levels, n_nodes = [], 0
        while len(points):
            starts, sizes = find_runs(node)
            sums = np.add.reduceat(points, starts, dtype=np.int64)
            square_sums = np.add.reduceat(np.square(points, dtype=np.int64), starts)
            scaled_variance = square_sums * sizes[:, None] - sums**2
            letter = scaled_variance.argmax(axis=1)
            node_idx = np.arange(len(starts))
            is_split = (scaled_variance[node_idx, letter] > 0) & (sizes > leaf_size)
            cut = sums[node_idx, letter] // sizes
            child_offset = 2 * (np.cumsum(is_split) - 1)
            n_nodes += len(starts)
            left = np.where(is_split, n_nodes + child_offset, _LEAF)
            levels.append((active_dims[letter], cut, left, boxes[node_idx, letter]))

            boxes = np.repeat(boxes[is_split], 2, axis=0)
            boxes[child_offset[is_split], letter[is_split], 1] = cut[is_split]
            boxes[child_offset[is_split] + 1, letter[is_split], 0] = cut[is_split] + 1
            child = child_offset[node] + (
                points[np.arange(len(points)), letter[node]] > cut[node]
            )
            order = np.flatnonzero(is_split[node])
            order = order[np.argsort(child[order], kind="stable")]
            points, node = points[order], child[order]
        return cls(
            *(
                np.concatenate(field).astype(np.int32)
                for field in zip(*levels, strict=True)
            )
        )

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf whose box contains each vector."""
        leaves = np.zeros(len(vectors), np.int32)
        for query_idx, leaf in self.within(vectors, 0, 0):
            leaves[query_idx] = leaf
        return leaves

    def within(
        self, vectors: np.ndarray, max_removals: int, max_additions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield vector indices and the leaves they reach within the removal and addition limits."""
        counts, n_dims = vectors.ravel(), vectors.shape[1]
        lower, upper = np.ascontiguousarray(self.bounds.T)
        initial = np.tile(
            np.array([[0], [0], [max_removals], [max_additions]], np.int32),
            len(vectors),
        )
        initial[0] = np.arange(len(vectors))
        stack = [initial]
        while stack:
            branches = stack.pop()
            if branches.shape[1] > _BRANCHES:
                stack += np.array_split(branches, 2, axis=1)
                continue
            is_leaf = self.left[branches[1]] == _LEAF
            if is_leaf.any():
                yield branches[0, is_leaf], branches[1, is_leaf]
                branches = branches.compress(~is_leaf, axis=1)
            if not branches.size:
                continue
            query_idx, node, removal_budget, addition_budget = branches
            # Clip to the node's box: ancestors already deducted any distance outside it.
            count = counts[query_idx.astype(np.int64) * n_dims + self.letter[node]]
            delta = np.clip(count, lower[node], upper[node]) - self.cut[node]
            on_right, left = delta > 0, self.left[node]
            removal_budget = removal_budget - delta * on_right
            addition_budget = addition_budget - (1 - delta) * ~on_right
            far = np.flatnonzero((removal_budget | addition_budget) >= 0)
            far_branches = [
                query_idx[far],
                left[far] + ~on_right[far],
                removal_budget[far],
                addition_budget[far],
            ]
            branches[1] = left + on_right
            stack.append(np.concatenate([branches, np.stack(far_branches)], axis=1))
