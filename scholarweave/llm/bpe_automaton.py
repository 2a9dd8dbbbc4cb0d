"""A deterministic finite automaton that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with
a self-loop for every byte and inserts a gadget for each merge ``(u, v)`` in order: an arc ``uv``
parallel to every path ``u v``, and a copy of the intermediate state in which ``v`` is forbidden.
Every word then matches the labels of exactly one path.

Nearly every state has an arc for nearly every token, so the tables store only the missing arcs. All
arcs of a token share one target state. Tokens are numbered in preorder, each followed by the tokens
that later merges extend it into, so every gadget forbids one contiguous range of numbers.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from scholarweave.llm.arrays import lengths_to_offsets

# The ids of the left, right and merged tokens.
Merge = tuple[int, int, int]

_START_STATE = 0
_NONE = -1
# Switch from the vectorized to the scalar loop once at most this many words (the longest) remain.
_SMALL_BATCH_WORDS = 32


def _add_forbidden_range(bounds: array, low: int, high: int) -> array:
    """Merge ``[low, high)`` into disjoint ranges stored as a sorted array of boundaries."""
    low_index = bisect_left(bounds, low)
    high_index = bisect_right(bounds, high)
    new_bounds = [
        bound
        for bound, index in ((low, low_index), (high, high_index))
        if index % 2 == 0
    ]
    return bounds[:low_index] + array("i", new_bounds) + bounds[high_index:]


def _insert_gadgets(
    alphabet: Sequence[int], merges: Sequence[Merge], n_ids: int
) -> tuple[dict[int, int], dict[int, array]]:
    """Return each token's preorder number and, if it has arcs, its target state's forbidden ranges."""
    subtree_size = [1] * n_ids
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    root_numbers = lengths_to_offsets([subtree_size[token] for token in alphabet])[
        :-1
    ].tolist()
    number = dict(zip(alphabet, root_numbers, strict=True))
    forbidden = dict.fromkeys(alphabet, array("i"))
    for left, right, merged in merges:
        if merged in number or left not in number or right not in number:
            raise ValueError(
                "every token must be made by one merge, after both of its parts"
            )
        subtree_size[left] -= subtree_size[merged]
        number[merged] = number[left] + subtree_size[left]
        if (
            left in forbidden
            and right in forbidden
            and bisect_right(forbidden[left], number[right]) % 2 == 0
        ):
            width = subtree_size[right] + (subtree_size[merged] if left == right else 0)
            forbidden[merged] = forbidden[right]
            forbidden[left] = _add_forbidden_range(
                forbidden[left], number[right], number[right] + width
            )
    return number, forbidden


def _build_label_trie(tokens: dict[bytes, int], n_ids: int) -> dict[str, np.ndarray]:
    """Build trie tables for finding the labels that prefix a byte sequence, longest first."""
    prefixes = sorted(
        {label[:size] for label in tokens for size in range(len(label) + 1)}
    )
    node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
    parent = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]])
    last_byte = np.array([prefix[-1] for prefix in prefixes[1:]])
    # Each node has one slot per byte from its minimum to its maximum child byte. Bytes outside that
    # range index into other nodes' slots or the empty sentinel slot at either end.
    min_byte = np.full(len(node_ids), 256)
    max_byte = np.zeros(len(node_ids), np.int64)
    np.minimum.at(min_byte, parent, last_byte)
    np.maximum.at(max_byte, parent, last_byte)
    slot_offsets = 1 + lengths_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
    base = slot_offsets[:-1] - min_byte
    child = np.zeros(slot_offsets[-1] + 1, np.int32)
    child[base[parent] + last_byte] = np.arange(1, len(node_ids))

    longest_match = [_NONE]
    shorter_match = np.full(n_ids, _NONE, np.int32)
    for prefix, parent_id in zip(prefixes[1:], parent.tolist(), strict=True):
        longest_match.append(tokens.get(prefix, longest_match[parent_id]))
        if prefix in tokens:
            shorter_match[tokens[prefix]] = longest_match[parent_id]
    return {
        "node_base": base.astype(np.int32),
        "node_parent": np.append(_NONE, parent).astype(np.int32),
        "node_token": np.array(longest_match, np.int32),
        "slot_node": child,
        "shorter": shorter_match,
    }


@dataclass(frozen=True)
class TokenAutomaton:
    """Transition tables, stored as plain arrays whose size depends only on the vocabulary."""

    # Indexed by token id: label length in bytes, preorder number and target state.
    size: np.ndarray
    number: np.ndarray
    target: np.ndarray
    # Sorted boundaries of the ranges of missing arcs, encoded as state * (tokens + 1) + number.
    barred: np.ndarray
    # A trie of the labels. ``shorter`` maps each token to the longest token that is a proper prefix.
    node_base: np.ndarray
    node_parent: np.ndarray
    node_token: np.ndarray
    slot_node: np.ndarray
    shorter: np.ndarray

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], alphabet: Sequence[int], merges: Sequence[Merge]
    ) -> TokenAutomaton:
        """Build the automaton from the ids of the 256 single-byte tokens and the ordered merges."""
        number, forbidden = _insert_gadgets(alphabet, merges, len(labels))
        states = {b"": _START_STATE}
        target = np.zeros(len(labels), np.int64)
        for token, ranges in forbidden.items():
            target[token] = states.setdefault(ranges.tobytes(), len(states))
        stride = len(labels) + 1
        key_dtype = np.min_scalar_type(len(states) * stride)
        forbidden_bounds = [
            np.frombuffer(ranges, np.intc).astype(key_dtype) + state * stride
            for ranges, state in states.items()
        ]
        return cls(
            size=np.array([len(label) for label in labels]),
            number=np.array([number.get(token, 0) for token in range(len(labels))]),
            target=target,
            barred=np.concatenate(forbidden_bounds),
            **_build_label_trie(
                {labels[token]: token for token in forbidden}, len(labels)
            ),
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token."""
        keys = (states * (len(self.size) + 1) + self.number[tokens]).astype(
            self.barred.dtype
        )
        return np.searchsorted(self.barred, keys, side="right") % 2 == 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the words between ``offsets`` into a flat id array. Words must be non-empty.

        All words advance in lockstep. Each follows the arc with the longest matching label and
        backtracks when no arc remains. Only one path reaches any byte, so this takes linear time.
        """
        longest_match = self._longest_labels(data, offsets)
        # For each byte, the token on the current path that ends at that byte.
        path_tokens = np.full(len(data), _NONE, np.int32)
        start, end = offsets[:-1], offsets[1:]
        pos, token = start.copy(), longest_match[start]
        while len(pos) > _SMALL_BATCH_WORDS:
            state = np.where(
                pos == start, _START_STATE, self.target[path_tokens[pos - 1]]
            )
            can_advance = self.has_arc(state, token)
            pos += np.where(can_advance, self.size[token], 0)
            path_tokens[pos[can_advance] - 1] = token[can_advance]
            token = np.where(
                can_advance, longest_match.take(pos, mode="clip"), self.shorter[token]
            )
            backtracking = np.flatnonzero(token == _NONE)
            while len(backtracking):
                prev_token = path_tokens[pos[backtracking] - 1]
                path_tokens[pos[backtracking] - 1] = _NONE
                pos[backtracking] -= self.size[prev_token]
                token[backtracking] = self.shorter[prev_token]
                backtracking = backtracking[token[backtracking] == _NONE]
            active = pos < end
            start = start[active]
            end = end[active]
            pos = pos[active]
            token = token[active]
        for word_state in zip(
            start.tolist(), end.tolist(), pos.tolist(), token.tolist(), strict=True
        ):
            self._finish(
                memoryview(path_tokens), memoryview(longest_match), *word_state
            )
        return path_tokens[path_tokens != _NONE]

    def _finish(
        self,
        path_tokens: memoryview,
        longest_match: memoryview,
        start: int,
        end: int,
        pos: int,
        token: int,
    ) -> None:
        """Finish encoding one word with a scalar loop, avoiding the per-step overhead of NumPy."""
        tables = self.size, self.number, self.target, self.shorter, self.barred
        size, number, target, shorter, forbidden_bounds = map(memoryview, tables)
        while pos < end:
            state = _START_STATE if pos == start else target[path_tokens[pos - 1]]
            if (
                bisect_right(forbidden_bounds, state * (len(size) + 1) + number[token])
                % 2
                == 0
            ):
                pos += size[token]
                path_tokens[pos - 1], token = token, longest_match[min(pos, end - 1)]
                continue
            while (token := shorter[token]) == _NONE:
                token, path_tokens[pos - 1] = path_tokens[pos - 1], _NONE
                pos -= size[token]

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest matching token starting at each byte, without crossing word boundaries."""
        deepest_node = np.zeros(len(data), np.int32)
        start = np.arange(len(data))
        end = np.repeat(offsets[1:], np.diff(offsets))
        node, depth = deepest_node.copy(), 0
        while len(start):
            child = self.slot_node.take(
                self.node_base[node] + data[start + depth], mode="clip"
            )
            found = self.node_parent[child] == node
            deepest_node[start] = np.where(found, child, node)
            depth += 1
            active = np.flatnonzero(found & (start + depth < end))
            start = start[active]
            end = end[active]
            node = child[active]
        return self.node_token[deepest_node]
