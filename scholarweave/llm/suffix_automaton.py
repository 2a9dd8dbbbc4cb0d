"""Word-level suffix automaton for one shard of passages (Blumer et al., 1985)."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

from scholarweave.llm.parcels import RecordLayout

# Sentinel symbol between passages. Its transitions are never followed during matching.
_SEPARATOR = 0

# Transition targets and state lengths are delta-encoded, because most transitions lead to the next
# state and most states are one word longer than the previous one.
_STATE_LAYOUT = RecordLayout(
    link=np.int32, growth=np.int32, owner=np.int64, arcs=np.int32
)
_ARC_LAYOUT = RecordLayout(word=np.int32, jump=np.int32)


def build(passages: Iterable[tuple[int, bytes]]) -> bytes:
    """Build and serialize the automaton for ``(doc_id, text)`` pairs sorted by ``doc_id``.

    All word sequences in a state share the same end positions, so they first occur in the same
    document. That document is stored as the state's ``owner``.
    """
    vocabulary = {b"": _SEPARATOR}
    transitions = [{}]
    link = [-1]
    length = [0]
    owner = [0]
    last = 0
    for doc_id, text in passages:
        for word in [*text.split(), b""]:
            symbol = vocabulary.setdefault(word, len(vocabulary))
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            owner.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            owner.append(owner[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]

    out_degrees = np.fromiter(map(len, transitions), np.int32)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    states = {
        "link": link,
        "growth": np.diff(length, prepend=0),
        "owner": owner,
        "arcs": out_degrees,
    }
    symbols = np.fromiter(chain.from_iterable(transitions), np.int32)
    sections = (
        zstandard.compress(b" ".join(vocabulary), 1),
        _STATE_LAYOUT.pack(states),
        _ARC_LAYOUT.pack(
            {
                "word": symbols,
                "jump": targets - np.repeat(np.arange(len(transitions)), out_degrees),
            }
        ),
    )
    return b"".join(len(section).to_bytes(4) + section for section in sections)


class SuffixAutomaton:
    """A deserialized suffix automaton for matching documents."""

    def __init__(self, serialized: bytes):
        stream = io.BytesIO(serialized)
        words, states, transitions = (
            stream.read(int.from_bytes(stream.read(4))) for _ in range(3)
        )
        words = zstandard.decompress(words).split(b" ")
        states = _STATE_LAYOUT.unpack(states)
        transitions = _ARC_LAYOUT.unpack(transitions)
        sources = np.repeat(np.arange(len(states["arcs"])), states["arcs"])
        keys = sources * len(words) + transitions["word"]
        targets = sources + transitions["jump"]
        self._symbols = dict(zip(words, range(len(words)), strict=True))
        self._arcs = dict(zip(keys.tolist(), targets.tolist(), strict=True))
        self._link = states["link"].tolist()
        self._owner = states["owner"].tolist()
        self._length = np.cumsum(states["growth"]).tolist()

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> list[int]:
        """Return the length of the longest match in a smaller ``doc_id`` ending at each word."""
        get_transition = self._arcs.get
        n_symbols = len(self._symbols)
        link = self._link
        length = self._length
        owner = self._owner
        state, match_length, match_lengths = 0, 0, []
        for symbol in map(self._symbols.get, words):
            while symbol and state >= 0:
                target = get_transition(state * n_symbols + symbol)
                if target and owner[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                state = link[state]
                match_length = length[state]
            else:
                state, match_length = 0, 0
            match_lengths.append(match_length)
        return match_lengths


def maximal_spans(
    match_lengths: Sequence[int], min_words: int
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` for each maximal match of at least ``min_words`` words."""
    lengths = np.array([*match_lengths, 0])
    last_indices = np.flatnonzero(
        (lengths[:-1] >= min_words) & (lengths[1:] <= lengths[:-1])
    )
    return zip(
        (last_indices + 1 - lengths[last_indices]).tolist(),
        (last_indices + 1).tolist(),
        strict=True,
    )
