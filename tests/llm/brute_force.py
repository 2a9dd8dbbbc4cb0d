"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations, groupby
from operator import eq
from os.path import commonprefix

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql).arrow())


def words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    repeated = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeated for offset in range(8)}),
    )


def shingles(text: str | None, width: int = 5) -> set[str]:
    tokens = words(text, lower=True)
    return (
        set(map(" ".join, sliding_windows(tokens, min(width, len(tokens)))))
        if tokens
        else set()
    )


def duplicate_groups(
    texts: Mapping[int, str | None],
    width: int = 5,
    threshold: Fraction = Fraction(3, 4),
) -> list[tuple[int, int, int]]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * len(sets[left] | sets[right]):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sorted(sets)
    ]


def words_after_dedup(
    texts: Mapping[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(tokens, width))
            if ngram in seen
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        deduplicated[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
        seen.update(sliding_windows(tokens, width))
    return deduplicated


def neighbours(
    vectors: Mapping[int, list | None], query_ids: Iterable[int], k: int
) -> list:
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    results = []
    for query_id in sorted(valid_vectors.keys() & set(query_ids)):
        scored = []
        for vec_id, vector in valid_vectors.items():
            if vec_id != query_id and len(vector) == len(valid_vectors[query_id]):
                score = 0.0
                for a, b in zip(valid_vectors[query_id], vector, strict=True):
                    score += a * b
                scored.append((-score, vec_id))
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results


def mixing_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped, budget = {}, sum(sizes.values())
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            budget -= capped[source]
            del weights[source]


class SuffixTree:
    """Suffix tree language model backed by tuple-keyed dicts. None marks a text boundary."""

    def __init__(self, texts: Iterable[str | None], depth: int, min_count: int):
        self.depth = depth
        self.follows = defaultdict(Counter)
        for text in texts:
            for history, token in self._steps(text):
                for start in range(len(history) + 1):
                    self.follows[history[start:]][token] += 1
        self.totals = {
            context: tokens.total() for context, tokens in self.follows.items()
        }
        self.totals.setdefault((), 0)
        frequent = (
            context for context, n in self.totals.items() if context and n >= min_count
        )
        selected = [
            context for context in frequent if self._divergence(context) >= 0.01
        ]
        self.retained = {
            context[start:] for context in selected for start in range(len(context))
        }

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        in_vocab = []
        unigram_log_prob = 0.0
        log_prob = 0.0
        for context, token in self._steps(text):
            while context and context not in self.retained:
                context = context[1:]
            in_vocab.append(token in self.follows[()])
            unigram_log_prob += math.log10(self._probability((), token))
            log_prob += math.log10(self._probability(context, token))
        return len(in_vocab), sum(in_vocab), unigram_log_prob, log_prob

    def _steps(self, text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = (None, *words(text, lower=True), None)
        return [
            (tokens[max(0, i - self.depth) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def _probability(
        self, context: tuple, token: str | None, held_out: int = 0
    ) -> float:
        count = self.follows[context][token] - held_out
        n_distinct = len(self.follows[context])
        if not context:
            return (count + 1) / (self.totals[()] + n_distinct + 1)
        n_distinct -= held_out and not count
        backoff_prob = self._probability(context[1:], token, held_out)
        return (count + n_distinct * backoff_prob) / (
            self.totals[context] - held_out + n_distinct
        )

    def _divergence(self, context: tuple) -> float:
        def log_ratio(token: str | None) -> float:
            prob, parent_prob = (
                self._probability(c, token, 1) for c in (context, context[1:])
            )
            return math.log(prob / parent_prob)

        gains = (
            count * log_ratio(token) for token, count in self.follows[context].items()
        )
        return sum(gains) / self.totals[context]


def periodic_runs(
    tokens: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return ``(start, length, period)`` for each run by testing every period at every position."""
    periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(eq, tokens, tokens[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, count + period), period)
            start += count
    runs = ((start, length, period) for (start, length), period in periods.items())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(tokens: list[str], runs: Iterable[tuple]) -> list[str]:
    removed = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [token for i, token in enumerate(tokens) if i not in removed]


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def spelling_groups(
    runs: Iterable[str], min_length: int = 7, min_count: int = 2
) -> list[tuple]:
    """Return ``(word, form, root, n, n_near, form_n)`` rows.

    Words one edit apart share their first or second half, so halves serve as blocking keys.
    """
    counts = {
        w: n
        for w, n in Counter(runs).items()
        if len(w) >= min_length and n >= min_count
    }
    blocks = defaultdict(list)
    variants = defaultdict(set)
    for word in counts:
        for size in {len(word) // 2, (len(word) - 1) // 2}:
            blocks[word[:size], None].append(word)
            blocks[None, word[len(word) - size :]].append(word)
    for candidates in blocks.values():
        for left, right in combinations(candidates, 2):
            if is_one_edit_apart(left, right):
                variants[left].add(right)
                variants[right].add(left)
    best = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in variants.items()
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(variants[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-z\u00c0-\u00ff]+", (text or "").encode().lower().decode())


def boilerplate_removal_counts(rows: list[dict]) -> dict[int, tuple[int, int]]:
    """Count the lines and characters the default quality rules remove, keyed by document id."""

    def normalise_lines(row: dict) -> list[tuple[tuple, int]]:
        lines = filter(
            None, ("".join(words(line)) for line in (row["text"] or "").split("\n"))
        )
        return [
            ((row["source"], re.sub("[0-9]+", "0", line.lower())), len(line))
            for line in lines
        ]

    distinct = {
        (row["source"], row["text"]): row for row in rows if normalise_lines(row)
    }
    source_sizes = Counter(source for source, _ in distinct)
    doc_freq = Counter(
        key for row in distinct.values() for key in dict(normalise_lines(row))
    )
    frequent = {
        key for key, n in doc_freq.items() if n > max(10, 0.005 * source_sizes[key[0]])
    }
    removed = {
        row["doc_id"]: [n for key, n in normalise_lines(row) if key in frequent]
        for row in rows
    }
    return {doc_id: (len(lengths), sum(lengths)) for doc_id, lengths in removed.items()}
