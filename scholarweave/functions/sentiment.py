"""Lexicon-based sentiment scoring (based on De Smedt and Daelemans, 2012).

Every lexicon word in a text is scored, except a modifier that directly precedes another lexicon
word. Such a modifier instead multiplies that word's score by its intensity. A negation before the
word or its modifier turns the multiplication into a division, and dampens and flips the polarity.
An exclamation mark after the word boosts it. A text's score is the mean of its word scores.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    crc32,
    from_json,
    get,
    greatest,
    least,
    lit,
    signum,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
)

from scholarweave.functions.reuse import let
from scholarweave.functions.text import tokens

NEGATIONS = ("no", "not", "never")
NEGATING_SUFFIX = "n't"
EXCLAMATION_FACTOR = 1.25
NEGATION_FACTOR = -0.5
# Round scores to this many decimal places so that values that cancel out give exactly zero.
DECIMALS = 12

ENTRY_FIELDS = ("polarity", "subjectivity", "intensity", "is_modifier")
_ENTRY_SCHEMA = "struct<polarity: double, subjectivity: double, intensity: double, is_modifier: boolean>"
_WORDS_PER_BUCKET = 4


def is_negation(token: Column) -> Column:
    """Return whether the token is a negation; false for null."""
    return coalesce(
        token.isin(*NEGATIONS) | token.endswith(NEGATING_SUFFIX), lit(False)
    )


@dataclass(frozen=True)
class Occurrence:
    """A lexicon word in a text, with accessors for tokens and lexicon entries by relative offset."""

    token: Callable[[int], Column]
    entry: Callable[[int], Column]

    def scores(self) -> Column:
        """Return whether the word is in the lexicon and does not just modify the next word."""
        entry = self.entry(0)
        return entry.isNotNull() & ~(entry["is_modifier"] & self.entry(1).isNotNull())

    def negated(self) -> Column:
        """Return whether a negation precedes the word or its modifier."""
        return is_negation(self.token(-1)) | (
            self._modified() & is_negation(self.token(-2))
        )

    def intensified(self, field: str) -> Column:
        """Return a field of the word's lexicon entry, scaled by its modifier's intensity."""
        value = self.entry(0)[field]
        intensity = self.entry(-1)["intensity"]
        unmodified = when(~self._modified(), value)
        return unmodified.when(self.negated(), value / intensity).otherwise(
            value * intensity
        )

    def _modified(self) -> Column:
        return self.entry(-1)["is_modifier"].eqNullSafe(True)


Measure = Callable[[Occurrence], Column]


def polarity(word: Occurrence) -> Column:
    """Return the word's polarity in context, from -1 to 1."""
    emphasis = when(word.token(1) == "!", EXCLAMATION_FACTOR).otherwise(1.0)
    score = clamp(word.intensified("polarity") * emphasis, -1.0, 1.0)
    return score * when(word.negated(), NEGATION_FACTOR).otherwise(1.0)


def subjectivity(word: Occurrence) -> Column:
    """Return the word's subjectivity in context, from 0 to 1."""
    return clamp(word.intensified("subjectivity"), 0.0, 1.0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return greatest(least(value, lit(high)), lit(low))


def text_score(mean: Column) -> Column:
    """Round a text's mean word score, treating null (no scored words) as zero."""
    return F.round(coalesce(mean, lit(0.0)), DECIMALS)


def sentiment_label(score: Column) -> Column:
    """Map the sign of a polarity to ``Negative``, ``Neutral`` or ``Positive``; null stays null."""
    labels = array(lit("Negative"), lit("Neutral"), lit("Positive"))
    return get(labels, signum(score).cast("int") + 1)


def score_text(
    text: Column, lookup: Callable[[Column], Column], measure: Measure
) -> Column:
    """Score a text in one expression. ``lookup`` maps a token to its lexicon entry or null."""

    def score_entries(words: Column, entries: Column) -> Column:
        def score_entry(entry: Column, index: Column) -> Column:
            word = Occurrence(
                lambda offset: get(words, index + offset),
                lambda offset: get(entries, index + offset) if offset else entry,
            )
            return when(word.scores(), measure(word))

        return array_compact(transform(entries, score_entry))

    def score_words(words: Column) -> Column:
        return let(
            transform(words, lookup), lambda entries: score_entries(words, entries)
        )

    def mean(scores: Column) -> Column:
        return try_divide(
            aggregate(scores, lit(0.0), lambda acc, x: acc + x), size(scores)
        )

    return when(text.isNotNull(), text_score(let(let(tokens(text), score_words), mean)))


def inline_lookup(lexicon: Sequence[Row]) -> Callable[[Column], Column]:
    """Build a lookup that embeds the lexicon in the query plan, avoiding joins, shuffles and state.

    Spark's map lookup is a linear scan, so the words are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(lexicon) // _WORDS_PER_BUCKET + 1)]
    for row in lexicon:
        bucket = buckets[zlib.crc32(row["word"].encode()) % len(buckets)]
        bucket[row["word"]] = {field: row[field] for field in ENTRY_FIELDS}
    hash_table = from_json(
        lit(json.dumps(buckets)), f"array<map<string, {_ENTRY_SCHEMA}>>"
    )

    def get_entry(word: Column) -> Column:
        bucket_index = (crc32(word.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(get(hash_table, bucket_index), word)

    return get_entry
