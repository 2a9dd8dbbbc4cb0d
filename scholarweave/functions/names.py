"""Normalize and parse personal names written in different formats."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    try_element_at,
    when,
)

# Separators that indicate a list of people: a semicolon, an "and", or commas around a full name.
_LIST_SEPARATOR = r"(?i);\s*\p{L}|\s(?:and|&)\s|,\s*+[^,\s]++\s++[^,\s][^,]*+,"
# Formatting that varies between catalogues: a trailing note such as "(ed.)", and spaces
# between Chinese characters.
_IGNORABLE_PATTERN = r"(?<=\s)\([^()]*+\)\s*+\z|(?<=\p{IsHan})[\s\p{Z}]++(?=\p{IsHan})"

# Map Latin, Greek and Cyrillic letters with diacritics to their base letters.
_LETTER_RANGES = (range(0xC0, 0x500), range(0x1E00, 0x2000))
_BASE_LETTERS = {
    letter: parts[0]
    for code_points in _LETTER_RANGES
    for letter in map(chr, code_points)
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and strip accents, both precomposed and combining."""
    folded = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(folded, r"\p{M}", "")


def tokenize_name(name: Column) -> Column:
    """Split a name into normalized words, reordering ``Family, Given`` to ``Given Family``.

    A list of authors has no single family name, so the whole list is returned as one token.
    """
    normalized = regexp_replace(fold_case_and_accents(name), _IGNORABLE_PATTERN, "")
    reordered = regexp_replace(normalized, r"\A([^,]*),([^,]*)\z", "$2 $1")
    words = regexp_extract_all(reordered, lit(r"\p{L}[\p{L}'-]*"), 0)
    return when(name.rlike(_LIST_SEPARATOR), array(array_join(words, " "))).otherwise(
        words
    )


def parse_name_parts(words: Column) -> list[Column]:
    """Return the ``family``, ``initial``, ``given`` and ``middle`` (initial) columns of a name.

    ``given`` is null unless it is written in full, and ``middle`` is null if absent. A single-word
    name, as is typical in Chinese, is treated as ``family`` and has an empty initial.
    """
    first_name = when(size(words) > 1, get(words, 0)).otherwise("")
    return [
        try_element_at(words, lit(-1)).alias("family"),
        left(first_name, lit(1)).alias("initial"),
        when(length(first_name) > 1, first_name).alias("given"),
        when(size(words) > 2, left(get(words, 1), lit(1))).alias("middle"),
    ]
