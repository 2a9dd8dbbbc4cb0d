"""Parse lines, words and ids from user-entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract, regexp_extract_all, split

LINE_BREAK = r"\r\n|\r|\n"
WORD = r"[\p{L}']+"
TOKEN = WORD + "|!"


def lines(text: Column) -> Column:
    """Split text into untrimmed lines, including empty ones: k line breaks give k + 1 lines."""
    return split(text, LINE_BREAK)


def words(text: Column) -> Column:
    """Extract lowercased words, defined as runs of letters and apostrophes."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def tokens(text: Column) -> Column:
    """Extract lowercased words and exclamation marks."""
    return regexp_extract_all(lower(text), lit(TOKEN), 0)


def parse_id(text: Column) -> Column:
    """Parse ASCII digits, with optional sign and surrounding spaces, as a bigint; null if invalid."""
    return regexp_extract(text, r"\A *([+-]?[0-9]+) *\z", 1).try_cast("bigint")
