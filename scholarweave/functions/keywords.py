"""From typed keywords to the regular expression that a name must match.

Keywords are split at white space and must appear in order, with anything but a line break around
and between them. Case is ignored. Unless they are taken literally, keywords are Java regular
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, try_reflect, when

_SPACE = r"\p{IsWhite_Space}+"
_WORD = r"\P{IsWhite_Space}+"
_METACHARACTER = r"[\\^$.|?*+()\[\]{}]"
# The same without the dot. Keywords that lack these have a fixed length.
_OPERATOR = r"[\\^$|?*+()\[\]{}]"
# A keyword that ends like "c++" has no fixed length, but its first occurrence still ends first.
_TRAILING_PLUS_PLUS = rf"[a-zA-Z]\+\+(?!{_WORD})"


def query_to_regex(query: Column) -> Column:
    """The regular expression that a lower-cased name must match as a whole."""
    return lower(regexp_replace(concat(lit(" "), query, lit(" ")), _SPACE, ".*"))


def escape_query(query: Column) -> Column:
    """The query that finds these keywords exactly as they are typed."""
    return regexp_replace(query, _METACHARACTER, r"\\$0")


def is_plain_query(query: Column) -> Column:
    """Whether each keyword may take its first occurrence for good, so that nothing backtracks."""
    return ~regexp_replace(query, _TRAILING_PLUS_PLUS, "").rlike(_OPERATOR)


def _build_non_backtracking_regex(keywords: Column) -> Column:
    steps = regexp_replace(lower(keywords), _WORD, "(?>.*?$0)")
    return concat(regexp_replace(steps, _SPACE, ""), lit(".*"))


def keyword_pattern(query: Column, literal: bool = False) -> Column:
    """The anchored pattern for a lower-cased name, to be used with ``rlike``.

    That takes linear time if the query is literal or ``is_plain``. Any other can backtrack almost
    without end or overflow the stack, and belongs to ``linear_regex``.
    """
    if literal:
        body = _build_non_backtracking_regex(escape_query(query))
    else:
        body = when(
            is_plain_query(query), _build_non_backtracking_regex(query)
        ).otherwise(query_to_regex(query))
    # The ignored line break ends any comment that the query may have opened.
    return concat(lit(r"\A(?:"), body, lit("(?x)\n)\\z"))


def is_valid_query(query: Column) -> Column:
    """Whether the keywords form a regular expression, as decided by the engine that runs it."""
    compile_pattern = [lit("java.util.regex.Pattern"), lit("compile")]
    return try_reflect(*compile_pattern, query_to_regex(query)).isNotNull()
