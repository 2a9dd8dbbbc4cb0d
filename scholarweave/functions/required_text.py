"""Extract the literal substrings that a regex requires, so that searches can prefilter names.

The result is a list of alternatives, each a list of literals. Every match contains all literals of
at least one alternative (cf. Cox, 2012). A pattern with no required literals yields a single empty
alternative.
"""

from __future__ import annotations

import string

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from scholarweave.functions.java_regex import RegexToken, tokenize_pattern

# Cap on the cross product of alternations. Any that would exceed it are treated as wildcards.
_MAX_ALTERNATIVES = 32
# Placeholder for unknown text. A space is safe because patterns never contain whitespace.
_GAP = " "
_LITERAL_PATTERN = regex.compile(
    r"(?P<chars>[^.^$])|\\(?P<chars>\W)|\[(?P<chars>\w{1,10})\]"
)
_OPTIONAL_QUANTIFIER = regex.compile(r"[?*]|\{0+[,}]")


def _literal_alternatives(token: RegexToken) -> list[str]:
    if token.text == r"\d":
        return list(string.digits)
    literal = _LITERAL_PATTERN.fullmatch(token.text)
    return list(literal["chars"]) if literal and "i" not in token.flags else [_GAP]


def _cross_concat(prefixes: list[str], suffixes: list[str]) -> list[str]:
    if (
        len(prefixes) > 1
        and len(suffixes) > 1
        and len(prefixes) * len(suffixes) > _MAX_ALTERNATIVES
    ):
        suffixes = [_GAP]
    return [prefix + suffix for prefix in prefixes for suffix in suffixes]


def alternatives(pattern: str) -> list[list[str]]:
    """Return the literal alternatives of a valid Java pattern with no uppercase or whitespace."""
    group_stack, completed, branch, last_atom = [], [], [""], [""]
    for token in tokenize_pattern(pattern):
        if token.repeats:
            last_atom = (
                [_GAP]
                if _OPTIONAL_QUANTIFIER.match(token.text)
                else [text + _GAP for text in last_atom]
            )
            continue
        branch, last_atom = _cross_concat(branch, last_atom), [""]
        if token.opens_group:
            group_stack.append((completed, branch, token.looks_around))
            completed, branch = [], [""]
        elif token.text == ")":
            group_branches, (completed, branch, is_lookaround) = (
                completed + branch,
                group_stack.pop(),
            )
            last_atom = [""] if is_lookaround else group_branches
        elif token.text == "|":
            completed, branch = completed + branch, [""]
        elif not token.sets_flags:
            last_atom = _literal_alternatives(token)
    completed += _cross_concat(branch, last_atom)
    literal_sets = {tuple(sorted(set(text.split(_GAP)) - {""})) for text in completed}
    return sorted(map(list, literal_sets)) if all(literal_sets) else [[]]


def _batch_alternatives(patterns: pa.Array) -> pa.Array:
    return pa.array(
        map(alternatives, patterns.to_pylist()), pa.list_(pa.list_(pa.string()))
    )


def required_text(pattern: Column) -> Column:
    """Apply ``alternatives`` as an Arrow UDF to a column of valid patterns."""
    return arrow_udf(_batch_alternatives, "array<array<string>>").asNondeterministic()(
        pattern
    )
