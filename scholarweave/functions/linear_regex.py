"""Match Java regular expressions in linear time using Arrow's RE2 kernel.

RE2 does not support lookarounds, backreferences, possessive quantifiers or atomic groups, and its
``$`` and ``\\b`` only agree with Java's on single-line ASCII text. These constructs are relaxed to
match a superset. RE2 then acts as a prefilter, and only the texts that pass it are verified with a
backtracking matcher.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from scholarweave.functions.java_regex import (
    LINE_BREAKS,
    RegexToken,
    compile_pattern,
    tokenize_pattern,
)

_EMPTY = "(?:)"
_ANYTHING = "(?s:.*)"
_NOTHING = r"[^\x00-\x{10ffff}]"
_BACK_REFERENCE = regex.compile(r"\\[k1-9]")


def _translate_anchor(token: RegexToken, alphabet: str) -> str | None:
    """Return the RE2 equivalent of an anchor for texts over this alphabet, or None if none exists."""
    if token.text == "^":
        return None if "m" in token.flags else r"\A"
    if token.text == "$":
        return r"\z" if set(LINE_BREAKS).isdisjoint(alphabet) else None
    return token.text if token.text == r"\z" or alphabet.isascii() else None


def _to_char_class(token: RegexToken, alphabet: str) -> str:
    """Build a character class from the characters in the alphabet that the token matches."""
    matched_chars = regex.findall(
        f"(?V1{'i' * ('i' in token.flags)}-f){token.translated}", alphabet
    )
    return (
        f"[{''.join(map(_hex_escape, matched_chars))}]" if matched_chars else _NOTHING
    )


def _hex_escape(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def to_re2(pattern: str, alphabet: str) -> tuple[str, bool]:
    """Translate a Java pattern to RE2 for texts over the given alphabet.

    Returns the RE2 pattern, which has no false negatives, and whether the translation is exact.
    """
    parts, closing_stack, is_exact = [], [], True
    for token in tokenize_pattern(pattern):
        if token.opens_group:
            parts.append("(?:(?:" if token.looks_around else "(?:")
            closing_stack.append("){0})" if token.looks_around else ")")
            is_exact &= not token.looks_around and token.text != "(?>"
        elif token.text in ("|", ")"):
            parts.append(closing_stack.pop() if token.text == ")" else "|")
        elif token.repeats:
            parts.append(token.text[0] + token.text[1:].rstrip("?+"))
            is_exact &= not token.text[1:].endswith("+")
        elif token.text in ("^", "$", r"\b", r"\z"):
            anchor = _translate_anchor(token, alphabet)
            parts.append(f"(?:{anchor})" if anchor else _EMPTY)
            is_exact &= anchor is not None
        elif _BACK_REFERENCE.match(token.text):
            parts.append(_ANYTHING)
            is_exact = False
        elif not token.sets_flags:
            parts.append(_to_char_class(token, alphabet))
    return rf"\A(?:{''.join(parts)})\z", is_exact


def _match_one_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    text_list = texts.to_pylist()
    try:
        prefilter, is_exact = to_re2(pattern, "".join(set("".join(text_list))))
        mask = pc.match_substring_regex(texts, prefilter).to_numpy(False, writable=True)
    except (pa.ArrowInvalid, regex.error):
        # RE2 rejects repetition counts above 1000.
        mask, is_exact = np.ones(len(texts), bool), False
    if not is_exact and mask.any():
        fullmatch = compile_pattern(pattern).fullmatch
        mask[mask] = [fullmatch(text_list[i]) is not None for i in np.flatnonzero(mask)]
    return mask


def match_all(texts: pa.Array, patterns: pa.Array) -> pa.Array:
    """Return whether each text fully matches its corresponding pattern; false if either is null."""
    group_keys = {
        "pattern": patterns,
        "ascii": pc.string_is_ascii(texts),
        "broken": pc.match_substring_regex(texts, f"[{LINE_BREAKS}]"),
    }
    rows = pa.table(group_keys | {"row": np.arange(len(texts))}).drop_null()
    groups = rows.group_by(list(group_keys), use_threads=False).aggregate(
        [("row", "list")]
    )
    mask = np.zeros(len(texts), bool)
    for pattern, indices in zip(
        groups["pattern"].to_pylist(), groups["row_list"], strict=True
    ):
        mask[indices.values.to_numpy()] = _match_one_pattern(
            texts.take(indices.values), pattern
        )
    return pa.array(mask)


def regex_full_match(text: Column, pattern: Column) -> Column:
    """Apply ``match_all`` as an Arrow UDF to valid Java patterns with no uppercase or whitespace."""
    return arrow_udf(match_all, "boolean").asNondeterministic()(text, pattern)
