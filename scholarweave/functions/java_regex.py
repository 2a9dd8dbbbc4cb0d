"""Tokenize lowercase Java regular expressions and translate them to ``regex`` module syntax.

Java's matcher recurses on every iteration of a repeated group, so a long name can overflow the
stack and kill the executor. The ``regex`` module keeps that state on the heap. Its syntax is nearly
identical; dots, anchors, character classes and a few escapes are rewritten to keep Java semantics.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

# Java's line terminators and predefined character classes.
LINE_BREAKS = "\n\r\x85\u2028\u2029"
_ESCAPE_TRANSLATIONS = {
    r"\d": "[0-9]",
    r"\w": "[a-zA-Z0-9_]",
    r"\s": r"[ \t-\r]",
    r"\h": r"[ \t\xa0\u1680\u180e\u2000-\u200a\u202f\u205f\u3000]",
    r"\v": r"[\n-\r\x85\u2028\u2029]",
    r"\e": r"\x1b",
    r"\z": r"\Z",
}
_ESCAPE = r"\\(?:[xp]\{[^}]*\}|x..|u....|k<\w+>|0[0-3]?[0-7]{1,2}|[1-9][0-9]*|[cp].|.)"
_CHAR_CLASS = rf"(?P<class>\[\^?\]?(?:{_ESCAPE}|(?&class)|[^\]])*+\])"
_COUNTED_QUANTIFIER = r"\{[0-9,]+\}[?+]?"
_FLAGS = r"\(\?(?P<on>[a-z]*)-?(?P<off>[a-z]*)(?P<scope>[:)])"
_GROUP_OPEN = r"\((?:\?(?:<\w+>|<?[=!]|>))?"
# A counted quantifier after one of these operators has nothing to repeat. Java silently ignores it.
_OPERATOR = rf"(?P<operator>{_FLAGS}|{_GROUP_OPEN}|\||[?*+][?+]?|{_COUNTED_QUANTIFIER})(?:{_COUNTED_QUANTIFIER})*"
_TOKEN_PATTERN = regex.compile(f"{_ESCAPE}|{_CHAR_CLASS}|{_OPERATOR}|.", regex.DOTALL)
_CLASS_ESCAPE_PATTERN = regex.compile(rf"{_ESCAPE}|[|~:]|(?<=-)-", regex.DOTALL)


def _translate_escape(token: str) -> str:
    if token.startswith(r"\x{"):
        return rf"\U{int(token[3:-1], 16):08x}"
    if token.startswith(r"\0"):
        return rf"\U{int(token[1:], 8):08x}"
    if token.startswith(r"\c"):
        return rf"\U{ord(token[2]) ^ 64:08x}"
    if token.startswith(r"\k"):
        return rf"\g{token[2:]}"
    return (
        _ESCAPE_TRANSLATIONS.get(token, token)
        if token.startswith("\\")
        else f"\\{token}"
    )


def _translate_dot_or_anchor(token: str, flags: set[str]) -> str:
    terminators, outside_crlf = (
        (r"\n", "") if "d" in flags else (LINE_BREAKS, r"(?!(?<=\r)\n)")
    )
    final_terminator = r"\n" if "d" in flags else rf"\r\n|[{terminators}]"
    if token == ".":
        return "(?s:.)" if "s" in flags else f"[^{terminators}]"
    if token == "^":
        return (
            rf"(?:(?<![^{terminators}])(?!\Z){outside_crlf})"
            if "m" in flags
            else r"(?:\A)"
        )
    lookahead = (
        rf"[{terminators}]|\Z" if "m" in flags else rf"(?:{final_terminator})?\Z"
    )
    return f"(?:(?={lookahead}){outside_crlf})"


class RegexToken(NamedTuple):
    """A single character, character class, anchor or operator, with the flags active after it."""

    text: str
    translated: str
    flags: set[str]

    @property
    def sets_flags(self) -> bool:
        return self.text.startswith("(") and self.text.endswith(")")

    @property
    def opens_group(self) -> bool:
        return self.text.startswith("(") and not self.sets_flags

    @property
    def looks_around(self) -> bool:
        return self.opens_group and self.text.endswith(("=", "!"))

    @property
    def repeats(self) -> bool:
        return self.text.startswith(tuple("?*+{"))


def tokenize_pattern(pattern: str) -> Iterator[RegexToken]:
    """Yield the tokens of a valid Java pattern that has no uppercase letters or whitespace."""
    flag_stack = [set()]
    for match in _TOKEN_PATTERN.finditer(pattern):
        token = text = match["operator"] or match[0]
        flags = flag_stack[-1]
        if token == "#" and "x" in flags:
            break
        if match["scope"]:
            flags = (flags | set(match["on"])) - set(match["off"])
            flag_stack[-1:] = (
                [flag_stack[-1], flags] if match["scope"] == ":" else [flags]
            )
            token = f"(?{'i-f' if 'i' in flags else '-i'}{match['scope']}"
        elif match["class"]:
            token = _CLASS_ESCAPE_PATTERN.sub(lambda m: _translate_escape(m[0]), token)
        elif token.startswith("\\"):
            token = _translate_escape(token)
        elif token in (".", "^", "$"):
            token = _translate_dot_or_anchor(token, flags)
        elif token.startswith("("):
            flag_stack.append(flags)
        elif token == ")":
            flag_stack.pop()
        yield RegexToken(text, token, flags)


def compile_pattern(pattern: str) -> regex.Pattern:
    """Compile a pattern accepted by ``tokenize_pattern``. Backtracking may take superlinear time."""
    try:
        return regex.compile(
            "(?V1)" + "".join(token.translated for token in tokenize_pattern(pattern))
        )
    except (regex.error, RecursionError):
        # Java allows a backreference to a nonexistent group, which never matches.
        return regex.compile("(?!)")
