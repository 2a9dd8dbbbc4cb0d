"""Parse a web page into text blocks within a tree of scored containers.

A boilerplate-like class or id lowers a container's score but never excludes it. Within the selected
container, such an element is removed only if its content or position also indicates boilerplate.

Pages are parsed in a single pass, in linear time and without recursion, even with malformed markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence

from scholarweave.llm.html_elements import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    NAMED,
    Element,
    parse_element,
)

# HTML tag categories.
_RAW_TEXT_TAGS = "script style title textarea noscript noembed noframes iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select".split())
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# The fraction of a container's text score that propagates to its parent.
_SCORE_PROPAGATION_FACTOR = 0.6
_HEADLINE_BONUS = 2.0
# Text weights for each boilerplate level, for headings, and for short snippets without a heading.
_WEIGHT_BY_BOILERPLATE_LEVEL = (1.0, 0.05, 0.015)
_HEADING_WEIGHT = _SCRAP_WORTH = 0.02
_SHORT_CHARS = 200
# A container with this much text besides the headline does not pass the headline bonus to its parent.
_ARTICLE_CHARS = 400
# A list or container with _LIST_LINKS links and the minimum link density may be a menu. With
# _MENU_LINKS links, all of them internal, it is treated as a menu regardless of position.
_LIST_LINKS, _MENU_LINKS = 3, 5
_LINK_LIST_MIN_DENSITY = 0.8

_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)"
    r"""|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_PROSE_PATTERN = re.compile(r"[.!?。](?:\s|\Z)|.{80}")
# Code points have at most seven digits, and Python refuses to parse integers with thousands of digits.
_PADDED_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Page:
    """A parsed HTML page."""

    def __init__(self, markup: str):
        self._root = Element("body", None, "body")
        self._elements = [self._root]
        # Text fragments with their elements; None marks a block boundary.
        self._pieces: list[tuple[Element, str] | None] = []
        self._read(markup)
        self._add_up()
        self._scores = self._score_containers()

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if there is no candidate text."""
        best = max(self._scores, key=self._scores.get)
        segments = [
            e.step
            for e in _self_and_ancestors(best)
            if e.tag in CONTAINER_TAGS or e is self._root
        ]
        return "/".join(reversed(segments)) if self._scores[best] else None

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Return the text at the first path that has any, falling back to the best container."""
        for path in paths:
            if text := self._text_in(self._at(path)):
                return text
        fallback_path = self.best_path()
        return self._text_in(self._at(fallback_path)) if fallback_path else ""

    def _read(self, markup: str) -> None:
        # One entry per open block: the block followed by its open inline elements, and their tag counts.
        block_stack = [([self._root], Counter())]
        open_block_counts, cursor = Counter(), 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > cursor:
                self._add_text(block_stack[-1][0][-1], markup[cursor : match.start()])
            cursor = match.end()
            tag = (match["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if tag in BLOCK_TAGS or tag == "br":
                self._pieces.append(None)
            if tag not in BLOCK_TAGS:
                self._inline_tag(tag, match, *block_stack[-1])
            elif match["end"]:
                target_count = open_block_counts[tag] - 1
                while open_block_counts[tag] > target_count >= 0:
                    open_block_counts[block_stack.pop()[0][0].tag] -= 1
            else:
                while (
                    top_tag := block_stack[-1][0][0].tag
                ) == "p" or top_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    open_block_counts[top_tag] -= 1
                    block_stack.pop()
                if tag not in _VOID_TAGS:
                    block_stack.append(
                        ([self._open(tag, match, block_stack[-1][0][-1])], Counter())
                    )
                    open_block_counts[tag] += 1
        self._add_text(block_stack[-1][0][-1], markup[cursor:])

    def _open(self, tag: str, match: re.Match, parent: Element) -> Element:
        self._elements.append(
            parse_element(tag, match["rest"], parent, len(self._pieces))
        )
        return self._elements[-1]

    def _inline_tag(
        self,
        tag: str,
        match: re.Match,
        open_elements: list[Element],
        tag_counts: Counter,
    ) -> None:
        if match["end"] or tag == "a":
            target_count = tag_counts[tag] - 1
            while tag_counts[tag] > target_count >= 0:
                tag_counts[open_elements.pop().tag] -= 1
        if match["end"]:
            return
        open_elements[-1].controls += (
            tag in _FORM_CONTROL_TAGS and "hidden" not in match["rest"]
        )
        if tag not in _VOID_TAGS and not match["rest"].endswith("/"):
            open_elements.append(self._open(tag, match, open_elements[-1]))
            tag_counts[tag] += 1

    def _add_text(self, element: Element, text: str) -> None:
        self._pieces.append((element, text))
        num_chars = len(text.strip())
        element.chars += num_chars
        if element.in_link:
            element.link_chars += num_chars
        else:
            element.points += num_chars * (_HEADING_WEIGHT if element.in_heading else 1)

    def _add_up(self) -> None:
        """Aggregate element statistics bottom-up. Boilerplate elements contribute nothing to their parents."""
        seen_segments = set()
        for element in reversed(self._elements[1:]):
            if element.furniture:
                continue
            parent, tag = element.parent, element.tag
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.outbound_links += element.outbound_links
            parent.controls += element.controls
            is_standalone = tag in CONTAINER_TAGS and tag != "section"
            weight = _WEIGHT_BY_BOILERPLATE_LEVEL[element.doubt] * (
                _SCORE_PROPAGATION_FACTOR if is_standalone else 1
            )
            parent.points += weight * element.points

            element.has_heading |= tag == element.in_heading
            element.has_headline |= tag == "h1" and element.points > 0
            # A headline in suspected boilerplate is the site name, unless that element belongs to an article.
            belongs_to_article = element.in_article or (
                element.doubt == NAMED and element.bonus > 1
            )
            if not element.doubt or belongs_to_article:
                is_full_article = tag in CONTAINER_TAGS and element.step != "section"
                is_full_article = is_full_article and element.points >= _ARTICLE_CHARS
                parent.has_heading |= element.has_heading
                parent.has_headline |= element.has_headline and not is_full_article
            parent.has_items |= element.has_items or tag == "article"
            if is_standalone or (tag == "li" and element.words):
                parent.has_items |= (parent, element.step) in seen_segments
                seen_segments.add((parent, element.step))

    def _score_containers(self) -> dict[Element, float]:
        """Score each container outside boilerplate by how likely it is to be the article."""
        weights, scores = {self._root: 1.0}, {}
        for element in [*self._elements[1:], self._root]:
            if element.parent in weights and not element.furniture:
                weights[element] = (
                    weights[element.parent]
                    * _WEIGHT_BY_BOILERPLATE_LEVEL[element.doubt]
                )
            if element in weights and (
                element.tag in CONTAINER_TAGS or element is self._root
            ):
                is_snippet = element.points < _SHORT_CHARS and not element.has_heading
                structure_factor = (
                    _HEADLINE_BONUS
                    if element.has_headline
                    else _SCRAP_WORTH if is_snippet else 1
                )
                scores[element] = (
                    weights[element] * element.points * element.bonus * structure_factor
                )
        return scores

    def _at(self, path: str) -> list[Element]:
        """Return the containers that match ``path``.

        Matches without a class or id may be unrelated, so only the highest-scoring one is returned.
        """
        segments = path.split("/")
        matched_depths = {self._root: 1}
        matches = [self._root] if len(segments) == 1 else []
        for element in self._elements[1:]:
            parent_depth = matched_depths.get(element.parent, len(segments))
            if parent_depth == len(segments) or element.furniture:
                continue
            if element.tag not in CONTAINER_TAGS:
                matched_depths[element] = parent_depth
            elif element.step == segments[parent_depth]:
                matched_depths[element] = parent_depth + 1
                if parent_depth + 1 == len(segments):
                    matches.append(element)
        if matches and "." not in segments[-1]:
            return [max(matches, key=self._scores.get)]
        return matches

    def _text_in(self, containers: list[Element]) -> str:
        # Map each element in the subtrees to its cumulative boilerplate level from the container down.
        included = {container: container.doubt for container in containers}
        for element in self._elements:
            if element.parent in included and not element.furniture:
                included[element] = included[element.parent] + element.doubt
        if any(element.doubt or _is_link_list(element) for element in included):
            included = self._without_furniture(included)
        blocks, current_block = [], []
        for fragment in [*self._pieces, None]:
            if fragment is None:
                blocks.append(" ".join("".join(current_block).split()))
                current_block = []
            elif fragment[0] in included:
                current_block.append(
                    html.unescape(_PADDED_CHAR_REF_PATTERN.sub(r"&#\1", fragment[1]))
                )
        return "\n".join(filter(None, blocks))

    def _without_furniture(
        self, boilerplate_levels: dict[Element, int]
    ) -> set[Element]:
        """Return the elements that remain after removing boilerplate.

        The article body is the prose with the lowest boilerplate level. Elements that contain its
        first fragment or its headline are always retained.
        """
        fragments = (
            (pos, *fragment) for pos, fragment in enumerate(self._pieces) if fragment
        )
        texts = [
            (pos, e, text)
            for pos, e, text in fragments
            if e in boilerplate_levels and text.strip()
        ]

        def rank_fragment(element: Element, text: str) -> tuple:
            is_link_or_heading = element.in_link or bool(element.in_heading)
            return (
                is_link_or_heading,
                not _PROSE_PATTERN.search(text.strip()),
                boilerplate_levels[element],
            )

        best_rank = min((rank_fragment(e, text) for _, e, text in texts), default=None)
        body = [
            (pos, e) for pos, e, text in texts if rank_fragment(e, text) == best_rank
        ]
        if not body:
            return set()
        (start, first_element), (end, _) = body[0], body[-1]
        headings = [e for pos, e, _ in texts if pos < start and e.in_heading]
        headline = min(
            headings,
            key=lambda e: (e.in_heading != "h1", boilerplate_levels[e]),
            default=first_element,
        )
        if (
            boilerplate_levels[headline] > boilerplate_levels[first_element]
            and headline.in_heading != "h1"
        ):
            headline = first_element
        start = start if headline is first_element else headline.place
        protected = {
            *_self_and_ancestors(first_element),
            *_self_and_ancestors(headline),
        }
        retained = set()
        body_signatures = {
            (e.tag, e.words)
            for e in _self_and_ancestors(first_element)
            if e.doubt and e.words
        }
        for element in boilerplate_levels:
            if element.parent in retained or element.parent not in boilerplate_levels:
                is_protected = (
                    element in protected
                    or (element.tag, element.words) in body_signatures
                )
                if is_protected or not _is_boilerplate(
                    element, start, end, self._root in boilerplate_levels
                ):
                    retained.add(element)
        return retained


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_link_list(element: Element) -> bool:
    return (
        element.links >= _LIST_LINKS
        and element.tag in ("ul", "ol", "div", "td")
        and element.link_chars >= _LINK_LIST_MIN_DENSITY * element.chars
    )


def _is_boilerplate(
    element: Element, start: int, end: int, is_whole_page: bool
) -> bool:
    """Return whether two signals indicate boilerplate, given an article spanning ``start`` to ``end``."""
    is_before = element.place < start
    is_after = element.place > end
    if not element.doubt:
        is_menu = element.links >= _MENU_LINKS or (is_after and is_whole_page)
        return _is_link_list(element) and (
            is_before or (is_menu and not element.outbound_links)
        )
    is_mostly_links = 2 * element.link_chars >= element.chars
    if is_before or is_mostly_links or element.chars < _SHORT_CHARS * element.controls:
        return True
    is_snippet = element.chars < _SHORT_CHARS and not element.has_heading
    is_trailing = is_after and element.doubt == NAMED
    return element.sounds_like_furniture and (
        is_snippet or is_trailing or element.has_items
    )
