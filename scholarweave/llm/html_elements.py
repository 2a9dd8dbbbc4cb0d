"""Parse HTML elements and classify them by tag, role, class and id.

Tags and roles such as ``nav`` mark an element as definite boilerplate, never part of an article. A
class or id is only a weak signal, since ``comments-open`` may well appear on the article itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# HTML tag categories.
CONTAINER_TAGS = frozenset("article main section div td center form".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)

# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disclaimer disqus feedback gdpr login "
    "modal newsletter notice pager pagination popup promo recommended related replies reply "
    "respond responses share sharing signup social sponsor sponsored subscribe trending".split()
)
# These also indicate boilerplate, but appear just as often on wrappers around the article.
_LAYOUT_WORDS = frozenset(
    "alert aside banner discussion foot footer form header legal masthead menu nav navbar "
    "navigation rail side sidebar toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Matches the part of a class name that describes the page's state or topic rather than the element.
_STATE_MODIFIER_PATTERN = re.compile(r"(?:^(?:is|tag|category)|\b(?:has|with|no))-.*")

# Boilerplate levels: a class or id contains a keyword, or the first class or the id ends with one.
HINTED, NAMED = 1, 2
_ARTICLE_BONUS = 4.0
_CONTENT_BONUS = 1.5

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element, with subtree statistics that are filled in once the page is parsed."""

    tag: str
    parent: Element | None
    # Path segment: the tag plus its first class or its id, with digits removed.
    step: str
    # The number of text fragments that precede the element.
    place: int = 0
    words: frozenset[str] = frozenset()
    furniture: bool = False
    doubt: int = 0
    bonus: float = 1.0
    in_link: bool = False
    in_article: bool = False
    in_heading: str = ""

    chars: int = 0
    link_chars: int = 0
    links: int = 0
    outbound_links: int = 0
    controls: int = 0
    points: float = 0.0
    has_heading: bool = False
    has_headline: bool = False
    # Whether it contains an article, or sibling containers with the same path segment.
    has_items: bool = False

    @property
    def sounds_like_furniture(self) -> bool:
        """Whether the class or id suggests boilerplate rather than just a layout wrapper."""
        return self.doubt == NAMED or not self.words.isdisjoint(_BOILERPLATE_WORDS)


def parse_element(
    tag: str, raw_attributes: str, parent: Element, position: int
) -> Element:
    """Build an element from a start tag and its raw attribute string."""
    element = Element(tag, parent, tag, position, furniture=tag in _BOILERPLATE_TAGS)
    element.in_link, element.in_article = (
        parent.in_link,
        parent.in_article or tag == "article",
    )
    element.in_heading = (
        tag if tag in HEADING_TAGS else "" if tag in BLOCK_TAGS else parent.in_heading
    )
    if tag in ("article", "main"):
        element.bonus = _ARTICLE_BONUS if tag == "article" else _CONTENT_BONUS
    elif tag == "form" or (tag == "header" and not parent.in_article):
        element.doubt = HINTED if tag == "form" else NAMED
    if not raw_attributes:
        return element
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    classes, ids = (
        _tokenize_attribute(attributes.get(attribute, ""))
        for attribute in ("class", "id")
    )
    if names := classes + ids:
        element.step, element.words = f"{tag}.{'-'.join(names[0])}", frozenset().union(
            *names
        )
        element.doubt = max(element.doubt, _boilerplate_level(tag, classes, ids))
    element.furniture |= (
        attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    if attributes.get("role") == "main" or not element.words.isdisjoint(_CONTENT_WORDS):
        element.bonus = max(element.bonus, _CONTENT_BONUS)
    if tag == "a" and "href" in attributes:
        element.in_link, element.links = True, 1
        element.outbound_links = int("//" in attributes["href"])
    return element


def _tokenize_attribute(attribute: str) -> list[list[str]]:
    names = (
        re.findall("[a-z]+", _STATE_MODIFIER_PATTERN.sub("", name))
        for name in attribute.split()
    )
    return [words for words in names if words]


def _boilerplate_level(tag: str, classes: list[list[str]], ids: list[list[str]]) -> int:
    """Return the boilerplate level (0, ``HINTED`` or ``NAMED``) implied by the classes and ids.

    The last word of a name identifies the element: compare "cookie notice" with "cookie recipe".
    Names on headings and inline elements describe topic or styling instead, as do most ids.
    """
    if tag not in BLOCK_TAGS or tag in HEADING_TAGS:
        return 0
    keywords = _BOILERPLATE_WORDS | _LAYOUT_WORDS
    if any(words[-1] in keywords for words in classes[:1] + ids):
        return NAMED
    candidate_names = (
        [] if tag in ("article", "main") else classes + ids if tag == "div" else classes
    )
    return (
        HINTED if any(keywords.intersection(words) for words in candidate_names) else 0
    )
