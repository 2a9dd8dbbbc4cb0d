"""Tests for main text extraction from web pages. All pages and hosts are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarweave.llm import queries
from scholarweave.llm.html_extraction import find_consensus_paths, extract_main_text
from scholarweave.llm.html_page import Page
from tests.comparing import sorted_rows
from tests.llm import brute_force, corpora

ARTICLE_HTML = "<h1>Tides</h1><p>The sea rises twice a day.</p><p>So <a href=/m>the moon</a> wills it.</p>"
BODY = ARTICLE_HTML.removeprefix("<h1>Tides</h1>")
LESSER_STORY = ARTICLE_HTML.replace("h1>", "h2>")
ARTICLE_TEXT = "Tides\nThe sea rises twice a day.\nSo the moon wills it."
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
COMMENTS_HTML = (
    "<p>What a long and very thoughtful remark this is, much longer than the story.</p>"
    * 4
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>Home</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENTS_HTML}</aside></main><footer>{COMMENTS_HTML}</footer>",
    "no container": f"<header><div><h1>Site</h1></div><p>Our motto</p></header>{ARTICLE_HTML}",
    "classes": f'<div id="cookie-bar">{COMMENTS_HTML}</div><div class="wrap has-sidebar">'
    f'<div class="post-7">{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div></div>',
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section id=comments><article>{COMMENTS_HTML}</article>",
    "furniture inside": f'<article><div class="ad">Buy</div>{ARTICLE_HTML}<form>Join <input></form>'
    f'<span hidden>No</span><p style="display: none">No<ul>{NAV_LINKS_HTML}</ul></article>',
    "misleading wrapper": f'<div class="site comments-open"><article>{ARTICLE_HTML}</article>'
    f"<div class=comments>{COMMENTS_HTML}</div></div>",
    "misleading article": f'<article class="post social-enabled">{ARTICLE_HTML}<p class=share>Share',
    "misleading page state": f"<div class=cookie-pending><div class=cookie><h1>Cookies</h1>"
    f"{COMMENTS_HTML}</div><main>{ARTICLE_HTML}</main></div>",
    "teasers": f"<div class=related><article><h1>Other</h1>{COMMENTS_HTML}</article></div><div>{ARTICLE_HTML}",
    "one form around all": f"<form><div class=menu>Home</div><div>{ARTICLE_HTML}</div></form>",
    "headline apart": "<article><header><h1>Tides</h1></header><div class=body>" + BODY,
    "scripts": f'<title>No</title><script>"</p><p>no"</script><!--<p>no--><STYLE>p</STYLE>{ARTICLE_HTML}',
    "state on the article": f'<main><article class="post comments-open">{ARTICLE_HTML}</article></main>',
    "wrapper with a sidebar": f"<div class=content-sidebar-wrap><div>{LESSER_STORY}</div>"
    f"<div class=sidebar>{COMMENTS_HTML}</div></div><div>Imprint</div>",
    "form without a headline": f"<form><input name=q><div>{LESSER_STORY}</div></form>",
    "body in a widget": f"<article><h1>Tides</h1><div class=elementor-widget-container>{BODY}",
    "body in several widgets": "<article><h1>Tides</h1>"
    + BODY.replace("<p>", "<div class=widget><p>").replace("</p>", "</div>"),
    "topic as a class": f'<h1>Site</h1><article class="recipe cookie">{LESSER_STORY}</article>',
    "topic in the only class": f"<h1>Site</h1><article class=cookie-recipe>{LESSER_STORY}",
    "notices around the body": f"<div id=cookie-bar>{COMMENTS_HTML}</div><h1>Tides</h1>"
    f"<div class=ad-slot><p>Buy this now.</div>{BODY}<div class=comments><h3>Replies</h3>{COMMENTS_HTML}",
    "listed comments": f"<article>{ARTICLE_HTML}<div class=comments-area><h2>Two thoughts</h2>"
    + f"<div>{COMMENTS_HTML}</div>" * 2,
    "headline in its own box": "<div class=post><div class=entry-header><h1>Tides</h1></div>"
    f"<div class=entry-content>{BODY}</div></div>",
}

# Article fragments whose id, class or structure resembles boilerplate, with their expected text.
FRAGMENT_CASES = {
    '<section id="related-work"><h2>Related work</h2><p>See Newton.': "Related work\nSee Newton.",
    '<h2 id="social-impact">Impact</h2><h2 id="side-effects">Effects</h2>': "Impact\nEffects",
    '<pre>x = 1 <span class="token comment"># high tide</span></pre>': "x = 1 # high tide",
    "<ul>" + '<li><a href="/s">A source</a>' * 3: "\n".join(["A source"] * 3),
    "<ol>" + '<li><a href="//s.example">A source</a>' * 9: "\n".join(["A source"] * 9),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        Page(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").main_text()
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("part", FRAGMENT_CASES, ids=range(len(FRAGMENT_CASES)))
@pytest.mark.parametrize("container", ["<article>", "<div class=post>"])
def test_keeps_content_that_resembles_boilerplate(container, part):
    assert (
        Page(f"{container}{ARTICLE_HTML}{part}").main_text()
        == f"{ARTICLE_TEXT}\n{FRAGMENT_CASES[part]}"
    )


def test_consensus_path_overrides_boilerplate_class_names():
    page = Page(
        f'<div class="a modal"><div class="b comments">{ARTICLE_HTML}</div></div><div>{COMMENTS_HTML}'
    )
    assert page.main_text() != ARTICLE_TEXT == page.main_text(["body/div.a/div.b"])


def test_selects_first_container_on_tie():
    assert Page("<article>One.</article><article>Two.</article>").main_text() == "One."


def test_best_path_excludes_long_unlabelled_comment_section():
    comments = f"<div class=x3>{COMMENTS_HTML}</div>" * 4
    page = Page(
        f"<div class=a-with-ads><div class=x>{ARTICLE_HTML}{COMMENTS_HTML * 2}</div><div>{comments}"
    )
    assert page.best_path() == "body/div.a/div.x"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#xE9; &amp;amp; &am</p>", "a&b <p> éé &amp; &am"),
        (
            "<p> a \n\t b&nbsp;c</p><p> </p><p>un<b>bro</b>ken<br>next",
            "a b c\nunbroken\nnext",
        ),
        ('<p title="a > b">1 < 2 <img src=x> <P>and</div> more', "1 < 2\nand\nmore"),
        (
            "<p><b>bold<p>plain</b> still<ul><li>1<li>2</ul>end",
            "bold\nplain still\n1\n2\nend",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("cut <a href='x", "cut"),
        ("&#" + "0" * 9_000 + "65; &#" + "9" * 9_000 + ";", "A \ufffd"),
    ],
    ids=range(7),
)
def test_splits_blocks_and_decodes_character_references(markup, text):
    assert Page(markup).main_text() == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<b></i>", "<", "<a b='", "<p>x</div>", "<!--"]
)
def test_long_and_deeply_nested_pages_parse_in_linear_time(piece):
    assert Page("start " + piece * 60_000).main_text().startswith("start")


_TAGS = "p div article li ul td tr table a b h1 nav br script".split()
_HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")),
    "<div class=ad>",
    "x",
    " ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(pieces=st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=40))
def test_arbitrary_markup_yields_trimmed_blocks(pieces):
    text = Page("".join(pieces)).main_text(["body/div", "body/article"])
    assert re.fullmatch(r"(x+([ \n]x+)*)?", text)


def _make_page(index: int, content: str) -> str:
    return f'<div class="c{index}"><p>{content}</div><div class="box"><p>About us, at some length.'


@pytest.mark.parametrize("fixtures", [[], ["tight_limits"]], ids=["plain", "hot"])
def test_host_consensus_overrides_page_level_heuristic(request, spark, fixtures):
    list(map(request.getfixturevalue, fixtures))
    long_text = "A story that is clearly much longer than the box that stands next to it on the page."
    cases = [
        (f"http://a.example/{n}", _make_page(n, long_text), long_text) for n in range(9)
    ]
    cases += [("https://A.example?x", _make_page(77, "Brief."), "Brief.")]
    cases += [("http://a.example/other", f"<article>{ARTICLE_HTML}", ARTICLE_TEXT)]
    no_consensus_case = _make_page(1, "Brief."), "About us, at some length."
    cases += [(url, *no_consensus_case) for url in ("x://b", None, None)]
    cases += [("http://a.example/", None, ""), ("no scheme", "", "")]
    pages = spark.createDataFrame(cases, "url string, html string, wanted string")
    assert sorted_rows(find_consensus_paths(pages)) == [("a.example", ["body/div.c"])]
    rows = extract_main_text(corpora.with_colliding_columns(pages, "text")).collect()
    assert len(rows) == len(cases)
    assert [row.text for row in rows] == [row.wanted for row in rows]
    corpora.assert_colliding_columns_preserved(rows)


def test_consensus_paths_match_reference_with_ties_broken_by_name(spark):
    rng = random.Random(6)
    votes_by_host = defaultdict(Counter)
    hosts = rng.choices("abcdefgh", range(1, 9), k=120)
    pages = [
        (f"x://{host}", f"<div class={rng.choice('uuvvwxyz')}>{COMMENTS_HTML}")
        for host in hosts
    ]
    for host, (_, markup) in zip(hosts, pages, strict=True):
        votes_by_host[host][Page(markup).best_path()] += 1
    expected = {}
    for host, votes in votes_by_host.items():
        accepted = [
            path for path in sorted(votes) if votes[path] >= max(2, 0.1 * votes.total())
        ]
        expected |= (
            {host: sorted(accepted, key=votes.get, reverse=True)} if accepted else {}
        )
    assert any(
        len({votes_by_host[h][p] for p in paths}) < len(paths)
        for h, paths in expected.items()
    )
    actual = find_consensus_paths(spark.createDataFrame(pages, ["url", "html"]))
    assert dict(actual.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            spark.createDataFrame([], "url string, html string")
        ).collect()
        == []
    )


def test_page_texts_query_matches_reference(spark, larger_sample_dir):
    expected = []
    for page in brute_force.read_rows(larger_sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(queries.page_texts(spark, larger_sample_dir)) == sorted(expected)
