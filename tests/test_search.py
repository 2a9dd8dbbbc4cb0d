"""Tests for keyword search, lookups and one-hop traversal."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col, concat, explode, lit, rlike, when

from scholarweave.functions.keywords import (
    query_to_regex,
    is_valid_query,
    keyword_pattern,
)
from scholarweave.functions.linear_regex import regex_full_match, to_re2
from scholarweave.functions.required_text import alternatives, required_text
from scholarweave.functions.text import parse_id
from scholarweave.operators import search, traversal
from scholarweave.operators.bibliography import AUTHOR, FIELD
from scholarweave.plans.workspace import materialize
from tests.brute_force import sql_rows
from tests.comparing import sorted_column, get_physical_plan, sorted_rows

# Line terminators that "." matches in Python regexes but not in Java regexes.
LINE_BREAKS = re.compile("[\r\x85\u2028\u2029]")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("ANN lee", [1, 4]),
        ("lee ann", []),
        ("王\u3000伟", [8]),
        ("ann nne", []),
        ("moss|solo", [5]),
        (" ", [1, 2, 3, 4, 5, 6, 7, 8]),
        ("", []),
    ],
)
def test_keywords_match_in_order_and_without_overlap(small, query, expected):
    assert sorted_column(search.search(small.authors, query), "id") == expected


def test_keywords_are_regexes_unless_literal(small):
    assert sorted_column(search.search(small.articles, "c++"), "id") == [
        101,
        103,
        104,
        105,
    ]
    assert sorted_column(search.search(small.articles, "c++", literal=True), "id") == [
        103
    ]
    assert sorted_column(search.search(small.articles, "c++", count=2), "id") == [
        101,
        103,
    ]


def test_invalid_regex_raises_unless_literal(spark):
    invalid_regex = r"\E (a[$0 ^|?*{"
    titles_df = spark.createDataFrame(
        [(1, f"x {invalid_regex} y"), (2, f"{invalid_regex}\n")], ["id", "name"]
    )
    assert sorted_column(
        search.search(titles_df, invalid_regex, literal=True), "id"
    ) == [1]
    with pytest.raises(ValueError, match="literally"):
        search.search(titles_df, invalid_regex)


def test_plain_keywords_do_not_backtrack_on_long_names(spark):
    names_df = spark.createDataFrame(
        [(1, "ab" * 50_000), (2, "ab" * 50_000 + "c")], ["id", "name"]
    )
    assert sorted_column(search.search(names_df, "a b a b a c"), "id") == [2]
    assert sorted_column(search.search(names_df, "a. b. a. b. c"), "id") == [2]


def test_search_handles_repeated_group_on_long_names(spark):
    pathological_regex = r"^(\w|\s|.)+graph"
    long_title = "long title " * 2_000
    titles = [
        (1, long_title),
        (2, f"{long_title}Graphs"),
        (3, "graph"),
        (4, "a\ngraph"),
        (5, "é graph\r"),
    ]
    names_df = spark.createDataFrame(titles, ["id", "name"]).withColumn(
        "label", lit("article")
    )
    assert sorted_column(search.search(names_df, pathological_regex), "id") == [2, 4]
    requests = [
        ("article", query) for query in (pathological_regex, "graph", "(ti|le)+ (", "é")
    ]
    results_df = search.search_many(
        names_df, spark.createDataFrame(requests, ["label", "query"])
    )
    expected = [
        ("(ti|le)+ (", None),
        (pathological_regex, 2),
        (pathological_regex, 4),
        ("graph", 2),
        ("graph", 3),
    ]
    assert sorted_rows(results_df, "query", "id") == expected


def test_linear_matcher_and_required_text_agree_with_java_regex(spark):
    tokens = [
        *"ab.é^$|*+?() ",
        "{2}",
        "(a|b)+",
        "(.)*",
        "(?s)",
        "(?m)",
        "(?d)",
        "(?x)#",
        "(?s:.)",
    ]
    tokens += [
        r"\w",
        r"\s",
        r"\d",
        r"\h",
        r"\v",
        r"\b",
        r"\z",
        r"\.",
        r"\x{e9}",
        r"\0141",
        r"\n",
    ]
    tokens += [
        "[^a]",
        "[]a]",
        "[a[é]]",
        "[a-z&&[^b]]",
        r"[\s.]",
        "[:a||]",
        "(?<n>a)\\k<n>",
    ]
    tokens += [
        "a++",
        "b*+",
        "{0,1}",
        "(?=a)",
        "(?!b)",
        "(?<=a)",
        "(?<!a)",
        "(?>a|ab)",
        r"(a)\1",
    ]
    tokens += [
        "(?i)",
        r"\x41",
        r"a",
        "[ab]",
        "[@-\\[]",
        "(ab|b|)",
        "a{1001}",
        "(?-s:.)",
    ]
    rng = random.Random(2)
    queries = [
        ("".join(rng.choices(tokens, k=rng.randint(1, 4))),) for _ in range(5_000)
    ]
    names = [
        "",
        "a",
        "ab",
        "aa b",
        "é",
        "a.é",
        "a\n",
        "a\r\n",
        "\rb",
        "a\u2028b",
        "٣",
        "7\xa0",
    ]
    names += ["]|", "a:b"]
    valid_df = spark.createDataFrame(queries, ["query"]).filter(
        is_valid_query(col("query"))
    )
    cases_df = valid_df.withColumn("name", explode(lit(names)))
    name_col = col("name")
    regex_col = query_to_regex(col("query"))
    is_java_match = rlike(name_col, concat(lit(r"\A(?:"), regex_col, lit("(?x)\n)\\z")))
    assert (
        sorted_rows(
            cases_df.filter(
                is_java_match != rlike(name_col, keyword_pattern(col("query")))
            )
        )
        == []
    )
    assert (
        sorted_rows(
            cases_df.filter(is_java_match != regex_full_match(name_col, regex_col))
        )
        == []
    )
    assert (
        sorted_rows(_filter_missing_required_text(cases_df.filter(is_java_match))) == []
    )


def _filter_missing_required_text(matches_df):
    required_df = materialize(matches_df).withColumn(
        "any", required_text(query_to_regex(col("query")))
    )
    return required_df.filter(
        "NOT exists(any, words -> forall(words, word -> contains(name, word)))"
    )


@pytest.mark.parametrize(
    "keyword",
    ["a+", "(a|b)*a", "[ab]{1,9}", "a?a?b?", r"\w+?", "(?i)a+", "a++b?", r"a+\b"],
)
def test_quantified_keywords_avoid_catastrophic_backtracking(spark, keyword):
    titles = [(1, "aba " * 1_250), (2, "aba " * 1_250 + "c"), (3, "c" + "aba " * 1_250)]
    results_df = search.search(
        spark.createDataFrame(titles, ["id", "name"]), f"{keyword} " * 8 + "c$"
    )
    assert sorted_column(results_df, "id") == [2]


def test_only_syntax_unsupported_by_re2_needs_fallback_matcher():
    supported_patterns = [r"^(\w|\s|.)+?a{2,}$", r"\bé[a-z&&[^b]]", "(?s)(?<n>a|b)."]
    assert all(to_re2(pattern, "ab ")[1] for pattern in supported_patterns)
    assert not any(
        to_re2(pattern, "é\n")[1] for pattern in ["a$", r"\b", "a*+", r"(a)\1", "(?!a)"]
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (r".*smith\..*", [["smith."]]),
        (".*(ann|anne).*lee.*", [["ann", "lee"], ["anne", "lee"]]),
        (".*[vz]el+a?.*|x(?!y)z", [["vel"], ["xz"], ["zel"]]),
        (".*(a|b?).*", [[]]),
    ],
)
def test_required_text_follows_regex_structure(pattern, expected):
    assert alternatives(pattern) == expected


def test_only_queries_without_required_text_need_full_scan(spark, small):
    expected = {
        "ann lee": 3,
        "el or": 2,
        "j. a.": 1,
        "王": 3,
        " ": 0,
        "a|b": 1,
        r"e\.": 2,
        "a?": 0,
    }
    requests_df = spark.createDataFrame(
        [(AUTHOR, query) for query in expected], ["label", "query"]
    )
    queries_df, _ = search.validate_queries(requests_df)
    assert (
        dict(
            sorted_rows(
                search._select_anchor_ngrams(queries_df, small.vertices()),
                "query",
                "width",
            )
        )
        == expected
    )


def test_every_match_contains_required_text(spark):
    alphabet = "ab+?*.()[]|^$ "
    tokens = [*alphabet, "{0}", "{2}", "\\b", "(?x)#"]
    queries = [(a + b + c + "b",) for a in tokens for b in tokens for c in tokens]
    names_col = lit(
        ["", "a", "b", "aa", "ab", "ba", "bb", "a b", "aab", "abb", "]b", "bab"]
    )
    query_col = col("query")
    cases_df = spark.createDataFrame(queries, "query string").withColumn(
        "name", explode(names_col)
    )
    is_match = when(
        is_valid_query(query_col), rlike("name", keyword_pattern(query_col))
    )
    assert sorted_rows(_filter_missing_required_text(cases_df.filter(is_match))) == []


def _expected_answers(data_dir: str) -> list[tuple]:
    expected = []
    for label in ("author", "article"):
        name_rows = sql_rows(
            data_dir, f"SELECT * FROM {label}s WHERE name IS NOT NULL ORDER BY id"
        )
        requests_sql = f"SELECT DISTINCT request_id, {label}_query FROM search_requests"
        for request_id, query in sql_rows(data_dir, requests_sql):
            if not query:
                continue
            pattern = ".*".join(["", *query.split(), ""]).lower()
            try:
                fullmatch = re.compile(pattern, re.ASCII).fullmatch
            except re.error:
                expected.append((request_id, label, 0, "invalid", None, None))
                continue
            matches = [
                row
                for row in name_rows
                if fullmatch(LINE_BREAKS.sub("\n", row[1].lower()))
            ]
            expected += [
                (request_id, label, rank, "ok", *row)
                for rank, row in enumerate(matches[:15], 1)
            ]
    return sorted(expected, key=lambda row: row[:3])


def test_parse_id_accepts_only_valid_64_bit_integers(spark):
    cases = {
        " 0041 ": 41,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "5": 5,
        "9223372036854775808": None,
        "41.0": None,
        "\t41": None,
        "41\n": None,
        "４１": None,
        "+": None,
        "": None,
    }
    raw_ids_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(raw_ids_df.select("text", parse_id(col("text"))).collect()) == cases


def test_find_first_by_name_returns_smallest_id(small):
    assert sorted_column(search.find_first_by_name(small.authors, "Bo Chen"), "id") == [
        2
    ]
    assert (
        sorted_column(search.find_first_by_name(small.authors, "bo chen"), "id") == []
    )


def test_name_filter_is_pushed_down(small):
    assert "EqualTo(name,Bo Chen)" in get_physical_plan(
        search.filter_by_names(small.authors, "Bo Chen")
    )


def test_traversal_combines_same_name_entities_and_keeps_duplicates(small):
    authors_df = (
        search.filter_by_names(small.authors, "Bo Chen").select("id").toDF("author_id")
    )
    articles_df = (
        search.filter_by_names(small.articles, "Topic Models")
        .select("id")
        .toDF("article_id")
    )
    assert sorted_column(traversal.join_author_articles(small, authors_df), "id") == [
        101,
        102,
        104,
    ]
    assert sorted_column(
        traversal.join_linked_entities(small, articles_df, AUTHOR), "id"
    ) == [5, 6, 7]
    assert sorted_column(
        traversal.join_linked_entities(small, articles_df, FIELD), "id"
    ) == [202, 202]
