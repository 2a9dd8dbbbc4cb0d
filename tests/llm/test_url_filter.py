"""Tests for URL filtering with token-indexed rules. All URLs are synthetic."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import pytest

from scholarweave.llm import queries
from scholarweave.llm.queries_sql import URL_VERDICTS
from scholarweave.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.comparing import assert_same_table, get_physical_plan, sorted_rows
from tests.llm import brute_force, corpora

SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Shop.example", "/Ca", "block"),
    ("a+b.example", None, "block"),
    ("tie.example", "/", "block"),
    ("tie.example", "/", "allow"),
    (None, "/", "block"),
]

# Maps each URL to its expected (host, path, rule, verdict).
EXAMPLES = {
    "http://x.example.net/de/1": ("x.example.net", "/de/1", "net/", "block"),
    "X://M.Example.NET/en/casino?q#f": (
        "m.example.net",
        "/en/casino",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
    "x://net/y://z/\n": ("net", "/y://z/\n", "net/", "block"),
    "http://shop.example/Cart": ("shop.example", "/Cart", "shop.example/Ca", "block"),
    "http://shop.example/cart": ("shop.example", "/cart", None, "allow"),
    "http://a+b.example": ("a+b.example", "", "a+b.example", "block"),
    "http://a+b.example.org/": ("a+b.example.org", "/", None, "allow"),
    "http://tie.example/": ("tie.example", "/", "tie.example/", "allow"),
    "http://É.example/?to=CASINO": ("É.example", "/", "casino", "block"),
    "http://casinos.example/#casino": ("casinos.example", "/", None, "allow"),
    "http://" + "a." * 100_000 + "net/": ("a." * 100_000 + "net", "/", "net/", "block"),
    "example.net/casino": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def _create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def _create_pattern_rules(spark, patterns):
    rows = [(pattern, "block") for pattern in patterns]
    return build_pattern_rules(
        spark.createDataFrame(rows, "pattern string, verdict string")
    )


@pytest.fixture(scope="module")
def rules(spark):
    sites_df = spark.createDataFrame(
        SITE_RULES, "host string, path string, verdict string"
    )
    return build_site_rules(sites_df).union(
        _create_pattern_rules(spark, ["casino", "casino", "", None])
    )


def test_classifies_example_urls(spark, rules):
    urls_df = corpora.with_colliding_columns(
        _create_urls_df(spark, [*EXAMPLES, None]), "host", "rule", "verdict"
    )
    classified_df = classify_urls(urls_df, rules)
    rows = classified_df.collect()
    assert len(rows) == len(EXAMPLES) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXAMPLES
    corpora.assert_colliding_columns_preserved(rows)
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_site_rules_match_brute_force(spark):
    rng = random.Random(9)

    def random_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "b-a"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_parts + 1)))

    sites = {random_host_and_path(2): rng.choice(["allow", "block"]) for _ in range(25)}
    expected = {}
    for host, path in (random_host_and_path(3) for _ in range(400)):
        matches = (
            s
            for s in sites
            if f".{host}".endswith(f".{s[0]}") and path.startswith(s[1])
        )
        best_match = min(
            ((-len("".join(site)), sites[site]) for site in matches),
            default=(0, "allow"),
        )
        expected[f"http://{host}{path}"] = best_match
    rows = [(*site, verdict) for site, verdict in sites.items()]
    rules = build_site_rules(spark.createDataFrame(rows, ["host", "path", "verdict"]))
    classified_rows = classify_urls(_create_urls_df(spark, expected), rules).collect()
    assert {
        row.url: (-len(row.rule or ""), row.verdict) for row in classified_rows
    } == expected


def _matches_pattern(pattern: str, url: str) -> bool:
    mid_token_positions = {
        pos for pos in range(1, len(url)) if url[pos - 1 : pos + 1].isalnum()
    }
    boundaries = [pos for pos in range(len(url) + 1) if pos not in mid_token_positions]
    return any(
        fnmatchcase(url[start:end], pattern)
        for start in boundaries
        for end in boundaries
        if start <= end
    )


def test_token_index_has_no_false_negatives(spark, tight_limits):
    rng = random.Random(9)
    candidates = {"".join(rng.choices("aabb./*", k=6)) for _ in range(80)}
    patterns = sorted(pattern for pattern in candidates if pattern.count("*") <= 2)
    urls = ["".join(rng.choices("ab./", k=rng.randrange(12))) for _ in range(300)]
    classified_df = classify_urls(
        _create_urls_df(spark, [f"x://{url}" for url in urls]),
        _create_pattern_rules(spark, patterns),
    )
    expected = [
        (f"x://{url}", next((p for p in patterns if _matches_pattern(p, url)), None))
        for url in urls
    ]
    assert len({rule for _, rule in expected}) > 10
    assert sorted_rows(classified_df, "url", "rule") == sorted(
        expected, key=lambda row: row[0]
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(t,) for t in "www www www ads ads gif".split()], ["token"]
    )
    index_df = index_rules(
        _create_pattern_rules(spark, ["www.ads", "ads/ban*.gif", "*ads*"]), tokens_df
    )
    expected = [("*ads*", ""), ("ads/ban*.gif", "gif"), ("www.ads", "ads")]
    assert sorted_rows(index_df, "rule", "token") == expected


def test_handles_empty_url_and_rule_tables(spark, rules):
    assert classify_urls(_create_urls_df(spark, []), rules).collect() == []
    unmatched_df = classify_urls(
        _create_urls_df(spark, ["http://a.net/"]), rules.limit(0), default="block"
    )
    assert sorted_rows(unmatched_df, "rule", "verdict") == [(None, "block")]


def test_sample_corpus_matches_sql_reference(spark, larger_sample_dir):
    actual = queries.url_verdicts(spark, larger_sample_dir).toArrow()
    assert actual["pattern"].null_count < actual.num_rows
    assert_same_table(actual, brute_force.run_sql(larger_sample_dir, URL_VERDICTS))
