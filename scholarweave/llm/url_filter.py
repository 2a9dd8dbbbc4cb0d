"""Allow or block URLs using pattern rules indexed by their rarest literal token.

A token is a lowercased run of ASCII letters and digits. Each rule lists the tokens a URL must
contain to match, and is indexed by the one that occurs in the fewest URLs. URLs are joined to the
index on their tokens, and regular expressions are evaluated only for the resulting candidates.
Rules are stored in a DataFrame, so there can be millions. All logic uses DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
)

from scholarweave.llm.corpus import staged_work, text_or_empty, unwrap_rows
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

_TOKEN_PATTERN = "[a-z0-9]+"
# Added to every URL's tokens. Rules with no required token are indexed under it.
_WILDCARD_TOKEN = ""
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host: from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return _ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path: from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def _url_match_target(url: Column) -> Column:
    """Concatenate the host, path and query into the string that rules are matched against."""
    return concat(
        url_host(url), url_path(url), regexp_extract(url, _URL_PARTS_PATTERN, 3)
    )


def _extract_tokens(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(_ascii_lower(text), lit(_TOKEN_PATTERN), 0)
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"(\p{Punct})", r"\\$1")


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules named host + path from ``(host, path, verdict)``. The longest match has priority.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    path is treated as empty, and rows with a null host or verdict are dropped.
    """
    host = _ascii_lower(col("host"))
    path = text_or_empty("path")
    rule_name = concat(host, path)
    subdomain_regex = lit(r"\A(?:[^/?]*\.)?")
    host_end_regex = lit("(?![^/?])")
    # Drop the path's trailing token, which may be only a prefix of the URL's token.
    complete_tokens = concat(host, regexp_replace(path, r"[A-Za-z0-9]+\z", ""))
    return sites.dropna(subset=["host", "verdict"]).select(
        rule_name.alias("rule"),
        lit("site").alias("kind"),
        "verdict",
        length(rule_name).alias("priority"),
        concat(
            subdomain_regex, _escape_regex(host), host_end_regex, _escape_regex(path)
        ).alias("regex"),
        _extract_tokens(complete_tokens).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``(pattern, verdict)`` that apply when no site rule matches.

    A pattern matches anywhere in the host, path and query, ignoring ASCII case. ``*`` matches any
    text. Matches must start and end on token boundaries: ``ads`` matches ``/ads/`` but not
    ``/roads/``. A pattern with no complete token, such as ``*ads*``, is evaluated on every URL.
    """
    pattern = _ascii_lower(col("pattern"))
    # Atomic groups commit each literal segment to its first match, which prevents backtracking.
    segments_regex = array_join(
        transform(split(pattern, r"\*+"), _escape_regex), ")(?>.*?"
    )
    prefix = rf"(?is)\A(?>.*?{_TOKEN_BOUNDARY_PATTERN}"
    suffix = f"{_TOKEN_BOUNDARY_PATTERN})"
    complete_tokens = regexp_replace(pattern, r"[a-z0-9]*\*[a-z0-9]*", " ")
    return patterns.filter((pattern != "") & col("verdict").isNotNull()).select(
        col("pattern").alias("rule"),
        lit("pattern").alias("kind"),
        "verdict",
        lit(-1).alias("priority"),
        concat(lit(prefix), segments_regex, lit(suffix)).alias("regex"),
        _extract_tokens(complete_tokens).alias("tokens"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Key each rule by its required ``token`` that is least frequent in ``url_tokens``."""
    token_counts = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        _WILDCARD_TOKEN, "token"
    )
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "kind", "verdict", "priority", "regex")
        .agg(min_by("token", sort_key).alias("token"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``kind`` and ``verdict`` columns for each ``url``.

    ``rules`` is any union of ``build_site_rules`` and ``build_pattern_rules`` outputs. The
    highest-priority match is used; ties prefer ``allow`` over ``block``, then the smallest rule
    name. If no rule matches, ``rule`` and ``kind`` are null and the verdict is ``default``.

    URLs are matched without truncation. A URL that is null or lacks ``://`` has an empty host and
    path. All rows are returned, including duplicates. Other columns pass through unless an added
    column has the same name. Either input may be empty.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _url_match_target(url).alias("address"),
    )
    tokens = array_append(_extract_tokens(col("address")), _WILDCARD_TOKEN)
    with staged_work(pages.sparkSession) as staging:
        metrics = array(count("*"), coalesce(F.max("count"), lit(0)))
        addresses, (n_addresses, max_rows_per_address) = materialize_measured(
            parsed.groupBy("address").count(), metrics
        )
        url_tokens = addresses.select("address", explode(tokens).alias("token"))
        rule_index = materialize(index_rules(rules, url_tokens))
        candidates = salted_join(url_tokens, rule_index, ["token"], n_addresses)
        matches = candidates.filter(regexp_instr("address", col("regex")) > 0)
        best_rule = F.min(
            struct((-col("priority")).alias("rank"), "verdict", "rule", "kind")
        )
        best_matches = staging.keep(
            matches.groupBy("address").agg(best_rule.alias("best"))
        )

    classified = salted_join(
        parsed, best_matches, ["address"], max_rows_per_address, "left"
    )
    new_columns = {"host": col("host"), "path": col("path")}
    new_columns |= {"rule": col("best.rule"), "kind": col("best.kind")}
    return unwrap_rows(
        classified, new_columns | {"verdict": coalesce("best.verdict", lit(default))}
    )
