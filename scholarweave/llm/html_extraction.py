"""Extract the main text of web pages using consensus among the pages of each host.

Scoring a page in isolation is unreliable: a long sidebar can outscore a short article. But a site
puts its articles in a consistent location, so each page votes for the tag-class path of its best
container, Spark aggregates the votes per host, and all pages are parsed again using the winning paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    sort_array,
    struct,
)

from scholarweave.llm.corpus import staged_work, text_or_empty, unwrap_rows
from scholarweave.llm.html_page import Page
from scholarweave.llm.url_filter import url_host
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import HotKeys
from scholarweave.plans.workspace import materialize


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array([Page(markup.as_py()).best_path() for markup in pages], pa.string())


def _extract_main_texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    pairs = zip(pages, paths, strict=True)
    texts = [
        Page(markup.as_py()).main_text(host_paths.as_py() or ())
        for markup, host_paths in pairs
    ]
    return pa.array(texts, pa.string())


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return ``(host, paths)``: each host's article paths, ordered by descending votes and then by name.

    A path qualifies with at least ``min_votes`` votes and ``min_share`` of its host's total, so a
    site may have several layouts. Each row with a host and some text counts as one vote.
    """
    best_path_udf = arrow_udf(_find_best_paths, "string").asNondeterministic()
    pages_with_host = pages.select(
        url_host(text_or_empty("url")).alias("host"), "html"
    ).filter("host != ''")
    page_votes = pages_with_host.select(
        "host", best_path_udf(text_or_empty("html")).alias("path")
    ).dropna()
    with staged_work(pages.sparkSession) as result:
        vote_counts = materialize(
            page_votes.groupBy("host", "path").agg(count("*").alias("votes"))
        )
        host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
        # At most 1 / min_share paths per host can reach the minimum share.
        top_paths = top_n_per_group(
            vote_counts, ["host"], [desc("votes"), "path"], int(1 / min_share)
        )
        vote_threshold = greatest(lit(min_votes), min_share * col("turnout"))
        qualified_paths = top_paths.join(host_totals, "host").filter(
            col("votes") >= vote_threshold
        )
        sorted_paths = sort_array(collect_list(struct("position", "path")))["path"]
        return result.keep(
            qualified_paths.groupBy("host").agg(sorted_paths.alias("paths"))
        )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``. Also requires a ``url`` column.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines; ``<br>`` ends a block.

    ``paths`` defaults to ``find_consensus_paths(pages)``; pass it to reuse the paths of an earlier
    crawl. A page that matches none of its host's paths, or has no host, falls back to its own
    highest-scoring container, taking the first on ties.

    Pages are parsed in full. HTML that is null, empty or has no article yields an empty string. All
    rows are returned, including duplicates. Other columns pass through, but an existing ``text``
    column is replaced. Empty input produces empty output.
    """
    paths = find_consensus_paths(pages) if paths is None else paths
    wrapped_df = pages.select(
        struct("*").alias("row"), url_host(text_or_empty("url")).alias("host")
    )
    joined_df = HotKeys.find(wrapped_df, ["host"]).join(wrapped_df, paths, "left")
    main_text_udf = arrow_udf(_extract_main_texts, "string").asNondeterministic()
    return unwrap_rows(
        joined_df, {"text": main_text_udf(text_or_empty("row.html"), "paths")}
    )
