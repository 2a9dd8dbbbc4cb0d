"""Backtest both recommenders as of a cutoff date against the collaborations that followed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from scholarweave.functions.dates import known_before
from scholarweave.operators.bands import COHORT_PAIR_KEY, BandIndex
from scholarweave.operators.bibliography import AUTHOR, Bibliography
from scholarweave.operators.centrality import GLOBAL_ITERATIONS, get_top_ranked
from scholarweave.operators.cohorts import Cohorts
from scholarweave.operators.neighbourhoods import Neighbourhoods
from scholarweave.operators.network import Network
from scholarweave.operators.pagerank import pagerank
from scholarweave.operators.recommend import METHOD_CODES, PAGERANK, SIMILARITY
from scholarweave.operators.similarity import MAX_MATCHES, find_most_similar
from scholarweave.plans.combining import union_all
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

_RECOMMENDATION_COLUMNS = ["id", "other", "position", "method"]


def backtest(
    bibliography: Bibliography, cutoff: date, count: int = MAX_MATCHES
) -> DataFrame:
    """Return ``(author_id, method, n_partners, n_listed, n_hits, first_hit)`` for each recommender.

    Recommendations use only the links known before the cutoff. An author's new partners are those
    with whom they share more articles now than at the cutoff. Only authors with a link before the
    cutoff and at least one new partner are evaluated.
    """
    is_new = ~known_before(col("added_at"), cutoff)
    flagged_links = (
        bibliography.link_rows(AUTHOR)
        .groupBy("author_id", "article_id")
        .agg(F.min(is_new))
    )
    links = bibliography.with_known_ends(
        AUTHOR, flagged_links.toDF("author_id", "article_id", "new")
    )
    links, size = materialize_measured(links.toDF("id", "group", "new"))
    past_network = Network(links.filter("NOT new").drop("new"), size)
    updated_groups = links.filter("new").select("group").distinct()
    memberships = materialize(
        salted_join(links, updated_groups, ["group"], size, "semi")
    )
    pairs, large_memberships = _find_new_pairs(memberships, size)

    partner_counts, similar_authors, top_ranked_ids = run_in_parallel(
        past_network.spark,
        [
            lambda: _filter_to_members(
                past_network, _count_new_partners(pairs, large_memberships, size)
            ),
            lambda: materialize(
                find_most_similar(Neighbourhoods.of(past_network), memberships, count)
            ),
            lambda: _get_top_ranked_ids(past_network, bibliography.authors, count + 1),
        ],
    )
    other_ids = F.slice(
        array_remove(lit(top_ranked_ids).cast("array<bigint>"), col("id")), 1, count
    )
    pagerank_recs = partner_counts.select("id", posexplode(other_ids))
    recs = similar_authors.select("node1", "node2", "position", lit(SIMILARITY)).toDF(
        *_RECOMMENDATION_COLUMNS
    )
    recs = recs.union(pagerank_recs.select("id", "col", col("pos") + 1, lit(PAGERANK)))

    hits = recs.join(pairs, ["id", "other"], "semi")
    if large_memberships is not None:
        candidates = salted_join(large_memberships, recs, ["id"], size)
        hot_keys = HotKeys.find(candidates, ["other", "group"], size=size)
        large_group_hits = _filter_new_partnerships(
            hot_keys.join(candidates, _rename_as_other(large_memberships))
        )
        hits = hits.unionByName(
            large_group_hits.select(*_RECOMMENDATION_COLUMNS)
        ).distinct()
    group_keys = ["id", "method"]
    hit_stats = hits.groupBy(*group_keys).agg(F.count("*"), F.min("position"))
    return (
        partner_counts.withColumn("method", explode(lit(list(METHOD_CODES))))
        .join(
            recs.groupBy(*group_keys).agg(F.count("*").alias("n_listed")),
            group_keys,
            "left",
        )
        .join(hit_stats.toDF(*group_keys, "n_hits", "first_hit"), group_keys, "left")
        .fillna(0, ["n_listed", "n_hits"])
        .withColumnRenamed("id", "author_id")
    )


def precision_and_recall(results: DataFrame) -> DataFrame:
    """Compute micro-averaged ``(method, precision, recall)`` from ``backtest`` results."""
    return results.groupBy("method").agg(
        try_divide(F.sum("n_hits"), F.sum("n_listed")).alias("precision"),
        try_divide(F.sum("n_hits"), F.sum("n_partners")).alias("recall"),
    )


def _get_top_ranked_ids(network: Network, authors: DataFrame, count: int) -> list[int]:
    ranks = pagerank(network, authors, GLOBAL_ITERATIONS[AUTHOR])
    return [row.id for row in sorted(get_top_ranked(ranks, authors, count).collect())]


def _rename_as_other(memberships: DataFrame) -> DataFrame:
    return memberships.withColumnsRenamed({"id": "other", "new": "other_new"})


def _filter_new_partnerships(pairs: DataFrame) -> DataFrame:
    """Keep the co-author pairs in which at least one author's link to the article is new."""
    return pairs.filter(col("new") | col("other_new"))


def _find_new_pairs(
    memberships: DataFrame, size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``(id, group, new)`` rows into new partner pairs and large-group memberships.

    Only small groups are expanded into ``(id, other)`` pairs. The second result is None if there
    are no large groups.
    """
    large_groups = Network(memberships.select("id", "group"), size).crowds
    small_memberships = memberships
    large_memberships = None
    if large_groups is not None:
        small_memberships = memberships.join(large_groups, ["id", "group"], "anti")
        large_memberships = materialize(
            memberships.join(large_groups, ["id", "group"], "semi")
        )
    pairs = _filter_new_partnerships(
        small_memberships.join(_rename_as_other(small_memberships), "group")
    ).select("id", "other")
    return (
        materialize(pairs.filter(col("id") != col("other")).distinct()),
        large_memberships,
    )


def _filter_to_members(network: Network, df: DataFrame) -> DataFrame:
    return materialize(df.join(network.memberships, "id", "semi"))


def _count_new_partners(
    pairs: DataFrame, large_memberships: DataFrame | None, size: int
) -> DataFrame:
    """Return ``(id, n_partners)`` from the output of ``_find_new_pairs``.

    Partners in large groups are counted per cohort.
    """
    counts = []
    if large_memberships is not None:
        cohorts = Cohorts.seated_alike(large_memberships)
        # An article's new authors match all its authors; existing authors match only the new ones.
        cohort_columns = ["cohort", "cohort_size"]
        is_new = col("new")
        all_authors_key, new_authors_key = (
            xxhash64("group", lit(new_only)) for new_only in (False, True)
        )
        probe_key = when(is_new, all_authors_key).otherwise(new_authors_key)
        target_key = explode(
            array_compact(array(all_authors_key, when(is_new, new_authors_key)))
        )
        probe_index = BandIndex.of(
            cohorts.seats.select(*cohort_columns, probe_key.alias("group"))
        )
        target_index = BandIndex.of(
            cohorts.seats.select(*cohort_columns, target_key.alias("group"))
        )
        self_match_correction = (
            cohorts.seats.filter(is_new).select("cohort", lit(-1)).distinct()
        )
        cohort_counts = (
            probe_index.reach(target_index)
            .union(self_match_correction)
            .toDF("cohort", "n")
        )
        counts.append(
            cohorts.hot.join(cohorts.members, cohort_counts).select("id", "n")
        )
        cohort_pairs = pairs
        for id_column, cohort_column in zip(
            ("id", "other"), COHORT_PAIR_KEY, strict=True
        ):
            cohort_pairs = salted_join(
                cohort_pairs,
                cohorts.members.toDF(id_column, cohort_column),
                [id_column],
                size,
            )
        cohort_pairs, num_pairs = materialize_measured(cohort_pairs)
        already_counted = salted_join(
            cohort_pairs,
            probe_index.meeting(cohort_pairs, target_index),
            COHORT_PAIR_KEY,
            num_pairs,
            "semi",
        )
        pairs = pairs.join(already_counted, ["id", "other"], "anti")
    counts.append(pairs.select("id", lit(1).alias("n")))
    return union_all(counts).groupBy("id").agg(F.sum("n").alias("n_partners"))
