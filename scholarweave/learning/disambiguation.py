"""Which author records are the same person.

Records are compared only within a block: the same family name and first initial. Two of them are
one person if their names agree and they share a clue that namesakes are unlikely to share by
chance. A clue is a co-author, or a topic: a rare title word within a field. Sharing a clue is an
equality, so records are tied to the first one that has it and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scholarweave.functions.names import parse_name_parts, tokenize_name
from scholarweave.functions.reuse import with_pushdown_barrier
from scholarweave.functions.text import words
from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.cohorts import Cohorts
from scholarweave.operators.components import merge_groups
from scholarweave.operators.neighbourhoods import count_partners
from scholarweave.operators.network import Network
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

# A clue counts if the chance that some namesake has it by coincidence is at most this.
MAX_CHANCE_MATCH_RATE = 0.02
# A word that is in a larger share of all titles says nothing about the topic.
MAX_WORD_SHARE = 0.01

_BLOCKING_KEY = ["family", "initial"]
_OPTIONAL_PARTS = ["given", "middle"]


def disambiguate(
    bibliography: Bibliography, max_coincidence: float = MAX_CHANCE_MATCH_RATE
) -> DataFrame:
    """``(id, name, person_id, n_records)`` for all authors; a person is their smallest id."""
    network = bibliography.coauthors
    authors = bibliography.authors
    cohorts = Cohorts.of(network)
    records, topics, (ties, partners), population = run_in_parallel(
        network.spark,
        [
            lambda: _get_blocked_records(bibliography),
            lambda: _extract_article_topics(bibliography),
            lambda: _build_edges_and_partner_counts(network, cohorts),
            authors.count,
        ],
    )
    clues = _coauthor_clues(network, cohorts, records, ties, partners)
    clues = _topic_clues(network, topics, records).unionByName(clues)
    others_with_clue = (col("namesakes") - 1) * (col("holders") - 1)
    evidence = clues.join(records, "id").filter(
        others_with_clue <= max_coincidence * population
    )
    evidence = _impute_name_parts(evidence.drop("namesakes", "holders"))
    tied = _with_totals(
        evidence, [*_BLOCKING_KEY, *_OPTIONAL_PARTS, "clue"], first=F.min("id")
    )
    ties = tied.filter(col("id") != col("first")).select(
        array("id", "first").alias("members")
    )
    return authors.join(merge_groups(ties), "id", "left").select(
        "id",
        "name",
        coalesce("component", "id").alias("person_id"),
        coalesce("n_members", lit(1)).alias("n_records"),
    )


def _with_totals(rows: DataFrame, key: list[str], **aggregates: Column) -> DataFrame:
    rows, size = materialize_measured(rows)
    return HotKeys.find(rows, key, size=size).with_totals(rows, **aggregates)


def _get_blocked_records(bibliography: Bibliography) -> DataFrame:
    """The records that share a block, with their name parts and the number of ``namesakes``.

    Namesakes on one article are different people, so only the first of them may be merged.
    """
    spelled = bibliography.authors.withColumn(
        "words", with_pushdown_barrier(tokenize_name(col("name")))
    )
    people = spelled.filter(F.size("words") > 0)
    records = people.select("id", *parse_name_parts(col("words")))
    records = _with_totals(records, _BLOCKING_KEY, namesakes=count("*")).filter(
        col("namesakes") > 1
    )
    seats = bibliography.coauthors.memberships.join(
        records.select("id", *_BLOCKING_KEY), "id"
    )
    seats = _with_totals(seats, ["group", *_BLOCKING_KEY], first=F.min("id"))
    return materialize(
        records.join(seats.filter(col("id") != col("first")), "id", "anti")
    )


def _extract_article_topics(bibliography: Bibliography) -> DataFrame:
    """``(group, words, fields)``: the rare title words and the fields of each article."""
    articles = bibliography.articles
    title_words = explode(array_distinct(words(col("name")))).alias("word")
    uses = articles.select(col("id").alias("article_id"), title_words)
    n_titles = articles.count()
    limit = max(MAX_WORD_SHARE * n_titles, 2)
    common = materialize(uses.groupBy("word").count().filter(col("count") > limit))
    rare = salted_join(uses, common, ["word"], n_titles, "anti").groupBy("article_id")
    fields = bibliography.classifications.groupBy("article_id").agg(
        collect_list("field_id")
    )
    topics = rare.agg(collect_list("word")).join(fields, "article_id")
    return materialize(topics.toDF("group", "words", "fields"))


def _topic_clues(network: Network, topics: DataFrame, records: DataFrame) -> DataFrame:
    """``(id, clue, holders)`` for at least the topics that a record shares with a namesake."""
    blocks = records.select("id", F.hash(*_BLOCKING_KEY).alias("block"))
    seats = network.hot_members.join(network.memberships, blocks, "left")
    n_topics = F.sum(F.size("words").cast("bigint") * F.size("fields"))
    seats = network.hot_groups.join(seats, topics).drop("group")
    seats, size = materialize_measured(seats, zeroifnull(n_topics))
    written_on = (
        seats.withColumn("word", explode("words"))
        .withColumn("field_id", explode("fields"))
        .select("id", "block", xxhash64("field_id", "word").alias("clue"))
    )
    if hot := HotKeys.find(written_on, ["clue"], size=size):
        held = materialize(written_on.drop("block").distinct())
        return hot.with_totals(held, holders=count("*"))
    # One shuffle brings a topic's holders together, and few of them have a namesake there.
    held = written_on.repartition(
        estimate_partitions(network.spark, size), "clue"
    ).distinct()
    for name, key in (("holders", ["clue"]), ("sharers", ["clue", "block"])):
        held = held.withColumn(name, count("*").over(Window.partitionBy(*key)))
        held = held.filter((col(name) > 1) & col("block").isNotNull())
    return held.select("id", "clue", "holders")


def _build_edges_and_partner_counts(
    network: Network, cohorts: Cohorts | None
) -> tuple[DataFrame, DataFrame]:
    """``(id, dst)`` outside crowds, and the ``partner_counts``, both as written tables."""
    ties = materialize(
        network.ties().select("id", "dst").sortWithinPartitions("id", "dst")
    )
    if cohorts is not None:
        return ties, materialize(count_partners(network, cohorts))
    return ties, materialize(ties.groupBy("id").agg(count("*").alias("partners")))


def _coauthor_clues(
    network: Network,
    cohorts: Cohorts | None,
    records: DataFrame,
    ties: DataFrame,
    partners: DataFrame,
) -> DataFrame:
    """``(id, clue, holders)`` for the records' co-authors, each held by all of their partners.

    Of a record's co-authors in crowds only two kinds can tell anything: those whom its block also
    knows from a small article, and in each cohort the one with the fewest partners. Any other is
    shared by no more namesakes than that one, and is more likely to be a coincidence.
    A co-author whom no two namesakes share may be left out.
    """
    blocks = records.select("id", *_BLOCKING_KEY)
    known = network.hot_members.join(ties, blocks)
    columns = ["id", "dst", F.hash(*_BLOCKING_KEY).alias("block")]
    coauthors = known.select(*columns)
    if cohorts is not None:
        seats = network.crowds.join(blocks, "id")
        others = network.crowds.select("id", "group")
        others = others.toDF("dst", "group")
        rarest = min_by("id", struct("partners", "id")).alias("dst")
        stand_ins = cohorts.members.join(partners, "id").groupBy("cohort").agg(rarest)
        by_cohort = network.hot_groups.join(seats, stand_ins.join(others, "dst"))
        by_block = known.select(*_BLOCKING_KEY, "dst").distinct().join(others, "dst")
        by_block = seats.join(by_block, ["group", *_BLOCKING_KEY])
        in_crowds = by_cohort.select(*columns).union(by_block.select(*columns))
        coauthors = coauthors.union(in_crowds).distinct()
    most = partners.agg(F.max("partners")).first()[0] or 0
    hot = HotKeys.find(coauthors, ["dst"], size=most + 1)
    if not hot:
        tasks = estimate_partitions(network.spark, network.spelled_size)
        sharers = count("*").over(Window.partitionBy("dst", "block"))
        together = coauthors.repartition(tasks, "dst").withColumn("sharers", sharers)
        coauthors = together.filter(col("sharers") > 1)
    counted = hot.join(coauthors, partners.toDF("dst", "holders"))
    return counted.select("id", xxhash64("dst").alias("clue"), "holders")


def _impute_name_parts(evidence: DataFrame) -> DataFrame:
    """Fill in a missing name part where all who share a clue with the record agree on it.

    Each record ends up with one name, so an initial cannot bridge two different given names.
    """
    bounds = {
        f"{part}_{bound.__name__}": (part, bound)
        for part in _OPTIONAL_PARTS
        for bound in (F.min, F.max)
    }
    by_clue = {name: bound(part) for name, (part, bound) in bounds.items()}
    shared = _with_totals(
        evidence, [*_BLOCKING_KEY, "clue"], sharers=count("*"), **by_clue
    )
    by_record = {name: bound(name) for name, (_, bound) in bounds.items()}
    shared = materialize(shared.filter(col("sharers") > 1))
    ranges = shared.groupBy("id").agg(
        *(column.alias(name) for name, column in by_record.items())
    )

    def completed(part: str) -> Column:
        agreed = when(col(f"{part}_min") == col(f"{part}_max"), col(f"{part}_min"))
        return coalesce(part, agreed, lit("")).alias(part)

    named = shared.drop(*bounds).join(ranges, "id")
    return named.select("id", "clue", *_BLOCKING_KEY, *map(completed, _OPTIONAL_PARTS))
