"""A persisted inverted index from n-grams to the ids of the names that contain them.

Each OR clause of a query is evaluated by intersecting the posting lists of its rarest n-grams. The
query's candidates are the union over its clauses, and only those names are fetched and matched.

Searches return the lowest matching ids, so names are indexed by ascending id in tiers of increasing
size. A common keyword reaches the result limit in the first tier and never reads its long posting
lists in later tiers. Within a tier, posting lists are split into segments of bounded size. Names
added later go into new segments, so existing posting lists are never rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from scholarweave.operators import search
from scholarweave.operators.search import CLAUSE_KEY, NGRAM_WIDTHS, QUERY_KEY
from scholarweave.plans import limits
from scholarweave.plans.combining import union_all
from scholarweave.plans.partitioning import repartition_if_small, estimate_partitions
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured
from scholarweave.sources.store import Store, Table, merge_sums

POSTINGS = Table(
    "postings", "list bigint, segment bigint, ids array<bigint>", key="list"
)
GRAMS = Table("grams", "gram bigint, names bigint", merge_sums("gram"), key="gram")

# Tables to commit, and their metadata.
Changes = tuple[dict[Table, DataFrame], dict[str, Any]]

_TIER_GROWTH_FACTOR = 32
_NAMES_PER_SEGMENT = 4_096
# Approximate number of rows a name expands to during indexing.
_GRAMS_PER_NAME = 100
# A tier's upper bound is the id at this position in a sample of the names sorted by id.
_SAMPLES_PER_TIER = 16
_MAX_INTERSECTED_LISTS = 3
# N-grams of one word tend to co-occur, so each additional one is penalized by this factor.
_SAME_WORD_PENALTY = 8
_POSTING_LIST_SCHEMA = (
    "label string, tier int, segment bigint, run binary, ids array<bigint>"
)


def build_index_rows(names: DataFrame) -> Changes:
    """Build the index tables for ``(label, id, name)`` rows, with tier and segment metadata."""
    names = names.dropna(subset="name")
    num_names = names.count()
    tier_sizes = [limits.NAMES_SEARCHED_FIRST]
    while tier_sizes[-1] < num_names:
        tier_sizes.append(min(num_names, tier_sizes[-1] * _TIER_GROWTH_FACTOR))
    sampled = names.select(
        "label", "id", posexplode(lit(tier_sizes[:-1]).cast("array<long>"))
    )
    sampled = sampled.filter(pmod(xxhash64("id"), "col") < _SAMPLES_PER_TIER)
    bounds = top_n_per_group(sampled, ["label", "pos"], ["id"], _SAMPLES_PER_TIER)
    bounds = (
        bounds.filter(col("position") == _SAMPLES_PER_TIER)
        .select("label", "id")
        .collect()
    )

    segment_counts = [
        math.ceil(tier_size / _NAMES_PER_SEGMENT) for tier_size in tier_sizes
    ]
    segment = pmod(xxhash64("id"), lit(segment_counts)[col("tier")])
    metadata = {
        "tiers": len(tier_sizes),
        "tier_ends": list(map(list, bounds)),
        "segments": segment_counts[-1],
    }
    return (
        _build_index_tables(names, num_names, metadata["tier_ends"], segment),
        metadata,
    )


def build_incremental_index_rows(
    store: Store, names: DataFrame, num_names: int
) -> Changes:
    """Build the index rows to append, and their metadata, for at most ``num_names`` new names."""
    metadata = store.notes()
    num_segments = math.ceil(num_names / _NAMES_PER_SEGMENT)
    segment = metadata["segments"] + pmod(xxhash64("id"), lit(num_segments))
    tables = _build_index_tables(
        names.dropna(subset="name"), num_names, metadata["tier_ends"], segment
    )
    return tables, {"segments": metadata["segments"] + num_segments}


def _build_index_tables(
    names: DataFrame, num_names: int, tier_bounds: list[list], segment: Column
) -> dict[Table, DataFrame]:
    tier = lit(0)
    segment_key = ["label", "tier", "segment"]
    for label, last_id in tier_bounds:
        tier += ((col("label") == label) & (col("id") > last_id)).cast("int")
    # Shuffle the names once, then aggregate their n-grams within each partition.
    segmented = names.withColumn("tier", tier).withColumn("segment", segment)
    segmented = segmented.repartition(
        estimate_partitions(names.sparkSession, num_names * _GRAMS_PER_NAME),
        *segment_key,
    )
    normalized = segmented.dropna(subset="id").withColumn(
        "name", lower("name").cast("binary")
    )
    posting_lists = normalized.groupBy(*segment_key).applyInArrow(
        _build_segment_postings, _POSTING_LIST_SCHEMA
    )
    gram_hash = xxhash64("label", "run").alias("gram")
    posting_lists = materialize(
        posting_lists.select("tier", "segment", gram_hash, "ids")
    )
    postings = posting_lists.withColumn("list", xxhash64("gram", "tier"))
    gram_counts = posting_lists.groupBy("gram").agg(F.sum(size("ids")).alias("names"))
    return {POSTINGS: postings, GRAMS: gram_counts}


def _build_segment_postings(names: pa.Table) -> pa.Table:
    """Build a sorted posting list for each byte n-gram in the names, as ``search`` extracts them."""
    ids, id_indices = np.unique(names["id"].to_numpy(), return_inverse=True)
    texts = names["name"].to_pylist()
    name_bytes = np.frombuffer(b"".join(texts), np.uint8)
    lengths = list(map(len, texts))
    id_index_per_byte = np.repeat(id_indices, lengths)
    remaining_bytes = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(name_bytes)
    )
    grams = [b""]
    list_sizes = [len(ids)]
    posting_ids = [ids]
    rolling_codes = np.zeros(len(name_bytes), np.int64)
    for width in NGRAM_WIDTHS[1:]:
        rolling_codes = 256 * rolling_codes + np.roll(name_bytes, 1 - width)
        packed = np.sort(
            (rolling_codes * len(ids) + id_index_per_byte)[remaining_bytes >= width]
        )
        gram_codes, posting_indices = np.divmod(
            packed[np.diff(packed, prepend=-1) > 0], len(ids)
        )
        gram_codes, counts = np.unique(gram_codes, return_counts=True)
        grams += [value.to_bytes(width) for value in gram_codes.tolist()]
        list_sizes += counts.tolist()
        posting_ids.append(ids[posting_indices])
    posting_lists = pa.ListArray.from_arrays(
        np.cumsum([0, *list_sizes]), np.concatenate(posting_ids)
    )
    segment_keys = names.select(["label", "tier", "segment"]).take(
        np.zeros(len(grams), int)
    )
    return segment_keys.append_column("run", pa.array(grams)).append_column(
        "ids", posting_lists
    )


def _select_rarest_grams(store: Store, queries: DataFrame) -> DataFrame:
    """Select the ``grams`` to intersect per clause, dropping clauses with an unindexed n-gram."""
    required_grams, num_grams = materialize_measured(
        search.extract_required_ngrams(queries).distinct()
    )
    gram_counts = salted_join(
        required_grams,
        store.keyed(GRAMS).near(required_grams),
        ["gram"],
        num_grams,
        "left",
    )
    rank_in_word = row_number().over(
        Window.partitionBy(*CLAUSE_KEY, "word").orderBy("names", "gram")
    )
    gram_counts = gram_counts.withColumn(
        "cost", col("names") * F.pow(_SAME_WORD_PENALTY, rank_in_word)
    )
    rarest = top_n_per_group(
        gram_counts, CLAUSE_KEY, ["cost", "gram"], _MAX_INTERSECTED_LISTS
    ).groupBy(*CLAUSE_KEY)
    rarest = rarest.agg(
        sort_array(collect_list(struct("names", "gram"))).alias("grams")
    )
    satisfiable = rarest.filter(col("grams")[0]["names"].isNotNull())
    return satisfiable.select(*QUERY_KEY, col("grams")["gram"].alias("grams"))


def _find_candidates(
    store: Store, clauses: DataFrame, num_clauses: int, tier: int
) -> DataFrame:
    """Return ``(label, query, id)`` for the names in a tier that contain all ``grams`` of a clause."""
    posting_keys = [
        xxhash64(coalesce(get("grams", i), get("grams", 0)), lit(tier))
        for i in range(_MAX_INTERSECTED_LISTS)
    ]
    postings = store.keyed(POSTINGS).near(
        clauses.select(explode(array(*posting_keys)).alias("list"))
    )
    candidates = salted_join(
        clauses.withColumn("list", posting_keys[0]), postings, ["list"], num_clauses
    )
    for key in posting_keys[1:]:
        candidates = candidates.withColumn("list", key).withColumnRenamed(
            "ids", "so_far"
        )
        candidates = candidates.join(postings, ["list", "segment"])
        candidates = candidates.withColumn(
            "ids", array_intersect("ids", "so_far")
        ).drop("so_far")
    return candidates.select(*QUERY_KEY, explode("ids").alias("id"))


def search_index(
    store: Store,
    num_tiers: int,
    with_names: Callable[[DataFrame, int], DataFrame],
    queries: DataFrame,
    limit: int,
) -> DataFrame:
    """Run queries against the index, returning the same results as the batch search in ``search``.

    ``with_names`` adds names to ``(label, id)`` rows.
    """
    queries, has_regex = search.validate_queries(queries)
    clauses, num_clauses = materialize_measured(_select_rarest_grams(store, queries))
    tier_hits = []
    for tier in range(num_tiers):
        candidates = _find_candidates(
            store, repartition_if_small(clauses, "query"), num_clauses, tier
        )
        candidates, num_candidates = materialize_measured(candidates)
        named_candidates = with_names(
            repartition_if_small(candidates, "id"), num_candidates
        )
        joined = salted_join(named_candidates, queries, QUERY_KEY, num_candidates)
        hits = search.filter_by_pattern(joined, lower("name"), has_regex)
        tier_hits.append(materialize(search.top_hits_by_id(hits, limit)))
        if tier + 1 < num_tiers:
            completed = (
                union_all(tier_hits)
                .groupBy(*QUERY_KEY)
                .count()
                .filter(col("count") >= limit)
            )
            clauses, num_clauses = materialize_measured(
                clauses.join(completed, QUERY_KEY, "anti")
            )
        if not num_clauses:
            break
    return search.append_invalid_queries(
        search.top_hits_by_id(union_all(tier_hits), limit), queries
    )
