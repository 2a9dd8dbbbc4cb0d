"""Mix sources to target weights using systematic sampling.

Within a source, each document gets a consecutive interval whose length is its expected number of
copies. All intervals are shifted by one random offset, and a document is emitted once per integer
in its interval. Its copy count is thus the expectation rounded up or down, and rounding errors do
not accumulate. Documents are ordered by size, which keeps the sampled word count within about one
document of the target.

The prefix sum is computed in two levels so that no source has to fit in a single task: within each
stratum (one size class and one range of random sort keys), and across the stratum totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scholarweave.functions.reuse import with_pushdown_barrier
from scholarweave.llm.corpus import (
    hint_shuffle_hash,
    staged_work,
    text_or_empty,
    unwrap_rows,
    word_count,
)
from scholarweave.plans import limits
from scholarweave.plans.workspace import materialize

# Documents per range of random sort keys. The ranges split even a very large group of duplicates.
DOCUMENTS_PER_RANGE = 10_000

# Expected copies are summed as fixed-point integers with this many fractional bits, so that results
# do not depend on summation order.
_DECIMAL_PLACES = 24
_CLASSES_PER_DOUBLING = 32
_STRATUM_KEY = ["group", "size_class", "lot_range"]


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("group")


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def _allocate_word_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Allocate words by weight, redistributing any excess over a source's capacity until stable."""
    weight = col("weight")
    capacity = col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity < weight * words_per_weight
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _assign_strata(documents: DataFrame, seed: int) -> DataFrame:
    """Add each row's word count, a random sort key (``lot``) and the stratum derived from them."""
    text = text_or_empty()
    sampling_fields = struct(
        word_count(text).alias("size"), xxhash64("doc_id", text, lit(seed)).alias("lot")
    )
    rows = documents.select(
        struct("*").alias("row"),
        _source_join_key(),
        with_pushdown_barrier(sampling_fields).alias("own"),
    )
    # Ranges preserve the sort key order, so the number of ranges does not affect the sample.
    n_ranges = min(
        limits.MAX_SALT_BUCKETS, 2 + documents.count() // DOCUMENTS_PER_RANGE
    )
    size_class = floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING)
    return rows.select("row", "group", "own.*").withColumns(
        {
            "size_class": size_class,
            "lot_range": shiftright("lot", 64 - (n_ranges - 1).bit_length()),
        }
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix that contains ``share`` of the total words.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``weights`` has ``source`` and ``weight``.
    Adds ``size`` (word count), ``source_size``, ``target`` (the source's target word count, capped
    at ``max_repeats`` times its size) and ``copies``, from 0 to ``max_repeats``.

    The mix is deterministic for the same rows and seed, regardless of partitioning; ties in size
    are broken by a seeded hash. Null is treated as a separate source. A source with no words or no
    positive weight gets no copies, and duplicate weight rows are summed. A null or empty text has
    size 0. Very long texts are counted and sampled whole, so a source may miss its target by the
    size of such a text. Every row counts as a document, even with a null or duplicate id. Other
    columns pass through unless their name clashes with an added one. Empty input gives empty output.
    """
    rows = _assign_strata(documents, seed)
    clamped_weight = greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
    with staged_work(documents.sparkSession) as result:
        totals = (count("*").alias("rows"), F.sum("size").alias("words"))
        strata = materialize(rows.groupBy(*_STRATUM_KEY).agg(*totals))
        sources = strata.groupBy("group").agg(F.sum("words").alias("source_size"))
        weighted = sources.join(
            weights.groupBy(_source_join_key()).agg(clamped_weight), "group", "left"
        )
        sources = _allocate_word_targets(
            materialize(weighted.fillna(0.0, "weight")), share, max_repeats
        )

        sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        sources = sources.withColumn(
            "expected", F.round(sampling_rate * 2**_DECIMAL_PLACES).cast("long")
        )
        offset = pmod(xxhash64("group", lit(seed)), lit(2**_DECIMAL_PLACES))
        stratum_length = col("rows") * col("expected")
        source_window = Window.partitionBy("group").orderBy("size_class", "lot_range")
        begin = offset + F.sum(stratum_length).over(source_window) - stratum_length
        with_offsets = strata.join(sources, "group").withColumn("begin", begin)
        strata = result.keep(
            with_offsets.select(
                *_STRATUM_KEY, "source_size", "target", "expected", "begin"
            )
        )

    stratum_window = (
        Window.partitionBy(*_STRATUM_KEY)
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = col("begin") + F.sum("expected").over(stratum_window)
    copies = shiftright(end, _DECIMAL_PLACES) - shiftright(
        end - col("expected"), _DECIMAL_PLACES
    )
    added_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(
        rows.join(hint_shuffle_hash(strata), _STRATUM_KEY),
        added_cols | {"copies": copies},
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, by the copy count that ``plan_mix`` assigns to it."""
    wrapped = documents.select("doc_id", "text", "source", struct("*").alias("row"))
    planned = plan_mix(wrapped, weights, share, max_repeats, seed)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unwrap_rows(planned.select("row", exploded_copies), {})
