"""Quality filters for repetition within a document and boilerplate lines shared across a host.

All logic uses native DataFrame expressions. Lines are counted by hash, so full texts are shuffled
only when the caller selects them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    crc32,
    first,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from scholarweave.functions.reuse import with_pushdown_barrier, let
from scholarweave.llm.corpus import (
    WORD,
    hint_shuffle_hash,
    staged_work,
    text_or_empty,
    unwrap_rows,
)
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
# MinHash parameters for near-duplicate detection: hashes per sketch and words per shingle.
_SKETCH_SIZE, _SHINGLE_WORDS = 128, 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept."""

    min_words: int = 20
    # A word counts as repeated if it is in an n-gram of this length that occurs more than once.
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # A line is removed if its document frequency within its host exceeds both of these limits.
    max_line_documents: int = 10
    max_line_share: float = 0.005
    # If set, documents that contain a line and are at least this similar to its representative
    # count as one. Near-duplicates then retain their shared body, so deduplication can keep one.
    near_copy_similarity: float | None = None
    # A document is rejected if more than this percentage of its word characters is removed.
    max_removed_percent: int = 70


DEFAULT_RULES = QualityRules()


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams, sorting to make equal n-grams adjacent."""
    starts = sequence(lit(1), size(words) - width + 1)

    def build_ngram(start: Column) -> Column:
        ngram_text = array_join(F.slice(words, start, width), " ")
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, index + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions, lambda pos, i: least(pos - get(positions, i - 1), lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Fast path: most texts have no repeats, so skip the sort when all n-gram hashes are distinct.
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, width)))
    return (
        when(size(words) <= width, 0)
        .when(size(array_distinct(hashes)) == size(words) - width + 1, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_repeated_starts),
                count_covered_words,
            )
        )
    )


def compute_text_metrics(text: Column, repeat_window: int) -> Column:
    """Return a struct of ``QUALITY_METRICS`` for a non-null text column."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL)),
            let(
                lines, lambda nonblank: size(nonblank) - size(array_distinct(nonblank))
            ),
            _count_repeated_words(words, repeat_window),
        )
        named_values = zip(QUALITY_METRICS, values, strict=True)
        return struct(*(value.cast("long").alias(name) for name, value in named_values))

    return let(regexp_extract_all(text, lit(WORD), 0), build_metrics)


def _row_key(host: str) -> Column:
    """Build a join key that handles null or duplicate IDs and avoids skew from duplicate texts."""
    text = text_or_empty()
    return struct(
        xxhash64("doc_id", host, text).alias("hash"), crc32(text).alias("check")
    )


def _hash_lines(documents: DataFrame, host: str) -> DataFrame:
    """Return one row per non-blank line, hashed ignoring case, whitespace and numeric values."""
    text = text_or_empty()
    document_keys = struct(
        _row_key(host).alias("key"),
        xxhash64(host).alias("host"),
        xxhash64(text).alias("text"),
    )
    keyed = documents.select(
        with_pushdown_barrier(document_keys).alias("owner"), text.alias("whole")
    )
    lines = keyed.select(
        "owner.*", posexplode(split("whole", "\n")).alias("place", "line")
    )
    stripped_lines = lines.withColumn(
        "line", with_pushdown_barrier(regexp_replace("line", _SPACE, ""))
    )
    normalised = regexp_replace(lower("line"), "[0-9]+", "0")
    return stripped_lines.filter(col("line") != "").withColumns(
        {"line": xxhash64("host", normalised), "chars": length("line")}
    )


def _minhash_sketch(text: Column) -> Column:
    """Return a sorted bottom-k MinHash sketch of a text's shingles (Broder, 1997)."""

    def build_sketch(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        hashes = transform(
            starts, lambda start: F.hash(F.slice(words, start, _SHINGLE_WORDS))
        )
        return F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_SIZE)

    return let(regexp_extract_all(lower(text), lit(WORD), 0), build_sketch)


def _count_near_duplicates(
    documents: DataFrame,
    lines: DataFrame,
    row_count: int,
    frequent_lines: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return ``(line, copies)``, counting near-duplicates of each frequent line's representative.

    Only documents that contain the line are counted. The representative (``leader``) is the one
    with the smallest text hash, so it most likely belongs to the largest near-duplicate group.
    """
    occurrences = salted_join(
        lines.select("line", "text"),
        frequent_lines.select("line", "leader"),
        ["line"],
        row_count,
    )
    occurrences, row_count = materialize_measured(
        occurrences.filter(col("text") != col("leader")).distinct()
    )
    text = text_or_empty()
    sketches = documents.select(
        xxhash64(text).alias("text"), _minhash_sketch(text).alias("sketch")
    )
    sketches = materialize(sketches.groupBy("text").agg(first("sketch")))
    pairs = occurrences.select("text", "leader").distinct()
    pairs = hint_shuffle_hash(pairs).join(sketches.toDF("text", "ours"), "text")
    pairs = salted_join(pairs, sketches.toDF("leader", "theirs"), ["leader"], row_count)
    union_sketch = F.slice(sort_array(array_union("ours", "theirs")), 1, _SKETCH_SIZE)
    shared_hashes = array_intersect(array_intersect("ours", "theirs"), union_sketch)
    similar_pairs = pairs.filter(
        size(shared_hashes) >= min_similarity * size(union_sketch)
    ).select("text", "leader")
    near_duplicates = occurrences.join(
        materialize(similar_pairs), ["text", "leader"], "semi"
    )
    return near_duplicates.groupBy("line").agg(count("*").alias("copies"))


def _find_frequent_lines(
    documents: DataFrame, lines: DataFrame, row_count: int, rules: QualityRules
) -> DataFrame:
    """Return the hashes of lines above their host's frequency limit. Duplicate texts count once."""
    aggregations = count_distinct("text").alias("holders"), F.min("text").alias(
        "leader"
    )
    line_stats = lines.groupBy("host", "line").agg(*aggregations)
    host_counts = lines.groupBy("host").agg(count_distinct("text").alias("documents"))
    limit = greatest(
        lit(rules.max_line_documents), rules.max_line_share * col("documents")
    )
    candidates = line_stats.filter(col("holders") > rules.max_line_documents).join(
        host_counts, "host"
    )
    frequent_lines, frequent_count = materialize_measured(
        candidates.filter(col("holders") > limit)
    )
    if frequent_count and rules.near_copy_similarity is not None:
        duplicate_counts = _count_near_duplicates(
            documents, lines, row_count, frequent_lines, rules.near_copy_similarity
        )
        distinct_count = col("holders") - zeroifnull("copies")
        frequent_lines = materialize(
            frequent_lines.join(duplicate_counts, "line", "left").filter(
                distinct_count > limit
            )
        )
    return frequent_lines.select("line")


def _find_lines_to_remove(
    documents: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    """Return ``(key, places, chars)``: the line indices and character count to remove per row.

    Rows without boilerplate lines are omitted.
    """
    with staged_work(documents.sparkSession) as stage:
        lines, row_count = materialize_measured(_hash_lines(documents, host))
        frequent_lines = _find_frequent_lines(documents, lines, row_count, rules)
        boilerplate = salted_join(lines, frequent_lines, ["line"], row_count, "semi")
        removed_lines = collect_set(struct("place", "chars"))
        removed_chars = aggregate(
            removed_lines["chars"], lit(0).cast("long"), lambda acc, x: acc + x
        )
        removals = boilerplate.groupBy("key").agg(
            removed_lines["place"].alias("places"), removed_chars.alias("chars")
        )
        return stage.keep(removals)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def evaluate_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate lines and flag the documents to keep.

    The input must have ``doc_id``, ``text`` and the ``host`` column. These columns are added:

    - ``QUALITY_METRICS``: counts of words, code points in words, symbols, lines that duplicate an
      earlier line, and words in repeated n-grams;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``clean_text``, ``n_removed_lines`` and ``n_removed_chars``: the text without boilerplate
      and the amount removed;
    - ``kept``: the document passed the base checks and is within ``max_removed_percent``.

    Texts are never truncated, and a value exactly at a threshold passes. Exact duplicates count as
    one document and get the same result, so their lines are not mistaken for boilerplate; removing
    them is left to deduplication. All rows are returned regardless of ID. A null text has no words
    and stays null. Null hosts form their own group. Other columns pass through unless an added
    column has the same name. Empty input produces empty output.
    """
    with_metrics = documents.select(
        struct("*").alias("row"),
        _row_key(host).alias("key"),
        with_pushdown_barrier(
            compute_text_metrics(text_or_empty(), rules.repeat_window)
        ).alias("measures"),
    )
    joined = with_metrics.join(
        hint_shuffle_hash(_find_lines_to_remove(documents, host, rules)), "key", "left"
    )
    metrics = col("measures")
    removed_indices = col("places")
    removed_chars = coalesce("chars", lit(0))
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    exceeds_removal_limit = (
        100 * removed_chars > rules.max_removed_percent * metrics["word_chars"]
    )
    new_columns = {name: metrics[name] for name in QUALITY_METRICS} | {
        "base_failed": base_failed,
        "clean_text": _remove_lines(col("row.text"), removed_indices),
        "n_removed_lines": coalesce(array_size(removed_indices), lit(0)).cast("long"),
        "n_removed_chars": removed_chars,
        "kept": ~base_failed & ~exceeds_removal_limit,
    }
    return unwrap_rows(joined, new_columns)


def filter_by_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return rows that pass ``evaluate_quality``, with the input columns and cleaned ``text``."""
    wrapped = documents.select("doc_id", "text", host, struct("*").alias("row"))
    accepted = evaluate_quality(wrapped, host, rules).filter("kept")
    return unwrap_rows(accepted, {"text": col("clean_text")})
