"""Jobs that run each operator on a full table in a data directory and return one row per result."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    struct,
    when,
)

from scholarweave.llm.arrays import lengths_to_offsets
from scholarweave.llm.bpe import BpeCodec
from scholarweave.llm.corpus import read_corpus, normalize_whitespace, text_or_empty
from scholarweave.llm.html_extraction import extract_main_text
from scholarweave.llm.jaccard_join import find_near_duplicate_groups
from scholarweave.llm.mixing import assign_cyclic_weights, plan_mix
from scholarweave.llm.neighbours import nearest_neighbours
from scholarweave.llm.quality import QUALITY_METRICS, evaluate_quality
from scholarweave.llm.substring_dedup import remove_repeated_passages
from scholarweave.llm.suffix_tree_model import fit_and_score
from scholarweave.llm.token_files import read_token_files, write_token_files
from scholarweave.llm.url_filter import (
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from scholarweave.llm.warc import read_warc, write_warc
from scholarweave.plans.workspace import new_scratch_path

END_OF_DOCUMENT = 2

# URL filtering policy: (host, path, verdict) site rules, plus a blocklist of gambling, pharmacy,
# adult content, spam and advertising patterns for pages that match no site rule.
SITES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
BLOCKED_PATTERNS = [
    *("casino", "bets", "betting", "poker"),
    *("pills", "viagra"),
    *("adult", "porn", "xxx"),
    *("spam", "link-farm"),
    *("ads", "adserver", "/banner/*.gif"),
]


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write documents to token files and read back each one's offset, token count and checksum."""
    output_path = output_path or new_scratch_path(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir), output_path, END_OF_DOCUMENT)
    tokenized = read_token_files(spark, output_path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose ID is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, count=20
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    evaluated = evaluate_quality(read_corpus(spark, data_dir))
    result_columns = ("base_failed", "kept", "n_removed_lines", "n_removed_chars")
    return evaluated.select("doc_id", *QUALITY_METRICS, *result_columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    documents = read_corpus(spark, data_dir)
    mix_plan = plan_mix(documents, assign_cyclic_weights(documents))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.75)."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _ids_sha256(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    bounds = pairwise(lengths_to_offsets(ids.value_lengths().to_numpy()).tolist())
    return pa.array(
        [hashlib.sha256(values[start:end]).hexdigest() for start, end in bounds],
        pa.string(),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token IDs and decoded text."""
    codec = BpeCodec(spark)
    decoded = codec.decode(
        codec.encode(read_corpus(spark, data_dir).select("doc_id", "text"))
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        arrow_udf(_ids_sha256, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score them all."""
    documents = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scored = fit_and_score(documents, ~held_out).withColumn("held_out", held_out)
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scored.select("doc_id", "held_out", *count_columns, "base_score", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page and report the matching site ``rule`` or fallback ``pattern``."""

    def create_literal_df(rows: list[tuple[str, ...]], *column_names: str) -> DataFrame:
        structs = [struct(*map(lit, row)) for row in rows]
        return (
            spark.range(0, 1, 1, 1).select(inline(array(*structs))).toDF(*column_names)
        )

    patterns = create_literal_df(
        [(pattern, "block") for pattern in BLOCKED_PATTERNS], "pattern", "verdict"
    )
    rules = build_site_rules(create_literal_df(SITES, "host", "path", "verdict")).union(
        build_pattern_rules(patterns)
    )
    classified = classify_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    site_rule, pattern_rule = (
        when(col("kind") == kind, col("rule")) for kind in ("site", "pattern")
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = normalize_whitespace(text_or_empty())
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    output_path = output_path or new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), output_path)
    records = read_warc(spark, output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
