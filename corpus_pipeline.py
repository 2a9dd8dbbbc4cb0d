"""Turn raw documents into token ids for training: filter, deduplicate, mix and encode.

    python corpus_pipeline.py DATA OUTPUT

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Every stage processes the full text, passes other
columns through regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from scholarweave.llm.bpe import BpeCodec
from scholarweave.llm.corpus import read_corpus, staged_work, unwrap_rows
from scholarweave.llm.jaccard_join import drop_near_duplicates
from scholarweave.llm.mixing import assign_cyclic_weights, mix_sources
from scholarweave.llm.quality import QualityRules, filter_by_quality
from scholarweave.llm.substring_dedup import remove_repeated_passages
from scholarweave.plans.workspace import materialize
from scholarweave.session import create_session

# Two near-duplicates of a document can be less similar to each other than to the original.
QUALITY_RULES = QualityRules(near_copy_similarity=0.5)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive and heavily stripped documents.

    Exact and near-duplicates count once towards a line's frequency, so they reach the next stage
    intact. Null and empty texts are dropped. Rows with null or duplicate ids are filtered like any
    other row, and a null source is treated as its own source.
    """
    return _refresh_char_count(filter_by_quality(docs, rules=QUALITY_RULES))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near-duplicates.

    Rows with a null id are dropped. For duplicate ids, the row with the maximum text value is kept.
    Null and empty texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, and drop documents left with no words.

    Null and empty texts and rows with a null id pass through unchanged. For duplicate ids, only the
    rows with the maximum text value are considered.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_fully_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _refresh_char_count(
        unwrap_rows(deduped_df.filter(~is_fully_removed), {"text": col("text")})
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match source weights that cycle 1, 2, 3.

    The null source sorts last, a null text counts as zero words, and each duplicate row is sampled
    separately.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of each row in the mix with ``token_ids`` and ``n_tokens``.

    Existing columns with those names are overwritten. Null and empty texts produce no tokens, and
    no rows are dropped.
    """
    return BpeCodec(spark).encode(docs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's ``documents`` table, materializing each one as Parquet.

    Stage outputs are written to the shared directory, and only the final one is kept after the run.
    """
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with staged_work(spark) as staging:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return staging.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where to write the token ids; it must not exist yet"
    )
    args = parser.parse_args()
    run(create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
