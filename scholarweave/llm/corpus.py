"""Corpus table readers and transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    trim,
)

from scholarweave.plans.workspace import new_scratch_path, short_lived_tables
from scholarweave.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for use inside tasks."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return regexp_count(text, lit(WORD)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def deduplicate_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return ``(key_col, value_col)`` with the maximum value for each non-null key.

    Only the keys are shuffled unless there are duplicates.
    """
    keyed_df = df.select(col(key_col).cast("long"), value_col).filter(
        col(key_col).isNotNull()
    )
    max_rows_per_key = (
        keyed_df.groupBy(key_col).count().agg(F.max("count")).first()[0] or 0
    )
    return (
        keyed_df.groupBy(key_col).agg(F.max(value_col).alias(value_col))
        if max_rows_per_key > 1
        else keyed_df
    )


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with one row per ID and no nulls."""
    return deduplicate_by_key(
        documents.select("doc_id", text_or_empty().alias("text")), "doc_id", "text"
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join. Use on the smaller side of a join when it grows with the corpus.

    That side is then hashed per partition rather than broadcast, and the other side is never sorted.
    """
    return df.hint("shuffle_hash")


def unwrap_rows(wrapped_df: DataFrame, added: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, appending ``added`` columns or replacing fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with their own columns.
    """
    # Compute the added columns in a separate projection so their references cannot resolve to struct fields.
    computed_df = wrapped_df.select(
        "row", *(column.alias(f"_{name}") for name, column in added.items())
    )
    replacements = {name.lower(): col(f"_{name}").alias(name) for name in added}
    row_columns = [
        replacements.pop(name.lower(), col("row")[name].alias(name))
        for name in wrapped_df.schema["row"].dataType.names
    ]
    return computed_df.select(*row_columns, *replacements.values())


class StagedResult:
    """Persists result tables that outlive a ``staged_work`` block."""

    def __init__(self, spark: SparkSession):
        self._path = new_scratch_path(spark, "result")
        self._numbers = count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the shared scratch directory and return a DataFrame that reads it back."""
        path = f"{self._path}-{next(self._numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged_work(spark: SparkSession) -> Iterator[StagedResult]:
    """Scope a sequence of steps that share materialized tables, and reclaim their disk space.

    Shuffle files are deleted after each step, and intermediate tables when the block exits.
    """
    result = StagedResult(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with short_lived_tables(spark):
            yield result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
