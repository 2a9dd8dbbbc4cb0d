"""Streaming sources, mainly directories of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scholarweave.functions.dates import known_before
from scholarweave.plans.workspace import new_scratch_path
from scholarweave.sources.tables import SCHEMAS, read_table, table_path

# Bounds the micro-batch size when a job starts with a large backlog.
MAX_FILES_PER_BATCH = 2_000


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files in a directory, using the declared schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table in place."""
    # A file source requires a directory or a glob. Use a glob, as a table may be a single file.
    return read_file_stream(
        spark, table_path(data_dir, "{" + table_name + "}"), table_name
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server as review submissions with a null ``seq``.

    A socket is not replayable, so in-flight lines are lost when the job stops. Prefer file sources.
    """
    lines = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    seq = lit(None).cast("bigint")
    return lines.select(seq, "timestamp", "value").toDF("seq", "sent_at", "text")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    time_column: str,
    cutoffs: Sequence[date],
) -> Iterator[DataFrame]:
    """Replay a table into a new input directory by period, yielding its stream after each write.

    Periods end at ``cutoffs``, and a final period holds the remaining rows. Rows with a null
    timestamp go into the first period.
    """
    remaining = read_table(spark, data_dir, table_name)
    input_dir = new_scratch_path(spark, "inbox")
    for cutoff in [*cutoffs, None]:
        in_period = known_before(col(time_column), cutoff) if cutoff else lit(True)
        remaining.filter(in_period).write.mode("append").parquet(input_dir)
        remaining = remaining.filter(~in_period)
        yield read_file_stream(spark, input_dir, table_name)
