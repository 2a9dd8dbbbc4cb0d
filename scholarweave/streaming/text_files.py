"""JSON Lines sinks for scored review lines, one ``{"text": ..., "polarity": ...}`` per line."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from scholarweave.operators.reviews import split_review_lines
from scholarweave.operators.scoring import Scorer
from scholarweave.plans.partitioning import repartition_if_small
from scholarweave.sources import files
from scholarweave.streaming.running import BATCH_INTERVAL, for_each_batch

RECORD_SCHEMA = "text string, polarity double"
# Format of the batch timestamp that prefixes each archive folder name.
FOLDER_TIME_FORMAT = "%Y%m%d-%H%M%S"

_SUCCESS_MARKER = "_SUCCESS"


def _records(scored: DataFrame) -> DataFrame:
    return scored.select(to_json(struct("text", "polarity")).alias("value"))


def append_to_text_files(
    submissions: DataFrame,
    scorer: Scorer,
    location: str,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append every scored line under ``records/``, exactly once.

    Each batch is written to a staging folder, then moved to a path based on its batch id.
    A replayed batch is skipped if that path already exists.
    """

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        batch_dir = f"{location}/records/batch-{batch_id:010d}"
        if not files.exists(spark, batch_dir):
            staging_dir = f"{location}/drafts/{uuid.uuid4().hex}"
            _records(scorer(repartition_if_small(lines))).write.text(staging_dir)
            files.commit_directory(spark, staging_dir, batch_dir)

    lines = split_review_lines(submissions.select("text"))
    return for_each_batch(lines, append_batch, f"{location}/progress", interval)


def read_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``(text, polarity)`` records committed by ``append_to_text_files``."""
    folders = (
        [f"{location}/records"] if files.exists(spark, f"{location}/records") else []
    )
    return spark.read.schema(RECORD_SCHEMA).json(
        folders, mode="FAILFAST", recursiveFileLookup=True
    )


class BatchArchive:
    """A text file archive with one folder per batch, uniquely named ``<timestamp>-<batch_id>``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def add(self, scored: DataFrame, batch_id: int) -> None:
        """Archive a batch unless it has already been written successfully."""
        suffix = f"-{batch_id:010d}"
        if not self._complete_folders(f"*{suffix}"):
            now = datetime.now(UTC).strftime(FOLDER_TIME_FORMAT)
            batch_dir = f"{self.location}/batches/{now}{suffix}"
            _records(scored).write.text(batch_dir)

    def read(self) -> DataFrame:
        """Read all archived lines as ``(text, polarity, folder)``, ignoring incomplete folders."""
        reader = self.spark.read.schema(RECORD_SCHEMA)
        records = reader.json(self._complete_folders("*"), mode="FAILFAST")
        return records.withColumn(
            "folder", element_at(split("_metadata.file_path", "/"), -2)
        )

    def _complete_folders(self, pattern: str) -> list[str]:
        markers = files.glob_paths(
            self.spark, f"{self.location}/batches/{pattern}/{_SUCCESS_MARKER}"
        )
        return [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]


def archive_batches(
    submissions: DataFrame,
    scorer: Scorer,
    archive: BatchArchive,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Archive the scored lines of every non-empty batch."""
    return for_each_batch(
        split_review_lines(submissions.select("text")),
        lambda lines, batch_id: archive.add(
            scorer(repartition_if_small(lines)), batch_id
        ),
        f"{archive.location}/progress",
        interval,
    )
