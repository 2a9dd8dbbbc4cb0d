"""Helpers for starting streaming queries with a processing-time or available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scholarweave.plans.workspace import short_lived_tables

BATCH_INTERVAL = "10 seconds"
# Pass as the interval to process all available data and then stop.
AVAILABLE_NOW = None


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint_dir`` if it holds a checkpoint."""
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass every non-empty micro-batch and its id to ``handler``, which must be idempotent."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            with short_lived_tables(batch.sparkSession):
                handler(batch, batch_id)

    return start(
        stream.writeStream.foreachBatch(process_batch), checkpoint_dir, interval
    )
