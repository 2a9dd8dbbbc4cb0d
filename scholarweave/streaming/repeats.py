"""Deduplication of redelivered rows against the full processing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scholarweave.plans.combining import filter_new_rows
from scholarweave.plans.workspace import materialize


def deduplicate_batch(
    batch: DataFrame, history: DataFrame, seq_column: str
) -> DataFrame:
    """Return the distinct rows of a batch whose ``seq_column`` value is not in the history.

    Sequence numbers increase over time, so filtering on the batch's range lets Parquet skip most
    of the history.
    """
    min_seq, max_seq = batch.agg(F.min(seq_column), F.max(seq_column)).first()
    history_in_range = history.filter(col(seq_column).between(min_seq, max_seq))
    return materialize(
        filter_new_rows(batch.distinct(), history_in_range, [seq_column])
    )
