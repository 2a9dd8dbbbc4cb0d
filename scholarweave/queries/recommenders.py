"""Jobs that serve the site's two recommenders from the graph store and evaluate them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scholarweave.maintenance import prepare_recommendations
from scholarweave.operators.backtest import backtest, precision_and_recall
from scholarweave.operators.bibliography import Bibliography
from scholarweave.plans.workspace import materialize, new_scratch_path
from scholarweave.queries import defaults
from scholarweave.sources.graph_store import GraphStore
from scholarweave.sources.tables import read_table


def recommendations_from_store(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Return recommendations for each visit that requests them, using the stored graph and ranks.

    The first run builds the store at ``location``. Later runs read only visits from ``data_dir``.
    """
    location = location or new_scratch_path(spark, "graph")
    prepare_recommendations(spark, data_dir, location)
    return GraphStore(spark, location).recommendations(
        read_table(spark, data_dir, "page_visits")
    )


def recommender_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.PREDICTION_DAY,
    location: str | None = None,
) -> DataFrame:
    """Count, per author, the post-cutoff co-authors that each recommender would have suggested.

    Each method's overall precision and recall are written to ``location``.
    """
    results = materialize(backtest(Bibliography.read(spark, data_dir), cutoff))
    precision_and_recall(results).write.parquet(
        location or new_scratch_path(spark, "backtest")
    )
    return results
