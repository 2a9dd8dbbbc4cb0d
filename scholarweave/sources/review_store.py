"""The review store: one polarity per exact line of text, with last-write-wins upserts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, signum, when

from scholarweave.operators.scoring import Scorer
from scholarweave.sources.store import Store, Table, merge_latest

REVIEWS = Table(
    "reviews", "text string, polarity double, run int", merge_latest("text")
)


class ReviewStore:
    """Reviews stored at one location. ``run`` is an optional number identifying the deployment."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    @classmethod
    def seeded(cls, reviews: DataFrame, location: str) -> ReviewStore:
        """Open a store, seeding it with the given distinct ``(text, polarity)`` rows if it is new."""
        review_store = cls(reviews.sparkSession, location)
        if not review_store.store.exists():
            review_store.store.commit(replace={REVIEWS: _with_null_run(reviews)})
        return review_store

    def reviews(self) -> DataFrame:
        """Return ``(text, polarity, run)`` for every stored text."""
        return self.store.read(REVIEWS)

    def upsert(
        self,
        lines: DataFrame,
        scorer: Scorer,
        batch_id: int | None = None,
        run: int | None = None,
    ) -> None:
        """Deduplicate, score and upsert the texts. The cost depends only on the input lines."""
        if not self.store.has_batch(batch_id):
            scored = scorer(lines.select("text").distinct()).withColumn("run", lit(run))
            self.store.commit(append={REVIEWS: scored}, batch_id=batch_id)

    def backfill(self, lines: DataFrame, scorer: Scorer) -> DataFrame:
        """Rewrite the store with a backlog merged in, and return ``(text, polarity, action)``."""
        existing = self.reviews().withColumnRenamed("polarity", "stored")
        incoming = scorer(lines.select("text").distinct()).withColumn(
            "submitted", lit(True)
        )
        action = (
            when(col("submitted").isNull(), "kept")
            .when(col("stored").isNull(), "inserted")
            .otherwise("updated")
        )
        merged = existing.join(incoming, "text", "full").select(
            "text",
            coalesce("polarity", "stored").alias("polarity"),
            when(col("submitted").isNull(), col("run")).alias("run"),
            action.alias("action"),
        )
        return self._rewrite(merged, "action string")

    def rescore(self, scorer: Scorer) -> DataFrame:
        """Rescore every stored text and return ``(text, old_polarity, polarity, flipped)``."""
        old_scores = self.reviews().select(
            "text", col("polarity").alias("old_polarity")
        )
        rescored = self._rewrite(
            _with_null_run(scorer(old_scores)), "old_polarity double"
        )
        sign_changed = signum("old_polarity") != signum("polarity")
        return rescored.select(
            "text", "old_polarity", "polarity", sign_changed.alias("flipped")
        )

    def compact(self) -> None:
        """Compact all upserts into one table to avoid merging on read."""
        self.store.commit(replace={REVIEWS: self.reviews()})

    def _rewrite(self, reviews: DataFrame, extra_column_ddl: str) -> DataFrame:
        """Overwrite the store and read it back with an extra column that other readers ignore."""
        extended_table = replace(
            REVIEWS, schema=f"{REVIEWS.schema}, {extra_column_ddl}"
        )
        self.store.commit(replace={extended_table: reviews})
        return self.store.read(extended_table).drop("run")


def _with_null_run(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("run", lit(None))
