"""Adjacency tables, one per traversal direction, bucketed by source id.

The tables are append-only: a row with ``sign`` 1 adds a link and a row with -1 retracts it, so
updates never rewrite existing data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scholarweave.operators.bibliography import ARTICLE, AUTHOR, FIELD
from scholarweave.plans.skew import salted_join
from scholarweave.sources.store import Store, Table

_ADJACENCY_TABLES = {
    (src, dst): Table(
        f"{dst}s_of_{src}",
        f"{src}_id bigint, {dst}_id bigint, sign int",
        key=f"{src}_id",
    )
    for src, dst in ((AUTHOR, ARTICLE), (ARTICLE, AUTHOR), (ARTICLE, FIELD))
}


def build_adjacency_rows(
    label: str, links: DataFrame, sign: int = 1
) -> dict[Table, DataFrame]:
    """Return the rows to commit to each table to add or retract ``(LABEL_id, article_id)`` links."""
    signed_links = links.withColumn("sign", lit(sign))
    return {
        table: signed_links
        for labels, table in _ADJACENCY_TABLES.items()
        if label in labels
    }


@dataclass(frozen=True)
class Adjacency:
    """A store's adjacency tables, plus ``size`` uncommitted signed authorship rows."""

    store: Store
    pending: DataFrame | None = None
    size: int = 0

    def signed_hop(
        self, df: DataFrame, src: str, dst: str, num_keys: int = 0
    ) -> DataFrame:
        """Join ``df`` to the signed link rows on ``SRC_id``. ``num_keys`` estimates its key count."""
        table = _ADJACENCY_TABLES[src, dst]
        joined = self.store.keyed(table).join(df, keys=num_keys)
        if self.pending is None or dst == FIELD:
            return joined
        return joined.unionByName(salted_join(self.pending, df, [table.key], self.size))

    def hop(self, df: DataFrame, src: str, dst: str, num_keys: int = 0) -> DataFrame:
        """Expand distinct rows with ``SRC_id`` into one row per active link, adding ``DST_id``."""
        joined = self.signed_hop(df, src, dst, num_keys)
        if (
            self.pending is not None
            or len(self.store.keyed(_ADJACENCY_TABLES[src, dst]).parts) > 1
        ):
            net_signs = joined.groupBy(*df.columns, f"{dst}_id").agg(
                F.sum("sign").alias("sign")
            )
            joined = net_signs.filter(col("sign") > 0)
        return joined.select(*df.columns, f"{dst}_id")
