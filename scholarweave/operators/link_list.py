"""Directed graphs represented as a plain edge list of ``(source, target)`` links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, log, when

from scholarweave.operators.relay import MessagePasser
from scholarweave.plans.loop import Loop
from scholarweave.plans.skew import HotKeys
from scholarweave.plans.workspace import materialize_measured

# A node's display radius is this factor times the natural logarithm of its degree.
RADIUS_SCALE = 10


def drop_incomplete_links(links: DataFrame) -> DataFrame:
    """Rename the endpoints to ``src`` and ``dst`` and drop links where either is null."""
    edges = links.withColumnsRenamed({"source": "src", "target": "dst"})
    return edges.filter(col("src").isNotNull() & col("dst").isNotNull())


def add_reverse_edges(
    edges: DataFrame, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return every edge in both directions, with a ``reversed`` flag marking the swapped copy."""
    is_reversed = col("reversed")
    return edges.withColumn("reversed", explode(lit([False, True]))).withColumns(
        {
            src: when(is_reversed, col(dst)).otherwise(col(src)),
            dst: when(is_reversed, col(src)).otherwise(col(dst)),
        }
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("id"))


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of every edge endpoint."""
    return _explode_endpoints(edges).distinct()


def compute_node_sizes(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, radius)``, where ``degree`` is in-degree plus out-degree."""
    degrees = _explode_endpoints(edges).groupBy("id").agg(count("*").alias("degree"))
    return degrees.withColumn("radius", RADIUS_SCALE * log("degree"))


def get_induced_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both appear in the ``id`` column of ``nodes``."""
    induced = edges
    for endpoint in ("src", "dst"):
        induced = induced.join(
            nodes.select(col("id").alias(endpoint)), endpoint, "semi"
        )
    return induced.select(*edges.columns)


@dataclass(frozen=True)
class Digraph:
    """A graph of distinct ``(src, dst, weight)`` edges, where ``weight`` counts parallel links."""

    edges: DataFrame
    size: int

    @classmethod
    def of(cls, edges: DataFrame) -> Digraph:
        """Build a graph from ``(src, dst)`` rows, which may contain duplicates."""
        weighted_edges = edges.groupBy("src", "dst").agg(count("*").alias("weight"))
        return cls(*materialize_measured(weighted_edges))

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    def relay(self, loop: Loop) -> MessagePasser:
        """Pin the edges for reuse across loop iterations and return a message passer over them."""
        edges = self.edges.withColumnRenamed("src", "id")
        return MessagePasser(
            loop.pin(edges, HotKeys.find(edges, ["id"], size=self.size))
        )
