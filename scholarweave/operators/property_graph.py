"""The bibliography as a property graph of labelled vertices and typed, weighted edges."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from scholarweave.operators.bibliography import (
    ARTICLE,
    AUTHOR,
    FIELD,
    LABELS,
    Bibliography,
)
from scholarweave.operators.link_list import add_reverse_edges
from scholarweave.operators.network import Network
from scholarweave.plans.combining import sum_counts_with_zero_fill, union_all

# Source and destination vertex labels for each edge type.
EDGE_ENDPOINT_LABELS = {
    "WRITE": (AUTHOR, ARTICLE),
    "WRITTEN": (ARTICLE, AUTHOR),
    "contain": (FIELD, ARTICLE),
    "belong": (ARTICLE, FIELD),
    "coauthor": (AUTHOR, AUTHOR),
    "sameauthor": (ARTICLE, ARTICLE),
}
EDGE_TYPES = tuple(EDGE_ENDPOINT_LABELS)
ALL_LABELS_AND_TYPES = frozenset([*LABELS, *EDGE_TYPES])
# Edge types derived from WRITE edges, each mapped to (endpoint to pair, shared endpoint).
DERIVED_EDGE_TYPES = {"coauthor": ("src", "dst"), "sameauthor": ("dst", "src")}
# Graph name reported for the projection that includes all labels and edge types.
FULL_GRAPH_NAME = "TotalGraph"

VERTEX_SCHEMA = "label string, id bigint, name string"
EDGE_SCHEMA = "type string, src_label string, src bigint, dst_label string, dst bigint, weight bigint"


@dataclass(frozen=True)
class PropertyGraph:
    """Vertices keyed by label and id, and edges whose weight counts parallel relationships.

    ``implied`` lists the derived edge types that are part of the graph but not stored in ``edges``.
    ``contents`` lists the labels and types the graph covers, whether or not they have any rows.
    """

    vertices: DataFrame
    edges: DataFrame
    implied: tuple[str, ...] = ()
    contents: frozenset[str] = ALL_LABELS_AND_TYPES

    @classmethod
    def of(
        cls,
        bibliography: Bibliography,
        labels: Collection[str] = LABELS,
        types: Collection[str] = EDGE_TYPES,
    ) -> PropertyGraph:
        """Build the graph with explicit edges, optionally limited to ``labels`` and ``types``."""
        vertices = bibliography.vertices().filter(col("label").isin(*labels))
        empty_edges = vertices.sparkSession.createDataFrame([], EDGE_SCHEMA).limit(0)
        projected_types = _get_projected_types(labels, types)
        if "WRITE" in projected_types and "contain" in projected_types:
            bibliography.check_all_links()
        edges = [
            to_typed_edges(_pairs(bibliography, type_), type_)
            for type_ in projected_types
        ]
        return cls(
            vertices,
            union_all([empty_edges, *edges]),
            contents=get_projection_contents(labels, types),
        )

    @classmethod
    def compact(
        cls, bibliography: Bibliography, labels: Collection[str] = LABELS
    ) -> PropertyGraph:
        """Build the graph with implicit derived edges, so its size is linear in the link count."""
        if "WRITE" not in _get_projected_types(labels, EDGE_TYPES):
            return cls.of(bibliography, labels)
        base_graph = cls.of(
            bibliography,
            labels,
            [type_ for type_ in EDGE_TYPES if type_ not in DERIVED_EDGE_TYPES],
        )
        return replace(
            base_graph,
            implied=tuple(DERIVED_EDGE_TYPES),
            contents=get_projection_contents(labels),
        )

    def project(
        self, labels: Collection[str] = LABELS, types: Collection[str] = EDGE_TYPES
    ) -> PropertyGraph:
        """Return the subgraph with the given labels and edge types, expanding implied edges."""
        projected_types = _get_projected_types(labels, types)
        edges = [self.edges.filter(col("type").isin(*projected_types))]
        edges += [
            to_typed_edges(
                Network.of(self._authorships(), *DERIVED_EDGE_TYPES[type_]).edges(),
                type_,
            )
            for type_ in self.implied
            if type_ in projected_types
        ]
        vertices = self.vertices.filter(col("label").isin(*labels))
        contents = self.contents & get_projection_contents(labels, types)
        return PropertyGraph(vertices, union_all(edges), contents=contents)

    def extended(self, vertices: DataFrame, edges: DataFrame) -> PropertyGraph:
        """Add vertices and edges. Only derived edges may already exist; their weights add up."""
        edges = self.edges.unionByName(edges)
        if stored_derived_types := [
            type_ for type_ in DERIVED_EDGE_TYPES if type_ not in self.implied
        ]:
            is_derived = col("type").isin(stored_derived_types)
            grouped = edges.filter(is_derived).groupBy(*edges.drop("weight").columns)
            edges = edges.filter(~is_derived).unionByName(
                grouped.agg(F.sum("weight").alias("weight"))
            )
        return replace(self, vertices=self.vertices.unionByName(vertices), edges=edges)

    def without(self, articles: DataFrame, coauthor_edges: DataFrame) -> PropertyGraph:
        """Remove articles by ``article_id``, along with their edges and co-author weights.

        ``coauthor_edges`` holds the ``(src, dst, weight)`` those articles contributed.
        """
        removed_vertices = articles.select(lit(ARTICLE), "article_id")
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = edges.join(
                removed_vertices.toDF(f"{endpoint}_label", endpoint),
                [f"{endpoint}_label", endpoint],
                "anti",
            )
        join_keys = ["type", "src", "dst"]
        removed_weights = coauthor_edges.select(
            lit("coauthor"), "src", "dst", "weight"
        ).toDF(*join_keys, "lost")
        weight = col("weight") - zeroifnull("lost")
        edges = (
            edges.join(removed_weights, join_keys, "left")
            .filter(weight > 0)
            .withColumn("weight", weight)
        )
        vertices = self.vertices.join(
            removed_vertices.toDF("label", "id"), ["label", "id"], "anti"
        )
        return replace(self, vertices=vertices, edges=edges.select(*self.edges.columns))

    def undirected(self, type_: str) -> DataFrame:
        """Return ``(src, dst, weight, reversed)`` for edges of one type, in both directions."""
        return add_reverse_edges(
            self.project(types=[type_]).edges.select("src", "dst", "weight")
        )

    def census(self) -> DataFrame:
        """Return ``(kind, name, n)``: vertex counts by label and relationship counts by type."""
        counts = self.vertices.select(lit("vertex"), "label", lit(1)).union(
            self.edges.select(lit("edge"), "type", "weight")
        )
        for type_ in self.implied:
            _, group_col = DERIVED_EDGE_TYPES[type_]
            groups = self._authorships().groupBy(group_col).count()
            ordered_pairs = col("count") * (col("count") - 1)
            counts = counts.union(groups.select(lit("edge"), lit(type_), ordered_pairs))
        expected_keys = [("vertex", label) for label in LABELS] + [
            ("edge", type_) for type_ in EDGE_TYPES
        ]
        return sum_counts_with_zero_fill(
            counts.toDF("kind", "name", "n"), expected_keys
        )

    def summary(self, name: str = FULL_GRAPH_NAME) -> DataFrame:
        """Return a single ``(graph_name, node_count, relationship_count)`` row."""
        return self.census().select(
            lit(name).alias("graph_name"),
            F.sum(when(col("kind") == "vertex", col("n"))).alias("node_count"),
            F.sum(when(col("kind") == "edge", col("n"))).alias("relationship_count"),
        )

    def _authorships(self) -> DataFrame:
        return self.edges.filter(col("type") == "WRITE")


def summarize_graph(
    bibliography: Bibliography, name: str = FULL_GRAPH_NAME
) -> DataFrame:
    """Compute the full graph's ``summary`` in a single pass, without materialising anything.

    An author or article with k authorships is the source of k relationships and induces k(k-1)
    derived ones, for k squared in total. A field link counts as one relationship in each direction.
    """
    endpoints = bibliography.links(AUTHOR).select(
        posexplode(array("author_id", "article_id"))
    )
    counts = [
        bibliography.vertices().select(lit(1), lit(0)),
        bibliography.links(FIELD).select(lit(0), lit(2)),
        endpoints.groupBy(*endpoints.columns)
        .count()
        .select(lit(0), col("count") * col("count")),
    ]
    columns = ("node_count", "relationship_count")
    totals = (coalesce(F.sum(column), lit(0)).alias(column) for column in columns)
    combined = union_all(df.toDF(*columns) for df in counts)
    return combined.select(lit(name).alias("graph_name"), *totals)


def get_projection_contents(
    labels: Collection[str], types: Collection[str] = EDGE_TYPES
) -> frozenset[str]:
    """Return the vertex labels and edge types included in a projection."""
    return frozenset([*labels, *_get_projected_types(labels, types)])


def _get_projected_types(labels: Collection[str], types: Collection[str]) -> list[str]:
    unknown = (set(labels) - set(LABELS)) | (set(types) - set(EDGE_TYPES))
    if unknown:
        raise ValueError(f"unknown labels or types: {', '.join(sorted(unknown))}")
    return [
        type_
        for type_, endpoints in EDGE_ENDPOINT_LABELS.items()
        if type_ in types and set(endpoints) <= set(labels)
    ]


def _pairs(bibliography: Bibliography, type_: str) -> DataFrame:
    src_label, dst_label = EDGE_ENDPOINT_LABELS[type_]
    if type_ in DERIVED_EDGE_TYPES:
        return bibliography.network(src_label).edges()
    links = (
        bibliography.classifications
        if FIELD in (src_label, dst_label)
        else bibliography.authorships
    )
    return links.select(f"{src_label}_id", f"{dst_label}_id", lit(1)).toDF(
        "src", "dst", "weight"
    )


def to_typed_edges(pairs: DataFrame, type_: str) -> DataFrame:
    """Convert ``(src, dst, weight)`` rows to edges of the given type."""
    src_label, dst_label = EDGE_ENDPOINT_LABELS[type_]
    return pairs.select(
        lit(type_).alias("type"),
        lit(src_label).alias("src_label"),
        "src",
        lit(dst_label).alias("dst_label"),
        "dst",
        col("weight").cast("bigint"),
    )
