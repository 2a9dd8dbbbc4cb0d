"""Access to the imported authors, articles, fields and the links between them."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scholarweave.operators.network import Network
from scholarweave.plans.combining import union_all
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.partitioning import build_pushdown_filters, make_probe_preparer
from scholarweave.plans.workspace import materialize, materialize_measured
from scholarweave.sources.tables import Tables

AUTHOR = "author"
ARTICLE = "article"
FIELD = "field"
ENTITY_TABLES = {AUTHOR: "authors", ARTICLE: "articles", FIELD: "research_fields"}
LABELS = tuple(ENTITY_TABLES)
# The link table for each label, with foreign keys ``LABEL_id`` and ``article_id``.
LINK_TABLES = {AUTHOR: "authorships", FIELD: "article_fields"}
GRAPH_TABLES = (*ENTITY_TABLES.values(), *LINK_TABLES.values())


@dataclass(frozen=True)
class Bibliography:
    """A view of the five raw graph tables, keyed by table name.

    Ids are unique only within a label. Raw link rows may contain duplicates or dangling references;
    a valid link is a distinct pair of ids that both exist. A stored graph is ``checked``: its links
    are already validated. It may also provide precomputed global ``ranks`` per label.
    """

    tables: Mapping[str, DataFrame]
    checked: bool = False
    ranks: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Bibliography:
        """Load the bibliography from a data directory."""
        return cls(Tables(spark, data_dir))

    def entities(self, label: str) -> DataFrame:
        """Return ``(id, name)`` for all authors, articles or fields."""
        return self.tables[ENTITY_TABLES[label]]

    @property
    def authors(self) -> DataFrame:
        return self.entities(AUTHOR)

    @property
    def articles(self) -> DataFrame:
        return self.entities(ARTICLE)

    @property
    def fields(self) -> DataFrame:
        return self.entities(FIELD)

    def vertices(self, labels: Iterable[str] = LABELS) -> DataFrame:
        """Return ``(label, id, name)`` for all entities with the given labels."""
        return union_all(
            self.entities(label).select(lit(label).alias("label"), "id", "name")
            for label in labels
        )

    def link_rows(self, label: str) -> DataFrame:
        """Return the rows that link articles to authors or fields, without validating them."""
        return self.tables[LINK_TABLES[label]]

    def links(self, label: str, df: DataFrame | None = None) -> DataFrame:
        """Return the valid ``(LABEL_id, article_id)`` links in ``df``, by default the whole table."""
        if df is None and self.checked:
            return self.link_rows(label)
        df = self.link_rows(label) if df is None else df
        return self.with_known_ends(
            label, df.select(f"{label}_id", "article_id").distinct()
        )

    def with_known_ends(self, label: str, df: DataFrame) -> DataFrame:
        """Keep the link rows whose foreign keys both reference existing entities.

        Ids are unique, so an inner join only filters. Unlike a semi join, it lets Spark broadcast
        the link rows instead of the entities, which matters for small imports.
        """
        valid_df = df
        for endpoint in (label, ARTICLE):
            valid_df = valid_df.join(
                self.entities(endpoint).select("id").toDF(f"{endpoint}_id"),
                f"{endpoint}_id",
            )
        return valid_df.select(*df.columns)

    def links_of_batch(self, label: str, df: DataFrame) -> DataFrame:
        """Return the valid links in a batch, pushing its ids down as entity filters if it is small."""
        df, size = materialize_measured(df.select(f"{label}_id", "article_id").dropna())
        filters = build_pushdown_filters(df, size)
        filtered_tables = {}
        for endpoint in (label, ARTICLE):
            ids = self.entities(endpoint).select("id").toDF(f"{endpoint}_id")
            filtered_tables[ENTITY_TABLES[endpoint]] = ids.filter(
                filters[f"{endpoint}_id"]
            ).toDF("id")
        return Bibliography(filtered_tables).links(label, df)

    def around(self, authors: DataFrame, hops: int) -> Bibliography:
        """Restrict authorships to the articles reachable within ``hops`` hops of the given authors.

        The traversal uses the raw link rows, so only the visited rows need validating afterwards.
        """
        raw_links = self.link_rows(AUTHOR)
        reached = authors.select(col("id").alias("author_id"))
        prepare_probe = make_probe_preparer(raw_links)
        for join_key in ["author_id", "article_id"] * hops:
            reached = raw_links.join(
                prepare_probe(reached.select(join_key)), join_key, "semi"
            )
        subgraph_links = (materialize if self.checked else prepare_probe)(
            reached.select(*raw_links.columns)
        )
        return Bibliography(
            ChainMap({LINK_TABLES[AUTHOR]: subgraph_links}, self.tables), self.checked
        )

    @cached_property
    def coauthors(self) -> Network:
        """The network of authors connected by co-authored articles."""
        return self._tied_by_articles(AUTHOR)

    @cached_property
    def overlapping_fields(self) -> Network:
        """The network of fields connected by shared articles."""
        return self._tied_by_articles(FIELD)

    def _tied_by_articles(self, label: str) -> Network:
        links = self.links(label).toDF("id", "group")
        return Network(links, links.count()) if self.checked else Network.of(links)

    def check_all_links(self) -> None:
        """Compute the author and field links in parallel, for jobs that need both."""
        run_in_parallel(
            self.authors.sparkSession,
            [lambda: self.coauthors, lambda: self.overlapping_fields],
        )

    @property
    def authorships(self) -> DataFrame:
        """``(author_id, article_id)``: all valid author links, computed once."""
        return self.coauthors.memberships.toDF("author_id", "article_id")

    @property
    def classifications(self) -> DataFrame:
        """``(field_id, article_id)``: all valid field links, computed once."""
        return self.overlapping_fields.memberships.toDF("field_id", "article_id")

    def network(self, label: str) -> Network:
        """Return the network of authors connected by articles, or of articles by authors."""
        return {AUTHOR: self.coauthors, ARTICLE: self.coauthors.transposed()}[label]
