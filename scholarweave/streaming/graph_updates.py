"""Streaming jobs that update the co-author table or stored graph, or serve recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scholarweave.incremental.coauthor_table import CoauthorTable
from scholarweave.incremental.importing import import_batch
from scholarweave.operators.bibliography import AUTHOR, LINK_TABLES, Bibliography
from scholarweave.operators.neighbourhoods import Neighbourhoods
from scholarweave.operators.recommend import METHOD_CODES, SIMILARITY, with_match_names
from scholarweave.operators.search import filter_visits_by_page
from scholarweave.operators.similarity import find_most_similar
from scholarweave.plans.partitioning import build_pushdown_filters, make_probe_preparer
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize
from scholarweave.sources.graph_store import GraphStore
from scholarweave.sources.store import Store, Table
from scholarweave.streaming.repeats import deduplicate_batch
from scholarweave.streaming.running import BATCH_INTERVAL, for_each_batch

VISIT_RECOMMENDATIONS = Table(
    "answers",
    "visit_id bigint, author_id bigint, position int, id bigint, name string, similarity double",
)


def update_coauthor_edges(
    authorships: DataFrame,
    bibliography: Bibliography,
    table: CoauthorTable,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Merge incoming authorships of known authors and articles into the co-author table."""
    return for_each_batch(
        authorships,
        lambda batch, batch_id: table.merge(
            bibliography.links_of_batch(AUTHOR, batch), batch_id
        ),
        table.store.progress,
        interval,
    )


def ingest_authorships(
    authorships: DataFrame, graph: GraphStore, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Import incoming authorships of stored authors and articles. Batch replays are idempotent."""
    return for_each_batch(
        authorships,
        lambda batch, _: import_batch(graph, {LINK_TABLES[AUTHOR]: batch}),
        graph.store.progress,
        interval,
    )


def recommend_for_visits(
    visits: DataFrame,
    bibliography: Bibliography,
    store: Store,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append similar authors to ``VISIT_RECOMMENDATIONS`` once for each visit that requests them.

    Matches for all authors are precomputed at startup and materialized without repartitioning,
    sorted by id within each partition. Each batch looks up the requested authors and joins names
    onto their matches only.
    """
    matches = find_most_similar(Neighbourhoods.of(bibliography.coauthors)).drop(
        "shared"
    )
    precomputed = materialize(matches.sortWithinPartitions("node1"))
    prepare_probe = make_probe_preparer(precomputed)
    requests = filter_visits_by_page(visits, AUTHOR).filter(
        col("method") == METHOD_CODES[SIMILARITY]
    )
    requests = requests.select("visit_id", "id").dropna()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            return
        new_visits = deduplicate_batch(
            batch, store.read(VISIT_RECOMMENDATIONS), "visit_id"
        ).toDF("visit_id", "author_id")
        row_count = new_visits.count()
        author_ids = new_visits.select(col("author_id").alias("node1"))
        batch_matches = precomputed.filter(
            build_pushdown_filters(author_ids, row_count)["node1"]
        ).join(prepare_probe(author_ids), "node1", "semi")
        named_matches = with_match_names(
            prepare_probe(batch_matches), bibliography.authors, "author_id"
        )
        recommendations = salted_join(
            new_visits, named_matches, ["author_id"], row_count
        )
        store.commit(append={VISIT_RECOMMENDATIONS: recommendations}, batch_id=batch_id)

    return for_each_batch(requests, process_batch, store.progress, interval)
