"""Efficiency tests for serving recommendations to a stream of page visits."""

from __future__ import annotations

from scholarweave.sources.store import Store
from scholarweave.streaming import graph_updates
from tests.measuring import results_of, make_random_bibliography


def test_names_are_joined_only_to_requested_recommendations(spark, tmp_path):
    bibliography = make_random_bibliography(spark, 100, 6)
    store = Store(spark, str(tmp_path / "store"))
    visit = (1, "author", str(bibliography.authorships.first().author_id), "2")
    schema = "visit_id long, page string, entity_id string, method string"
    spark.createDataFrame([visit], schema).write.parquet(str(tmp_path / "visits"))
    visits = spark.readStream.schema(schema).parquet(str(tmp_path / "visits"))
    with results_of(graph_updates, "materialize") as materialized:
        query = graph_updates.recommend_for_visits(visits, bibliography, store, None)
        query.awaitTermination()
    assert "name" not in materialized[0].columns
    recommendations = (
        store.read(graph_updates.VISIT_RECOMMENDATIONS).select("id", "name").collect()
    )
    assert len(recommendations) == 10
    assert set(recommendations) <= set(bibliography.authors.collect())
