"""Portable graph dumps: one directory of UTF-8 JSON Lines for vertices and one for links."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, lit, when

from scholarweave.functions.reuse import with_pushdown_barrier
from scholarweave.operators.bibliography import ENTITY_TABLES, LINK_TABLES, Bibliography
from scholarweave.operators.integrity import FINDING_COLUMNS
from scholarweave.operators.property_graph import VERTEX_SCHEMA, PropertyGraph
from scholarweave.plans.combining import union_all
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.workspace import materialize_measured
from scholarweave.sources import files
from scholarweave.sources.graph_store import GraphStore

log = logging.getLogger(__name__)

# A link record holds the label and id of an author or field, and the id of the linked article.
_SCHEMAS = {
    "vertices": VERTEX_SCHEMA,
    "links": "label string, id bigint, article_id bigint",
}
_LABELS = {"vertices": tuple(ENTITY_TABLES), "links": tuple(LINK_TABLES)}


def dump_graph(bibliography: Bibliography, folder: str) -> None:
    """Write all vertices and links to a new directory."""
    links = union_all(
        bibliography.links(label)
        .select(lit(label), "*")
        .toDF("label", "id", "article_id")
        for label in LINK_TABLES
    )
    parts = {"vertices": bibliography.vertices(), "links": links}
    write_tasks = (
        partial(
            df.write.json, f"{folder}/{part}", encoding="UTF-8", ignoreNullFields=False
        )
        for part, df in parts.items()
    )
    run_in_parallel(links.sparkSession, write_tasks)


def restore_graph(folder: str, target: GraphStore) -> int:
    """Restore a store using only a dump, and return the number of malformed records.

    Malformed records are saved verbatim in the store's quarantine table.
    """
    spark = target.store.spark
    results = run_in_parallel(
        spark, (partial(_read_dump_part, spark, folder, part) for part in _SCHEMAS)
    )
    (vertices, num_malformed_vertices), (links, num_malformed_links) = results

    def filter_valid(part: DataFrame, label: str) -> DataFrame:
        return part.filter(col("malformed").isNull() & (col("label") == label))

    tables = {
        table: filter_valid(vertices, label).select("id", "name")
        for label, table in ENTITY_TABLES.items()
    }
    for label, table in LINK_TABLES.items():
        tables[table] = filter_valid(links, label).select(
            col("id").alias(f"{label}_id"), "article_id"
        )
    malformed = union_all(
        df.select(lit(part), lit("malformed"), "malformed").toDF(*FINDING_COLUMNS)
        for part, df in zip(_SCHEMAS, (vertices, links), strict=True)
    )
    target.write(PropertyGraph.compact(Bibliography(tables)), malformed.dropna())
    if num_malformed := num_malformed_vertices + num_malformed_links:
        log.warning("Set aside %d malformed records of %s", num_malformed, folder)
    return num_malformed


def _read_dump_part(
    spark: SparkSession, folder: str, part: str
) -> tuple[DataFrame, int]:
    """Return the parsed records and the malformed count. Invalid lines are kept in ``malformed``."""
    if not files.exists(spark, f"{folder}/{part}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete dump of the {part}")
    parsed = from_json(
        "value",
        f"{_SCHEMAS[part]}, unparsed string",
        {"columnNameOfCorruptRecord": "unparsed"},
    )
    lines = spark.read.text(f"{folder}/{part}")
    records = lines.withColumn("record", with_pushdown_barrier(parsed)).select(
        "value", "record.*"
    )
    is_valid = col("unparsed").isNull() & col("label").isin(*_LABELS[part])
    for column in {"id", "article_id"}.intersection(records.columns):
        is_valid &= col(column).isNotNull()
    records = records.withColumn(
        "malformed", when(is_valid, None).otherwise(col("value"))
    )
    return materialize_measured(records.drop("value", "unparsed"), count("malformed"))
