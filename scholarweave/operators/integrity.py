"""Data quality and referential integrity checks for the raw graph tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from scholarweave.operators.bibliography import (
    ARTICLE,
    ENTITY_TABLES,
    LINK_TABLES,
    Bibliography,
)
from scholarweave.plans import limits
from scholarweave.plans.combining import sum_counts_with_zero_fill, union_all
from scholarweave.plans.skew import salted_join
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.workspace import materialize, materialize_measured

LINK_FINDINGS = ("null_id", "unknown_id", "valid", "repeat")
ENTITY_FINDINGS = ("no_name", "unlinked")
# Invalid rows are serialised as JSON, so that rows from all tables share one schema.
FINDING_COLUMNS = ("table_name", "finding", "row")
FINDING_SCHEMA = ", ".join(f"{column} string" for column in FINDING_COLUMNS)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def find_broken_links(bibliography: Bibliography) -> DataFrame:
    """Return ``(table_name, finding, row)`` for each link row with a null or unknown foreign key."""
    jobs = (partial(_find_broken_rows, bibliography, label) for label in LINK_TABLES)
    return union_all(run_in_parallel(bibliography.authors.sparkSession, jobs))


def _find_broken_rows(bibliography: Bibliography, label: str) -> DataFrame:
    """Find the rows of one link table that have a null or unknown foreign key.

    Only distinct ids are joined to the entity tables. If few are unknown, they are broadcast and
    their rows are found with a scan.
    """
    flagged = rows = bibliography.link_rows(label)
    row_count, flag_columns = rows.count(), []
    for endpoint in (label, ARTICLE):
        key = f"{endpoint}_id"
        entities = bibliography.entities(endpoint).select("id")
        num_partitions = estimate_partitions(
            rows.sparkSession, row_count + entities.count()
        )
        referenced_ids = (
            rows.select(key).dropna().distinct().repartition(num_partitions, key)
        )
        unknown_ids = referenced_ids.join(
            entities.toDF(key).repartition(num_partitions, key), key, "anti"
        )
        unknown_ids, unknown_count = materialize_measured(unknown_ids)
        if unknown_count > limits.MAX_BROADCAST_IDS:
            return _classify_link_rows(bibliography, label, rows, None).dropna(
                subset="finding"
            )
        flag_columns.append(f"{endpoint}_unknown")
        unknown_ids = broadcast(
            unknown_ids.withColumn(flag_columns[-1], lit("unknown_id"))
        )
        flagged = flagged.join(unknown_ids, key, "left")
    null_id = when(isnull(f"{label}_id") | isnull("article_id"), "null_id")
    finding_columns = _build_finding_columns(
        LINK_TABLES[label], coalesce(null_id, *flag_columns), rows.columns
    )
    return flagged.select(*finding_columns).filter(col("finding").isNotNull())


def build_integrity_report(
    bibliography: Bibliography, quarantine_path: str
) -> DataFrame:
    """Write all invalid rows to a new directory and return ``(table_name, finding, n)`` counts."""
    spark = bibliography.authors.sparkSession
    jobs = (
        partial(materialize, _deduplicate_links(bibliography, label))
        for label in LINK_TABLES
    )
    valid_links = dict(zip(LINK_TABLES, run_in_parallel(spark, jobs), strict=True))

    findings = [
        _classify_link_rows(
            bibliography, label, bibliography.link_rows(label).exceptAll(rows), "repeat"
        )
        for label, rows in valid_links.items()
    ]
    for label, table in ENTITY_TABLES.items():
        entities, key = bibliography.entities(label), f"{label}_id"
        referenced_ids = union_all(
            rows.select(key) for rows in valid_links.values() if key in rows.columns
        )
        unnamed = entities.filter(col("name").isNull() | (col("name") == ""))
        unlinked = entities.join(referenced_ids.toDF("id").distinct(), "id", "anti")
        findings.append(_to_findings(unnamed, table, "no_name"))
        findings.append(_to_findings(unlinked, table, "unlinked"))
    union_all(findings).write.parquet(quarantine_path)

    all_findings = [spark.read.schema(FINDING_SCHEMA).parquet(quarantine_path)]
    all_findings += [
        _to_findings(rows, LINK_TABLES[label], "valid")
        for label, rows in valid_links.items()
    ]
    expected_keys = [
        (table, finding) for table in LINK_TABLES.values() for finding in LINK_FINDINGS
    ]
    expected_keys += [
        (table, f) for table in ENTITY_TABLES.values() for f in ENTITY_FINDINGS
    ]
    return sum_counts_with_zero_fill(
        union_all(all_findings).drop("row").withColumn("n", lit(1)), expected_keys
    )


def _deduplicate_links(bibliography: Bibliography, label: str) -> DataFrame:
    """Return the earliest row for each valid link, treating a null ``added_at`` as earliest."""
    rows = bibliography.link_rows(label)
    if "added_at" in rows.columns:
        earliest = when(count("added_at") == count("*"), F.min("added_at"))
        deduplicated = rows.groupBy(f"{label}_id", "article_id").agg(
            earliest.alias("added_at")
        )
        return bibliography.with_known_ends(label, deduplicated)
    return bibliography.links(label)


def _classify_link_rows(
    bibliography: Bibliography, label: str, rows: DataFrame, default_finding: str | None
) -> DataFrame:
    foreign_keys = [f"{endpoint}_id" for endpoint in (label, ARTICLE)]
    flagged = rows
    row_count = bibliography.link_rows(label).count()
    for endpoint in (label, ARTICLE):
        known_ids = bibliography.entities(endpoint).select("id", lit(True))
        known_ids = known_ids.toDF(f"{endpoint}_id", f"{endpoint}_known")
        flagged = salted_join(flagged, known_ids, [f"{endpoint}_id"], row_count, "left")
    finding = (
        when(isnull(foreign_keys[0]) | isnull(foreign_keys[1]), "null_id")
        .when(isnull(f"{label}_known") | isnull("article_known"), "unknown_id")
        .otherwise(default_finding)
    )
    return flagged.select(
        *_build_finding_columns(LINK_TABLES[label], finding, rows.columns)
    )


def _to_findings(rows: DataFrame, table: str, finding: str) -> DataFrame:
    return rows.select(*_build_finding_columns(table, lit(finding), rows.columns))


def _build_finding_columns(
    table: str, finding: Column, columns: list[str]
) -> list[Column]:
    row_json = to_json(struct(*columns), _JSON_OPTIONS)
    return [
        lit(table).alias("table_name"),
        finding.alias("finding"),
        row_json.alias("row"),
    ]
