"""Summary reports on co-author components, duplicate author names and fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from scholarweave.operators.bibliography import (
    ARTICLE,
    AUTHOR,
    LINK_TABLES,
    Bibliography,
)
from scholarweave.operators.components import connected_components
from scholarweave.operators.neighbourhoods import count_partners
from scholarweave.plans.combining import union_all
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize

# Sketches of 2^14 registers have a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def component_summary(bibliography: Bibliography) -> DataFrame:
    """Return ``(component, n_authors, n_articles, n_pairs, top_field_id)`` for each component."""
    bibliography.check_all_links()
    network = bibliography.coauthors
    components = materialize(
        connected_components(network, bibliography.authors.select("id"))
    )
    author_stats = (
        components.join(count_partners(network), "id", "left")
        .groupBy("component")
        .agg(
            count("*").alias("n_authors"), expr("sum(partners) div 2").alias("n_pairs")
        )
    )
    # All authors of an article share a component, so any one of them identifies it.
    article_components = bibliography.authorships.groupBy("article_id").agg(
        F.min("author_id").alias("id")
    )
    article_components = article_components.join(components, "id")
    article_counts = article_components.groupBy("component").agg(
        count("*").alias("n_articles")
    )
    fields = article_components.join(bibliography.classifications, "article_id")
    fields = fields.groupBy("component", col("field_id").alias("top_field_id")).count()
    top_field = top_n_per_group(
        fields, ["component"], [desc("count"), "top_field_id"], 1
    )
    return (
        author_stats.join(article_counts, "component", "left")
        .join(top_field, "component", "left")
        .fillna(0, ["n_articles", "n_pairs"])
        .select("component", "n_authors", "n_articles", "n_pairs", "top_field_id")
    )


def duplicate_name_report(bibliography: Bibliography) -> DataFrame:
    """Return ``(name, n_authors, first_id, n_articles, n_foreign)`` for duplicate author names.

    ``n_foreign`` counts the articles that a lookup by name misattributes to author ``first_id``.
    """
    duplicate_names = materialize(
        bibliography.authors.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(count("*").alias("n_authors"), F.min("id").alias("first_id"))
        .filter(col("n_authors") > 1)
    )
    authors = bibliography.authors
    matched_authors = salted_join(
        authors, duplicate_names, ["name"], authors.count()
    ).select("id", "first_id")
    article_counts = (
        bibliography.links(AUTHOR)
        .join(matched_authors.withColumnRenamed("id", "author_id"), "author_id")
        .groupBy("first_id", "article_id")
        .agg(F.min("author_id").alias("first_author"))
        .groupBy("first_id")
        .agg(
            count("*").alias("n_articles"),
            count_if(col("first_author") != col("first_id")).alias("n_foreign"),
        )
    )
    report = duplicate_names.join(article_counts, "first_id", "left").fillna(
        0, ["n_articles", "n_foreign"]
    )
    return report.select("name", "n_authors", "first_id", "n_articles", "n_foreign")


def field_sizes(bibliography: Bibliography) -> DataFrame:
    """Return ``(field_id, name, n_articles, n_authors)``; ``n_authors`` is a HyperLogLog estimate.

    Each task emits one sketch per field, so very large fields add no extra shuffle cost.
    """
    links = bibliography.classifications
    article_counts = links.groupBy("field_id").agg(count("*").alias("n_articles"))
    known_authors = bibliography.authors.select(col("id").alias("author_id"))
    estimate = hll_sketch_estimate(hll_sketch_agg("author_id", HLL_PRECISION_BITS))
    author_counts = (
        bibliography.link_rows(AUTHOR)
        .join(known_authors, "author_id", "semi")
        .join(links, "article_id")
        .groupBy("field_id")
        .agg(estimate.alias("n_authors"))
    )
    return (
        bibliography.fields.toDF("field_id", "name")
        .join(article_counts, "field_id", "left")
        .join(author_counts, "field_id", "left")
        .fillna(0, ["n_articles", "n_authors"])
    )


def link_counts(bibliography: Bibliography) -> DataFrame:
    """Return ``(label, id, name, n_links)``, counting the link rows that reference each vertex."""
    endpoints = union_all(
        bibliography.link_rows(label)
        .select(lit(endpoint), f"{endpoint}_id")
        .toDF("label", "id")
        for label in LINK_TABLES
        for endpoint in (label, ARTICLE)
    )
    counts = endpoints.groupBy("label", "id").agg(count("*").alias("n_links"))
    return (
        bibliography.vertices()
        .join(counts, ["label", "id"], "left")
        .fillna(0, ["n_links"])
    )
