"""Record linkage between an imported catalogue and the site's existing authors.

Both catalogues get surrogate keys from one key space and are disambiguated together. A record is
therefore matched on the same evidence that merges two of the site's own records, never on its name
alone. Family names that match no author are first corrected to the closest existing spelling.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from scholarweave.functions.names import parse_name_parts, tokenize_name
from scholarweave.functions.reuse import with_pushdown_barrier
from scholarweave.learning.disambiguation import MAX_CHANCE_MATCH_RATE, disambiguate
from scholarweave.operators.bibliography import (
    AUTHOR,
    ENTITY_TABLES,
    LINK_TABLES,
    Bibliography,
)
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

# In shorter family names, a one-letter difference indicates a different name rather than a typo.
MIN_FUZZY_MATCH_LENGTH = 4

_BLOCKING_KEY = ["family", "initial"]
_RECORD_KEY = ["imported", "id"]


def match_records(
    bibliography: Bibliography,
    records: DataFrame,
    authorships: DataFrame,
    max_chance_match_rate: float = MAX_CHANCE_MATCH_RATE,
) -> DataFrame:
    """Match ``records (id, name)`` to existing authors.

    Returns ``(id, name, author_id, author_name, new_person_id)`` for every record.

    Record ids must be unique and are independent of author ids. ``authorships (author_id,
    article_id)`` links the records to the site's articles; duplicate and invalid rows are ignored.

    A matched record gets the person's smallest ``author_id``. Any other record, including one
    without a name or without articles, gets the person's smallest record id as ``new_person_id``.
    """
    combined = _union_catalogues(
        bibliography.authors,
        _correct_family_names(records, bibliography.authors),
        "name",
    )
    # Sort existing authors first, so a person's smallest key belongs to an author if there is one.
    indexed = combined.orderBy(*_RECORD_KEY).withColumn(
        "number", monotonically_increasing_id()
    )
    indexed, size = materialize_measured(indexed)

    link_sources = (bibliography.link_rows(AUTHOR), authorships)
    links = _union_catalogues(
        *(df.withColumnRenamed("author_id", "id") for df in link_sources), "article_id"
    )
    links = links.dropna()
    links = HotKeys.find(links, _RECORD_KEY).join(links, indexed.drop("name"))
    tables = {
        ENTITY_TABLES[AUTHOR]: indexed.select(col("number").alias("id"), "name"),
        LINK_TABLES[AUTHOR]: links.select(
            col("number").alias("author_id"), "article_id"
        ),
    }
    people = disambiguate(
        Bibliography(ChainMap(tables, bibliography.tables)), max_chance_match_rate
    )

    people = people.select(col("id").alias("number"), "person_id")
    assignments = (
        indexed.filter("imported").join(people, "number").select("id", "person_id")
    )
    canonical_records = indexed.select(
        col("number").alias("person_id"),
        when(~col("imported"), col("id")).alias("author_id"),
        when(~col("imported"), col("name")).alias("author_name"),
        when(col("imported"), col("id")).alias("new_person_id"),
    )
    matched = salted_join(assignments, canonical_records, ["person_id"], size).drop(
        "person_id"
    )
    return records.select("id", "name").join(matched, "id")


def _union_catalogues(
    existing: DataFrame, imported: DataFrame, column: str
) -> DataFrame:
    """Union both catalogues, keeping ``id`` and the given column and adding an ``imported`` flag."""
    existing_rows = existing.select(lit(False).alias("imported"), "id", column)
    return existing_rows.union(imported.select(lit(True), "id", column))


def _parse_names(people: DataFrame) -> DataFrame:
    tokenized = people.select(
        "id", "name", with_pushdown_barrier(tokenize_name(col("name"))).alias("words")
    )
    return tokenized.select("*", *parse_name_parts(col("words")))


def _deletion_variant_hashes(word: Column) -> Column:
    """Hash a word and its single-character deletions. Words one edit apart share a hash."""

    def hash_deletion(position: Column) -> Column:
        return xxhash64(concat(left(word, position), substr(word, position + 2)))

    return array_distinct(transform(sequence(lit(0), length(word)), hash_deletion))


def _correct_family_names(records: DataFrame, authors: DataFrame) -> DataFrame:
    """Return ``(id, name)``, correcting family names that match no author with the same initial.

    Candidates are ranked by edit distance, then by descending author count, then alphabetically.
    """
    is_correctable = (col("initial") != "") & (
        length("family") >= MIN_FUZZY_MATCH_LENGTH
    )
    known_names = materialize(
        _parse_names(authors).filter(is_correctable).groupBy(*_BLOCKING_KEY).count()
    )
    records, size = materialize_measured(_parse_names(records))
    unmatched = (
        records.filter(is_correctable)
        .select(*_BLOCKING_KEY)
        .distinct()
        .join(known_names, _BLOCKING_KEY, "anti")
    )

    variant = explode(_deletion_variant_hashes(col("family")))
    spellings = known_names.withColumn("variant", variant).withColumnRenamed(
        "family", "spelling"
    )
    candidates = unmatched.withColumn("variant", variant).join(
        spellings, ["initial", "variant"]
    )
    best_match = F.min(
        struct(levenshtein("family", "spelling"), -col("count"), "spelling")
    )
    corrections = candidates.groupBy(*_BLOCKING_KEY).agg(
        best_match["spelling"].alias("spelling")
    )

    corrected_name = concat_ws(
        " ", F.slice("words", 1, F.size("words") - 1), "spelling"
    )
    name = when(col("spelling").isNull(), col("name")).otherwise(corrected_name)
    return salted_join(records, corrections, _BLOCKING_KEY, size, "left").select(
        "id", name.alias("name")
    )
