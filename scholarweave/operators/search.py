"""Entity search by keyword, exact name or the id in a URL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    broadcast,
    col,
    concat,
    contains,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    rlike,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from scholarweave.functions.keywords import (
    query_to_regex,
    is_plain_query,
    is_valid_query,
    keyword_pattern,
)
from scholarweave.functions.linear_regex import regex_full_match
from scholarweave.functions.required_text import alternatives, required_text
from scholarweave.functions.text import parse_id
from scholarweave.operators.bibliography import ARTICLE, AUTHOR
from scholarweave.plans import limits
from scholarweave.plans.combining import union_all
from scholarweave.plans.partitioning import repartition_if_small
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

MAX_RESULTS = 15
PAGE_LABELS = (AUTHOR, ARTICLE)

QUERY_KEY = ["label", "query"]
# A clause is one alternative of a query; a matching name must contain all of its words.
CLAUSE_KEY = [*QUERY_KEY, "clause"]
# Widths, in bytes, of the n-grams used to join names to queries.
NGRAM_WIDTHS = range(4)


def search_by_keywords(
    entities: DataFrame, query: str, literal: bool = False
) -> DataFrame:
    """Return entities whose ``name`` contains the keywords in order, or none for an empty query."""
    if not query:
        return entities.limit(0)
    query_col = lit(query)
    lower_name = lower("name")
    if not literal and not "".join(query.split()).isalnum():
        checks = (
            is_valid_query(query_col),
            is_plain_query(query_col),
            query_to_regex(query_col),
        )
        is_valid, is_plain, pattern = (
            entities.sparkSession.range(0, 1, 1, 1).select(*checks).first()
        )
        if not is_valid:
            raise ValueError(
                f"{query!r} is no regular expression; search for it literally"
            )
        if not is_plain:
            longest = (
                max(words, key=len, default="") for words in alternatives(pattern)
            )
            prefilter = exists(
                lit(sorted(set(longest))), lambda word: lower_name.contains(word)
            )
            return entities.filter(prefilter).filter(
                regex_full_match(lower_name, lit(pattern))
            )
    return entities.filter(rlike(lower_name, keyword_pattern(query_col, literal)))


def search(
    entities: DataFrame, query: str, literal: bool = False, count: int = MAX_RESULTS
) -> DataFrame:
    """Return the first ``count`` matches, ordered by id."""
    return search_by_keywords(entities, query, literal).orderBy("id").limit(count)


def search_many(
    vertices: DataFrame, queries: DataFrame, count: int = MAX_RESULTS
) -> DataFrame:
    """Run ``(label, query)`` searches and return ``(label, query, position, status, id, name)``.

    Queries are deduplicated, and each is evaluated only against names containing the rarest n-gram
    of one of its clauses. The names with the lowest ids are searched first and used to estimate
    n-gram frequencies. Queries that reach ``count`` hits there stop early; the rest scan all names.
    An invalid query produces a single row at position 0.
    """
    queries, _ = validate_queries(queries)
    sample = materialize(vertices.orderBy("id").limit(limits.NAMES_SEARCHED_FIRST))
    sample = repartition_if_small(sample, "id")
    anchors, sample_hits = _find_first_hits(
        sample, _select_anchor_ngrams(queries, sample), count
    )
    completed = sample_hits.filter(col("position") == count).select(*QUERY_KEY)
    pending = anchors.join(completed, QUERY_KEY, "anti")
    _, scan_hits = _find_first_hits(
        repartition_if_small(vertices, "id"), pending, count
    )
    return append_invalid_queries(
        sample_hits.join(completed, QUERY_KEY, "semi").union(scan_hits), queries
    )


def validate_queries(queries: DataFrame) -> tuple[DataFrame, bool]:
    """Deduplicate and validate the non-empty queries.

    Return ``(label, query, valid, plain, pattern)`` and whether any valid query uses regex syntax.
    """
    query = col("query")
    pattern = when(is_plain_query(query), keyword_pattern(query)).otherwise(
        query_to_regex(query)
    )
    checks = {
        "valid": is_valid_query(query),
        "plain": is_plain_query(query),
        "pattern": pattern,
    }
    validated = (
        queries.filter(query != "").select(*QUERY_KEY).distinct().withColumns(checks)
    )
    validated, n_regex = materialize_measured(
        validated, count_if(expr("valid AND NOT plain"))
    )
    return validated, n_regex > 0


def with_grams(df: DataFrame, text: Column, widths: Iterable[int]) -> DataFrame:
    """Explode ``text`` into byte n-grams (``run``) of the given widths and their hashes (``gram``).

    The empty n-gram is emitted once. The hash includes the label, giving a single numeric join key.
    """
    width = col("width")
    ngrams = df.withColumn("bytes", text.cast("binary"))
    ngrams = ngrams.withColumn("width", explode(lit(list(widths)).cast("array<int>")))
    max_pos = when(width > 0, length("bytes") - width + 1).otherwise(1)
    ngrams = ngrams.filter(max_pos > 0).withColumn(
        "place", explode(sequence(lit(1), max_pos))
    )
    ngrams = ngrams.withColumn("run", substring("bytes", "place", "width"))
    return ngrams.withColumn("gram", xxhash64("label", "run"))


def extract_required_ngrams(queries: DataFrame) -> DataFrame:
    """Explode valid queries into one row per ``clause``, required ``word`` and widest ``gram``.

    ``queries`` must come from ``validate_queries``. Only a query with no required text gets the
    empty n-gram.
    """
    clauses = posexplode(required_text(query_to_regex(col("query")))).alias(
        "clause", "words"
    )
    words = (
        queries.filter("valid")
        .select("*", clauses)
        .withColumn("word", explode_outer("words"))
    )
    ngrams = with_grams(words.fillna("", ["word"]), col("word"), NGRAM_WIDTHS)
    widest = ngrams.filter(
        col("width") == least(length("bytes"), lit(NGRAM_WIDTHS[-1]))
    )
    return widest.select(*queries.columns, "clause", "word", "width", "gram")


def filter_by_pattern(df: DataFrame, lower_name: Column, has_regex: bool) -> DataFrame:
    """Keep rows whose lowercased name matches the ``pattern`` of a validated query."""
    is_plain = col("plain")
    hits = df.filter(when(is_plain, rlike(lower_name, "pattern")).otherwise(True))
    if not has_regex:
        return hits
    regex_args = (when(~is_plain, value) for value in (lower_name, col("pattern")))
    return hits.filter(is_plain | regex_full_match(*regex_args))


def top_hits_by_id(hits: DataFrame, count: int) -> DataFrame:
    """Return each query's first ``count`` distinct hits: ``(label, query, id, name, position)``."""
    position = dense_rank().over(Window.partitionBy(*QUERY_KEY).orderBy("id"))
    ranked = hits.select(*QUERY_KEY, "id", "name", position.alias("position"))
    return ranked.filter(col("position") <= count).distinct()


def append_invalid_queries(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Mark hits as ``ok`` and append a row for each query ``validate_queries`` flagged invalid."""
    invalid_cols = lit(0), lit("invalid"), lit(None), lit(None)
    results = hits.select(
        *QUERY_KEY, "position", lit("ok").alias("status"), "id", "name"
    )
    return results.union(queries.filter("NOT valid").select(*QUERY_KEY, *invalid_cols))


def _select_anchor_ngrams(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Select the rarest of each clause's widest n-grams, along with its required ``word``."""
    frequencies = (
        with_grams(names, lower("name"), NGRAM_WIDTHS[-1:]).groupBy("gram").count()
    )
    candidates = extract_required_ngrams(queries).join(frequencies, "gram", "left")
    order = [desc("width"), asc_nulls_first("count"), desc("word"), col("gram")]
    rarest = top_n_per_group(candidates, CLAUSE_KEY, order, 1)
    return rarest.select(*QUERY_KEY, "plain", "pattern", "word", "width", "gram")


def _find_first_hits(
    names: DataFrame, anchors: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the query anchors and each query's first ``count`` hits, both materialized.

    Shuffling each name once per n-gram would be too expensive, so the queries are broadcast
    instead. They are split into batches by measured size, and each batch is materialized before
    the next is broadcast.
    """
    stats = struct(
        F.sum(octet_length(concat("query", "pattern", "word"))),
        bit_or(expr("shiftleft(1, width)")),
        F.max(~col("plain")),
    )
    anchors, (total_bytes, width_mask, has_regex) = materialize_measured(anchors, stats)
    n_batches = (total_bytes or 0) // limits.QUERY_BYTES_PER_PASS + 1
    widths = [width for width in NGRAM_WIDTHS if (width_mask or 0) >> width & 1]
    ngrams = with_grams(names, lower("name"), widths).drop("label", "width")

    lower_name = col("bytes").cast("string")
    prefix = substring("bytes", lit(1), col("place") + col("width") - 2)
    is_first_occurrence = (col("place") == 1) | ~contains(prefix, "run")

    def search_batch(batch_id: int) -> DataFrame:
        batch = anchors.filter(pmod(xxhash64("query"), lit(n_batches)) == batch_id)
        joined = ngrams.join(broadcast(batch), "gram").filter(
            contains(lower_name, "word") & is_first_occurrence
        )
        return materialize(
            top_hits_by_id(filter_by_pattern(joined, lower_name, has_regex), count)
        )

    return anchors, union_all([search_batch(batch_id) for batch_id in range(n_batches)])


def extract_form_queries(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, label, query)`` for each non-empty search form field."""
    fields = [
        struct(lit(label).alias("label"), col(f"{label}_query").alias("query"))
        for label in PAGE_LABELS
    ]
    return requests.select("request_id", inline(array(*fields))).filter(
        col("query") != ""
    )


def answer_search_form(
    vertices: DataFrame, requests: DataFrame, count: int = MAX_RESULTS
) -> DataFrame:
    """Return ``(request_id, label, position, status, id, name)`` for each request's form fields."""
    queries = extract_form_queries(requests)
    results = search_many(vertices, queries, count)
    responses = salted_join(queries.distinct(), results, QUERY_KEY, requests.count())
    return responses.select("request_id", "label", "position", "status", "id", "name")


def filter_by_names(entities: DataFrame, *names: str) -> DataFrame:
    """Return entities whose ``name`` exactly matches any of ``names``."""
    return entities.filter(col("name").isin(*names))


def find_first_by_name(entities: DataFrame, name: str) -> DataFrame:
    """Return the smallest ``id`` with this exact name, or an empty DataFrame if there is none."""
    return filter_by_names(entities, name).select("id").orderBy("id").limit(1)


def resolve_names(vertices: DataFrame) -> DataFrame:
    """Return ``(label, name, id, n_matches)``, choosing each id as ``find_first_by_name`` does."""
    return (
        vertices.filter(col("name").isNotNull())
        .groupBy("label", "name")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_matches"))
    )


def look_up_visits(vertices: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``(visit_id, page, id, status, name)`` with each visit's entity or failure status."""
    parsed = visits.select(
        "visit_id", "page", parse_id(col("entity_id")).alias("id")
    ).distinct()
    lookup = vertices.select(
        col("label").alias("page"), "id", "name", lit(True).alias("found")
    )
    status = (
        when(col("page").isNull() | ~col("page").isin(*PAGE_LABELS), "bad_page")
        .when(col("id").isNull(), "bad_id")
        .when(col("found"), "found")
        .otherwise("not_found")
    )
    pages = lookup.filter(col("page").isin(*PAGE_LABELS))
    joined = salted_join(parsed, pages, ["page", "id"], visits.count(), "left")
    return joined.select("visit_id", "page", "id", status.alias("status"), "name")


def filter_visits_by_page(visits: DataFrame, label: str) -> DataFrame:
    """Keep visits to one page type and add the ``id`` parsed from the URL, if well formed."""
    return visits.filter(col("page") == label).withColumn(
        "id", parse_id(col("entity_id"))
    )
