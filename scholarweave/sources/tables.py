"""The site's input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "authors": "id bigint, name string",
    "articles": "id bigint, name string",
    "research_fields": "id bigint, name string",
    "authorships": "author_id bigint, article_id bigint, added_at timestamp",
    "article_fields": "field_id bigint, article_id bigint",
    "graph_links": "source string, target string, type string, weight int, color int",
    "review_submissions": "seq bigint, sent_at timestamp, text string",
    "stored_reviews": "text string, polarity double",
    "sentiment_lexicon": (
        "word string, polarity double, subjectivity double, intensity double, is_modifier boolean"
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp, author_query string, article_query string"
    ),
    "page_visits": (
        "visit_id bigint, visited_at timestamp, page string, entity_id string, method string"
    ),
    "imported_authors": "id bigint, name string",
    "imported_authorships": "author_id bigint, article_id bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables(Mapping[str, DataFrame]):
    """A lazy mapping of table names to DataFrames. Only tables that are accessed need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
