"""Small test corpora for the operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    " One  TWO\tthree ",
    "nul\x00byte nul\x00 nul",
    "no\u00a0break\u00a0 wide\u3000 space\u2028 \x85 \x1c x",
    "ÉCOLE école İstanbul ǅ Жанна 王伟 🙂 e\u0301",
    "it's they'll 'S 'tis 12,345.6 ٣٤ a1b2 #*$%&|<> ~~~",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  <|endoftext",
    "w" * 63 + " " + "w" * 64 + " " + "w" * 65 + " " + "w" * 64 + "x " + "w" * 900,
    "line\nline\n \nline \n\nline\r\n",
]

# Column names that the operators use internally for intermediate results.
COLLIDING_COLUMNS = (
    "row key own group count id size_class lot cut matches places chars measures address best "
    "paths block dimension column piece shard text_hash position expected begin col _slice"
).split()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words. Repeated 5-grams are unlikely at the default vocabulary size."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a copy of the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        (id_, text, None, *(source or ["web"]), None) for id_, text, *source in rows
    ]
    return spark.createDataFrame(records, SCHEMA).coalesce(3)


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and the columns an operator overwrites, each set to its name."""
    return df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, *output_columns]}
    )


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
