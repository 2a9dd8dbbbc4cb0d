"""Scorers: functions that add a ``polarity`` column to any DataFrame with a ``text`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    map_from_arrays,
    pandas_udf,
    sha2,
    struct,
    unhex,
)

from scholarweave.functions import sentiment
from scholarweave.functions.reuse import let
from scholarweave.functions.text import TOKEN, tokens
from scholarweave.plans import limits
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured
from scholarweave.sources.tables import read_table

Scorer = Callable[[DataFrame], DataFrame]

_DIGEST, _ENTRIES = "_digest", "_entries"


class Lexicon:
    """A sentiment lexicon with schema ``(word, polarity, subjectivity, intensity, is_modifier)``.

    A small lexicon is inlined in the query plan. A large one is joined to attach the matching
    entries to each text; streaming input must then be scored per micro-batch.
    """

    def __init__(self, words: DataFrame):
        self.words = words
        self._expressions: dict[str, Column] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lexicon:
        """Load the ``sentiment_lexicon`` table from ``data_dir``."""
        return cls(read_table(spark, data_dir, "sentiment_lexicon"))

    @cached_property
    def _rows(self) -> list[Row] | None:
        rows = self.words.limit(limits.MAX_INLINE_WORDS + 1).collect()
        return rows if len(rows) <= limits.MAX_INLINE_WORDS else None

    def with_polarity(self, df: DataFrame) -> DataFrame:
        """Add a ``polarity`` column in [-1, 1], null where ``text`` is null."""
        return self._with_score(df, "polarity", sentiment.polarity)

    def with_subjectivity(self, df: DataFrame) -> DataFrame:
        """Add a ``subjectivity`` column in [0, 1], null where ``text`` is null."""
        return self._with_score(df, "subjectivity", sentiment.subjectivity)

    def with_python_polarity(self, df: DataFrame) -> DataFrame:
        """Add ``polarity`` using a Python UDF. Use this as a template for custom scorers."""
        if self._rows is not None:
            return python_scorer(make_polarity_function(self._rows))(df)

        @arrow_udf("double")
        def score_batch(texts: pa.Array, entries: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), entries.to_pylist(), strict=True)
            scores = [
                t if t is None else make_polarity_function(rows or [])(t)
                for t, rows in pairs
            ]
            return pa.array(scores, pa.float64())

        scored = self._with_entries(df).withColumn(
            "polarity", score_batch("text", _ENTRIES)
        )
        return scored.drop(_ENTRIES)

    def _with_score(
        self, df: DataFrame, output_col: str, measure: sentiment.Measure
    ) -> DataFrame:
        text = col("text")
        if self._rows is not None:
            if output_col not in self._expressions:
                lookup = sentiment.inline_lookup(self._rows)
                self._expressions[output_col] = sentiment.score_text(
                    text, lookup, measure
                )
            return df.withColumn(output_col, self._expressions[output_col])
        score = let(
            map_from_arrays(col(_ENTRIES)["word"], _ENTRIES),
            lambda entry_map: sentiment.score_text(
                text, lambda word: entry_map[word], measure
            ),
        )
        return self._with_entries(df).withColumn(output_col, score).drop(_ENTRIES)

    def _with_entries(self, df: DataFrame) -> DataFrame:
        """Attach each text's lexicon entries, salting frequent words and texts to avoid skew."""
        keyed, size = materialize_measured(
            df.withColumn(_DIGEST, unhex(sha2("text", 256)))
        )
        word_col = explode(array_distinct(tokens(col("text")))).alias("word")
        text_words = keyed.select(_DIGEST, "text").distinct().select(_DIGEST, word_col)
        matched = HotKeys.find(text_words, ["word"], size=size).join(
            text_words, self.words
        )
        entries = collect_list(struct("word", *sentiment.ENTRY_FIELDS)).alias(_ENTRIES)
        entries_by_text = materialize(matched.groupBy(_DIGEST).agg(entries))
        return salted_join(keyed, entries_by_text, [_DIGEST], size, "left").drop(
            _DIGEST
        )


def python_scorer(score_fn: Callable[[str], float]) -> Scorer:
    """Wrap a function that scores a single text, such as a pretrained model, as a scorer.

    Texts are processed in Arrow batches. ``score_fn`` is called once per distinct non-null text
    in each batch.
    """

    @pandas_udf("double")
    def score_batch(texts: pd.Series) -> pd.Series:
        scores = {text: float(score_fn(text)) for text in set(texts.dropna())}
        return pd.Series([scores.get(text) for text in texts], dtype="float64")

    return lambda df: df.withColumn("polarity", score_batch("text"))


def scale_scorer(scorer: Scorer, factor: float) -> Scorer:
    """Return a scorer that multiplies the polarity from ``scorer`` by ``factor``."""
    return lambda df: scorer(df).withColumn("polarity", col("polarity") * factor)


def make_polarity_function(lexicon: Sequence[Row | Mapping]) -> Callable[[str], float]:
    """Build a plain Python function that computes the polarity of a single text.

    ``lexicon`` must include at least the entries for the words in that text.
    """
    polarities = {row["word"]: row["polarity"] for row in lexicon}
    intensities = {
        row["word"]: row["intensity"] for row in lexicon if row["is_modifier"]
    }
    token_pattern = regex.compile(TOKEN)
    negations = sentiment.NEGATIONS
    suffix = sentiment.NEGATING_SUFFIX
    exclamation_factor = sentiment.EXCLAMATION_FACTOR
    negation_factor = sentiment.NEGATION_FACTOR
    decimals = sentiment.DECIMALS

    def compute_polarity(text: str) -> float:
        padded = ["", "", *token_pattern.findall(text.lower()), ""]
        scores = []
        for prev2, prev, word, next_ in zip(padded, padded[1:], padded[2:], padded[3:]):
            if word not in polarities or (
                word in intensities and next_ and next_ in polarities
            ):
                continue
            has_modifier = bool(prev) and prev in intensities
            context = (prev2, prev) if has_modifier else (prev,)
            negated = any(
                token in negations or token.endswith(suffix) for token in context
            )
            intensity = intensities[prev] if has_modifier else 1.0
            score = (
                polarities[word] / intensity
                if negated
                else polarities[word] * intensity
            )
            score = max(
                -1.0, min(1.0, score * exclamation_factor if next_ == "!" else score)
            )
            scores.append(score * negation_factor if negated else score)
        return round(sum(scores) / len(scores), decimals) + 0.0 if scores else 0.0

    return compute_polarity
