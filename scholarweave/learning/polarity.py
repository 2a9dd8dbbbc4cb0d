"""Learn sentiment from scored reviews with ridge regression on bag-of-words features.

The scorer uses feature hashing, so it needs no vocabulary. When the per-word weights are the
output, each word gets a dedicated feature instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scholarweave.functions.sentiment import clamp, is_negation
from scholarweave.functions.text import words
from scholarweave.plans.combining import union_all
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import HotKeys
from scholarweave.plans.workspace import materialize_measured

NUM_FOLDS = 3
# Default feature dimension of the scorer. Increase it for larger vocabularies.
NUM_HASHED_FEATURES = 2**16
# L2 penalty for the whole training set; its effect shrinks as the number of reviews grows.
REG_PARAM = 0.05
MAX_ITERATIONS = 25
# A word maps to a separate feature when a negation occurs at most this many words before it.
NEGATION_WINDOW = 2
MIN_REVIEWS_PER_WORD = 20


@dataclass(frozen=True)
class PolarityModel:
    """A trained sentiment model. ``with_polarity`` scores both batch and streaming DataFrames."""

    regression: LinearRegressionModel

    @classmethod
    def train(
        cls, reviews: DataFrame, features: int = NUM_HASHED_FEATURES
    ) -> PolarityModel:
        """Train a model on ``(text, polarity)`` rows."""
        return cls(
            _fit(*materialize_measured(_with_features(reviews, features)), features)
        )

    @classmethod
    def load(cls, path: str) -> PolarityModel:
        """Load a saved model."""
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    def with_polarity(self, texts: DataFrame) -> DataFrame:
        """Add a ``polarity`` column ranging from -1 to 1, or null where the text is null."""
        polarity = when(col("text").isNotNull(), col("predicted"))
        predicted = _predict(
            self.regression, _with_features(texts, self.regression.numFeatures)
        )
        return predicted.withColumn("polarity", polarity).drop("predicted")


def cross_validate(
    reviews: DataFrame, folds: int = NUM_FOLDS, features: int = NUM_HASHED_FEATURES
) -> tuple[PolarityModel, DataFrame]:
    """Return a model trained on all reviews, and the reviews with out-of-fold ``predicted`` values."""
    examples, size = materialize_measured(_with_features(reviews, features))
    fold_filters = [pmod(xxhash64("text"), lit(folds)) == fold for fold in range(folds)]
    training_sets = [examples, *(examples.filter(~in_fold) for in_fold in fold_filters)]
    fit_tasks = (partial(_fit, df, size, features) for df in training_sets)
    final_model, *fold_models = run_in_parallel(reviews.sparkSession, fit_tasks)
    predictions = union_all(
        _predict(model, examples.filter(in_fold))
        for model, in_fold in zip(fold_models, fold_filters, strict=True)
    )
    return PolarityModel(final_model), predictions


def word_polarities(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS_PER_WORD
) -> DataFrame:
    """Return ``(word, n_reviews, learned_polarity)`` for words in at least ``min_reviews`` reviews.

    The learned polarity is the word's contribution to the prediction for a review of typical length.
    """
    indexed = _with_words(reviews).withColumn("review", monotonically_increasing_id())
    examples, size = materialize_measured(indexed.select("review", "polarity", "words"))
    vocabulary, width = _build_vocabulary(examples, size, min_reviews)
    tokens = examples.select("*", posexplode("words").alias("place", "word"))
    tokens = tokens.select(
        "review", "word", _is_negated(col("place")).cast("int").alias("negated")
    )
    known_tokens = HotKeys.find(tokens, ["word"], size=size).join(
        tokens, vocabulary.select("word", "feature")
    )
    counts = known_tokens.groupBy(
        "review", (col("feature") + col("negated")).alias("feature")
    ).count()
    terms = sort_array(collect_list(struct("feature", "count"))).alias("terms")
    review_terms = examples.join(counts.groupBy("review").agg(terms), "review", "left")
    values = transform("terms.count", lambda count: count / sqrt(F.size("words")))
    features = _sparse_vector(width, col("terms.feature"), values)
    regression = _fit(
        *materialize_measured(review_terms.select("polarity", features)), width
    )

    word_vectors = vocabulary.select(
        "*", _sparse_vector(width, array("feature"), array("share"))
    )
    effect = clamp(col("prediction") - regression.intercept, -1.0, 1.0)
    return regression.transform(word_vectors).select(
        "word", "n_reviews", effect.alias("learned_polarity")
    )


def _build_vocabulary(
    examples: DataFrame, size: int, min_reviews: int
) -> tuple[DataFrame, int]:
    """Return the ``(word, n_reviews, share, feature)`` vocabulary and the number of features.

    Index ``feature + 1`` is reserved for the negated word. Indices are interleaved across hash
    buckets to avoid a single-partition window.
    """
    frequent_words = (
        examples.select(explode(array_distinct("words")).alias("word"), "words")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_reviews"), avg(F.size("words") ** -0.5).alias("share")
        )
        .filter(col("n_reviews") >= min_reviews)
    )
    n_buckets = estimate_partitions(examples.sparkSession, size)
    bucket = pmod(F.hash("word"), lit(n_buckets))
    word_index = (
        row_number().over(Window.partitionBy(bucket).orderBy("word")) - 1
    ) * n_buckets + bucket
    width = coalesce(F.max("feature"), lit(0)) + 2
    return materialize_measured(
        frequent_words.withColumn("feature", 2 * word_index), width
    )


def _sparse_vector(width: int, indices: Column, values: Column) -> Column:
    """Build a sparse ``features`` vector from ascending indices, treating null arrays as empty.

    Round-trips through JSON because only a parser can produce a ``VectorUDT`` column.
    """
    arrays = {"indices": indices, "values": values}
    fields = [coalesce(value, array()).alias(name) for name, value in arrays.items()]
    vector_struct = struct(
        lit(0).alias("type"), lit(width).alias("size"), *fields
    ).alias("vector")
    parsed = from_json(
        to_json(struct(vector_struct)), StructType().add("vector", VectorUDT())
    )
    return parsed["vector"].alias("features")


def _fit(examples: DataFrame, size: int, width: int) -> LinearRegressionModel:
    spark = examples.sparkSession
    # Add an empty text labelled as neutral. This also keeps the training set from being empty.
    zero_vector = _sparse_vector(
        width, array().cast("array<int>"), array().cast("array<double>")
    )
    neutral_example = spark.range(0, 1, 1, 1).select(
        lit(0.0).alias("polarity"), zero_vector
    )
    training_set = neutral_example.unionByName(examples.select("polarity", "features"))
    estimator = LinearRegression(
        labelCol="polarity",
        solver="l-bfgs",
        regParam=REG_PARAM / (size + 1),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    return estimator.fit(training_set.coalesce(estimate_partitions(spark, size)))


def _predict(regression: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    predicted = clamp(col("prediction"), -1.0, 1.0)
    scored = regression.transform(examples).withColumn("predicted", predicted)
    return scored.drop("features", "prediction")


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", coalesce(words(col("text")), array()))


def _is_negated(position: Column) -> Column:
    preceding_words = (
        get("words", position - offset) for offset in range(1, NEGATION_WINDOW + 1)
    )
    return array_contains(array(*map(is_negation, preceding_words)), True)


def _with_features(texts: DataFrame, width: int) -> DataFrame:
    def mark_negation(word: Column, position: Column) -> Column:
        return when(_is_negated(position), concat(lit("not "), word)).otherwise(word)

    terms = _with_words(texts).withColumn("terms", transform("words", mark_negation))
    hashing_tf = HashingTF(numFeatures=width, inputCol="terms", outputCol="counts")
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    return normalizer.transform(hashing_tf.transform(terms)).drop(
        "words", "terms", "counts"
    )
