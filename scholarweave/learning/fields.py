"""Predict an article's field from its title with a decision list (Yarowsky, 1994).

Each word maps to the field it most often co-occurs with, and a title is classified by its most
reliable word. Training only needs counts, so each fold's model is obtained by excluding that
fold's counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from scholarweave.functions.text import words
from scholarweave.operators.bibliography import Bibliography
from scholarweave.plans.partitioning import repartition_if_small
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

NUM_FOLDS = 5
# Added to each word's title count to lower the reliability of words seen only once or twice.
SMOOTHING = 2

# Appended to every title, so it maps to the most common field. Used when no word has a rule.
_FALLBACK_TOKEN = ""


def predict_fields(bibliography: Bibliography, folds: int = NUM_FOLDS) -> DataFrame:
    """Return ``(id, labelled, field_id)`` for every article with a title.

    Labelled articles get out-of-fold predictions. Unlabelled articles are predicted by the model
    trained on all folds.
    """
    labels = bibliography.classifications.toDF("field_id", "id")
    labelled_ids = labels.select("id", lit(True).alias("labelled")).distinct()
    titles = (
        repartition_if_small(bibliography.articles, "id")
        .dropna()
        .join(labelled_ids, "id", "left")
    )
    fold = when(col("labelled"), pmod(xxhash64("id"), lit(folds))).otherwise(folds)
    title_words = array_distinct(words(col("name"))).alias("words")
    titles = titles.select("id", fold.cast("int").alias("fold"), title_words)
    titles, size = materialize_measured(titles)

    def explode_words(word_array: Column) -> DataFrame:
        return titles.select("id", "fold", explode(word_array).alias("word"))

    examples = explode_words(array_append("words", _FALLBACK_TOKEN))
    rules = materialize(_learn_word_rules(examples, labels, bibliography.fields, folds))
    rule_order = [desc("reliability"), "field_id"]
    occurrences = explode_words(col("words"))
    candidates = salted_join(occurrences, rules, ["word", "fold"], size)
    best_matches = top_n_per_group(candidates, ["id"], rule_order, 1).select(
        "id", "field_id"
    )
    # One row per fold, so it is small enough to broadcast.
    fallbacks = top_n_per_group(
        rules.filter(col("word") == _FALLBACK_TOKEN), ["fold"], rule_order, 1
    )
    fallbacks = broadcast(fallbacks.select("fold", col("field_id").alias("commonest")))
    predictions = titles.join(best_matches, "id", "left").join(
        fallbacks, "fold", "left"
    )
    field = coalesce("field_id", "commonest").alias("field_id")
    return predictions.select("id", (col("fold") < folds).alias("labelled"), field)


def _learn_word_rules(
    occurrences: DataFrame, labels: DataFrame, fields: DataFrame, folds: int
) -> DataFrame:
    """Return ``(word, fold, field_id, reliability)`` rules, each learned with its fold held out."""
    fold_ids = range(folds + 1)

    def count_out_of_fold(fold: int, prefix: str) -> Column:
        return count_if(col("fold") != fold).alias(f"{prefix}{fold}")

    training = occurrences.filter(col("fold") < folds)
    title_counts = training.groupBy("word").agg(
        *(count_out_of_fold(fold, "titles") for fold in fold_ids)
    )
    hits = training.join(labels, "id").groupBy("word", "field_id")
    hits = hits.agg(*(count_out_of_fold(fold, "hits") for fold in fold_ids))
    top_fields = array(
        *(
            F.max(struct(col(f"hits{fold}").alias("hits"), "field_id"))
            for fold in fold_ids
        )
    )
    rules = (
        hits.groupBy("word")
        .agg(top_fields.alias("favourites"))
        .join(title_counts, "word")
        .select("*", posexplode("favourites").alias("fold", "favourite"))
        .filter(col("favourite.hits") > 0)
    )
    n_titles = get(array(*(f"titles{fold}" for fold in fold_ids)), "fold")
    reliability = (col("favourite.hits") / (n_titles + SMOOTHING)).alias("reliability")
    # A model trained without any labels must still predict an existing field.
    default_rules = fields.agg(F.min("id").alias("field_id")).select(
        lit(_FALLBACK_TOKEN), explode(lit(list(fold_ids))), "field_id", lit(0.0)
    )
    return rules.select("word", "fold", "favourite.field_id", reliability).union(
        default_rules
    )
