"""Detect and collapse passages that repeat consecutively within a document (tandem repeats).

These repeats come from broken scrapers, templates and text generators. Each document is processed
independently, so there is no shuffle. The cost is O(n log n) in the word count for any period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    size,
    struct,
    when,
)

from scholarweave.llm.arrays import buffers_to_array, iter_slices
from scholarweave.llm.corpus import text_or_empty, unwrap_rows
from scholarweave.llm.synchronising import REPEATS, find_runs
from scholarweave.llm.words import WordSpans

_RUNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def _symbols(words: WordSpans) -> np.ndarray:
    """Dictionary-encode words as integers and insert a unique sentinel after each text."""
    boundaries = np.append(
        np.stack([words.starts, words.ends], axis=1), len(words.data)
    )
    word_array = buffers_to_array(words.data, boundaries).take(
        np.arange(0, len(boundaries) - 1, 2)
    )
    codes = word_array.dictionary_encode().indices.to_numpy()
    return np.insert(codes, words.offsets[1:], -np.arange(1, len(words.offsets)))


def _collapse_runs(text: pa.Array, runs: list[list[int]]) -> bytes:
    """Remove the words after each run's first period, and their leading whitespace, from a text."""
    words = WordSpans.of(text)
    segments = []
    offset = 0
    for cut_start, cut_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        segments.append(words.data[offset : words.ends[cut_start - 1]])
        offset = max(offset, words.ends[cut_end - 1])
    return np.concatenate([*segments, words.data[offset:]]).tobytes()


def find_runs_in_batch(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    """Return each text's ``runs`` and its ``collapsed`` text, which is null if it has no runs."""
    words = WordSpans.of(texts)
    starts, ends, periods = find_runs(
        _symbols(words), np.diff(words.offsets).max(initial=0)
    ).T
    selected = np.flatnonzero(
        ends - starts >= np.maximum(min_words, min_repeats * periods)
    )
    selected = selected[np.lexsort((periods[selected], starts[selected]))]
    text_starts = words.offsets + np.arange(len(words.offsets))
    offsets = np.searchsorted(starts[selected], text_starts)
    runs = np.stack([starts, ends - starts, periods])[:, selected]
    runs[0] -= np.repeat(text_starts[:-1], np.diff(offsets))

    collapsed = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        row_runs = runs[:, offsets[row] : offsets[row + 1]]
        collapsed[row] = _collapse_runs(texts[row : row + 1], row_runs.T.tolist())
    run_structs = pa.StructArray.from_arrays(
        list(map(pa.array, runs)), ["start", "length", "period"]
    )
    run_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), run_structs)
    columns = [run_lists, pa.array(collapsed, pa.binary()).view(pa.string())]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def find_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = REPEATS
) -> DataFrame:
    """Add the ``runs`` in each ``text`` and a ``collapsed`` text with each reduced to one period.

    A run is a maximal periodic span of words: no adjacent word extends it with the same smallest
    period. It is reported if it has at least ``min_words`` words and ``min_repeats`` periods. Runs
    are listed as ``(start, length, period)`` in words, with a zero-based start, sorted by start and
    then by period; they may overlap and nest. Words are compared exactly. A word is removed, along
    with its leading whitespace, if it falls after the first period of any run that contains it.
    All other whitespace is preserved.

    Texts are never truncated. A null or empty text has no runs and is left unchanged. All rows are
    returned, including duplicates. Other columns pass through unless an added column has the same
    name. Empty input produces empty output.
    """
    if min_repeats < REPEATS:
        raise ValueError(f"min_repeats must be at least {REPEATS}")

    @arrow_udf(_RUNS_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(pa.record_batch({"text": texts}) for texts in batches):
            yield find_runs_in_batch(batch["text"], min_words, min_repeats)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every use of its result.
    udf_result = find_runs_udf.asNondeterministic()(text_or_empty()).alias("found")
    collapsed = coalesce("found.collapsed", col("row.text").cast("string"))
    with_runs = documents.select(struct("*").alias("row"), udf_result)
    return unwrap_rows(with_runs, {"runs": col("found.runs"), "collapsed": collapsed})


def summarise_runs(with_runs: DataFrame) -> DataFrame:
    """Add ``n_runs`` and the ``start``, ``length`` and ``period`` of the run with the most repeats.

    Ties go to the first run. ``exponent_milli`` is its repeat count times 1000, rounded down.
    These four columns are null for rows without runs.
    """
    runs = col("row.runs")
    most_repeated_run = aggregate(
        runs,
        get(runs, 0),
        lambda best, run: when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )
    wrapped = with_runs.select(struct("*").alias("row")).withColumn(
        "best", most_repeated_run
    )
    run_columns = {name: col("best")[name] for name in ("start", "length", "period")}
    exponent = expr("1000 * best.length DIV best.period")
    return unwrap_rows(
        wrapped,
        {"n_runs": size(runs).cast("long"), **run_columns, "exponent_milli": exponent},
    )
