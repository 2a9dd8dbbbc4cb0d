"""Group rare spelling variants under frequent words at edit distance 1.

Words of each length are indexed by one k-d tree over letter counts. Its upper levels are fitted to
a bounded sample and partition the words into cells; the lower levels are built by the task that
processes each cell. A word is routed to its home cell, and as a query to the cells of the same or
the next shorter length whose bounding boxes are within one edit. The sample affects only load
balancing, not the result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from scholarweave.llm.corpus import staged_work, text_or_empty
from scholarweave.llm.kd_tree import KdTree
from scholarweave.llm.one_edit import EncodedWords, find_one_edit_pairs
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

# Lowercase ASCII letters plus the upper quarter of Latin-1 (U+00C0 to U+00FF).
LATIN_ALPHABET = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))

WORDS_PER_CELL = 40_000
# A cell's indexed words and its queries are each split across tasks above this many letters.
LETTERS_PER_SLICE = 2_000_000
# Words sampled per cell to fit the upper tree levels, with caps on sample size and word length.
SAMPLE_PER_CELL = 200
MAX_SAMPLE_SIZE = 400_000
MAX_SAMPLED_LENGTH = 64

_CELL_KEY = ["length", "cell"]
_ROUTED_SCHEMA = "word string, n long, length int, cell int, held boolean"
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_letter_runs(
    text: Column, min_length: int = 1, alphabet: str = LATIN_ALPHABET
) -> Column:
    """Extract the maximal runs of alphabet letters. Letters a-z also match in uppercase."""
    letters = {*alphabet, *(letter.upper() for letter in alphabet if letter.isascii())}
    escaped = "".join(rf"\x{{{ord(letter):x}}}" for letter in sorted(letters))
    return regexp_extract_all(text, lit(f"[{escaped}]{{{min_length},}}"), 0)


def count_words(
    documents: DataFrame,
    min_length: int,
    min_count: int,
    alphabet: str = LATIN_ALPHABET,
) -> DataFrame:
    """Return ``(word, n)`` for lowercased letter runs that meet the length and count thresholds."""
    runs = documents.select(
        explode(extract_letter_runs(text_or_empty(), min_length, alphabet))
    )
    word_counts = runs.groupBy(ascii_lower(col("col")).alias("word")).agg(
        count("*").alias("n")
    )
    return word_counts.filter(col("n") >= min_count)


def _group_by_length(
    words: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = pc.utf8_length(words["word"])
    for length in lengths.unique().to_pylist():
        yield length, words.filter(pc.equal(lengths, length))


def _build_partition_trees(
    vocabulary: DataFrame, size: int, alphabet: str
) -> dict[int, KdTree]:
    """Build a partitioning tree per word length. Lengths without a tree use the single cell 0."""
    sample_interval = max(
        1, WORDS_PER_CELL // SAMPLE_PER_CELL, math.ceil(2 * size / MAX_SAMPLE_SIZE)
    )
    is_sampled = (pmod(xxhash64("word"), sample_interval) == 0) & (
        F.length("word") <= MAX_SAMPLED_LENGTH
    )
    sample = (
        vocabulary.filter(is_sampled).select("word").limit(MAX_SAMPLE_SIZE).toArrow()
    )
    return {
        length: KdTree.build(
            EncodedWords(rows["word"], alphabet).counts(),
            WORDS_PER_CELL // sample_interval,
        )
        for length, rows in _group_by_length(sample)
    }


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], trees: Mapping[int, KdTree], alphabet: str
) -> Iterator[pa.RecordBatch]:
    """Route each word to its home cell (``held`` is true), and as a query to nearby cells."""

    def add_routing_columns(
        rows: pa.RecordBatch, length: int, cells: np.ndarray, is_home: bool
    ) -> pa.RecordBatch:
        rows = rows.append_column("length", pa.array(np.full_like(cells, length)))
        rows = rows.append_column("cell", pa.array(cells))
        return rows.append_column("held", pa.repeat(is_home, len(cells)))

    for batch in batches:
        for length, rows in _group_by_length(batch):
            counts = EncodedWords(rows["word"], alphabet).counts()
            default_tree = KdTree.build(counts[:1])
            tree = trees.get(length, default_tree)
            shorter_tree = trees.get(length - 1, default_tree)
            home_cells = tree.leaf_of(counts)
            yield add_routing_columns(rows, length, home_cells, True)
            for word_indices, cells in tree.within(counts, 1, 1):
                # Within one length, query only higher-numbered cells to avoid duplicate pairs.
                is_higher = cells > home_cells[word_indices]
                yield add_routing_columns(
                    rows.take(word_indices[is_higher]), length, cells[is_higher], False
                )
            for word_indices, cells in shorter_tree.within(counts, 1, 0):
                yield add_routing_columns(
                    rows.take(word_indices), length - 1, cells, False
                )


def _search_tile(tile: pa.Table, alphabet: str) -> pa.Table:
    """Find one-edit pairs between a tile's query rows and its indexed (``answer``) rows."""
    indexed = tile.filter(tile["answer"])
    pairs = [(tile[:0], tile[:0])]
    if indexed.num_rows:
        indexed_words = EncodedWords(indexed["word"], alphabet)
        for _, queries in _group_by_length(tile.filter(pc.invert(tile["answer"]))):
            left, right = find_one_edit_pairs(
                EncodedWords(queries["word"], alphabet), indexed_words
            )
            left = queries.take(left)
            right = indexed.take(right)
            dedup_mask = pc.or_(
                pc.invert(left["held"]), pc.less(left["word"], right["word"])
            )
            pairs.append((left.filter(dedup_mask), right.filter(dedup_mask)))
    left, right = map(pa.concat_tables, zip(*pairs, strict=True))
    columns = [left["word"], left["n"], right["word"], right["n"]]
    return pa.table(columns, ["word", "n", "other", "other_n"])


def find_one_edit_neighbours(
    vocabulary: DataFrame, alphabet: str = LATIN_ALPHABET
) -> DataFrame:
    """Return one ``(word, n, other, other_n)`` row per unordered pair at edit distance 1.

    ``vocabulary`` must contain distinct words over the alphabet, as returned by ``count_words``,
    and be cheap to scan. Oversized cells, such as a huge set of anagrams, are split into tiles.
    """
    alphabet, size = "".join(sorted(set(alphabet))), vocabulary.count()
    route = partial(
        _route_to_cells,
        trees=_build_partition_trees(vocabulary, size, alphabet),
        alphabet=alphabet,
    )
    routed = vocabulary.select("word", "n").mapInArrow(route, _ROUTED_SCHEMA)
    routed, size = materialize_measured(routed)
    word_length = F.length("word")
    cells = routed.groupBy(*_CELL_KEY).agg(
        ceil(F.sum(word_length) / LETTERS_PER_SLICE).alias("rows"),
        ceil(F.sum(when(col("held"), word_length)) / LETTERS_PER_SLICE).alias(
            "columns"
        ),
    )
    cells, n_tiles = materialize_measured(
        cells.dropna(), F.sum(col("rows") * col("columns"))
    )
    with_grid_size = salted_join(routed, cells, _CELL_KEY, size)

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_indexed: bool
    ) -> DataFrame:
        return df.select(
            *routed.columns,
            lit(is_indexed).alias("answer"),
            pmod(xxhash64("word"), col(f"{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, alphabet)

    tiled = assign_tiles(with_grid_size, "row", "column", False)
    tiled = tiled.unionByName(
        assign_tiles(with_grid_size.filter("held"), "column", "row", True)
    )
    # Tiles are small but CPU-heavy, so set the partition count rather than let Spark go by size.
    tile_key = [*_CELL_KEY, "row", "column"]
    return (
        tiled.repartition(n_tiles or 1, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(search, _PAIRS_SCHEMA)
    )


def _resolve_roots(forms: DataFrame, size: int) -> DataFrame:
    """Resolve ``(word, form)`` edges to ``(word, root)`` by pointer doubling."""
    roots, changed = forms.toDF("word", "root"), True
    while changed:
        next_roots = salted_join(
            roots, roots.toDF("root", "next"), ["root"], size, "left"
        )
        next_roots = next_roots.select(
            "word", coalesce("next", "root").alias("root"), "next"
        )
        roots, changed = materialize_measured(next_roots, count("next"))
        roots = roots.drop("next")
    return roots


def group_spelling_variants(
    documents: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    alphabet: str = LATIN_ALPHABET,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for the words in the ``text`` column.

    Words are maximal runs of alphabet letters, with A-Z lowercased, that have at least
    ``min_length`` code points and a frequency ``n`` of at least ``min_count``. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is the
    total number of neighbours. A word's ``form`` is its most frequent neighbour (ties broken by
    code-point order), provided it is at least ``min_ratio`` times as frequent; otherwise ``form``
    and ``form_n`` are null. ``root`` is the last word in the chain of forms.

    Texts are not truncated, and word length is unbounded. Null or empty texts contribute no words,
    and duplicate rows are each counted. Other columns are ignored. Empty input gives empty output.
    """
    if min_ratio <= 1 or min_length < 1:
        raise ValueError("min_ratio must be above 1, and min_length positive")
    with staged_work(documents.sparkSession) as result:
        vocabulary = count_words(documents, min_length, min_count, alphabet)
        vocabulary, size = materialize_measured(vocabulary)
        pairs = materialize(find_one_edit_neighbours(vocabulary, alphabet))
        neighbours_by_word = pairs.union(
            pairs.select("other", "other_n", "word", "n")
        ).groupBy("word", "n")
        top_neighbour = F.min(struct(-col("other_n"), "other", "other_n"))
        dominant = when(top_neighbour["other_n"] >= min_ratio * col("n"), top_neighbour)
        forms = materialize(
            neighbours_by_word.agg(
                count("*").alias("n_near"),
                dominant["other"].alias("form"),
                dominant["other_n"].alias("form_n"),
            ).drop("n")
        )
        roots = _resolve_roots(forms.select("word", "form").dropna(), size)
        variants = vocabulary.join(forms, "word", "left").join(roots, "word", "left")
        root = coalesce("root", "word")
        n_near = coalesce("n_near", lit(0))
        variants = variants.withColumns({"root": root, "n_near": n_near})
        return result.keep(
            variants.select("word", "form", "root", "n", "n_near", "form_n")
        )
