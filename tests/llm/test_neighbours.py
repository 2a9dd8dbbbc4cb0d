"""Tests that the nearest-neighbour block join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from scholarweave.llm import neighbours, queries
from scholarweave.llm.neighbours import Tile, nearest_neighbours
from tests.comparing import get_physical_plan
from tests.llm import brute_force, corpora


def _create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def _collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("dimension", [1, 3, 64, 1_500])
def test_exact_scores_lie_within_quantised_bounds(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_cauchy((80, dimension)) * 10.0 ** rng.integers(
        -30, 30, (80, 1)
    )
    tile = Tile.quantise(np.arange(80), vectors)
    lower, upper = tile.score_bounds(tile)
    rows, columns = np.indices((80, 80)).reshape(2, -1)
    scores = tile.scores(rows, tile, columns)
    assert tile.codes.dtype == np.int8
    assert ((lower.ravel() <= scores) & (scores <= upper.ravel())).all()


def test_score_bounds_prune_nearly_all_pairs():
    tile = Tile.quantise(
        np.arange(2_000), np.random.default_rng(0).normal(size=(2_000, 64))
    )
    lower, upper = tile.score_bounds(tile)
    assert (upper >= np.sort(lower)[:, [-20]]).mean() < 0.02


def test_tile_serialisation_preserves_vector_precision():
    vectors = np.random.default_rng(2).normal(size=(500, 64)).astype(np.float32)
    tile = Tile.quantise(np.arange(500), vectors)
    np.testing.assert_equal(vars(Tile.unpack(pa.scalar(tile.pack()))), vars(tile))
    assert len(tile.pack()) < 1.5 * vectors.nbytes


def test_each_block_pair_gets_its_own_partition(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 40)
    df = _create_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(60, 2)).tolist())
    )
    plan = get_physical_plan(nearest_neighbours(df.filter("vec_id < 40"), df, 3))
    assert re.search(r"direct_shuffle_partition_id\(cell#\d+\), 6\)", plan)
    assert "hashpartitioning(cell" not in plan


def test_multi_block_join_handles_ties_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 500)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 7)
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_TILE", 16)
    valid = np.random.default_rng(1).normal(size=(200, 4)).astype(np.float32).tolist()
    invalid = [
        None,
        [],
        [0.0] * 4,
        *([1.0, 1.0, 1.0, bad] for bad in (None, math.nan, math.inf)),
    ]
    edge_cases = [[2.0, 1.0, 0.0, 0.5]] * 100 + [
        [1.0, 2.0],
        [-3.0, 0.5],
        [2.0**100, 0.0, 0.0, 1.0],
    ]
    vectors = dict(enumerate([*invalid, *valid, *edge_cases], start=-9))
    vectors |= {-(2**63): valid[0], 2**63 - 1: valid[0]}
    rows = [*vectors.items(), (5, vectors[5]), (6, [-99.0] * 4), (None, [9.0] * 4)]
    df = corpora.with_colliding_columns(_create_embeddings_df(spark, rows))
    expected = brute_force.neighbours(vectors, vectors, 5)
    assert _collect_sorted(nearest_neighbours(df, df, 5)) == expected


def test_query_can_match_same_id_when_skip_own_is_false(spark):
    query_df = _create_embeddings_df(spark, [(1, [1.0])])
    candidate_df = _create_embeddings_df(spark, [(1, [2.0]), (2, [-1.0])])
    actual = nearest_neighbours(query_df, candidate_df, 20, skip_own=False)
    assert _collect_sorted(actual) == [(1, 1, 1, 2.0), (1, 2, 2, -1.0)]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = _create_embeddings_df(spark, [])
    single_df = _create_embeddings_df(spark, [(1, [1.0])])
    for query_df, candidate_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(query_df, candidate_df, 3).collect() == []


def test_embedding_neighbours_query_has_full_recall(spark, larger_sample_dir):
    rows = brute_force.read_rows(larger_sample_dir, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    actual = queries.embedding_neighbours(spark, larger_sample_dir)
    assert "Join" not in get_physical_plan(actual)
    assert _collect_sorted(actual) == brute_force.neighbours(
        vectors, range(0, len(rows), 20), 20
    )
