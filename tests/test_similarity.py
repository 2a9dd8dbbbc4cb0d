"""Tests for author and article similarity, validated against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scholarweave.operators import recommend
from scholarweave.operators.neighbourhoods import Neighbourhoods, count_partners
from scholarweave.operators.network import Network
from scholarweave.operators.similarity import find_most_similar
from scholarweave.operators.triangles import count_triangles
from tests import brute_force
from tests.comparing import column_by_position, sorted_rows
from tests.sites import make_skewed_memberships


def _scores(pairs_df) -> dict[tuple, float]:
    rows = pairs_df.select("node1", "node2", "similarity").collect()
    scores = {(node1, node2): similarity for node1, node2, similarity in rows}
    assert len(scores) == len(rows)
    return scores


def _create_network(spark, memberships) -> Network:
    return Network.of(spark.createDataFrame(memberships, "id long, group long"))


def test_neighbours_are_articles_and_coauthors(small):
    pair_scores = {
        (1, 2): 3 / 5,
        (1, 3): 2 / 7,
        (2, 3): 2 / 7,
        (1, 4): 1 / 5,
        (2, 4): 1 / 5,
        (3, 4): 1 / 6,
        (5, 6): 1 / 3,
    }
    expected = pair_scores | {pair[::-1]: score for pair, score in pair_scores.items()}
    assert _scores(find_most_similar(Neighbourhoods.of(small.coauthors))) == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [("Bo Chen", [1, 5, 3, 4]), ("Gil Solo", []), ("O'Nobody\"", [])],
)
def test_same_name_authors_share_recommendations(small, name, expected):
    assert column_by_position(recommend.recommend(small, name)) == expected


def test_unknown_method_raises(small):
    with pytest.raises(ValueError, match="unknown method"):
        recommend.recommend(small, "Ann Lee", "popularity")


def test_append_recommendations_is_idempotent(small):
    search_df = small.authors.filter("id <= 2")
    recommended_df = small.authors.filter("id IN (2, 6)")
    merged_df = recommend.append_recommendations(
        search_df, recommended_df.union(recommended_df)
    )
    assert sorted_rows(merged_df, "id", "origin") == [
        (1, "search"),
        (2, "search"),
        (6, "recommended"),
    ]
    assert recommend.append_recommendations(merged_df, recommended_df).count() == 3


@pytest.mark.usefixtures("tight_limits")
class TestCrowdsAndHubs:
    @pytest.mark.parametrize(
        ("seed", "count", "strangers_only"), [(1, 1, False), (2, 1, True)]
    )
    def test_top_k_matches_are_exact(self, spark, seed, count, strangers_only):
        memberships = make_skewed_memberships(seed)
        scores, partners = brute_force.jaccard_similarities(
            memberships
        ), brute_force.cooccurrence_counts(memberships)
        if strangers_only:
            scores = {
                pair: s
                for pair, s in scores.items()
                if pair[1] not in partners[pair[0]]
            }
        neighbourhoods = Neighbourhoods.of(_create_network(spark, memberships))
        matches_df = find_most_similar(
            neighbourhoods, count=count, strangers_only=strangers_only
        )
        assert _scores(matches_df) == brute_force.top_k_matches(scores, count)

    def test_finds_non_neighbour_ranked_below_many_neighbours(self, spark):
        hub = 0
        source = 1
        neighbours = range(2, 9)
        non_neighbour = 9
        groups = [[hub, source, neighbour] for neighbour in neighbours]
        groups += [
            [hub, non_neighbour],
            [non_neighbour],
            [non_neighbour],
            [non_neighbour],
        ]
        memberships = [
            (member, group_id)
            for group_id, members in enumerate(groups)
            for member in members
        ]
        neighbourhoods = Neighbourhoods.of(_create_network(spark, memberships))
        assert (source, non_neighbour) in _scores(
            find_most_similar(neighbourhoods, count=1, strangers_only=True)
        )

    def test_finds_best_match_among_overestimated_candidates(self, spark):
        source = 0
        large_group = range(1, 7)
        others = range(10, 15)
        groups = [
            list(large_group),
            [source, *others],
            *([source, member] for member in large_group[:4]),
        ]
        groups += [[member] for member in [*large_group[4:]] * 2 + [*others] * 20]
        memberships = [
            (member, group_id)
            for group_id, members in enumerate(groups)
            for member in members
        ]
        matches_df = find_most_similar(
            Neighbourhoods.of(_create_network(spark, memberships)), count=1
        )
        assert _scores(matches_df) == brute_force.top_k_matches(
            brute_force.jaccard_similarities(memberships), 1
        )

    def test_scores_are_exact_with_large_groups_hubs_and_common_tags(self, spark):
        memberships = make_skewed_memberships(6, networks=8)
        rng = random.Random(6)
        tags = sorted({(member, rng.randrange(6)) for member, _ in memberships})
        neighbourhoods = Neighbourhoods.of(
            _create_network(spark, memberships), _create_network(spark, tags)
        )
        expected = brute_force.top_k_matches(
            brute_force.jaccard_similarities(memberships, tags), 2
        )
        assert _scores(find_most_similar(neighbourhoods, count=2)) == expected

    def test_triangle_counts_are_exact(self, spark):
        memberships = make_skewed_memberships(7)
        partners = brute_force.cooccurrence_counts(memberships)
        network = _create_network(spark, memberships)
        for row in count_triangles(
            network, network.memberships.select("id").distinct()
        ).collect():
            neighbours = partners.get(row.id, {})
            n_triangles = (
                sum(
                    len(neighbours.keys() & partners[neighbour].keys())
                    for neighbour in neighbours
                )
                // 2
            )
            assert (row.n_partners, row.n_triangles) == (len(neighbours), n_triangles)

    def test_source_subset_gets_same_matches_as_full_run(self, spark):
        memberships = make_skewed_memberships(3)
        top_matches = brute_force.top_k_matches(
            brute_force.jaccard_similarities(memberships), 3
        )
        neighbourhoods = Neighbourhoods.of(_create_network(spark, memberships))
        matches_df = find_most_similar(neighbourhoods, spark.range(10, 30), 3)
        assert _scores(matches_df) == {
            pair: s for pair, s in top_matches.items() if 10 <= pair[0] < 30
        }

    def test_partners_are_counted_once(self, spark):
        memberships = make_skewed_memberships(5)
        partners = brute_force.cooccurrence_counts(memberships)
        expected = {member: len(partners.get(member, ())) for member, _ in memberships}
        assert (
            dict(count_partners(_create_network(spark, memberships)).collect())
            == expected
        )


def _jaccard_matrix(
    memberships: np.ndarray, tags: np.ndarray | None = None
) -> np.ndarray:
    """Compute pairwise Jaccard similarities from boolean member-group and member-tag matrices."""
    adjacency = memberships.astype(float) @ memberships.T > 0
    np.fill_diagonal(adjacency, False)
    features = np.hstack(
        [memberships, adjacency, *([] if tags is None else [tags])]
    ).astype(float)
    intersections = features @ features.T
    sizes = features.sum(axis=1)
    np.fill_diagonal(intersections, 0)
    return intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)


def test_overlapping_large_author_lists(spark):
    """Check similarities and triangle counts when nearly every author has a unique article set."""
    authorships = np.random.default_rng(0).random((1_000, 16)) < 0.5
    scores = _jaccard_matrix(authorships)
    network = _create_network(spark, np.argwhere(authorships).tolist())
    top_matches = np.argsort(-scores, kind="stable")[:, :10]
    expected = {
        (node1, node2): scores[node1, node2]
        for node1, row in enumerate(top_matches)
        for node2 in row
    }
    neighbourhoods = Neighbourhoods.of(network)
    assert neighbourhoods.count == network.size + len(authorships)
    assert _scores(find_most_similar(neighbourhoods)) == expected

    adjacency = (authorships.astype(float) @ authorships.T > 0) - np.eye(
        len(authorships)
    )
    expected_triangles = ((adjacency @ adjacency * adjacency).sum(axis=1) // 2).tolist()
    triangles_df = count_triangles(network, spark.range(len(authorships)))
    assert sorted_rows(triangles_df, "id", "n_triangles") == list(
        enumerate(expected_triangles)
    )
