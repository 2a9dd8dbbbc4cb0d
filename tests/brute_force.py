"""Brute-force reference implementations of the graph algorithms, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import permutations

import numpy as np

from scholarweave.queries.common_sql import FIELD_LINKS, LINKS, build_statement
from tests.comparing import run_sql


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def authorships(data_dir: str) -> list[tuple[int, int]]:
    return sql_rows(data_dir, build_statement(LINKS, "SELECT * FROM links"))


def field_links(data_dir: str) -> list[tuple[int, int]]:
    return sql_rows(data_dir, build_statement(FIELD_LINKS, "SELECT * FROM field_links"))


def cooccurrence_counts(memberships: Iterable[tuple]) -> dict[int, Counter]:
    """Count the groups that each member shares with every other member."""
    groups = defaultdict(set)
    counts = defaultdict(Counter)
    for member, group in memberships:
        groups[group].add(member)
    for members in groups.values():
        for left, right in permutations(members, 2):
            counts[left][right] += 1
    return dict(counts)


def reachable(neighbours: Mapping, source, max_hops: float = float("inf")) -> set:
    visited, frontier = {source}, {source}
    while frontier and max_hops > 0:
        frontier = {
            neighbour for node in frontier for neighbour in neighbours.get(node, ())
        } - visited
        visited |= frontier
        max_hops -= 1
    return visited


def strong_components(edges: Iterable[tuple]) -> dict:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        successors[dst].add(dst)
    reachable_from = {node: reachable(successors, node) for node in successors}
    return {
        node: min(
            other for other in reachable_from[node] if node in reachable_from[other]
        )
        for node in successors
    }


def jaccard_similarities(
    memberships: list[tuple], tags: Iterable[tuple] = ()
) -> dict[tuple, float]:
    """Return the Jaccard index of every ordered pair with a common neighbour."""
    neighbours = defaultdict(set)
    for member, group in memberships:
        neighbours[member].add(("group", group))
    for member, tag in tags:
        neighbours[member].add(("tag", tag))
    for member, others in cooccurrence_counts(memberships).items():
        neighbours[member].update(("member", other) for other in others)
    return {
        (left, right): len(common) / len(neighbours[left] | neighbours[right])
        for left, right in permutations(neighbours, 2)
        if (common := neighbours[left] & neighbours[right])
    }


def top_k_matches(scores: Mapping[tuple, float], k: int) -> dict[tuple, float]:
    top_matches, match_counts = {}, Counter()
    for pair in sorted(scores, key=lambda pair: (-scores[pair], pair[1])):
        match_counts[pair[0]] += 1
        if match_counts[pair[0]] <= k:
            top_matches[pair] = scores[pair]
    return top_matches


def pagerank(vertices: list, weights: Mapping[int, Counter], iterations: int) -> dict:
    ranks = dict.fromkeys(vertices, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for src, out_edges in weights.items():
            rank_per_weight = ranks[src] / out_edges.total()
            for dst, weight in out_edges.items():
                contributions[dst] += rank_per_weight * weight
        ranks = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in vertices}
    mean = sum(ranks.values()) / len(ranks)
    return {vertex: rank / mean for vertex, rank in ranks.items()}


def label_propagation(
    vertices: list, weights: Mapping[int, Counter], iterations: int
) -> dict:
    labels = {vertex: vertex for vertex in vertices}
    for _ in range(iterations):
        votes = {vertex: Counter([labels[vertex]]) for vertex in vertices}
        for src, out_edges in weights.items():
            for dst, weight in out_edges.items():
                votes[dst][labels[src]] += weight
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    return labels


def betweenness(neighbours: Mapping) -> dict:
    """Compute betweenness centrality from all-pairs distances and path counts, omitting zeros."""
    ids = list(neighbours)
    adjacency = np.array(
        [[dst in neighbours[src] for dst in ids] for src in ids], float
    )
    path_counts = frontier = np.eye(len(ids))
    distance = np.where(path_counts > 0, 0, np.nan)
    while frontier.any():
        frontier = (frontier @ adjacency) * (path_counts == 0)
        distance[frontier > 0], path_counts = (
            np.nanmax(distance) + 1,
            path_counts + frontier,
        )
    np.fill_diagonal(distance, np.nan)
    centrality = {}
    for i, vertex in enumerate(ids):
        on_path = distance[i][:, None] + distance[i] == distance
        if on_path.any():
            centrality[vertex] = (
                np.outer(path_counts[i], path_counts[i])[on_path] / path_counts[on_path]
            ).sum() / 2
    return centrality


def personalized_pagerank(
    weights: Mapping[int, Counter], iterations: int
) -> dict[int, dict]:
    """Return the positive scores of all other vertices for each source vertex."""
    ids = list(weights)
    transitions = np.array([[weights[src][dst] for dst in ids] for src in ids], float)
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = personalization = np.eye(len(ids))
    for _ in range(iterations):
        scores = 0.15 * personalization + 0.85 * scores @ transitions
    return {
        src: {
            dst: score
            for dst, score in zip(ids, row, strict=True)
            if score > 0 and dst != src
        }
        for src, row in zip(ids, scores, strict=True)
    }
