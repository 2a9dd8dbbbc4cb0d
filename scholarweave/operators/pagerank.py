"""PageRank (Page et al., 1999): fixed-iteration, personalised and run-to-convergence variants.

A vertex distributes its rank over its outgoing edges in proportion to their weight. Its next rank
is ``RESET_PROBABILITY`` plus ``DAMPING`` times the sum of its incoming contributions. The rank of
dangling vertices (those without outgoing edges) is not redistributed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, nullifzero, try_divide, when

from scholarweave.operators.block_relay import BlockMessagePasser, VertexState
from scholarweave.operators.link_list import Digraph
from scholarweave.operators.network import Network
from scholarweave.operators.relay import weighted_sum
from scholarweave.plans.loop import Loop, CachedTable

RESET_PROBABILITY = 0.15
DAMPING = 0.85
ITERATIONS = 10
TOLERANCE = 1e-3
# Relative rank changes below this threshold are just floating-point summation noise.
NOISE_FLOOR = 1e-10
MIN_TOLERANCE = 1e-6


def pagerank(
    graph: Network | Digraph, vertices: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(id, pagerank)`` for all vertices, initialised to 1 and normalised to mean 1."""
    with Loop(graph.spark, graph.size) as loop:
        return _normalize_ranks(loop, _iterate(loop, graph, vertices, iterations))


def pagerank_within_components(
    network: Network, vertices: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(id, pagerank)`` as if each component were ranked and normalised separately.

    The graph is undirected, so each component conserves its rank and its mean stays 1 throughout.
    Only isolated vertices lose rank, and normalisation restores theirs to 1.
    """
    with Loop(network.spark, network.size) as loop:
        ranks, _ = loop.save(_iterate(loop, network, vertices, iterations))
    rank = when(col("out_weight") > 0, col("pagerank")).otherwise(1.0)
    return ranks.select("id", rank.alias("pagerank"))


def personalized_pagerank(
    graph: Network | Digraph, sources: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(id, pagerank)`` with initial rank and resets restricted to ``sources``.

    Only vertices reached from the sources are processed and returned. Ranks are not normalised.
    """
    contribution = (DAMPING * col("pagerank") / col("out_weight")).alias("pagerank")
    total = weighted_sum("pagerank")
    with Loop(graph.spark, graph.size) as loop:
        passer = graph.relay(loop)
        out_weights = loop.pin(passer.out_weights())
        ranks, _ = loop.save(sources.select("id", lit(1.0).alias("pagerank")))
        resets = ranks.select(
            "id", lit(RESET_PROBABILITY).alias("pagerank"), lit(1).alias("weight")
        )
        for _ in range(iterations):
            contributions = out_weights.join(loop.advance(ranks)).select(
                "id", contribution
            )
            ranks = (
                passer.messages(contributions, total)
                .unionByName(resets)
                .groupBy("id")
                .agg(total)
            )
        return loop.save(ranks)[0]


def converged_pagerank(
    network: Network, vertices: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``(id, pagerank)`` with mean 1, each within relative ``tolerance`` of the fixed point.

    The total rank is exact after any power iteration, so normalising after a final one adds no
    error.
    """
    ranks = compute_unscaled_ranks(network, vertices, tolerance)
    next_rank = col("rank") + col("residual")
    return ranks.select(
        "id",
        (next_rank / (ranks.agg(avg(next_rank)).first()[0] or 1)).alias("pagerank"),
    )


def compute_unscaled_ranks(
    network: Network, vertices: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate to convergence and return unnormalised ``(id, out_weight, rank, residual)`` rows.

    The residual is what one more power iteration would add to the rank. The graph is undirected,
    so the eigenvalues of the iteration matrix are real and lie in ``[-DAMPING, DAMPING]``.
    Chebyshev acceleration (Golub and Varga, 1961) then needs far fewer steps than power iteration.

    The stopping criterion guarantees the error bound: if a power iteration would change no rank by
    more than ``tolerance * RESET_PROBABILITY``, every rank is within the tolerance of its limit.
    """
    if not MIN_TOLERANCE <= tolerance < 1:
        raise ValueError(f"the tolerance must be at least {MIN_TOLERANCE} and below 1")
    converge = _converge_with_salting if network.hot_members else _converge_in_blocks
    return converge(network, vertices, tolerance)


def apply_step(state: VertexState, incoming: np.ndarray) -> VertexState:
    """Move ``step`` from the residual to the rank, and add the damped messages to the residual."""
    residual = state["residual"] - state["step"] + DAMPING * incoming
    return state | {"rank": state["rank"] + state["step"], "residual": residual}


def plan_step(state: VertexState, step: np.ndarray) -> VertexState:
    """Set the next ``step``, rounded so that its ``share`` is a float32, to halve the message size.

    The rounding error stays in the residual, so ranks and residuals lose no precision.
    """
    out_weight = state["out_weight"]
    share = (step / np.maximum(out_weight, 1)).astype(np.float32)
    return state | {
        "share": share,
        "step": np.where(out_weight > 0, share * out_weight, step),
    }


def _with_rank(state: VertexState, key: str, rank: np.ndarray) -> VertexState:
    return state | {key: rank, "share": rank / np.maximum(state["out_weight"], 1)}


def _converge_in_blocks(
    network: Network, vertices: DataFrame, tolerance: float
) -> DataFrame:
    def initialize(state: VertexState, zeros: np.ndarray) -> VertexState:
        initial_state = state | {"rank": zeros, "residual": zeros + RESET_PROBABILITY}
        return _with_rank(initial_state, "step", np.ones_like(zeros))

    def extrapolate(
        state: VertexState, incoming: np.ndarray, factor: float
    ) -> VertexState:
        state = apply_step(state, incoming)
        return plan_step(
            state, factor * state["residual"] + (factor - 1) * state["step"]
        )

    def exceeds_tolerance(state: VertexState) -> bool:
        return np.any(
            np.abs(state["residual"]) - NOISE_FLOOR * state["rank"]
            > tolerance * RESET_PROBABILITY
        )

    with Loop(network.spark, network.size) as loop:
        passer, factor = (
            BlockMessagePasser(loop, network, vertices.select("id"), vertices.count()),
            1.0,
        )
        passer.advance(initialize)
        while any(
            passer.advance(partial(extrapolate, factor=factor), exceeds_tolerance)
        ):
            factor = 1 / (1 - DAMPING**2 * (2.0 if factor == 1 else factor) / 4)
        ranks = passer.rows(
            "id bigint, out_weight bigint, rank double, residual double"
        )
        return loop.save(ranks.withColumn("out_weight", nullifzero("out_weight")))[0]


def _converge_with_salting(
    network: Network, vertices: DataFrame, tolerance: float
) -> DataFrame:
    # Store the extrapolation factor in a column so that all iterations reuse the generated code.
    factor = col("factor")
    prev_rank = col("earlier")
    next_factor = 1 / (1 - DAMPING**2 * when(factor == 1, 2.0).otherwise(factor) / 4)
    update_cols = [
        (prev_rank + factor * (_next_rank() - prev_rank)).alias("pagerank"),
        col("pagerank").alias("earlier"),
        next_factor.alias("factor"),
        _next_rank().alias("plain"),
    ]
    max_delta = F.max(F.abs(col("plain") - prev_rank) - NOISE_FLOOR * prev_rank)
    with Loop(network.spark, network.size) as loop:
        nodes, gather_contributions = _prepare_iteration(loop, network, vertices)
        ranks = nodes.rows.withColumns(
            dict.fromkeys(["pagerank", "earlier", "factor"], lit(1.0))
        )
        while True:
            ranks = ranks.join(
                gather_contributions(ranks).hint("shuffle_hash"), "id", "left"
            )
            ranks, delta = loop.save(
                ranks.select("id", "out_weight", *update_cols), max_delta
            )
            if delta is None or delta <= tolerance * RESET_PROBABILITY:
                residual = (col("plain") - prev_rank).alias("residual")
                return ranks.select(
                    "id", "out_weight", prev_rank.alias("rank"), residual
                )


def _prepare_iteration(
    loop: Loop, graph: Network | Digraph, vertices: DataFrame
) -> tuple[CachedTable, Callable[[DataFrame], DataFrame]]:
    """Return vertices with ``out_weight`` and a function from ranks to total incoming ``share``."""
    passer = graph.relay(loop)
    share = try_divide("pagerank", "out_weight").alias("share")
    total = weighted_sum("share")
    nodes = loop.pin(vertices.select("id").join(passer.out_weights(), "id", "left"))
    return nodes, lambda ranks: passer.gather(ranks.select("id", share), total)


def _next_rank() -> Column:
    return RESET_PROBABILITY + DAMPING * coalesce("share", lit(0.0))


def _iterate(
    loop: Loop, graph: Network | Digraph, vertices: DataFrame, iterations: int
) -> DataFrame:
    if isinstance(graph, Network) and not graph.hot_members:
        return _iterate_in_blocks(loop, graph, vertices, iterations)
    nodes, gather_contributions = _prepare_iteration(loop, graph, vertices)
    ranks = nodes.rows.withColumn("pagerank", lit(1.0))
    next_rank = _next_rank().alias("pagerank")
    for _ in range(iterations):
        contributions = gather_contributions(loop.advance(ranks))
        ranks = nodes.join(contributions, "left").select("id", "out_weight", next_rank)
    return ranks


def _iterate_in_blocks(
    loop: Loop, network: Network, vertices: DataFrame, iterations: int
) -> DataFrame:
    passer = BlockMessagePasser(loop, network, vertices.select("id"), vertices.count())
    passer.advance(
        lambda state, zeros: _with_rank(state, "pagerank", np.ones_like(zeros))
    )
    for _ in range(iterations):
        passer.advance(
            lambda state, incoming: _with_rank(
                state, "pagerank", RESET_PROBABILITY + DAMPING * incoming
            )
        )
    return passer.rows("id bigint, out_weight bigint, pagerank double")


def _normalize_ranks(loop: Loop, ranks: DataFrame) -> DataFrame:
    ranks, mean = loop.save(ranks, avg("pagerank"))
    return ranks.select("id", (col("pagerank") / (mean or 1.0)).alias("pagerank"))
