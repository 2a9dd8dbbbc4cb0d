"""Strongly connected components of a directed graph.

Sources and sinks cannot be on a cycle and are trimmed first. Every other node is coloured with its
lowest-numbered ancestor and its lowest-numbered descendant (Orzan, 2004). If both are the same
node, that node identifies the component. All members of any other component share a colour, so the
remaining graph splits into independent subgraphs. Small subgraphs are solved locally within tasks,
and large ones are trimmed and coloured again (Slota et al., 2014).
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from scholarweave.operators.components import label_by_min_id
from scholarweave.operators.link_list import (
    Digraph,
    get_induced_edges,
    compute_node_sizes,
    get_nodes,
)
from scholarweave.plans import limits
from scholarweave.plans.combining import union_all
from scholarweave.plans.loop import Loop
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

# Labels still propagating after this many steps are on long paths, where pointer jumping pays off.
STEPS_BEFORE_SHORTCUTS = 24
# Number of label propagation steps between checkpoints.
STEPS_PER_CHECKPOINT = 3


def find_strong_components(graph: Digraph) -> DataFrame:
    """Return ``(id, component, n_members)`` per node, labelling components by their smallest id."""
    node_index, node_count = materialize_measured(_index_nodes(graph))
    edges, n_edges = _index_edges(graph, node_index)
    assignments = [
        node_index.select(col("number").alias("id"), col("number").alias("root"))
    ]
    is_resolved = col("colour.behind") == col("colour.ahead")
    is_small = col("piece_size") <= limits.MAX_EDGES_PER_PIECE
    while n_edges:
        colours = materialize(_compute_colours(edges, n_edges))
        assignments.append(
            colours.where(is_resolved).select("id", col("colour.ahead").alias("root"))
        )
        subgraphs, n_edges = _pieces(edges, n_edges, colours.where(~is_resolved))
        assignments.append(_solve_subgraphs(subgraphs.where(is_small), n_edges))
        if n_edges <= limits.MAX_EDGES_PER_PIECE:
            break
        edges, n_edges = _trim_sources_and_sinks(
            subgraphs.where(~is_small).select("src", "dst")
        )

    roots = (
        union_all(assignments)
        .groupBy(col("id").alias("number"))
        .agg(F.min("root").alias("root"))
    )
    return label_by_min_id(
        node_index.join(roots, "number").select("id", "root"), node_count
    )


def find_strong_component_of(graph: Digraph, node: object) -> DataFrame:
    """Return each ``id`` in the component of ``node``. Only that node's label needs to converge."""
    renumbered = when(col("id") == node, 0).otherwise(col("number") + 1)
    node_index = materialize(_index_nodes(graph).withColumn("number", renumbered))
    colours = _compute_colours(
        *_index_edges(graph, node_index), watched=col("label") == 0
    )
    members = colours.where((col("colour.behind") == 0) & (col("colour.ahead") == 0))
    member_ids = node_index.join(
        members.select(col("id").alias("number")), "number", "semi"
    )
    return (
        member_ids.unionByName(node_index.where(col("number") == 0))
        .select("id")
        .distinct()
    )


def _index_nodes(graph: Digraph) -> DataFrame:
    """Map node ids of any type to a non-negative ``number``, independent of path order.

    High-degree nodes are numbered first within each partition, as their labels propagate fastest.
    """
    nodes = compute_node_sizes(graph.edges).sortWithinPartitions(
        desc("degree"), xxhash64("id"), "id"
    )
    return nodes.select("id", monotonically_increasing_id().alias("number"))


def _index_edges(graph: Digraph, node_index: DataFrame) -> tuple[DataFrame, int]:
    edges = graph.edges.where(col("src") != col("dst"))
    edges = _join_endpoint_values(edges, graph.size, node_index, "number")
    return _trim_sources_and_sinks(
        edges.select("src_number", "dst_number").toDF("src", "dst")
    )


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the edges between nodes that are neither sources nor sinks, and their count."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "id"))
    internal_nodes = (
        endpoints.groupBy("id")
        .agg((F.min("end") < F.max("end")).alias("both"))
        .where("both")
    )
    return materialize_measured(get_induced_edges(edges, internal_nodes))


def _join_endpoint_values(
    edges: DataFrame, n_edges: int, nodes: DataFrame, column: str
) -> DataFrame:
    for endpoint in ("src", "dst"):
        lookup = nodes.select("id", column).toDF(endpoint, f"{endpoint}_{column}")
        edges = salted_join(edges, lookup, [endpoint], n_edges)
    return edges


def _compute_colours(
    edges: DataFrame, n_edges: int, watched: Column | bool = True
) -> DataFrame:
    """Return ``(id, colour)`` with the lowest ancestor (``behind``) and descendant (``ahead``).

    A reversed copy of the graph, with bitwise-complemented node ids, lets a single loop propagate
    in both directions. The loop ends once the labels matching ``watched`` have converged.
    """
    reversed_edges = edges.select(bitwise_not("dst"), bitwise_not("src"))
    labels = _propagate_min_labels(
        Digraph(edges.union(reversed_edges), 2 * n_edges), watched
    )
    colour = struct(
        F.max(when(col("id") >= 0, col("label"))).alias("behind"),
        F.max(when(col("id") < 0, col("label"))).alias("ahead"),
    )
    return (
        labels.groupBy(greatest("id", bitwise_not("id")))
        .agg(colour)
        .toDF("id", "colour")
    )


def _propagate_min_labels(graph: Digraph, watched: Column | bool) -> DataFrame:
    message = col("label").alias("offer")
    min_message = F.min("offer").alias("offer")
    update_cols = [
        least("label", "offer").alias("label"),
        (col("offer") < col("label")).alias("changed"),
    ]
    change_count = count_if(col("changed") & watched)
    with Loop(graph.spark, graph.size) as loop:
        relay = graph.relay(loop)
        initial_label = greatest("id", bitwise_not("id")).alias("label")
        initial_state = get_nodes(graph.edges).select(
            "id", initial_label, lit(True).alias("changed")
        )
        state, n_nodes = loop.save(initial_state)
        for step in count(1):
            messages = relay.send(state.where("changed").select("id", message))
            if step > STEPS_BEFORE_SHORTCUTS:
                messages = messages.unionByName(_pointer_jump(state, n_nodes))
            min_labels = messages.groupBy("id").agg(min_message).hint("shuffle_hash")
            state = state.join(min_labels, "id", "left").select("id", *update_cols)
            if step % STEPS_PER_CHECKPOINT:
                state = loop.advance(state)
                continue
            state, n_changed = loop.save(state, change_count)
            if not n_changed:
                return state


def _pointer_jump(state: DataFrame, n_nodes: int) -> DataFrame:
    """Send each node its ancestor's label, which is valid because reachability is transitive."""
    ancestor = when(col("id") >= 0, col("label")).otherwise(bitwise_not("label"))
    pointers = state.select("id", ancestor.alias("ancestor"))
    ancestor_labels = state.select("id", "label").toDF("ancestor", "offer")
    return salted_join(pointers, ancestor_labels, ["ancestor"], n_nodes).select(
        "id", "offer"
    )


def _pieces(
    edges: DataFrame, n_edges: int, colours: DataFrame
) -> tuple[DataFrame, int]:
    """Return edges within a colour as ``(src, dst, piece, piece_size)``, and their count."""
    coloured = _join_endpoint_values(edges, n_edges, colours, "colour")
    same_colour = coloured.where(col("src_colour") == col("dst_colour"))
    subgraph_id = xxhash64("src_colour").alias("piece")
    same_colour, n_edges = materialize_measured(
        same_colour.select("src", "dst", subgraph_id)
    )
    hot_keys = HotKeys.find(same_colour, ["piece"], size=n_edges)
    return hot_keys.with_totals(same_colour, piece_size=F.count("*")), n_edges


def _solve_subgraphs(subgraphs: DataFrame, n_edges: int) -> DataFrame:
    """Run Kosaraju's algorithm on subgraph buckets averaging at most ``MAX_EDGES_PER_PIECE``."""
    n_tasks = estimate_partitions(subgraphs.sparkSession, n_edges)
    n_buckets = max(n_tasks, math.ceil(n_edges / limits.MAX_EDGES_PER_PIECE))
    bucket = pmod("piece", lit(n_buckets)).alias("bundle")
    buckets = subgraphs.select("src", "dst", bucket).groupBy("bundle")
    return buckets.applyInPandas(_run_kosaraju, "id bigint, root bigint")


def _run_kosaraju(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the smallest node in its component using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].tolist(), edges["dst"].tolist(), strict=True):
        successors[src].append(dst)
        predecessors[dst].append(src)
    visited: set[int] = set()
    order = [
        node
        for start in list(successors)
        for node in _dfs_postorder(start, successors, visited)
    ]
    visited.clear()
    rows = []
    for start in reversed(order):
        members = _dfs_postorder(start, predecessors, visited)
        root = min(members, default=start)
        rows.extend((member, root) for member in members)
    return pd.DataFrame(rows, columns=["id", "root"])


def _dfs_postorder(
    start: int, neighbours: dict[int, list[int]], visited: set[int]
) -> list[int]:
    """Return unvisited nodes reached from ``start`` in DFS postorder, updating ``visited``."""
    postorder, stack = [], [(start, False)]
    while stack:
        node, expanded = stack.pop()
        if expanded:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((neighbour, False) for neighbour in neighbours[node])
    return postorder
