"""Block-partitioned message passing: each vertex repeatedly sends one value over all its edges.

Vertices are partitioned into blocks of bounded size, and each block stores the member lists of its
vertices' groups. Two blocks that share a member list both know which of their vertices it connects.
They can therefore exchange plain arrays ordered by id, so an iteration shuffles neither vertex ids
nor one row per edge.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scholarweave.operators.network import Network
from scholarweave.plans import limits
from scholarweave.plans.combining import union_all
from scholarweave.plans.loop import ITERATIONS_PER_TABLE, Loop
from scholarweave.plans.parcels import (
    assign_blocks,
    group_positions_by_block,
    flattened,
    packed,
    pack_by_block,
    unpack_batches,
    pair_within_lists,
)
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.workspace import materialize

# The vertex columns of one block, keyed by column name.
VertexState = dict[str, np.ndarray]

# Vectorized code is fast enough that a block needs this many times the usual rows to justify a task.
_ARRAY_ADVANTAGE = 20
# A group whose messages could fan out to more blocks than this is aggregated in one block instead.
_MAX_FAN_OUT = 8
# That aggregation needs a second shuffle, which pays off only above this many pairs per membership.
_MAX_PAIRS_PER_MEMBERSHIP = 4


class BlockMessagePasser:
    """Pass messages among ``size`` vertices in a loop, tracking their columns and ``out_weight``.

    All groups of a vertex are stored in its block, so use ``MessagePasser`` for networks with hot
    members. Groups may be any size: each block pre-aggregates its messages to a large group.
    """

    def __init__(self, loop: Loop, network: Network, vertices: DataFrame, size: int):
        size += network.spelled_size
        min_blocks = estimate_partitions(network.spark, size // _ARRAY_ADVANTAGE)
        blocks = max(min_blocks, math.ceil(size / limits.MAX_ROWS_PER_TASK))
        member_lists = network.rosters().withColumn(
            "group_size", F.size("members").cast("bigint")
        )
        large_memberships = [] if network.crowds is None else [network.crowds]
        num_pairs = network.spelled_size - network.size
        if (
            blocks > _MAX_FAN_OUT
            and num_pairs > _MAX_PAIRS_PER_MEMBERSHIP * network.size
        ):
            member_lists = materialize(member_lists)
            exceeds_fan_out = col("group_size") > _MAX_FAN_OUT
            large_memberships.append(
                member_lists.where(exceeds_fan_out)
                .withColumn("id", explode("members"))
                .drop("members")
            )
            member_lists = member_lists.where(~exceeds_fan_out)
        tables = {
            "vertices": pack_by_block(vertices, array("id"), blocks),
            "rosters": pack_by_block(
                member_lists.select("members"), col("members"), blocks
            ),
        }
        if large_memberships:
            tables["seats"] = pack_by_block(
                union_all(large_memberships), array("id"), blocks
            )
        tagged_df = union_all(
            df.withColumn("kind", lit(kind)) for kind, df in tables.items()
        )
        partitioned_rdd = tagged_df.rdd.map(
            lambda row: (row.block, (row.kind, row.parcel))
        ).partitionBy(blocks)
        build_layouts = partial(
            _build_block_layouts,
            blocks=blocks,
            columns=to_arrow_schema(vertices.schema),
        )
        self._layouts = loop.keep(
            partitioned_rdd.mapPartitions(build_layouts, preservesPartitioning=True)
        )
        self._loop = loop
        self._spark = network.spark
        self._blocks = blocks
        self._has_crowds = "seats" in tables
        self._states: RDD | None = None
        self._iterations = 0

    def advance(
        self,
        update: Callable[[VertexState, np.ndarray], VertexState],
        metric_fn: Callable[[VertexState], Any] = len,
    ) -> list:
        """Update each block from its incoming message sums and return one metric per block.

        The new state must include ``share``, the value a vertex sends next over each of its
        parallel edges. The first update receives all zeros.
        """
        previous_states = self._states
        inputs = self._layouts
        if previous_states is not None:
            inputs = inputs.union(previous_states).union(
                self._messages().partitionBy(self._blocks)
            )
        states = inputs.mapPartitions(
            partial(_update_blocks, update=update), preservesPartitioning=True
        )
        self._states = self._loop.keep(states)
        self._iterations += 1
        if should_checkpoint := self._iterations % ITERATIONS_PER_TABLE == 0:
            states.checkpoint()
        metrics = states.values().map(lambda entry: metric_fn(entry[1].state)).collect()
        if should_checkpoint:
            inputs.cleanShuffleDependencies()
        if previous_states is not None:
            previous_states.unpersist()
        return metrics

    def rows(self, schema: str) -> DataFrame:
        """Return the current state's columns in ``schema``. Save the result before the loop ends."""
        column_names = StructType.fromDDL(schema).names

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from unpack_batches(batch["parcel"].to_pylist()).to_batches()

        tables = self._states.values().map(
            lambda entry: pa.table(entry[1].state).select(column_names)
        )
        serialized_df = self._spark.createDataFrame(
            tables.map(lambda t: (packed(t),)), "parcel binary"
        )
        return serialized_df.mapInArrow(deserialize, schema)

    def _messages(self) -> RDD:
        messages = self._states.values().flatMap(lambda entry: entry[1].to_blocks)
        if not self._has_crowds:
            return messages
        partial_sums = self._states.values().flatMap(lambda entry: entry[1].to_crowds)
        return messages.union(
            partial_sums.partitionBy(self._blocks).mapPartitions(
                _aggregate_large_group_totals
            )
        )


def _group_by_block_and_kind(
    rows: Iterable[tuple],
) -> Iterable[tuple[int, dict[str, list]]]:
    """Group ``(block, (kind, payload))`` rows by block, then by kind."""
    blocks = defaultdict(lambda: defaultdict(list))
    for block, (kind, payload) in rows:
        blocks[block][kind].append(payload)
    return blocks.items()


def _build_block_layouts(
    rows: Iterable[tuple], blocks: int, columns: pa.Schema
) -> Iterator[tuple]:
    """Assign an array slot to every vertex a block references, and build its routing tables."""
    for block, payloads in _group_by_block_and_kind(rows):
        vertices = (
            unpack_batches(payloads["vertices"])
            if payloads["vertices"]
            else columns.empty_table()
        )
        members = list_indices = large_group_members = large_groups = group_sizes = (
            np.zeros(0, np.int64)
        )
        if payloads["rosters"]:
            members, list_indices = flattened(
                unpack_batches(payloads["rosters"])["members"]
            )
        if payloads["seats"]:
            table = unpack_batches(payloads["seats"]).select(
                ["id", "group", "group_size"]
            )
            large_group_members, large_groups, group_sizes = (
                column.to_numpy() for column in table.columns
            )
        initial_state = {name: vertices[name].to_numpy() for name in columns.names}
        ids, slots = np.unique(
            np.concat([members, large_group_members, initial_state["id"]]),
            return_inverse=True,
        )
        members, large_group_members, local_slots = np.split(
            slots, np.cumsum([len(members), len(large_group_members)])
        )
        large_groups, first_indices, group_indices = np.unique(
            large_groups, return_index=True, return_inverse=True
        )
        owner_blocks = assign_blocks(ids, blocks)
        local_positions, remote_slots = np.flatnonzero(
            owner_blocks[members] == block
        ), np.flatnonzero(owner_blocks != block)
        senders, receivers = (
            members[positions]
            for positions in pair_within_lists(local_positions, list_indices)
        )
        is_remote = owner_blocks[receivers] != block
        layout = SimpleNamespace(
            slots=len(ids),
            own=local_slots.astype(np.int32),
            listed=np.array([members, list_indices], np.int32),
            listening=np.array(
                [members[local_positions], list_indices[local_positions]], np.int32
            ),
            seated=np.array([large_group_members, group_indices], np.int32),
            crowds=large_groups,
            hosts=group_positions_by_block(
                assign_blocks(large_groups, blocks), np.arange(len(large_groups))
            ),
            sends=group_positions_by_block(
                owner_blocks[receivers[is_remote]], senders[is_remote]
            ),
            hears=group_positions_by_block(owner_blocks[remote_slots], remote_slots),
            start=initial_state,
        )
        initial_state["out_weight"] = _sum_incoming_shares(
            layout, np.ones(len(ids)), group_sizes[first_indices]
        ).astype(np.int64)
        yield block, ("layout", layout)


def _sum_incoming_shares(
    layout: SimpleNamespace, shares: np.ndarray, large_group_totals: np.ndarray
) -> np.ndarray:
    """Sum the group totals for each local vertex, excluding its own share from each group."""
    members, list_indices = layout.listed
    incoming = np.zeros(layout.slots)
    small_group_totals = np.bincount(list_indices, shares[members])
    for (slots, groups), totals in (
        (layout.listening, small_group_totals),
        (layout.seated, large_group_totals),
    ):
        incoming += np.bincount(slots, totals[groups] - shares[slots], layout.slots)
    return incoming[layout.own]


def _sum_shares_by_slot(layout: SimpleNamespace, state: VertexState) -> np.ndarray:
    return np.bincount(layout.own, state["share"], layout.slots).astype(float)


def _update_blocks(
    rows: Iterable[tuple], update: Callable[[VertexState, np.ndarray], VertexState]
) -> Iterator[tuple]:
    for block, payloads in _group_by_block_and_kind(rows):
        (layout,) = payloads["layout"]
        state = layout.start
        incoming = np.zeros(len(layout.own))
        for previous in payloads["last"]:
            shares, large_group_totals = _sum_shares_by_slot(
                layout, previous.state
            ), np.zeros(len(layout.crowds))
            for src_block, values in payloads["shares"]:
                shares[layout.hears[src_block]] = values
            for owner_block, values in payloads["totals"]:
                large_group_totals[layout.hosts[owner_block]] = values
            state = previous.state
            incoming = _sum_incoming_shares(layout, shares, large_group_totals)
        state = update(state, incoming)
        shares = _sum_shares_by_slot(layout, state).astype(state["share"].dtype)
        partial_sums = np.bincount(layout.seated[1], shares[layout.seated[0]])
        block_messages = [
            (dst_block, ("shares", (block, shares[slots])))
            for dst_block, slots in layout.sends.items()
        ]
        group_messages = [
            (
                owner_block,
                ("spoken", (block, layout.crowds[indices], partial_sums[indices])),
            )
            for owner_block, indices in layout.hosts.items()
        ]
        result = SimpleNamespace(
            state=state, to_blocks=block_messages, to_crowds=group_messages
        )
        yield block, ("last", result)


def _aggregate_large_group_totals(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Merge each large group's partial sums and send the total to every contributing block."""
    for owner_block, payloads in _group_by_block_and_kind(rows):
        blocks, group_ids, partial_sums = zip(*payloads["spoken"], strict=True)
        _, group_indices = np.unique(np.concat(group_ids), return_inverse=True)
        totals = np.bincount(group_indices, np.concat(partial_sums))[group_indices]
        totals_by_block = np.split(
            totals, np.cumsum([len(ids) for ids in group_ids[:-1]], dtype=int)
        )
        for block, block_totals in zip(blocks, totals_by_block, strict=True):
            yield block, ("totals", (owner_block, block_totals))
