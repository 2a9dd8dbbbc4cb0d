"""Compute which cohorts share a large group from tiled bitsets, without materializing the pairs.

Where large groups overlap, nearly every member forms its own cohort, so a table of adjacent cohorts
(those sharing a large group) would be quadratic. Instead, cohorts are partitioned into bands of
bounded size, each stored as one row with a group-by-cohort bit matrix. A task computes the adjacency
of two bands (a tile) with one matrix product. Bands with no group in common are never joined.

Large groups with nearly the same members are clustered into a bundle by a MinHash of those members.
Each band holds cohorts from a single bundle, which keeps the tiles few and dense.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from scholarweave.plans import limits
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize

COHORT_PAIR_KEY = ["cohort1", "cohort2"]
BAND_PAIR_KEY = ["band1", "band2"]

_BAND_SCHEMA = "struct<cohorts: array<long>, sizes: array<long>, crowds: array<long>, bits: binary>"


@dataclass(frozen=True)
class Band:
    """Cohort ids and sizes, sorted large-group ids, and a group-by-cohort membership bit matrix."""

    cohorts: np.ndarray
    sizes: np.ndarray
    crowds: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(
        cls, cohorts: np.ndarray, sizes: np.ndarray, group_lists: pa.ListArray
    ) -> Band:
        """Build a band from cohorts and the list of large groups each one belongs to."""
        group_ids, group_indices = np.unique(
            group_lists.flatten().to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(group_ids), len(cohorts)), bool)
        membership[
            group_indices,
            np.repeat(np.arange(len(cohorts)), group_lists.value_lengths()),
        ] = True
        return cls(cohorts, sizes, group_ids, np.packbits(membership, axis=1))

    @classmethod
    def read(cls, value: pa.StructScalar) -> Band:
        """Deserialize a band from one value of a ``packed`` column."""
        arrays = [
            value[name].values.to_numpy() for name in ("cohorts", "sizes", "crowds")
        ]
        bits = np.frombuffer(value["bits"].as_py(), np.uint8)
        return cls(*arrays, bits.reshape(len(value["crowds"]), -1))

    def shared_crowds(self, other: Band) -> np.ndarray:
        """Count the large groups each cohort in this band shares with each cohort in ``other``."""
        _, left_indices, right_indices = np.intersect1d(
            self.crowds, other.crowds, True, return_indices=True
        )
        return self._seated(left_indices).T @ other._seated(right_indices)

    def meets(self, other: Band) -> np.ndarray:
        """Return the adjacency matrix: 1 where two cohorts share a large group, otherwise 0."""
        return np.sign(self.shared_crowds(other))

    def places_of(self, cohorts: pa.Array) -> np.ndarray:
        """Return the indices of the given cohorts in a packed band, whose cohorts are sorted."""
        return np.searchsorted(self.cohorts, cohorts.to_numpy())

    def _seated(self, group_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self.bits[group_indices], axis=1, count=len(self.cohorts)
        ).astype(float)


def _pack_band(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("cohort")
    cohorts = rows["cohort"].to_numpy()
    sizes = rows["cohort_size"].to_numpy()
    band = Band.of(cohorts, sizes, rows["crowds"].combine_chunks())
    fields = vars(band) | {"bits": band.bits.tobytes()}
    packed = pa.StructArray.from_arrays(
        [pa.array([value]) for value in fields.values()], fields
    )
    return rows.select(["band", "order"])[:1].append_column("packed", packed)


def bundle_sort_key(member_count: Column) -> Column:
    """Return a sort key that orders bundles by descending member count, then by ``bundle``."""
    return struct((-member_count).alias("rank"), "bundle").alias("order")


def map_tiles(
    tiles: DataFrame,
    func: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each row and return the columns it produces.

    Packed bands are passed as ``Band`` objects and lists as Arrow arrays.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                args = (
                    Band.read(v) if isinstance(v, pa.StructScalar) else v.values
                    for v in row
                )
                yield pa.record_batch(func(*args))

    return tiles.mapInArrow(map_batches, schema)


@dataclass(frozen=True)
class BandIndex:
    """A bitset index of the large groups that each cohort belongs to.

    ``places (cohort, crowds, band, order)`` maps cohorts to bands, ``packed (band, order, packed)``
    holds the serialized bands, and ``size`` is the number of memberships indexed.
    """

    places: DataFrame
    packed: DataFrame
    size: int

    @classmethod
    def of(cls, memberships: DataFrame) -> BandIndex:
        """Build the index from distinct ``(cohort, cohort_size, group)`` rows."""
        size = memberships.count()
        uniform = (pmod(xxhash64("cohort"), lit(2**52)) + 0.5) / 2**52
        # Weighted MinHash: equivalent to the minimum of one random draw per cohort member.
        weighted_hash = struct(-log(uniform) / col("cohort_size"), "cohort")
        with_minhash = HotKeys.find(memberships, ["group"], size=size).with_totals(
            memberships, draw=F.min(weighted_hash)
        )
        cohorts = with_minhash.groupBy("cohort", "cohort_size").agg(
            collect_list("group").alias("crowds"),
            xxhash64(lit("crowds"), F.min("draw")["cohort"]).alias("bundle"),
        )
        with_counts = HotKeys.find(cohorts, ["bundle"], size=size).with_totals(
            cohorts, count=count("*"), holders=F.sum("cohort_size")
        )
        bucket = pmod(xxhash64("cohort"), ceil(col("count") / limits.PROFILES_PER_TILE))
        band_columns = xxhash64("bundle", bucket).alias("band"), bundle_sort_key(
            col("holders")
        )
        assignments = materialize(
            with_counts.select("cohort", "cohort_size", "crowds", *band_columns)
        )
        schema = (
            f"band long, order struct<rank: long, bundle: long>, packed {_BAND_SCHEMA}"
        )
        return cls(
            assignments,
            materialize(assignments.groupBy("band").applyInArrow(_pack_band, schema)),
            size,
        )

    @property
    def contacts(self) -> DataFrame:
        """``(band, order, group)``: the large groups in which each band has members."""
        return self.packed.select(
            "band", "order", explode("packed.crowds").alias("group")
        )

    @cached_property
    def touching(self) -> DataFrame:
        """``(band1, band2)``: all ordered pairs of bands that share a large group."""
        return materialize(self._touching(self))

    def placed(
        self, pairs: DataFrame, column: str, other: BandIndex | None = None
    ) -> DataFrame:
        """Join a column of ``places`` onto both cohorts of each pair, with suffixes 1 and 2."""
        for side, index in ((1, self), (2, other or self)):
            lookup = index.places.select("cohort", column).toDF(
                f"cohort{side}", f"{column}{side}"
            )
            pairs = pairs.join(lookup, f"cohort{side}")
        return pairs

    def meeting(self, pairs: DataFrame, other: BandIndex | None = None) -> DataFrame:
        """Return ``(cohort1, cohort2, crowds)``: the adjacent pairs and their shared group count."""
        with_groups = self.placed(
            pairs.select(*COHORT_PAIR_KEY).distinct(), "crowds", other
        )
        shared_count = F.size(array_intersect("crowds1", "crowds2")).alias("crowds")
        return with_groups.filter(arrays_overlap("crowds1", "crowds2")).select(
            *COHORT_PAIR_KEY, shared_count
        )

    def reach(self, other: BandIndex | None = None) -> DataFrame:
        """Return ``(cohort, reach)``: how many members share a large group with each cohort.

        Members are counted in ``other`` if given, otherwise in this index.
        """

        def count_adjacent_members(left: Band, right: Band) -> dict:
            reach = left.meets(right) @ right.sizes
            return {"cohort": left.cohorts, "reach": reach.astype(np.int64)}

        tiles = self.touching if other is None else self._touching(other)
        tiles = self._with_bands(tiles, self, other or self)
        partial_counts = map_tiles(
            tiles, count_adjacent_members, "cohort long, reach long"
        )
        return partial_counts.groupBy("cohort").agg(F.sum("reach").alias("reach"))

    def reach_by_bundle(self) -> DataFrame:
        """Return ``(cohort, bundle, reach)``: ``reach`` split by the adjacent members' bundle."""

        def count_adjacent_members(left: Band, right: Band, bundle: pa.Array) -> dict:
            reach = (left.meets(right) @ right.sizes).astype(np.int64)
            nonzero = np.flatnonzero(reach)
            bundles = pa.repeat(bundle[0], len(nonzero))
            return {
                "cohort": left.cohorts[nonzero],
                "bundle": bundles,
                "reach": reach[nonzero],
            }

        bundles = self.packed.select("band", array("order.bundle")).toDF(
            "band2", "bundle"
        )
        tiles = self._with_bands(self.touching.join(bundles, "band2"), self, self)
        partial_counts = map_tiles(
            tiles, count_adjacent_members, "cohort long, bundle long, reach long"
        )
        return partial_counts.groupBy("cohort", "bundle").agg(
            F.sum("reach").alias("reach")
        )

    def sums(self, values: DataFrame) -> DataFrame:
        """Sum distinct ``(cohort, lane, ...)`` rows by lane over each cohort's adjacent cohorts."""
        value_columns = values.drop("cohort", "lane").columns

        def sum_adjacent_values(left: Band, right: Band, cells: pa.StructArray) -> dict:
            lanes, lane_indices = np.unique(
                cells.field("lane").to_numpy(), return_inverse=True
            )
            dense_values = np.zeros(
                (len(value_columns), len(right.cohorts), len(lanes))
            )
            cohort_indices = right.places_of(cells.field("cohort"))
            dense_values[:, cohort_indices, lane_indices] = [
                cells.field(name).to_numpy() for name in value_columns
            ]
            sums = left.meets(right) @ dense_values
            row_indices, lane_indices = np.nonzero(sums.any(axis=0))
            columns = dict(
                zip(value_columns, sums[:, row_indices, lane_indices], strict=True)
            )
            return {
                "cohort": left.cohorts[row_indices],
                "lane": lanes[lane_indices],
                **columns,
            }

        with_band = values.join(
            self.places.select("cohort", col("band").alias("band2")), "cohort"
        )
        cells = collect_list(struct(*values.columns)).alias("cells")
        tiles = self.touching.join(with_band.groupBy("band2").agg(cells), "band2")
        schema = ", ".join(
            ["cohort long, lane long", *(f"{name} double" for name in value_columns)]
        )
        partial_sums = map_tiles(
            self._with_bands(tiles, self, self), sum_adjacent_values, schema
        )
        return partial_sums.groupBy("cohort", "lane").agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    def in_common(self, pairs: DataFrame) -> DataFrame:
        """Return ``(cohort1, cohort2, n)``: how many members are adjacent to both cohorts of a pair."""

        def count_common_members(
            left: Band, right: Band, middle: Band, query_pairs: pa.StructArray
        ) -> dict:
            left_ids, right_ids = query_pairs.flatten()
            common_counts = (left.meets(middle) * middle.sizes) @ middle.meets(right)
            n = common_counts[
                left.places_of(left_ids), right.places_of(right_ids)
            ].astype(np.int64)
            return {
                "cohort1": left_ids.filter(n > 0),
                "cohort2": right_ids.filter(n > 0),
                "n": n[n > 0],
            }

        with_bands = self.placed(pairs.select(*COHORT_PAIR_KEY).distinct(), "band")
        query_pairs = collect_list(struct(*COHORT_PAIR_KEY)).alias("asked")
        tiles = with_bands.groupBy(*BAND_PAIR_KEY).agg(query_pairs)
        partial_counts = map_tiles(
            self.between(tiles),
            count_common_members,
            "cohort1 long, cohort2 long, n long",
        )
        return partial_counts.groupBy(*COHORT_PAIR_KEY).agg(F.sum("n").alias("n"))

    def between(self, tiles: DataFrame) -> DataFrame:
        """Join each ``(band1, band2, ...)`` row to every band that shares a large group with both.

        Returns the three packed bands, followed by the remaining columns.
        """
        triples = tiles.join(self.touching.toDF("band1", "band3"), "band1")
        triples = triples.join(self.touching.toDF("band2", "band3"), ["band2", "band3"])
        return self._with_bands(triples, self, self, self)

    def _touching(self, other: BandIndex) -> DataFrame:
        left = self.contacts.select(col("band").alias("band1"), "group")
        right = other.contacts.select(col("band").alias("band2"), "group")
        return (
            salted_join(left, right, ["group"], self.size)
            .select(*BAND_PAIR_KEY)
            .distinct()
        )

    def _with_bands(self, tiles: DataFrame, *indexes: BandIndex) -> DataFrame:
        """Return the packed bands for ``band1``, ``band2``, etc., followed by the other columns."""
        band_columns = [f"band{side}" for side in range(1, len(indexes) + 1)]
        other_columns = tiles.drop(*band_columns).columns
        # Tiles are small but compute-heavy, so Spark must not choose the partition count by bytes.
        num_partitions = estimate_partitions(
            tiles.sparkSession, self.size * limits.PROFILES_PER_TILE
        )
        tiles = tiles.repartition(num_partitions, *band_columns)
        for name, index in zip(band_columns, indexes, strict=True):
            tiles = tiles.join(
                index.packed.select("band", "packed").toDF(name, f"_{name}"), name
            )
        return tiles.select(*(f"_{name}" for name in band_columns), *other_columns)
