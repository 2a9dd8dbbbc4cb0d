"""Group members that belong to exactly the same large groups into cohorts.

Members of a cohort are interchangeable with respect to large groups, so work that would be repeated
per member, or per pair of members, is done once per cohort.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from scholarweave.operators.bands import BandIndex
from scholarweave.operators.network import Network
from scholarweave.plans.skew import HotKeys
from scholarweave.plans.workspace import materialize, materialize_measured


@dataclass(frozen=True)
class Cohorts:
    """Cohort assignments, the large-group memberships of each cohort, and the hot cohort keys.

    ``members`` has columns ``(id, cohort)`` and ``seats`` has ``(cohort, cohort_size, group)``.
    A cohort's id is its smallest member id.
    """

    members: DataFrame
    seats: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, network: Network) -> Cohorts | None:
        """Build the cohorts of a network, or return None if it has no large groups."""
        large_memberships = network.crowds
        return (
            None
            if large_memberships is None
            else cls.seated_alike(large_memberships.select("id", "group"))
        )

    @classmethod
    def seated_alike(cls, memberships: DataFrame) -> Cohorts:
        """Build cohorts from ``(id, group)`` rows. Extra columns are kept as part of the group key."""
        # Represent each member's set of groups by a 128-bit fingerprint to avoid collecting a list.
        hash_columns = ["low", "high"]
        key_columns = memberships.drop("id").columns
        hash_exprs = [
            bit_xor(xxhash64(lit(name), *key_columns)).alias(name)
            for name in hash_columns
        ]
        fingerprints, size = materialize_measured(
            memberships.groupBy("id").agg(*hash_exprs)
        )
        members = HotKeys.find(fingerprints, hash_columns, size=size).with_totals(
            fingerprints, cohort=F.min("id"), cohort_size=count("*")
        )
        members = materialize(members.drop(*hash_columns))
        cohort_memberships = members.filter(col("id") == col("cohort")).join(
            memberships, "id"
        )
        return cls(
            members.select("id", "cohort"),
            materialize(
                cohort_memberships.select("cohort", "cohort_size", *key_columns)
            ),
            HotKeys.find(members, ["cohort"], size=size),
        )

    @cached_property
    def bands(self) -> BandIndex:
        """The bitset index used to find which cohorts share a large group."""
        return BandIndex.of(self.seats)
