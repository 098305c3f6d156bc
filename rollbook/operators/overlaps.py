"""Exact shared-group counts between members, without enumerating the pairs in large groups.

*Small groups* have up to ``crowd_size`` members. Their members are paired directly, which costs
at most ``crowd_size`` rows per membership. *Large groups* (``crowd`` in column and method names)
are never expanded into pairs. Instead each member gets a *profile*: their large groups in
ascending order of size. Members with the same profile are equivalent with respect to large groups,
so those overlaps are computed once per pair of profiles. A class of a million students adds one
profile rather than half a trillion pairs.

Prefix filtering also avoids joining profiles on their largest groups: two profiles that share
``k`` groups must share one that is not among the ``k - 1`` largest of either. When one shared group
is enough, only the size and the smallest member ids of a profile's largest group are needed. The
remaining join scales with each profile's second-largest group and is split into balanced blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.partitions import (
    estimate_partitions,
    estimate_partitions_for_rows,
)
from rollbook.operators.ranking import top_n_per_group
from rollbook.session import shuffle_partitions
from rollbook.storage.scratch import materialize

LARGE_GROUP_THRESHOLD = 256
PROFILES_PER_BLOCK = 256


class Overlaps:
    """Computes the groups shared between members within each ``scope``.

    Args:
        memberships: Distinct rows of ``scope``, ``group`` and ``member``, all non-null.
        scope: Columns that namespace the group and member ids.
        crowd_size: The maximum group size for direct pairing. Affects performance only.
    """

    def __init__(
        self,
        memberships: DataFrame,
        scope: Sequence[str],
        crowd_size: int = LARGE_GROUP_THRESHOLD,
    ):
        self.scope = tuple(scope)
        self._memberships = materialize(memberships.select(*scope, "group", "member"))
        group_key = ["group", *scope]
        group_sizes = materialize(self._memberships.groupBy(*group_key).count())
        pairs_per_group = when(col("count") <= crowd_size, col("count") * col("count"))
        self._pair_count = group_sizes.agg(zeroifnull(F.sum(pairs_per_group))).first()[
            0
        ]
        self._in_crowds = materialize(
            skew_join(
                self._memberships,
                group_sizes.filter(col("count") > crowd_size),
                group_key,
            )
        )
        groups_by_size = sort_array(collect_list(struct("count", "group")))[
            "group"
        ].alias("profile")
        self.profiles = materialize(
            self._in_crowds.groupBy("member", *scope).agg(groups_by_size)
        )
        self.has_crowds = not self.profiles.isEmpty()

    def pairs(self, min_shared: int = 1) -> DataFrame:
        """Return the ``member``-``other`` pairs that share a small group, in both directions.

        ``shared`` counts all their common groups, and ``shared_crowds`` only the large ones.
        Each group's member list is replicated to its members, so pairs are generated and counted
        within a partition and never shuffled. The partition count scales with the number of pairs.
        """
        scope = self.scope
        large_groups = self._in_crowds.select("group", *scope).distinct()
        small_group_members = skew_join(
            self._memberships, large_groups, ["group", *scope], "left_anti"
        )
        small_group_members = skew_join(
            small_group_members, self.profiles, ["member", *scope], "left"
        )
        member_lists = (
            small_group_members.repartition(
                estimate_partitions(self._memberships), "group", *scope
            )
            .groupBy("group", *scope)
            .agg(collect_list(struct("member", "profile")).alias("roster"))
            .withColumns(
                {"other": col("roster.member"), "theirs": col("roster.profile")}
            )
            .select(*scope, "other", "theirs", inline("roster"))
        )
        num_partitions = estimate_partitions_for_rows(
            member_lists.sparkSession, self._pair_count
        )
        shared_large_groups = zeroifnull(
            array_size(array_intersect("profile", "theirs"))
        )
        return (
            member_lists.repartition(num_partitions, "member", *scope)
            .select(*scope, "member", "profile", inline(arrays_zip("other", "theirs")))
            .filter(col("member") != col("other"))
            .groupBy(
                "member", "other", *scope, shared_large_groups.alias("shared_crowds")
            )
            .count()
            .withColumn("shared", col("count") + col("shared_crowds"))
            .filter(col("shared") >= min_shared)
            .select(*scope, "shared_crowds", "shared", "member", "other")
        )

    def profile_links(
        self, min_shared: int = 1, skip_largest: bool = False
    ) -> DataFrame:
        """Return ``profile``-``other_profile`` pairs with their ``shared`` large-group count.

        Self-pairs are included. ``skip_largest`` excludes pairs that share only the largest group
        of ``profile``.
        """
        common_groups = array_intersect("profile", "other_profile")
        return (
            self.profile_candidates(min_shared, skip_largest)
            .filter(
                (col("crowd") == get(common_groups, 0))
                & (size(common_groups) >= min_shared)
            )
            .withColumn("shared", size(common_groups).cast("long"))
            .drop("crowd")
        )

    def profile_candidates(self, min_shared: int, skip_largest: bool) -> DataFrame:
        """Return candidate pairs for :meth:`profile_links`, one row per matching ``crowd``."""
        distinct_profiles = self.profiles.select(*self.scope, "profile").distinct()

        def explode_prefix(suffix_length: int) -> DataFrame:
            prefix_length = greatest(size("profile") - suffix_length, lit(0))
            return distinct_profiles.withColumn(
                "crowd", explode(F.slice("profile", 1, prefix_length))
            )

        left = explode_prefix(max(min_shared - 1, int(skip_largest)))
        right = explode_prefix(min_shared - 1).withColumnRenamed(
            "profile", "other_profile"
        )
        group_key = ["crowd", *self.scope]
        block_counts = left.groupBy(*group_key).agg(
            ceil(count("*") / PROFILES_PER_BLOCK).alias("block")
        )
        left = skew_join(left, block_counts, group_key).withColumn(
            "block", pmod(F.hash("profile"), "block")
        )
        block_ids = explode(sequence(lit(0), col("block") - 1))
        right = skew_join(right, block_counts, group_key).withColumn("block", block_ids)
        # The join has high fan-out, so prevent AQE from coalescing its small input partitions.
        repartitioned = left.repartition(
            shuffle_partitions(left.sparkSession), *group_key, "block"
        )
        return repartitioned.join(right.hint("merge"), [*group_key, "block"]).drop(
            "block"
        )

    def across(self, links: DataFrame, per_profile: DataFrame) -> DataFrame:
        """Propagate each ``profile``'s rows to the profiles paired with it in ``links``."""
        other_profiles = per_profile.withColumnRenamed("profile", "other_profile")
        return skew_join(links, other_profiles, ["other_profile", *self.scope]).drop(
            "other_profile"
        )

    def to_members(self, per_profile: DataFrame) -> DataFrame:
        """Join each ``profile``'s rows to every ``member`` with that profile."""
        return skew_join(self.profiles, per_profile, ["profile", *self.scope]).drop(
            "profile"
        )

    def closest(self) -> DataFrame:
        """Return each member's ``partners`` count, ``closest`` partner and ``shared`` group count.

        The closest partner shares the most groups; ties are broken by smallest id.
        """
        edges = self.pairs().withColumn(
            "partners", (col("shared_crowds") == 0).cast("long")
        )
        if self.has_crowds:
            # Two candidates per profile are enough, as at most one of them is the member itself.
            matches = self._met_in_crowds(min_shared=1, named=2)
            profile_key = ["profile", *self.scope]
            candidates = matches.groupBy(*profile_key, "other").agg(
                F.max("shared").alias("shared")
            )
            top_candidates = top_n_per_group(
                candidates, profile_key, [desc("shared"), "other"], places=2
            )
            large_group_edges = self.to_members(top_candidates).filter(
                col("member") != col("other")
            )
            edges = union_by_name(edges, large_group_edges, self._partners(matches))
        sort_key = when(isnotnull("other"), struct(-col("shared"), "other"))
        return (
            edges.groupBy("member", *self.scope)
            .agg(
                F.sum("partners").alias("partners"),
                F.min(sort_key)["other"].alias("closest"),
                F.max("shared").alias("shared"),
            )
            .filter(col("partners") > 0)
        )

    def graph(self, min_shared: int) -> tuple[DataFrame, DataFrame]:
        """Build the graph that links members with at least ``min_shared`` common groups.

        Returns:
            Edges from ``member`` to ``other`` with the same connected components as the full
            graph, and each linked member's degree in the full graph, as ``partners``.
        """
        edges = materialize(self.pairs(min_shared))
        degrees = edges.withColumn(
            "partners", (col("shared_crowds") < min_shared).cast("long")
        )
        edges = edges.filter(col("member") < col("other"))
        if self.has_crowds:
            # Members of linked profiles form a clique, so linking them through one representative
            # per profile preserves connectivity.
            profile_key = ["profile", *self.scope]
            matches = self._met_in_crowds(min_shared, named=1)
            representatives = self._smallest(self.profiles, "profile", 1).drop("place")
            inter_edges = skew_join(
                matches,
                representatives.withColumnRenamed("other", "member"),
                profile_key,
            )
            intra_edges = self.to_members(
                skew_join(representatives, matches, profile_key, "left_semi")
            )
            edges = union_by_name(edges, inter_edges, intra_edges).filter(
                col("member") != col("other")
            )
            degrees = union_by_name(degrees, self._partners(matches))
        degrees = degrees.groupBy("member", *self.scope).agg(
            F.sum("partners").alias("partners")
        )
        return edges.select(*self.scope, "member", "other"), degrees.filter(
            col("partners") > 0
        )

    def _smallest(self, members: DataFrame, group_col: str, limit: int) -> DataFrame:
        smallest = top_n_per_group(members, [group_col, *self.scope], ["member"], limit)
        return smallest.withColumnRenamed("member", "other")

    def _met_in_crowds(self, min_shared: int, named: int) -> DataFrame:
        """Return, per ``profile``, the member sets sharing at least ``min_shared`` of its groups.

        Each set is represented by its ``named`` smallest member ids in ``other``, with the group
        count in ``shared``. Summing ``people`` over a profile's rows counts each member once.
        """
        profile_key = ["profile", *self.scope]
        profile_sizes = self.profiles.groupBy(*profile_key).count()
        representatives = self._smallest(self.profiles, "profile", named).join(
            profile_sizes, profile_key
        )
        links = self.profile_links(min_shared, skip_largest=True)
        largest_group = element_at("profile", -1)
        already_counted = array_contains("other_profile", largest_group) & lit(
            min_shared == 1
        )
        matches = self.across(
            links.withColumn("counted", already_counted), representatives
        )
        if min_shared == 1:
            group_representatives = self._smallest(self._in_crowds, "group", named)
            largest_per_profile = profile_sizes.select(
                *profile_key, largest_group.alias("group")
            )
            group_matches = skew_join(
                largest_per_profile, group_representatives, ["group", *self.scope]
            )
            matches = union_by_name(
                matches,
                group_matches.withColumns({"shared": lit(1), "counted": lit(False)}),
            )
        member_count = when((col("place") == 1) & ~col("counted"), col("count")).alias(
            "people"
        )
        return materialize(
            matches.select(*profile_key, "other", "shared", member_count)
        )

    def _partners(self, matches: DataFrame) -> DataFrame:
        """Count each member's partners in the output of :meth:`_met_in_crowds`, excluding itself."""
        partner_count = (F.sum("people") - 1).alias("partners")
        return self.to_members(
            matches.groupBy("profile", *self.scope).agg(partner_count)
        )
