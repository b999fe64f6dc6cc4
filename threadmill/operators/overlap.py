"""Exact top-k matching by shared traits, without an all-pairs join on high-frequency traits.

Each seeker (a person to find matches for) is matched to the candidates with the largest trait
overlap, with ties broken by the smaller id. Traits with few seekers or few candidates are joined
directly. Joining a trait that is *high-frequency* on both sides would be quadratic, so those traits
go through the pruned search in :mod:`threadmill.operators.group_search`.

A seeker's ``depth`` is the number of candidates to retrieve: the length of the final list plus the
number of excluded candidates, such as the seeker and their friends.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.group_search import (
    PAIR_KEY,
    SMALL_GROUP_SIZE,
    GroupSearch,
    Ranking,
)
from threadmill.operators.joins import (
    Salt,
    semi_join,
    many_to_many_join,
    salted_join,
    union_all,
)
from threadmill.session import split_by
from threadmill.sources.scratch import ScratchTable, materialize_for_size_estimate

CROWD = 64
MATCHES_PER_TASK = 1_000_000

_SIDES = {"person_id": "seeks", "candidate_id": "NOT seeks"}


def compute_search_depths(
    seekers: DataFrame, exclusions: DataFrame, k: int
) -> ScratchTable:
    """Compute each seeker's ``depth``, given one row in ``exclusions`` per excluded candidate."""
    depth_increments = seekers.selectExpr("person_id", f"{k + 1} AS depth").unionByName(
        exclusions.selectExpr("person_id", "1 AS depth")
    )
    return ScratchTable(
        depth_increments.groupBy("person_id").agg(F.sum("depth").alias("depth")),
        seekers=F.count("*"),
        deepest=F.expr("coalesce(max(depth), 1)"),
    )


class TraitIndex:
    """Generates candidate pairs to score under a ``ranking``, with exact shared trait counts.

    ``seeker_traits`` holds distinct ``(person_id, trait)`` and ``candidate_traits`` distinct
    ``(candidate_id, trait)``, where a trait is a non-empty string without commas. Both are read
    several times. ``depths`` comes from :func:`compute_search_depths`. A trait is high-frequency
    if its seeker and candidate counts both exceed ``crowd``.
    """

    def __init__(
        self,
        seeker_traits: DataFrame,
        candidate_traits: DataFrame,
        depths: ScratchTable,
        crowd: int = CROWD,
        ranking: Ranking = Ranking(),
    ):
        self._seeker_traits = seeker_traits
        self._candidate_traits = candidate_traits
        self.search: GroupSearch | None = None
        self._matches = self._widest = 0
        if depths.metrics["seekers"] <= crowd:
            return
        person_traits = seeker_traits.selectExpr(
            "true AS seeks", "person_id AS id", "trait"
        ).union(candidate_traits.selectExpr("false", "candidate_id", "trait"))
        count_exprs = "count_if(seeks) AS seekers", "count_if(NOT seeks) AS candidates"
        trait_counts = person_traits.groupBy("trait").agg(*map(F.expr, count_exprs))
        is_frequent = F.least("seekers", "candidates") > crowd
        direct_fan_out = F.when(~is_frequent, F.col("candidates"))
        trait_stats = ScratchTable(
            trait_counts.filter("seekers > 0"),
            crowds=F.count_if(is_frequent),
            matches=F.zeroifnull(F.sum(direct_fan_out * F.col("seekers"))),
            widest=F.zeroifnull(F.max(direct_fan_out)),
        )
        self._matches = trait_stats.metrics["matches"]
        self._widest = trait_stats.metrics["widest"]
        if trait_stats.metrics["crowds"]:
            frequent_traits = materialize_for_size_estimate(
                trait_stats.rows.filter(is_frequent)
            )
            self._crowds = frequent_traits.select("trait")
            frequent_person_traits = salted_join(
                person_traits, frequent_traits, ["trait"]
            )
            self.search = GroupSearch(
                frequent_person_traits, depths, ranking, min(crowd, SMALL_GROUP_SIZE)
            )

    def overlaps(
        self, count_prefixes: Mapping[str, str], extra_pairs: DataFrame
    ) -> DataFrame:
        """Return one row per shortlisted pair that shares a trait, and per pair in ``extra_pairs``.

        ``count_prefixes`` maps each output column to the prefix of the shared traits that it counts.
        Non-key columns of ``extra_pairs`` are 0/1 flags and are passed through. If there are no
        high-frequency traits, every pair that shares a trait is returned.
        """
        flags = [name for name in extra_pairs.columns if name not in PAIR_KEY]
        search_results = [self.search.best_pairs()] if self.search else []
        matches = union_all([*self._direct_matches(), extra_pairs, *search_results])
        pairs = (
            self._in_tasks(matches.filter("person_id <> candidate_id"))
            .groupBy(*PAIR_KEY)
            .agg(
                *(
                    F.expr(f"count_if(startswith(trait, '{prefix}')) AS {name}")
                    for name, prefix in count_prefixes.items()
                ),
                *(F.expr(f"coalesce(max({flag}), 0L) AS {flag}") for flag in flags),
            )
        )
        return (
            self._with_crowded(pairs, count_prefixes, self._deals_by_seeker())
            if self.search
            else pairs
        )

    def further_overlaps(
        self,
        count_prefixes: Mapping[str, str],
        known_pairs: DataFrame,
        extra_pairs: DataFrame,
        pools: DataFrame,
    ) -> DataFrame:
        """Return the best matches in each pool plus ``extra_pairs``, excluding ``known_pairs``.

        ``known_pairs`` is the materialized result of :meth:`overlaps`, and ``pools`` has columns
        ``pool`` and ``candidate_id``. This only probes the materialized groups, so it requires at
        least one high-frequency trait.
        """
        pairs = extra_pairs.union(self.search.best_pairs(pools)).filter(
            "person_id <> candidate_id"
        )
        new_pairs = pairs.distinct().join(known_pairs, list(PAIR_KEY), "left_anti")
        zero_cols = {
            name: F.lit(0).cast("long")
            for name in known_pairs.columns
            if name not in PAIR_KEY
        }
        return self._with_crowded(new_pairs.withColumns(zero_cols), count_prefixes)

    def _in_tasks(self, matches: DataFrame) -> DataFrame:
        """Repartition matches into bounded tasks: by seeker, or by pair if a seeker has too many.

        Partitioning by seeker lets pairs be counted and ranked without another shuffle.
        """
        partition_keys = ["person_id"] if self._deals_by_seeker() else PAIR_KEY
        return split_by(matches, partition_keys, self._matches / MATCHES_PER_TASK)

    def _deals_by_seeker(self) -> bool:
        """Return whether the matches need multiple tasks and each seeker's matches fit in one."""
        if self._matches <= MATCHES_PER_TASK or self._widest > MATCHES_PER_TASK:
            return False
        return not Salt.sampled_from(self._seeker_traits, ["person_id"]).hot

    def _direct_matches(self) -> list[DataFrame]:
        """Return DataFrames with one row per pair and shared trait not covered by the search."""
        seekers = self._seeker_traits
        candidates = self._candidate_traits
        if not self.search:
            return [many_to_many_join(seekers, candidates, ["trait"])]
        join_inputs = [
            (salted_join(seekers, self._crowds, ["trait"], "left_anti"), candidates)
        ]
        if unindexed := self.search.plain:
            seeker_ids, candidate_ids = (
                unindexed.filter(side_filter)[["id"]].toDF(id_col)
                for id_col, side_filter in _SIDES.items()
            )
            frequent_traits = semi_join(seekers, self._crowds)
            indexed_traits = frequent_traits.join(seeker_ids, "person_id", "left_anti")
            join_inputs.append(
                (frequent_traits.join(seeker_ids, "person_id", "left_semi"), candidates)
            )
            join_inputs.append(
                (
                    indexed_traits,
                    materialize_for_size_estimate(semi_join(candidates, candidate_ids)),
                )
            )
        return [
            many_to_many_join(materialize_for_size_estimate(left), right, ["trait"])
            for left, right in join_inputs
        ]

    def _with_crowded(
        self,
        pairs: DataFrame,
        count_prefixes: Mapping[str, str],
        partitioned_by_seeker: bool = False,
    ) -> DataFrame:
        """Add the high-frequency traits covered by the search to the overlap counts of ``pairs``.

        If ``partitioned_by_seeker`` is set, the join to seeker traits reuses that partitioning.
        """
        enriched = pairs
        for id_col, side_filter in _SIDES.items():
            trait_lists = self.search.lists.filter(side_filter)[["id", "traits"]].toDF(
                id_col, f"of_{id_col}"
            )
            if partitioned_by_seeker and id_col == "person_id":
                enriched = enriched.join(trait_lists, id_col, "left")
            else:
                enriched = salted_join(
                    enriched, trait_lists, [id_col], "left", costly=True
                )
        with_shared_traits = enriched.withColumn(
            "_both", F.array_intersect("of_person_id", "of_candidate_id")
        )
        totals = {
            name: F.expr(
                f"{name} + nvl(array_size(filter(_both, t -> startswith(t, '{prefix}'))), 0)"
            )
            for name, prefix in count_prefixes.items()
        }
        return with_shared_traits.withColumns(totals).select(pairs.columns)
