"""A top-k set similarity join over high-frequency traits, with branch-and-bound pruning.

Seekers (the query side) and candidates start in one group, which is split by one shared trait at a
time, rarest first. Within a group, ``sure`` is the score a seeker is guaranteed with every
candidate. The upper bound ``reach`` adds the points of its remaining traits, ``rest``. Three
optimizations limit the search:

- A seeker's ``floor`` is a score threshold that enough candidates are known to meet. Groups whose
  upper bound is below it are pruned.
- A trait held by all candidates in a group does not split it; it only adds to the guaranteed score.
- Candidates with identical traits (``twins``) are deduplicated and searched as one trait set.
  ``kinds`` counts these distinct sets.

Candidates that share no more with a seeker than the rest of their group can only win the tie-break
on lowest id. A seeker is therefore compared only with the lowest-id candidates of a large group,
or of each trait set in a small one. People who would visit more groups than they have matches
(``partners``) in a plain join fall back to that join, which is cheaper.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.joins import (
    semi_join,
    many_to_many_join,
    salted_join,
    union_all,
)
from threadmill.operators.ranking import join_top_ranked, top_k
from threadmill.sources.scratch import (
    ScratchTable,
    materialize,
    materialize_for_size_estimate,
)

PAIR_KEY = ("person_id", "candidate_id")
SMALL_GROUP_SIZE = 8
# Seekers with at most this many traits visit too few groups to justify precomputing a threshold.
FEW_TRAITS_THRESHOLD = 8

_PERSON_KEY = ("seeks", "id")
_PASSTHROUGH_COLUMNS = ("traits", "twins", "depth", "partners", "floor", "sure")


@dataclass(frozen=True)
class Ranking:
    """Scoring rules that map trait prefixes to the ``points`` awarded for a shared trait.

    A candidate from a pool may score up to ``slack`` extra points. Infinite slack disables
    pruning, so the resulting pairs are valid for any weights.
    """

    points: Mapping[str, int] = field(default_factory=lambda: {"": 1})
    slack: float = 0

    @property
    def prunes(self) -> bool:
        """Whether candidates can be pruned by score."""
        return math.isfinite(self.slack)

    def worth(self, trait: str) -> str:
        """Return a SQL expression for the score of one trait."""
        cases = (
            f"WHEN startswith({trait}, '{prefix}') THEN {weight}L"
            for prefix, weight in self.points.items()
        )
        return f"CASE {' '.join(cases)} ELSE 0L END"

    def total(self, traits: str) -> str:
        """Return a SQL expression for the total score of an array of traits."""
        return f"aggregate({traits}, 0L, (points, one) -> points + {self.worth('one')})"

    def may_win(self) -> Column:
        """Return a predicate for whether the upper bound ``reach`` plus slack meets ``floor``."""
        return F.col("reach") + self.slack >= F.col("floor")


UNPRUNED_RANKING = Ranking(slack=math.inf)


def _build_trait_lists(person_traits: DataFrame) -> DataFrame:
    """Collect ``traits`` per side and person, rarest first, and flag ``plain`` join fallbacks."""
    join_size = F.expr("sum(if(seeks, candidates, seekers))")
    use_plain_join = F.pow(F.count("*"), 2) / 2 > join_size
    costs = person_traits.groupBy(*_PERSON_KEY).agg(
        join_size.alias("partners"), use_plain_join.alias("plain")
    )
    trait_list = F.collect_list(
        F.when(~F.col("plain"), F.struct("candidates", "trait"))
    )
    per_person = person_traits.join(costs, list(_PERSON_KEY)).groupBy(costs.columns)
    return per_person.agg(F.sort_array(trait_list)["trait"].alias("traits"))


class GroupSearch:
    """A materialized index of the groups each seeker must search, reusable across probes.

    ``person_traits`` has one row per person ``id``, ``trait`` and join side (``seeks``), with the
    number of ``seekers`` and ``candidates`` that have the trait. ``depths`` gives the number of
    candidates each seeker needs.
    """

    def __init__(
        self,
        person_traits: DataFrame,
        depths: ScratchTable,
        ranking: Ranking,
        small_group_size: int,
    ):
        self._ranking = ranking
        self._small = small_group_size
        self._deepest = depths.metrics["deepest"]
        max_traits = F.max(F.size("traits"))
        has_fallback = F.bool_or("plain")
        people = ScratchTable(
            _build_trait_lists(person_traits), longest=max_traits, plain=has_fallback
        )
        searchable = people.rows.filter("NOT plain")
        self._twins = searchable.filter("NOT seeks").selectExpr(
            "traits", "id AS candidate_id"
        )

        frontier = self._entrants(searchable, depths.rows)
        if ranking.prunes and people.metrics["longest"] > FEW_TRAITS_THRESHOLD:
            frontier = self._with_first_floors(frontier)
        levels = []
        unfinished = F.expr("bool_or(open AND seeks AND size(rest) > 0 AND NOT plain)")
        while not levels or levels[-1].metrics["unfinished"]:
            split = self._split(frontier)
            levels.append(
                ScratchTable(split, unfinished=unfinished, plain=has_fallback)
            )
            frontier = levels[-1].rows.filter("open AND NOT plain")

        assignments = union_all(
            [*(level.rows.filter("NOT open") for level in levels), frontier]
        )
        self.plain, self.lists = None, searchable
        if fallback_dfs := [
            table.rows for table in (people, *levels) if table.metrics["plain"]
        ]:
            self.plain = self._with_twins(union_all(fallback_dfs).filter("plain"))
            self.lists = materialize(
                searchable.join(self.plain, list(_PERSON_KEY), "left_anti")
            )
            assignments = assignments.join(self.plain, list(_PERSON_KEY), "left_anti")

        visits = assignments.filter("seeks").withColumnRenamed("id", "person_id")
        visits = visits.withColumn(
            "floor", F.max("floor").over(Window.partitionBy("person_id"))
        )
        columns = (
            "person_id",
            "depth",
            "traits AS own",
            "combination",
            "reach",
            "floor",
        )
        self.visits = materialize(visits.filter(ranking.may_win()).selectExpr(*columns))
        members = assignments.filter("NOT seeks").select(
            "combination", "traits", "small"
        )
        self._members = materialize(
            semi_join(members, self.visits[["combination"]].distinct())
        )

    def compared(self, pools: DataFrame | None = None) -> DataFrame:
        """Pair each seeker with the candidates to compare in its groups, overall or per pool."""
        top_per_trait_set = materialize(self._leaders(self._twins, ["traits"], pools))
        members = many_to_many_join(self._members, top_per_trait_set, ["traits"])
        top_per_group = self._leaders(
            members.filter("NOT small"), ["combination"], pools
        )
        candidates = union_all([top_per_group, members.filter("small").drop("small")])
        visits = self.visits
        if pools is None and self._ranking.prunes:
            visits = visits.filter("reach >= floor")
        return join_top_ranked(visits, candidates, ["combination"])

    def best_pairs(self, pools: DataFrame | None = None) -> DataFrame:
        """Return pairs that include each seeker's best candidates, overall or per pool.

        The result may contain duplicates.
        """
        pairs = self.compared(pools)
        if self._ranking.prunes:
            score = F.expr(self._ranking.total("array_intersect(own, traits)"))
            pairs = pairs.withColumn("reach", score).filter(self._ranking.may_win())
        if self._ranking.prunes and pools is None:
            rank_window = Window.partitionBy("person_id").orderBy(
                F.desc("reach"), "candidate_id"
            )
            pairs = pairs.withColumn("rank", F.dense_rank().over(rank_window)).filter(
                "rank <= depth"
            )
        return pairs.select(*PAIR_KEY)

    @staticmethod
    def _entrants(people: DataFrame, depths: DataFrame) -> DataFrame:
        """Assign all seekers and distinct candidate trait sets to the root group."""
        agg_exprs = "min(id) AS id", "count(*) AS twins", "sum(partners) AS partners"
        trait_sets = (
            people.filter("NOT seeks")
            .groupBy("seeks", "traits")
            .agg(*map(F.expr, agg_exprs))
        )
        seekers = people.filter("seeks").join(depths.toDF("id", "depth"), "id")
        init_exprs = "'' AS combination", "0L AS floor", "0L AS sure", "traits AS rest"
        return materialize(union_all([seekers, trait_sets])).selectExpr(
            "*", *init_exprs
        )

    def _with_first_floors(self, frontier: DataFrame) -> DataFrame:
        """Initialize seekers' score thresholds from candidates that share a trait list prefix."""
        prefixes = (
            "transform(sequence(0, size(traits)), n -> xxhash64(slice(traits, 1, n)))"
        )
        prefixed = frontier.select(
            "*", F.posexplode(F.expr(prefixes)).alias("length", "prefix")
        )
        trait_sets = prefixed.filter("NOT seeks").selectExpr(
            "prefix", "id", "twins", "traits AS theirs"
        )
        prefix_counts = materialize(
            trait_sets.groupBy("prefix").agg(F.sum("twins").alias("holders"))
        )
        seekers = prefixed.filter(f"seeks AND size(traits) > {FEW_TRAITS_THRESHOLD}")
        eligible = salted_join(seekers, prefix_counts, ["prefix"]).filter(
            "holders >= depth"
        )
        longest_prefix = F.max_by("prefix", "length").alias("prefix")
        seeker_prefixes = materialize(
            eligible.groupBy(*_PERSON_KEY, "traits", "depth").agg(longest_prefix)
        )
        matches = semi_join(
            trait_sets,
            materialize_for_size_estimate(seeker_prefixes.select("prefix").distinct()),
        )
        top_matches = top_k(matches, ["prefix"], ["id"], self._deepest).drop("id")
        min_score = F.expr(
            f"min({self._ranking.total('array_intersect(traits, theirs)')}) AS floor"
        )
        thresholds = (
            join_top_ranked(seeker_prefixes, top_matches, ["prefix"])
            .groupBy(*_PERSON_KEY)
            .agg(min_score)
        )
        with_thresholds = frontier.drop("floor").join(
            thresholds, list(_PERSON_KEY), "left"
        )
        return materialize(with_thresholds.fillna({"floor": 0}))

    def _surveyed(self, frontier: DataFrame) -> DataFrame:
        """Add the ``steps`` that split each row's group and update its guaranteed score, ``sure``."""
        # The empty trait is a sentinel for the whole group; its row carries the person's columns.
        exploded = frontier.selectExpr(
            "*", "posexplode(array_prepend(rest, '')) AS (at, trait)"
        )
        agg_exprs = (
            "count_if(seeks) AS seekers",
            "count(twins) AS kinds",
            "sum(twins) AS holders",
        )
        trait_counts = exploded.groupBy("combination", "trait").agg(
            *map(F.expr, agg_exprs)
        )
        passthrough = F.when(F.col("at") == 0, F.struct(*_PASSTHROUGH_COLUMNS)).alias(
            "carried"
        )
        with_counts = salted_join(
            exploded.select(*_PERSON_KEY, "combination", "at", "trait", passthrough),
            trait_counts.filter("seekers > 0 AND kinds > 0"),
            ["combination", "trait"],
        )
        trait_stats = F.sort_array(
            F.collect_list(F.struct("at", "trait", "seekers", "kinds", "holders"))
        )
        common_traits = (
            "filter(found, one -> one.at > 0 AND one.kinds = found[0].kinds).trait"
        )
        return (
            with_counts.repartition("id")
            .groupBy(*_PERSON_KEY, "combination")
            .agg(
                trait_stats.alias("found"),
                F.first("carried", ignorenulls=True).alias("carried"),
            )
            .select("*", "carried.*")
            .withColumn("sure", F.expr(f"sure + {self._ranking.total(common_traits)}"))
            .withColumn(
                "steps", F.expr("filter(found, one -> one.kinds < found[0].kinds)")
            )
        )

    def _split(self, frontier: DataFrame) -> DataFrame:
        """Return rows for the groups in ``frontier`` and for the subgroups that survive pruning.

        Each subgroup is either ``small`` or ``open`` for further splitting.
        """
        person_window = Window.partitionBy(*_PERSON_KEY)
        step_score = f"sure + {self._ranking.worth('step.trait')}"
        threshold = f"""greatest(floor, if(found[0].holders >= depth, sure, 0),
            array_max(transform(steps, step -> if(step.holders >= depth, {step_score}, 0))))"""
        is_small = f"least(step.seekers, step.kinds) <= {self._small}"
        groups = f"""inline(array_append(
            transform(steps, (step, n) -> struct(
                concat(combination, step.trait, ',') AS combination, {step_score} AS sure,
                slice(steps, n + 2, size(steps)).trait AS rest, step.kinds AS kinds,
                {is_small} AS small, NOT {is_small} AS open)),
            struct(combination, sure, slice(steps, 1, 0).trait AS rest, 0L AS kinds,
                   false AS small, false AS open)))"""
        search_cost = F.expr(
            "sum(CASE WHEN open THEN 1 + size(rest) WHEN seeks THEN kinds ELSE 0 END)"
        )
        return (
            self._surveyed(frontier)
            .withColumn("floor", F.max(F.expr(threshold)).over(person_window))
            .selectExpr(*_PERSON_KEY, *_PASSTHROUGH_COLUMNS[:-1], groups)
            .withColumn("reach", F.expr(f"sure + {self._ranking.total('rest')}"))
            .filter(~F.col("seeks") | self._ranking.may_win())
            .filter("combination <> '' OR sure > 0")
            .withColumn("plain", search_cost.over(person_window) > F.col("partners"))
        )

    def _with_twins(self, fallback_rows: DataFrame) -> DataFrame:
        """Return the side and ``id`` of ``fallback_rows`` and of all candidates they represent."""
        trait_sets = materialize_for_size_estimate(
            fallback_rows.filter("NOT seeks").select("traits").distinct()
        )
        candidates = semi_join(self._twins, trait_sets).select(
            F.lit(False), "candidate_id"
        )
        return materialize(
            fallback_rows.select(*_PERSON_KEY).union(candidates).distinct()
        )

    def _leaders(
        self, members: DataFrame, keys: list[str], pools: DataFrame | None
    ) -> DataFrame:
        """Return the lowest-id candidates per ``keys``, overall or in any pool, with their best ``rank``."""
        candidates = members.select(*dict.fromkeys([*keys, "traits", "candidate_id"]))
        if pools is None:
            return top_k(candidates, keys, ["candidate_id"], self._deepest)
        pooled = candidates.join(pools, "candidate_id")
        ranked = top_k(pooled, [*keys, "pool"], ["candidate_id"], self._deepest)
        return ranked.groupBy(candidates.columns).agg(F.min("rank").alias("rank"))
