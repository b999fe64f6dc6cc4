"""Follow recommendations, ranked by recent interactions and profile similarity."""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import copy_context
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.scoring import Weights
from threadmill.functions.time import (
    HOUR,
    timestamp_from_micros,
    to_micros,
    shift_timestamp,
    window_bounds,
    window_end,
)
from threadmill.operators.activity import is_activity
from threadmill.operators.group_search import UNPRUNED_RANKING, PAIR_KEY, Ranking
from threadmill.operators.interactions import (
    exclude_self_interactions,
    symmetrize_interactions,
    build_feed_interactions,
    windowed_counts,
)
from threadmill.operators.joins import (
    Salt,
    semi_join,
    many_to_many_join,
    cross_join_values,
    salted_join,
    union_all,
)
from threadmill.operators.overlap import CROWD, TraitIndex, compute_search_depths
from threadmill.operators.profiles import (
    TRAIT_FEATURES,
    Profiles,
    get_candidates,
    targets,
)
from threadmill.operators.ranking import (
    prefilter_top_k,
    join_top_ranked,
    top_k,
    top_k_per_bit,
)
from threadmill.operators.windows import (
    pack_windows,
    explode_sliding_windows,
    unpack_windows,
)
from threadmill.session import (
    estimate_task_count,
    run_concurrently,
    repartition_by_input_size,
    is_broadcastable,
    split_by,
)
from threadmill.sources.scratch import (
    ScratchTable,
    materialize,
    materialize_for_size_estimate,
)

HORIZON = timedelta(hours=4)
LIST_LENGTH = 5
FEATURES = ("online_points", "interactions", *TRAIT_FEATURES, "friend_penalty", "score")
# Friend lists are longer than tag lists, so they use a higher hot-key threshold.
FRIEND_CROWD = 256
SCORED_PER_TASK = 500_000
# Size multiplier: a candidate's time steps are stored contiguously and compress this much better.
PRESENCE_GROWTH = 4
# Size multiplier for contacts, which compress well because the same few seekers repeat.
CONTACT_GROWTH = 4


@dataclass(frozen=True)
class RecentInteractions:
    """Interactions within the lookback ``horizon`` of each of ``windows``.

    ``counts`` comes from :func:`threadmill.operators.interactions.windowed_counts` and
    ``windows`` lists the distinct values of ``window_end`` to report on.
    """

    counts: DataFrame
    windows: DataFrame
    horizon: timedelta = HORIZON
    every: timedelta = HOUR

    @classmethod
    def at_every_window(
        cls,
        interactions: DataFrame,
        horizon: timedelta = HORIZON,
        every: timedelta = HOUR,
    ) -> RecentInteractions:
        """Build an instance covering every window that contains an interaction."""
        return cls._of(windowed_counts(interactions, every), horizon, every)

    @classmethod
    def at_newest_window(
        cls, feed: DataFrame, horizon: timedelta = HORIZON, every: timedelta = HOUR
    ) -> RecentInteractions:
        """Build an instance covering only the latest window that contains an interaction.

        Only recent events are joined to their parents. Falls back to the full feed if they yield
        no interactions or do not cover that window's horizon.
        """
        latest_end = F.unix_micros(window_end(F.max("event_ts"), every))
        cutoff = (
            feed.filter(is_activity()).select(latest_end).first()[0] or 0
        ) - 2 * to_micros(horizon)
        for events in (
            feed.filter(F.col("event_ts") >= timestamp_from_micros(cutoff)),
            feed,
        ):
            counts = windowed_counts(build_feed_interactions(feed, events), every)
            scratch = ScratchTable(counts, last=F.unix_micros(F.max("window_end")))
            end_micros = scratch.metrics["last"]
            if end_micros is not None and end_micros - to_micros(horizon) >= cutoff:
                break
        # With a single output window, all time steps in its horizon can be collapsed into one.
        end_ts = timestamp_from_micros(end_micros)
        counts = scratch.rows.filter(
            F.col("window_end") > shift_timestamp(end_ts, -horizon)
        )
        return cls._of(counts.withColumn("window_end", end_ts), every, every)

    @classmethod
    def _of(
        cls, counts: DataFrame, horizon: timedelta, every: timedelta
    ) -> RecentInteractions:
        staged = materialize(counts)
        return cls(
            staged,
            materialize_for_size_estimate(staged.select("window_end").distinct()),
            horizon,
            every,
        )

    def present(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct ``candidates`` active as owner or actor in each time step."""
        # Scan once per id column, because a task buffers all of its output in a wide shuffle.
        id_cols = (
            F.col(name).alias("candidate_id") for name in ("owner_id", "actor_id")
        )
        activity = union_all(
            self.counts.select("window_end", id_col) for id_col in id_cols
        )
        key = ["candidate_id"]
        num_tasks = estimate_task_count(activity)
        step = (self.every, self.every)
        if num_tasks > 1 and (salt := Salt.sampled_from(activity, key)).hot:
            salted_key = [*key, salt.lane]
            partials = pack_windows(
                split_by(salt.spread(activity), salted_key, num_tasks),
                salted_key,
                *step,
            )
            grouped = split_by(partials, key, num_tasks).groupBy(*key, "stretch")
            packed = grouped.agg(F.bit_or("windows").alias("windows"))
        else:
            packed = pack_windows(split_by(activity, key, num_tasks), key, *step)
        # Use an inner join: Spark would push a semi join below the aggregation and sort every row.
        return unpack_windows(
            packed.join(split_by(candidates[key], key, num_tasks), key), self.every
        )

    def online(self, presence: DataFrame) -> DataFrame:
        """Return bitmasks of the output windows whose horizon has a candidate :meth:`present`."""
        output_masks = pack_windows(self.windows, [], self.every, self.every).toDF(
            "stretch", "wanted"
        )
        repartitioned = repartition_by_input_size(
            presence, ["candidate_id"], PRESENCE_GROWTH
        )
        online_masks = pack_windows(
            repartitioned, ["candidate_id"], self.horizon, self.every
        )
        return (
            online_masks.join(F.broadcast(output_masks), "stretch")
            .selectExpr("candidate_id", "stretch", "windows & wanted AS windows")
            .filter("windows <> 0")
        )

    def contacts(self, seekers: DataFrame, candidates: DataFrame) -> DataFrame:
        """Count recent ``interactions`` in either direction per window, seeker and candidate."""
        seeker_counts = semi_join(
            symmetrize_interactions(exclude_self_interactions(self.counts)), seekers
        )
        pair_counts = semi_join(
            seeker_counts.withColumnRenamed("other_id", "candidate_id"), candidates
        )
        # A pair has at most two rows per time step, so high-degree users cannot cause skew.
        step_counts = materialize_for_size_estimate(
            pair_counts.select("window_end", *PAIR_KEY, "interactions")
        )
        repartitioned = repartition_by_input_size(
            step_counts, PAIR_KEY, CONTACT_GROWTH * self.horizon / self.every
        )
        per_pair = self.into_windows(repartitioned).groupBy("window_end", *PAIR_KEY)
        return per_pair.agg(F.sum("interactions").alias("interactions"))

    def contacts_afterwards(
        self, seekers: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Compute :meth:`contacts` over the horizon that follows each window."""
        shifted = self.windows.select(
            shift_timestamp("window_end", self.horizon).alias("window_end")
        )
        contacts = RecentInteractions(
            self.counts, shifted, self.horizon, self.every
        ).contacts(seekers, candidates)
        return contacts.withColumn(
            "window_end", shift_timestamp("window_end", -self.horizon)
        )

    def into_windows(self, rows: DataFrame) -> DataFrame:
        """Explode per-step rows into every output window whose horizon includes them."""
        return semi_join(
            explode_sliding_windows(rows, self.horizon, self.every),
            self.windows,
            costly=True,
        )


class Audience:
    """Recommendation recipients (seekers), eligible candidates, and the profile rows of both."""

    def __init__(self, seekers: DataFrame, candidates: DataFrame, profiles: Profiles):
        self.seekers = materialize_for_size_estimate(seekers)
        self.candidates = materialize_for_size_estimate(candidates)
        edges = profiles.knows.selectExpr("person_id", "friend_id AS candidate_id")
        edges = materialize_for_size_estimate(semi_join(edges, self.seekers).distinct())
        self.friends = materialize_for_size_estimate(semi_join(edges, self.candidates))
        traits = materialize(profiles.traits())
        self.seeker_traits = materialize_for_size_estimate(
            semi_join(traits, self.seekers)
        )
        candidate_traits = traits.withColumnRenamed("person_id", "candidate_id")
        self.candidate_traits = materialize_for_size_estimate(
            semi_join(candidate_traits, self.candidates)
        )

    @classmethod
    def of_targets(cls, persons: DataFrame, profiles: Profiles) -> Audience:
        """Build an audience with targets as seekers and non-targets as candidates."""
        return cls(targets(persons), get_candidates(persons), profiles)

    @classmethod
    def among_everyone(
        cls, seekers: DataFrame, persons: DataFrame, profiles: Profiles
    ) -> Audience:
        """Build an audience in which each seeker's candidates are all other people."""
        candidates = persons.selectExpr("person_id AS candidate_id").distinct()
        return cls(seekers.select("person_id").distinct(), candidates, profiles)

    def grid(self, candidates: DataFrame, *pair_features: DataFrame) -> DataFrame:
        """Cross join seekers with ``candidates`` and add their profile features.

        Extra columns of ``candidates`` and ``pair_features`` must be numeric. They are summed per
        pair and default to 0. The output size is seekers times candidates.
        """
        shared_traits = many_to_many_join(
            self.seeker_traits, self.candidate_traits, ["trait"]
        )
        features = [
            f"int(startswith(trait, '{p}')) AS {n}" for n, p in TRAIT_FEATURES.items()
        ]
        combined = union_all(
            [
                cross_join_values(candidates, self.seekers),
                shared_traits.selectExpr(*PAIR_KEY, *features),
                self.friends.withColumn("is_friend", F.lit(1)),
                *pair_features,
            ]
        )
        totals = [
            f"coalesce(sum({n}), 0) AS {n}"
            for n in combined.columns
            if n not in PAIR_KEY
        ]
        return (
            combined.filter("person_id <> candidate_id")
            .groupBy(*PAIR_KEY)
            .agg(*map(F.expr, totals))
        )


class ProfileIndex:
    """Profile features for ``pairs`` of people, materialized once and probed for each window."""

    def __init__(self, traits: TraitIndex, extra_pairs: DataFrame):
        self._traits = traits
        self.pairs = materialize(traits.overlaps(TRAIT_FEATURES, extra_pairs))

    @property
    def is_complete(self) -> bool:
        """Whether ``pairs`` covers every pair sharing a trait, which holds if no trait is hot."""
        return self._traits.search is None

    def probe(self, extra_pairs: DataFrame, pools: DataFrame) -> DataFrame:
        """Return the indexed pairs, ``extra_pairs``, and each seeker's top matches per pool."""
        if self.is_complete:
            return self.pairs
        new_pairs = self._traits.further_overlaps(
            TRAIT_FEATURES, self.pairs, extra_pairs, pools
        )
        return self.pairs.unionByName(materialize(new_pairs))


class Recommender:
    """Computes the exact top ``k`` candidates per seeker while scoring only a shortlist.

    A top candidate in a window has interacted with the seeker, or is in the top ``k`` by profile
    score among online candidates or among all candidates. Candidates with no shared traits all
    tie, so only their smallest ids can qualify. A shortlisted pair with a missing feature would be
    outranked by ``k`` others even with that feature, so every returned row is complete.

    Profiles are static, so a seeker's pairs are sorted once per block of windows (``stretch``).
    """

    def __init__(
        self,
        audience: Audience,
        weights: Weights = Weights(),
        k: int = LIST_LENGTH,
        crowd: int = CROWD,
    ):
        self.audience = audience
        self.weights = weights
        self.k = k
        self._depths = compute_search_depths(audience.seekers, audience.friends, k)
        self._crowd, self._context = crowd, copy_context()
        trait_weights = {
            TRAIT_FEATURES[name]: w for name, w in weights.per_trait().items()
        }
        self._index = self._indexed(Ranking(trait_weights, slack=weights.online))

    def rank(self, recent: RecentInteractions) -> DataFrame:
        """Return the top ``k`` candidates per window and seeker, with ``rank`` and ``FEATURES``."""
        return best_lists(self._shortlist(recent), self.k)

    def rank_online_strangers(self, recent: RecentInteractions) -> DataFrame:
        """Like :meth:`rank`, but restricted to online candidates who are not already friends."""
        return best_lists(self._shortlist(recent, online_strangers=True), self.k)

    def contenders(self, recent: RecentInteractions) -> DataFrame:
        """Return a superset of the top ``k`` pairs under any weights, with their ``FEATURES``.

        Candidates with identical profile features tie under all weights, so the smallest ids of
        each equivalence class are kept.
        """
        return self._shortlist(recent, classes=(*TRAIT_FEATURES, "is_friend"))

    def rank_by_profile(self) -> DataFrame:
        """Return each seeker's top ``k`` non-friend candidates with a positive profile score."""
        non_friends = self._index.pairs.filter("is_friend = 0")
        scored = non_friends.withColumn("score", self.weights.profile_score()).filter(
            "score > 0"
        )
        ranked = self._best_by_profile(scored, ["person_id"])
        return ranked.select(
            "person_id", "rank", "candidate_id", *TRAIT_FEATURES, "score"
        )

    def _smallest_ids(self, candidates: DataFrame) -> DataFrame:
        lowest_ids = top_k(
            candidates, [], ["candidate_id"], self._depths.metrics["deepest"]
        )
        return join_top_ranked(self._depths.rows, lowest_ids).filter(
            "person_id <> candidate_id"
        )

    def _strangers(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.audience.friends, list(PAIR_KEY), "left_anti")

    def _indexed(self, ranking: Ranking) -> ProfileIndex:
        audience = self.audience
        traits = audience.seeker_traits, audience.candidate_traits
        friends = audience.friends.withColumn("is_friend", F.lit(1))
        extra_pairs = union_all([friends, self._smallest_ids(audience.candidates)])
        return ProfileIndex(
            TraitIndex(*traits, self._depths, self._crowd, ranking), extra_pairs
        )

    @cached_property
    def _unpruned_index(self) -> ProfileIndex:
        """The index for rankings in which any candidate may outrank the top profile matches."""
        if self._index.is_complete:
            return self._index
        # Use the saved context so the index outlives the calling micro-batch's scratch tables.
        return self._context.run(self._indexed, UNPRUNED_RANKING)

    def _shortlist(
        self,
        recent: RecentInteractions,
        online_strangers: bool = False,
        classes: Sequence[str] = (),
    ) -> DataFrame:
        audience = self.audience
        presence, contacts = run_concurrently(
            recent.counts.sparkSession,
            lambda: materialize(recent.present(audience.candidates)),
            lambda: materialize(recent.contacts(audience.seekers, audience.candidates)),
        )
        index = self._unpruned_index if online_strangers or classes else self._index
        pools = presence.withColumnRenamed("window_end", "pool")
        matches, online_masks, lowest_ids = run_concurrently(
            recent.counts.sparkSession,
            lambda: index.probe(contacts.select(*PAIR_KEY), pools),
            lambda: materialize(recent.online(presence)),
            lambda: materialize(self._first_online(presence, recent)),
        )
        pairs = matches.unionByName(materialize(self._unrelated(lowest_ids, matches)))
        if online_strangers:
            pairs, contacts = pairs.filter("is_friend = 0"), self._strangers(contacts)

        top_online = unpack_windows(
            self._best_online(pairs, online_masks, classes), recent.every
        )
        online_dfs = [top_online, contacts, contacts.join(matches, list(PAIR_KEY))]
        feature_dfs = [union_all(online_dfs).withColumn("is_online", F.lit(1))]
        if not online_strangers:
            top_by_profile = self._best_by_profile(matches, ["person_id", *classes])
            feature_dfs.append(cross_join_values(top_by_profile, recent.windows))
        num_lists = self._depths.metrics["seekers"] * recent.windows.count()
        num_tasks = 2 * self.k * num_lists / SCORED_PER_TASK
        repartitioned = split_by(
            union_all(feature_dfs), ["person_id", "window_end"], num_tasks
        )
        return self._scored(repartitioned, recent.every)

    def _first_online(
        self, presence: DataFrame, recent: RecentInteractions
    ) -> DataFrame:
        """Return each window's smallest online ids, with their best ``rank`` across windows."""
        keys = ["window_end"]
        depth = self._depths.metrics["deepest"]
        pruned_presence = prefilter_top_k(presence, keys, "candidate_id", depth)
        online = materialize_for_size_estimate(
            unpack_windows(recent.online(pruned_presence), recent.every)
        )
        pruned_online = prefilter_top_k(online, keys, "candidate_id", depth)
        lowest_ids = top_k(pruned_online, keys, ["candidate_id"], depth)
        return lowest_ids.groupBy("candidate_id").agg(F.min("rank").alias("rank"))

    def _unrelated(self, first: DataFrame, matches: DataFrame) -> DataFrame:
        """Pair seekers with ``first`` ids within their search depth, excluding ``matches``."""
        pairs = join_top_ranked(self._depths.rows, first).filter(
            "person_id <> candidate_id"
        )
        existing = semi_join(matches.select(*PAIR_KEY), first.select("candidate_id"))
        zeros = {
            name: F.lit(0).cast("long")
            for name in matches.columns
            if name not in PAIR_KEY
        }
        return pairs.join(existing, list(PAIR_KEY), "left_anti").withColumns(zeros)

    def _best_online(
        self, pairs: DataFrame, online_masks: DataFrame, classes: Sequence[str]
    ) -> DataFrame:
        """Return bitmasks of the windows where each pair is in the online top ``k`` by profile."""
        keys = ["person_id", "stretch", *classes]
        rank_args = [F.desc("_points"), "candidate_id"], self.k, "windows"
        entries = salted_join(pairs, online_masks, ["candidate_id"])
        entries = entries.withColumn("_points", self.weights.profile_score())
        if (
            not is_broadcastable(pairs)
            and (salt := Salt.sampled_from(pairs, ["person_id"])).hot
        ):
            entries = top_k_per_bit(
                salt.spread(entries), [*keys, salt.lane], *rank_args
            ).drop(salt.lane)
        return top_k_per_bit(entries, keys, *rank_args).drop("_points")

    def _scored(self, features: DataFrame, every: timedelta) -> DataFrame:
        """Merge the partial feature rows for each window and pair, and compute the score."""
        feature_cols = ("is_online", "interactions", *TRAIT_FEATURES, "is_friend")
        return (
            features.groupBy("window_end", *PAIR_KEY)
            .agg(
                *(
                    F.expr(f"coalesce(max({name}), 0L) AS {name}")
                    for name in feature_cols
                )
            )
            .withColumns(self.weights.points())
            .select(*window_bounds(every), *PAIR_KEY, *FEATURES)
        )

    def _best_by_profile(self, pairs: DataFrame, keys: list[str]) -> DataFrame:
        return top_k(
            pairs, keys, [self.weights.profile_score().desc(), "candidate_id"], self.k
        )


def best_lists(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scored pairs per window and seeker, breaking ties by smallest id."""
    ranked = top_k(
        scored, ["person_id", "window_end"], [F.desc("score"), "candidate_id"], k
    )
    return ranked.select(
        "window_start", "window_end", "person_id", "rank", "candidate_id", *FEATURES
    )


def score_all_candidates(
    audience: Audience, recent: RecentInteractions, weights: Weights = Weights()
) -> DataFrame:
    """Compute the features and score of every seeker-candidate pair in the latest window."""
    online = recent.present(audience.candidates).selectExpr(
        "candidate_id", "1 AS is_online"
    )
    contacts = recent.contacts(audience.seekers, audience.candidates).drop("window_end")
    all_pairs = audience.grid(
        audience.candidates.join(online, "candidate_id", "left"), contacts
    )
    scored = all_pairs.withColumns(
        {"window_end": recent.windows.scalar(), **weights.points()}
    )
    return scored.filter("window_end IS NOT NULL").select(
        "window_end", *PAIR_KEY, *FEATURES
    )


def find_friends_of_friends(
    knows: DataFrame, k: int = LIST_LENGTH, crowd: int = FRIEND_CROWD
) -> DataFrame:
    """Return each person's top ``k`` non-friends by mutual friend count.

    A mutual friend is modeled as a shared trait: the person has an edge to that friend, who has an
    edge to the candidate. A hub with high in-degree and out-degree is therefore a hot trait, and
    is counted exactly without enumerating every path through it.
    """
    edges = materialize_for_size_estimate(
        knows.filter("person_id <> friend_id").distinct()
    )
    friends = edges.selectExpr(
        "person_id", "friend_id AS candidate_id", "1 AS is_friend"
    )
    index = TraitIndex(
        edges.selectExpr("person_id", "string(friend_id) AS trait"),
        edges.selectExpr("friend_id AS candidate_id", "string(person_id) AS trait"),
        compute_search_depths(edges.select("person_id").distinct(), friends, k),
        crowd,
    )
    non_friends = index.overlaps({"mutual_friends": ""}, friends).filter(
        "is_friend = 0"
    )
    ranked = top_k(
        non_friends, ["person_id"], [F.desc("mutual_friends"), "candidate_id"], k
    )
    return ranked.select("person_id", "rank", "candidate_id", "mutual_friends")


def find_closest_interests(
    interests: DataFrame, k: int = LIST_LENGTH, crowd: int = CROWD
) -> DataFrame:
    """Return each person's top ``k`` matches by common tag count, with the shared ``tag_ids``.

    Ties are broken by smallest id, tags are deduplicated, and pairs with no common tag are
    excluded. Popular tags are counted exactly without enumerating every pair that shares them.
    """
    tags = materialize_for_size_estimate(
        interests.select("person_id", "tag_id").distinct()
    )
    traits = tags.selectExpr("person_id", "string(tag_id) AS trait")
    empty_pairs = tags.selectExpr("person_id", "person_id AS candidate_id").limit(0)
    depths = compute_search_depths(tags.select("person_id").distinct(), empty_pairs, k)
    index = TraitIndex(traits, traits.toDF("candidate_id", "trait"), depths, crowd)
    matches = index.overlaps({"common_tags": ""}, empty_pairs)
    ranked = materialize(
        top_k(matches, ["person_id"], [F.desc("common_tags"), "candidate_id"], k)
    )
    person_tags = many_to_many_join(ranked, tags, ["person_id"])
    shared_tags = semi_join(
        person_tags, tags.toDF("candidate_id", "tag_id"), costly=True
    )
    tag_list = F.array_join(
        F.sort_array(F.collect_list("tag_id")).cast("array<string>"), ","
    )
    per_match = shared_tags.groupBy("person_id", "rank", "candidate_id", "common_tags")
    return per_match.agg(tag_list.alias("tag_ids"))


def diff_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the candidates that entered, left or moved between a seeker's consecutive lists."""
    window = Window.partitionBy("person_id").orderBy("window_end")
    rank_maps = (
        recommendations.groupBy("person_id", "window_end")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("candidate_id", "rank"))).alias(
                "new"
            )
        )
        .withColumn("old", F.lag("new").over(window))
    )
    candidate_ids = F.array_union(
        F.map_keys("new"), F.map_keys(F.coalesce("old", "new"))
    )
    return (
        rank_maps.withColumn("candidate_id", F.explode(candidate_ids))
        .selectExpr(
            "*", "old[candidate_id] AS old_rank", "new[candidate_id] AS new_rank"
        )
        .filter("old_rank IS DISTINCT FROM new_rank")
        .selectExpr(
            "window_end",
            *PAIR_KEY,
            """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                    ELSE 'moved' END AS movement""",
            "old_rank",
            "new_rank",
        )
    )


def backtest(
    recommendations: DataFrame, audience: Audience, recent: RecentInteractions
) -> DataFrame:
    """Compute hit rates per seeker and rank; a hit is a pair interacting in the next horizon."""
    future_contacts = recent.contacts_afterwards(audience.seekers, audience.candidates)
    hits = future_contacts.select("window_end", *PAIR_KEY, F.lit(True).alias("hit"))
    return (
        recommendations.join(hits, ["window_end", *PAIR_KEY], "left")
        .groupBy("person_id", "rank")
        .agg(
            F.count("*").alias("shown"),
            F.count_distinct("candidate_id").alias("candidates"),
            F.count("hit").alias("hits"),
            F.expr("count_if(hit AND interactions = 0)").alias("fresh_hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("shown"))
    )
