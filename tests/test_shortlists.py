"""Candidate pruning gives the same results as brute-force scoring, with far fewer pairs."""

import random
from datetime import timedelta

import pytest

from tests.network import write_tables
from tests.support import assert_matches_sql, at, make_df, collect_sorted_rows
from threadmill.functions.scoring import Weights
from threadmill.operators import overlap
from threadmill.operators.group_search import UNPRUNED_RANKING
from threadmill.operators.recommend import (
    Audience,
    RecentInteractions,
    Recommender,
    best_lists,
    find_closest_interests,
    find_friends_of_friends,
)
from threadmill.operators.similarity import find_similar_interests
from threadmill.plans import estimates_sql, recommendations, recommendations_sql
from threadmill.plans.interactions import parent_interactions
from threadmill.plans.recommendations_sql import ALL_PAIRS, best, scores
from threadmill.plans.shared_sql import FEED_INTERACTIONS, build_query
from threadmill.plans.steps import read_profiles, read_target_audience
from threadmill.sources.scratch import materialize
from threadmill.sources.tables import read_table


def test_hourly_recommendations_for_all_users_match_sql_with_frequent_traits(
    spark, awkward_dir
):
    persons = read_table(spark, awkward_dir, "persons")
    audience = Audience.among_everyone(
        persons, persons, read_profiles(spark, awkward_dir)
    )
    recent = RecentInteractions.at_every_window(parent_interactions(spark, awkward_dir))
    ranked = Recommender(audience, k=2, crowd=3).rank(recent)
    sql = build_query(
        FEED_INTERACTIONS, scores(pairs=ALL_PAIRS), best(k=2), "SELECT * FROM best"
    )
    assert_matches_sql(ranked, sql, awkward_dir)


@pytest.mark.parametrize(
    ("weights", "k"),
    [(Weights(0, 1, 0, 7, 3, 0), 3), (Weights(5, 0, 1, 0, 0, -2), 200)],
)
def test_who_to_follow_matches_sql_with_custom_weights_horizon_and_k(
    spark, awkward_dir, weights, k
):
    horizon = timedelta(hours=2)
    ranked = recommendations.who_to_follow(
        spark, awkward_dir, weights=weights, horizon=horizon, k=k
    )
    sql = build_query(
        FEED_INTERACTIONS,
        scores(weights=weights, hours=2),
        best(k=k),
        "SELECT * FROM best",
    )
    assert_matches_sql(ranked, sql, awkward_dir)


def test_shortlist_contains_top_candidates_for_any_weights(spark, awkward_dir):
    recent = RecentInteractions.at_every_window(parent_interactions(spark, awkward_dir))
    shortlist = Recommender(read_target_audience(spark, awkward_dir)).contenders(recent)
    flag_exprs = [
        "online_points DIV 30 AS is_online",
        "friend_penalty DIV -10000 AS is_friend",
    ]
    shortlist = materialize(shortlist.selectExpr("*", *flag_exprs))
    for weights in (
        Weights(0, 0, 0, 9, 0, 0),
        Weights(1, 0, 50, 2, 1, -3),
        Weights(9, 1, 0, 0, 1),
    ):
        ranked = best_lists(shortlist.withColumns(weights.points()), 5)
        sql = build_query(
            FEED_INTERACTIONS, scores(weights=weights), best(), "SELECT * FROM best"
        )
        assert_matches_sql(ranked, sql, awkward_dir)


def test_latest_window_ignores_much_later_orphan_events(spark, tmp_path):
    events = [("p", 1, 10, at(0)), ("l", 2, 10, at(1)), ("l", 3, 99, at(50))]
    data_dir = write_tables(
        tmp_path,
        feed=[
            (n, *event[:3], None, None, event[3], event[3])
            for n, event in enumerate(events)
        ],
        persons=[(1, True), (2, False), (3, False)],
    )
    scored = recommendations.target_candidate_scores(spark, data_dir)
    assert collect_sorted_rows(scored, "window_end", "candidate_id", "score") == [
        (at(2), 2, 60),
        (at(2), 3, 0),
    ]


@pytest.mark.parametrize("shared", [10, 13, 30])
def test_pair_count_is_linear_for_identical_profiles(spark, shared):
    num_persons, k = 2000, 5
    targets = spark.range(num_persons).toDF("person_id")
    traits = targets.selectExpr(
        "*", f"explode(sequence(1, {shared})::array<string>) AS trait"
    )
    empty_pairs = targets.selectExpr("person_id", "person_id AS candidate_id").limit(0)
    depths = overlap.compute_search_depths(targets, empty_pairs, k)
    index = overlap.TraitIndex(traits, traits.toDF("candidate_id", "trait"), depths)
    pairs = index.overlaps({"shared": ""}, empty_pairs)
    assert collect_sorted_rows(pairs.groupBy("shared").count()) == [
        (shared, (num_persons - 1) * (k + 1))
    ]


def _build_and_verify_index(spark, profiles, k=5, **options):
    """Build a trait index, check its top ``k`` against brute force, and return (index, pair count)."""
    rows = [
        (person_id, str(trait))
        for person_id, traits in enumerate(profiles)
        for trait in traits
    ]
    traits = materialize(make_df(spark, "person_id long, trait string", rows))
    empty_pairs = make_df(spark, "person_id long, candidate_id long", [])
    depths = overlap.compute_search_depths(
        traits.select("person_id").distinct(), empty_pairs, k
    )
    index = overlap.TraitIndex(
        traits, traits.toDF("candidate_id", "trait"), depths, **options
    )
    matches = [[] for _ in profiles]
    for person_id, candidate_id, shared_count in collect_sorted_rows(
        index.overlaps({"shared": ""}, empty_pairs)
    ):
        matches[person_id].append((-shared_count, candidate_id))
    for person_id, person_traits in enumerate(profiles):
        expected = [
            (-len(person_traits & candidate_traits), n)
            for n, candidate_traits in enumerate(profiles)
            if n != person_id
        ]
        assert sorted(matches[person_id])[:k] == sorted(expected)[:k]
    return index, sum(map(len, matches))


def test_pair_count_is_linear_for_large_varied_profiles(spark):
    rng, comparison_counts = random.Random(0), []
    for num_persons in (500, 1000):
        profiles = [
            {*range(12), *rng.sample(range(12, 32), 5)} for _ in range(num_persons)
        ]
        index, pair_count = _build_and_verify_index(spark, profiles)
        assert pair_count <= 6 * num_persons and index.search.plain is None
        comparison_counts.append(index.search.compared().count())
    assert (
        comparison_counts[1] < 2.8 * comparison_counts[0]
        and comparison_counts[1] < 100 * 1000
    )


def test_search_falls_back_to_plain_join_where_cheaper(large):
    rng = random.Random(1)
    profiles = [
        set(rng.sample(range(14), rng.choice([2, 3, 4, 12]))) for _ in range(60)
    ]
    index, _ = _build_and_verify_index(
        large, profiles, crowd=8, ranking=UNPRUNED_RANKING
    )
    assert 0 < index.search.plain.filter("seeks").count() < len(profiles)


def test_pair_count_is_linear_with_twenty_bidirectional_hubs(
    spark, tmp_path, monkeypatch
):
    def checked_overlaps(index, *args):
        pairs = materialize(original_overlaps(index, *args))
        # Upper bound: all edges, plus each person's top candidates (20 hubs + self + top 5).
        assert pairs.count() <= 2 * len(edges) + (20 + 1 + 5) * num_persons
        return pairs

    num_persons = 600
    original_overlaps = overlap.TraitIndex.overlaps
    monkeypatch.setattr(overlap.TraitIndex, "overlaps", checked_overlaps)
    edges = [
        (hub_id, person_id) for hub_id in range(20) for person_id in range(num_persons)
    ]
    data_dir = write_tables(tmp_path, knows=edges + [edge[::-1] for edge in edges])
    suggestions = find_friends_of_friends(read_table(spark, data_dir, "knows"))
    assert_matches_sql(suggestions, recommendations_sql.FRIENDS_OF_FRIENDS, data_dir)


def test_closest_interests_match_sql_with_frequent_tags(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, tag) for n in range(200) for tag in rng.sample(range(7), rng.randrange(4))
    ]
    rows += [(n, 100 + n // 3) for n in range(60)] + [(999, 999)]
    data_dir = write_tables(tmp_path, interests=rows + rows[:50])
    matches = find_closest_interests(read_table(spark, data_dir, "interests"), crowd=4)
    assert (
        assert_matches_sql(matches, recommendations_sql.CLOSEST_INTERESTS, data_dir) > 0
    )


def test_friends_of_friends_match_sql_with_high_degree_hubs(large, awkward_dir):
    suggestions = find_friends_of_friends(
        read_table(large, awkward_dir, "knows"), crowd=1
    )
    assert_matches_sql(suggestions, recommendations_sql.FRIENDS_OF_FRIENDS, awkward_dir)


@pytest.mark.parametrize(
    ("threshold", "longest_short"), [(0.5, 4), (0.3, 9), (0.8, 32)]
)
def test_similar_interests_match_sql_for_short_and_long_lists(
    spark, tmp_path, threshold, longest_short
):
    rng = random.Random(0)
    rows = [
        (n, tag) for n in range(150) for tag in rng.sample(range(16), rng.randrange(14))
    ]
    data_dir = write_tables(
        tmp_path, interests=rows + [(n, 100 + n) for n in range(40)]
    )
    pairs = find_similar_interests(
        read_table(spark, data_dir, "interests"), threshold, longest_short
    )
    sql = estimates_sql.APPROX_SIMILAR_INTERESTS.replace("0.5", str(threshold))
    assert assert_matches_sql(pairs, sql, data_dir) > 0
