"""Test offline evaluation of rankings against subsequent interactions. All data is synthetic."""

import random
import statistics

import pytest

from tests.network import write_tables
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    report,
    collect_sorted_rows,
    get_reference_sql,
)
from threadmill.functions.scoring import Weights
from threadmill.operators import trial
from threadmill.plans import models, recommendations, replays
from threadmill.session import run_concurrently

OUTCOME_SCHEMA = "person_id long, shown long, current_hits long, proposed_hits long"
TARGET_IDS = range(4)


def _write_classmate_network(data_dir, hours):
    """Write a network where only classmates interact with a target and strangers share five tags."""
    rng = random.Random(0)
    feed = [(n, "p", n, n, None, None, at(), at()) for n in TARGET_IDS]
    classmates = {n: [100 + 10 * n + m for m in range(5)] for n in TARGET_IDS}
    tag_matches = {n: [200 + 10 * n + m for m in range(5)] for n in TARGET_IDS}
    for event_ts in (at(hour, 10) for hour in range(hours)):
        for n in TARGET_IDS:
            feed.append(
                (
                    len(feed),
                    "l",
                    rng.choice(classmates[n]),
                    n,
                    None,
                    None,
                    event_ts,
                    event_ts,
                )
            )
    person_ids = [
        person for n in TARGET_IDS for person in (n, *classmates[n], *tag_matches[n])
    ]
    return write_tables(
        data_dir,
        feed=feed,
        persons=[(person, person in TARGET_IDS) for person in person_ids],
        person_studies=[(p, p, n) for n in TARGET_IDS for p in (n, *classmates[n])],
        interests=[
            (p, 5 * n + t)
            for n in TARGET_IDS
            for p in (n, *tag_matches[n])
            for t in range(5)
        ],
    )


def test_learned_weights_outperform_fixed_weights_without_data_leakage(spark, tmp_path):
    full_day_dir = _write_classmate_network(tmp_path / "whole", 24)
    half_day_dir = _write_classmate_network(tmp_path / "half", 12)
    backfill_df, streamed_df = run_concurrently(
        spark,
        lambda: models.learned_who_to_follow(spark, full_day_dir, tmp_path / "out"),
        lambda: replays.stream_learned_who_to_follow(spark, half_day_dir),
    )
    columns = ("window_end", "person_id", "rank", "candidate_id")
    streamed_rows = collect_sorted_rows(streamed_df, *columns)
    assert len(streamed_rows) == 12 * len(TARGET_IDS) * 5
    assert (
        collect_sorted_rows(backfill_df, *columns)[: len(streamed_rows)]
        == streamed_rows
    )
    metrics = report(tmp_path / "out", "quality")
    assert metrics["proposed_hit_rate"] > 2 * metrics["current_hit_rate"] > 0
    assert metrics["gain"] > 3 * metrics["standard_error"]


def test_identical_weights_tie_in_every_list(spark, tmp_path):
    data_dir = _write_classmate_network(tmp_path / "in", 24)
    daily_results = recommendations.follow_weights_trial(
        spark, data_dir, tmp_path, proposed=Weights()
    )
    assert set(collect_sorted_rows(daily_results, "replaced", "wins", "losses")) == {
        (0, 0, 0)
    }
    metrics = report(tmp_path, "quality")
    assert (metrics["people"], metrics["gain"], metrics["standard_error"]) == (4, 0, 0)


def test_repeated_observations_per_person_do_not_reduce_standard_error(spark):
    rows = [(1, 5, 0, 3), (2, 5, 1, 1), (3, 5, 2, 1)]
    expected = statistics.stdev([0.6, 0, -0.2]) / 3**0.5
    for repeats in (1, 50):
        result = trial.summarize_overall(make_df(spark, OUTCOME_SCHEMA, rows * repeats))
        assert (result["gain"], result["standard_error"]) == pytest.approx(
            (2 / 15, expected)
        )
    assert (
        trial.summarize_overall(make_df(spark, OUTCOME_SCHEMA, rows[:1]))[
            "standard_error"
        ]
        is None
    )


def test_empty_input_produces_no_recommendations_or_rates(spark, empty_dir, tmp_path):
    daily_results, recommendations_df = run_concurrently(
        spark,
        lambda: recommendations.follow_weights_trial(spark, empty_dir),
        lambda: models.learned_who_to_follow(spark, empty_dir, tmp_path),
    )
    assert (
        assert_matches_sql(
            daily_results, get_reference_sql("follow_weights_trial"), empty_dir
        )
        == 0
    )
    assert recommendations_df.isEmpty() and report(tmp_path, "quality")["gain"] is None
