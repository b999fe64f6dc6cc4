"""Approximate results stay within their error bounds relative to the exact results."""

import math

import pytest

from tests.support import connect_duckdb, collect_sorted_rows, sample_dir
from threadmill.operators import sketches
from threadmill.plans import estimates, estimates_sql, replays, replays_sql


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")


def _join_with_exact_results(data_dir, result, exact_sql, join_keys, columns):
    query = f"SELECT {columns} FROM result FULL JOIN ({exact_sql}) USING ({join_keys})"
    rows = connect_duckdb(data_dir, result=result).execute(query).fetchall()
    assert rows
    return rows


def _assert_close_counts(rows):
    for events, exact_events, approx_people, exact_people in rows:
        assert events == exact_events
        assert approx_people >= 1 and abs(approx_people - exact_people) <= max(
            2, 0.05 * exact_people
        )


def test_post_audience(spark, data_dir):
    result = estimates.approx_post_audience(spark, data_dir)
    columns = "event_count, events, approx_users, people"
    sql = estimates_sql.EXACT_POST_AUDIENCE
    _assert_close_counts(
        _join_with_exact_results(data_dir, result, sql, "post_id, event_date", columns)
    )


def test_online_people(spark, data_dir):
    result = replays.approx_online_people(spark, data_dir)
    columns = "event_count, events, approx_people, people"
    sql = replays_sql.EXACT_ONLINE_PEOPLE
    _assert_close_counts(
        _join_with_exact_results(
            data_dir, result, sql, "window_start, window_end", columns
        )
    )


def test_arrival_delays(large, data_dir):
    result = estimates.approx_arrival_delays(large, data_dir)
    columns = "delays, deliveries, max_ms, p50_ms, p95_ms, p99_ms"
    sql = estimates_sql.EXACT_ARRIVAL_DELAYS
    for delays, n, max_delay, *percentiles in _join_with_exact_results(
        data_dir, result, sql, "event_date, event_type", columns
    ):
        assert (n, max_delay) == (len(delays), delays[-1])
        for quantile, delay in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.002) * n)
            max_rank = math.ceil((quantile + 0.002) * n) + 1
            assert delay in delays[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitter_posts(spark, data_dir):
    result = estimates.approx_heavy_posts(spark, data_dir)
    columns = "approx_events, day_events, events, total"
    sql = estimates_sql.EXACT_DAILY_POST_EVENTS
    for estimate, day_events, exact_events, total in _join_with_exact_results(
        data_dir, result, sql, "event_date, post_id", columns
    ):
        if estimate is None:
            assert exact_events < 0.002 * total
        else:
            assert day_events == total and exact_events >= 0.001 * total
            assert abs(estimate - exact_events) <= 0.001 * total


def test_sketches_stay_within_bounds_at_high_cardinality(spark):
    num_events = 1_000_000
    post_id_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1002 = 1 THEN -2 ELSE id END AS post_id"
    activity = spark.range(num_events).selectExpr(
        post_id_expr, "id AS person_id", "timestamp(0) AS event_ts"
    )
    [(_, heavy_hitter_id, estimate, _)] = collect_sorted_rows(
        sketches.find_heavy_hitter_posts(activity, share=0.002)
    )
    assert (
        heavy_hitter_id == -1 and abs(estimate - num_events / 500) <= num_events / 1000
    )

    single_post_activity = activity.selectExpr("0 AS post_id", "person_id", "event_ts")
    daily_sketches = sketches.build_daily_audience_sketches(single_post_activity)
    assert collect_sorted_rows(daily_sketches.selectExpr("length(sketch) < 20000")) == [
        (True,)
    ]
    [(approx_users,)] = collect_sorted_rows(
        sketches.estimate_lifetime_audience(daily_sketches), "approx_users"
    )
    assert approx_users == pytest.approx(num_events, rel=0.03)


def test_audience_estimate_ignores_duplicates_and_row_order(spark):
    def estimate_audience(people):
        activity = people.selectExpr(
            "0 AS post_id", "id AS person_id", "timestamp(0) AS event_ts"
        )
        daily_sketches = sketches.build_daily_audience_sketches(activity)
        return collect_sorted_rows(
            sketches.estimate_lifetime_audience(daily_sketches), "approx_users"
        )

    ordered_df = spark.range(50_000, numPartitions=1)
    assert estimate_audience(ordered_df) == estimate_audience(
        ordered_df.union(ordered_df).repartition(5)
    )
