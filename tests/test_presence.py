"""Presence detection scales its task count with network size and sorts only a subset of users."""

import pytest
from pyspark.sql import functions as F

from tests.network import write_tables
from tests.plans import collect_plan_metric
from tests.support import (
    JOBS,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    get_reference_sql,
)
from threadmill import session
from threadmill.functions.time import HOUR
from threadmill.operators import ranking, recommend
from threadmill.operators.windows import unpack_windows

ROWS, TASKS = 6000, 20


@pytest.mark.parametrize(
    "owner", ["id DIV 4", "if(id % 4 > 0, 7, id)"], ids=["even", "celebrity"]
)
def test_presence_detection_has_bounded_task_size(large, monkeypatch, owner):
    num_tasks = max(TASKS, large.sparkContext.defaultParallelism)
    monkeypatch.setattr(session, "TASK_BYTES", 2 * 8 * ROWS // num_tasks)
    counts = large.range(ROWS).selectExpr(
        "timestamp_seconds(id % 70 * 3600) AS window_end",
        f"{owner} AS owner_id",
        "id AS actor_id",
    )
    recent = recommend.RecentInteractions(
        counts, counts.select("window_end").distinct()
    )
    presence = recent.present(large.range(1, ROWS, 2).toDF("candidate_id"))
    participants = counts.select(
        "window_end", F.explode(F.array("owner_id", "actor_id")).alias("id")
    )
    assert collect_sorted_rows(presence) == collect_sorted_rows(
        participants.filter("id % 2 = 1").distinct()
    )
    assert presence.rdd.getNumPartitions() >= num_tasks


def test_online_window_packing_has_bounded_task_size(large, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 8 * ROWS // TASKS)
    presence = large.range(ROWS).selectExpr(
        "timestamp_seconds(id % 70 * 3600) AS window_end", "id DIV 3 AS candidate_id"
    )
    recent = recommend.RecentInteractions(
        presence, presence.select("window_end").distinct()
    )
    online = recent.online(presence)
    assert max(collect_plan_metric(online, "Exchange", "numPartitions")) >= TASKS
    assert collect_sorted_rows(unpack_windows(online, HOUR)) == collect_sorted_rows(
        recent.into_windows(presence).distinct()
    )


@pytest.mark.parametrize(
    "number", ["id", "xxhash64(id)", "if(id = 0, 0, id + 5000000000)"]
)
def test_prefilter_keeps_top_k_per_group_and_prunes_most_rows(large, number):
    df = large.range(30_000).selectExpr(
        "CASE WHEN id % 5000 = 4999 THEN -1 WHEN id > 29700 THEN -2 ELSE id % 3 END AS key",
        f"{number} AS number",
    )
    prefiltered = ranking.prefilter_top_k(df, ["key"], "number", 200)
    actual, expected = (
        ranking.top_k(input_df, ["key"], ["number"], 200)
        for input_df in (prefiltered, df)
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert prefiltered.count() < 3000


@pytest.mark.parametrize("size", [0, 3])
def test_prefilter_keeps_all_rows_when_input_is_too_small_to_sample(large, size):
    df = large.range(size).selectExpr("id % 2 AS key", "id")
    assert collect_sorted_rows(
        ranking.prefilter_top_k(df, ["key"], "id", 2)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "name",
    [
        "recommendation_backtest",
        "recommendation_changes",
        "recommendation_report",
        "who_to_follow_online",
    ],
)
def test_online_users_are_prefiltered_before_sorting_by_id(
    large, tmp_path, monkeypatch, name
):
    def spy_top_k(df, keys, order, k):
        if keys == ["window_end"]:
            sort_input_counts.append(df.count())
        return ranking.top_k(df, keys, order, k)

    sort_input_counts = []
    monkeypatch.setattr(recommend, "top_k", spy_top_k)
    likes = [(n, "l", n, 1, None, None, at(n % 3), at(n % 3)) for n in range(ROWS)]
    data_dir = write_tables(
        tmp_path,
        persons=[(n, n == 0) for n in range(ROWS)],
        knows=[(0, 1), (0, 3)],
        feed=[(ROWS, "p", 99, 1, None, None, at(-1), at(-1)), *likes],
    )
    assert_matches_sql(JOBS[name](large, data_dir), get_reference_sql(name), data_dir)
    assert 0 < sum(sort_input_counts) < ROWS / 4
