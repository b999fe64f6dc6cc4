"""Recommendations are computed in small tasks, and results do not depend on the task count."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    JOBS,
    assert_matches_sql,
    collect_sorted_rows,
    get_reference_sql,
)
from threadmill import session
from threadmill.operators import recommend

COUNTS_PER_TASK, TASKS = 100, 3


def test_presence_tasks_shuffle_no_more_rows_than_they_read(large, monkeypatch):
    def spy_split_by(df, keys, num_tasks):
        if "window_end" in df.columns:
            partition_sizes.extend(
                collect_sorted_rows(df.groupBy(F.spark_partition_id()).count(), "count")
            )
        return session.split_by(df, keys, num_tasks)

    partition_sizes = []
    num_rows = TASKS * COUNTS_PER_TASK
    monkeypatch.setattr(recommend, "split_by", spy_split_by)
    counts = large.range(num_rows, numPartitions=TASKS).selectExpr(
        "timestamp_seconds(3600) AS window_end",
        "2 * id AS owner_id",
        "2 * id + 1 AS actor_id",
    )
    recent = recommend.RecentInteractions(
        counts, counts.select("window_end").distinct()
    )
    candidates = large.range(2 * num_rows).toDF("candidate_id")
    assert collect_sorted_rows(
        recent.present(candidates), "candidate_id"
    ) == collect_sorted_rows(candidates)
    assert partition_sizes == [(COUNTS_PER_TASK,)] * 2 * TASKS


@pytest.mark.parametrize(
    "name", ["recommendation_changes", "recommendation_report", "who_to_follow_online"]
)
def test_jobs_match_sql_when_split_into_many_tasks(
    large, awkward_dir, monkeypatch, name
):
    feed_bytes = (Path(awkward_dir) / "feed.parquet").stat().st_size
    monkeypatch.setattr(session, "TASK_BYTES", feed_bytes // TASKS)
    assert (
        assert_matches_sql(
            JOBS[name](large, awkward_dir), get_reference_sql(name), awkward_dir
        )
        > 0
    )
