"""Tests for active-post statistics: boundary conditions and custom snapshot schedules."""

from datetime import timedelta

import pytest

from tests.network import write_tables
from tests.support import assert_matches_sql, at, collect_sorted_rows, sample_dir
from threadmill.operators.post_stats import (
    SNAPSHOT_SCHEMA,
    SNAPSHOT_KEY,
    SnapshotSchedule,
)
from threadmill.plans import post_stats, post_stats_sql
from threadmill.plans.shared_sql import FEED_ACTIVITY, build_query
from threadmill.sources.filesystem import Location
from threadmill.sources.stored import KeyedTable


@pytest.mark.parametrize("minutes", [(15, 120, 60), (60, 60, 60), (30, 60, 180)])
def test_custom_snapshot_schedules_match_sql(spark, awkward_dir, minutes):
    schedule = SnapshotSchedule(*(timedelta(minutes=n) for n in minutes))
    stats = post_stats.active_post_stats(spark, awkward_dir, cadence=schedule)
    sql = build_query(FEED_ACTIVITY, post_stats_sql.snapshots("activity", *minutes))
    assert_matches_sql(stats, sql, awkward_dir)


def test_post_stays_active_exactly_twelve_hours_after_last_activity(spark, tmp_path):
    likes = [(1, at(0)), (2, at(0, seconds=-1e-6)), (3, at(11, 45))]
    feed = [(post_id, "l", 9, post_id, None, None, ts, ts) for post_id, ts in likes]
    stats = post_stats.active_post_stats(spark, write_tables(tmp_path, feed=feed))
    assert collect_sorted_rows(stats.filter(stats.window_end == at(12)), "post_id") == [
        (1,),
        (3,),
    ]


def test_repair_corrects_stored_table_and_is_idempotent(spark, awkward_dir, tmp_path):
    corrections = post_stats.repair_late_windows(spark, awkward_dir, tmp_path)
    assert set(collect_sorted_rows(corrections, "action")) == {("insert",), ("update",)}
    assert post_stats.repair_late_windows(spark, awkward_dir, tmp_path).isEmpty()
    table = KeyedTable(
        Location(spark, f"{tmp_path}/active_post_stats"), SNAPSHOT_SCHEMA, SNAPSHOT_KEY
    )
    assert_matches_sql(table.read(), post_stats_sql.ACTIVE_POST_STATS, awkward_dir)


def test_late_event_in_new_window_backfills_other_active_posts(spark, tmp_path):
    likes = [(1, at(0), at(0)), (2, at(11, 45), at(20))]
    feed = [
        (post_id, "l", 9, post_id, None, None, *timestamps)
        for post_id, *timestamps in likes
    ]
    corrections = post_stats.repair_late_windows(
        spark, write_tables(tmp_path, feed=feed)
    )
    assert collect_sorted_rows(corrections, "window_end", "post_id", "action") == [
        (at(12), 1, "insert"),
        (at(12), 2, "insert"),
    ]


def test_scan_pushes_down_activity_filter_and_prunes_columns(spark, capsys):
    post_stats.post_totals(spark, sample_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(event_type, [c,l])]" in plan
    assert "arrival_ts" not in plan and "delivery_id" not in plan
