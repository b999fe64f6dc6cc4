"""Jobs that compute post activity statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.lateness import ALLOWED_LATENESS, LatenessPolicy
from threadmill.functions.time import HALF_HOUR, HOUR, window_bounds
from threadmill.operators import post_stats, post_trends, reports
from threadmill.operators.activity import activity, first_posts
from threadmill.operators.cleaning import expand_blacklist
from threadmill.operators.joins import semi_join, salted_join
from threadmill.operators.post_stats import (
    EXPIRY,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_KEY,
    TOTAL_COLUMNS,
    SnapshotSchedule,
)
from threadmill.plans.steps import (
    read_export,
    scan_cleaned_events,
    scan_files,
    write_clean_export,
)
from threadmill.session import cached
from threadmill.sources.output import COMPACT_CODEC, Output
from threadmill.sources.scratch import materialize, materialize_for_size_estimate
from threadmill.sources.stored import BatchTable, KeyedTable
from threadmill.sources.tables import read_table
from threadmill.sources.text_files import BLACKLIST
from threadmill.sources.topics import write_reports


def _load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity(read_table(spark, data_dir, "feed"))


def _write_stats(
    output: Output, events: DataFrame, cadence: SnapshotSchedule
) -> DataFrame:
    stats = post_stats.active_post_stats(activity(events), cadence)
    stored_stats = output.daily_table("active_post_stats", stats, "window_start")
    output.report_counts()
    return stored_stats


def active_post_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Snapshot lifetime totals every 30 minutes for each post active in the last 12 hours.

    Expired posts are omitted from snapshots but retain their full history if they become active
    again. Windows with no activity produce no rows.
    """
    return _write_stats(
        Output(spark, output_dir), read_table(spark, data_dir, "feed"), cadence
    )


def export_to_active_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Backfill the active-post statistics from a raw export, storing the cleaned events too."""
    output = Output(spark, output_dir)
    return _write_stats(
        output, write_clean_export(output, read_export(spark, data_dir)), cadence
    )


def files_to_active_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Compute the active-post statistics directly from cleaned files, bypassing topics."""
    output = Output(spark, output_dir)
    return _write_stats(output, scan_cleaned_events(output, data_dir), cadence)


def post_stats_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Write the active-post statistics as one text report per window, and return the lines."""
    output = Output(spark, output_dir)
    stats = active_post_stats(spark, data_dir, output.folder.path, cadence=cadence)
    with cached(reports.sort_for_report(stats)) as sorted_stats:
        rendered = reports.format_post_stats_lines(sorted_stats, in_order=True)
        lines = output.table("report_lines", rendered, compression=COMPACT_CODEC)
        pages = reports.paginate(rendered, in_order=True)
        output.store("reports", lambda path: write_reports(pages, path, in_order=True))
    return lines


def repair_late_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Apply late-arriving events to the stored live statistics and return the corrections.

    The ``active_post_stats`` table is created from on-time events if it does not exist.
    Only missing or incorrect rows are upserted, so the repair is idempotent.
    """
    output = Output(spark, output_dir)
    events = _load_activity(spark, data_dir)
    is_late = LatenessPolicy(cadence.every, disorder).missed()
    stats_table = KeyedTable(
        output.folder / "active_post_stats", SNAPSHOT_SCHEMA, SNAPSHOT_KEY
    )
    stats_table.create(
        lambda: post_stats.active_post_stats(events.filter(~is_late), cadence)
    )
    visits = post_stats.to_visits(events, cadence.every)
    corrections = post_stats.corrections(
        stats_table.read(), visits, events.filter(is_late), cadence
    )
    corrections = output.table("corrections", corrections)
    stats_table.upsert(corrections)
    output.report_counts()
    return corrections


def restate_stats_after_bans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Retract newly banned reply trees from the stored statistics and return the change log.

    The ``active_post_stats`` table is created from the cleaned export if it does not exist.
    ``restatements`` serves as a write-ahead log, so the next run completes an interrupted one.
    The result is the full log, including changes from earlier runs.
    """
    output = Output(spark, output_dir)
    events = activity(write_clean_export(output, read_export(spark, data_dir)))
    stats_table = KeyedTable(
        output.folder / "active_post_stats", SNAPSHOT_SCHEMA, SNAPSHOT_KEY
    )
    stats_table.create(lambda: post_stats.active_post_stats(events, cadence))
    bans = scan_files(output, data_dir, BLACKLIST)
    comments = events.filter("event_type = 'c'")
    banned_ids = materialize_for_size_estimate(
        expand_blacklist(comments, bans).select("comment_id")
    )
    log = BatchTable(
        output.folder / "restatements", f"{SNAPSHOT_SCHEMA}, action string"
    )

    def compute_changes() -> DataFrame:
        remaining_events = salted_join(events, banned_ids, ["comment_id"], "left_anti")
        visits = materialize(post_stats.to_visits(remaining_events, cadence.every))
        return post_stats.compute_retractions(
            stats_table.read(), visits, semi_join(comments, banned_ids), cadence
        )

    def apply_changes(changes: DataFrame, version: int) -> None:
        stats_table.change(changes, changes.action == "delete", version)

    stats_table.apply_logged(log, compute_changes, apply_changes)
    output.report_counts(restated=log.read([stats_table.version()]).count())
    return log.read()


def post_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime comment, reply, like and unique-user counts and last activity per post."""
    return post_stats.post_totals(_load_activity(spark, data_dir))


def running_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's running totals and unique users as of every comment, reply and like."""
    return post_stats.compute_running_totals(_load_activity(spark, data_dir))


def post_window_totals(
    spark: SparkSession, data_dir: str, *, every: timedelta = HALF_HOUR
) -> DataFrame:
    """Return one row per post and window (default: 30 minutes) in which its totals changed."""
    totals = post_stats.with_superseded_ts(
        post_stats.compute_window_totals(_load_activity(spark, data_dir), every)
    )
    return totals.select(
        *window_bounds(every),
        "post_id",
        *TOTAL_COLUMNS,
        "last_activity_ts",
        "superseded_ts",
    )


def active_posts_now(
    spark: SparkSession,
    data_dir: str,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Return the currently active posts with their authors and lifetime totals."""
    feed = read_table(spark, data_dir, "feed")
    return post_stats.get_current_active_posts(
        activity(feed), first_posts(feed), cadence
    )


def active_post_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Count active, updated, new and reactivated posts per window (default: 30 minutes)."""
    return post_stats.active_post_counts(_load_activity(spark, data_dir), cadence)


def trending_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: timedelta = EXPIRY,
    every: timedelta = HOUR,
    k: int = 10,
) -> DataFrame:
    """Rank the top ``k`` posts by unique users per sliding window (default: 12 hours, hourly)."""
    return post_trends.rank_trending_posts(
        _load_activity(spark, data_dir), horizon, every, k
    )


def post_activity_spells(
    spark: SparkSession, data_dir: str, *, gap: timedelta = EXPIRY
) -> DataFrame:
    """Sessionize each post's activity, splitting on inactivity over ``gap`` (default: 12 hours)."""
    return post_trends.sessionize_activity(_load_activity(spark, data_dir), gap)


def post_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's time to first comment, time to first like and median response time."""
    feed = read_table(spark, data_dir, "feed")
    return post_trends.compute_response_times(first_posts(feed), activity(feed))
