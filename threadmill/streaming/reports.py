"""End-to-end streaming jobs that turn JSON messages into statistics and published text reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.lateness import ALLOWED_LATENESS, LatenessPolicy
from threadmill.functions.time import HOUR
from threadmill.operators import reports
from threadmill.operators.joins import salted_join
from threadmill.operators.post_stats import SNAPSHOT_SCHEMA, SnapshotSchedule
from threadmill.operators.recommend import HORIZON, Recommender
from threadmill.session import cached
from threadmill.sources.stored import BatchTable
from threadmill.sources.topics import Topics
from threadmill.streaming.job import LiveJob
from threadmill.streaming.post_stats import active_posts
from threadmill.streaming.recommend import recommend
from threadmill.streaming.topic_clock import Clock
from threadmill.streaming.topic_feed import ACTIVITY_TYPES, TopicFeed

# Output topics that report consumers subscribe to.
POST_STATS_TOPIC = "resultStream1"
RECOMMENDATION_TOPIC = "resultStream2"

REPORT_LINE_SCHEMA = "window_end timestamp, line_no long, line_text string"
REPORT_TEXT_SCHEMA = "window_end timestamp, report string"


def topic_post_stats(
    job: LiveJob,
    messages: DataFrame,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    clock: Clock = Clock(),
) -> BatchTable:
    """Append each closed window's active posts to ``post_stats``, with the window's close time."""
    feed = TopicFeed(
        job, messages, clock, LatenessPolicy(cadence.every, disorder), ACTIVITY_TYPES
    )
    table = BatchTable(
        job.folder / "post_stats", f"{SNAPSHOT_SCHEMA}, closed_ts timestamp"
    )

    def write_snapshots(snapshots_df: DataFrame, batch_id: int) -> None:
        close_times_df = feed.closing_times(
            snapshots_df.select("window_end").distinct()
        )
        table.append(
            salted_join(snapshots_df, close_times_df, ["window_end"]), batch_id
        )

    active_posts(job, feed.stream(), cadence, disorder, then=write_snapshots)
    return table


def active_post_reports(
    job: LiveJob,
    messages: DataFrame,
    results: Topics,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    clock: Clock = Clock(),
) -> BatchTable:
    """Publish a report of the active posts for each closed window, and store its lines."""
    lines_table = BatchTable(job.folder / "report_lines", REPORT_LINE_SCHEMA)
    accumulator = job.tally("reports", "sent")
    header_count = F.count_if(F.col("line_no") == 0)

    def publish_batch(snapshots_df: DataFrame, batch_id: int) -> None:
        with cached(reports.sort_for_report(snapshots_df)) as sorted_df:
            lines_df = reports.format_post_stats_lines(sorted_df, in_order=True)
            counts = lines_table.append_observed(lines_df, batch_id, sent=header_count)
            pages_df = reports.paginate(lines_df, in_order=True)
            results.publish_reports(POST_STATS_TOPIC, pages_df, batch_id, True)
        accumulator.add(batch_id, counts)

    feed = TopicFeed(
        job, messages, clock, LatenessPolicy(cadence.every, disorder), ACTIVITY_TYPES
    )
    active_posts(job, feed.stream(), cadence, disorder, then=publish_batch)
    return lines_table


def follow_reports(
    job: LiveJob,
    messages: DataFrame,
    results: Topics,
    recommender: Recommender,
    horizon: timedelta = HORIZON,
    disorder: timedelta = ALLOWED_LATENESS,
    clock: Clock = Clock(),
) -> BatchTable:
    """Publish a recommendation report for each closed hourly window, and store its text."""
    reports_table = BatchTable(job.folder / "report_texts", REPORT_TEXT_SCHEMA)
    accumulator = job.tally("reports", "sent")
    lateness_policy = LatenessPolicy(HOUR, disorder)

    def publish_batch(recommendations_df: DataFrame, batch_id: int) -> None:
        reports_df = reports.format_recommendation_reports(recommendations_df)
        if (
            counts := reports_table.append_observed(
                reports_df, batch_id, sent=F.count("*")
            )
        )["sent"]:
            pages_df = reports.to_single_pages(reports_table.read([batch_id]))
            results.publish_reports(RECOMMENDATION_TOPIC, pages_df, batch_id)
            accumulator.add(batch_id, counts)

    feed_df = TopicFeed(job, messages, clock, lateness_policy).stream()
    recommend(job, feed_df, recommender, horizon, lateness_policy, then=publish_batch)
    return reports_table
