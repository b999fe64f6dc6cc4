"""Audit the two streaming jobs by reconciling their published reports with batch results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators import report_audit
from threadmill.operators.activity import activity
from threadmill.operators.interactions import build_feed_interactions
from threadmill.operators.joins import union_all
from threadmill.operators.post_stats import SnapshotSchedule, active_post_stats
from threadmill.operators.recommend import RecentInteractions, Recommender
from threadmill.operators.report_audit import (
    POST_STATS_LAYOUT,
    RECOMMENDATIONS_LAYOUT,
    ReportLayout,
)
from threadmill.session import run_concurrently
from threadmill.sources import messages as codec
from threadmill.sources.output import Output
from threadmill.sources.scratch import materialize, scratch_scope
from threadmill.sources.topics import Topics
from threadmill.streaming.reports import POST_STATS_TOPIC, RECOMMENDATION_TOPIC


def audit_reports(
    output: Output,
    messages: DataFrame,
    results: Topics,
    recommender: Recommender,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Compare every published report with a batch recomputation from all event messages.

    Returns the number of equal, different, missing and extra entries per topic and window. All
    entries are equal if the streaming jobs dropped no late events. For each topic, writes parsed
    entries to ``published``, mismatched entries with both values to ``mismatches``, and malformed
    reports to ``quarantine``. The topics are not modified, and a rerun overwrites the output.
    """

    def audit_topic(topic: str, layout: ReportLayout, expected: DataFrame) -> DataFrame:
        entries, malformed = report_audit.parse_reports(
            results.read_reports(topic), layout
        )
        output.table(f"quarantine/{topic}", malformed)
        published = output.table(f"published/{topic}", entries)
        # Matching entries are only counted, so their values are not materialized.
        is_mismatch = F.col("verdict") != "equal"
        detail_cols = {
            name: F.when(is_mismatch, F.col(name))
            for name in (*layout.key, "published", "expected")
        }
        reconciled = materialize(
            report_audit.reconcile_entries(published, expected, layout).withColumns(
                detail_cols
            )
        )
        output.table(f"mismatches/{topic}", reconciled.filter(is_mismatch))
        return report_audit.count_verdicts(reconciled).select(
            F.lit(topic).alias("topic"), "*"
        )

    def audit_post_stats() -> DataFrame:
        expected = report_audit.to_report_precision(
            active_post_stats(activity(feed), cadence)
        )
        return audit_topic(POST_STATS_TOPIC, POST_STATS_LAYOUT, expected)

    def audit_recommendations() -> DataFrame:
        expected = recommender.rank(
            RecentInteractions.at_every_window(build_feed_interactions(feed))
        )
        return audit_topic(RECOMMENDATION_TOPIC, RECOMMENDATIONS_LAYOUT, expected)

    with scratch_scope():
        events = codec.get_decoded_events(codec.decode(messages))
        feed = materialize(events.withColumnRenamed("message_id", "delivery_id"))
        window_counts = union_all(
            run_concurrently(output.spark, audit_post_stats, audit_recommendations)
        )
        summary = output.table("windows", window_counts)
    output.report_counts()
    return summary
