"""Jobs that ingest files and messages, publish events and run data quality checks."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.lateness import ALLOWED_LATENESS
from threadmill.functions.time import HOUR
from threadmill.operators import history
from threadmill.operators.interactions import count_integrity_issues
from threadmill.plans.steps import scan_cleaned_events, scan_files
from threadmill.session import cached, run_concurrently
from threadmill.sources import messages, text_files
from threadmill.sources.ledger import PublishLedger
from threadmill.sources.output import Output
from threadmill.sources.scratch import ScratchTable
from threadmill.sources.stored import BatchTable, KeyedTable
from threadmill.sources.tables import read_table
from threadmill.sources.text_files import LOAD_LAYOUTS, FileLayout
from threadmill.sources.topics import FolderTopics, Topics


def _scan_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None, layout: FileLayout
) -> DataFrame:
    output = Output(spark, output_dir)
    valid_rows = scan_files(output, data_dir, layout)
    output.report_counts()
    return valid_rows.select(layout.columns)


def scan_post_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw post files, whose column order varies, and quarantine malformed lines."""
    return _scan_with_quarantine(spark, data_dir, output_dir, text_files.POST_EXPORT)


def scan_comment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw comment files, whose column order varies, and quarantine malformed lines."""
    return _scan_with_quarantine(spark, data_dir, output_dir, text_files.COMMENT_EXPORT)


def scan_like_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw like files by position, add epoch milliseconds and quarantine malformed lines."""
    likes = _scan_with_quarantine(spark, data_dir, output_dir, text_files.LIKE_EXPORT)
    return likes.withColumn("created_ms", F.unix_millis("created_ts"))


def scan_blacklist_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the moderators' blacklist files and count the entries for each banned comment ID."""
    bans = _scan_with_quarantine(spark, data_dir, output_dir, text_files.BLACKLIST)
    return bans.groupBy("comment_id").agg(F.count("*").alias("times_listed"))


def scan_cleaned_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read cleaned post, comment and like files as typed events, without going through topics."""
    output = Output(spark, output_dir)
    events = scan_cleaned_events(output, data_dir)
    output.report_counts()
    return events


def _publish_new_lines(
    output: Output, data_dir: str, topics: Topics, event_type: str
) -> int:
    """Publish one event type's unpublished lines and return the cumulative message count.

    Each run first claims the new lines as a batch, then commits the batch once it is published.
    """
    layout = LOAD_LAYOUTS[event_type]
    topic = messages.EVENT_TOPICS[event_type]
    ledger = PublishLedger(output.folder / "ledger" / topic)
    commit_log = BatchTable(output.folder / "published" / topic, "count long")

    def publish_batch(batch_id: int) -> None:
        batch = ledger.claims.read([batch_id])
        if not batch.isEmpty():
            topics.publish(topic, batch, batch_id)
        commit_log.append(batch.groupBy().count(), batch_id)

    if commit_log.next_id() < ledger.claims.next_id():
        publish_batch(commit_log.next_id())
    with cached(text_files.read_files(output.spark, data_dir, layout)) as parsed:
        output.table(f"quarantine/{layout.folder}", text_files.rejected(parsed))
        batch_id = ledger.claim(
            messages.encode(text_files.filter_valid_lines(parsed), event_type)
        )
    publish_batch(batch_id)
    return commit_log.read().select(F.sum("count")).first()[0]


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Topics | None = None,
) -> DataFrame:
    """Publish each line of the cleaned files as a JSON message to its event type's topic.

    Defaults to a file broker under ``topics`` in the output directory. Publishing is idempotent
    regardless of file name: a rerun completes any interrupted batch, then publishes only new lines
    and additional occurrences of previously seen lines. Returns all messages now on the topics.
    """
    output = Output(spark, output_dir)
    if (output.folder / "claimed").exists():
        raise ValueError(
            f"{output.folder.path} predates the ledger; its lines would be sent again"
        )
    topics = topics or FolderTopics(output.folder / "topics")
    topic_names = messages.EVENT_TOPICS
    tasks = (
        partial(_publish_new_lines, output, data_dir, topics, event_type)
        for event_type in topic_names
    )
    output.report(
        "row_counts",
        dict(zip(topic_names.values(), run_concurrently(spark, *tasks), strict=True)),
    )
    return topics.read(topic_names.values()).select("topic", "payload")


def topic_health(
    spark: SparkSession,
    data_dir: str,
    *,
    every: timedelta = HOUR,
    disorder: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count received, undecodable and late messages per topic and window (hourly by default)."""
    decoded = messages.decode(read_table(spark, data_dir, "topic_messages"))
    return messages.compute_topic_health(decoded, every, disorder)


def merge_messages_into_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert topic messages into the stored event history, deduplicating redelivered events.

    The ``events`` table is created from the feed on the first run. ``merged_messages`` serves as a
    write-ahead log, so no message is double-counted or lost if a run is interrupted.
    """
    output = Output(spark, output_dir)
    feed_events = history.deduplicate_events(read_table(spark, data_dir, "feed"))
    events_table = KeyedTable(
        output.folder / "events", feed_events.schema, history.EVENT_KEY
    )
    events_table.create(lambda: feed_events)

    def upsert_batch(deliveries: DataFrame, version: int) -> None:
        upserts = ScratchTable(
            history.compute_history_upserts(events_table.read(), deliveries),
            inserted=F.count_if("is_new"),
            updated=F.count_if(~F.col("is_new")),
        )
        events_table.upsert(upserts.rows, version)
        for metric, row_count in upserts.metrics.items():
            output.counts[metric] = output.counts.get(metric, 0) + row_count

    with cached(
        messages.decode(read_table(spark, data_dir, "topic_messages"))
    ) as decoded:
        output.table("quarantine/messages", messages.get_rejected_messages(decoded))
        incoming = messages.get_decoded_events(decoded)
        log = BatchTable(output.folder / "merged_messages", incoming.schema)
        events_table.apply_logged(
            log,
            lambda: incoming.join(log.read(), "message_id", "left_anti"),
            upsert_batch,
        )
    output.report_counts()
    return events_table.read()


def feed_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, orphans, invalid timestamps and root mismatches per day and event type."""
    return count_integrity_issues(read_table(spark, data_dir, "feed"))
