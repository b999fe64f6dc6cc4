"""Streaming jobs that replay historical data.

Each job replays its input table in micro-batches of about ``batch_bytes``, stops at the end of the
input and returns its output table. Restarting with the same ``output_dir`` resumes the job.
To use a live source, pass the stream to the corresponding function in :mod:`threadmill.streaming`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.lateness import ALLOWED_LATENESS, LatenessPolicy
from threadmill.functions.scoring import Weights
from threadmill.functions.time import HOUR
from threadmill.operators.joins import union_all
from threadmill.operators.post_stats import SnapshotSchedule
from threadmill.operators.ranking import with_row_number
from threadmill.operators.recommend import HORIZON, LIST_LENGTH, Audience, Recommender
from threadmill.operators.reports import paginate, concat_pages
from threadmill.plans.cleaning import clean_export_files
from threadmill.plans.ingest import publish_events
from threadmill.plans.steps import read_profiles, read_target_audience, scan_roster
from threadmill.session import run_concurrently, get_fixed_partitions, overridden
from threadmill.sources.backlog import BATCH_BYTES
from threadmill.sources.filesystem import Location
from threadmill.sources.messages import EVENT_TOPICS
from threadmill.sources.output import COMPACT_CODEC, Output
from threadmill.sources.stored import BatchTable, KeyedTable
from threadmill.sources.tables import read_table
from threadmill.sources.topics import FolderTopics, Topics, set_ordered_mtimes
from threadmill.streaming import (
    cleaning,
    clock,
    corrections,
    ingest,
    interactions,
    post_stats,
    recommend,
    reports,
)
from threadmill.streaming.job import LiveJob, SinkTable
from threadmill.streaming.topic_clock import Clock
from threadmill.streaming.topic_feed import PROGRESS_SCHEMA
from threadmill.streaming.topic_windows import topic_windows

# The stored message table merges all topics into a single arrival order.
REPLAY_CLOCK = Clock(merged=True)


class _ReplayJob(LiveJob):
    """A streaming job that uses stored tables as its sources."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        batch_bytes: int,
    ):
        super().__init__(Output(spark, output_dir), batch_bytes=batch_bytes)
        self._data_dir = data_dir
        self.topics = FolderTopics(self.folder / "topics")

    def feed(self) -> DataFrame:
        return self._arrivals("feed", "delivery_id")

    def messages(self) -> DataFrame:
        return self._arrivals("topic_messages", "message_id")

    def messages_in_rounds(self, rounds: int) -> DataFrame:
        """Split each topic across ``rounds`` micro-batches, the last marking end of input."""
        if rounds < 1:
            raise ValueError(f"rounds must be positive, got {rounds}")
        is_event_topic = F.col("topic").isin(*EVENT_TOPICS.values())
        messages = self._read("topic_messages").filter(is_event_topic)
        files_per_round = get_fixed_partitions(self.spark)
        queue = BatchTable(self.folder / "backlog/topic_messages", messages.schema)

        def write_rounds(path: str) -> None:
            topic_counts = chain.from_iterable(
                messages.groupBy("topic").count().collect()
            )
            count_by_topic = F.create_map(*map(F.lit, topic_counts)).cast(
                "map<string, long>"
            )
            position = F.col("rank") - 1
            round_idx = F.floor(
                position / F.ceil(count_by_topic[F.col("topic")] / rounds)
            )
            ranked_df = with_row_number(
                messages, ["topic"], ["arrival_ts", "message_id"]
            )
            assigned_df = ranked_df.withColumn(
                "id", round_idx * files_per_round + position % files_per_round
            )
            # Add a heartbeat to each file so that every round has the same number of files.
            # Heartbeats are blank except for the last, which marks the end of input.
            end_ts = F.when(
                F.col("id") == rounds * files_per_round - 1, F.expr(clock.END_OF_INPUT)
            )
            heartbeats = self.spark.range(rounds * files_per_round).withColumn(
                "arrival_ts", end_ts
            )
            df = union_all([assigned_df, heartbeats])
            partitioned_df = df.repartitionById(
                rounds * files_per_round, F.col("id").cast("int")
            )
            partitioned_df.select(messages.columns).write.option(
                "maxRecordsPerFile", 0
            ).parquet(path)
            set_ordered_mtimes(Location(self.spark, path))

        queue.commit(0, write_rounds)
        return queue.stream(maxFilesPerTrigger=files_per_round)

    def export(self, name: str) -> DataFrame:
        df = self._read(name).drop("location_ip", "body_text", "tags")
        return self._in_order(name, df, "created_ts")

    def recommender(self, weights: Weights, k: int) -> Recommender:
        return Recommender(read_target_audience(self.spark, self._data_dir), weights, k)

    def result(self, table: BatchTable | KeyedTable | SinkTable) -> DataFrame:
        self.run()
        return table.read()

    def _arrivals(self, name: str, id_column: str) -> DataFrame:
        end_marker = self.spark.range(1).select(
            F.expr(clock.END_OF_INPUT).alias("arrival_ts")
        )
        return self._in_order(
            name, union_all([self._read(name), end_marker]), "arrival_ts", id_column
        )

    def _in_order(self, name: str, df: DataFrame, *order_by: str) -> DataFrame:
        backlog = self.backlog(name, df.schema, order_by)
        backlog.add(df, 0)
        return backlog.stream()

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)


def decode_topic_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Parse JSON messages from the three topics into typed events and quarantine invalid ones."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    events = job.result(ingest.decode_messages(job, job.messages()))
    return events.withColumnRenamed("delivery_id", "message_id")


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate redelivered events and count the dropped duplicates."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(ingest.drop_redeliveries(job, job.feed()))


def stream_late_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deadline: LatenessPolicy = LatenessPolicy(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Store events that arrive after their window has closed so they can be replayed."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    late_events = job.result(clock.store_late_rows(job, job.feed(), deadline))
    return late_events.drop("person_id", "comment_id", "reply_to_comment_id")


def stream_idle_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deadline: LatenessPolicy = LatenessPolicy(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count on-time and late events per topic and 30-minute window, including idle topics."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(topic_windows(job, job.messages(), deadline, REPLAY_CLOCK))


def stream_resolve_roots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Resolve each comment's root post, buffering replies until their ancestors arrive."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(cleaning.resolve_roots(job, job.export("post_comments")))


def stream_valid_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate the like stream against the post stream."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(
        cleaning.validate_likes(job, job.export("post_likes"), job.export("posts"))
    )


def stream_post_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deadline: LatenessPolicy = LatenessPolicy(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate activity per post and 30-minute window, emitting once when the window closes."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(post_stats.post_windows(job, job.feed(), deadline))


def stream_post_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of running totals and exact distinct user counts per post."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(post_stats.post_totals(job, job.feed()))


def stream_active_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit a snapshot of active posts every 30 minutes, using only on-time events."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(post_stats.active_posts(job, job.feed(), cadence, disorder))


def repair_live_active_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``stream_active_posts`` to completion, then backfill its output with the late events."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    job.result(post_stats.active_posts(job, job.feed(), cadence, disorder))
    return corrections.repair_active_posts(job.output, cadence)


def stream_late_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the active posts table, applying corrections as late events arrive."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    with overridden(spark, {"spark.sql.parquet.compression.codec": COMPACT_CODEC}):
        return job.result(
            corrections.corrected_active_posts(job, job.feed(), cadence, disorder)
        )


def stream_active_post_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = BATCH_BYTES,
    topics: Topics | None = None,
) -> DataFrame:
    """Run the statistics job end to end, from JSON messages to a text report every 30 minutes."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    source_and_sink = job.messages(), topics or job.topics
    return job.result(
        reports.active_post_reports(
            job, *source_and_sink, cadence, disorder, REPLAY_CLOCK
        )
    )


def stream_slowest_topic_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    idle_timeout: timedelta = timedelta(0),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Close each 30-minute statistics window only when the slowest topic's watermark passes it.

    The comment and like topics each track their own maximum event time, so lag alone drops no
    events. ``closed_ts`` is the arrival time of the event that closed the window, or null if it
    closed at end of input. A topic idle for a non-zero ``idle_timeout`` no longer holds back the
    watermark.
    """
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    clock_policy = Clock(by_events=True, idle_timeout=idle_timeout, merged=True)
    return job.result(
        reports.topic_post_stats(job, job.messages(), cadence, disorder, clock_policy)
    )


def stream_backlog_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: SnapshotSchedule = SnapshotSchedule(),
    disorder: timedelta = ALLOWED_LATENESS,
    rounds: int = 10,
    topics: Topics | None = None,
) -> DataFrame:
    """Process the backlog in micro-batches, publishing reports and logging row counts per topic.

    Each of the ``rounds`` reads an equal fraction of every topic, closes the windows that the
    slowest topic has passed, and publishes their reports before decoding more messages. Returns
    the cumulative totals after each round.
    """
    job = _ReplayJob(spark, data_dir, output_dir, BATCH_BYTES)
    source_and_sink = job.messages_in_rounds(rounds), topics or job.topics
    reports.active_post_reports(
        job, *source_and_sink, cadence, disorder, Clock(by_events=True)
    )
    return job.result(BatchTable(job.folder / "progress", PROGRESS_SCHEMA))


def approx_online_people(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: timedelta = HORIZON,
    deadline: LatenessPolicy = LatenessPolicy(HOUR),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Estimate distinct active users per four-hour sliding window, using bounded memory."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(
        post_stats.estimate_online_people(job, job.feed(), horizon, deadline)
    )


def stream_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join each comment, reply or like to its parent's author, buffering it with no timeout."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(interactions.match_interactions(job, job.feed()))


def stream_interactions_retained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retention: timedelta = timedelta(hours=12),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join activity to parent authors, with state bounded by ``retention`` (default 12 hours)."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(interactions.match_within(job, job.feed(), retention))


def stream_hourly_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deadline: LatenessPolicy = LatenessPolicy(HOUR),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit interaction counts per author and actor when each hourly window closes."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(interactions.windowed_counts(job, job.feed(), deadline))


def stream_sliding_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: timedelta = HORIZON,
    deadline: LatenessPolicy = LatenessPolicy(HOUR),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit interaction counts per user pair over a four-hour window that slides hourly."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    return job.result(interactions.sliding_pairs(job, job.feed(), horizon, deadline))


def stream_who_to_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
    deadline: LatenessPolicy = LatenessPolicy(HOUR),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit hourly recommendations and store each target's latest list for serving."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    recommender = job.recommender(weights, k)
    return job.result(
        recommend.recommend(job, job.feed(), recommender, horizon, deadline)
    )


def stream_roster_who_to_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
    deadline: LatenessPolicy = LatenessPolicy(HOUR),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit hourly recommendations for the large set of targets listed in the roster files.

    The profiles are indexed once, and each micro-batch only probes that index.
    """
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    audience = Audience(
        *scan_roster(job.output, data_dir), read_profiles(spark, data_dir)
    )
    recommender = Recommender(audience, weights, k)
    return job.result(
        recommend.recommend(job, job.feed(), recommender, horizon, deadline)
    )


def stream_follow_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
    disorder: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = BATCH_BYTES,
    topics: Topics | None = None,
) -> DataFrame:
    """Run the recommendation job end to end, from JSON messages to an hourly text report."""
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    recommender = job.recommender(weights, k)
    source_and_sink = (job.messages(), topics or job.topics)
    report_table = reports.follow_reports(
        job, *source_and_sink, recommender, horizon, disorder, REPLAY_CLOCK
    )
    return job.result(report_table)


def stream_learned_who_to_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
    deadline: LatenessPolicy = LatenessPolicy(HOUR),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Continuously retrain the weights and emit hourly recommendations from the latest model.

    The model is initialized with ``weights``. The output has the same columns as
    ``stream_who_to_follow``, with ``score`` computed from the learned weights.
    """
    job = _ReplayJob(spark, data_dir, output_dir, batch_bytes)
    recommender = job.recommender(weights, k)
    recommendations = recommend.recommend_and_learn(
        job, job.feed(), recommender, horizon, deadline
    )
    return job.result(recommendations)


def export_to_result_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean raw export files, publish their events, and send both reports from those topics.

    Each stage writes its output and counts to its own subfolder. Topics are read in micro-batches
    of about ``batch_bytes``. Arrival time equals event time, and all remaining windows close at
    end of input. Returns the messages published to the two result topics.
    """
    output = Output(spark, output_dir)
    folder = output.folder
    cleaned_dir = (folder / "clean").path
    topics = FolderTopics(folder / "topics")
    clean_export_files(spark, data_dir, cleaned_dir)
    publish_events(spark, cleaned_dir, (folder / "publish").path, topics=topics)

    def run_report_job(
        name: str, setup_fn: Callable[..., BatchTable], *args: Recommender
    ) -> DataFrame:
        job = LiveJob(Output(spark, (folder / name).path), batch_bytes=batch_bytes)
        events = topics.subscribe(EVENT_TOPICS.values(), batch_bytes)
        report_table = setup_fn(
            job, events, topics, *args, clock=Clock(by_events=True, end_of_input=True)
        )
        job.run()
        output.counts |= {
            f"{name}/{metric}": count for metric, count in job.figures().items()
        }
        return report_table.read()

    def run_recommendation_job() -> DataFrame:
        recommender = Recommender(read_target_audience(spark, data_dir))
        return run_report_job("follow", reports.follow_reports, recommender)

    stats_lines, recommendation_reports = run_concurrently(
        spark,
        lambda: run_report_job("statistics", reports.active_post_reports),
        run_recommendation_job,
    )
    counts = output.counts
    total_sent = counts["statistics/sent"] + counts["follow/sent"]
    output.report_counts(events=counts["statistics/events"], sent=total_sent)
    reports_by_topic = {
        reports.POST_STATS_TOPIC: concat_pages(paginate(stats_lines)),
        reports.RECOMMENDATION_TOPIC: recommendation_reports,
    }
    messages = union_all(
        df.withColumn("topic", F.lit(topic)) for topic, df in reports_by_topic.items()
    )
    numbered_df = with_row_number(messages, ["topic"], ["window_end"], "message_no")
    return numbered_df.selectExpr(
        "topic", "message_no", "window_end", "report AS payload"
    )
