"""Consume topics in micro-batches: decode messages, advance the job clock, and track row counts."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.lateness import LatenessPolicy
from threadmill.functions.time import (
    timestamp_from_micros,
    shift_timestamp,
    window_start,
)
from threadmill.operators.joins import union_all
from threadmill.operators.ranking import running_max, running_min
from threadmill.session import run_concurrently
from threadmill.sources import messages as codec
from threadmill.sources.messages import EVENT_TOPICS, PARTITION_COLUMN
from threadmill.sources.scratch import ScratchTable, materialize
from threadmill.sources.stored import BatchTable
from threadmill.sources.tables import SCHEMAS
from threadmill.streaming.clock import END_MICROS
from threadmill.streaming.job import LiveJob
from threadmill.streaming.topic_clock import Clock, TopicTimestamps

ACTIVITY_TYPES = ("c", "l")
# Extends the feed schema with the job clock at arrival (clock_ts), the actual arrival time
# (received_ts) and, for heartbeats, the previous job clock value (since_ts).
TIMED_EVENT_SCHEMA = (
    f"{SCHEMAS['feed']}, clock_ts timestamp, received_ts timestamp, since_ts timestamp"
)
# Maps each per-topic metric to its column in the progress table.
METRIC_COLUMNS = {
    "read": "messages_read",
    "rejected": "rejected",
    "late": "late_events",
    "counted": "counted_events",
}
PROGRESS_SCHEMA = (
    f"round_no long, topic string, {', '.join(f'{name} long' for name in METRIC_COLUMNS.values())}, "
    "clock_ts timestamp, reports_sent long"
)
# Maps each high-water mark, tracked per topic and partition, to its source column.
TIMESTAMP_COLUMNS = {"newest": "event_ts", "heard": "arrival_ts"}
# Batch ID of the end-of-input marker, which must sort after every message batch.
END_BATCH_ID = 9_999_999_999


def _build_batch_metrics() -> dict[str, Column]:
    """Build the metric expressions to observe on each micro-batch of decoded messages."""
    metric_exprs = {
        "first": "unix_micros(min(if(reason IS NULL OR message_id IS NULL, arrival_ts, NULL)))",
        "heartbeat": "unix_micros(max(if(message_id IS NULL, arrival_ts, NULL)))",
        "events": "count_if(reason IS NULL)",
        "quarantine/messages": "count_if(reason IS NOT NULL AND message_id IS NOT NULL)",
    }
    for topic in EVENT_TOPICS.values():
        in_topic = f"topic = '{topic}'"
        is_accepted = f"topic = '{topic}' AND reason IS NULL"
        metric_exprs[f"read/{topic}"] = f"count_if({in_topic})"
        metric_exprs[f"rejected/{topic}"] = (
            f"count_if({in_topic} AND reason IS NOT NULL)"
        )
        for mark, column in TIMESTAMP_COLUMNS.items():
            metric_exprs[f"{mark}/{topic}"] = (
                f"unix_micros(max(if({is_accepted}, {column}, NULL)))"
            )
    return {name: F.zeroifnull(F.expr(expr)) for name, expr in metric_exprs.items()}


def _collect_partition_metrics(decoded_df: DataFrame) -> dict[str, int]:
    """Collect per-partition message counts and max timestamps, keyed like ``heard/likeStream/3``."""
    timestamp_aggs = (
        F.expr(
            f"zeroifnull(unix_micros(max(if(reason IS NULL, {column}, NULL)))) AS {mark}"
        )
        for mark, column in TIMESTAMP_COLUMNS.items()
    )
    by_partition = decoded_df.filter(F.isnotnull(PARTITION_COLUMN)).groupBy(
        "topic", PARTITION_COLUMN
    )
    return {
        f"{name}/{row.topic}/{row[PARTITION_COLUMN]}": row[name]
        for row in by_partition.agg(
            F.count("*").alias("read"), *timestamp_aggs
        ).collect()
        for name in ("read", *TIMESTAMP_COLUMNS)
    }


def _get_partition_timestamps(
    topics: Iterable[str], marks: Mapping[str, int], metrics: Mapping[str, int]
) -> list[TopicTimestamps]:
    """Return timestamps for each known partition, or for the whole topic if it has none."""

    def get_source_keys(topic: str) -> list[str]:
        partition_keys = (name for name in marks if name.startswith(f"heard/{topic}/"))
        return [name.removeprefix("heard/") for name in partition_keys] or [topic]

    return [
        TopicTimestamps(
            *(marks[f"{mark}/{key}"] for mark in TIMESTAMP_COLUMNS),
            bool(metrics.get(f"read/{key}")),
        )
        for topic in topics
        for key in get_source_keys(topic)
    ]


class TopicFeed:
    """Event stream decoded from ``messages``, with a clock that waits for the ``awaited`` event types.

    The source controls the micro-batch size. Each batch passes through all stages of the job before
    the next is decoded, and the cumulative totals are then appended to ``progress``. Messages that
    fail to decode are quarantined.

    The job clock is monotonic: an event behind the clock has its arrival time moved up to it. The
    event is then either on time for its window or counted as late, and is never silently dropped.
    Spark manages window state and closes windows using a watermark that follows ``clock_ts``.
    """

    def __init__(
        self,
        job: LiveJob,
        messages: DataFrame,
        clock: Clock = Clock(),
        deadline: LatenessPolicy = LatenessPolicy(),
        awaited: Iterable[str] = tuple(EVENT_TOPICS),
    ):
        self._job = job
        self._clock = clock
        self._deadline = deadline
        self._awaited = {event_type: EVENT_TOPICS[event_type] for event_type in awaited}
        self._events = job.table("events", TIMED_EVENT_SCHEMA)
        self._rejects = BatchTable(
            job.folder / "quarantine/messages", codec.REJECTED_MESSAGE_SCHEMA
        )
        self.progress = BatchTable(job.folder / "progress", PROGRESS_SCHEMA)
        topic_metric_keys = (
            f"{metric}/{topic}"
            for metric in METRIC_COLUMNS
            for topic in EVENT_TOPICS.values()
        )
        self._tally = job.tally(
            "decode", "events", "quarantine/messages", *topic_metric_keys
        )
        if clock.needs_heartbeats and job.keeps_running:
            # Sources are polled in order, so a heartbeat is never read ahead of earlier messages.
            messages = union_all([self._heartbeats(), messages])
        job.admit("decode", codec.decode(messages), self._take, self._log_progress)
        if clock.end_of_input:
            job.once_caught_up(
                lambda: self._events.append(self._tick(END_MICROS), END_BATCH_ID)
            )

    def stream(self) -> DataFrame:
        """Return the event stream in the feed format, with a heartbeat after each micro-batch."""
        return self._events.stream()

    def closing_times(self, windows_df: DataFrame) -> DataFrame:
        """Return the arrival time of the event that closed each newly closed ``window_end``.

        ``closed_ts`` is null for windows closed by the end of input.
        """
        closed_window_end = window_start(
            shift_timestamp("clock_ts", -self._deadline.disorder), self._deadline.every
        )
        by_window = self._events.before(END_BATCH_ID, last=1).groupBy(
            closed_window_end.alias("window_end")
        )
        close_times_df = by_window.agg(F.min("received_ts").alias("closed_ts"))
        combined_df = union_all(
            [close_times_df, windows_df.withColumn("asked", F.lit(True))]
        )
        staged_df = materialize(combined_df.withColumn("all", F.lit(0)))
        order_by = [F.desc("window_end"), "asked"]
        filled_df = running_min(
            staged_df, ["all"], order_by, closed_ts=F.col("closed_ts")
        )
        return materialize(filled_df.filter("asked").select("window_end", "closed_ts"))

    def _heartbeats(self) -> DataFrame:
        table, next_heartbeat_at = (
            self._job.table("heartbeats", "arrival_ts timestamp"),
            0.0,
        )

        def emit_heartbeat_if_due() -> None:
            nonlocal next_heartbeat_at
            if time.monotonic() >= next_heartbeat_at:
                next_heartbeat_at = (
                    time.monotonic() + self._clock.heartbeat.total_seconds()
                )
                table.append(self._row(arrival_ts=F.now()), table.next_id())

        self._job.while_running(emit_heartbeat_if_due)
        return table.stream()

    def _row(self, **columns: Column) -> DataFrame:
        return self._job.spark.range(1, numPartitions=1).withColumns(columns).drop("id")

    def _tick(
        self, clock_us: int, received_us: int | None = None, since_us: int | None = None
    ) -> DataFrame:
        """Build a heartbeat row that propagates the job clock to downstream stages."""
        timestamps = {
            "arrival_ts": clock_us,
            "clock_ts": clock_us,
            "received_ts": received_us,
            "since_ts": since_us,
        }
        heartbeat_df = self._row(
            **{name: timestamp_from_micros(value) for name, value in timestamps.items()}
        )
        return union_all([self._events.read([]), heartbeat_df])

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._tally.has(batch_id):
            return
        staged_batch = ScratchTable(batch_df, self._job.spark, **_build_batch_metrics())
        metrics, has_ended = (
            staged_batch.metrics,
            self._events.location(END_BATCH_ID).exists(),
        )
        if PARTITION_COLUMN in batch_df.columns and not self._clock.merged:
            metrics = metrics | _collect_partition_metrics(staged_batch.rows)
        prev_clock_us = END_MICROS if has_ended else self._tally.marks.get("time", 0)
        marks, heartbeat_dfs = self._advance(metrics, prev_clock_us)
        events_df = codec.get_decoded_events(staged_batch.rows).withColumnRenamed(
            "message_id", "delivery_id"
        )
        output_df = union_all(
            [
                self._events.read([]),
                self._timed(events_df, prev_clock_us),
                *heartbeat_dfs,
            ]
        )
        rejected_df = codec.get_rejected_messages(staged_batch.rows).filter(
            "message_id IS NOT NULL"
        )
        lateness_metrics, _ = run_concurrently(
            self._job.spark,
            lambda: self._events.append_observed(
                output_df, batch_id, **self._verdicts()
            ),
            lambda: metrics["quarantine/messages"]
            and self._rejects.append(rejected_df, batch_id),
        )
        self._tally.add(batch_id, metrics | lateness_metrics, **marks)

    def _advance(
        self, metrics: Mapping[str, int], prev_clock_us: int
    ) -> tuple[dict, list[DataFrame]]:
        """Return the clock state after a micro-batch and the heartbeats carrying the new job clock."""
        prev_marks = self._tally.marks
        mark_names = (
            name
            for name in {**prev_marks, **metrics}
            if name.split("/")[0] in TIMESTAMP_COLUMNS
        )
        marks = {
            name: max(metrics.get(name, 0), prev_marks.get(name, 0))
            for name in mark_names
        }
        is_end_of_input = max(metrics["heartbeat"], prev_clock_us) >= END_MICROS
        first_arrival_us = prev_marks.get("first") or metrics["first"]
        all_timestamps = _get_partition_timestamps(
            EVENT_TOPICS.values(), marks, metrics
        )
        received_us = self._clock.read_up_to(
            all_timestamps, 0 if is_end_of_input else metrics["heartbeat"]
        )
        awaited_timestamps = _get_partition_timestamps(
            self._awaited.values(), marks, metrics
        )
        clock_us = max(
            prev_clock_us,
            self._clock.time(awaited_timestamps, received_us, first_arrival_us),
        )
        since_us = prev_clock_us or (
            clock_us if self._clock.by_events else first_arrival_us
        )
        heartbeat_dfs = (
            [self._tick(clock_us, received_us, since_us)]
            if 0 < clock_us < END_MICROS
            else []
        )
        if is_end_of_input:
            clock_us = END_MICROS
            heartbeat_dfs = [*heartbeat_dfs, self._tick(END_MICROS)]
        return {**marks, "first": first_arrival_us, "time": clock_us}, heartbeat_dfs

    def _timed(self, events_df: DataFrame, prev_clock_us: int) -> DataFrame:
        """Assign each event the job clock and the effective ``arrival_ts`` used to check lateness."""
        clock_ts = timestamp_from_micros(prev_clock_us)
        if self._clock.by_events and self._clock.merged:
            topic_clocks = {
                topic: F.greatest(
                    F.when(F.col("event_type") == event_type, F.col("event_ts")),
                    timestamp_from_micros(self._tally.marks.get(f"newest/{topic}", 0)),
                )
                for event_type, topic in self._awaited.items()
            }
            events_df = running_max(
                events_df, [], ["arrival_ts", "delivery_id"], **topic_clocks
            )
            clock_ts = F.greatest(clock_ts, F.array_min(F.array(*topic_clocks)))
        time_column = "event_ts" if self._clock.by_events else "arrival_ts"
        timestamps = {
            "received_ts": F.col("arrival_ts"),
            "arrival_ts": F.greatest(time_column, clock_ts),
        }
        return events_df.withColumns({"clock_ts": clock_ts, **timestamps})

    def _verdicts(self) -> dict[str, Column]:
        is_late = self._deadline.missed() & F.col("event_type").isin(*self._awaited)
        return {
            f"{metric}/{topic}": F.count_if(
                condition & (F.col("event_type") == event_type)
            )
            for metric, condition in (("late", is_late), ("counted", ~is_late))
            for event_type, topic in EVENT_TOPICS.items()
        }

    def _log_progress(self, batch_id: int) -> None:
        totals = self._job.figures()
        marks = self._tally.marks

        def build_progress_struct(topic: str) -> Column:
            counts = (F.lit(totals[f"{metric}/{topic}"]) for metric in METRIC_COLUMNS)
            has_events = totals[f"read/{topic}"] > totals[f"rejected/{topic}"]
            max_event_ts = timestamp_from_micros(
                marks[f"newest/{topic}"] if has_events else None
            )
            reports_sent = F.lit(totals.get("sent", 0))
            row = F.struct(
                F.lit(batch_id + 1), F.lit(topic), *counts, max_event_ts, reports_sent
            )
            return row.cast(self.progress.schema)

        progress_df = self._row(
            topics=F.array(*map(build_progress_struct, EVENT_TOPICS.values()))
        )
        self.progress.append(progress_df.select(F.inline("topics")), batch_id)
