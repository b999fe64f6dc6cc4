"""Compute event counts for every topic and window, including windows with no events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.lateness import LatenessPolicy
from threadmill.functions.time import shift_timestamp, window_bounds, window_end
from threadmill.operators.activity import sum_columns
from threadmill.operators.joins import union_all
from threadmill.operators.windows import explode_windows_until
from threadmill.sources.messages import EVENT_TOPICS
from threadmill.sources.stored import BatchTable
from threadmill.streaming.clock import (
    IS_HEARTBEAT,
    time_window,
    apply_watermarks,
    drop_heartbeats,
)
from threadmill.streaming.job import LiveJob
from threadmill.streaming.topic_clock import Clock
from threadmill.streaming.topic_feed import TopicFeed

TOPIC_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, topic string, "
    "counted_events long, late_events long, last_heard_ts timestamp"
)


def _build_window_contributions(
    feed_df: DataFrame, deadline: LatenessPolicy
) -> DataFrame:
    """Build each row's contribution to an open window, with ``event_ts`` inside that window.

    A heartbeat adds a placeholder row for every window the job clock has passed since the previous
    heartbeat, so that empty windows are emitted too.
    """
    topic_by_event_type = F.map_from_arrays(
        F.lit([*EVENT_TOPICS]), F.lit([*EVENT_TOPICS.values()])
    )
    events_df = drop_heartbeats(feed_df).withColumn(
        "topic", topic_by_event_type[F.col("event_type")]
    )
    on_time_df = events_df.filter(~deadline.missed()).withColumn(
        "counted_events", F.lit(1)
    )
    arrivals_df = events_df.withColumns(
        {
            "event_ts": shift_timestamp("arrival_ts", -deadline.disorder),
            "late_events": deadline.missed().cast("int"),
            "last_heard_ts": F.col("arrival_ts"),
        }
    )
    heartbeats_df = feed_df.filter(IS_HEARTBEAT)
    first_windows_df = heartbeats_df.withColumn(
        "window_end", window_end("since_ts", deadline.every)
    )
    windows_df = explode_windows_until(
        first_windows_df, window_end("clock_ts", deadline.every), deadline.every
    )
    start_ts = shift_timestamp("window_end", -deadline.every)
    placeholders = {
        "event_ts": start_ts,
        "arrival_ts": start_ts,
        "delivery_id": F.lit(0),
    }
    return union_all(
        [
            on_time_df,
            arrivals_df,
            heartbeats_df,
            windows_df.withColumns(placeholders).drop("window_end"),
        ]
    )


def topic_windows(
    job: LiveJob,
    messages: DataFrame,
    deadline: LatenessPolicy = LatenessPolicy(),
    clock: Clock = Clock(),
) -> BatchTable:
    """Append a row per topic to ``topic_windows`` whenever the clock passes a window's deadline.

    Each event is counted once: in its event-time window, or as late in the next window due to close
    when it arrived. ``last_heard_ts`` is the topic's latest arrival time before the deadline.
    """
    table = BatchTable(job.folder / "topic_windows", TOPIC_WINDOW_SCHEMA)
    agg_exprs = *sum_columns("counted_events", "late_events"), F.max(
        "last_heard_ts"
    ).alias("last_heard_ts")
    running_max_arrival = F.max("last_heard_ts").over(
        Window.partitionBy("topic").orderBy("window_end")
    )

    def append_with_idle_topics(closed_df: DataFrame, batch_id: int) -> None:
        all_topics = F.explode(F.lit([*EVENT_TOPICS.values()])).alias("topic")
        placeholders_df = closed_df.select("window_end", all_topics)
        prev_arrivals_df = table.before(batch_id, last=1).select(
            "topic", "last_heard_ts"
        )
        combined_df = union_all([closed_df, placeholders_df, prev_arrivals_df]).filter(
            "topic IS NOT NULL"
        )
        metrics_df = combined_df.groupBy("window_end", "topic").agg(*agg_exprs)
        metrics_df = metrics_df.withColumn("last_heard_ts", running_max_arrival).filter(
            "window_end IS NOT NULL"
        )
        table.append_observed(
            metrics_df.select("*", window_bounds(deadline.every)[0]), batch_id
        )

    contributions_df = _build_window_contributions(
        TopicFeed(job, messages, clock, deadline).stream(), deadline
    )
    grouped = apply_watermarks(contributions_df, deadline).groupBy(
        time_window("event_ts", deadline.every), "topic"
    )
    closed_df = grouped.agg(*agg_exprs).selectExpr(
        "window.end AS window_end", "* EXCEPT (window)"
    )
    job.for_each_batch("topic_windows", closed_df, append_with_idle_topics)
    return table
