"""Post engagement over time: trending posts, activity sessions and response times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.time import millis_between, shift_timestamp, window_end
from threadmill.operators.joins import salted_join
from threadmill.operators.ranking import running_sums, top_k
from threadmill.operators.windows import get_nonempty_windows, count_sliding_distinct
from threadmill.sources.scratch import materialize, materialize_for_size_estimate


def rank_trending_posts(
    activity: DataFrame, lookback: timedelta, interval: timedelta, k: int
) -> DataFrame:
    """Return the top ``k`` posts by distinct users over ``lookback`` for each non-empty window."""
    windowed = activity.withColumn("window_end", window_end("event_ts", interval))
    occurrences = windowed.withColumn("events", F.lit(1))
    recent_counts = count_sliding_distinct(
        occurrences, ["post_id"], ["person_id"], lookback, interval
    )
    top_posts = top_k(
        recent_counts,
        ["window_end"],
        [F.desc("members"), F.desc("events"), "post_id"],
        k,
    )
    return top_posts.join(
        get_nonempty_windows(activity, interval), "window_end", "left_semi"
    ).selectExpr(
        "window_end",
        "rank",
        "post_id",
        "members AS recent_users",
        "events AS recent_events",
    )


def sessionize_activity(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Split each post's activity into sessions separated by inactivity longer than ``gap``.

    A time bucket of length ``gap`` cannot contain a session boundary, so sessions are derived from
    one aggregate row per post and bucket. This avoids sorting a viral post's events.
    """
    bucketed = activity.select(
        "post_id", "person_id", "event_ts", window_end("event_ts", gap).alias("slot")
    )
    post_window = Window.partitionBy("post_id").orderBy("slot")
    is_same_session = F.col("start_ts") <= shift_timestamp(
        F.lag("end_ts").over(post_window), gap
    )
    session_by_bucket = (
        bucketed.groupBy("post_id", "slot")
        .agg(F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"))
        .withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .select("post_id", "slot", F.sum("opens").over(post_window).alias("spell_no"))
    )
    return (
        salted_join(bucketed, session_by_bucket, ["post_id", "slot"])
        .groupBy("post_id", "spell_no")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count("*").alias("event_count"),
            F.count_distinct("person_id").alias("unique_users"),
        )
    )


def compute_response_times(posts: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute each post's time to first comment, time to first like and median response time.

    ``posts`` has one row per post, with ``posted_ts``. Only later activity counts as a response.
    """
    posts = materialize_for_size_estimate(posts)
    responses = activity.select("post_id", "event_type", "event_ts")
    latency_counts = materialize(
        salted_join(responses, posts.select("post_id", "posted_ts"), ["post_id"])
        .filter("event_ts > posted_ts")
        .groupBy("post_id", millis_between("posted_ts", "event_ts").alias("wait_ms"))
        .agg(
            F.count("*").alias("events"),
            F.expr("count_if(event_type = 'l')").alias("likes"),
        )
    )
    response_stats = latency_counts.groupBy("post_id").agg(
        F.sum("events").alias("responses"),
        F.expr("min(if(events > likes, wait_ms, NULL))").alias("first_comment_ms"),
        F.expr("min(if(likes > 0, wait_ms, NULL))").alias("first_like_ms"),
    )
    # A running sum that starts at -total and adds 2 per response becomes non-negative at the median.
    deltas = response_stats.selectExpr(
        "post_id", "-1L AS wait_ms", "-responses AS change"
    ).unionByName(
        latency_counts.selectExpr("post_id", "wait_ms", "2 * events AS change")
    )
    medians = (
        running_sums(deltas, ["post_id"], ["wait_ms"], balance=F.col("change"))
        .filter("balance >= 0")
        .groupBy("post_id")
        .agg(F.min("wait_ms").alias("half_life_ms"))
    )
    response_times = posts.join(response_stats, "post_id", "left").join(
        medians, "post_id", "left"
    )
    return response_times.fillna({"responses": 0})
