"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.time import millis_between, utc_date

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB. Small sets take far less.
HLL_BITS = 14
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a percentile is about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def build_people_sketch() -> Column:
    """Aggregate the distinct ``person_id`` values of a group into a HyperLogLog sketch."""
    return F.hll_sketch_agg("person_id", HLL_BITS).alias("sketch")


def estimate_distinct_people(sketch_col: str) -> Column:
    """Estimate the number of distinct people in a sketch, independent of insertion order."""
    # Union the sketch with itself, because an unmerged sketch uses an order-dependent estimator.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def build_daily_audience_sketches(activity: DataFrame) -> DataFrame:
    """Count ``events`` and build a ``sketch`` of distinct people per post and day."""
    by_post_and_day = activity.groupBy(
        "post_id", utc_date("event_ts").alias("event_date")
    )
    return by_post_and_day.agg(F.count("*").alias("events"), build_people_sketch())


def estimate_lifetime_audience(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into cumulative event counts and estimated users per post and day."""
    post_window = Window.partitionBy("post_id").orderBy("event_date")
    running_aggs = {"event_count": F.sum("events"), "sketch": F.hll_union_agg("sketch")}
    cumulative = daily_sketches.withColumns(
        {name: agg.over(post_window) for name, agg in running_aggs.items()}
    )
    approx_users = estimate_distinct_people("sketch").alias("approx_users")
    return cumulative.select("post_id", "event_date", "event_count", approx_users)


def estimate_delay_percentiles(feed: DataFrame) -> DataFrame:
    """Return approximate delivery delay percentiles and the maximum per day and event type."""
    delay_ms = millis_between("event_ts", "arrival_ts")
    estimates = F.percentile_approx(
        delay_ms, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return feed.groupBy(utc_date("event_ts").alias("event_date"), "event_type").agg(
        F.count("*").alias("deliveries"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        F.max(delay_ms).alias("max_ms"),
    )


def find_heavy_hitter_posts(activity: DataFrame, share: float) -> DataFrame:
    """Return all posts with at least ``share`` of a day's events, and none below ``share / 2``.

    A frequent-items sketch with ``n`` counters has an error below ``3 / n`` of the day's events.
    It is sized to keep the error below ``share / 8``, and the cutoff is midway between the two
    guaranteed bounds.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    top_k_sql = (
        f"approx_top_k(post_id, {math.ceil(2 / share)}, {math.ceil(24 / share)})"
    )
    return (
        activity.groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.expr(top_k_sql).alias("leaders"), F.count("*").alias("day_events"))
        .selectExpr(
            "event_date", "inline(leaders) AS (post_id, approx_events)", "day_events"
        )
        .filter(F.col("approx_events") >= F.col("day_events") * (0.75 * share))
    )
