"""Deduplicated event history: one row per event, regardless of how often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.time import HOUR, window_end
from threadmill.operators.joins import semi_join, null_safe_key
from threadmill.operators.windows import get_nonempty_windows

# Deduplication key: deliveries that match on these columns (null-safe) are the same event.
EVENT_KEY = (
    "event_type",
    "person_id",
    "post_id",
    "comment_id",
    "reply_to_comment_id",
    "event_ts",
)


def deduplicate_events(deliveries: DataFrame) -> DataFrame:
    """Return one row per event with its ``first_arrival_ts`` and number of ``deliveries``."""
    return deliveries.groupBy(*EVENT_KEY).agg(
        F.min("arrival_ts").alias("first_arrival_ts"), F.count("*").alias("deliveries")
    )


def compute_history_upserts(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the history rows to upsert for new ``deliveries``, with ``is_new`` marking inserts.

    Only history rows in the hourly windows covered by the deliveries are shuffled.
    """
    hours = get_nonempty_windows(deliveries, HOUR)
    affected_history = semi_join(
        history.withColumn("window_end", window_end("event_ts", HOUR)), hours
    )
    join_key = null_safe_key(EVENT_KEY)
    old_values = F.struct("first_arrival_ts", "deliveries").alias("old")
    existing = affected_history.withColumns(join_key).select(*join_key, old_values)
    incoming = deduplicate_events(deliveries).withColumns(join_key)
    return incoming.join(existing, list(join_key), "left").selectExpr(
        *EVENT_KEY,
        "least(first_arrival_ts, old.first_arrival_ts) AS first_arrival_ts",
        "deliveries + coalesce(old.deliveries, 0) AS deliveries",
        "old IS NULL AS is_new",
    )
