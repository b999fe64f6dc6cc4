"""Classify and count activity on posts, and deduplicate posts by first delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVITY_KINDS = ("comment", "reply", "like")
COUNT_COLUMNS = tuple(f"{kind}_count" for kind in ACTIVITY_KINDS)


def is_activity() -> Column:
    """Return a predicate that matches comments, replies and likes, but not post creation."""
    return F.expr("event_type IN ('c', 'l')")


def activity_kind() -> Column:
    """Classify an event as one of ``ACTIVITY_KINDS``, or null if it is not an activity event."""
    return F.expr(
        """CASE event_type WHEN 'l' THEN 'like'
           WHEN 'c' THEN if(reply_to_comment_id IS NULL, 'comment', 'reply') END AS kind"""
    )


def activity(events: DataFrame) -> DataFrame:
    """Filter to activity events and add their ``kind``."""
    return events.filter(is_activity()).select("*", activity_kind())


def kind_flag_exprs() -> list[str]:
    """Return SQL expressions that one-hot encode a row's ``kind`` into ``COUNT_COLUMNS``."""
    return [f"int(kind = '{kind}') AS {kind}_count" for kind in ACTIVITY_KINDS]


def count_by_kind() -> list[Column]:
    """Return aggregate expressions that count rows by ``kind`` into ``COUNT_COLUMNS``."""
    return [
        F.expr(f"count_if(kind = '{kind}') AS {kind}_count") for kind in ACTIVITY_KINDS
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and coalescing null to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def first_posts(feed: DataFrame) -> DataFrame:
    """Return the ``author_id`` and ``posted_ts`` from each post's first delivery."""
    first_delivery = F.min(
        F.struct("arrival_ts", "delivery_id", "person_id", "event_ts")
    ).alias("first")
    return (
        feed.filter("event_type = 'p'")
        .groupBy("post_id")
        .agg(first_delivery)
        .selectExpr(
            "post_id", "first.person_id AS author_id", "first.event_ts AS posted_ts"
        )
    )
