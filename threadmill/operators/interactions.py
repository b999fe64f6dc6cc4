"""Interactions: comments, replies and likes joined to the author of their direct parent.

The ``actor`` is the person who responds and the ``owner`` is the author of the parent. Posts and
comments have separate id spaces, so a parent is always identified by a composite key of kind and id.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.time import HOUR, utc_date, window_end
from threadmill.operators.activity import (
    COUNT_COLUMNS,
    activity,
    count_by_kind,
    sum_columns,
)
from threadmill.operators.history import EVENT_KEY
from threadmill.operators.joins import Salt, salted_join, union_all
from threadmill.operators.ranking import top_k
from threadmill.operators.windows import count_sliding_distinct
from threadmill.session import estimate_task_count, repartition_by_input_size, split_by

# The id comes first because Spark sorts fastest when the leading key has high cardinality.
PARENT_KEY = ("parent_id", "parent_kind")
ARRIVAL_ORDER = ("arrival_ts", "delivery_id")

_IS_EVENT = "event_type IN ('p', 'c', 'l')"
_IS_REPLY = "event_type = 'c' AND reply_to_comment_id IS NOT NULL"
_OWN_ID = "CASE event_type WHEN 'p' THEN post_id WHEN 'c' THEN comment_id END"


def with_parent_key(events: DataFrame) -> DataFrame:
    """Add the ``parent_kind`` and ``parent_id`` of each event; both are null for a post."""
    return events.selectExpr(
        "*",
        f"CASE WHEN {_IS_REPLY} THEN 'c' WHEN event_type <> 'p' THEN 'p' END AS parent_kind",
        f"""CASE WHEN {_IS_REPLY} THEN reply_to_comment_id
                 WHEN event_type <> 'p' THEN post_id END AS parent_id""",
    )


def build_event_edges(feed: DataFrame) -> DataFrame:
    """Build an edge list of posts, comments and likes, linking each event to its direct parent."""
    return with_parent_key(feed.filter(_IS_EVENT)).selectExpr(
        "delivery_id",
        "event_type AS kind",
        f"{_OWN_ID} AS event_id",
        "parent_kind",
        "parent_id",
        "person_id",
        "event_ts",
    )


def children(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each response's parent key, ``kind``, ``actor_id``, ``event_ts`` and ``extra_cols``."""
    return with_parent_key(activity(events)).selectExpr(
        *PARENT_KEY, "kind", "person_id AS actor_id", "event_ts", *extra_cols
    )


def build_parent_lookup(events: DataFrame, *fields: str) -> DataFrame:
    """Key each post and comment row by ``PARENT_KEY``, with ``fields`` in a ``parent`` struct."""
    parents = events.filter("event_type IN ('p', 'c')").selectExpr(
        f"{_OWN_ID} AS parent_id",
        "event_type AS parent_kind",
        f"struct({', '.join(fields)}) AS parent",
    )
    return parents.filter("parent_id IS NOT NULL")


def _deduplicate_parents(events: DataFrame, *fields: str) -> DataFrame:
    """Keep each parent's first row by ``fields``. This requires a sort, so task size is bounded."""
    parents = build_parent_lookup(events, *fields)
    min_parent = F.min("parent").alias("parent")
    num_tasks = estimate_task_count(parents)
    if num_tasks > 1 and (salt := Salt.sampled_from(parents, PARENT_KEY)).hot:
        salted_keys = [*PARENT_KEY, salt.lane]
        parents = (
            split_by(salt.spread(parents), salted_keys, num_tasks)
            .groupBy(salted_keys)
            .agg(min_parent)
        )
    return split_by(parents, PARENT_KEY, num_tasks).groupBy(*PARENT_KEY).agg(min_parent)


def build_feed_interactions(
    feed: DataFrame, responses: DataFrame | None = None
) -> DataFrame:
    """Return one row per delivered response whose parent is in the feed.

    Parents are deduplicated to their first delivery. ``responses`` restricts the result to that
    subset of the feed.
    """
    parents = _deduplicate_parents(feed, *ARRIVAL_ORDER, "person_id")
    child_events = children(feed if responses is None else responses, "delivery_id")
    num_tasks = estimate_task_count(child_events) + estimate_task_count(parents)
    return salted_join(child_events, parents, PARENT_KEY, tasks=num_tasks).selectExpr(
        "delivery_id", "kind", "parent.person_id AS owner_id", "actor_id", "event_ts"
    )


def build_export_interactions(events: DataFrame) -> DataFrame:
    """Build interactions from cleaned events, deduplicating parents to their earliest row."""
    parents = _deduplicate_parents(events, "event_ts", "person_id")
    matched = salted_join(children(events), parents, PARENT_KEY)
    return matched.selectExpr(
        "kind", "parent.person_id AS owner_id", "actor_id", "event_ts"
    )


def exclude_self_interactions(interactions: DataFrame) -> DataFrame:
    """Filter out interactions where the actor is also the owner."""
    return interactions.filter("owner_id <> actor_id")


def count_directed_interactions(interactions: DataFrame) -> DataFrame:
    """Count ``interactions`` per owner and actor, excluding self-interactions."""
    pairs = exclude_self_interactions(interactions).groupBy("owner_id", "actor_id")
    return pairs.agg(F.count("*").alias("interactions"))


def windowed_counts(interactions: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Count ``interactions`` per ``window_end``, owner and actor."""
    window_end_col = window_end("event_ts", interval).alias("window_end")
    keys_df = interactions.select(window_end_col, "owner_id", "actor_id")
    grouped = repartition_by_input_size(keys_df, keys_df.columns).groupBy(
        keys_df.columns
    )
    return grouped.agg(F.count("*").alias("interactions"))


def symmetrize_interactions(interactions: DataFrame) -> DataFrame:
    """Emit each row in both directions, as ``person_id``, ``other_id`` and ``is_actor``."""
    return interactions.selectExpr(
        "* EXCEPT (owner_id, actor_id)",
        """stack(2, actor_id, owner_id, true, owner_id, actor_id, false)
           AS (person_id, other_id, is_actor)""",
    )


def count_pair_interactions(interactions: DataFrame) -> DataFrame:
    """Count interactions sent and received per ordered pair. A self-interaction counts as both."""
    directed = interactions.groupBy("owner_id", "actor_id").agg(
        F.count("*").alias("interactions"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return (
        symmetrize_interactions(directed)
        .groupBy("person_id", "other_id")
        .agg(
            F.expr("sum(if(is_actor, interactions, 0))").alias("sent"),
            F.expr("sum(if(is_actor, 0, interactions))").alias("received"),
            F.sum("interactions").alias("interactions"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def ties(interactions: DataFrame) -> DataFrame:
    """Count undirected ``interactions`` per pair of distinct people, returning both orderings.

    ``is_mutual`` is true if each person has responded to the other.
    """
    undirected = (
        exclude_self_interactions(interactions)
        .groupBy(
            F.least("owner_id", "actor_id").alias("low"),
            F.greatest("owner_id", "actor_id").alias("high"),
        )
        .agg(
            F.count("*").alias("interactions"),
            (F.min("actor_id") != F.max("actor_id")).alias("is_mutual"),
        )
    )
    return undirected.selectExpr(
        "stack(2, low, high, high, low) AS (person_id, other_id)",
        "interactions",
        "is_mutual",
    )


def find_strongest_ties(
    interactions: DataFrame, friendships: DataFrame, k: int
) -> DataFrame:
    """Return each person's top ``k`` contacts by interaction count, flagging their listed friends."""
    top_ties = top_k(
        ties(interactions), ["person_id"], [F.desc("interactions"), "other_id"], k
    )
    friends = friendships.selectExpr(
        "person_id", "friend_id AS other_id", "true AS listed"
    ).distinct()
    return top_ties.join(friends, ["person_id", "other_id"], "left").selectExpr(
        "person_id",
        "rank",
        "other_id",
        "interactions",
        "listed IS NOT NULL AS is_friend",
    )


def count_online_people(
    interactions: DataFrame, lookback: timedelta, interval: timedelta
) -> DataFrame:
    """Compute exact distinct counts of people and pairs over ``lookback`` per non-empty window."""
    occurrences = interactions.select(
        window_end("event_ts", interval).alias("window_end"),
        F.lit(1).alias("events"),
        F.expr(
            """stack(4, 'actor', actor_id, NULL, 'online', actor_id, NULL, 'online', owner_id, NULL,
                     'pair', least(owner_id, actor_id), greatest(owner_id, actor_id))
               AS (role, person_id, other_id)"""
        ),
    ).filter("person_id IS DISTINCT FROM other_id")
    counts = count_sliding_distinct(
        occurrences, ["role"], ["person_id", "other_id"], lookback, interval
    )

    def sum_for_role(column: str, role: str):
        return F.expr(f"sum(if(role = '{role}', {column}, 0))")

    per_window = counts.groupBy("window_end").agg(
        sum_for_role("events", "actor").alias("interactions"),
        sum_for_role("members", "online").alias("online_people"),
        (sum_for_role("members", "online") - sum_for_role("members", "actor")).alias(
            "passive_people"
        ),
        sum_for_role("members", "pair").alias("pairs"),
        F.bool_or("occupied").alias("occupied"),
    )
    return per_window.filter("occupied").drop("occupied")


def build_author_scorecards(interactions: DataFrame) -> DataFrame:
    """Aggregate responses from other people and audience growth per author and day."""
    first_date = F.min("event_date").over(Window.partitionBy("owner_id", "actor_id"))
    author_window = Window.partitionBy("author_id").orderBy("event_date")
    return (
        exclude_self_interactions(interactions)
        .groupBy("owner_id", "actor_id", utc_date("event_ts").alias("event_date"))
        .agg(*count_by_kind())
        .withColumn("is_new", F.col("event_date") == first_date)
        .groupBy(F.col("owner_id").alias("author_id"), "event_date")
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            F.count("*").alias("people"),
            F.count_if("is_new").alias("new_people"),
        )
        .withColumn("audience", F.sum("new_people").over(author_window))
    )


def count_integrity_issues(feed: DataFrame) -> DataFrame:
    """Count deliveries and data quality issues per day and event type.

    Checks for duplicates, missing parents, responses that are not later than their parent, and
    root post ids that differ from the parent's.
    """
    events = feed.filter(_IS_EVENT)
    group_cols = [utc_date("event_ts").alias("event_date"), "event_type"]
    delivery_counts = (
        events.groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("deliveries"))
        .select(*group_cols, "deliveries", (F.col("deliveries") - 1).alias("repeats"))
    )
    checks = {
        "no_parent": "parent IS NULL",
        "not_later": "event_ts <= parent.event_ts",
        "wrong_root": "post_id <> parent.post_id",
    }
    responses = children(events, "event_type", "post_id").drop("kind", "actor_id")
    parents = _deduplicate_parents(events, *ARRIVAL_ORDER, "post_id", "event_ts")
    issue_flags = salted_join(responses, parents, PARENT_KEY, "left").select(
        *group_cols,
        *(F.expr(f"int({condition}) AS {name}") for name, condition in checks.items()),
    )
    per_day = union_all([delivery_counts, issue_flags]).groupBy(
        "event_date", "event_type"
    )
    return per_day.agg(*sum_columns("deliveries", "repeats", *checks))
