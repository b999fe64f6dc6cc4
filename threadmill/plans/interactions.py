"""Jobs that compute user interaction and engagement metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.time import HOUR
from threadmill.operators import engagement, interactions
from threadmill.operators.activity import activity
from threadmill.operators.cleaning import clean_events
from threadmill.operators.recommend import HORIZON, LIST_LENGTH
from threadmill.plans.steps import read_export, read_profiles
from threadmill.sources.tables import read_table, read_tables


def event_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge table linking each post, comment and like to its direct parent, if any."""
    return interactions.build_event_edges(read_table(spark, data_dir, "feed"))


def parent_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment, reply and like to the author of its parent post or comment."""
    return interactions.build_feed_interactions(read_table(spark, data_dir, "feed"))


def pair_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and received interactions for each pair of people."""
    return interactions.count_pair_interactions(parent_interactions(spark, data_dir))


def online_people_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: timedelta = HORIZON,
    every: timedelta = HOUR,
) -> DataFrame:
    """Count interacting people and pairs per sliding window (default: last 4 hours, hourly)."""
    return interactions.count_online_people(
        parent_interactions(spark, data_dir), horizon, every
    )


def strongest_ties(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each person's top ``k`` contacts by interaction count, flagging existing friends."""
    knows = read_table(spark, data_dir, "knows")
    return interactions.find_strongest_ties(
        parent_interactions(spark, data_dir), knows, k
    )


def author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily scorecard of responses and newly engaged users for each author."""
    return interactions.build_author_scorecards(parent_interactions(spark, data_dir))


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes per tag, both in total and from people who follow the tag."""
    return engagement.aggregate_by_tag(
        *read_tables(spark, data_dir, "posts", "post_likes", "interests")
    )


def forum_place_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up engagement from cleaned events by forum and posting place, by forum, and overall."""
    export = read_export(spark, data_dir)
    return engagement.aggregate_by_forum_and_place(
        export.posts, activity(clean_events(export))
    )


def interaction_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions by whether the pair shares a place, organisation, tag or friendship."""
    profiles = read_profiles(spark, data_dir)
    return engagement.aggregate_by_affinity(
        parent_interactions(spark, data_dir), profiles
    )
