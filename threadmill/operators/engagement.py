"""Engagement aggregations by tag, by forum and place, and by shared profile attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.fields import tag_ids
from threadmill.operators.activity import COUNT_COLUMNS, count_by_kind, sum_columns
from threadmill.operators.interactions import count_directed_interactions
from threadmill.operators.joins import salted_join, union_all
from threadmill.operators.profiles import Profiles, compare_profiles
from threadmill.sources.scratch import materialize_for_size_estimate


def aggregate_by_tag(
    posts: DataFrame, likes: DataFrame, interests: DataFrame
) -> DataFrame:
    """Count each tag's posts, valid likes, distinct likers and likes from its followers."""
    parsed = posts.withColumn("tags", tag_ids("tags")).filter("size(tags) > 0")
    tagged = materialize_for_size_estimate(
        parsed.selectExpr("post_id", "created_ts AS post_ts", "tags").distinct()
    )
    followers = interests.selectExpr(
        "tag_id", "person_id", "true AS interested"
    ).distinct()
    likers = (
        salted_join(likes, tagged, ["post_id"])
        .filter("created_ts > post_ts")
        .select("person_id", F.explode("tags").alias("tag_id"))
        .groupBy("tag_id", "person_id")
        .agg(F.count("*").alias("like_count"))
        .join(followers, ["tag_id", "person_id"], "left")
        .selectExpr(
            "tag_id",
            "like_count",
            "1 AS likers",
            "if(interested, like_count, 0) AS interested_likes",
        )
    )
    post_tags = tagged.selectExpr("explode(tags) AS tag_id", "1 AS post_count")
    per_tag = union_all([post_tags, likers]).groupBy("tag_id")
    return per_tag.agg(
        *sum_columns("post_count", "like_count", "likers", "interested_likes")
    )


def aggregate_by_forum_and_place(posts: DataFrame, activity: DataFrame) -> DataFrame:
    """Count posts, activity and exact unique users at each ``grain``: place, forum and all."""
    post_locations = materialize_for_size_estimate(
        posts.select("post_id", "forum_id", "place_id").distinct()
    )
    post_activity = activity.select("post_id", "person_id", "kind")
    per_user = (
        salted_join(post_activity, post_locations, ["post_id"], costly=True)
        .groupBy("forum_id", "place_id", "person_id")
        .agg(*count_by_kind())
    )
    per_grain = union_all(
        [post_locations.withColumn("post_count", F.lit(1)), per_user]
    ).selectExpr(
        """stack(3, 'place', forum_id, place_id, 'forum', forum_id, NULL, 'all', NULL, NULL)
           AS (grain, forum_id, place_id)""",
        "post_count",
        "person_id",
        *COUNT_COLUMNS,
    )
    # Unlike a rollup, this reports a grand total even when there are no posts.
    grand_total = posts.sparkSession.sql("SELECT 'all' AS grain")
    return (
        union_all([per_grain, grand_total])
        .groupBy("grain", "forum_id", "place_id")
        .agg(
            *sum_columns("post_count", *COUNT_COLUMNS),
            F.count_distinct("person_id").alias("unique_users"),
        )
    )


def aggregate_by_affinity(interactions: DataFrame, profiles: Profiles) -> DataFrame:
    """Count directed actor-owner pairs and their interactions by shared profile attributes."""
    pairs = count_directed_interactions(interactions).selectExpr(
        "actor_id AS person_id", "owner_id AS other_id", "interactions"
    )
    return (
        compare_profiles(pairs, profiles)
        .groupBy("same_location", "same_org", "shares_tag", "is_friend")
        .agg(F.count("*").alias("pairs"), F.sum("interactions").alias("interactions"))
    )
