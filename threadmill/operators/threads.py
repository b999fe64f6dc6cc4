"""Metrics for the comment trees of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.cleaning import find_root_posts, resolve_roots_and_bans
from threadmill.operators.forest import compute_subtree_sizes


def thread_shapes(comments: DataFrame) -> DataFrame:
    """Compute the size, depth, width, participant count and time span of each post's thread."""
    resolved = find_root_posts(comments, "person_id", "created_ts").filter(
        "post_id IS NOT NULL"
    )
    level_stats = resolved.groupBy("post_id", "depth").agg(
        F.count("*").alias("width"),
        F.min("created_ts").alias("first_ts"),
        F.max("created_ts").alias("last_ts"),
    )
    participant_counts = resolved.groupBy("post_id").agg(
        F.count_distinct("person_id").alias("participants")
    )
    return (
        level_stats.unionByName(participant_counts, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(
            F.sum("width").alias("thread_size"),
            F.expr("sum(if(depth = 0, width, 0))").alias("top_level"),
            F.max("depth").alias("max_depth"),
            F.max("width").alias("max_width"),
            F.max("participants").alias("participants"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def compute_reply_subtree_sizes(comments: DataFrame) -> DataFrame:
    """Compute the reply subtree size of each comment that has a root post."""
    resolved = find_root_posts(comments, "reply_to_comment_id").filter(
        "post_id IS NOT NULL"
    )
    # A comment that references its post directly is a tree root, even if it also has a parent id.
    parent_sql = "if(depth = 0, NULL, reply_to_comment_id) AS parent"
    sizes = compute_subtree_sizes(resolved.selectExpr("comment_id AS node", parent_sql))
    return sizes.withColumnsRenamed(
        {"node": "comment_id", "children": "direct_replies"}
    )


def compute_blacklist_impact(comments: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count blacklisted comments, replies removed by cascade and bystanders per affected post.

    ``bystanders`` are authors who lose a reply on the post but wrote no blacklisted comment there.
    """
    resolved = resolve_roots_and_bans(comments, blacklist, "person_id").filter(
        "post_id IS NOT NULL"
    )
    per_author = resolved.groupBy("post_id", "person_id").agg(
        F.count("*").alias("written"),
        F.expr("count_if(listed_id = comment_id)").alias("listed"),
        F.expr("count_if(listed_id <> comment_id)").alias("swept"),
    )
    per_post = per_author.groupBy("post_id").agg(
        F.sum("written").alias("comment_count"),
        F.sum("listed").alias("listed_count"),
        F.sum("swept").alias("swept_count"),
        F.expr("count_if(swept > 0 AND listed = 0)").alias("bystanders"),
    )
    return per_post.filter("listed_count + swept_count > 0")
