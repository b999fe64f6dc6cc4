"""Validation rules that turn a raw export into clean events for analytics.

The ``validate_*`` functions keep every row and add a rejection ``reason``, which is null for valid
rows. Jobs derive both the clean table and its quarantine table from that one result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.forest import find_cycle_minimums, find_nearest_marks
from threadmill.operators.joins import salted_join, union_all
from threadmill.sources.scratch import materialize, materialize_for_size_estimate

PURGED, ROOTLESS = COMMENT_REASONS = ("purged", "rootless")
UNKNOWN_POST, NOT_LATER = LIKE_REASONS = ("unknown_post", "not_later")
RESOLVED_COMMENT_SCHEMA = "comment_id long, person_id long, created_ts timestamp, post_id long, reply_to_comment_id long"


@dataclass(frozen=True)
class RawExport:
    """The tables of a raw export. Posts or comments with the same id are duplicates."""

    posts: DataFrame
    comments: DataFrame
    likes: DataFrame
    blacklist: DataFrame


def _build_parent_links(comments: DataFrame, *columns: str) -> DataFrame:
    return comments.selectExpr(
        "comment_id AS node", "reply_to_comment_id AS parent", *columns
    )


def _join_blacklist(links: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return one row per comment or blacklisted id.

    Blacklisted ids without a comment row are included because their replies are still banned.
    """
    blacklisted = blacklist.selectExpr(
        "comment_id AS node", "comment_id AS listed_id"
    ).dropna()
    combined = union_all([links.selectExpr("*", "true AS has_row"), blacklisted])
    merged = combined.groupBy("node").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    return merged.fillna({"has_row": False})


def _join_back_to_comments(
    comments: DataFrame, resolved: DataFrame, extra_col: Column | str
) -> DataFrame:
    """Join per-comment traversal results back to every comment row, including duplicates."""
    rows = comments.select(
        "comment_id", "person_id", "created_ts", "reply_to_comment_id"
    )
    return salted_join(rows, resolved, ["comment_id"]).select(
        "comment_id",
        "person_id",
        "created_ts",
        "post_id",
        "reply_to_comment_id",
        extra_col,
    )


def find_root_posts(comments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per comment with its root ``post_id`` and its ``depth`` in the thread.

    Both are null for orphans and cycles. ``extra_cols`` are passed through.
    """
    links = _build_parent_links(
        comments, "reply_to_post_id AS post_id", *extra_cols
    ).distinct()
    renames = {"node": "comment_id", "post_id_steps": "depth"}
    return find_nearest_marks(links, ["post_id"]).withColumnsRenamed(renames)


def with_root_posts(comments: DataFrame) -> DataFrame:
    """Return every row of ``comments`` with its root ``post_id`` and ``depth``."""
    return _join_back_to_comments(comments, find_root_posts(comments), "depth")


def expand_blacklist(comments: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return blacklisted ids and their descendants, with the nearest ``listed_id`` and its ``distance``."""
    resolved = find_nearest_marks(
        _join_blacklist(_build_parent_links(comments), blacklist), ["listed_id"]
    )
    return resolved.filter("listed_id IS NOT NULL").selectExpr(
        "node AS comment_id", "listed_id", "listed_id_steps AS distance", "has_row"
    )


def purge_comments(comments: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Remove comments that are blacklisted or descend from a blacklisted id."""
    banned = materialize_for_size_estimate(
        expand_blacklist(comments, blacklist).select("comment_id")
    )
    return salted_join(comments, banned, ["comment_id"], "left_anti")


def resolve_roots_and_bans(
    comments: DataFrame, blacklist: DataFrame, *extra_cols: str
) -> DataFrame:
    """Resolve each distinct comment's root ``post_id`` and nearest ``listed_id`` in one traversal."""
    links = _join_blacklist(
        _build_parent_links(comments, "reply_to_post_id AS post_id", *extra_cols),
        blacklist,
    )
    resolved = find_nearest_marks(links, ["post_id", "listed_id"]).filter("has_row")
    return resolved.selectExpr(
        "node AS comment_id", "post_id", "listed_id", *extra_cols
    )


def validate_comments(comments: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return every comment row with its root ``post_id`` and rejection ``reason``, if any."""
    reason = F.when(F.isnotnull("listed_id"), PURGED).when(
        F.isnull("post_id"), ROOTLESS
    )
    return _join_back_to_comments(
        comments, resolve_roots_and_bans(comments, blacklist), reason.alias("reason")
    )


def like_rejection_reason() -> Column:
    """Derive a like's rejection reason from its ``created_ts`` and its post's ``post_ts``."""
    too_early = F.col("created_ts") <= F.col("post_ts")
    return (
        F.when(F.isnull("post_ts"), UNKNOWN_POST)
        .when(too_early, NOT_LATER)
        .alias("reason")
    )


def validate_likes(likes: DataFrame, posts: DataFrame) -> DataFrame:
    """Return every like, with a rejection ``reason`` unless it is strictly later than a known post."""
    post_times = posts.groupBy("post_id").agg(F.min("created_ts").alias("post_ts"))
    joined = salted_join(likes, post_times, ["post_id"], "left")
    return joined.select("person_id", "post_id", "created_ts", like_rejection_reason())


def kept(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated.filter("reason IS NOT NULL")


def union_as_events(
    posts: DataFrame, comments: DataFrame, likes: DataFrame
) -> DataFrame:
    """Union cleaned posts, comments and likes into one table with the feed's event schema."""
    common_cols = ["person_id", "post_id", "created_ts AS event_ts"]
    events = union_all(
        [
            posts.selectExpr("'p' AS event_type", *common_cols),
            comments.selectExpr(
                "'c' AS event_type", *common_cols, "comment_id", "reply_to_comment_id"
            ),
            likes.selectExpr("'l' AS event_type", *common_cols),
        ]
    )
    return events.select(
        "event_type",
        "person_id",
        "post_id",
        "comment_id",
        "reply_to_comment_id",
        "event_ts",
    )


def clean_events(export: RawExport) -> DataFrame:
    """Return the events in an export that pass every validation rule."""
    comments = kept(validate_comments(export.comments, export.blacklist))
    return union_as_events(
        export.posts, comments, kept(validate_likes(export.likes, export.posts))
    )


def overwrite_with_first_version(
    rows: DataFrame, key: str, order_by: list[str]
) -> DataFrame:
    """Overwrite rows that share ``key`` with the values of the first one by ``order_by``."""
    value_cols = [name for name in rows.columns if name not in (key, *order_by)]
    first_version = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("first")
    joined = salted_join(rows.select(key), rows.groupBy(key).agg(first_version), [key])
    return materialize(joined.select(key, "first.*"))


def find_unresolved_comments(comments: DataFrame) -> DataFrame:
    """Return comments with no root post, with the ``reason`` and the ``break_id`` to investigate."""
    resolved = find_root_posts(comments, "person_id", "reply_to_comment_id")
    rootless = materialize_for_size_estimate(
        _build_parent_links(resolved.filter("post_id IS NULL"), "person_id")
    )
    # The parent of a rootless comment is either also rootless or missing from the data.
    existing_parents = rootless.selectExpr("node AS parent", "true AS parent_has_row")
    links = salted_join(rootless, existing_parents, ["parent"], "left").selectExpr(
        "node",
        "parent",
        "person_id",
        """CASE WHEN parent IS NULL THEN struct('no_parent' AS reason, node AS break_id)
                WHEN parent_has_row IS NULL
                THEN struct('missing_parent' AS reason, parent AS break_id) END AS dead_end""",
    )
    chain_ends = find_nearest_marks(
        links.selectExpr("*", "parent AS first_parent"), ["dead_end"]
    )
    cyclic = chain_ends.filter("dead_end IS NULL").withColumnRenamed(
        "first_parent", "parent"
    )
    comment_cols = ["node AS comment_id", "person_id"]
    return union_all(
        [
            chain_ends.filter("dead_end IS NOT NULL").selectExpr(
                *comment_cols, "dead_end.*"
            ),
            cyclic.join(find_cycle_minimums(cyclic), "node").selectExpr(
                *comment_cols, "'cycle' AS reason", "lowest AS break_id"
            ),
        ]
    )


def count_rows_by_stage(export: RawExport) -> DataFrame:
    """Return the ``row_count`` of each ``stage``: rows read, rejected by each rule, and kept."""
    outcomes = union_all(
        [
            export.posts.selectExpr("'posts' AS source"),
            validate_comments(export.comments, export.blacklist).selectExpr(
                "'comments' AS source", "reason"
            ),
            validate_likes(export.likes, export.posts).selectExpr(
                "'likes' AS source", "reason"
            ),
        ]
    ).fillna({"reason": "kept"})
    stages = {"posts_read": F.col("source") == "posts"}
    for source, reasons in (("comments", COMMENT_REASONS), ("likes", LIKE_REASONS)):
        stages[f"{source}_read"] = is_source = F.col("source") == source
        for outcome in (*reasons, "kept"):
            stages[f"{source}_{outcome}"] = is_source & (F.col("reason") == outcome)
    totals = outcomes.agg(
        *(F.count_if(condition).alias(stage) for stage, condition in stages.items())
    )
    return totals.unpivot([], list(stages), "stage", "row_count")
