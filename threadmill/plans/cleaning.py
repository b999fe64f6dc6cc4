"""Jobs that clean a raw export and report on the effects of cleaning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.fields import sentinel_to_null, null_to_sentinel
from threadmill.operators import cleaning, threads
from threadmill.operators.cleaning import (
    COMMENT_REASONS,
    LIKE_REASONS,
    RESOLVED_COMMENT_SCHEMA,
    ROOTLESS,
)
from threadmill.plans.steps import (
    FILE_ORDER,
    read_export,
    scan_files,
    write_clean_export,
)
from threadmill.session import run_concurrently
from threadmill.sources.output import Output
from threadmill.sources.scratch import ScratchTable
from threadmill.sources.stored import BatchTable, KeyedTable
from threadmill.sources.tables import read_table
from threadmill.sources.text_files import (
    BLACKLIST,
    COMMENT_EXPORT,
    COMMENT_LOAD,
    LIKE_EXPORT,
    LIKE_LOAD,
    POST_EXPORT,
    POST_LOAD,
)


def clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge blacklisted reply trees, resolve each reply's root post and drop invalid likes.

    Writes the tables ``posts``, ``comments`` and ``likes``, quarantines every rejected row with its
    reason and reports the counts. Returns the valid rows as events, without deduplicating them.
    """
    output = Output(spark, output_dir)
    events = write_clean_export(output, read_export(spark, data_dir))
    output.report_counts()
    return events


def _write_comment_files(
    output: Output, validated: DataFrame, reasons: tuple[str, ...]
) -> DataFrame:
    parent_col = "reply_to_comment_id"
    encoded = validated.withColumn(parent_col, null_to_sentinel(parent_col))
    written = output.judged(COMMENT_LOAD.folder, encoded, reasons, as_files=True)
    return written.withColumn(parent_col, sentinel_to_null(parent_col))


def clean_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw pipe-separated export files and write the input files for ``publish_events``.

    Malformed lines are quarantined and treated as missing. Conflicting lines with the same id are
    overwritten with the first version. Returns the events as read back from the written files.
    """
    output = Output(spark, output_dir)
    scan = partial(scan_files, output, data_dir)

    def clean_comments() -> DataFrame:
        lines, blacklist = run_concurrently(
            spark, partial(scan, COMMENT_EXPORT), partial(scan, BLACKLIST)
        )
        lines = lines.drop("folder", "location_ip", "body_text", "place_id")
        comments = cleaning.overwrite_with_first_version(
            lines, "comment_id", FILE_ORDER
        )
        validated = cleaning.validate_comments(comments, blacklist)
        return _write_comment_files(output, validated, COMMENT_REASONS)

    def clean_posts_and_likes() -> tuple[DataFrame, DataFrame]:
        lines, likes = run_concurrently(
            spark, partial(scan, POST_EXPORT), partial(scan, LIKE_EXPORT)
        )
        lines = lines.select("post_id", "person_id", "created_ts", *FILE_ORDER)
        posts = cleaning.overwrite_with_first_version(lines, "post_id", FILE_ORDER)
        validated = cleaning.validate_likes(likes, posts)
        return (
            output.files(POST_LOAD.folder, posts),
            output.judged(LIKE_LOAD.folder, validated, LIKE_REASONS, as_files=True),
        )

    comments, (posts, likes) = run_concurrently(
        spark, clean_comments, clean_posts_and_likes
    )
    output.report_counts()
    return cleaning.union_as_events(posts, comments, likes)


def purge_blacklisted_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove blacklisted comments and all their descendants.

    The remaining comments are written as pipe-separated files, regardless of the characters in
    their text, and are returned as read back from those files.
    """
    output = Output(spark, output_dir)
    export = read_export(spark, data_dir)
    remaining_comments = output.files(
        "comments", cleaning.purge_comments(export.comments, export.blacklist)
    )
    output.report_counts(**{"read/comments": export.comments.count()})
    return remaining_comments


def resolve_root_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the root post and depth of every comment row.

    Resolved rows are written as files for publishing. Orphans and cycles are quarantined, and are
    returned with a null ``post_id``.
    """
    output = Output(spark, output_dir)
    comments = read_table(spark, data_dir, "post_comments")
    reply_count = F.expr("count_if(depth IS DISTINCT FROM 0)")
    resolved = ScratchTable(cleaning.with_root_posts(comments), replies=reply_count)
    validated = resolved.rows.withColumn(
        "reason", F.when(F.isnull("post_id"), ROOTLESS)
    )
    _write_comment_files(output, validated.drop("depth"), (ROOTLESS,))
    output.report_counts(
        rootless_before=resolved.metrics["replies"],
        rootless_after=output.counts[f"quarantine/{COMMENT_LOAD.folder}"],
    )
    return resolved.rows


def filter_early_likes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep likes whose post exists and is strictly older, and write them as files for publishing."""
    output = Output(spark, output_dir)
    export = read_export(spark, data_dir)
    validated = cleaning.validate_likes(export.likes, export.posts)
    likes = output.judged(LIKE_LOAD.folder, validated, LIKE_REASONS, as_files=True)
    output.report_counts()
    return likes


def apply_new_blacklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the reply trees listed in new blacklist files from the cleaned comments table.

    The ``comments`` table is created from the export on the first run. The ids to delete are
    recorded in the write-ahead log ``deleted_comments``, so the next run completes an interrupted
    one.
    """
    output = Output(spark, output_dir)
    export = read_export(spark, data_dir)
    comments_table = KeyedTable(
        output.folder / "comments", RESOLVED_COMMENT_SCHEMA, ["comment_id"]
    )
    comments_table.create(
        lambda: cleaning.kept(
            cleaning.validate_comments(export.comments, export.blacklist)
        )
    )
    deletion_log = BatchTable(
        output.folder / "deleted_comments", "comment_id long, listed_id long"
    )
    blacklist = scan_files(output, data_dir, BLACKLIST)

    def find_comments_to_delete() -> DataFrame:
        return cleaning.expand_blacklist(comments_table.read(), blacklist).filter(
            "has_row"
        )

    comments_table.apply_logged(
        deletion_log, find_comments_to_delete, comments_table.delete
    )
    output.report_counts(
        deleted_comments=deletion_log.read([comments_table.version()]).count()
    )
    return comments_table.read().withColumnRenamed("created_ts", "event_ts")


def blacklist_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every banned comment id with the blacklist entry responsible and the distance to it."""
    export = read_export(spark, data_dir)
    return cleaning.expand_blacklist(export.comments, export.blacklist)


def unresolved_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the comments that have no root post, with where and why their parent chain breaks."""
    return cleaning.find_unresolved_comments(
        read_table(spark, data_dir, "post_comments")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported rows that are read, dropped by each rule and kept."""
    return cleaning.count_rows_by_stage(read_export(spark, data_dir))


def blacklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments the blacklist removes and the authors it indirectly affects, per post."""
    export = read_export(spark, data_dir)
    return threads.compute_blacklist_impact(export.comments, export.blacklist)


def thread_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth, width, participant count and time span of each post's thread."""
    return threads.thread_shapes(read_table(spark, data_dir, "post_comments"))


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's reply subtree size, to find the comments that start discussions."""
    return threads.compute_reply_subtree_sizes(
        read_table(spark, data_dir, "post_comments")
    )
