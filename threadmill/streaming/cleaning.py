"""Streaming cleaning rules for exports that arrive incrementally and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.cleaning import (
    RESOLVED_COMMENT_SCHEMA,
    get_rejected_rows,
    kept,
    like_rejection_reason,
)
from threadmill.operators.forest import find_nearest_marks
from threadmill.operators.joins import union_all
from threadmill.sources.scratch import materialize
from threadmill.sources.stored import BatchTable
from threadmill.streaming.first_seen import hold_for_parents, least_so_far, sighted
from threadmill.streaming.job import LiveJob, SinkTable

TIMED_LIKE_SCHEMA = (
    "person_id long, post_id long, created_ts timestamp, post_ts timestamp"
)
TRAVERSAL_SCHEMA = f"{RESOLVED_COMMENT_SCHEMA}, missing long, hops long, lowest long"


def validate_likes(job: LiveJob, likes: DataFrame, posts: DataFrame) -> BatchTable:
    """Buffer each like until its post arrives, then append it to ``likes`` or to quarantine."""
    valid_table = BatchTable(job.folder / "likes", TIMED_LIKE_SCHEMA)
    quarantine_table = BatchTable(
        job.folder / "quarantine/likes", f"{TIMED_LIKE_SCHEMA}, reason string"
    )

    def validate_batch(matched_df: DataFrame, batch_id: int) -> None:
        validated_df = matched_df.withColumnRenamed("parent", "post_ts").select(
            "*", like_rejection_reason()
        )
        valid_table.append(kept(validated_df), batch_id)
        quarantine_table.append(get_rejected_rows(validated_df), batch_id)

    post_times_df = posts.selectExpr("post_id", "created_ts AS parent")
    job.for_each_batch(
        "likes", hold_for_parents(job, "post", likes, post_times_df), validate_batch
    )
    job.count("quarantine/likes", lambda: quarantine_table.read().count())
    return valid_table


def _resolve_roots_in_batch(comments: DataFrame) -> DataFrame:
    """Resolve deduplicated ``comments`` to a root ``post_id``, or else a ``missing`` ancestor."""
    column_mapping = {"comment_id": "node", "reply_to_post_id": "post_id"}
    edges_df = comments.withColumnsRenamed(column_mapping).withColumn(
        "parent", F.col("reply_to_comment_id")
    )
    missing_df = (
        edges_df.selectExpr("parent AS node")
        .dropna()
        .distinct()
        .join(edges_df, "node", "left_anti")
    )
    edges_df = union_all([edges_df, missing_df.withColumn("missing", F.col("node"))])
    terminal = F.when(
        F.nvl("post_id", "missing").isNotNull(), F.struct("post_id", "missing")
    )
    traversed_df = find_nearest_marks(
        edges_df.withColumn("end", terminal).drop("post_id", "missing"), ["end"]
    )
    return traversed_df.filter("person_id IS NOT NULL").selectExpr(
        "*", "node AS comment_id", "end.*"
    )


def _jump_ancestor_pointers(matched_df: DataFrame) -> DataFrame:
    """Advance each comment's pointer to the node reached by its previously missing ancestor.

    Two path segments share the same ``lowest`` id only in a cycle, which aborts the traversal.
    """
    return matched_df.withColumns(
        {
            "post_id": F.col("parent.post_id"),
            "missing": F.expr("if(lowest = parent.lowest, NULL, parent.missing)"),
            "hops": F.expr("hops - parent.negated_hops"),
            "lowest": F.least("lowest", "parent.lowest"),
        }
    )


def resolve_roots(job: LiveJob, comments: DataFrame) -> SinkTable:
    """Append each comment to ``comments`` once its root post is resolved.

    Each comment's ancestors are traversed once within its own batch. If an ancestor is not in the
    batch, the comment is buffered until it arrives and then advanced by pointer jumping. Jump
    results are fed back as input, so even an out-of-order chain needs only O(log n) jumps. When the
    job ends, unresolved comments are written to ``waiting``.
    """
    traversals_table, jumps_table = (
        job.table(name, TRAVERSAL_SCHEMA) for name in ("climbs", "jumps")
    )

    def traverse_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = (
            sighted(batch_df, ["comment_id"], "row")
            .filter("is_new")
            .select("comment_id", "row.*")
        )
        traversed_df = _resolve_roots_in_batch(materialize(new_df))
        traversals_table.append(
            traversed_df.selectExpr("*", "1L AS hops", "comment_id AS lowest"), batch_id
        )

    def advance_pointers(matched_df: DataFrame, batch_id: int) -> None:
        # Writing an empty batch would retrigger the feedback loop indefinitely.
        if not matched_df.isEmpty():
            jumps_table.append(_jump_ancestor_pointers(matched_df), batch_id)

    def write_unresolved() -> int:
        rootless_df = (
            traversals_table.read()
            .filter("post_id IS NULL")
            .drop("post_id", "hops", "lowest")
        )
        unresolved_df = rootless_df.join(
            resolved_table.read(), "comment_id", "left_anti"
        )
        return job.output.table("waiting", unresolved_df).count()

    comment_struct = F.struct(
        "reply_to_post_id", "person_id", "created_ts", "reply_to_comment_id"
    )
    keyed_df = comments.select("comment_id", comment_struct.alias("row"))
    job.for_each_batch(
        "climbs",
        least_so_far(keyed_df, ["comment_id"], "row"),
        traverse_batch,
        "update",
    )
    job.next_stage()
    paths_df = traversals_table.stream().union(jumps_table.stream())
    # The minimum of this struct is a completed traversal if one exists, otherwise the longest.
    progress_sql = "struct(isnotnull(missing) AS open, -hops AS negated_hops, post_id, missing, lowest)"
    ancestors_df = paths_df.selectExpr(
        "comment_id AS missing", f"{progress_sql} AS parent"
    )
    matched_df = hold_for_parents(
        job, "ancestor", paths_df.filter("missing IS NOT NULL"), ancestors_df
    )
    job.for_each_batch("jumps", matched_df, advance_pointers)
    resolved_df = paths_df.filter("post_id IS NOT NULL").drop(
        "missing", "hops", "lowest"
    )
    resolved_table = job.append("comments", resolved_df)
    job.count("waiting", write_unresolved)
    return resolved_table
