"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources.filesystem import Location

SCHEMAS = {
    "posts": (
        "post_id long, person_id long, created_ts timestamp, location_ip string, "
        "body_text string, tags string, forum_id long, place_id long"
    ),
    "post_comments": (
        "comment_id long, person_id long, created_ts timestamp, location_ip string, "
        "body_text string, reply_to_post_id long, reply_to_comment_id long, place_id long"
    ),
    "post_likes": "person_id long, post_id long, created_ts timestamp",
    "blacklist": "comment_id long",
    "file_lines": "line_id long, folder string, file_name string, line_text string",
    "roster_lines": "line_id long, folder string, file_name string, line_text string",
    "feed": (
        "delivery_id long, event_type string, person_id long, post_id long, comment_id long, "
        "reply_to_comment_id long, event_ts timestamp, arrival_ts timestamp"
    ),
    "topic_messages": "message_id long, topic string, arrival_ts timestamp, payload string",
    "persons": "person_id long, is_target boolean",
    "knows": "person_id long, friend_id long",
    "interests": "person_id long, tag_id long",
    "person_places": "line_id long, person_id long, place_id long",
    "person_studies": "line_id long, person_id long, org_id long",
}


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return a table's path, ``<name>.parquet``, which may be a file or a directory."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_path(spark, data_dir, name).path
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
