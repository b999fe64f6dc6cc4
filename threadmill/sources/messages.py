"""Encode and decode events as JSON messages, with one topic per event type."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.fields import sentinel_to_null
from threadmill.functions.time import window_start
from threadmill.sources.tables import SCHEMAS

# Mappings from event type to topic, and from integer column to JSON field.
EVENT_TOPICS = {"p": "postStream", "c": "commentStream", "l": "likeStream"}
COMMON_FIELDS = {"epoch_ms": "timestamp", "person_id": "personId", "post_id": "postId"}
COMMENT_FIELDS = {"comment_id": "commentId", "reply_to_comment_id": "replyToCommentId"}

PARTITION_COLUMN = "partition"
REJECTED_MESSAGE_SCHEMA = f"{SCHEMAS['topic_messages']}, reason string"
MAX_EPOCH_MS = 10**13 - 1
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(events: DataFrame, event_type: str) -> DataFrame:
    """Serialize cleaned events to a JSON ``payload``, alongside ``event_ms`` and ``file_name``."""
    fields = [
        "created_text AS creationDate",
        "unix_millis(created_ts) AS timestamp",
        "person_id AS personId",
        f"'{event_type}' AS eventType",
        "post_id AS postId",
    ]
    if event_type == "c":
        fields += [f"{column} AS {field}" for column, field in COMMENT_FIELDS.items()]
    payload = f"to_json(struct({', '.join(fields)})) AS payload"
    return events.selectExpr(
        payload, "unix_millis(created_ts) AS event_ms", "file_name"
    )


def _parse_payload() -> Column:
    """Parse the payload and a trailing sentinel object as a JSON array.

    Spark stops after the first JSON value and silently ignores trailing content. The sentinel
    holds the payload's hash and is the second and last element only if the payload is exactly one
    value. Fields are read as variants so that their JSON types can be validated afterwards.
    """
    fields = ", ".join(
        f"{name}: variant" for name in (COMMON_FIELDS | COMMENT_FIELDS).values()
    )
    wrapped_payload = F.expr(
        """concat('[', payload, ',{"postId":', xxhash64(payload), '}]')"""
    )
    return F.from_json(wrapped_payload, f"array<struct<{fields}>>", STRICT_JSON_OPTIONS)


def _variant_to_long_sql(variant: str) -> str:
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS long), NULL)"


def decode(messages: DataFrame) -> DataFrame:
    """Parse messages into event columns and a rejection ``reason``, which is null if valid.

    ``payload`` is retained only for rejected messages. ``partition`` is passed through if present.
    """
    topic_cases = " ".join(
        f"WHEN '{topic}' THEN '{code}'" for code, topic in EVENT_TOPICS.items()
    )
    int_fields = COMMON_FIELDS | COMMENT_FIELDS
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the payload.
    parsed = messages.withColumn(
        "json", F.explode(F.array(_parse_payload()))
    ).selectExpr(
        *messages.columns,
        f"CASE topic {topic_cases} END AS event_type",
        f"size(json) = 2 AND {_variant_to_long_sql('get(json, 1).postId')} = xxhash64(payload) AS is_sealed",
        *(
            f"{_variant_to_long_sql(f'get(json, 0).{field}')} AS {name}"
            for name, field in int_fields.items()
        ),
    )
    is_comment = F.col("event_type") == "c"
    reason = F.when(F.isnull("event_type"), "unknown topic")
    reason = reason.when(F.isnull("payload"), "no payload")
    reason = reason.when(F.expr("is_sealed IS NOT TRUE"), "not one JSON object")
    for name, field in int_fields.items():
        is_required = is_comment if name in COMMENT_FIELDS else F.lit(True)
        reason = reason.when(is_required & F.isnull(name), f"{field} is not an integer")
    reason = reason.when(
        ~F.col("epoch_ms").between(0, MAX_EPOCH_MS), "timestamp is out of range"
    )
    return parsed.withColumn("reason", reason).select(
        "message_id",
        "topic",
        *{PARTITION_COLUMN}.intersection(messages.columns),
        "arrival_ts",
        F.expr("nvl2(reason, payload, NULL)").alias("payload"),
        "event_type",
        "person_id",
        "post_id",
        F.when(is_comment, F.col("comment_id")).alias("comment_id"),
        F.when(is_comment, sentinel_to_null("reply_to_comment_id")).alias(
            "reply_to_comment_id"
        ),
        F.expr("timestamp_millis(if(reason IS NULL, epoch_ms, NULL))").alias(
            "event_ts"
        ),
        "reason",
    )


def get_decoded_events(decoded: DataFrame) -> DataFrame:
    """Return the valid messages with the feed's columns, using ``message_id`` as the ID."""
    return decoded.filter("reason IS NULL").select(
        "message_id",
        "event_type",
        "person_id",
        "post_id",
        "comment_id",
        "reply_to_comment_id",
        "event_ts",
        "arrival_ts",
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages in the quarantine table schema."""
    rejected = decoded.filter("reason IS NOT NULL")
    return rejected.select("message_id", "topic", "arrival_ts", "payload", "reason")


def compute_topic_health(
    decoded: DataFrame, window_size: timedelta, allowed_delay: timedelta
) -> DataFrame:
    """Compute total, rejected and late counts and the max delay per topic and arrival window."""
    delay_ms = F.unix_millis("arrival_ts") - F.unix_millis("event_ts")
    return decoded.groupBy(
        "topic", window_start("arrival_ts", window_size).alias("window_start")
    ).agg(
        F.count("*").alias("messages"),
        F.count("reason").alias("rejected"),
        F.count_if(delay_ms > allowed_delay / timedelta(milliseconds=1)).alias(
            "delayed"
        ),
        F.max(delay_ms).alias("max_delay_ms"),
    )
