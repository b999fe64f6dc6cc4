"""Strict parsers for text fields. Each returns null for malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for "no parent comment" in files and messages.
NULL_ID_SENTINEL = -1

ID_PATTERN = r"\A[0-9]{1,18}\z"
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z\z"


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long. Reject signs and padding, but allow leading zeros."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("long"))


def parse_parent_id(text: Column) -> Column:
    """Parse an id or the sentinel for a missing parent."""
    return F.when(text == str(NULL_ID_SENTINEL), F.lit(NULL_ID_SENTINEL)).otherwise(
        parse_id(text)
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 UTC timestamp, truncated to milliseconds. Invalid dates become null."""
    parsed_ts = F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return F.timestamp_millis(F.unix_millis(parsed_ts))


def parse_text(text: Column) -> Column:
    """Convert empty strings to null and leave other text unchanged."""
    return F.when(text != "", text)


def sentinel_to_null(parent_id: Column | str) -> Column:
    """Replace the missing-parent sentinel with null, as used in tables."""
    return F.nullif(parent_id, F.lit(NULL_ID_SENTINEL))


def null_to_sentinel(parent_id: Column | str) -> Column:
    """Replace a null parent id with the sentinel used in files and messages."""
    return F.coalesce(parent_id, F.lit(NULL_ID_SENTINEL))


def tag_ids(tags: Column | str) -> Column:
    """Extract the distinct ids from a tag list such as ``[12, 907]``, regardless of spacing."""
    matches = F.regexp_extract_all(tags, F.lit("(?<![0-9])[0-9]{1,18}(?![0-9])"), 0)
    return F.array_distinct(matches.cast("array<long>"))
