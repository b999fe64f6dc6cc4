"""Decode and deduplicate topic messages into a stream of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.history import EVENT_KEY
from threadmill.sources import messages as codec
from threadmill.sources.stored import BatchTable
from threadmill.sources.tables import SCHEMAS
from threadmill.streaming.first_seen import least_so_far, sighted
from threadmill.streaming.job import LiveJob


def decode_messages(job: LiveJob, messages: DataFrame) -> BatchTable:
    """Append decoded messages to ``events`` using the feed schema, and quarantine the rest.

    The message id becomes the delivery id.
    """
    events_table = BatchTable(job.folder / "events", SCHEMAS["feed"])
    quarantine_table = BatchTable(
        job.folder / "quarantine/messages", codec.REJECTED_MESSAGE_SCHEMA
    )
    accumulator = job.tally("decode", "events", "quarantine/messages")
    row_count = F.count("*")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = codec.get_decoded_events(batch_df).withColumnRenamed(
            "message_id", "delivery_id"
        )
        num_accepted = events_table.append_observed(events_df, batch_id, n=row_count)[
            "n"
        ]
        num_rejected = quarantine_table.append_observed(
            codec.get_rejected_messages(batch_df), batch_id, n=row_count
        )["n"]
        accumulator.add(
            batch_id, {"events": num_accepted, "quarantine/messages": num_rejected}
        )

    job.for_each_batch(
        "decode", codec.decode(messages.filter("message_id IS NOT NULL")), write_batch
    )
    return events_table


def drop_redeliveries(job: LiveJob, feed: DataFrame) -> BatchTable:
    """Append each event's first delivery to ``first_copies``, deduplicating with no time limit."""
    deliveries_df = feed.filter("delivery_id IS NOT NULL").select(
        *EVENT_KEY, F.struct("arrival_ts", "delivery_id").alias("first")
    )
    # Sorting is much cheaper with the timestamp as the leading key than with the event type.
    dedup_keys = EVENT_KEY[::-1]
    deduplicated_table = BatchTable(job.folder / "first_copies", feed.schema)
    duplicates_table = BatchTable(
        job.folder / "repeated", "delivery_id long, sightings long"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = sighted(batch_df, dedup_keys, "first").select("*", "first.*")
        deduplicated_table.append(events_df.filter("is_new"), batch_id)
        duplicates_table.append(events_df.filter("sightings > 1"), batch_id)

    def count_duplicates() -> int:
        counts_df = (
            duplicates_table.read()
            .groupBy("delivery_id")
            .agg(F.max("sightings").alias("copies"))
        )
        return counts_df.selectExpr("coalesce(sum(copies - 1), 0)").first()[0]

    job.for_each_batch(
        "first_copies",
        least_so_far(deliveries_df, dedup_keys, "first"),
        write_batch,
        "update",
    )
    job.count("dropped_copies", count_duplicates)
    return deduplicated_table
