"""Watermarking and event-time window closing, driven by the source clock.

Streams deliver rows in ``arrival_ts`` order. A row with only an ``arrival_ts`` is a *heartbeat*,
which advances the clock while the source is idle. A far-future heartbeat ends a bounded input by
closing every window. If a stream's rows can run ahead of its clock, it exposes the clock in a
``clock_ts`` column, which is a lower bound on the arrival time of all subsequent rows.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.lateness import LatenessPolicy
from threadmill.functions.time import (
    timestamp_from_micros,
    to_micros,
    millis_between,
    window_end,
)
from threadmill.operators.joins import union_all
from threadmill.sources.stored import BatchTable
from threadmill.streaming.job import LiveJob

IS_HEARTBEAT = "delivery_id IS NULL"
CLOCK_COLUMN = "clock_ts"
END_MICROS = int(datetime(9999, 1, 1, tzinfo=UTC).timestamp()) * 10**6
END_OF_INPUT = f"timestamp_micros({END_MICROS})"
WINDOW_BOUNDS = ("window.start AS window_start", "window.end AS window_end")


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Filter out heartbeats, keeping only event rows."""
    return df.filter(f"NOT {IS_HEARTBEAT}")


def time_window(
    column: str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Return a tumbling window, or a sliding window if ``slide`` is given."""
    return F.window(
        column,
        *(f"{to_micros(span)} microseconds" for span in (duration, slide or duration)),
    )


def store_late_rows(
    job: LiveJob, stream: DataFrame, policy: LatenessPolicy
) -> BatchTable:
    """Append rows that arrived after their window closed to the side table ``late``.

    Also record the ``read``, ``on_time`` and ``late`` row counts as job metrics.
    """
    annotated_df = drop_heartbeats(stream).withColumns(
        {
            "window_end": window_end("event_ts", policy.every),
            "late_by_ms": millis_between(policy.closes_at(), "arrival_ts"),
        }
    )
    table = BatchTable(job.folder / "late", annotated_df.schema)
    is_late = policy.missed()
    metrics = {
        "read": F.count("*"),
        "on_time": F.count_if(~is_late),
        "late": F.count_if(is_late),
    }
    job.store("late", table, annotated_df, is_late, **metrics)
    return table


def apply_watermarks(
    stream: DataFrame, policy: LatenessPolicy, predicate: Column | bool = True
) -> DataFrame:
    """Return the on-time rows matching ``predicate``, with a watermark on ``event_ts``.

    A second watermark tracks the source clock, and Spark uses the minimum of the two. A
    future-dated event therefore cannot close windows early, and Spark never has to drop an
    on-time row.
    """
    delay = f"{to_micros(policy.disorder)} microseconds"
    # The final filters reference event_ts (never null) to prevent pushdown below the watermarks.
    events_df = (
        stream.filter((~policy.missed() & predicate) | F.expr(IS_HEARTBEAT))
        .withColumn("event_ts", F.coalesce("event_ts", "arrival_ts"))
        .withWatermark("event_ts", delay)
        .filter(f"NOT {IS_HEARTBEAT} OR event_ts IS NULL")
    )
    clock_df = (
        stream.selectExpr(
            f"{CLOCK_COLUMN if CLOCK_COLUMN in stream.columns else 'arrival_ts'} AS event_ts"
        )
        .withWatermark("event_ts", delay)
        .filter("event_ts IS NULL")
    )
    return events_df.unionByName(clock_df, allowMissingColumns=True)


def on_time(
    job: LiveJob, stream: DataFrame, policy: LatenessPolicy, predicate: Column
) -> DataFrame:
    """Like :func:`apply_watermarks`, but also save late matches with :func:`store_late_rows`."""
    store_late_rows(job, stream.filter(predicate), policy)
    return apply_watermarks(stream, policy, predicate)


def emit_on_window_close(
    job: LiveJob,
    name: str,
    df: DataFrame,
    watermarked_df: DataFrame,
    duration: timedelta,
) -> DataFrame:
    """Append rows to the table ``name`` when their ``window_end`` closes, and stream that table.

    ``watermarked_df`` holds the same events as ``df``, after :func:`apply_watermarks`. The state
    store keeps only one row per open window. The data rows are buffered in files, which is far
    cheaper than keeping each in state. The buffer is read only when a window closes, and rows in
    windows that are still open are carried over.
    """
    buffer_table = BatchTable(job.folder / f"arrived_{name}", df.schema)
    carryover_table = job.table(f"open_{name}", df.schema)
    output_table = job.table(name, df.schema)
    windows_df = watermarked_df.groupBy(time_window("event_ts", duration)).count()
    closed_windows_df = windows_df.selectExpr("unix_micros(window.end) AS _closed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bound_exprs = {"first": F.min("_closed"), "last": F.max("_closed")}
        closed_bounds = buffer_table.append_observed(
            batch_df, batch_id, F.isnull("_closed"), **bound_exprs
        )
        if closed_bounds["last"] is None:
            return
        carryover_ids = [
            other_id for other_id in carryover_table.in_place() if other_id < batch_id
        ][-1:]
        new_ids = range(max(carryover_ids, default=-1) + 1, batch_id + 1)
        new_df = buffer_table.read(
            [
                other_id
                for other_id in new_ids
                if buffer_table.location(other_id).exists()
            ]
        )
        pending_df = carryover_table.read(carryover_ids).union(new_df)
        end, min_end, max_end = F.col("window_end"), *(
            timestamp_from_micros(closed_bounds[key]) for key in bound_exprs
        )
        carryover_table.append(
            pending_df.filter(end > max_end).hint("rebalance"), batch_id
        )
        # A row behind the watermark must not reopen its window.
        output_table.append(pending_df.filter(end.between(min_end, max_end)), batch_id)

    job.consume(name, union_all([df, closed_windows_df]), process_batch)
    job.next_stage()
    return output_table.stream()
