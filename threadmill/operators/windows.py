"""Sliding windows built from rows that are already aggregated per tumbling window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.time import (
    to_micros,
    require_multiple,
    shift_timestamp,
    window_end,
)
from threadmill.session import repartition_by_input_size
from threadmill.sources.scratch import materialize_for_size_estimate

WINDOWS_PER_BITMAP = 64


def get_nonempty_windows(events: DataFrame, slide: timedelta) -> DataFrame:
    """Return the ``window_end`` of each window that contains at least one ``event_ts``."""
    return materialize_for_size_estimate(
        events.select(window_end("event_ts", slide).alias("window_end")).distinct()
    )


def explode_windows_until(
    df: DataFrame, last_end: Column | str, slide: timedelta
) -> DataFrame:
    """Repeat each row for every ``window_end`` from its own up to ``last_end``, inclusive."""
    first_end = F.unix_micros("window_end")
    last_end = F.unix_micros(last_end)
    window_ends = F.when(
        first_end <= last_end, F.sequence(first_end, last_end, F.lit(to_micros(slide)))
    )
    exploded = df.withColumn("window_end", F.explode(window_ends))
    return exploded.withColumn("window_end", F.timestamp_micros("window_end"))


def explode_sliding_windows(
    df: DataFrame, horizon: timedelta, slide: timedelta
) -> DataFrame:
    """Repeat each row for every sliding window of length ``horizon`` that contains its window."""
    require_multiple("horizon", horizon, slide)
    return explode_windows_until(
        df, shift_timestamp("window_end", horizon - slide), slide
    )


def pack_windows(
    df: DataFrame, keys: Sequence[str], horizon: timedelta, slide: timedelta
) -> DataFrame:
    """Encode each key's distinct sliding windows as bitmaps instead of one row per window.

    Covers the same windows as :func:`explode_sliding_windows`. ``stretch`` identifies a block of
    64 consecutive windows, and the ``windows`` bitmap has one bit for each of them.
    """
    require_multiple("horizon", horizon, slide)
    first_index = f"unix_micros(window_end) DIV {to_micros(slide)}"
    index_ranges = df.selectExpr(
        *keys,
        f"{first_index} AS _from",
        f"{first_index} + {horizon // slide - 1} AS _to",
    )
    blocks_sql = (
        "explode(sequence(shiftright(_from, 6), shiftright(_to, 6))) AS stretch"
    )
    start_mask = (
        f"shiftleft(-1L, int(greatest(_from - stretch * {WINDOWS_PER_BITMAP}, 0)))"
    )
    end_mask = f"shiftrightunsigned(-1L, int(greatest((stretch + 1) * {WINDOWS_PER_BITMAP} - 1 - _to, 0)))"
    by_block = index_ranges.selectExpr("*", blocks_sql).groupBy(*keys, "stretch")
    return by_block.agg(F.expr(f"bit_or({start_mask} & {end_mask}) AS windows"))


def unpack_windows(packed: DataFrame, slide: timedelta) -> DataFrame:
    """Expand the bitmaps from :func:`pack_windows` into one ``window_end`` row per set bit."""
    return (
        packed.selectExpr(
            "*", f"explode(sequence(0, {WINDOWS_PER_BITMAP - 1})) AS _bit"
        )
        .filter("getbit(windows, _bit) = 1")
        .selectExpr(
            f"timestamp_micros((stretch * {WINDOWS_PER_BITMAP} + _bit) * {to_micros(slide)}) AS window_end",
            "* EXCEPT (stretch, windows, _bit)",
        )
    )


def count_sliding_distinct(
    df: DataFrame,
    keys: Sequence[str],
    member_cols: Sequence[str],
    horizon: timedelta,
    slide: timedelta,
) -> DataFrame:
    """Count distinct ``members`` exactly and sum ``events`` per key and sliding window.

    ``df`` must have ``window_end`` and ``events``. Each occurrence of a member counts only until
    its next occurrence, which turns the distinct count into a sum, so members can be aggregated
    before the rows are exploded into overlapping windows. ``occupied`` is true if the latest slide
    interval of a window contains rows.
    """
    member_window = Window.partitionBy(*member_cols, *keys).orderBy("window_end")
    valid_until = F.least(
        F.lead("window_end").over(member_window), shift_timestamp("window_end", horizon)
    )
    group_keys = [*keys, *member_cols, "window_end"]
    occurrences = (
        repartition_by_input_size(df, group_keys)
        .groupBy(group_keys)
        .agg(F.sum("events").alias("events"))
    )
    intervals = (
        repartition_by_input_size(occurrences, [*member_cols, *keys])
        .withColumn("until", valid_until)
        .groupBy(*keys, "window_end", "until")
        .agg(F.count("*").alias("members"), F.sum("events").alias("events"))
        .withColumn("since", F.col("window_end"))
    )
    return (
        explode_sliding_windows(intervals, horizon, slide)
        .groupBy("window_end", *keys)
        .agg(
            F.expr("sum(if(window_end < until, members, 0))").alias("members"),
            F.sum("events").alias("events"),
            F.expr("bool_or(window_end = since)").alias("occupied"),
        )
    )
