"""Format post statistics and recommendations as the text reports that consumers expect.

A report is published as *pages*: rows of ``window_end``, ``page_no`` and ``report``.
Concatenating a window's pages in page order gives its full report.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.time import format_iso_timestamp
from threadmill.operators.recommend import FEATURES
from threadmill.session import get_fixed_partitions
from threadmill.sources.scratch import materialize

# Line templates for the post statistics and recommendation reports.
WINDOW_HEADER = "WindowStart: %s WindowEnd: %s"
POST_STATS_HEADER = WINDOW_HEADER + " #results: %s"
POST_STATS_LINE = "PostID: %s | (%s,%s,%s,%s,%s)"
RECOMMENDATION_LINE = "%s <---> %s ( %s , %s , %s , %s , %s , %s | Total: %s ) "

LINES_PER_PAGE = 10_000
LINES_PER_TASK = 2_000_000

_SHOWN = ("post_id", "comment_count", "reply_count", "unique_users_hourly")


def _format_line(template: str, *values: Column | str) -> Column:
    """Like ``format_string``, but uses ``concat`` to avoid parsing the template for every row."""
    prefix, *literals = (F.lit(text) for text in template.split("%s"))
    parts = (part for pair in zip(values, literals, strict=True) for part in pair)
    return F.concat(prefix, *parts)


def _in_order(order_col: str, text: Column) -> Column:
    sorted_parts = F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))
    return F.array_join(sorted_parts["text"], "")


def sort_for_report(stats: DataFrame) -> DataFrame:
    """Sort the report columns of ``stats`` into range partitions of bounded size.

    Adds the partition id as ``_slice`` and a monotonically increasing row id as ``_place``.
    """
    sort_cols = ["window_end", "post_id"]
    spark = stats.sparkSession
    num_partitions = max(
        math.ceil(stats.count() / LINES_PER_TASK), get_fixed_partitions(spark)
    )
    posts = stats.select("window_start", "window_end", *_SHOWN, "last_activity_ts")
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return (
        posts.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
    )


def format_post_stats_lines(stats: DataFrame, in_order: bool = False) -> DataFrame:
    """Return one row per report line: a header as ``line_no`` 0, then the posts by ascending id.

    Line numbers are derived from the row id and the sizes of the preceding partitions. Set
    ``in_order`` if ``stats`` is the cached result of :func:`sort_for_report`. The lines then keep
    that order within and across partitions, so they can be paginated and written without
    shuffling any text.
    """
    sorted_stats = stats if in_order else materialize(sort_for_report(stats))
    segment_keys = ["window_end", "_slice"]
    report_window = Window.partitionBy("window_end")
    segments = sorted_stats.groupBy(segment_keys).agg(
        F.count("*").alias("posts"), F.max("_place").alias("_last")
    )
    offsets = segments.select(
        *segment_keys,
        (F.sum("posts").over(report_window.orderBy("_slice")) - F.col("_last")).alias(
            "_offset"
        ),
        F.sum("posts").over(report_window).alias("count"),
    )
    line_numbers = F.expr(
        "explode(if(_place + _offset = 1, array(0L, 1L), array(_place + _offset)))"
    )
    # Small enough to broadcast: one row per window, plus one per partition that starts mid-window.
    lines = sorted_stats.join(F.broadcast(offsets), segment_keys).withColumn(
        "line_no", line_numbers
    )
    header = _format_line(
        POST_STATS_HEADER,
        format_iso_timestamp("window_start"),
        format_iso_timestamp("window_end"),
        "count",
    )
    last_activity = F.col("last_activity_ts")
    line = _format_line(
        POST_STATS_LINE,
        *_SHOWN,
        F.unix_millis(last_activity),
        format_iso_timestamp(last_activity),
    )
    text = F.when(F.col("line_no") == 0, header).otherwise(line)
    return lines.select("window_end", "line_no", text.alias("line_text"))


def _concat_consecutive_lines(lines: DataFrame, lines_per_page: int) -> DataFrame:
    """Concatenate consecutive lines in each Arrow batch into pages numbered by their first line."""

    # Nested so that it is pickled by value and executors do not need this library installed.
    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            window_ends, line_numbers, texts = batch.columns
            page_starts = np.union1d(
                0, np.flatnonzero(line_numbers.to_numpy() % lines_per_page == 0)
            )
            page_lines = pa.ListArray.from_arrays(
                np.append(page_starts, len(batch)), texts
            )
            page_cols = [
                window_ends.take(page_starts),
                line_numbers.take(page_starts),
                pc.binary_join(page_lines, ""),
            ]
            yield pa.record_batch(page_cols, names=["window_end", "page_no", "report"])

    texts = lines.select("window_end", "line_no", _with_newline().alias("text"))
    return texts.mapInArrow(
        concat_lines, "window_end timestamp, page_no long, report string"
    )


def _with_newline() -> Column:
    return F.concat("line_text", F.lit("\n"))


def paginate(
    lines: DataFrame, lines_per_page: int = LINES_PER_PAGE, in_order: bool = False
) -> DataFrame:
    """Concatenate report lines into pages of bounded size, ending each line with a newline.

    Set ``in_order`` if the lines are already sorted, to avoid a shuffle and preserve their order.
    """
    if in_order:
        return _concat_consecutive_lines(lines, lines_per_page)
    pages = lines.groupBy(
        "window_end", F.expr(f"line_no DIV {lines_per_page}").alias("page_no")
    )
    return pages.agg(_in_order("line_no", _with_newline()).alias("report"))


def concat_pages(pages: DataFrame) -> DataFrame:
    """Concatenate the pages of each window into one ``report``."""
    return pages.groupBy("window_end").agg(
        _in_order("page_no", F.col("report")).alias("report")
    )


def format_recommendation_reports(recommendations: DataFrame) -> DataFrame:
    """Return one ``report`` per window, with each target's lines followed by a blank line."""
    line = _format_line(
        RECOMMENDATION_LINE + "\n", "person_id", "candidate_id", *FEATURES
    )
    header = _format_line(
        f"\n{WINDOW_HEADER}\n",
        format_iso_timestamp("window_start"),
        format_iso_timestamp("window_end"),
    )
    return (
        recommendations.groupBy("window_start", "window_end", "person_id")
        .agg(F.concat(_in_order("rank", line), F.lit("\n")).alias("block"))
        .groupBy("window_start", "window_end")
        .agg(_in_order("person_id", F.col("block")).alias("blocks"))
        .select("window_end", F.concat(header, "blocks").alias("report"))
    )


def to_single_pages(reports: DataFrame) -> DataFrame:
    """Represent each window's full ``report`` as a single page."""
    return reports.withColumn("page_no", F.lit(0))
