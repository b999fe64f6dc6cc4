"""Parse published reports into typed rows and reconcile them against expected results.

The input has one row per line: a ``report_id``, the ordering columns ``part`` and ``line_id``, and
the ``line_text``. No step requires a whole report in a single task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.fields import parse_time
from threadmill.operators import reports
from threadmill.operators.joins import salted_join, union_all
from threadmill.operators.ranking import with_row_number
from threadmill.operators.recommend import FEATURES
from threadmill.session import repartition_by_input_size
from threadmill.sources.scratch import materialize, materialize_for_size_estimate

VERDICTS = ("equal", "different", "missing", "extra")
# Fields parsed as timestamps; all others are parsed as integers.
TIMESTAMP_COLUMNS = ("window_start", "window_end", "last_activity_ts")
# Size multiplier: entries repeat across windows, so they compress better than events.
ENTRY_GROWTH = 2


@dataclass(frozen=True)
class LineLayout:
    """A line format: a ``text`` template and the names of the ``fields`` that fill it."""

    text: str
    fields: tuple[str, ...]

    def cells(self) -> Column:
        """Extract the raw field strings from ``line_text``, or null if it does not match."""
        captures = tuple(
            r"([\dT:-]+Z)" if name in TIMESTAMP_COLUMNS else r"(-?\d+)"
            for name in self.fields
        )
        pattern = rf"\A{re.escape(self.text) % captures}\z"
        replacement = " ".join(f"${i}" for i in range(1, len(captures) + 1))
        raw_values = F.split(F.regexp_replace("line_text", pattern, replacement), " ")
        return F.when(F.col("line_text").rlike(pattern), raw_values)

    def typed(self, array_col: str) -> Column:
        """Parse the raw fields into a struct, or null if any field fails to parse."""
        raw_values = {name: F.col(array_col)[i] for i, name in enumerate(self.fields)}
        values = [
            (
                parse_time(raw) if name in TIMESTAMP_COLUMNS else raw.try_cast("long")
            ).alias(name)
            for name, raw in raw_values.items()
        ]
        return F.when(~F.greatest(*map(F.isnull, values)), F.struct(*values))


@dataclass(frozen=True)
class ReportLayout:
    """A report format: one ``header`` line and any number of ``entry`` lines identified by ``key``.

    If the key includes ``rank``, it is the entry's position among those sharing the other columns
    of the key.
    """

    header: LineLayout
    entry: LineLayout
    key: tuple[str, ...]

    @property
    def shown(self) -> list[str]:
        """The names of an entry's non-key fields."""
        return [name for name in self.entry.fields if name not in self.key]


POST_STATS_LAYOUT = ReportLayout(
    LineLayout(reports.POST_STATS_HEADER, ("window_start", "window_end", "entries")),
    LineLayout(
        reports.POST_STATS_LINE,
        ("post_id", "comment_count", "reply_count", "unique_users_hourly")
        + ("last_activity_ms", "last_activity_ts"),
    ),
    ("post_id",),
)
RECOMMENDATIONS_LAYOUT = ReportLayout(
    LineLayout(reports.WINDOW_HEADER, ("window_start", "window_end")),
    LineLayout(reports.RECOMMENDATION_LINE, ("person_id", "candidate_id", *FEATURES)),
    ("person_id", "rank"),
)


def to_report_precision(stats: DataFrame) -> DataFrame:
    """Truncate each post's last activity time to report precision: milliseconds and seconds."""
    whole_seconds = F.timestamp_seconds(F.unix_seconds("last_activity_ts"))
    millis = F.unix_millis("last_activity_ts")
    return stats.withColumns(
        {"last_activity_ms": millis, "last_activity_ts": whole_seconds}
    )


def _validate_reports(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return each report's ``window_end`` and its rejection ``reason``, which is null if valid."""
    summary = lines.groupBy("report_id").agg(
        F.max("header").alias("header"),
        F.count("header").alias("headers"),
        F.count("entry").alias("entries"),
        F.count_if("has_text").alias("lines"),
    )
    reason = F.when(F.col("headers") == 0, "no header")
    reason = reason.when(F.col("headers") > 1, "several headers")
    reason = reason.when(F.expr("lines > headers + entries"), "unreadable line")
    if "entries" in layout.header.fields:
        reason = reason.when(
            F.expr("header.entries <> entries"), "wrong number of lines"
        )
    validated = summary.select("report_id", "header.window_end", reason.alias("reason"))
    first_report_id = F.min("report_id").over(
        Window.partitionBy("window_end", "reason")
    )
    duplicate_reason = F.when(
        F.col("report_id") > first_report_id, "window is reported again"
    )
    return materialize(
        validated.withColumn("reason", F.nvl("reason", duplicate_reason))
    )


def parse_reports(
    lines: DataFrame, layout: ReportLayout
) -> tuple[DataFrame, DataFrame]:
    """Return typed entries from valid reports, and lines from rejected ones with a ``reason``."""
    extracted = lines.withColumns(
        {"header": layout.header.cells(), "entry": layout.entry.cells()}
    )
    typed = {
        "header": layout.header.typed("header"),
        "entry": layout.entry.typed("entry"),
    }
    # Raw text is not materialized. Only rejected reports need it, and those are re-read.
    has_text = F.col("line_text") != ""
    parsed = materialize(
        extracted.withColumns({**typed, "has_text": has_text}).drop("line_text")
    )
    validated = _validate_reports(parsed, layout)
    joined = salted_join(parsed, validated, ["report_id"])
    valid_lines = joined.filter("reason IS NULL AND entry IS NOT NULL")
    entries = valid_lines.select("window_end", "part", "line_id", "entry.*")
    if "rank" in layout.key:
        entries = with_row_number(
            materialize(entries), ["window_end", layout.key[0]], ["part", "line_id"]
        )
    rejected = materialize_for_size_estimate(validated.filter("reason IS NOT NULL"))
    rejected_lines = salted_join(lines, rejected, ["report_id"]).select(
        *lines.columns, "reason"
    )
    return entries.select("window_end", *layout.key, *layout.shown), rejected_lines


def reconcile_entries(
    published: DataFrame, expected: DataFrame, layout: ReportLayout
) -> DataFrame:
    """Return every key on either side with both sides' values and one of ``VERDICTS``.

    An expected entry that is duplicated in a report is classified as ``different``.
    """
    key = ["window_end", *layout.key]
    values = F.struct(*layout.shown)
    sides = {"published": published, "expected": expected}
    combined = union_all(
        df.select(*key, values.alias(name)) for name, df in sides.items()
    )
    verdict = """CASE WHEN count(published) = 0 THEN 'missing' WHEN count(expected) = 0 THEN 'extra'
                      WHEN count(*) = 2 AND max(published) = max(expected) THEN 'equal'
                      ELSE 'different' END AS verdict"""
    # Map-side aggregation saves nothing, so sort only after the shuffle. Id-first order is fastest.
    group_cols = [*layout.key, "window_end"]
    grouped = repartition_by_input_size(combined, group_cols, ENTRY_GROWTH).groupBy(
        group_cols
    )
    reconciled = grouped.agg(
        *(F.max(name).alias(name) for name in sides), F.expr(verdict)
    )
    return reconciled.select(*key, *sides, "verdict")


def count_verdicts(reconciled: DataFrame) -> DataFrame:
    """Count the entries with each verdict per window."""
    counts = (
        F.count_if(F.col("verdict") == name).alias(f"{name}_rows") for name in VERDICTS
    )
    return reconciled.groupBy("window_end").agg(*counts)
