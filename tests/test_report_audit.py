"""Tests for parsing, validating and reconciling published reports, using synthetic data."""

from tests.plans import collect_plan_metric
from tests.support import at, make_df, collect_sorted_rows
from threadmill import session
from threadmill.operators.report_audit import (
    POST_STATS_LAYOUT,
    RECOMMENDATIONS_LAYOUT,
    reconcile_entries,
    parse_reports,
    count_verdicts,
)
from threadmill.sources.filesystem import Location
from threadmill.sources.topics import FolderTopics

WINDOW_HEADER = "WindowStart: 2024-03-09T12:00:00Z WindowEnd: 2024-03-09T13:00:00Z"
REPORT_LINE_SCHEMA = "report_id string, part string, line_id long, line_text string"


def _format_post_line(post_id, comment_count=1):
    return (
        f"PostID: {post_id} | ({comment_count},0,1,1709985600000,2024-03-09T12:00:00Z)"
    )


def _lines(spark, **reports):
    rows = [
        (report_id, "", *line)
        for report_id, texts in reports.items()
        for line in enumerate(texts)
    ]
    return make_df(spark, REPORT_LINE_SCHEMA, rows[::-1])


def test_invalid_reports_are_fully_rejected_and_valid_reports_reconciled(spark):
    lines = _lines(
        spark,
        a=[
            f"{WINDOW_HEADER} #results: 5",
            _format_post_line(1),
            _format_post_line(2, 9),
            _format_post_line(3),
            _format_post_line(5),
            _format_post_line(5),
        ],
        b=[f"{WINDOW_HEADER} #results: 1", _format_post_line(1)],
        c=[_format_post_line(1)],
        d=[f"{WINDOW_HEADER} #results: 2", _format_post_line(1)],
        e=[f"{WINDOW_HEADER} #results: 1", _format_post_line(10**19)],
        f=[f"{WINDOW_HEADER} #results: 0"] * 2,
    )
    entries, rejected = parse_reports(lines, POST_STATS_LAYOUT)
    assert collect_sorted_rows(rejected.groupBy("report_id", "reason").count()) == [
        ("b", "window is reported again", 2),
        ("c", "no header", 1),
        ("d", "wrong number of lines", 2),
        ("e", "unreadable line", 2),
        ("f", "several headers", 2),
    ]
    expected_rows = [
        (at(1), post_id, 1, 0, 1, 1709985600000, at()) for post_id in (1, 2, 4, 5)
    ]
    reconciled = reconcile_entries(
        entries,
        make_df(spark, entries.schema.toDDL(), expected_rows),
        POST_STATS_LAYOUT,
    )
    assert collect_sorted_rows(count_verdicts(reconciled)) == [(at(1), 1, 2, 1, 1)]


def test_recommendation_rank_follows_line_order_per_target(spark):
    pairs = [(1, 9), (2, -4), (1, 3)]
    texts = [
        f"{a} <---> {b} ( 30 , 0 , 0 , 0 , 0 , -10000 | Total: -9970 ) "
        for a, b in pairs
    ]
    entries, rejected = parse_reports(
        _lines(spark, a=["", WINDOW_HEADER, *texts, ""]), RECOMMENDATIONS_LAYOUT
    )
    ranked = collect_sorted_rows(entries, "person_id", "rank", "candidate_id")
    assert ranked == [(1, 1, 9), (1, 2, 3), (2, 1, -4)]
    assert rejected.isEmpty()


def test_read_reports_returns_no_lines_for_empty_topic(spark, tmp_path):
    assert FolderTopics(Location(spark, str(tmp_path))).read_reports("silent").isEmpty()


def test_reconciliation_sorts_large_input_once(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 800)
    value_exprs = (f"id AS {name}" for name in POST_STATS_LAYOUT.shown)
    entries = spark.range(100).selectExpr(
        "id % 1 AS window_end", "id AS post_id", *value_exprs
    )
    summary = count_verdicts(
        reconcile_entries(entries.filter("post_id > 0"), entries, POST_STATS_LAYOUT)
    )
    assert len(collect_plan_metric(summary, "Sort", "peakMemory")) == 1
    assert collect_sorted_rows(summary.drop("window_end")) == [(99, 0, 1, 0)]
