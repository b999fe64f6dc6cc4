"""Report lines are numbered, paginated and written in order without shuffling their text."""

from tests.plans import collect_plan_metric
from tests.support import at, make_df, collect_sorted_rows
from threadmill.operators import reports
from threadmill.operators.post_stats import SNAPSHOT_SCHEMA
from threadmill.session import cached
from threadmill.sources.topics import write_reports

POST_IDS = range(-5, 40)


def _make_stats_df(spark):
    rows = [
        (at(h), at(h + 0.5), p, 1, 2, 3, 4, 5, at())
        for p in POST_IDS[::-1]
        for h in (0, 1)
    ]
    return make_df(spark, SNAPSHOT_SCHEMA, rows)


def _lines(hour):
    window_header = (
        f"WindowStart: 2024-03-09T{hour}:00:00Z WindowEnd: 2024-03-09T{hour}:30:00Z"
    )
    post_lines = (
        f"PostID: {post_id} | (1,2,5,1709985600000,2024-03-09T12:00:00Z)"
        for post_id in POST_IDS
    )
    return [f"{window_header} #results: {len(POST_IDS)}", *post_lines]


def test_report_spanning_multiple_tasks_is_written_in_order(
    either_size, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "LINES_PER_TASK", 13)
    with cached(reports.sort_for_report(_make_stats_df(either_size))) as sorted_stats:
        lines = reports.format_post_stats_lines(sorted_stats, in_order=True)
        pages = reports.paginate(lines, lines_per_page=4, in_order=True)
        assert max(collect_plan_metric(pages, "Exchange", "shuffleRecordsWritten")) <= 8
        write_reports(pages, f"{tmp_path}/reports", in_order=True)
        expected = [
            (at(h + 0.5), *line) for h in (0, 1) for line in enumerate(_lines(12 + h))
        ]
        assert collect_sorted_rows(lines) == expected
    for hour in (12, 13):
        files = sorted(tmp_path.glob(f"reports/window=20240309T{hour}3000Z/part-*"))
        assert len(files) > 1
        assert (
            "".join(file.read_text() for file in files)
            == "\n".join(_lines(hour)) + "\n"
        )
