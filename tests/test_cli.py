"""End-to-end CLI tests, from cleaned files through topics to both live reports."""

import pytest

from tests.network import write_tables
from tests.support import JOBS, report, collect_sorted_rows
from threadmill import cli

# Synthetic input files: person 2 comments on a post by person 1, and person 3 likes it.
FILES = {
    "post_load": "10|1|2024-03-25T08:00:00Z",
    "comment_load": "20|2|2024-03-25T08:40:00Z|10|-1",
    "like_load": "3|10|2024-03-25T11:00:00Z",
    "knows": "1|3",
    "interests": "1|7\n3|7",
    "places": "01|5\n2|5",
    "studies": "1|0|2010\n4|00|2012",
    "persons": "1\n2|Ann\n3\n4\n4\n5\n 6\nseven",
    "targets": "01\n-2",
}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--weights-common-tag" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, run, awkward_dir, tmp_path):
    options = [
        "--cadence-every",
        "2h",
        "--cadence-refresh",
        "4h",
        "--result",
        tmp_path / "result",
    ]
    run("active_post_counts", awkward_dir, *options)
    windows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "window_start", "window_end"
    )
    assert {end - start for start, end in windows} == {cli.duration("120m")}


def _write_files(root):
    for folder, lines in FILES.items():
        (root / folder).mkdir()
        (root / folder / "1.csv").write_text(f"header\n{lines}\n")


@pytest.mark.parametrize(
    ("targets", "damaged"), [([], 3), (["--target-ids", "1,1"], 2)]
)
def test_builds_recommendations_from_text_files_only(
    spark, run, tmp_path, targets, damaged
):
    _write_files(tmp_path)
    run("files_to_who_to_follow", tmp_path, tmp_path / "out", *targets, "--k", "3")
    recommendations_df = spark.read.parquet(f"{tmp_path}/out/recommendations")
    ranked = [
        row[2:]
        for row in collect_sorted_rows(
            recommendations_df, "window_end", "rank", "candidate_id", "score"
        )
    ]
    assert ranked == [(2, 80), (4, 10), (5, 0)] * 2
    assert report(tmp_path / "out")["quarantine/roster"] == damaged


def _read_reports(topics_dir):
    return [
        file.read_text()
        for file in sorted(topics_dir.glob("resultStream*/batch-*/*/part-*"))
    ]


def test_published_history_produces_live_reports_and_passes_audit(spark, run, tmp_path):
    _write_files(tmp_path)
    people_dir = write_tables(tmp_path / "people", persons=[(1, True), (2, False)])
    topics_dir = tmp_path / "topics"
    run("publish_events", tmp_path, tmp_path / "publish", "--topics", topics_dir)
    replay_options = "--event-clock", "--end-of-input"
    run("live_active_post_reports", topics_dir, tmp_path / "stats", *replay_options)
    run(
        "live_follow_reports",
        topics_dir,
        people_dir,
        tmp_path / "follow",
        *replay_options,
    )

    assert _read_reports(topics_dir) == [
        "WindowStart: 2024-03-25T08:30:00Z WindowEnd: 2024-03-25T09:00:00Z #results: 1\n"
        "PostID: 10 | (1,0,1,1711356000000,2024-03-25T08:40:00Z)\n",
        "WindowStart: 2024-03-25T11:00:00Z WindowEnd: 2024-03-25T11:30:00Z #results: 1\n"
        "PostID: 10 | (1,0,1,1711364400000,2024-03-25T11:00:00Z)\n",
        "\nWindowStart: 2024-03-25T08:00:00Z WindowEnd: 2024-03-25T09:00:00Z\n"
        "1 <---> 2 ( 30 , 1 , 0 , 0 , 0 , 0 | Total: 60 ) \n\n",
        "\nWindowStart: 2024-03-25T11:00:00Z WindowEnd: 2024-03-25T12:00:00Z\n"
        "1 <---> 2 ( 30 , 1 , 0 , 0 , 0 , 0 | Total: 60 ) \n\n",
    ]
    run("audit_reports", topics_dir, people_dir, tmp_path / "audit")
    audit_df = spark.read.parquet(f"{tmp_path}/audit/windows").drop(
        "topic", "window_end"
    )
    assert collect_sorted_rows(audit_df) == [(1, 0, 0, 0)] * 4


def test_incremental_load_events_are_counted_or_marked_late(spark, run, tmp_path):
    def publish_and_report(*options):
        run(
            "publish_events",
            tmp_path,
            tmp_path / "publish",
            "--topics",
            tmp_path / "topics",
        )
        run(
            "live_active_post_reports",
            tmp_path / "topics",
            stats_dir,
            "--event-clock",
            *options,
        )

    stats_dir = tmp_path / "stats"
    _write_files(tmp_path)
    (tmp_path / "comment_load/2.csv").write_text(
        "header\n21|6|2024-03-25T11:00:00Z|10|-1\n"
    )
    publish_and_report()
    out_of_order_likes = "4|10|2024-03-25T08:45:00Z\n5|10|2024-03-25T10:59:00Z"
    (tmp_path / "like_load/2.csv").write_text(f"header\n{out_of_order_likes}\n")
    publish_and_report("--end-of-input")
    visits_df = spark.read.parquet(f"{stats_dir}/visits/batch-*")
    assert collect_sorted_rows(visits_df, "person_id") == [(2,), (3,), (5,), (6,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{stats_dir}/late/batch-*"), "person_id"
    ) == [(4,)]
    expected_counts = {
        "events": 6,
        "on_time": 4,
        "late": 1,
        "quarantine/messages": 0,
        "sent": 3,
    }
    assert report(stats_dir).items() >= expected_counts.items()
