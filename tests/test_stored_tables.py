"""Tests for retries and failure recovery in stored tables and the jobs that update them."""

from pathlib import Path

import pytest

from tests.support import (
    JOBS,
    assert_matches_sql,
    make_df,
    report,
    collect_sorted_rows,
    get_reference_sql,
)
from threadmill.session import run_concurrently
from threadmill.sources import scratch, stored
from threadmill.sources.filesystem import Location
from threadmill.sources.output import Output
from threadmill.sources.stored import BatchTable, KeyedTable

ENTRY_SCHEMA = "key long, value string"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def test_batch_commit_is_atomic_and_idempotent(spark, folder):
    table = BatchTable(folder, "id long")

    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        table.commit(0, write_then_fail)
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_latest_change_per_key_is_kept_across_compactions(
    either_size, folder, monkeypatch
):
    monkeypatch.setattr(stored, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(folder, ENTRY_SCHEMA, ["key"])
    initial_rows = [
        (1, "old"),
        (2, "twice"),
        (2, "twice"),
        (3, "gone"),
        (3, "gone"),
        (None, "old"),
    ]
    table.create(lambda: make_df(either_size, ENTRY_SCHEMA, initial_rows))
    table.upsert(
        make_df(either_size, ENTRY_SCHEMA, [(1, "newer"), (None, "new"), (4, "brief")])
    )
    table.delete(make_df(either_size, "key long", [(3,), (4,)]))
    table.upsert(make_df(either_size, ENTRY_SCHEMA, [(1, "newest")]))
    table.upsert(make_df(either_size, ENTRY_SCHEMA, [(1, "a retry")]), version=1)
    assert collect_sorted_rows(table.read()) == [
        (1, "newest"),
        (2, "twice"),
        (2, "twice"),
        (None, "new"),
    ]


def test_compaction_becomes_less_frequent_as_table_grows(spark, folder, monkeypatch):
    monkeypatch.setattr(stored, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(folder, ENTRY_SCHEMA, ["key"])
    num_upserts = 12
    batch_size = 2_000
    for n in range(num_upserts):
        keys = spark.range(n * batch_size, (n + 1) * batch_size, numPartitions=1)
        table.upsert(keys.selectExpr("id AS key", "md5(string(id)) AS value"))
    assert table.read().count() == num_upserts * batch_size
    assert (
        0
        < BatchTable(folder / "snapshots", ENTRY_SCHEMA).read().count()
        <= 2 * num_upserts * batch_size
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        [df] = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("apply_new_blacklist", "delete"),
        ("merge_messages_into_feed", "upsert"),
        ("upsert_person_profiles", "upsert"),
        ("restate_stats_after_bans", "change"),
    ],
)
def test_interrupted_update_recovers_and_is_idempotent(
    spark, awkward_dir, tmp_path, name, change
):
    def fail_update(*args):
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, change, fail_update)
        JOBS[name](spark, awkward_dir, tmp_path)
    for _ in range(2):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir, tmp_path),
            get_reference_sql(name),
            awkward_dir,
        )
    change_metrics = ("inserted", "updated", "deleted_comments", "restated")
    assert not any(report(tmp_path).get(metric) for metric in change_metrics)


def test_rerun_replaces_and_archives_previous_output(
    spark, awkward_dir, empty_dir, tmp_path
):
    initial_rows = collect_sorted_rows(
        JOBS["active_post_stats"](spark, awkward_dir, tmp_path)
    )
    assert (
        initial_rows and JOBS["active_post_stats"](spark, empty_dir, tmp_path).isEmpty()
    )
    [archive_dir] = tmp_path.glob("_earlier/active_post_stats/*")
    assert (
        collect_sorted_rows(spark.read.parquet(str(archive_dir)).drop("date"))
        == initial_rows
    )
    assert {partition.name for partition in archive_dir.glob("date=*")} == {
        f"date={row[0]:%F}" for row in initial_rows
    }


def test_failed_rerun_preserves_previous_table(spark, tmp_path):
    Output(spark, tmp_path).table("ids", spark.range(3))
    with pytest.raises(Exception, match="crashed on purpose"):
        failing_df = spark.range(9).filter(
            "assert_true(id < 8, 'crashed on purpose') IS NULL"
        )
        Output(spark, tmp_path).table("ids", failing_df)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ids")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_unmanaged_directory_is_not_overwritten(spark, awkward_dir, tmp_path):
    user_file = tmp_path / "like_load" / "mine.csv"
    user_file.parent.mkdir()
    user_file.touch()
    with pytest.raises(FileExistsError):
        JOBS["filter_early_likes"](spark, awkward_dir, tmp_path)
    assert user_file.exists()
