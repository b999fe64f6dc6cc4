"""Streaming jobs give the same results regardless of batch boundaries, failures and restarts."""

import random
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.network import generate_edge_case_network, write_table
from tests.support import (
    JOBS,
    assert_matches_sql,
    at,
    connect_duckdb,
    report,
    collect_sorted_rows,
    get_reference_sql,
)
from threadmill.functions.lateness import LatenessPolicy
from threadmill.plans import replays_sql
from threadmill.session import estimated_bytes
from threadmill.sources.backlog import BacklogChunker
from threadmill.sources.messages import EVENT_TOPICS
from threadmill.sources.output import Output
from threadmill.sources.scratch import materialize
from threadmill.sources.stored import BatchTable
from threadmill.sources.tables import SCHEMAS
from threadmill.streaming import (
    cleaning,
    ingest,
)
from threadmill.streaming.job import LiveJob
from threadmill.streaming.topic_clock import Clock
from threadmill.streaming.topic_windows import topic_windows

NETWORK = generate_edge_case_network()


def _make_heartbeat(arrival_ts):
    return (*[None] * 7, arrival_ts)


def _split_into_batches(rows, num_batches):
    batch_size = -(-len(rows) // num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _make_feed_batches(num_batches):
    sorted_rows = sorted(NETWORK["feed"], key=lambda row: (row[-1], row[0]))
    return _split_into_batches(
        [*sorted_rows, _make_heartbeat(datetime(9999, 1, 1, tzinfo=UTC))], num_batches
    )


class FolderSource:
    """A directory-backed streaming source that simulates live input for one table."""

    def __init__(self, spark, base_dir, name):
        self.folder = base_dir / f"inbox-{name}"
        self.name = name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self.folder))

    def deliver(self, rows):
        staging_file = self.folder / f".{len(list(self.folder.iterdir()))}.parquet"
        write_table(staging_file, self.name, rows)
        staging_file.rename(self.folder / staging_file.name[1:])


class CrashingJob(LiveJob):
    """A job that fails after ``failing_query`` writes a batch, but before Spark commits it."""

    def __init__(self, output, failing_query):
        super().__init__(output)
        self.victim = failing_query

    def for_each_batch(self, name, stream, handler, mode="append"):
        def handle_and_crash(batch, batch_id):
            handler(batch, batch_id)
            raise ConnectionError("crashed on purpose")

        selected_handler = handle_and_crash if name == self.victim else handler
        super().for_each_batch(name, stream, selected_handler, mode)


def _run_batches_with_crash(spark, work_dir, start, failing_query, **pieces):
    """Restart the job for each input batch, injecting a crash on the second, and return its output."""
    sources = [FolderSource(spark, work_dir, name) for name in pieces]
    streams = [source.stream for source in sources]
    for batch_index, source_batches in enumerate(zip(*pieces.values(), strict=True)):
        for source, rows in zip(sources, source_batches, strict=True):
            source.deliver(rows)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                failing_job = CrashingJob(Output(spark, work_dir), failing_query)
                start(failing_job, *streams)
                failing_job.run()
        job = LiveJob(Output(spark, work_dir))
        table = start(job, *streams)
        job.run()
    assert not spark.streams.active
    return table.read()


def _count(data_dir, sql, condition="true"):
    return len(
        connect_duckdb(data_dir).execute(f"FROM ({sql}) WHERE {condition}").fetchall()
    )


def test_deduplicates_redeliveries_across_restarts(spark, awkward_dir, tmp_path):
    start = ingest.drop_redeliveries
    result = _run_batches_with_crash(
        spark, tmp_path, start, "first_copies", feed=_make_feed_batches(3)
    )
    retained_count = assert_matches_sql(
        result, replays_sql.STREAM_DROP_REDELIVERIES, awkward_dir
    )
    assert report(tmp_path) == {"dropped_copies": len(NETWORK["feed"]) - retained_count}


def test_resolves_roots_for_out_of_order_replies(spark, awkward_dir, tmp_path):
    comments = random.Random(0).sample(
        NETWORK["post_comments"], len(NETWORK["post_comments"])
    )
    batches_by_table = {"post_comments": _split_into_batches(comments, 3)}
    result = _run_batches_with_crash(
        spark, tmp_path, cleaning.resolve_roots, "jumps", **batches_by_table
    )
    resolved_count = assert_matches_sql(
        result, replays_sql.STREAM_RESOLVE_ROOTS, awkward_dir
    )
    assert report(tmp_path) == {"waiting": len(set(comments)) - resolved_count}


@pytest.mark.parametrize("batches", [4, pytest.param(20, marks=pytest.mark.exhaustive)])
def test_rows_read_per_batch_stay_bounded_as_roots_and_orphans_accumulate(
    spark, tmp_path, batches
):
    def measure_rows_read(first_id):
        # Top-level comments, replies to the previous batch's top-level comments, and orphan replies.
        links = [(n, 1, None) for n in range(first_id, first_id + 10)]
        links += [(n + 10, None, n - 100) for n in range(first_id, first_id + 10)]
        links += [(n + 20, None, -n) for n in range(first_id, first_id + 10)]
        rows_before = sum(
            p.numInputRows
            for query in spark.streams.active
            for p in query.recentProgress
        )
        source.deliver(
            [
                (n, 7, at(), None, None, post_id, parent_id, None)
                for n, post_id, parent_id in links
            ]
        )
        job.catch_up()
        return (
            sum(p.numInputRows for q in spark.streams.active for p in q.recentProgress)
            - rows_before
        )

    def read_latest_batch_only(table, batch_ids=None):
        assert batch_ids == table.ids()[-1:]
        return original_read(table, batch_ids)

    source = FolderSource(spark, tmp_path, "post_comments")
    original_read = BatchTable.read
    job = LiveJob(Output(spark, tmp_path), interval=timedelta(milliseconds=100))
    cleaning.resolve_roots(job, source.stream)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(BatchTable, "read", read_latest_batch_only)
            rows_read = [measure_rows_read(100 * n) for n in range(1, batches + 1)]
    finally:
        job.stop()
    assert 0 < max(rows_read[1:]) == rows_read[1]


def test_backlog_is_streamed_in_order_in_batches_of_configured_size(spark, tmp_path):
    df = materialize(spark.range(600).repartition(4))
    received_batches = []
    job = LiveJob(Output(spark, tmp_path), batch_bytes=estimated_bytes(df) // 4 + 1)
    backlog = job.backlog("ids", df.schema, ["id"])
    backlog.add(df, 0)
    job.for_each_batch(
        "ids",
        backlog.stream(),
        lambda batch, _: received_batches.append(collect_sorted_rows(batch)),
    )
    job.run()
    assert len(received_batches) == 4
    assert [row for batch in received_batches for row in batch] == [
        (n,) for n in range(600)
    ]


def _interrupt_and_resume_replay(spark, name, data_dir, output_dir):
    """Interrupt a replay just before it releases its second input chunk, then resume it."""
    original_release = BacklogChunker.release
    released_backlogs = set()

    def release_once(backlog):
        if backlog in released_backlogs:
            raise ConnectionError("stopped on purpose")
        released_backlogs.add(backlog)
        return original_release(backlog)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BacklogChunker, "release", release_once)
        JOBS[name](spark, data_dir, output_dir)
    assert not spark.streams.active
    return JOBS[name](spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "decode_topic_messages",
        "stream_sliding_pairs",
        "stream_active_post_reports",
        "stream_follow_reports",
        "stream_idle_windows",
        "stream_slowest_topic_stats",
    ],
)
def test_replay_resumes_and_every_stage_commits_multiple_batches(
    spark, awkward_dir, tmp_path, name
):
    result = _interrupt_and_resume_replay(spark, name, awkward_dir, tmp_path)
    assert_matches_sql(result, get_reference_sql(name), awkward_dir)
    for stage_dir in (tmp_path / "_checkpoints").iterdir():
        assert list(
            stage_dir.glob("sources/*/1")
        ), f"{stage_dir.name} took all of its input at once"
    windows = [
        window_dir.name for window_dir in tmp_path.glob("topics/*/batch-*/window=*")
    ]
    assert len(windows) == len(set(windows))


def test_approx_online_people_resumes_after_interruption(spark, awkward_dir, tmp_path):
    result = _interrupt_and_resume_replay(
        spark, "approx_online_people", awkward_dir, tmp_path
    )
    exact_sql = f"SELECT window_end, events AS event_count FROM ({replays_sql.EXACT_ONLINE_PEOPLE})"
    assert_matches_sql(
        result.select("window_end", "event_count"), exact_sql, awkward_dir
    )


def test_windows_keep_closing_while_all_topics_are_idle(spark, tmp_path):
    second = timedelta(seconds=1)
    job = LiveJob(Output(spark, tmp_path), interval=second / 10)
    idle_stream = FolderSource(spark, tmp_path, "topic_messages").stream
    table = topic_windows(
        job, idle_stream, LatenessPolicy(second, second), Clock(heartbeat=second)
    )
    job.while_running(lambda: table.read().isEmpty() or job.stop())
    job.run()
    metrics = collect_sorted_rows(
        table.read(), "topic", "counted_events", "late_events", "last_heard_ts"
    )
    assert set(metrics) == {(topic, 0, 0, None) for topic in EVENT_TOPICS.values()}
