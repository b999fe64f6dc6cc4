"""Topic consumption tests: per-topic clocks, rate limits and running counts. Events are synthetic."""

import json
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    JOBS,
    assert_matches_sql,
    at,
    make_df,
    report,
    collect_sorted_rows,
    get_reference_sql,
)
from threadmill import cli
from threadmill.functions.time import HOUR, to_micros
from threadmill.plans import replays, replays_sql
from threadmill.sources.filesystem import Location
from threadmill.sources.messages import EVENT_TOPICS
from threadmill.sources.output import Output
from threadmill.sources.stored import BatchTable
from threadmill.sources.topics import FolderTopics, KafkaTopics, from_kafka_records
from threadmill.streaming.job import LiveJob
from threadmill.streaming.topic_clock import Clock, TopicTimestamps
from threadmill.streaming.topic_feed import TIMED_EVENT_SCHEMA, TopicFeed

KAFKA_RECORD_SCHEMA = (
    "topic string, partition int, offset long, timestamp timestamp, value string, "
    "headers array<struct<key string, value string>>"
)


def _make_payload(hour):
    fields = {"personId": 1, "postId": 2, "commentId": 3, "replyToCommentId": -1}
    return json.dumps({"timestamp": int(at(hour).timestamp() * 1000), **fields})


def _events(spark, hours):
    rows = [
        (_make_payload(hour), int(at(hour).timestamp() * 1000), 1) for hour in hours
    ]
    return make_df(spark, "payload string, event_ms long, copy long", rows)


def _make_like_records(spark, hour_by_partition):
    """Build a single-file batch of Kafka records with one like per partition at the given hour."""
    rows = [
        ("likeStream", n, hour, at(hour), _make_payload(hour), [])
        for n, hour in hour_by_partition.items()
    ]
    return make_df(spark, KAFKA_RECORD_SCHEMA, rows).coalesce(1)


@pytest.mark.parametrize(
    ("by_events", "hidden", "late"),
    [(False, [], 0), (True, [], 0), (True, ["partition"], 1)],
)
def test_clock_waits_for_lagging_partition_when_partition_id_is_known(
    spark, tmp_path, by_events, hidden, late
):
    source = BatchTable(Location(spark, f"{tmp_path}/inbox"), KAFKA_RECORD_SCHEMA)
    for hour in range(2):
        source.append(_make_like_records(spark, {0: hour, 1: hour + 5}), hour)
    job = LiveJob(Output(spark, tmp_path))
    messages = from_kafka_records(source.stream(maxFilesPerTrigger=1)).drop(*hidden)
    TopicFeed(job, messages, Clock(by_events), awaited="l")
    job.run()
    expected_counts = {"counted/likeStream": 4 - late, "late/likeStream": late}
    assert report(tmp_path).items() >= expected_counts.items()


def test_clock_waits_for_inactive_partition_across_restarts_until_idle_timeout(
    spark, tmp_path
):
    def run_and_get_clock(hour_by_partition):
        source.append(_make_like_records(spark, hour_by_partition), source.next_id())
        job = LiveJob(Output(spark, tmp_path))
        clock = Clock(by_events=True, idle_timeout=3 * HOUR)
        TopicFeed(job, from_kafka_records(source.stream()), clock, awaited="l")
        job.run()
        return max(
            collect_sorted_rows(
                BatchTable(job.folder / "events", TIMED_EVENT_SCHEMA).read(), "clock_ts"
            )
        )[0]

    source = BatchTable(Location(spark, f"{tmp_path}/inbox"), KAFKA_RECORD_SCHEMA)
    assert run_and_get_clock({0: 0, 1: 1}) == at(0)
    assert run_and_get_clock({1: 2}) == at(0)
    assert run_and_get_clock({1: 3}) == at(3)


def test_arrival_clock_waits_for_backlogged_but_not_inactive_topics():
    lagging = TopicTimestamps(1, 5, True)
    leading = TopicTimestamps(1, 9, True)
    inactive = TopicTimestamps(0, 0, False)
    assert Clock().read_up_to([lagging, leading, inactive], heartbeat=20) == 5
    assert Clock().read_up_to([inactive, inactive], heartbeat=20) == 20
    assert Clock(merged=True).read_up_to([lagging, leading, inactive], heartbeat=0) == 9


def test_idle_timeout_for_empty_topic_starts_at_first_arrival():
    clock = Clock(by_events=True, idle_timeout=HOUR)
    hour_micros = to_micros(HOUR)
    topics = [TopicTimestamps(7, 9 * hour_micros, True), TopicTimestamps(0, 0, False)]
    assert (
        clock.time(
            topics, read_up_to=9 * hour_micros, first_arrival=8 * hour_micros + 1
        )
        == 0
    )
    assert (
        clock.time(topics, read_up_to=9 * hour_micros, first_arrival=8 * hour_micros)
        == 7
    )


def _run_with_failure_after_first_reports(run):
    def publish_then_fail(broker, *args):
        original_publish(broker, *args)
        raise ConnectionError("lost on purpose")

    original_publish = FolderTopics.publish_reports
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderTopics, "publish_reports", publish_then_fail)
        run()


def test_backlog_replay_recovers_counts_and_reports_after_failure(
    spark, awkward_dir, tmp_path
):
    def run():
        return replays.stream_backlog_progress(spark, awkward_dir, tmp_path, rounds=3)

    _run_with_failure_after_first_reports(run)
    assert len(list(tmp_path.glob("events/batch-*"))) == 1
    progress = run()
    assert_matches_sql(
        progress, replays_sql.build_backlog_progress_query(3), awkward_dir
    )
    num_reports = len(list(tmp_path.glob("topics/resultStream1/batch-*/window=*")))
    assert (
        max(collect_sorted_rows(progress, "reports_sent"))
        == (num_reports,)
        == (report(tmp_path)["sent"],)
    )


def test_export_publishes_results_exactly_once_after_failure_and_rerun(
    spark, awkward_dir, tmp_path
):
    def run():
        return JOBS["export_to_result_topics"](spark, awkward_dir, tmp_path)

    _run_with_failure_after_first_reports(run)
    num_messages = assert_matches_sql(
        run(), get_reference_sql("export_to_result_topics"), awkward_dir
    )
    files = set(tmp_path.glob("topics/*/batch-*/**/part-*"))
    counts = report(tmp_path)
    num_events = sum(report(tmp_path / "publish").values())
    assert (counts["sent"], counts["events"], counts["follow/events"]) == (
        num_messages,
        num_events,
        num_events,
    )
    assert (
        len(list(tmp_path.glob("topics/*/batch-*/window=*")))
        == num_messages
        == run().count()
    )
    assert (set(tmp_path.glob("topics/*/batch-*/**/part-*")), report(tmp_path)) == (
        files,
        counts,
    )


def test_kafka_stream_deduplicates_and_evicts_expired_ids(spark, tmp_path):
    def process_batch(batch_id, *ids):
        # Each batch has older records than the previous one to simulate a lagging partition.
        rows = [
            ("t", 0, 0, at(-99 * batch_id), n, [{"key": "record-id", "value": n}])
            for n in ids
        ]
        source.append(make_df(spark, KAFKA_RECORD_SCHEMA, rows), batch_id)
        job.catch_up()

    source = BatchTable(Location(spark, f"{tmp_path}/inbox"), KAFKA_RECORD_SCHEMA)
    job = LiveJob(Output(spark, tmp_path), interval=timedelta(milliseconds=100))
    sink = job.append(
        "read", from_kafka_records(source.stream(), timedelta(milliseconds=100))
    )
    try:
        process_batch(0, "a", "b", "a")
        process_batch(1, "b", "c")
        time.sleep(0.3)
        process_batch(2, "d")
    finally:
        job.stop()
    assert collect_sorted_rows(sink.read(), "payload") == [(name,) for name in "abcd"]
    state = spark.read.format("statestore").load(f"{tmp_path}/_checkpoints/read")
    assert collect_sorted_rows(state, "key.record_id") == [("d",)]


def test_kafka_options_and_limits_are_passed_to_connector(spark, tmp_path, monkeypatch):
    argv = [
        "live_topic_windows",
        "kafka://unused:1",
        "out",
        "--kafka-option",
        "kafka.acks=a=b",
    ]
    args = cli.build_parser().parse_args(argv)
    broker = cli._create_topics(spark, args.topics, args)
    reads = []
    writes = []
    records = BatchTable(Location(spark, str(tmp_path)), KAFKA_RECORD_SCHEMA).stream()
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _, **options: reads.append(options) or records
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: writes.append(options)
    )
    broker.subscribe(["one", "two"], batch_bytes=2560)
    broker.publish("one", _events(spark, [0, 0.1, 2]), 0)
    limits = [
        (options["subscribe"], options["maxOffsetsPerTrigger"]) for options in reads
    ]
    assert limits == [("one", 10), ("two", 10)]
    assert [options["kafka.acks"] for options in reads + writes] == ["a=b"] * 4


def test_oversized_report_fails_before_any_report_is_sent(spark, monkeypatch):
    rows = [(at(1), 0, "short\n"), *((at(2), page, "é" * 300_000) for page in range(2))]
    pages = make_df(spark, "window_end timestamp, page_no long, report string", rows)
    sent = []
    monkeypatch.setattr(
        KafkaTopics, "_send", lambda _, topic, records: sent.append(topic)
    )
    with pytest.raises(
        ValueError, match="2024-03-09T14:00:00Z .* kafka.max.request.size"
    ):
        KafkaTopics(spark, "unused").publish_reports("reports", pages, 0)
    assert not sent
    high_limit_broker = KafkaTopics(
        spark, "unused", **{"kafka.max.request.size": "2000000"}
    )
    high_limit_broker.publish_reports("reports", pages, 0)
    assert len(sent) == 2
