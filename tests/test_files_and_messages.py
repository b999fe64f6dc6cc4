"""Tests for on-disk text files, JSON messages and topics. All text and payloads are synthetic."""

from itertools import product
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.network import TEXTS, generate_edge_case_network
from tests.support import assert_matches_sql, at, make_df, report, collect_sorted_rows
from threadmill.operators import reports
from threadmill.plans import cleaning, cleaning_sql, ingest, profiles, profiles_sql
from threadmill.session import overridden
from threadmill.sources import messages
from threadmill.sources.filesystem import Location
from threadmill.sources.output import Output
from threadmill.sources.tables import SCHEMAS
from threadmill.sources.topics import (
    FolderTopics,
    KafkaTopics,
    build_event_records,
    from_kafka_records,
    build_report_records,
    write_reports,
)

SPECIAL_CHARACTERS = '|"\\\r\n\t\0 #a,\ufeff'
VALID_JSON_FIELDS = '"personId":1,"postId":2,"timestamp":3'


def _write(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a", encoding="utf-8") as stream:
        stream.writelines(f"{line}\n" for line in lines)


@pytest.fixture(scope="module")
def text_dir(tmp_path_factory):
    """Write the edge-case network's lines to text files and return the root directory."""
    root = tmp_path_factory.mktemp("text")
    for _, folder, name, text in generate_edge_case_network()["file_lines"]:
        _write(root / folder / name, text)
    return str(root)


def test_line_order_is_preserved_across_file_splits(spark, text_dir, awkward_dir):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "100",
        "spark.sql.files.openCostInBytes": "0",
    }
    with overridden(spark, split_conf):
        facts = profiles.scan_profile_files(spark, text_dir)
    assert_matches_sql(facts, profiles_sql.SCAN_PROFILE_FILES, awkward_dir)


def test_cleaning_and_publishing_are_idempotent(spark, text_dir, awkward_dir, tmp_path):
    for _ in range(2):
        cleaning.clean_export_files(spark, text_dir, tmp_path / "clean")
        ingest.publish_events(spark, tmp_path / "clean", tmp_path / "out")
    broker = FolderTopics(Location(spark, f"{tmp_path}/out/topics"))
    events = messages.get_decoded_events(
        messages.decode(broker.read(messages.EVENT_TOPICS.values()))
    )
    events = events.drop("message_id", "arrival_ts")
    assert_matches_sql(events, cleaning_sql.CLEAN_EXPORT_FILES, awkward_dir)


def test_rejected_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    _write(
        tmp_path / "blacklist/a b.csv", "by|comment_id", "x|007", "x|7", "x|seven", "7"
    )
    _write(tmp_path / "blacklist/c.csv", "id", "8")
    assert collect_sorted_rows(
        ingest.scan_blacklist_files(spark, tmp_path, tmp_path / "out")
    ) == [(7, 2)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/blacklist")
    assert collect_sorted_rows(quarantine_df, "file_name", "line_text", "reason") == [
        ("a b.csv", "7", "wrong number of fields"),
        ("a b.csv", "x|seven", "bad comment_id"),
        ("c.csv", "8", "header lacks a column"),
    ]
    expected_counts = {
        "read/blacklist": 5,
        "accepted/blacklist": 2,
        "quarantine/blacklist": 3,
    }
    assert report(tmp_path / "out") == expected_counts


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(SPECIAL_CHARACTERS) | st.text(), min_size=40, max_size=40
    )
)
@example(TEXTS)
@example(["".join(chars) for chars in product(SPECIAL_CHARACTERS, repeat=3)])
def test_pipe_separated_files_round_trip_arbitrary_text(spark, texts):
    df = make_df(
        spark, "n long, a string, b string", [(n, t, t) for n, t in enumerate(texts)]
    )
    assert collect_sorted_rows(
        Output(spark).files("texts", df.coalesce(2))
    ) == collect_sorted_rows(df)


class _FailAfterPublishTopics(FolderTopics):
    def publish(self, topic, df, batch_id):
        super().publish(topic, df, batch_id)
        raise ConnectionError("lost before the batch was signed off")


def test_publish_retry_sends_each_line_exactly_once(spark, tmp_path):
    _write(tmp_path / "post_load/1.csv", "header", "010|2|2024-03-25T08:15:02.5Z|more")
    _write(tmp_path / "comment_load/1.csv", "header")
    _write(tmp_path / "like_load/1.csv", "header", *["3|10|2024-03-25T09:00:00Z"] * 2)
    failing_broker = _FailAfterPublishTopics(Location(spark, f"{tmp_path}/out/topics"))
    with pytest.raises(ConnectionError):
        ingest.publish_events(spark, tmp_path, tmp_path / "out", topics=failing_broker)
    _write(tmp_path / "like_load/2.csv", "header", "4|10|2024-03-25T10:00:00Z")

    published = collect_sorted_rows(
        ingest.publish_events(spark, tmp_path, tmp_path / "out")
    )
    assert [topic for topic, _ in published] == ["likeStream"] * 3 + ["postStream"]
    assert published[-1][1] == (
        '{"creationDate":"2024-03-25T08:15:02.5Z","timestamp":1711354502500,'
        '"personId":2,"eventType":"p","postId":10}'
    )
    assert report(tmp_path / "out") == {
        "postStream": 1,
        "commentStream": 0,
        "likeStream": 3,
    }


def test_decode_validates_messages_strictly(spark):
    expected = {
        f" {{ {VALID_JSON_FIELDS} }}\n": None,
        f'{{"postId":"x",{VALID_JSON_FIELDS},"commentId":[],"more":{{"postId":null}}}}': None,
        f'{{{VALID_JSON_FIELDS},"postId":-9223372036854775808}}': None,
        f'{{{VALID_JSON_FIELDS},"postId":9223372036854775808}}': "postId is not an integer",
        f'{{{VALID_JSON_FIELDS},"postId":2.0}}': "postId is not an integer",
        f'{{{VALID_JSON_FIELDS},"personId":"1"}}': "personId is not an integer",
        f'{{{VALID_JSON_FIELDS},"timestamp":10000000000000}}': "timestamp is out of range",
        f'{{{VALID_JSON_FIELDS},"timestamp":9223372036854775807}}': "timestamp is out of range",
        f'{{{VALID_JSON_FIELDS},"more":NaN}}': "not one JSON object",
        f"{{{VALID_JSON_FIELDS},}}": "not one JSON object",
        f"{{{VALID_JSON_FIELDS}}}]": "not one JSON object",
        f"{{{VALID_JSON_FIELDS}}},{{{VALID_JSON_FIELDS}}}]": "not one JSON object",
        "": "not one JSON object",
        None: "no payload",
    }
    rows = [(n, "likeStream", at(), payload) for n, payload in enumerate(expected)]
    messages_df = make_df(spark, SCHEMAS["topic_messages"], rows)
    rejection_reasons = collect_sorted_rows(
        messages.decode(messages_df), "message_id", "reason"
    )
    assert rejection_reasons == list(enumerate(expected.values()))


def test_resent_kafka_records_are_deduplicated(spark):
    lines = make_df(
        spark,
        "payload string, copy long",
        [(f"{{{VALID_JSON_FIELDS}}}", copy) for copy in (1, 2)],
    )
    records = build_event_records(lines)
    assert records.columns == ["value", "headers"]
    headerless_records = records.withColumn("headers", F.lit(None))
    position_columns = {
        "partition": F.lit(0),
        "offset": F.monotonically_increasing_id(),
    }
    metadata_columns = {
        "topic": F.lit("likeStream"),
        "timestamp": F.lit(at()),
        **position_columns,
    }
    received = from_kafka_records(
        records.union(records).union(headerless_records).withColumns(metadata_columns)
    )
    ids = collect_sorted_rows(
        messages.get_decoded_events(messages.decode(received)), "message_id"
    )
    assert len(ids) == len(set(ids)) == 4


def test_builds_one_kafka_record_per_report_in_window_order(large):
    rows = [(at(hour), n, f"{hour}.{n}") for hour in (3, 1, 2) for n in range(30)]
    lines = make_df(large, "window_end timestamp, line_no long, line_text string", rows)
    records = build_report_records(reports.paginate(lines, lines_per_page=4))
    assert [
        tuple(row) for record in records for row in record.drop("headers").collect()
    ] == [("".join(f"{hour}.{n}\n" for n in range(30)), 0) for hour in (1, 2, 3)]


@pytest.mark.parametrize("hours", [(3, 1, 2), ()])
def test_each_report_uses_separate_kafka_write(large, monkeypatch, hours):
    rows = [(at(hour), page, f"{hour}.{page}\n") for hour in hours for page in (1, 0)]
    pages = make_df(large, "window_end timestamp, page_no long, report string", rows)
    broker, writes = KafkaTopics(large, "unused"), []
    monkeypatch.setattr(
        broker,
        "_send",
        lambda _, records: writes.append(collect_sorted_rows(records, "value")),
    )
    broker.publish_reports("reports", pages, batch_id=0)
    assert writes == [[(f"{hour}.0\n{hour}.1\n",)] for hour in sorted(hours)]


def test_long_report_is_split_into_ordered_files(large, tmp_path):
    texts = [f"line {n}" for n in range(500)]
    rows = [(at(1), n, text) for n, text in enumerate(texts)] + [(at(2), 0, "alone")]
    lines = make_df(large, "window_end timestamp, line_no long, line_text string", rows)
    write_reports(reports.paginate(lines, lines_per_page=40), f"{tmp_path}/reports")
    long_report_files, short_report_files = (
        sorted(w.glob("part-*")) for w in sorted(tmp_path.glob("reports/window=*"))
    )
    assert (
        len(long_report_files) > 1
        and long_report_files[0].parent.name == "window=20240309T130000Z"
    )
    assert "".join(file.read_text() for file in long_report_files) == "".join(
        f"{text}\n" for text in texts
    )
    assert [file.read_text() for file in short_report_files] == ["alone\n"]
