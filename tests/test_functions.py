"""Tests for column expressions and parameter validation."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.network import INVALID_IDS, INVALID_TIMESTAMPS
from tests.support import at, make_df, collect_sorted_rows
from threadmill.functions import fields, time
from threadmill.functions.lateness import LatenessPolicy
from threadmill.functions.scoring import Weights
from threadmill.operators.post_stats import SnapshotSchedule


def test_time_functions_ignore_time_zone_and_daylight_saving(large):
    timestamps = [at(minutes=20 * step, seconds=0.5) for step in range(100)]
    result = make_df(large, "ts timestamp", zip(timestamps)).select(
        "ts",
        time.shift_timestamp("ts", time.DAY).alias("later"),
        time.window_end("ts", time.HOUR).alias("end"),
        time.utc_date("ts").alias("date"),
        time.format_iso_timestamp("ts").alias("text"),
    )
    assert collect_sorted_rows(result) == [
        (
            ts,
            ts + time.DAY,
            ts.replace(minute=0, second=0, microsecond=0) + time.HOUR,
            ts.date(),
            f"{ts:%Y-%m-%dT%H:%M:%SZ}",
        )
        for ts in timestamps
    ]


def test_pre_epoch_timestamps_are_floored(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    df = make_df(
        spark, "zero timestamp, ts timestamp", [(epoch, epoch - time.MICROSECOND)]
    )
    result = df.select(
        time.window_end("ts", time.HOUR).alias("end"),
        time.millis_between("zero", "ts").alias("millis"),
        time.utc_date("ts").alias("date"),
        time.format_iso_timestamp("ts").alias("text"),
    )
    assert collect_sorted_rows(result) == [
        (epoch, -1, date(1969, 12, 31), "1969-12-31T23:59:59Z")
    ]


def _parse_texts(spark, parse, texts):
    df = make_df(spark, "text string", zip(texts))
    return dict(
        collect_sorted_rows(df.select("text", parse(F.col("text")).alias("value")))
    )


def test_parse_id_accepts_up_to_18_ascii_digits(spark):
    expected = {"0": 0, "007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        [*INVALID_IDS, "7\n"]
    )
    assert _parse_texts(spark, fields.parse_id, expected) == expected


def test_parse_time_rejects_invalid_timestamps_and_truncates_to_milliseconds(large):
    expected = dict.fromkeys([*INVALID_TIMESTAMPS, "2023-02-29T00:00:00Z"]) | {
        "2024-02-29T23:59:59.999999999Z": datetime(
            2024, 2, 29, 23, 59, 59, 999000, UTC
        ),
        "2024-03-10T02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500000, UTC),
    }
    assert _parse_texts(large, fields.parse_time, expected) == expected


def test_row_is_late_at_or_after_deadline(spark):
    arrivals = [at(minutes=31, seconds=-1e-6), at(minutes=31)]
    df = make_df(
        spark, "event_ts timestamp, arrival_ts timestamp", [(at(), a) for a in arrivals]
    )
    late_df = df.filter(LatenessPolicy().missed())
    assert collect_sorted_rows(late_df, "arrival_ts") == [(at(minutes=31),)]


@pytest.mark.parametrize(
    "build",
    [
        lambda: LatenessPolicy(disorder=timedelta(seconds=-1)),
        lambda: LatenessPolicy(every=timedelta(0)),
        lambda: SnapshotSchedule(expiry=timedelta(minutes=45)),
        lambda: SnapshotSchedule(refresh=timedelta(minutes=10)),
        lambda: Weights(common_tag=-1),
        lambda: Weights(friend=1),
    ],
)
def test_invalid_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()
