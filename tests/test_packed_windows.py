"""Bit-packed windows give the same recommendations as one row per window, using fewer rows."""

import random

import pytest
from pyspark.sql import functions as F

from tests.network import write_tables
from tests.support import at, make_df, collect_sorted_rows
from threadmill.functions.time import HOUR
from threadmill.operators.ranking import top_k, top_k_per_bit
from threadmill.operators.recommend import RecentInteractions, Recommender
from threadmill.operators.windows import (
    pack_windows,
    explode_sliding_windows,
    unpack_windows,
)
from threadmill.plans.steps import read_target_audience


@pytest.mark.parametrize("hours", [1, 4, 130])
def test_packed_windows_match_distinct_sliding_windows_across_unix_epoch(spark, hours):
    df = spark.range(200).selectExpr(
        "timestamp_seconds(hash(id) % 200 * 3600) AS window_end", "id % 9 AS key"
    )
    packed = pack_windows(df, ["key"], hours * HOUR, HOUR)
    expected = explode_sliding_windows(df, hours * HOUR, HOUR).distinct()
    assert collect_sorted_rows(unpack_windows(packed, HOUR)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("k", [1, 4, 5])
def test_top_k_per_bit_matches_top_k_per_window(spark, k):
    rng = random.Random(k)
    rows = [(n, n % 3, rng.getrandbits(64) - 2**63) for n in range(60)]
    df = make_df(spark, "id long, stretch long, windows long", rows)
    actual = unpack_windows(
        top_k_per_bit(df, ["stretch"], [F.desc("id")], k, "windows"), HOUR
    )
    expected = top_k(unpack_windows(df, HOUR), ["window_end"], [F.desc("id")], k)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected.drop("rank"))


def test_hourly_shortlist_does_not_grow_with_friend_count(large, tmp_path):
    data_dir = write_tables(
        tmp_path,
        persons=[(n, n == 0) for n in range(2100)],
        knows=[(0, n) for n in range(100, 2100)],
    )
    rows = [(n, n + 50, at(hour)) for n in range(1, 50) for hour in range(3)]
    interactions = make_df(
        large, "owner_id long, actor_id long, event_ts timestamp", rows
    )
    recommender = Recommender(read_target_audience(large, data_dir), k=2)
    shortlist = recommender.contenders(RecentInteractions.at_every_window(interactions))
    expected = [(at(hour), n) for hour in (1, 2, 3) for n in (1, 2, 100, 101)]
    assert collect_sorted_rows(shortlist, "window_end", "candidate_id") == expected
