"""Skew-aware joins and rankings match their standard equivalents and distribute hot keys."""

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_sorted_rows
from threadmill.functions.time import HOUR
from threadmill.operators import joins, ranking
from threadmill.operators.windows import count_sliding_distinct


def _make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame whose keys are one third 7, one third null and one third uniform."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(num_rows, numPartitions=6).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large, how):
    df = _make_skewed_df(large)
    lookup_df = large.range(1, 400, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        joins.salted_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted_and_replicated(large):
    df = _make_skewed_df(large)
    salt = joins.Salt.sampled_from(df, ["key"], "lane")
    lookup_df = df.select("key").distinct()
    for salted in (salt.spread(df), salt.replicate(lookup_df)):
        bucket_counts = salted.groupBy("key").agg(
            F.count_distinct("lane").alias("lanes")
        )
        assert collect_sorted_rows(bucket_counts.filter("lanes > 1")) == [
            (7, salt.lanes),
            (None, salt.lanes),
        ]


def test_salting_distributes_duplicate_rows_deterministically(large):
    duplicates = large.range(20_000, numPartitions=16).selectExpr("id DIV 20000 AS key")
    salt = joins.Salt.sampled_from(duplicates, ["key"])
    first_run, second_run = (
        collect_sorted_rows(salt.spread(duplicates).groupBy(salt.lane).count())
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == salt.lanes


def test_many_to_many_join_with_hot_key_on_each_side(large):
    left = large.range(6000).selectExpr("id AS a", "if(id % 2 = 0, 1, id) AS key")
    right = large.range(6000).selectExpr("id AS b", "if(id % 2 = 0, 3, id) AS key")
    joined = joins.many_to_many_join(left, right, ["key"])
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "key"))


def test_cross_join_values_handles_multiple_blocks(either_size):
    num_values = 2 * joins.VALUES_PER_BLOCK + 5
    joined = joins.cross_join_values(
        either_size.range(3), either_size.range(num_values).toDF("value")
    )
    assert collect_sorted_rows(joined) == [
        (row_id, value) for row_id in range(3) for value in range(num_values)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_accumulate_across_partitions(large, keys):
    df = (
        _make_skewed_df(large, 3000)
        .fillna(7)
        .selectExpr("*", "nullif(hash(id) % 99, 0) AS value")
    )
    running_window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    sums = ranking.running_sums(df, keys, [F.desc("id")], total=F.col("id"))
    minimums = ranking.running_min(df, keys, [F.desc("id")], least=F.col("value"))
    assert collect_sorted_rows(sums) == collect_sorted_rows(
        df.withColumn("total", F.sum("id").over(running_window))
    )
    assert collect_sorted_rows(minimums) == collect_sorted_rows(
        df.withColumn("least", F.min("value").over(running_window))
    )


def test_row_numbering_splits_large_group_into_balanced_partitions(large):
    df = large.range(30_000).selectExpr("id DIV 30000 AS key", "id")
    by_partition = ranking.with_row_number(df, ["key"], ["id"]).groupBy(
        F.spark_partition_id()
    )
    rank_spans = collect_sorted_rows(
        by_partition.agg((F.max("rank") - F.min("rank")).alias("span")), "span"
    )
    assert len(rank_spans) == 3 and max(rank_spans)[0] < 13_000


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_below_and_above_limit_pushdown_threshold(large, k):
    df = large.range(4000).selectExpr("id % 2 AS key", "id")
    expected = [(key, key + 2 * n, n + 1) for key in (0, 1) for n in range(k)]
    assert collect_sorted_rows(ranking.top_k(df, ["key"], ["id"], k)) == expected


def test_join_top_ranked_respects_per_row_depth(either_size):
    depths = [1, 15, 16, 17, 32, 33, 64, 500]
    requests = make_df(
        either_size, "taker long, depth long", zip(depths, depths, strict=True)
    )
    ranked = either_size.range(1, 101).selectExpr("id AS item", "id AS rank")
    expected = [
        (depth, item) for depth in depths for item in range(1, min(depth, 100) + 1)
    ]
    assert collect_sorted_rows(ranking.join_top_ranked(requests, ranked)) == expected


def test_repeated_member_counts_once_per_sliding_window(spark):
    df = make_df(
        spark,
        "window_end timestamp, member long, events long",
        [(at(1), 1, 2), (at(2), 1, 1), (at(2), 2, 1), (at(5), 1, 1)],
    )
    assert collect_sorted_rows(
        count_sliding_distinct(df, [], ["member"], timedelta(hours=2), HOUR)
    ) == [
        (at(1), 1, 2, True),
        (at(2), 2, 4, True),
        (at(3), 2, 2, False),
        (at(5), 1, 1, True),
        (at(6), 1, 1, False),
    ]
