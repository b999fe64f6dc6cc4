"""Task count scales with input size while task size stays bounded."""

from pyspark.sql import functions as F

from tests.plans import collect_plan_metric
from tests.support import collect_sorted_rows
from threadmill import session
from threadmill.functions.time import HOUR
from threadmill.operators import overlap
from threadmill.operators.interactions import build_feed_interactions, windowed_counts
from threadmill.operators.windows import count_sliding_distinct

ROWS_PER_TASK = 100


def _make_multi_task_ids(spark, monkeypatch):
    """Return a DataFrame of IDs sized to fill two tasks per core, and that task count."""
    monkeypatch.setattr(session, "TASK_BYTES", 8 * ROWS_PER_TASK)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return spark.range(num_tasks * ROWS_PER_TASK), num_tasks


def test_sliding_distinct_count_has_bounded_task_size(spark, monkeypatch):
    ids, num_tasks = _make_multi_task_ids(spark, monkeypatch)
    df = ids.selectExpr(
        "timestamp_seconds(id % 2 * 3600) AS window_end",
        "id DIV 2 AS member",
        "1 AS events",
    )
    counts = count_sliding_distinct(df, [], ["member"], 2 * HOUR, HOUR)
    assert collect_plan_metric(counts, "Exchange", "numPartitions")[-2:] == [
        num_tasks,
        num_tasks,
    ]
    assert (
        collect_sorted_rows(counts, "members")
        == [(num_tasks * ROWS_PER_TASK // 2,)] * 3
    )


def test_trait_overlap_is_partitioned_by_person_with_bounded_task_size(
    spark, monkeypatch
):
    ids, num_tasks = _make_multi_task_ids(spark, monkeypatch)
    monkeypatch.setattr(overlap, "MATCHES_PER_TASK", 4 * ROWS_PER_TASK)
    traits = ids.selectExpr("id AS person_id", "string(id DIV 4) AS trait")
    empty_pairs = traits.selectExpr("person_id", "person_id AS candidate_id").limit(0)
    depths = overlap.compute_search_depths(traits, empty_pairs, 5)
    index = overlap.TraitIndex(traits, traits.toDF("candidate_id", "trait"), depths)
    pairs = index.overlaps({"shared": ""}, empty_pairs).withColumn(
        "task", F.spark_partition_id()
    )
    assignments = collect_sorted_rows(pairs, "task", "person_id", "shared")
    assert len({partition_id for partition_id, _, _ in assignments}) == num_tasks
    assert (
        len(assignments) == 3 * len(set(assignments)) == 3 * num_tasks * ROWS_PER_TASK
    )


def test_hourly_interaction_count_has_bounded_task_size(spark, monkeypatch):
    ids, num_tasks = _make_multi_task_ids(spark, monkeypatch)
    interactions = ids.selectExpr(
        "id DIV 10 AS owner_id",
        "id DIV 2 AS actor_id",
        "timestamp_seconds(id) AS event_ts",
    )
    counts = windowed_counts(interactions)
    assert collect_plan_metric(counts, "Exchange", "numPartitions") == [num_tasks]
    assert collect_sorted_rows(counts, "interactions") == [(2,)] * (
        num_tasks * ROWS_PER_TASK // 2
    )


def test_parent_join_has_bounded_task_size(large, monkeypatch):
    ids, num_tasks = _make_multi_task_ids(large, monkeypatch)
    feed = ids.selectExpr(
        *(
            "id AS delivery_id",
            "if(id % 2 = 0, 'p', 'l') AS event_type",
            "id AS person_id",
        ),
        *(
            "id DIV 2 AS post_id",
            "bigint(NULL) AS comment_id",
            "comment_id AS reply_to_comment_id",
        ),
        *("timestamp_seconds(id) AS event_ts", "event_ts AS arrival_ts"),
    )
    interactions = build_feed_interactions(feed)
    assert interactions.rdd.getNumPartitions() == 2 * num_tasks
    owner_ids = range(0, num_tasks * ROWS_PER_TASK, 2)
    assert collect_sorted_rows(interactions, "owner_id", "actor_id") == [
        (n, n + 1) for n in owner_ids
    ]
