"""The task count for finding each parent's first delivery scales with feed size."""

import pytest

from tests.plans import collect_plan_metric
from tests.support import collect_sorted_rows
from threadmill import session
from threadmill.operators.interactions import build_feed_interactions

POSTS, DELIVERIES = 2000, 10_000


@pytest.mark.parametrize(
    ("repeated", "shuffles"), [(f"id % {POSTS}", 3), ("7", 4)], ids=["even", "flood"]
)
def test_parent_deduplication_has_bounded_task_size(
    large, monkeypatch, repeated, shuffles
):
    num_tasks = 2 * large.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(session, "TASK_BYTES", 8 * DELIVERIES // num_tasks)
    # Each like arrives before its post. Some posts are then redelivered with different authors.
    feed = large.range(DELIVERIES).selectExpr(
        *(
            "id AS delivery_id",
            f"if(id < {POSTS}, 'l', 'p') AS event_type",
            "id AS person_id",
        ),
        f"if(id < {2 * POSTS}, id % {POSTS}, {repeated}) AS post_id",
        *("bigint(NULL) AS comment_id", "comment_id AS reply_to_comment_id"),
        *("timestamp_seconds(id) AS event_ts", "event_ts AS arrival_ts"),
    )
    interactions = build_feed_interactions(feed)
    partition_counts = collect_plan_metric(interactions, "Exchange", "numPartitions")
    assert min(partition_counts) >= num_tasks
    assert len(partition_counts) == shuffles
    assert collect_sorted_rows(interactions, "actor_id", "owner_id") == [
        (n, POSTS + n) for n in range(POSTS)
    ]
