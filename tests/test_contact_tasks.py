"""Contact aggregation scales its task count with the input, even when skewed to one person."""

from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from threadmill import session
from threadmill.operators.recommend import RecentInteractions

FANS_PER_TASK, HOURS = 200, 6


def test_contact_aggregation_bounds_task_size(spark, monkeypatch):
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    num_fans = num_tasks * FANS_PER_TASK
    monkeypatch.setattr(session, "TASK_BYTES", 24 * FANS_PER_TASK)
    counts = spark.range(num_fans * HOURS).selectExpr(
        f"timestamp_seconds(id % {HOURS} * 3600) AS window_end",
        f"if(id % 2 = 0, 0, id DIV {HOURS} + 1) AS owner_id",
        f"if(id % 2 = 1, 0, id DIV {HOURS} + 1) AS actor_id",
        "3L AS interactions",
    )
    windows = spark.range(HOURS).selectExpr(
        "timestamp_seconds(id * 3600) AS window_end"
    )
    people_and_candidates = spark.range(1).toDF("person_id"), spark.range(
        1, num_fans, 2
    ).toDF("candidate_id")
    with session.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        contacts = RecentInteractions(counts, windows).contacts(*people_and_candidates)
        hour = F.expr("unix_seconds(window_end) DIV 3600")
        contacts_with_task = contacts.withColumns(
            {"hour": hour, "task": F.spark_partition_id()}
        )
        actual = collect_sorted_rows(
            contacts_with_task,
            "hour",
            "person_id",
            "candidate_id",
            "interactions",
            "task",
        )
    expected = [
        (n, 0, fan_id, 3 * min(n + 1, 4))
        for n in range(HOURS)
        for fan_id in range(1, num_fans, 2)
    ]
    assert [row[:-1] for row in actual] == expected
    assert len({row[-1] for row in actual}) >= num_tasks
