"""Tasks that read the interaction stream do not hold its pairs in memory."""

from tests.support import assert_matches_sql
from threadmill.plans import replays, replays_sql
from threadmill.streaming.job import LiveJob


def test_pairs_are_repartitioned_before_window_expansion(
    spark, awkward_dir, monkeypatch
):
    def spy_append(job, name, stream):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        return original_append(job, name, stream)

    plans, original_append = [], LiveJob.append
    monkeypatch.setattr(LiveJob, "append", spy_append)
    pairs = replays.stream_sliding_pairs(spark, awkward_dir)
    assert "RepartitionByExpression [low" in plans[0].partition("Expand")[2]
    assert assert_matches_sql(pairs, replays_sql.STREAM_SLIDING_PAIRS, awkward_dir) > 0
