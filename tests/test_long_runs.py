"""State size, file listings, reads and shuffles stay bounded in long-running jobs."""

import shutil
from datetime import timedelta

import pytest

from tests.support import at, make_df, collect_sorted_rows
from threadmill.functions.time import HOUR
from threadmill.operators.bloom import BloomFilter
from threadmill.operators.post_stats import active_post_stats
from threadmill.sources import ledger
from threadmill.sources.filesystem import Location
from threadmill.sources.output import Output
from threadmill.sources.stored import BatchTable
from threadmill.streaming.job import PASSES_PER_CLEANUP, LiveJob
from threadmill.streaming.tally import MetricsAccumulator

OFFER_SCHEMA = "file_name string, payload string, event_ms long"


@pytest.fixture
def job(spark, tmp_path):
    streaming_job = LiveJob(
        Output(spark, tmp_path), interval=timedelta(milliseconds=100)
    )
    yield streaming_job
    streaming_job.stop()


@pytest.mark.parametrize("n", [30, pytest.param(1000, marks=pytest.mark.exhaustive)])
def test_consumed_batches_are_no_longer_listed(spark, tmp_path, n):
    def run(num_passes):
        job = LiveJob(Output(spark, tmp_path), interval=timedelta(milliseconds=100))
        table = job.table("numbers", "id long")
        job.for_each_batch(
            "count", table.stream(), lambda batch, _: counts.append(batch.count())
        )
        try:
            for _ in range(num_passes):
                job.catch_up()
        finally:
            job.stop()
        return table

    counts = []
    seed_table = BatchTable(Location(spark, f"{tmp_path}/numbers"), "id long")
    seed_table.append(spark.range(1, numPartitions=1), 0)
    for batch_id in range(1, n):
        shutil.copytree(seed_table.location(0).path, seed_table.location(batch_id).path)
    table = run(PASSES_PER_CLEANUP)
    assert table.in_place() == [n - 2, n - 1] and table.ids() == list(range(n))
    assert table.before(n, last=5).count() == 5
    assert table.append(spark.range(9), 0).count() == 1
    table.append(spark.range(7), table.next_id())
    run(1)
    assert counts == [n, 7]


def test_metrics_count_each_batch_once_and_recover_from_partial_write(spark, tmp_path):
    metrics_dir = Location(spark, str(tmp_path))
    for batch_id in (0, 0, 2, 4):
        MetricsAccumulator(metrics_dir, ["rows"]).add(
            batch_id, {"rows": 10}, time=batch_id
        )
    assert MetricsAccumulator(metrics_dir, ["rows"]).totals == {"rows": 30}
    (tmp_path / "tally-1.json").write_text('{"saves": ')
    recovered = MetricsAccumulator(metrics_dir, ["rows"])
    assert (recovered.totals, recovered.marks, recovered.has(4)) == (
        {"rows": 20},
        {"time": 2},
        False,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    filtered_df = BloomFilter.of(df.filter("id < 1000"), "key", 1000).sift(df, "key")
    ids = [n for (n,) in collect_sorted_rows(filtered_df, "id")]
    assert ids[:1000] == list(range(1000)) and len(ids) < 1190


def test_incremental_load_shuffle_scales_with_new_rows(spark, tmp_path, monkeypatch):
    def claim(lines):
        claimed_df = publish_ledger.claims.read(
            [publish_ledger.claim(make_df(spark, OFFER_SCHEMA, lines))]
        )
        return collect_sorted_rows(claimed_df, "payload", "copy")

    def further_copies_spy(incoming_df, claimed_df):
        input_counts.append(incoming_df.count() + claimed_df.count())
        return original_further_copies(incoming_df, claimed_df)

    input_counts = []
    original_further_copies = ledger._further_copies
    monkeypatch.setattr(ledger, "_further_copies", further_copies_spy)
    publish_ledger = ledger.PublishLedger(Location(spark, str(tmp_path)))
    old_lines = [("a", str(n), n) for n in range(5000)]
    new_lines = [("b", "7", 7), ("b", "new", 8)]
    assert len(claim(old_lines)) == 5000
    renamed_file_lines = [("c", *line[1:]) for line in old_lines]
    assert claim(renamed_file_lines + new_lines) == [("7", 2), ("new", 1)]
    assert claim(old_lines + new_lines + [("d", *line[1:]) for line in new_lines]) == [
        ("7", 3),
        ("new", 2),
    ]
    assert claim(old_lines) == []
    assert input_counts[0] == 5000 and max(input_counts[1:]) < 30
