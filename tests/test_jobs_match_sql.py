"""Compare every job that has an exact result with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import (
    LARGE_INPUT_CONF,
    JOBS,
    assert_matches_sql,
    sample_dir,
    get_reference_sql,
)
from threadmill.operators import recommend
from threadmill.session import overridden

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
MAX_CONCURRENT_JOBS = 4
MAIN_BATCH_JOBS = ("clean_export", "active_post_stats", "who_to_follow")
MAIN_JOBS = (
    *MAIN_BATCH_JOBS,
    "publish_events",
    "stream_active_posts",
    "stream_who_to_follow",
)
REPRESENTATIVE_JOBS = (
    "thread_shapes",
    "publish_events",
    "upsert_person_profiles",
    "restate_stats_after_bans",
    "author_engagement",
    "who_to_follow_everyone",
    "mutual_interaction_groups",
    "approx_similar_interests",
    "stream_hourly_interactions",
)


def _assert_no_forbidden_operators(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan], plan


@pytest.fixture(scope="module", autouse=True)
def inspected_writes():
    """Check the physical plan of every write, since jobs do most of their work in table writes."""
    original_write = DataFrame.write.fget

    def checked_write(df):
        _assert_no_forbidden_operators(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(checked_write))
        yield


@pytest.fixture(scope="class")
def results(request, spark, awkward_dir, empty_dir):
    """Run the test class's selected jobs concurrently, since each mostly waits for Spark."""
    test_class = request.cls
    data_dir = {"awkward": awkward_dir, "empty": empty_dir}.get(test_class.data)
    data_dir = data_dir or sample_dir(test_class.data)
    selected_tests = [item for item in request.session.items if item.cls is test_class]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with overridden(spark, test_class.settings), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        yield data_dir, {
            name: pool.submit(JOBS[name], spark, data_dir) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


class TestAwkwardNetwork:
    data, settings = "awkward", {}

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job(self, results, name):
        data_dir, futures = results
        result = futures[name].result()
        assert assert_matches_sql(result, get_reference_sql(name), data_dir) > 0
        _assert_no_forbidden_operators(result)


class TestRepresentativeJobsWithLargeInputConf:
    data, settings = "awkward", LARGE_INPUT_CONF

    @pytest.mark.parametrize("name", REPRESENTATIVE_JOBS)
    def test_job(self, results, name):
        data_dir, futures = results
        assert (
            assert_matches_sql(
                futures[name].result(), get_reference_sql(name), data_dir
            )
            > 0
        )


@pytest.mark.exhaustive
class TestExactJobsWithLargeInputConf(TestAwkwardNetwork):
    settings = LARGE_INPUT_CONF


@pytest.mark.exhaustive
class TestSample(TestAwkwardNetwork):
    data = "sf0.001"


class TestEmptyTables:
    data, settings = "empty", {}

    @pytest.mark.parametrize(
        "name",
        [
            pytest.param(n, marks=() if n in MAIN_JOBS else pytest.mark.exhaustive)
            for n in JOBS
        ],
    )
    def test_job(self, results, name):
        data_dir, futures = results
        result = futures[name].result()
        if get_reference_sql(name):
            assert_matches_sql(result, get_reference_sql(name), data_dir)
        else:
            assert result.isEmpty()


@pytest.mark.parametrize("name", MAIN_BATCH_JOBS)
def test_main_jobs_match_sql_on_sample_without_broadcasts(large, name):
    data_dir = sample_dir("sf0.01")
    assert (
        assert_matches_sql(
            JOBS[name](large, data_dir), get_reference_sql(name), data_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    ("operator", "plant"),
    [
        (
            "NestedLoopJoin",
            lambda df: df.crossJoin(df.sparkSession.range(2)).drop("id"),
        ),
        ("EvalPython", lambda df: df.filter(F.udf(bool, "boolean")("person_id"))),
    ],
)
def test_detects_forbidden_operator_inside_job(
    spark, awkward_dir, monkeypatch, operator, plant
):
    original_best_lists = recommend.best_lists
    monkeypatch.setattr(
        recommend, "best_lists", lambda df, k: original_best_lists(plant(df), k)
    )
    with pytest.raises(AssertionError, match=operator):
        JOBS["who_to_follow"](spark, awkward_dir)
