"""SparkSession setup and helpers for configuration, partitioning and size estimation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
TASK_BYTES = 16 << 20


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on the ``spark-submit`` master, or locally with ``local_cores`` threads."""
    options = dict(RECOMMENDED_SETTINGS)
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
        options["spark.ui.showConsoleProgress"] = "false"
    options.update(overrides or {})
    return SparkSession.builder.appName("threadmill").config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that is not coalesced later, such as streaming state."""
    if is_local(spark):
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return get_shuffle_partitions(spark)


def split_by(rows: DataFrame, keys: Sequence[str], tasks: float) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into at least ``tasks`` partitions, unless ``tasks <= 1``.

    Spark sizes tasks by compressed bytes, but narrow rows need many times that much memory in a
    hash table or sort. An explicit partition count is not coalesced.
    """
    if tasks <= 1:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(tasks), cores), *keys)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is the file size for stored data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the source tables of ``rows``, or None if any size is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return None if unknown_size in sizes else sum(sizes)


def estimate_task_count(rows: DataFrame, fanout: float = 1) -> float:
    """Estimate how many ``TASK_BYTES``-sized tasks are needed for ``fanout`` times the input."""
    size = estimate_input_bytes(rows)
    return (
        get_shuffle_partitions(rows.sparkSession)
        if size is None
        else size * fanout / TASK_BYTES
    )


def repartition_by_input_size(
    rows: DataFrame, keys: Sequence[str], fanout: float = 1
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with the input size.

    Use this before grouping by mostly distinct keys, where map-side aggregation saves little and
    buffers a task's entire output. ``fanout`` is the approximate number of rows per input row.
    """
    return split_by(rows, keys, estimate_task_count(rows, fanout))


def plan_hash(rows: DataFrame) -> int:
    """Return a semantic hash that is equal for DataFrames with the same optimized plan."""
    return rows._jdf.queryExecution().optimizedPlan().semanticHash()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold.

    Spark broadcasts such a table automatically, and none of its keys can overload a task, so
    operators skip skew handling. This check does not trigger a Spark job.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
