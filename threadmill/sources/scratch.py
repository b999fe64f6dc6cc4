"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing an intermediate result as Parquet cuts its lineage, survives the loss of any executor
and tells the planner its true size. The tables go when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from threadmill.session import is_local, is_broadcastable
from threadmill.sources.filesystem import Location

_scratch_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_fallback_dir() -> str:
    return tempfile.mkdtemp(prefix="threadmill-")


def _get_scratch_root(spark: SparkSession) -> Location:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, folder or _get_local_fallback_dir())


def new_scratch_path(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the shared scratch directory."""
    return _get_scratch_root(spark) / f"threadmill-{purpose}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized as Parquet in a new scratch directory.

    ``metrics`` are aggregates observed during the write. The data is partitioned by
    ``partition_by`` and read back through ``session``, if these are given.
    """

    def __init__(
        self,
        rows: DataFrame,
        session: SparkSession | None = None,
        partition_by: str | None = None,
        **metrics: Column,
    ):
        spark = session or rows.sparkSession
        folder = new_scratch_path(spark, "scratch")
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        rows.write.parquet(folder.path, partitionBy=partition_by)
        self._storage, self._own_path = folder.hadoop()
        self._storage.deleteOnExit(self._own_path)
        self.rows = spark.read.schema(rows.schema).parquet(folder.path)
        self.metrics: dict[str, Any] = observation.get if metrics else {}
        if (scoped_tables := _scratch_scope.get()) is not None:
            scoped_tables.append(self)

    def discard(self) -> None:
        """Delete the table's files immediately. ``rows`` must not be read afterwards."""
        self._storage.delete(self._own_path, True)
        self._storage.cancelDeleteOnExit(self._own_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit, limiting storage use in long runs."""
    scoped_tables: list[ScratchTable] = []
    token = _scratch_scope.set(scoped_tables)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for table in scoped_tables:
            table.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table so that repeated reads do not recompute it."""
    return ScratchTable(rows).rows


def materialize_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for an accurate size estimate, unless it is already broadcastable.

    Spark overestimates filtered, grouped and joined tables. Materializing one reveals whether it
    is small enough to broadcast, which can avoid shuffling a much larger table.
    """
    return rows if is_broadcastable(rows) else materialize(rows)
