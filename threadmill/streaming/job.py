"""Start, chain and stop the streaming queries of a job."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from threadmill.session import get_fixed_partitions, overridden
from threadmill.sources.backlog import BATCH_BYTES, BacklogChunker
from threadmill.sources.filesystem import Location
from threadmill.sources.output import Output
from threadmill.sources.scratch import ScratchTable, scratch_scope
from threadmill.sources.stored import BatchTable, RollingTable
from threadmill.streaming.tally import MetricsAccumulator

# Unbounded state will not fit on the heap, so use RocksDB with incremental checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
}
# On local disk, Hadoop already writes checksums and the default manager forks for every rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# How often downstream stages of a long-running job poll for upstream output.
STAGE_TRIGGER_INTERVAL = timedelta(seconds=1)
PASSES_PER_CLEANUP = 4

# A query copies the session's settings when it starts, so only one may start at a time.
_query_start_lock = Lock()


@dataclass(frozen=True)
class SinkTable:
    """A Parquet table that a streaming query appends to with exactly-once semantics."""

    folder: Location
    schema: StructType | str

    def read(self) -> DataFrame:
        """Return all rows committed so far."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)


class LiveJob:
    """Manages a job's streaming queries, with their tables and checkpoints in one directory.

    Without an ``interval``, the job processes the available input and exits. With one, it polls
    for new input at that interval until stopped. In both modes, a job restarted on the same
    output directory resumes from its checkpoints.

    Input is read in chunks, sized by the source's rate limit or, for a backlog, about
    ``batch_bytes``. Each chunk passes through all stages before the next is read, which bounds
    every stage's micro-batch size. The metrics in ``row_counts.json`` are updated after each chunk.
    """

    def __init__(
        self,
        output: Output,
        interval: timedelta | None = None,
        batch_bytes: int = BATCH_BYTES,
    ):
        self.output = output
        self.spark = output.spark
        self.folder = output.folder
        self._interval = interval
        self._batch_bytes = batch_bytes
        self._follows_own_tables = False
        self._queries: list[StreamingQuery] = []
        self._backlogs: list[BacklogChunker] = []
        self._chores: list[Callable[[], None]] = []
        self._last_steps: list[Callable[[], object]] = []
        self._intakes: list[tuple[str, DataStreamWriter]] = []
        self._stages: list[StreamingQuery] = []
        self._counters: dict[str, Callable[[], int]] = {}
        self._tallies: list[MetricsAccumulator] = []
        self._reported: dict[str, int] = {}
        self._tables: list[RollingTable] = []
        self._handling: list[Lock] = []
        self._settling, self._passes = Lock(), 0

    def table(
        self, name: str, schema: StructType | str, retained_batches: int = 2
    ) -> RollingTable:
        """Create an intermediate table whose batches expire once all queries have consumed them."""
        self._tables.append(RollingTable(self.folder / name, schema, retained_batches))
        return self._tables[-1]

    def tally(self, stage: str, *names: str) -> MetricsAccumulator:
        """Create an accumulator for the named metrics, which the job reports while it runs."""
        self._tallies.append(
            MetricsAccumulator(self.folder / "_tallies" / stage, names)
        )
        return self._tallies[-1]

    def figures(self) -> dict[str, int]:
        """Return the cumulative metrics of all stages since the first run in this directory."""
        return {
            name: total
            for accumulator in self._tallies
            for name, total in accumulator.totals.items()
        }

    def append(self, name: str, stream: DataFrame) -> SinkTable:
        """Start appending ``stream`` to the table ``name``."""
        table = SinkTable(
            self.folder / name, StructType.fromDDL(stream.schema.simpleString())
        )
        self._start(
            name, stream.writeStream.format("parquet").option("path", table.folder.path)
        )
        return table

    def store(
        self,
        name: str,
        table: BatchTable,
        stream: DataFrame,
        predicate: Column | None = None,
        **metrics: Column,
    ) -> None:
        """Start appending rows matching ``predicate`` to ``table``. ``metrics`` cover all rows."""
        accumulator = self.tally(name, *metrics)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if counts := table.append_observed(
                batch_df, batch_id, predicate, **metrics
            ):
                accumulator.add(batch_id, counts)

        self.consume(name, stream, write_batch)

    def consume(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Start calling ``handler`` with each micro-batch, which it must read exactly once."""
        self._start(name, stream.writeStream.foreachBatch(handler))

    def hand_over(self, name: str, stream: DataFrame) -> DataFrame:
        """Write ``stream`` to an intermediate table and return it as a downstream source."""
        table = self.table(name, stream.schema)
        self.store(name, table, stream)
        self.next_stage()
        return table.stream()

    def admit(
        self,
        name: str,
        source: DataFrame,
        handler: Callable[[DataFrame, int], None],
        on_batch_complete: Callable[[int], None],
    ) -> None:
        """Ingest each micro-batch of ``source`` through ``handler``, which may read it only once.

        The next batch is read only after all stages have processed the current one and
        ``on_batch_complete`` has run. The query's start is therefore deferred to :meth:`catch_up`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)
            if not self._settle():
                raise InterruptedError(
                    f"a stage stopped before it had finished batch {batch_id}"
                )
            on_batch_complete(batch_id)

        self._intakes.append(
            (name, self._triggered(source.writeStream.foreachBatch(process_batch)))
        )
        self.next_stage()

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Start calling ``handler`` with each micro-batch and its id. Failed batches are replayed.

        The batch is materialized first, so its state updates run once however often ``handler``
        reads it. This also enables adaptive query execution, which streaming plans lack. Scratch
        tables are scoped to the batch.
        """
        self._handling.append(handler_lock := Lock())

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with handler_lock, scratch_scope():
                handler(ScratchTable(batch_df, self.spark).rows, batch_id)

        self._start(
            name, stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def count(self, name: str, counter: Callable[[], int]) -> None:
        """Register a metric that is computed and reported only when the job ends."""
        self._counters[name] = counter

    def backlog(
        self, name: str, schema: StructType | str, sort_cols: Sequence[str]
    ) -> BacklogChunker:
        """Create a backlog that this job processes in chunks while it runs."""
        self.next_stage()
        released_table = self.table(f"backlog/{name}/released", schema)
        backlog = BacklogChunker(
            self.folder / "backlog" / name, released_table, sort_cols, self._batch_bytes
        )
        self._backlogs.append(backlog)
        return backlog

    @property
    def keeps_running(self) -> bool:
        """Whether the job keeps polling for input until it is stopped."""
        return self._interval is not None

    def while_running(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to run each time a job with an interval has caught up."""
        self._chores.append(callback)

    def once_caught_up(self, callback: Callable[[], object]) -> None:
        """Register ``callback`` to run once, after the input available at startup is processed."""
        self._last_steps.append(callback)

    def next_stage(self) -> None:
        """Mark a stage boundary. Call before starting a query that streams this job's output."""
        self._follows_own_tables = True

    def catch_up(self) -> None:
        """Run until backlogs are drained and no query has input, including downstream feedback."""
        while self._intakes:
            self._queries.insert(0, self._launch(*self._intakes.pop()))
        while True:
            previous_offsets = self._positions()
            for source_query in self._queries[: len(self._queries) - len(self._stages)]:
                source_query.processAllAvailable()
            self._settle()
            if not self._is_active():
                return
            if (
                sum(backlog.release() for backlog in self._backlogs)
                or self._positions() != previous_offsets
            ):
                continue
            if not self._last_steps:
                return
            self._last_steps.pop(0)()

    def run(self) -> None:
        """Block until the job ends. If one query fails, the others are stopped too."""
        try:
            self.catch_up()
            while self.keeps_running and self._is_active():
                for callback in self._chores:
                    callback()
                time.sleep(self._interval.total_seconds())
                self.catch_up()
        finally:
            self.stop()
        final_counts = {name: counter() for name, counter in self._counters.items()}
        self.output.report_counts(**self.figures(), **final_counts)

    def stop(self) -> None:
        """Stop all queries."""
        for query in self._queries:
            if query.isActive:
                query.stop()

    def _settle(self) -> bool:
        """Drain each stage in order, then report metrics. Return False if any stage has stopped."""
        with self._settling:
            self._passes += 1
            tables_to_clean = (
                self._tables if self._passes % PASSES_PER_CLEANUP == 0 else []
            )
            cleanup_candidates = [
                (table, table.in_place()) for table in tables_to_clean
            ]
            for stage in self._stages:
                stage.processAllAvailable()
            if (metrics := self.figures()) != self._reported:
                self.output.report_counts(**metrics)
                self._reported = metrics
            if not all(stage.isActive for stage in self._stages):
                return False
            with ExitStack() as lock_stack:
                for handler_lock in self._handling if cleanup_candidates else []:
                    lock_stack.enter_context(handler_lock)
                for table, consumed_ids in cleanup_candidates:
                    table.retire(consumed_ids)
            return True

    def _triggered(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.keeps_running:
            interval = (
                min(self._interval, STAGE_TRIGGER_INTERVAL)
                if self._follows_own_tables
                else self._interval
            )
            return writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
        return writer if self._follows_own_tables else writer.trigger(availableNow=True)

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", (self.folder / "_checkpoints" / name).path
        )
        settings = {
            **STATE_STORE_SETTINGS,
            **(LOCAL_DISK_SETTINGS if self.folder.is_local() else {}),
        }
        settings["spark.sql.shuffle.partitions"] = str(get_fixed_partitions(self.spark))
        with _query_start_lock, overridden(self.spark, settings):
            return writer.start()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        self._stages.append(self._launch(name, self._triggered(writer)))
        self._queries.append(self._stages[-1])

    def _is_active(self) -> bool:
        for query in self._queries:
            if failure := query.exception():
                raise failure
        return any(query.isActive for query in self._queries)

    def _positions(self) -> list[list[str]]:
        progress_reports = (query.lastProgress for query in self._queries)
        return [
            [source.endOffset for source in progress.sources]
            for progress in progress_reports
            if progress
        ]
