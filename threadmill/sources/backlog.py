"""An ordered backlog of rows, released to a stream one bounded chunk at a time."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.session import estimated_bytes, get_fixed_partitions
from threadmill.sources.filesystem import Location
from threadmill.sources.stored import BatchDirectory, RollingTable

BATCH_BYTES = 1 << 30
FILES_PER_CHUNK = 8
CHUNK_COLUMN = "_portion"


class BacklogChunker:
    """Splits loads of any size into chunks of about ``batch_bytes``, ordered by ``order_by``.

    Chunks are released to the stream by atomic rename, so their order does not depend on file
    modification times and a restarted job resumes with the pending chunks.
    """

    def __init__(
        self,
        folder: Location,
        released_table: RollingTable,
        order_by: Sequence[str],
        batch_bytes: int,
    ):
        if batch_bytes < 1:
            raise ValueError(f"batch_bytes must be positive, got {batch_bytes}")
        self._order = order_by
        self._batch_bytes = batch_bytes
        self._waiting = BatchDirectory(folder / "waiting")
        self._released = released_table
        self._next_load = 0
        self._portions = deque[Location]()

    def add(self, rows: DataFrame, load_id: int) -> None:
        """Enqueue ``rows`` of known size. Idempotent per ``load_id``, which starts at 0."""
        # Split even a small first load in two so that results appear before it is fully processed.
        num_chunks = max(
            math.ceil(estimated_bytes(rows) / self._batch_bytes), 1 if load_id else 2
        )
        tasks_per_chunk = min(get_fixed_partitions(rows.sparkSession), FILES_PER_CHUNK)
        rows = rows.select(self._released.schema.names)
        partitioned_df = rows.repartitionByRange(
            num_chunks * tasks_per_chunk, *self._order
        )
        chunk_id = F.lpad(
            F.floor(F.spark_partition_id() / tasks_per_chunk).cast("string"), 10, "0"
        )
        writer = partitioned_df.withColumn(CHUNK_COLUMN, chunk_id).write.partitionBy(
            CHUNK_COLUMN
        )
        self._waiting.commit(load_id, writer.parquet)

    def release(self) -> bool:
        """Release the next chunk to the stream. Return False if no chunks are pending."""
        while not self._portions:
            if not (load_dir := self._waiting.location(self._next_load)).exists():
                return False
            self._portions.extend(
                load_dir / name for name in load_dir.names(CHUNK_COLUMN)
            )
            self._next_load += 1
        self._portions.popleft().rename_to(
            self._released.location(self._released.next_id())
        )
        return True

    def stream(self) -> DataFrame:
        """Return the released chunks as a streaming DataFrame."""
        return self._released.stream()
