"""Parquet tables with idempotent writes in numbered batches.

Each batch is written to a staging directory and committed by renaming it. Readers never see a
partial batch, and a committed batch is never rewritten. Like Spark's own streaming checkpoints,
this requires storage with atomic renames and a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.operators.joins import semi_join, null_safe_key, salted_join
from threadmill.session import estimated_bytes
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import materialize

BATCH_PREFIX = "batch-"
CHANGES_PER_SNAPSHOT = 32
RETIRED_AT_ONCE = 12


class BatchDirectory:
    """A directory of numbered batches, each committed atomically."""

    def __init__(self, folder: Location):
        self.folder = folder

    def location(self, batch_id: int) -> Location:
        """Return the path of a batch once committed."""
        return self.folder / f"{BATCH_PREFIX}{batch_id:010d}"

    def ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            int(name.removeprefix(BATCH_PREFIX))
            for name in self.folder.names(BATCH_PREFIX)
        ]

    def next_id(self) -> int:
        """Return the next batch ID."""
        return max(self.ids(), default=-1) + 1

    def commit(self, batch_id: int, write_fn: Callable[[str], None]) -> bool:
        """Stage a batch with ``write_fn`` and commit it. Return False if it already exists."""
        if self.location(batch_id).exists():
            return False
        staging = self._new_staging(batch_id)
        write_fn(staging.path)
        staging.rename_to(self.location(batch_id))
        return True

    def _new_staging(self, batch_id: int) -> Location:
        return self.folder / "_staging" / f"{batch_id}-{uuid.uuid4().hex}"


class BatchTable(BatchDirectory):
    """An append-only table."""

    def __init__(self, folder: Location, schema: StructType | str):
        super().__init__(folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append ``rows`` as a batch unless it already exists, and return the stored batch."""
        self.commit(batch_id, rows.select(self.schema.names).write.parquet)
        return self.read([batch_id])

    def append_observed(
        self,
        rows: DataFrame,
        batch_id: int,
        condition: Column | None = None,
        **metrics: Column,
    ) -> dict[str, int]:
        """Append the ``rows`` matching ``condition``, unless the batch exists or would be empty.

        Returns ``metrics`` over the unfiltered rows. The rows are always evaluated exactly once,
        as a stateful micro-batch requires.
        """
        observation = Observation()
        condition = F.lit(True) if condition is None else condition
        metric_cols = (expr.alias(name) for name, expr in metrics.items())
        observed_df = rows.observe(
            observation, F.count_if(condition).alias("_kept"), *metric_cols
        )
        writer = observed_df.filter(condition).select(self.schema.names).write
        if self.location(batch_id).exists():
            writer.save(format="noop", mode="append")
        else:
            staging = self._new_staging(batch_id)
            writer.parquet(staging.path)
            if observation.get["_kept"]:
                staging.rename_to(self.location(batch_id))
            else:
                fs, staging_path = staging.hadoop()
                fs.delete(staging_path, True)
        return {
            name: value for name, value in observation.get.items() if name in metrics
        }

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self.ids() if batch_ids is None else batch_ids
        if not selected_ids:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.folder.spark.range(0).select(*nulls).filter(F.lit(False))
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(
            *(self.location(batch_id).path for batch_id in selected_ids)
        )

    def before(self, batch_id: int, last: int | None = None) -> DataFrame:
        """Read the batches before ``batch_id``, optionally only the ``last`` most recent ones."""
        earlier_ids = [other_id for other_id in self.ids() if other_id < batch_id]
        return self.read(earlier_ids[-last:] if last else earlier_ids)

    def stream(self, **options: int) -> DataFrame:
        """Read the table as a stream, passing ``options`` to the file source."""
        reader = self.folder.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet((self.folder / f"{BATCH_PREFIX}*").path)


class RollingTable(BatchTable):
    """A table that archives old batches to a subdirectory to bound the cost of streaming it.

    A stream lists all active batches on every poll and does not see archived ones. The latest
    ``min_batches`` batches always stay active. :meth:`read` still returns every batch.
    """

    def __init__(
        self, folder: Location, schema: StructType | str, min_batches: int = 2
    ):
        super().__init__(folder, schema)
        self._keep = min_batches
        self._retired = BatchDirectory(folder / "_retired")
        self._retired_below = self.in_place()[0] if self._retired.folder.exists() else 0

    def in_place(self) -> list[int]:
        """Return the IDs of the active (unarchived) batches in ascending order."""
        return super().ids()

    def location(self, batch_id: int) -> Location:
        """Return the path of a batch, whether active or archived."""
        is_archived = batch_id < self._retired_below
        return (
            self._retired.location(batch_id)
            if is_archived
            else super().location(batch_id)
        )

    def ids(self) -> list[int]:
        """Return all batch IDs, including archived ones, in ascending order."""
        return self._retired.ids() + self.in_place()

    def next_id(self) -> int:
        """Return the next batch ID."""
        return max(self.in_place(), default=-1) + 1

    def before(self, batch_id: int, last: int | None = None) -> DataFrame:
        """Like :meth:`BatchTable.before`, but list archived batches only when needed."""
        earlier_ids = [other_id for other_id in self.in_place() if other_id < batch_id]
        if last and len(earlier_ids) >= last:
            return self.read(earlier_ids[-last:])
        return super().before(batch_id, last)

    def retire(self, consumed_ids: Sequence[int]) -> None:
        """Archive the oldest batches consumed by every stream, once enough have accumulated."""
        if len(consumed_ids) >= self._keep + RETIRED_AT_ONCE:
            for batch_id in consumed_ids[: -self._keep]:
                self.location(batch_id).rename_to(self._retired.location(batch_id))
                self._retired_below = batch_id + 1


class KeyedTable:
    """A merge-on-read table whose upserts and deletes by key scale with the size of the change.

    It stores a snapshot plus subsequent change sets; reads apply the latest change per key. Once
    enough change sets accumulate and their size reaches the snapshot's, they are compacted into a
    new snapshot. Compaction cost is thus proportional to the changes, regardless of table size.
    Key comparison is null-safe, and the initial snapshot may contain duplicate keys.
    """

    def __init__(self, folder: Location, schema: StructType | str, keys: Sequence[str]):
        self._snapshots = BatchTable(folder / "snapshots", schema)
        fields = [
            *self._snapshots.schema,
            *StructType.fromDDL("_version long, _deleted boolean"),
        ]
        self._changes = BatchTable(folder / "changes", StructType(fields))
        self.keys, self.columns = list(keys), self._snapshots.schema.names
        self._last_weighed = 0

    def version(self) -> int:
        """Return the version of the latest change set, or 0 if there is none."""
        return max(self._changes.ids(), default=0)

    def create(self, rows: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot. ``rows`` is not called if a snapshot already exists."""
        if not self._snapshots.ids():
            self._snapshots.append(rows(), 0)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace one row per key. An already applied ``version`` is skipped."""
        self.change(rows, F.lit(False), version)

    def delete(self, keys: DataFrame, version: int | None = None) -> None:
        """Logically delete all rows with these keys; the data remains in older files."""
        schema = self._snapshots.schema
        nulls = {
            f.name: F.lit(None).cast(f.dataType)
            for f in schema
            if f.name not in self.keys
        }
        self.change(keys.select(self.keys).withColumns(nulls), F.lit(True), version)

    def apply_logged(
        self,
        log: BatchTable,
        entry: Callable[[], DataFrame],
        apply_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Append ``entry()`` to the write-ahead ``log``, then apply it as the next version.

        If an interrupted run left an unapplied entry, ``apply_fn`` is called on that entry first.
        """
        pending_version = self.version() + 1
        if log.location(pending_version).exists():
            apply_fn(log.read([pending_version]), pending_version)
        version = self.version() + 1
        apply_fn(log.append(entry(), version), version)

    def read(self) -> DataFrame:
        """Return the current rows by merging pending changes into the latest snapshot."""
        snapshot, pending_versions = self._parts()
        if not pending_versions:
            return snapshot
        changes = self._changes.read(pending_versions)
        if len(pending_versions) > 1:
            changes = self._newest(changes)
        join_key = null_safe_key(self.keys)
        changed_keys = changes.withColumns(join_key).select(*join_key)
        unchanged = salted_join(
            snapshot.withColumns(join_key), changed_keys, list(join_key), "left_anti"
        )
        return unchanged.select(self.columns).union(
            changes.filter("NOT _deleted")[self.columns]
        )

    def compact(self) -> None:
        """Merge all change sets into a new snapshot. Older directories are no longer read."""
        self._snapshots.append(self.read(), self.version())

    def change(
        self, rows: DataFrame, is_deleted: Column, version: int | None = None
    ) -> None:
        """Atomically delete the keys of rows matching ``is_deleted`` and upsert the other rows."""
        version = self.version() + 1 if version is None else version
        if version < 1:
            raise ValueError(f"change sets are numbered from 1, got {version}")
        metadata_cols = {
            "_version": F.lit(version).cast("long"),
            "_deleted": is_deleted,
        }
        self._changes.append(rows.withColumns(metadata_cols), version)
        if (
            version - max([self._last_weighed, *self._snapshots.ids()])
            >= CHANGES_PER_SNAPSHOT
        ):
            self._last_weighed = version
            snapshot, pending_versions = self._parts()
            if estimated_bytes(self._changes.read(pending_versions)) >= estimated_bytes(
                snapshot
            ):
                self.compact()

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key across multiple change sets."""
        latest = F.max_by(F.struct(*self.columns, "_deleted"), "_version").alias("last")
        return changes.groupBy(*self.keys).agg(latest).select("last.*")

    def _parts(self) -> tuple[DataFrame, list[int]]:
        """Return the latest snapshot and the versions of the change sets written after it."""
        snapshot_ids = self._snapshots.ids()[-1:]
        pending_versions = [
            version for version in self._changes.ids() if [version] > snapshot_ids
        ]
        return self._snapshots.read(snapshot_ids), pending_versions


class TimeKeyedTable(KeyedTable):
    """A keyed table whose first key is a non-null timestamp and whose changes mostly add new ones.

    Reads deduplicate by version only for timestamps that appear in multiple change sets. All other
    rows are read directly, without a shuffle.
    """

    def _newest(self, changes: DataFrame) -> DataFrame:
        time_key = self.keys[:1]
        times = changes.groupBy(time_key).agg(
            F.expr("min(_version) < max(_version) AS _revised")
        )
        revised_times = materialize(times.filter("_revised").select(time_key))
        latest = super()._newest(semi_join(changes, revised_times))
        return latest.union(
            salted_join(changes, revised_times, time_key, "left_anti")[latest.columns]
        )
