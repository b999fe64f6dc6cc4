"""Track published lines, with shuffle cost proportional to the amount of new data.

A line is identified by a 128-bit hash of its message and its occurrence number, ``copy``. Files
unchanged since the last run cannot add occurrences on their own, so only lines from changed files
are looked up in the unchanged files and the ledger: first by day, then through a Bloom filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.time import DAY, to_micros
from threadmill.operators.bloom import BloomFilter
from threadmill.operators.joins import semi_join, salted_join
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import ScratchTable, materialize
from threadmill.sources.stored import BatchTable

CLAIM = "payload string, event_ms long, copy long, day long, key long, check long"
FILE = "file_name string, contents struct<lines long, keys decimal(38), checks decimal(38)>"
COPIES_PER_RUN = 100_000


def _add_hash_columns(messages: DataFrame) -> DataFrame:
    day = F.floor(F.col("event_ms") * 1000 / to_micros(DAY))
    hashes = {"key": F.xxhash64("payload"), "check": F.xxhash64("event_ms", "payload")}
    return messages.withColumns({"day": day, **hashes})


def _files(lines: DataFrame) -> DataFrame:
    """Compute a ``contents`` checksum for each file, independent of line order."""
    checksum = """struct(count(*) AS lines, sum(cast(key AS decimal(28))) AS keys,
                         sum(cast(check AS decimal(28))) AS checks) AS contents"""
    return lines.groupBy("file_name").agg(F.expr(checksum))


def _further_copies(offered: DataFrame, claimed: DataFrame) -> DataFrame:
    """Number each payload's occurrences from 1 as ``copy`` and return the unclaimed ones."""
    counts = _add_hash_columns(
        offered.groupBy("event_ms", "payload").agg(F.count("*").alias("last"))
    )
    next_copy = claimed.groupBy("key", "check").agg((F.max("copy") + 1).alias("first"))
    unclaimed = (
        counts.join(next_copy, ["key", "check"], "left")
        .fillna({"first": 1})
        .filter("first <= last")
    )
    # Split ranges into chunks before exploding to avoid skew from heavily duplicated messages.
    chunks = unclaimed.withColumn(
        "first", F.expr(f"explode(sequence(first, last, {COPIES_PER_RUN}))")
    )
    copy_numbers = F.sequence(
        "first", F.least("last", F.col("first") + COPIES_PER_RUN - 1)
    )
    sorted_chunks = chunks.repartition("key", "first").sortWithinPartitions("day")
    return sorted_chunks.withColumn("copy", F.explode(copy_numbers))


class PublishLedger:
    """Records the messages claimed for publishing to one topic, with one batch per run."""

    def __init__(self, folder: Location):
        self.claims = BatchTable(folder / "claims", CLAIM)
        self._files = BatchTable(folder / "files", FILE)

    def claim(self, offered: DataFrame) -> int:
        """Append the unclaimed rows of ``offered`` to the ledger and return their batch ID.

        ``offered`` must have the columns ``file_name, payload, event_ms`` and is read repeatedly.
        """
        batch_id = self.claims.next_id()
        lines = _add_hash_columns(offered)
        claimed = self.claims.read()
        files = _files(lines)
        if batch_id:
            files = materialize(files)
            lines, claimed = self._narrowed(
                lines, claimed, self._unchanged(files, batch_id)
            )
        self.claims.append(_further_copies(lines, claimed), batch_id)
        # Mark files as processed only after all their lines have been claimed.
        self._files.append(files, batch_id)
        return batch_id

    def _unchanged(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Return the names of files whose checksum occurred at least as often in the last run."""
        previous = self._files.before(batch_id, last=1).selectExpr(
            "contents", "-1 AS more"
        )
        deltas = files.selectExpr("contents", "1 AS more").union(previous)
        seen = (
            deltas.groupBy("contents")
            .agg(F.sum("more").alias("more"))
            .filter("more <= 0")
        )
        return materialize(
            files.join(seen, "contents", "left_semi").select("file_name")
        )

    @staticmethod
    def _narrowed(
        lines: DataFrame, claimed: DataFrame, unchanged_files: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Filter both inputs to messages in changed files. A few false positives may remain."""
        changed_lines = salted_join(lines, unchanged_files, ["file_name"], "left_anti")
        changed = ScratchTable(
            changed_lines, lines=F.count("*"), days=F.collect_set("day")
        )
        bloom = BloomFilter.of(changed.rows, "key", changed.metrics["lines"])

        def prefilter(df: DataFrame) -> DataFrame:
            return bloom.sift(
                df.filter(F.col("day").isin(changed.metrics["days"])), "key"
            )

        return changed.rows.unionByName(
            semi_join(prefilter(lines), unchanged_files)
        ), prefilter(claimed)
