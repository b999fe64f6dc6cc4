"""Message brokers for publishing and subscribing to topics, backed by directories or Kafka.

Both return ``message_id``, ``topic``, ``arrival_ts`` and ``payload``; Kafka also returns
``partition``. Each batch is published in event-time order so that consumers can process it in
bounded micro-batches.
"""

from __future__ import annotations

import re
import time
from collections.abc import Collection, Iterable, Iterator
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from threadmill.functions.time import HALF_HOUR, format_iso_timestamp, to_micros
from threadmill.operators.joins import union_all
from threadmill.operators.reports import concat_pages
from threadmill.session import get_fixed_partitions
from threadmill.sources.backlog import BATCH_BYTES
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import ScratchTable, scratch_scope
from threadmill.sources.stored import BatchDirectory, BatchTable
from threadmill.sources.tables import SCHEMAS
from threadmill.sources.text_files import line_position

MESSAGES_PER_FILE = 1_000_000
RECORD_ID_HEADER = "record-id"
DEDUP_WINDOW = timedelta(hours=6)
# Kafka limits reads by record count, so byte limits are converted using this typical message size.
MESSAGE_BYTES = 128
# The producer's default maximum request size, and the per-record overhead on top of the value.
MAX_REQUEST_BYTES = 1 << 20
RECORD_OVERHEAD_BYTES = 256


class Topics(Protocol):
    """The message broker interface used by jobs."""

    def publish(self, topic: str, messages: DataFrame, batch_id: int) -> None:
        """Publish each ``copy`` of each ``payload`` without a key, ordered by ``event_ms``."""

    def publish_reports(
        self, topic: str, pages: DataFrame, batch_id: int, in_order: bool = False
    ) -> None:
        """Publish text report pages. Set ``in_order`` if they are already range-partitioned."""

    def subscribe(
        self, topics: Collection[str], batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream the topics from the beginning, in micro-batches of about ``batch_bytes``."""

    def read(self, topics: Iterable[str]) -> DataFrame:
        """Return all messages published so far."""

    def read_reports(self, topic: str) -> DataFrame:
        """Return each ``line_text`` per ``report_id``, with sort keys ``part`` and ``line_id``."""


def _per_topic_batch_limit(
    batch_bytes: int, topics: Collection[str], unit_bytes: int = 1
) -> int:
    """Return the micro-batch size limit for each topic, in units of ``unit_bytes``."""
    if batch_bytes < 1:
        raise ValueError(f"batch_bytes must be positive, got {batch_bytes}")
    return max(batch_bytes // len(topics) // unit_bytes, 1)


def set_ordered_mtimes(folder: Location) -> None:
    """Set modification times in task and file number order, as file streams read oldest first."""

    def parse_sort_key(name: str) -> list[int]:
        return [*map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups())]

    names = sorted(folder.names("part-"), key=parse_sort_key)
    for epoch_ms, name in enumerate(names, time.time_ns() // 10**6 - len(names)):
        (folder / name).set_modified(epoch_ms)


def write_reports(pages: DataFrame, path: str, in_order: bool = False) -> None:
    """Write reports partitioned by window. A partition's files, in name order, form its report.

    Set ``in_order`` to skip the shuffle when the pages are already range-partitioned.
    """
    sort_cols = ["window", "page_no"]
    text_df = pages.select(
        F.translate(format_iso_timestamp("window_end"), ":-", "").alias("window"),
        "page_no",
        # Strip each page's trailing newline, since the text writer adds it back.
        F.expr("left(report, length(report) - 1)").alias("text"),
    )
    if not in_order:
        # File creation dominates the write cost, so partitions are not coalesced by size.
        text_df = text_df.repartitionByRange(
            get_fixed_partitions(pages.sparkSession), *sort_cols
        )
    text_df.sortWithinPartitions(*sort_cols).drop("page_no").write.partitionBy(
        "window"
    ).text(path)


class FolderTopics:
    """A broker with one directory per topic. Batches are published exactly once, even on retry."""

    def __init__(self, root: Location, messages_per_file: int = MESSAGES_PER_FILE):
        self.root = root
        self._messages_per_file = messages_per_file

    def publish(self, topic: str, messages: DataFrame, batch_id: int) -> None:
        """Write each ``payload`` with a message id and the current time as its arrival time."""
        message_id = F.xxhash64(
            F.lit(topic), F.lit(batch_id), F.monotonically_increasing_id()
        )
        envelope = {
            "message_id": message_id,
            "topic": F.lit(topic),
            "arrival_ts": F.now(),
        }
        table = self._table(topic)
        sort_cols = ["event_ms", F.xxhash64("payload"), "copy"]
        sorted_df = messages.repartitionByRange(*sort_cols).sortWithinPartitions(
            "event_ms"
        )
        writer = sorted_df.withColumns(envelope).select(table.schema.names).write

        def write_batch(path: str) -> None:
            writer.option("maxRecordsPerFile", self._messages_per_file).parquet(path)
            set_ordered_mtimes(Location(self.root.spark, path))

        table.commit(batch_id, write_batch)

    def publish_reports(
        self, topic: str, pages: DataFrame, batch_id: int, in_order: bool = False
    ) -> None:
        """Write the reports as text files, with one directory per batch and window."""
        batch_dir = BatchDirectory(self.root / topic)
        batch_dir.commit(batch_id, lambda path: write_reports(pages, path, in_order))

    def subscribe(
        self, topics: Collection[str], batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream the topics. Each micro-batch reads whole files, at least one per topic."""
        max_bytes = _per_topic_batch_limit(batch_bytes, topics)
        return union_all(
            self._table(topic).stream(maxBytesPerTrigger=max_bytes) for topic in topics
        )

    def read(self, topics: Iterable[str]) -> DataFrame:
        """Return all messages published so far."""
        return union_all(self._table(topic).read() for topic in topics)

    def read_reports(self, topic: str) -> DataFrame:
        """Return report lines, using the directory as ``report_id`` and the file as ``part``."""
        batch_dir = BatchDirectory(self.root / topic)
        file_path = F.col("_metadata.file_path")
        batch_paths = [
            batch_dir.location(batch_id).path for batch_id in batch_dir.ids()
        ]
        return self.root.spark.read.text(batch_paths, recursiveFileLookup=True).select(
            F.regexp_extract(file_path, r"([^/]+/[^/]+)/[^/]+\z", 1).alias("report_id"),
            F.col("_metadata.file_name").alias("part"),
            line_position().alias("line_id"),
            F.col("value").alias("line_text"),
        )

    def _table(self, topic: str) -> BatchTable:
        return BatchTable(self.root / topic, SCHEMAS["topic_messages"])


class KafkaTopics:
    """A broker backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector on every read and write, and override the defaults.

    Spark's Kafka sink is at-least-once: a partially written batch is resent in full. Every record
    therefore carries an id header for deduplication. :meth:`read` drops all duplicates, while
    :meth:`subscribe` drops those read within ``repeat_window`` of the first occurrence.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        repeat_window: timedelta = DEDUP_WINDOW,
        **options: str,
    ):
        self.spark = spark
        self._repeat_window = repeat_window
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def publish(self, topic: str, messages: DataFrame, batch_id: int) -> None:
        """Publish each ``payload`` without a key, in ascending half-hour event-time buckets."""
        time_bucket = F.floor(F.col("event_ms") * 1000 / to_micros(HALF_HOUR))
        bucketed_df = messages.withColumn("turn", time_bucket).hint("rebalance", "turn")
        with scratch_scope():
            for batch_df in _iter_ordered_batches(bucketed_df):
                self._send(topic, build_event_records(batch_df))

    def publish_reports(
        self, topic: str, pages: DataFrame, batch_id: int, in_order: bool = False
    ) -> None:
        """Publish each window's full report as one message without a key, in window order."""
        max_request_bytes = int(
            self.options.get("kafka.max.request.size", MAX_REQUEST_BYTES)
        )
        with scratch_scope():
            for record_df in build_report_records(pages, max_request_bytes):
                self._send(topic, record_df)

    def subscribe(
        self, topics: Collection[str], batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream the topics, each as a separate source with its own rate limit."""
        rate_limit = {
            "maxOffsetsPerTrigger": _per_topic_batch_limit(
                batch_bytes, topics, MESSAGE_BYTES
            )
        }
        streams = (
            self._load(self.spark.readStream, [topic], **rate_limit) for topic in topics
        )
        return from_kafka_records(union_all(streams), self._repeat_window)

    def read(self, topics: Iterable[str]) -> DataFrame:
        """Return all messages published so far."""
        return from_kafka_records(self._load(self.spark.read, topics))

    def read_reports(self, topic: str) -> DataFrame:
        """Return report lines. Each report has one part and is keyed by arrival time and id."""
        report_id = F.concat_ws(
            "/", format_iso_timestamp("arrival_ts"), "message_id"
        ).alias("report_id")
        text = F.nvl("payload", F.lit(""))
        lines = F.posexplode(F.split(text, "\n")).alias("line_id", "line_text")
        return self.read([topic]).select(report_id, F.lit("").alias("part"), lines)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        topics: Iterable[str],
        **limits: int,
    ) -> DataFrame:
        defaults = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **limits,
        }
        return reader.load(
            format="kafka", **{**defaults, **self.options, "includeHeaders": True}
        )

    def _send(self, topic: str, records: DataFrame) -> None:
        records.write.save(format="kafka", topic=topic, **self.options)


def _iter_ordered_batches(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and yield one DataFrame per ``turn`` partition, in ascending order."""
    materialized_df = ScratchTable(df, partition_by="turn").rows
    for (partition_value,) in sorted(
        materialized_df.select("turn").distinct().collect()
    ):
        yield materialized_df.filter(F.col("turn") == partition_value)


def _build_id_header(record_id: Column) -> Column:
    header = F.struct(
        F.lit(RECORD_ID_HEADER).alias("key"), record_id.cast("binary").alias("value")
    )
    return F.array(header).alias("headers")


def build_event_records(messages: DataFrame) -> DataFrame:
    """Build rows for Spark's Kafka sink, with record ids that are stable across retries."""
    record_id = F.concat_ws("/", F.md5("payload"), "copy")
    return messages.select(F.col("payload").alias("value"), _build_id_header(record_id))


def build_report_records(
    pages: DataFrame, max_request_bytes: int = MAX_REQUEST_BYTES
) -> Iterator[DataFrame]:
    """Yield a single-row DataFrame per window for Spark's Kafka sink, in window order.

    Reports are concatenated and materialized in parallel. They all target one Kafka partition, so
    sending them sequentially preserves their order. If any report exceeds ``max_request_bytes``,
    a ``ValueError`` is raised before concatenation starts.
    """
    record_size = F.sum(F.octet_length("report")) + RECORD_OVERHEAD_BYTES
    sizes_df = pages.groupBy(format_iso_timestamp("window_end").alias("end")).agg(
        record_size.alias("size")
    )
    if (
        largest := sizes_df.orderBy(F.desc("size")).first()
    ) and largest.size > max_request_bytes:
        raise ValueError(
            f"the report up to {largest.end} needs a request of {largest.size} bytes, but "
            f"kafka.max.request.size is {max_request_bytes}; raise it and the topic's max.message.bytes"
        )
    reports_df = concat_pages(pages).withColumn("turn", F.unix_micros("window_end"))
    partition = F.lit(0).alias("partition")
    header = _build_id_header(format_iso_timestamp("window_end"))
    for report_df in _iter_ordered_batches(reports_df):
        yield report_df.select(F.col("report").alias("value"), partition, header)


def from_kafka_records(
    records: DataFrame, repeat_window: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages, deduplicating records that have an id.

    In streaming mode, an id stays in state for ``repeat_window`` of processing time. A watermark on
    the record timestamps would instead drop records from a lagging partition.
    """
    header_id_sql = f"string(get(filter(headers, header -> header.key = '{RECORD_ID_HEADER}'), 0).value)"
    record_id = F.nvl(F.expr(header_id_sql), F.concat_ws("@", "offset", "partition"))
    keyed_df = records.withColumn("record_id", record_id)
    dedup_keys = ["topic", "record_id"]
    if records.isStreaming:
        timestamped_df = keyed_df.withColumn("read_ts", F.current_timestamp())
        timestamped_df = timestamped_df.withWatermark(
            "read_ts", f"{to_micros(repeat_window)} microseconds"
        )
        deduplicated_df = timestamped_df.dropDuplicatesWithinWatermark(dedup_keys)
    else:
        deduplicated_df = keyed_df.dropDuplicates(dedup_keys)
    return deduplicated_df.selectExpr(
        "xxhash64(topic, record_id) AS message_id",
        "topic",
        "timestamp AS arrival_ts",
        "string(value) AS payload",
        "partition",
    )
