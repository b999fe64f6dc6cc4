"""Write a corpus as compressed token ids in document order, and read it back.

A token directory holds two Parquet tables, so it can use Spark's commit protocol and file systems:

- ``blocks``: one row per block of whole documents, with its ``shard``, its token ``offset`` within
  the shard, its documents' ``doc_ids`` and ``lengths``, and the ``payload`` from ``range_coder``.
- ``shards``: the global token offset ``start`` of each ``shard``. This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.arrays import binary_array, chunks, list_array, lengths_to_offsets
from threadmill.llm.byte_bpe import ByteBpe
from threadmill.llm.range_coder import decode_block, encode_block
from threadmill.llm.tasks import ship_library
from threadmill.operators.ranking import running_sums

BLOCK_IDS = 2 << 20
ROW_GROUP_BYTES = 16 << 20

BLOCK_SCHEMA = (
    "shard int, offset long, doc_ids array<long>, lengths array<long>, payload binary"
)
SHARD_SCHEMA = "shard int, start long"
ORDER = ("doc_id", "tie")

TokenizedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def _tokenize_batches(
    tokenizer: ByteBpe, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[TokenizedChunk]:
    """Yield the document ids, token counts and token ids of each chunk."""
    for batch in batches:
        for chunk in chunks(batch):
            token_ids, offsets = tokenizer.encode(chunk["text"])
            yield chunk["doc_id"], np.diff(offsets) + 1, np.insert(
                token_ids, offsets[1:], end_id
            )


def _group_into_blocks(
    tokenized_chunks: Iterator[TokenizedChunk], block_ids: int
) -> Iterator[list[TokenizedChunk]]:
    buffer, num_tokens = [], 0
    for chunk in tokenized_chunks:
        buffer.append(chunk)
        num_tokens += len(chunk[2])
        if num_tokens >= block_ids:
            yield buffer
            buffer, num_tokens = [], 0
    if buffer:
        yield buffer


def _encode_blocks(
    tokenizer: ByteBpe, end_id: int, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for block_chunks in _group_into_blocks(
        _tokenize_batches(tokenizer, end_id, batches), block_ids
    ):
        doc_ids, lengths, token_ids = zip(*block_chunks, strict=True)
        doc_ids = pa.concat_arrays(doc_ids)
        lengths = np.concatenate(lengths)
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "doc_ids": list_array(doc_ids, np.array([0, len(lengths)])),
                "lengths": list_array(lengths, np.array([0, len(lengths)])),
                "payload": [encode_block(np.concatenate(token_ids))],
            }
        )
        offset += int(lengths.sum())


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: ByteBpe,
    end_id: int,
    text: str = "text",
    doc_id: str = "doc_id",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each full text, append ``end_id`` and write the ids to a new token directory.

    Documents are sorted by ascending integer id, nulls first, with ties broken by a hash of the
    text. Duplicate rows are all written, a null or empty text produces only ``end_id``, and other
    columns are ignored. A block is flushed after the chunk of documents that brings it to at least
    ``block_ids`` tokens. Empty input produces a directory that reads back as empty.
    """
    if end_id < 0:
        raise ValueError(f"a token id cannot be negative, got {end_id}")
    spark = docs.sparkSession
    ship_library(spark)
    keyed_docs = docs.select(
        F.col(doc_id).cast("long"), text, F.xxhash64(text), F.spark_partition_id()
    )
    keyed_docs = keyed_docs.toDF("doc_id", "text", "tie", "origin")
    # Include the source partition id in the key to spread heavily duplicated rows across shards.
    sorted_docs = keyed_docs.repartitionByRange(*ORDER, "origin").sortWithinPartitions(
        *ORDER
    )
    sanitized_docs = sorted_docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    blocks = sanitized_docs.mapInArrow(
        partial(_encode_blocks, tokenizer, end_id, block_ids), BLOCK_SCHEMA
    )
    blocks.write.options(**write_options).parquet(f"{path}/blocks")

    block_size = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )
    written_blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    shard_sizes = written_blocks.groupBy("shard").agg(F.sum(block_size).alias("size"))
    shard_ends = running_sums(shard_sizes, [], ["shard"], end=F.col("size"))
    shard_ends.selectExpr("shard", "end - size AS start").write.parquet(
        f"{path}/shards"
    )


def _decode_blocks(
    packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns, strict=True):
            token_ids = decode_block(payload.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            token_ids = token_ids.view("<i4")
            tokens = (
                binary_array(token_ids, 4 * offsets)
                if packed
                else list_array(token_ids, offsets)
            )
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a token directory as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the document's global token offset. ``ids`` includes the end-of-document token. It
    is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. The
    read fails if a block does not match its checksums.
    """
    ship_library(spark)
    # Small enough to broadcast: there is only one shard per writer task.
    shards = F.broadcast(spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards"))
    blocks = (
        spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").join(shards, "shard")
    )
    with_offsets = blocks.selectExpr(
        "start + offset AS start", "doc_ids", "lengths", "payload"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return with_offsets.mapInArrow(partial(_decode_blocks, packed), schema)
