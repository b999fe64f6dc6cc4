"""Format conversations for fine-tuning, with a loss mask selecting the assistant's text.

Each turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts
are escaped by doubling backslashes and inserting a backslash after the first character of every
control string. This prevents input from injecting turns or special tokens, and ``unescape``
restores the original exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.llm.arrays import (
    CHUNK_ROWS,
    binary_array,
    chunks,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    span_indices,
    struct_array,
    encode_utf8,
)
from threadmill.llm.tasks import ship_library, with_kernel_columns
from threadmill.operators.ranking import running_sums
from threadmill.sources.scratch import ScratchTable

PART_BYTES = 4 << 20
# Estimated size of a turn in addition to its role and text.
TURN_OVERHEAD_BYTES = 16
FORMATTED_SCHEMA = (
    "text string, n_turns long, loss_spans array<struct<start: long, end: long>>"
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The turn markers, the ``controls`` to escape, and the roles included in the loss.

    Each marker must begin with a control string, so that escaped text cannot contain it.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "</s>\n"
    # Covers this template's markers and the turn and sequence markers of common chat models.
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(marker.startswith(self.controls) for marker in self._markers):
            raise ValueError("every marker must begin with a control string")
        if any(len(c) < 2 or "\\" in c or c[0] in c[1:] for c in self.controls):
            raise ValueError(
                "a control string needs two characters, no backslash and no repeat of its first"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.before_role, self.after_role, self.after_text

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in ``texts``."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        """Restore an escaped role or text to its original value."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self._markers)), formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def assemble(self, conversations: pa.Array) -> pa.Array:
        """Format lists of ``role, text`` structs by copying all their segments into one buffer."""
        turn_counts = list_lengths(conversations)
        turns = conversations.flatten()
        turn_offsets = lengths_to_offsets(turn_counts)
        prefix, separator, suffix = (
            pa.repeat(marker, len(turns)) for marker in self._markers
        )
        role = self.escape(turns.field("role"))
        text = self.escape(turns.field("text"))
        segments = [prefix, role, separator, text, suffix]

        byte_lengths = np.column_stack(
            [pc.binary_length(segment) for segment in segments]
        )
        byte_offsets = lengths_to_offsets(byte_lengths.ravel())
        buffer = pa.allocate_buffer(byte_offsets[-1])
        output = np.frombuffer(buffer, np.uint8)
        for i, segment in enumerate(segments):
            indices = span_indices(
                byte_offsets[i : -1 : len(segments)], byte_lengths[:, i]
            )
            output[indices] = np.frombuffer(encode_utf8(segment)[0], np.uint8)

        char_lengths = np.column_stack(
            [pc.utf8_length(segment) for segment in segments]
        )
        char_starts = lengths_to_offsets(char_lengths.ravel())[:-1].reshape(
            -1, len(segments)
        )
        char_starts = (
            char_starts
            - char_starts[turn_offsets[lengths_to_segment_ids(turn_counts)], :1]
        )
        loss_mask = pc.is_in(
            turns.field("role"), pa.array(self.trained_roles, pa.string())
        )
        loss_mask = loss_mask.to_numpy(zero_copy_only=False)
        spans = struct_array(
            start=char_starts[loss_mask, -2], end=char_starts[loss_mask, -1]
        )
        return struct_array(
            text=binary_array(buffer, byte_offsets[turn_offsets * len(segments)]).cast(
                pa.string()
            ),
            n_turns=turn_counts.astype(np.int64),
            loss_spans=list_array(spans, lengths_to_offsets(loss_mask)[turn_offsets]),
        )


def _assign_parts(turns: DataFrame, turn_bytes: Column, part_bytes: int) -> DataFrame:
    """Add a ``part`` index that splits oversized conversations by size and is 0 for all others."""
    totals = turns.groupBy(F.col("id").alias("oversized")).agg(
        F.sum(turn_bytes).alias("bytes")
    )
    oversized = ScratchTable(
        totals.where(F.col("bytes") > part_bytes), count=F.count("*")
    )
    default_part = F.lit(0).cast("long")
    if not oversized.metrics["count"]:
        return turns.withColumn("part", default_part)
    join_condition = F.col("id").eqNullSafe(F.col("oversized"))
    turns_to_split = turns.join(oversized.rows, join_condition, "left_semi")
    cumulative_sizes = running_sums(turns_to_split, ["id"], ["turn"], part=turn_bytes)
    with_parts = cumulative_sizes.withColumn(
        "part", F.floor((F.col("part") - turn_bytes) / part_bytes)
    )
    return (
        turns.join(oversized.rows, join_condition, "left_anti")
        .withColumn("part", default_part)
        .union(with_parts)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, text, n_turns, loss_spans``.

    ``loss_spans`` holds one half-open code point range in ``text`` per turn of a trained role,
    covering its escaped text. Each conversation produces one row with ``part`` 0 unless it exceeds
    ``part_bytes``. In that case it is split at turn boundaries into rows of about that size, so no
    task holds all of it in memory. Concatenating them in ``part`` order gives the full text.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ID form one conversation. Other columns
    are ignored, and empty input returns no rows.
    """
    role, text = (
        F.nvl(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
    keyed_turns = turns.select(F.struct("conv_id").alias("id"), turn.alias("turn"))
    turn_bytes = (
        F.octet_length("turn.role").cast("long")
        + F.octet_length("turn.text")
        + TURN_OVERHEAD_BYTES
    )
    parts = _assign_parts(keyed_turns, turn_bytes, part_bytes).groupBy(
        "id.conv_id", "part"
    )
    turns_by_part = parts.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return with_kernel_columns(
        turns_by_part, F.col("turns"), template.assemble, FORMATTED_SCHEMA
    ).drop("turns")


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_SCHEMA.names, values, strict=True))


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for chunk in chunks(batch)
        for part in chunk.to_pylist()
    )
    digests = (
        _digest_conversation(template, *group)
        for group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, CHUNK_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of formatted conversations for validation against the source.

    Returns one row per integer ``conv_id`` with ``n_turns`` and ``turns_sha256`` for the parsed
    turns, each hashed as role, newline, text, newline; ``loss_chars`` and ``loss_sha256`` for the
    unescaped text in the loss spans; and ``formatted_chars``. Hashing is sequential, so all parts
    of a conversation stream through one task, which keeps only a few in memory at a time.
    """
    ship_library(formatted.sparkSession)
    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    parts = sorted_parts.select("conv_id", "text", "loss_spans")
    return parts.mapInArrow(
        partial(_digest_batches, template), from_arrow_schema(DIGEST_SCHEMA)
    )
