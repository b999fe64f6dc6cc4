"""Hierarchical multi-length packing of documents into training sequences.

Short documents do not benefit from a long context, which makes attention more expensive. Packing
therefore uses several context lengths, called *tiers*:

1. Each document is split into as many full sequences of the longest tier as possible. The
   remainder is routed to the shortest tier that fits it.
2. Tiers are packed from longest to shortest using best fit. Remaining space is filled with pieces
   from shorter tiers, and a piece is split only if no whole piece fits.
3. Each tier's sequences are sorted by attention cost and assigned to steps with equal token
   counts, which balances the load across devices and avoids stragglers.

Each task packs its own documents in pools of bounded size. No shuffle is needed, and a failed task
can simply be retried.

See Yao et al., "Hierarchical balance packing: towards efficient supervised fine-tuning for
long-context LLM" (2025).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    binary_array,
    chunks,
    list_array,
    lengths_to_offsets,
    span_indices,
    struct_array,
)
from threadmill.llm.byte_bpe import ByteBpe
from threadmill.llm.tasks import ship_library
from threadmill.session import estimated_bytes

POOL_IDS = 2 << 20
# Every task ends with one padded sequence, so a task should have at least this much text.
MIN_TASK_BYTES = 1 << 20
MAX_TASKS = 2**31 - 1
# The ignore index used by common cross-entropy loss implementations.
IGNORED_LABEL = -100

PIECE = "doc_id long, start long, length long, doc_tokens long, offset long"
SEQUENCE = (
    f"sequence_id long, tier int, step long, device int, pieces array<struct<{PIECE}>>"
)


@dataclass(frozen=True)
class PackingLayout:
    """Context lengths in ascending order, and how a training step is split across ``devices``.

    In each step, every device gets ``device_tokens`` tokens in sequences of a single tier. Gaps of
    at most ``max_gap`` tokens are padded rather than filled by splitting a document.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    devices: int = 8
    device_tokens: int = 4096
    max_gap: int = 0

    def __post_init__(self):
        if not self.tiers or any(a >= b for a, b in pairwise((0, *self.tiers))):
            raise ValueError(
                f"the tiers must be positive and ascending, got {self.tiers}"
            )
        if self.devices < 1 or self.device_tokens < 1 or self.max_gap < 0:
            raise ValueError(
                f"a step needs devices and tokens, and no gap is negative: {self}"
            )
        if any(self.device_tokens % tier for tier in self.tiers):
            raise ValueError(
                f"every tier must divide the {self.device_tokens} tokens of a device"
            )

    def seats(self, tier: int, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign a step and device to each of a tier's sequence ``indices``, in zigzag order."""
        step, index_in_step = np.divmod(
            indices, self.devices * self.device_tokens // tier
        )
        round_index, device = np.divmod(index_in_step, self.devices)
        interleaved_step = step * len(self.tiers) + self.tiers.index(tier)
        return interleaved_step, np.where(
            round_index % 2, self.devices - 1 - device, device
        )


class DocumentSlice(NamedTuple):
    """A span of ``length`` tokens from ``start`` in the document at pool index ``doc``."""

    length: int
    doc: int
    start: int


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, tiers: tuple[int, ...], pieces: Iterable[DocumentSlice]):
        self._tiers = tiers
        self.of_tier: dict[int, list[DocumentSlice]] = {tier: [] for tier in tiers}
        for piece in sorted(pieces):
            self._route(piece)

    def best_fit(self, capacity: int) -> DocumentSlice | None:
        """Pop the longest piece that fits in ``capacity``, searching the longest tier first."""
        for queue in reversed(self.of_tier.values()):
            if num_fitting := bisect_right(queue, capacity, key=attrgetter("length")):
                return queue.pop(num_fitting - 1)
        return None

    def cut(self, capacity: int) -> DocumentSlice | None:
        """Split ``capacity`` tokens off the shortest piece and requeue the remainder.

        The remainder is used for the next split, so few other pieces are fragmented.
        """
        for queue in filter(None, self.of_tier.values()):
            length, doc, start = queue.pop(0)
            self._route(DocumentSlice(length - capacity, doc, start + capacity))
            return DocumentSlice(capacity, doc, start)
        return None

    def _route(self, piece: DocumentSlice) -> None:
        insort(self.of_tier[self._tiers[bisect_left(self._tiers, piece.length)]], piece)


def pack_into_tiers(
    lengths: Iterable[int], layout: PackingLayout
) -> dict[int, list[list[DocumentSlice]]]:
    """Pack documents of the given ``lengths`` into sequences, grouped by tier."""
    longest_tier = layout.tiers[-1]
    packed = {tier: [] for tier in layout.tiers}
    remainders = []
    for doc, length in enumerate(lengths):
        num_full, remainder = divmod(length, longest_tier)
        packed[longest_tier] += (
            [DocumentSlice(longest_tier, doc, n * longest_tier)]
            for n in range(num_full)
        )
        if remainder:
            remainders.append(DocumentSlice(remainder, doc, num_full * longest_tier))
    queues = _TierQueues(layout.tiers, remainders)
    for tier in reversed(layout.tiers):
        while queues.of_tier[tier]:
            sequence, capacity = [], tier
            while piece := queues.best_fit(capacity) or (
                capacity > layout.max_gap and queues.cut(capacity)
            ):
                sequence.append(piece)
                capacity -= piece.length
            packed[tier].append(sequence)
    return packed


def attention_cost(sequence: list[DocumentSlice]) -> int:
    """Count the attending token pairs when attention between pieces is masked."""
    return sum(piece.length**2 for piece in sequence)


@dataclass(frozen=True)
class _DocumentPool:
    """Documents that are packed together, with their ``lengths`` and concatenated token ``ids``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def joining(cls, parts: list[_DocumentPool]) -> _DocumentPool:
        return cls(
            pa.concat_arrays([part.doc_ids for part in parts]),
            np.concatenate([part.lengths for part in parts]),
            np.concatenate([part.ids for part in parts]),
        )

    def assemble(
        self, sequences: list[list[DocumentSlice]], as_bytes: bool
    ) -> dict[str, pa.Array]:
        """Build the ``pieces`` and ``ids`` columns for the given sequences."""
        length, doc, start = np.array(list(chain(*sequences)), np.int64).T.copy()
        piece_counts = np.array([len(sequence) for sequence in sequences])
        piece_offsets = lengths_to_offsets(piece_counts)
        token_offsets = lengths_to_offsets(length)
        sequence_offsets = token_offsets[piece_offsets]
        pieces = struct_array(
            doc_id=self.doc_ids.take(doc),
            start=start,
            length=length,
            doc_tokens=self.lengths[doc],
            offset=token_offsets[:-1] - np.repeat(sequence_offsets[:-1], piece_counts),
        )
        ids = self.ids[
            span_indices(lengths_to_offsets(self.lengths)[doc] + start, length)
        ].astype("<i4")
        packed_ids = (
            binary_array(ids, 4 * sequence_offsets)
            if as_bytes
            else list_array(ids, sequence_offsets)
        )
        return {"pieces": list_array(pieces, piece_offsets), "ids": packed_ids}


def _build_pools(
    tokenizer: ByteBpe, end_id: int, pool_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_DocumentPool]:
    parts, num_tokens = [], 0
    for chunk in chain.from_iterable(map(chunks, batches)):
        ids, offsets = tokenizer.encode(chunk["text"])
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        parts.append(_DocumentPool(chunk["doc_id"], np.diff(offsets) + 1, ids_with_eos))
        num_tokens += len(ids_with_eos)
        if num_tokens >= pool_ids:
            yield _DocumentPool.joining(parts)
            parts, num_tokens = [], 0
    if parts:
        yield _DocumentPool.joining(parts)


def _build_sequence_batches(
    layout: PackingLayout, as_bytes: bool, pools: Iterator[_DocumentPool]
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 32
    tier_counts = dict.fromkeys(layout.tiers, 0)
    for pool_index, pool in enumerate(pools):
        for tier, sequences in pack_into_tiers(pool.lengths.tolist(), layout).items():
            if not sequences:
                continue
            # Alternate the sort order so that a step spanning two pools also has similar costs.
            sequences.sort(key=attention_cost, reverse=pool_index % 2 == 0)
            indices = np.arange(len(sequences))
            step, device = layout.seats(tier, tier_counts[tier] + indices)
            metadata = {
                "sequence_id": base_id + sum(tier_counts.values()) + indices,
                "tier": np.full(len(indices), tier, np.int32),
                "step": base_id + step,
                "device": device.astype(np.int32),
            }
            tier_counts[tier] += len(sequences)
            yield pa.record_batch(metadata | pool.assemble(sequences, as_bytes))


def pack(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
    text: str = "text",
    doc_id: str = "doc_id",
    as_bytes: bool = False,
    pool_ids: int = POOL_IDS,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and pack the tokens into sequences.

    Returns one row per ``sequence_id`` with its ``tier``, assigned ``step`` and ``device``,
    unpadded token ``ids`` and source ``pieces``. Each piece has a ``doc_id``, its ``start`` and
    ``length`` within the document's ``doc_tokens``, and its ``offset`` in the sequence. ``ids`` is
    an array, or binary little-endian unsigned 32-bit integers if ``as_bytes`` is set.

    Every token belongs to exactly one piece. Unless the layout allows gaps, at most one sequence
    is partial per pool of about ``pool_ids`` tokens, and at most one step per tier and task. The
    result depends on the partitioning of ``docs``, so materialize it before reading it repeatedly.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Among pieces of equal length, the later one is placed first. Duplicate rows and rows with a null
    or duplicate integer id are all packed. Other columns are ignored, and empty input returns no
    sequences.
    """
    if end_id < 0:
        raise ValueError(f"a token id cannot be negative, got {end_id}")
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long"), F.make_valid_utf8(text)).toDF(
        "doc_id", "text"
    )
    num_partitions = min(max(estimated_bytes(docs) // MIN_TASK_BYTES, 1), MAX_TASKS)
    pool_builder = docs.sparkSession.sparkContext.broadcast(
        partial(_build_pools, tokenizer, end_id, pool_ids)
    )
    return texts.coalesce(num_partitions).mapInArrow(
        lambda batches: _build_sequence_batches(
            layout, as_bytes, pool_builder.value(batches)
        ),
        f"{SEQUENCE}, ids {'binary' if as_bytes else 'array<int>'}",
    )


def with_model_inputs(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Replace the ``ids`` array of packed ``sequences`` with model input columns.

    ``input_ids`` are padded to the tier length. ``position_ids`` restart at 0 for each piece and
    are 0 for padding. ``boundaries`` holds the start of each piece and the end of the last, so
    attention can be masked between pieces. ``labels`` are the unshifted ids, with ``IGNORED_LABEL``
    for padding and for the first token of each piece, which has no context to be predicted from.
    """
    if pad_id < 0:
        raise ValueError(f"a token id cannot be negative, got {pad_id}")

    def pad_to_tier(array_expr: str, pad_value: int) -> Column:
        return F.expr(
            f"concat({array_expr}, array_repeat({pad_value}, tier - size(ids)))"
        )

    positions = F.expr(
        "flatten(transform(pieces, piece -> sequence(0, int(piece.length) - 1)))"
    )
    labels = f"zip_with(ids, position_ids, (id, place) -> if(place = 0, {IGNORED_LABEL}, id))"
    inputs = {
        "input_ids": pad_to_tier("ids", pad_id),
        "position_ids": pad_to_tier("position_ids", 0),
        "labels": pad_to_tier(labels, IGNORED_LABEL),
        "boundaries": F.array_append(
            F.col("pieces.offset").cast("array<int>"), F.size("ids")
        ),
    }
    return (
        sequences.withColumn("position_ids", positions).withColumns(inputs).drop("ids")
    )
