"""Exact counts of the frequent phrases (word n-grams) in a corpus, per language.

Nearly all phrases are rare, and shuffling their text would move many times the corpus size. The
first scan therefore hashes each phrase to a counter cell and shuffles only a three-byte index. A
frequent phrase must hash to a frequent cell, so the second scan computes exact counts only for
phrases that pass a Bloom filter of those cells. The filter has a bounded size, and the final count
threshold removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    binary_array,
    chunks,
    hash_spans,
    mix64,
    lengths_to_segment_ids,
    spans_to_strings,
    encode_utf8,
)
from threadmill.llm.key_filter import KeyFilter
from threadmill.llm.tasks import ship_library
from threadmill.session import estimated_bytes
from threadmill.sources.scratch import materialize

CHUNK_BYTES = 2 << 20
# Stored input bytes per counter cell, chosen to keep hash collisions rare.
BYTES_PER_CELL = 16
# Cells are partitioned into buckets. One task counts each bucket in an array of bounded size.
MIN_BUCKET_BITS, MAX_BUCKET_BITS = 8, 32
MIN_CELL_BITS, MAX_CELL_BITS = 8, 24

# Phrases never span a phrase delimiter. Word delimiters separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_STOP = PHRASE_DELIMITERS[0]
_BLANK = WORD_DELIMITERS[0]
_NORMALIZATION_TABLE = bytes(
    _STOP if b in PHRASE_DELIMITERS else _BLANK if b in WORD_DELIMITERS else b
    for b in range(256)
).lower()

Batches = Iterator[pa.RecordBatch]


class _WordBuffer:
    """A buffer of words, each followed by one space, so that every phrase is a contiguous span."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        raw, offsets = encode_utf8(
            pc.binary_join_element_wise(texts.cast(pa.string()), chr(_STOP), "")
        )
        data = np.frombuffer(raw.translate(_NORMALIZATION_TABLE), np.uint8)
        is_phrase_delimiter = data == _STOP
        keep_mask = ~is_phrase_delimiter & (data != _BLANK)
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[ends] = True
        buffer = data[keep_mask]
        self._ends = np.cumsum(ends - starts + 1) - 1
        buffer[self._ends] = _BLANK
        self._spelled, self._starts = buffer.tobytes(), self._ends - (ends - starts)
        self._langs = langs
        self._per_text = np.diff(np.searchsorted(starts, offsets))
        self._text = lengths_to_segment_ids(self._per_text)
        self._piece = lengths_to_segment_ids(
            np.diff(
                np.searchsorted(starts, np.flatnonzero(is_phrase_delimiter)), prepend=0
            )
        )

    def hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each phrase length from 1, yield a validity mask and hashes, indexed by start word."""
        lang_bytes, offsets = encode_utf8(self._langs)
        keys = hash_spans(lang_bytes, offsets[:-1], np.diff(offsets))[self._text]
        word_hashes = hash_spans(self._spelled, self._starts, self._ends - self._starts)
        for shift in range(min(max_words, len(word_hashes))):
            keys = mix64(keys[: len(word_hashes) - shift] + word_hashes[shift:])
            yield self._piece[: len(keys)] == self._piece[shift:], keys

    def counted(self, word_indices: np.ndarray, num_words: int) -> list[pa.RecordBatch]:
        """Count the phrases of ``num_words`` words that start at ``word_indices``."""
        starts = self._starts[word_indices]
        phrases = spans_to_strings(
            self._spelled, starts, self._ends[word_indices + num_words - 1] - starts
        )
        occurrences = pa.table(
            {"lang": self._langs.take(self._text[word_indices]), "phrase": phrases}
        )
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        return counts.rename_columns({"count_all": "count"}).to_batches()

    def totals(self) -> pa.RecordBatch:
        """Return each text's word count, recorded under the empty phrase."""
        empty_phrases = pa.repeat("", len(self._langs))
        return pa.record_batch(
            {"lang": self._langs, "phrase": empty_phrases, "count": self._per_text}
        )


def _tokenize_batches(batches: Batches) -> Iterator[_WordBuffer]:
    for batch in batches:
        yield from (
            _WordBuffer(chunk["text"], chunk["lang"])
            for chunk in chunks(batch, CHUNK_BYTES)
        )


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side counting steps. The high bits of a phrase's hash select its bucket and cell."""

    min_count: int
    max_words: int
    bucket_bits: int
    cell_bits: int

    @classmethod
    def sized_for(
        cls, stored_bytes: int, min_count: int, max_words: int
    ) -> _PhraseCounter:
        """Size a counter for the corpus, growing buckets to their limit before adding more."""
        total_bits = (stored_bytes // BYTES_PER_CELL).bit_length()
        cell_bits = min(max(total_bits - MIN_BUCKET_BITS, MIN_CELL_BITS), MAX_CELL_BITS)
        bucket_bits = min(max(total_bits - cell_bits, MIN_BUCKET_BITS), MAX_BUCKET_BITS)
        return cls(min_count, max_words, bucket_bits, cell_bits)

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return each hash's global cell index across all buckets."""
        return keys >> 64 - self.bucket_bits - self.cell_bits

    def scatter(self, batches: Batches) -> Batches:
        """Pack phrase cell indices by bucket, each at most ``min_count`` times per chunk."""
        for words in _tokenize_batches(batches):
            if keys := [
                hashes[is_valid] for is_valid, hashes in words.hashes(self.max_words)
            ]:
                cells = np.sort(self.cells(np.concatenate(keys))).view(np.int64)
                head, tail = np.split(cells, [self.min_count])
                cells = np.concatenate([head, tail[tail != cells[: len(tail)]]])
                buckets = cells >> self.cell_bits
                cell_offsets = cells & (1 << self.cell_bits) - 1
                starts = np.flatnonzero(np.diff(buckets, prepend=-1))
                low_bytes = (
                    cell_offsets.astype("<u4")
                    .view(np.uint8)
                    .reshape(-1, 4)[:, :3]
                    .flatten()
                )
                packed = binary_array(low_bytes, 3 * np.append(starts, len(cells)))
                yield pa.record_batch({"bucket": buckets[starts], "cells": packed})

    def busy_cells(self, batches: Batches) -> Batches:
        """Yield a Bloom filter ``key`` for each cell with at least ``min_count`` occurrences.

        Input rows must be sorted by bucket.
        """
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bucket, bucket_rows in groupby(rows, itemgetter("bucket")):
            counts = np.zeros(1 << self.cell_bits, np.int64)
            for packed in map(itemgetter("cells"), bucket_rows):
                cell_offsets = np.ndarray(
                    len(packed) // 3, "<u4", packed + b"\0", strides=(3,)
                )
                np.add.at(counts, cell_offsets & len(counts) - 1, 1)
            frequent_cells = bucket << self.cell_bits | np.flatnonzero(
                counts >= self.min_count
            )
            yield pa.record_batch(
                {"key": mix64(frequent_cells.view(np.uint64)).view(np.int64)}
            )

    def tally(self, bloom_filter: Broadcast[KeyFilter], batches: Batches) -> Batches:
        """Count phrases per chunk if they and all their subphrases pass the Bloom filter."""
        for words in _tokenize_batches(batches):
            yield words.totals()
            subphrases_passed = True
            for num_words, (is_valid, keys) in enumerate(
                words.hashes(self.max_words), 1
            ):
                candidates = np.flatnonzero(is_valid & subphrases_passed)
                passed = np.zeros_like(is_valid)
                passed[
                    candidates[
                        bloom_filter.value.passing(mix64(self.cells(keys[candidates])))
                    ]
                ] = True
                yield from words.counted(np.flatnonzero(passed), num_words)
                subphrases_passed = passed[:-1] & passed[1:]


def frequent_phrases(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases occurring at least ``min_count`` times.

    ``texts`` must have non-null, valid UTF-8 ``lang`` and ``text`` columns. A phrase consists of
    ``size`` space-separated words, up to ``max_words``. The empty phrase holds the total word count.
    """
    ship_library(texts.sparkSession)
    counter = _PhraseCounter.sized_for(estimated_bytes(texts), min_count, max_words)
    cells = texts.mapInArrow(counter.scatter, "bucket long, cells binary")
    by_bucket = cells.repartition("bucket").sortWithinPartitions("bucket")
    frequent_cells = materialize(by_bucket.mapInArrow(counter.busy_cells, "key long"))
    count_phrases = partial(counter.tally, KeyFilter.broadcast(frequent_cells))
    partial_counts = texts.mapInArrow(
        count_phrases, "lang string, phrase string, count long"
    )
    counts = partial_counts.groupBy("phrase", "lang").agg(F.sum("count").alias("count"))
    num_words = F.expr("size(array_remove(split(phrase, ' '), ''))")
    return counts.filter(F.col("count") >= min_count).withColumn("size", num_words)
