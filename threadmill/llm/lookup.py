"""Hash tables with vectorized lookups over arrays of keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from threadmill.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    span_indices,
    spans_to_strings,
)

MAX_CACHED_WORDS = 1 << 21
CACHED_IDS_PER_WORD = 8

WordEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class ProcessLocalCaches:
    """Mixin that excludes cached properties from pickling, so each worker builds its own."""

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(getattr(type(self), name, None), cached_property)
        }


class HashTable:
    """Maps up to ``capacity`` 64-bit hashes to non-zero integers using linear probing."""

    def __init__(self, capacity: int, dtype: type):
        bits = (2 * max(capacity, 1) - 1).bit_length()
        self.room = capacity
        self._shift = 64 - bits
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.zeros(1 << bits, dtype)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value of each key, or 0 if the key is missing."""
        return self._values.take(self._slots(keys))

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys, which must fit in the remaining capacity (``room``)."""
        if len(keys) > self.room:
            raise ValueError(f"{len(keys)} keys do not fit into room for {self.room}")
        self.room -= len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot holding each key, or the empty slot where it would be inserted."""
        slots = (keys >> self._shift).view(np.int64)
        stored_keys = self._keys.take(slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self._keys) - 1
            )
            stored_keys = self._keys.take(next_slots)
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != 0)
            ]
        return slots


class WordCache:
    """A per-worker cache of token ids by word, cleared when full.

    ``encode`` receives the distinct uncached words and returns their token ids and the token count
    of each word. Words are keyed by a 64-bit hash.
    """

    def __init__(self, capacity: int = MAX_CACHED_WORDS):
        self._capacity = capacity
        self._clear(0, 0)

    def lengths(
        self, raw: bytes, starts: np.ndarray, sizes: np.ndarray, encode: WordEncoder
    ) -> np.ndarray:
        """Return the token count of each given span of ``raw``."""
        return self._locate(raw, starts, sizes, encode)[1]

    def ids(
        self,
        raw: bytes,
        boundaries: np.ndarray,
        offsets: np.ndarray,
        encode: WordEncoder,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words between ``boundaries``, and each text's token offset."""
        pool_offsets, counts = self._locate(
            raw, boundaries[:-1], np.diff(boundaries), encode
        )
        ids = self._pool.take(span_indices(pool_offsets, counts))
        return ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _clear(self, min_words: int, min_ids: int) -> None:
        self._table = HashTable(max(self._capacity, min_words), np.int64)
        self._pool = np.empty(
            max(self._capacity * CACHED_IDS_PER_WORD, min_ids), np.int32
        )
        self._used = 0

    def _locate(
        self, raw: bytes, starts: np.ndarray, sizes: np.ndarray, encode: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's pool offset and token count, assuming at most one token per byte."""
        keys = hash_spans(raw, starts, sizes)
        entries = self._table.get(keys)
        misses = np.flatnonzero(entries == 0)
        if len(misses) > self._table.room or self._used + sizes[misses].sum() > len(
            self._pool
        ):
            self._clear(len(starts), len(raw))
            misses = np.arange(len(starts))
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            ids, counts = encode(
                spans_to_strings(
                    raw, starts[misses[first_indices]], sizes[misses[first_indices]]
                )
            )
            new_entries = (self._used + lengths_to_offsets(counts)[:-1]) << 32 | counts
            self._pool[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            self._table.put(new_keys, new_entries)
            entries[misses] = new_entries[inverse]
        return entries >> 32, entries & 0xFFFFFFFF
