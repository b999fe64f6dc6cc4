"""A Bloom filter that Spark builds and NumPy kernels probe."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from threadmill.operators.bloom import BIT_FIELDS, BloomFilter


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of 64-bit hashes, backed by a ``words`` bit array of at most 16 MB."""

    words: np.ndarray

    @classmethod
    def broadcast(cls, keys: DataFrame) -> Broadcast[KeyFilter]:
        """Build a filter from the ``key`` column of a materialized table and broadcast it."""
        bloom = BloomFilter.of(keys, "key", keys.count())
        word_indices, bits = (
            column.to_numpy() for column in bloom.words.toArrow().columns
        )
        words = np.zeros(1 << bloom.address_bits, np.uint64)
        words[word_indices] = bits.view(np.uint64)
        return keys.sparkSession.sparkContext.broadcast(cls(words))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` in the filter, including a few false positives."""
        words = self.words.take(
            (keys >> 64 - (len(self.words) - 1).bit_length()).view(np.int64)
        )
        matches = np.ones(len(keys), np.uint64)
        for shift in BIT_FIELDS:
            matches &= words >> (keys >> shift & 63)
        return np.flatnonzero(matches)
