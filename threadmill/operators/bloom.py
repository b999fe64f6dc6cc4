"""A bounded-size Bloom filter for discarding rows before a shuffle.

Keys are 64-bit hashes. The high bits select one word of the filter and the low bits select a few
bits in that word, so the filter is built with one aggregation and probed with one broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.sources.scratch import materialize

KEYS_PER_WORD = 4
MAX_ADDRESS_BITS = 21
# Offsets of the six-bit fields in a key that select which bits to set.
BIT_FIELDS = (0, 6, 12, 18)


def _word(key: str, address_bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - address_bits).alias("_word")


def _bit_mask(key: str) -> Column:
    return F.expr(
        " | ".join(f"shiftleft(1L, int({key} >> {shift} & 63))" for shift in BIT_FIELDS)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter storing the ``_bits`` of each nonzero ``_word``, in at most ``2**address_bits`` rows."""

    words: DataFrame
    address_bits: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, expected_keys: int) -> BloomFilter:
        """Build a filter on the ``key`` column, sized for about ``expected_keys`` keys.

        The false positive rate is under 1% and rises gradually beyond eight million keys.
        """
        address_bits = min(
            max(expected_keys // KEYS_PER_WORD, 1).bit_length(), MAX_ADDRESS_BITS
        )
        words = rows.groupBy(_word(key, address_bits)).agg(
            F.bit_or(_bit_mask(key)).alias("_bits")
        )
        return cls(materialize(words), address_bits)

    def sift(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the ``rows`` whose ``key`` matches the filter, including false positives."""
        return self._probe(rows, key, "left_semi")

    def rule_out(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the ``rows`` that do not match the filter, the complement of :meth:`sift`."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        word_matches = _word(key, self.address_bits) == self.words["_word"]
        all_bits_set = self.words["_bits"].bitwiseAND(_bit_mask(key)) == _bit_mask(key)
        return rows.join(F.broadcast(self.words), word_matches & all_bits_set, how)
