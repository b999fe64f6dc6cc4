"""Word shingle sets: construction, SuperMinHash signatures and exact intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from threadmill.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    span_indices,
    encode_utf8,
)

# True for every byte except ASCII whitespace (space, and tab through carriage return).
_IS_WORD_BYTE = bytes(byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256))
_UNSET = np.iinfo(np.uint64).max
RANK_BITS = 8
MAX_SLOTS = 1 << RANK_BITS


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, stored as concatenated ``hashes`` with per-set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build each text's set of ``shingle_words``-word shingles, lowercasing only A-Z.

        A text with fewer words produces one shingle. A null or blank text produces none.
        """
        raw, offsets = encode_utf8(texts)
        in_word = np.frombuffer(raw.translate(_IS_WORD_BYTE), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
        word_ends = np.flatnonzero(in_word & ~continues_word[1:])
        word_counts = np.diff(np.searchsorted(word_starts, offsets))

        # Zero-pad each text so that a short text still forms one full shingle.
        padded_offsets = lengths_to_offsets(word_counts + shingle_words - 1)
        padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
        padded[span_indices(padded_offsets[:-1], word_counts)] = hash_spans(
            raw.lower(), word_starts, word_ends - word_starts + 1
        )
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(shingle_words):
            window_hashes = (
                window_hashes * GOLDEN_RATIO_64
                + padded[step : step + len(window_hashes)]
            )
        sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        hashes = mix64(window_hashes[span_indices(padded_offsets[:-1], sizes)])
        set_ids = lengths_to_segment_ids(sizes)

        for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (set_ids[1:] != set_ids[:-1])
        return cls(
            hashes[is_first],
            sizes - np.bincount(set_ids[~is_first], minlength=len(sizes)),
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Equal sets have equal checksums."""
        prefix_sums = np.zeros((2, len(self.hashes) + 1), np.uint64)
        np.cumsum([self.hashes, mix64(self.hashes)], axis=1, out=prefix_sums[:, 1:])
        return np.diff(prefix_sums[:, lengths_to_offsets(self.sizes)]).T

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute a SuperMinHash signature of ``num_slots`` slots for each set.

        The fraction of matching slots in two signatures estimates their Jaccard similarity.

        Each shingle seeds a Fisher-Yates shuffle of the slots. The slot drawn at step ``j`` gets
        the candidate value ``j`` plus a random fraction, and each slot keeps its minimum. A shingle
        never gives two slots the same rank, which lowers the variance. A set stops early once all
        its slots are filled, since later steps only produce larger values. See Ertl, "SuperMinHash:
        a new minwise hashing algorithm for Jaccard similarity estimation" (2017).
        """
        if not 1 <= num_slots <= MAX_SLOTS:
            raise ValueError(f"a signature has 1 to {MAX_SLOTS} slots, got {num_slots}")
        min_hashes = np.full((len(self.sizes), num_slots), _UNSET, np.uint64)

        def draw_swap_index(rank: int, seeds: np.ndarray) -> np.ndarray:
            return rank + ((seeds >> 32) * (num_slots - rank) >> 32).view(np.int64)

        def update_slots(
            rank: int, seeds: np.ndarray, set_ids: np.ndarray, slot: np.ndarray
        ) -> np.ndarray:
            """Update slot minimums and return a mask of shingles whose set has an empty slot."""
            values = seeds * GOLDEN_RATIO_64 >> RANK_BITS | rank << 64 - RANK_BITS
            np.minimum.at(min_hashes.ravel(), set_ids * num_slots + slot, values)
            return (min_hashes == _UNSET).any(axis=1)[set_ids]

        # Large sets finish in the first step, so only the remaining shingles need a permutation.
        seeds, set_ids = mix64(self.hashes), lengths_to_segment_ids(self.sizes)
        is_active = update_slots(0, seeds, set_ids, draw_swap_index(0, seeds))
        seeds, set_ids = seeds[is_active], set_ids[is_active]
        permutations = np.tile(np.arange(num_slots, dtype=np.uint8), len(seeds))
        offsets = np.arange(len(seeds)) * num_slots
        permutations[offsets + draw_swap_index(0, seeds)] = 0
        for rank in range(1, num_slots):
            if not len(seeds):
                break
            seeds = mix64(seeds)
            swap_indices = offsets + draw_swap_index(rank, seeds)
            is_active = update_slots(rank, seeds, set_ids, permutations[swap_indices])
            permutations[swap_indices] = permutations[offsets + rank]
            seeds, set_ids, offsets = (
                seeds[is_active],
                set_ids[is_active],
                offsets[is_active],
            )
        return min_hashes

    def intersections(self, num_queries: int) -> Iterator[np.ndarray]:
        """Yield exact intersection sizes with every set for each of the first ``num_queries`` sets.

        Each set is first encoded as its symmetric difference from the majority set (the shingles
        in more than half of the sets). This preserves pairwise symmetric differences and cancels
        out nearly all of a near-duplicate or shared passage. The remainder is counted with an
        inverted index.
        """
        num_sets = len(self.sizes)
        set_ids = lengths_to_segment_ids(self.sizes)
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_common = 2 * doc_freqs > num_sets
        common_mask = is_common[shingle_ids]
        is_missing = np.ones((num_sets, is_common.sum()), bool)
        is_missing[
            set_ids[common_mask], (np.cumsum(is_common) - 1)[shingle_ids[common_mask]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~common_mask], missing_rows])
        shingle_ids = np.concatenate(
            [shingle_ids[~common_mask], np.flatnonzero(is_common)[missing_cols]]
        )
        size_reductions = self.sizes - np.bincount(set_ids, minlength=num_sets)

        lengths = np.bincount(shingle_ids)
        starts = lengths_to_offsets(lengths)
        postings = set_ids[np.argsort(shingle_ids)]
        shingles_by_set = shingle_ids[np.argsort(set_ids)]
        set_offsets = lengths_to_offsets(self.sizes - size_reductions)
        for query_id in range(num_queries):
            query = shingles_by_set[set_offsets[query_id] : set_offsets[query_id + 1]]
            overlaps = np.bincount(
                postings[span_indices(starts[query], lengths[query])],
                minlength=num_sets,
            )
            yield (size_reductions[query_id] + size_reductions) // 2 + overlaps
