"""Group spelling variants using neighbourhood generation over a reduced alphabet.

The size of a word's one-edit neighbourhood is twice its length times the alphabet size. Hashing
each letter to one of a few symbols keeps it small, and words that are one edit apart remain at most
one edit apart. Each word's full neighbourhood is generated in the reduced alphabet and joined to
the reduced vocabulary, and the candidates are then verified on the original strings.

Many words can share a reduced form. To avoid pairing them all, the join key also includes the
original letters of the half of the word that the edit leaves unchanged. Keys are polynomial hashes,
each derived from the word's hash in constant time; a collision only adds a candidate to verify.
Most neighbours are not in the vocabulary, and a size-bounded Bloom filter drops them before the
shuffle.

See Boytsov, "Indexing methods for approximate dictionary searching: comparative analysis" (2011).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    GOLDEN_RATIO_64,
    chunks,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    span_indices,
    struct_array,
    encode_utf8,
)
from threadmill.llm.key_filter import KeyFilter
from threadmill.llm.tasks import ship_library, with_kernel_columns
from threadmill.operators.forest import find_nearest_marks
from threadmill.operators.joins import repartition_for_fan_out, many_to_many_join
from threadmill.sources.scratch import materialize

# Matches a run of ASCII letters and characters from the upper range of Latin-1.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2
REDUCED_ALPHABET_SIZE = 12
CHUNK_BYTES = 1 << 16

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``words`` and the length of each word."""
    code_points = np.frombuffer(
        encode_utf8(words)[0].decode().encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(words).to_numpy().astype(np.int64)


class _ReducedAlphabetWords:
    """A batch of words in a reduced alphabet, with prefix hashes for hashing their neighbours.

    Per-position arrays have one entry before each letter of a word and one after its last letter.
    """

    def __init__(self, words: pa.Array, symbols: int):
        self._alphabet = np.arange(1, symbols + 1, dtype=np.uint64)
        code_points, self._lengths = _to_code_points(words)
        position_counts = self._lengths + 1
        self._firsts = lengths_to_offsets(position_counts)[:-1]
        self._word = lengths_to_segment_ids(position_counts)
        self._at = span_indices(np.zeros_like(position_counts), position_counts)
        self._power = GOLDEN_RATIO_64 ** self._at.astype(np.uint64)
        self._lettered = self._at < self._lengths[self._word]

        letter_hashes = np.zeros(len(self._at), np.uint64)
        letter_hashes[self._lettered] = mix64(code_points.astype(np.uint64))
        self._symbol = (letter_hashes % symbols + 1) * self._lettered
        self._spelled_before, self._before = self._hashes(letter_hashes), self._hashes(
            self._symbol
        )
        self._whole = self._before[self._firsts + self._lengths]

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and vocabulary index keys. Each word has two keys, one per half."""
        for half_hashes in self._halves(0):
            yield np.arange(len(half_hashes)), self._whole ^ half_hashes

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and probe keys for all reduced-alphabet strings within one edit."""
        yield from self.entries()
        prefix, power = self._before, self._power
        suffix = self._whole[self._word] - prefix
        next_suffix = suffix - self._symbol * power
        delete_half, replace_half, insert_half = (
            self._untouched(length_delta) for length_delta in (-1, 0, 1)
        )
        delete_keys = (prefix + next_suffix * _GOLDEN_RATIO_INVERSE) ^ delete_half
        yield self._word[self._lettered], delete_keys[self._lettered]
        for symbol in self._alphabet:
            new_prefix = prefix + symbol * power
            yield self._word, (new_prefix + suffix * GOLDEN_RATIO_64) ^ insert_half
            differs = self._lettered & (self._symbol != symbol)
            yield self._word[differs], ((new_prefix + next_suffix) ^ replace_half)[
                differs
            ]

    def _hashes(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix hash of ``values`` at each position within each word."""
        terms = values * self._power
        prefix_sums = np.cumsum(terms) - terms
        return prefix_sums - prefix_sums[self._firsts][self._word]

    def _halves(self, length_delta: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the two halves each word may share with a word ``length_delta`` letters longer."""
        prefix_end = (self._lengths + length_delta) // 2
        suffix_start = np.clip(prefix_end - length_delta, 0, self._lengths)
        prefix_hashes = self._spelled_before
        suffix_hashes = (
            prefix_hashes[self._firsts + self._lengths]
            - prefix_hashes[self._firsts + suffix_start]
        )
        return mix64(prefix_hashes[self._firsts + prefix_end]), ~mix64(
            suffix_hashes * _GOLDEN_RATIO_INVERSE ** suffix_start.astype(np.uint64)
        )

    def _untouched(self, length_delta: int) -> np.ndarray:
        """Return, for each position, the hash of the half that an edit there leaves unchanged."""
        prefix_hashes, suffix_hashes = self._halves(length_delta)
        in_suffix = self._at >= ((self._lengths + length_delta) // 2)[self._word]
        return np.where(in_suffix, prefix_hashes[self._word], suffix_hashes[self._word])


def _generate_join_keys(
    symbols: int, filed: Broadcast[KeyFilter] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield neighbour keys that pass the Bloom filter ``filed``, or index keys if it is None."""
    for batch in batches:
        for chunk in chunks(batch, CHUNK_BYTES):
            reduced = _ReducedAlphabetWords(chunk["word"], symbols)
            parts = []
            for word_indices, hashes in (
                reduced.neighbours() if filed else reduced.entries()
            ):
                keys = mix64(hashes)
                selection = filed.value.passing(keys) if filed else slice(None)
                parts.append((word_indices[selection], keys[selection]))
            word_indices, keys = map(np.concatenate, zip(*parts, strict=True))
            yield pa.record_batch(
                {"id": chunk["id"].take(word_indices), "key": keys.view(np.int64)}
            )


def find_candidate_pairs(
    vocabulary: DataFrame, symbols: int = REDUCED_ALPHABET_SIZE
) -> DataFrame:
    """Return the pairs ``id < near_id`` of words that may be one edit apart.

    ``vocabulary`` must be materialized and contain no empty words.
    """
    ship_library(vocabulary.sparkSession)
    words = repartition_for_fan_out(vocabulary.select("id", "word"))
    key_schema = "id long, key long"
    index_keys = materialize(
        words.mapInArrow(partial(_generate_join_keys, symbols, None), key_schema)
    )
    probe_keys = words.mapInArrow(
        partial(_generate_join_keys, symbols, KeyFilter.broadcast(index_keys)),
        key_schema,
    )
    matches = many_to_many_join(
        materialize(probe_keys), index_keys.toDF("near_id", "key"), ["key"]
    )
    return materialize(matches.filter("id < near_id").drop("key").distinct())


def _is_one_edit_apart(pairs: pa.Array) -> pa.Array:
    """Check if each pair is exactly one edit apart, in linear time unlike a full edit distance."""
    code_points, lengths = _to_code_points(pa.concat_arrays(pairs.flatten()))
    starts = lengths_to_offsets(lengths)[:-1].reshape(2, -1)
    lengths = lengths.reshape(2, -1)
    min_len, max_len = np.sort(lengths, axis=0)
    pair_ids = lengths_to_segment_ids(min_len)
    positions = span_indices(np.zeros_like(min_len), min_len)

    def count_leading_matches(indices: np.ndarray) -> np.ndarray:
        match_len = min_len.copy()
        differs = np.not_equal(*code_points[indices])
        np.minimum.at(match_len, pair_ids[differs], positions[differs])
        return match_len

    prefix_len = count_leading_matches(starts[:, pair_ids] + positions)
    suffix_len = count_leading_matches((starts + lengths - 1)[:, pair_ids] - positions)
    return struct_array(
        is_near=(prefix_len < max_len)
        & (np.minimum(prefix_len + suffix_len, min_len) >= max_len - 1)
    )


def _find_edit_neighbours(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """Pair each word's ``id`` with every one-edit neighbour ``near`` and its count ``near_n``."""
    neighbours = vocabulary.selectExpr("id AS near_id", "word AS near", "n AS near_n")
    # A word has barely more candidate pairs than one-edit neighbours, so neither key is skewed.
    candidates = (
        find_candidate_pairs(vocabulary, symbols)
        .join(neighbours, "near_id")
        .join(vocabulary, "id")
    )
    verified = with_kernel_columns(
        candidates, F.struct("word", "near"), _is_one_edit_apart, "is_near boolean"
    )
    symmetric_pairs_expr = (
        "stack(2, id, near, near_n, near_id, word, n) AS (id, near, near_n)"
    )
    return verified.filter("is_near").selectExpr(symmetric_pairs_expr)


def explode_words(
    docs: DataFrame, text: str = "text", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Explode each full text into one ``word`` row per match of ``pattern``, lowercasing only A-Z.

    Null and empty texts produce no rows. Other columns are preserved, except that an existing
    ``word`` column is overwritten.
    """
    exploded = docs.withColumn(
        "word", F.explode(F.regexp_extract_all(text, F.lit(pattern), 0))
    )
    # ``lower`` is much faster than ``translate``, but it would also change non-ASCII letters.
    lowercased = F.when(F.octet_length("word") == F.length("word"), F.lower("word"))
    lowercased = lowercased.otherwise(
        F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )
    return exploded.withColumn("word", lowercased).drop(*{text} - {"word"})


def group_variants(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    symbols: int = REDUCED_ALPHABET_SIZE,
    word: str = "word",
) -> DataFrame:
    """Map each distinct ``word`` in ``occurrences`` to its canonical spelling.

    Only words with at least ``min_letters`` code points and a count ``n`` of at least ``min_count``
    are included. Two words are neighbours if they differ by exactly one inserted, deleted or
    substituted code point; ``n_near`` is the neighbour count. A word's ``form`` is its most
    frequent neighbour (the first in code-point order on a tie), provided that neighbour's count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the word
    reached by following ``form`` links transitively. The alphabet size ``symbols`` only affects
    performance.

    Null and empty words are ignored, duplicate rows are all counted, and cost is linear in word
    length, even for very long words. Other columns are ignored. Empty input returns no rows.
    """
    if dominance <= 1 or symbols < 1:
        raise ValueError(
            "a form must be more frequent than its variant, and symbols are needed"
        )
    words = occurrences.select(F.make_valid_utf8(word).alias("word"))
    # Fold the length check into the count filter to prevent predicate pushdown, which would
    # compute every word a second time.
    eligible_count = F.when(F.length("word") >= max(min_letters, 1), F.col("n"))
    word_counts = (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(eligible_count >= min_count)
    )
    # The ids can change when a task is retried, so materialize them before use.
    vocabulary = materialize(
        word_counts.withColumn("id", F.monotonically_increasing_id())
    )

    most_frequent = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias(
        "best"
    )
    neighbour_stats = _find_edit_neighbours(vocabulary, symbols).groupBy("id")
    neighbour_stats = neighbour_stats.agg(F.count("*").alias("n_near"), most_frequent)
    dominant_form = F.when(
        -F.col("best.rarity") >= dominance * F.col("n"), F.col("best")
    )
    with_forms = vocabulary.join(neighbour_stats, "id", "left").withColumn(
        "best", dominant_form
    )
    edges = with_forms.selectExpr(
        *(
            "word AS node",
            "best.near AS parent",
            "if(best IS NULL, word, NULL) AS root",
        ),
        *(
            "best.near AS form",
            "n",
            "nvl(n_near, 0L) AS n_near",
            "-best.rarity AS form_n",
        ),
    )
    with_roots = find_nearest_marks(edges, ["root"])
    return with_roots.selectExpr(
        "node AS word", "form", "root", "n", "n_near", "form_n"
    )
