"""SentencePiece encoding (using a batched Viterbi search) and decoding.

Texts are split into words at boundaries that no piece can span. Words of equal length are then
processed as a batch: at each lattice position, the hashes of the substrings ending there are looked
up in the sorted piece keys, and one vectorised argmax gives the backpointer for every word.

For a unigram model, the best path has the highest total score. For a BPE model, scores are merge
priorities instead, and the result is the unique path on which every pair of adjacent pieces encodes
to the same two pieces in isolation. The search allows only those transitions, so its ids match the
``sentencepiece`` library for both model types.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from threadmill.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    span_indices,
    struct_array,
    encode_utf8,
)
from threadmill.llm.lookup import HashTable, ProcessLocalCaches, WordCache
from threadmill.llm.tasks import with_kernel_columns

Piece = ModelProto.SentencePiece

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0
CHUNK_BYTES = 2 << 20
LATTICE_CELLS = 1 << 20
MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_PAIRS = 1 << 18
MAX_CACHED_WINDOWS = 1 << 8
NO_PIECE = -1
WINDOW_CHARS = 128
WINDOW_STRIDE = 96


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


class _PieceIndex:
    """Piece lookup keyed by a polynomial hash that can be extended by a character or a piece."""

    def __init__(self, pieces: dict[str, int], size: int):
        ids = np.array([*pieces.values()])
        lengths = np.array([*map(len, pieces)])
        self.longest = int(lengths.max())
        powers = GOLDEN_RATIO_64 ** np.arange(self.longest + 1, dtype=np.uint64)
        terms = (
            mix64(_code_points("".join(pieces)))
            * powers[-span_indices(1 - lengths, lengths)]
        )
        keys = np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1])
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._sorted_ids = ids[order]
        self._keys, self._shifts = np.zeros((2, size), np.uint64)
        self._keys[ids], self._shifts[ids] = keys, powers[lengths]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the piece id for each key, or ``NO_PIECE`` if there is no match."""
        indices = np.searchsorted(self._sorted_keys[:-1], keys)
        return np.where(
            self._sorted_keys[indices] == keys, self._sorted_ids[indices], NO_PIECE
        )

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by concatenating each pair, or ``NO_PIECE``."""
        return self.find(self._keys[left] * self._shifts[right] + self._keys[right])


class _BpeMerges:
    """The BPE merge sequence of each piece, used to check which pieces can be adjacent."""

    APART, MERGED = 1, 2

    def __init__(self, pieces: dict[str, int], scores: np.ndarray, index: _PieceIndex):
        self._scores, self._index = scores, index
        # Per piece and merge step: the first and last parts before the merge, and the merge score.
        self._heads, self._tails = np.zeros((2, len(scores), index.longest), np.int32)
        self._next = np.full((len(scores), index.longest), -np.inf, np.float32)
        self.buildable = np.zeros(len(scores), bool)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in pieces.items()
        }
        for piece, piece_id in pieces.items():
            parts = list(piece)
            for step in range(len(piece) if pieces.keys() >= set(piece) else 0):
                self._heads[piece_id, step] = pieces[parts[0]]
                self._tails[piece_id, step] = pieces[parts[-1]]
                merge_scores = [
                    score_by_piece.get(a + b, -np.inf) for a, b in pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                i = merge_scores.index(best_score)
                self._next[piece_id, step], parts[i : i + 2] = best_score, [
                    parts[i] + parts[i + 1]
                ]
            self.buildable[piece_id] = len(parts) == 1
        self._verdicts = HashTable(0, np.int8)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        keys = mix64((left << 32 | right).view(np.uint64))
        results = self._verdicts.get(keys)
        if len(misses := np.flatnonzero(results == 0)):
            new_keys, first, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new_results = self._replay(left[misses[first]], right[misses[first]])
            if len(new_keys) > self._verdicts.room:
                self._verdicts = HashTable(
                    max(MAX_CACHED_PAIRS, len(new_keys)), np.int8
                )
            self._verdicts.put(new_keys, new_results)
            results[misses] = new_results[inverse]
        return results == self.APART

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges to detect any that crosses the boundary between the pieces.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        results = np.full(len(left), self.APART, np.int8)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.intp)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            left_score = self._next[left_idx]
            right_score = self._next[right_idx]
            cross_score = self._scores[
                self._index.joined(self._tails[left_idx], self._heads[right_idx])
            ]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            results[active[is_merged]] = self.MERGED
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return results


class PieceModel(ProcessLocalCaches):
    """A unigram or BPE model with byte fallback, loaded from a ``.model`` file on the driver."""

    def __init__(self, path: str | Path):
        self._file = Path(path).read_bytes()
        model = ModelProto.FromString(self._file)
        trainer_spec = model.trainer_spec
        piece_types = [piece.type for piece in model.pieces]
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not trainer_spec.byte_fallback
            or trainer_spec.treat_whitespace_as_suffix
            or {Piece.USER_DEFINED, Piece.UNUSED} & set(piece_types)
        ):
            raise ValueError(
                "the model must be a plain unigram or BPE one with byte fallback"
            )
        vocab = {piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)}
        pieces = {
            text: i for text, i in vocab.items() if piece_types[i] == Piece.NORMAL
        }
        self._index = _PieceIndex(pieces, len(piece_types))
        self._unknown = piece_types.index(Piece.UNKNOWN)
        self._byte_ids = np.array([vocab[f"<0x{byte:02X}>"] for byte in range(256)])
        # Append a sentinel score for NO_PIECE (index -1).
        self._scores = np.array([*(piece.score for piece in model.pieces), -np.inf])
        self._scores[self._unknown] = self._scores[:-1].min() - UNKNOWN_PENALTY
        is_bpe = trainer_spec.model_type == TrainerSpec.BPE
        self._merges = _BpeMerges(pieces, self._scores, self._index) if is_bpe else None

        # True for byte pairs that never occur inside a piece or a character, so are safe to split.
        # Indexed by the pair, with the second byte in the high bits.
        self._separable = np.ones(1 << 16, bool)
        inner_pairs = [
            b << 8 | a for piece in pieces for a, b in pairwise(piece.encode())
        ]
        self._separable[inner_pairs] = self._separable[0x80 << 8 : 0xC0 << 8] = False

        surfaces = [
            text.replace(SPACE_SYMBOL, " ").encode() if text in pieces else b""
            for text in vocab
        ]
        surfaces[self._unknown] = trainer_spec.unk_surface.encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        starts_with_space = np.array([text.startswith(SPACE_SYMBOL) for text in vocab])
        self._dummy_blank = starts_with_space & model.normalizer_spec.add_dummy_prefix

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        normalized = [
            self._normalizer.normalize(text or "") for text in texts.to_pylist()
        ]
        raw, offsets = encode_utf8(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[1:] = self._separable[
            np.ndarray(len(raw), "<u2", raw + bytes(2), strides=(1,))
        ]
        is_boundary[offsets] = True
        return list_array(
            *self._cache.ids(
                raw, np.flatnonzero(is_boundary), offsets, self._encode_words
            )
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        ids = lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        raw, piece_offsets = encode_utf8(self._surfaces.take(ids))
        offsets = piece_offsets[lengths_to_offsets(list_lengths(lists))]
        texts = binary_array(np.frombuffer(raw, np.uint8), offsets)
        is_nonempty = np.diff(offsets) > 0
        first_visible = ids[
            np.searchsorted(piece_offsets, offsets[:-1][is_nonempty], side="right") - 1
        ]
        has_dummy_prefix = np.zeros(len(lists), bool)
        has_dummy_prefix[is_nonempty] = self._dummy_blank[first_visible]
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        """A SentencePiece processor, used only to apply the model's precompiled character map."""
        return SentencePieceProcessor(model_proto=self._file)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(MAX_CACHED_WORDS)

    @cached_property
    def _window_path(self) -> Callable[[bytes], np.ndarray]:
        """A function that returns the best path for one window of character hashes.

        Results are cached because periodic text produces the same windows repeatedly.
        """
        memoize = lru_cache(MAX_CACHED_WINDOWS)
        return memoize(
            lambda window: self._viterbi(np.frombuffer(window, np.uint64)[None])[0]
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of ``words`` and the number of ids per word."""
        raw, byte_offsets = encode_utf8(words)
        char_hashes = mix64(_code_points(raw.decode()))
        lengths = pc.utf8_length(words).to_numpy()
        word_starts = lengths_to_offsets(lengths)[:-1]
        paths = np.empty(len(char_hashes), np.int64)
        for length in np.unique(lengths).tolist():
            char_indices = word_starts[lengths == length, None] + np.arange(length)
            search = (
                self._stitched
                if self._merges and length > 2 * WINDOW_CHARS
                else self._paths
            )
            paths[char_indices] = search(char_hashes[char_indices])

        data = np.frombuffer(raw, np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        ids_by_byte = paths[np.cumsum(is_lead_byte) - 1]
        needs_fallback = ids_by_byte == self._unknown
        emit_mask = needs_fallback | (is_lead_byte & (ids_by_byte != NO_PIECE))
        counts = np.bincount(lengths_to_segment_ids(np.diff(byte_offsets))[emit_mask])
        return (
            np.where(needs_fallback, self._byte_ids[data], ids_by_byte)[emit_mask],
            counts,
        )

    def _paths(self, words: np.ndarray) -> np.ndarray:
        """Run :meth:`_viterbi` in batches to limit the lattice size."""
        n_batches = min(len(words), -(-words.size // LATTICE_CELLS))
        return np.vstack(
            [self._viterbi(batch) for batch in np.array_split(words, n_batches)]
        )

    def _stitched(self, words: np.ndarray) -> np.ndarray:
        """Compute the BPE paths of very long words from a batch of overlapping windows.

        A BPE path's validity depends only on adjacent pairs, so two window paths can be spliced at
        a shared piece. Words where consecutive windows share no piece are repaired individually.
        """
        last_start = words.shape[1] - WINDOW_CHARS
        starts = np.append(np.arange(0, last_start, WINDOW_STRIDE), last_start)
        windows = words[:, starts[:, None] + np.arange(WINDOW_CHARS)]
        subpaths = self._paths(windows.reshape(-1, WINDOW_CHARS)).reshape(windows.shape)
        paths = np.empty(words.shape, np.int64)
        needs_repair = np.zeros(len(words), bool)
        paths[:, :WINDOW_CHARS] = subpaths[:, 0]
        for i, (prev_start, start) in enumerate(pairwise(starts.tolist()), 1):
            tail = paths[:, start : prev_start + WINDOW_CHARS]
            subpath = subpaths[:, i].copy()
            overlap = subpath[:, : tail.shape[1]]
            is_aligned = np.logical_or.accumulate(
                (tail == overlap) & (tail != NO_PIECE), axis=1
            )
            needs_repair |= ~is_aligned[:, -1]
            overlap[~is_aligned] = tail[~is_aligned]
            paths[:, start : start + WINDOW_CHARS] = subpath
        for row in np.flatnonzero(needs_repair):
            paths[row] = self._mended(words[row], starts, subpaths[row])
        return paths

    def _mended(
        self, word: np.ndarray, starts: np.ndarray, subpaths: np.ndarray
    ) -> np.ndarray:
        """Repair the BPE path of a word with misaligned windows, such as a run of one character.

        If the next of ``subpaths`` shares no piece with the path so far, retry with a window that
        starts at a piece boundary on that path. If that also fails, search the whole word.
        """
        path, n_resolved = np.empty(len(word), np.int64), WINDOW_CHARS
        path[:n_resolved] = subpaths[0]

        def iter_candidate_subpaths() -> Iterator[tuple[int, np.ndarray]]:
            start = n_resolved - WINDOW_CHARS + WINDOW_STRIDE
            window_idx = np.searchsorted(starts, start, side="right") - 1
            yield starts[window_idx], subpaths[window_idx]
            while start and path[start - 1] == NO_PIECE:
                start -= 1
            yield start, self._window_path(word[start : start + WINDOW_CHARS].tobytes())

        while n_resolved < len(word):
            for start, subpath in iter_candidate_subpaths():
                overlap = path[start:n_resolved][: len(subpath)]
                shared = np.flatnonzero(
                    (overlap == subpath[: len(overlap)]) & (overlap != NO_PIECE)
                )
                if len(shared) and start + len(subpath) > n_resolved:
                    n_resolved = start + len(subpath)
                    path[start + shared[0] : n_resolved] = subpath[shared[0] :]
                    break
            else:
                return self._viterbi(word[None])[0]
        return path

    def _viterbi(self, words: np.ndarray) -> np.ndarray:
        """Return the best path for each row of character hashes.

        Each position in a path holds the id of the piece that ends there, or ``NO_PIECE``.
        """
        n_words, length = words.shape
        rows = np.arange(n_words)
        # Column n describes the best path through the first n characters.
        path_scores = np.zeros((n_words, length + 1))
        last_ids, backpointers = np.zeros((2, n_words, length + 1), np.int64)
        last_ids[:, 0] = self._unknown
        suffixes = np.zeros((n_words, min(length, self._index.longest) + 1), np.uint64)
        for end in range(1, length + 1):
            max_len = min(end, self._index.longest)
            suffixes[:, 1 : max_len + 1] = (
                suffixes[:, :max_len] * GOLDEN_RATIO_64 + words[:, end - 1, None]
            )
            pieces = self._index.find(suffixes[:, max_len:0:-1])
            is_unknown = pieces[:, -1] == NO_PIECE
            if self._merges:
                self._forbid_merges(last_ids[:, end - max_len : end], pieces)
            pieces[is_unknown, -1] = self._unknown
            candidate_scores = (
                path_scores[:, end - max_len : end] + self._scores[pieces]
            )
            best = candidate_scores.argmax(axis=1)
            path_scores[:, end], last_ids[:, end] = (
                candidate_scores[rows, best],
                pieces[rows, best],
            )
            backpointers[:, end] = end - max_len + best

        paths = np.full((n_words, length), NO_PIECE)
        ends = np.full(n_words, length)
        while len(rows):
            paths[rows, ends - 1] = last_ids[rows, ends]
            ends = backpointers[rows, ends]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return paths

    def _forbid_merges(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> None:
        """Set ``pieces`` that cannot follow ``prev_pieces`` under BPE to ``NO_PIECE``, in place."""
        indices = np.nonzero(pieces != NO_PIECE)
        left = prev_pieces[indices]
        right = pieces[indices]
        is_allowed = self._merges.buildable[right]
        is_known = left != self._unknown
        is_allowed[is_known] &= self._merges.stay_apart(left[is_known], right[is_known])
        pieces[indices] = np.where(is_allowed, right, NO_PIECE)


def _encode(model: PieceModel, texts: pa.Array) -> pa.Array:
    piece_ids = model.encode(texts)
    round_trip = pc.equal(
        model.decode(piece_ids), texts.fill_null("").cast(pa.binary())
    )
    return struct_array(piece_ids=piece_ids, round_trip=round_trip)


def _decode(model: PieceModel, lists: pa.Array) -> pa.Array:
    return struct_array(decoded=model.decode(lists))


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids`` for each full text, and ``round_trip``, true if they decode back to it.

    Only the model's normalisation can break the round trip, for example when a text contains
    ``SPACE_SYMBOL``. Null and empty texts produce no pieces, and control strings such as ``<s>``
    are treated as plain text. Ties between unigram paths go to the one with the longer last piece.
    All rows and other columns are preserved; existing columns with an output name are replaced.
    Empty input returns an empty DataFrame.
    """
    kernel = partial(_encode, model)
    schema = "piece_ids array<int>, round_trip boolean"
    return with_kernel_columns(
        docs, F.make_valid_utf8(text_col), kernel, schema, CHUNK_BYTES
    )


def decode(df: DataFrame, model: PieceModel, ids_col: str = "piece_ids") -> DataFrame:
    """Decode each list of piece ids to text, adding or replacing the ``decoded`` column.

    Null lists, empty lists and control pieces decode to an empty string. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes as the replacement character.
    """
    decoded_df = with_kernel_columns(
        df, F.col(ids_col), partial(_decode, model), "decoded binary"
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
