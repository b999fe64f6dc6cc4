"""Compress blocks of token ids using a range coder with an adaptive context-mixing model.

Each block is split into lanes of consecutive ids. The lanes have separate coder states but share
one model and advance in lockstep, so each step takes only a few vectorised operations. The model
is reset for each block and uses only integer arithmetic, so blocks can be decoded independently
on any platform.

Block layout (little-endian):

- header: ``TMRC``, the format version, the number of ids, their CRC-32 and the size of the encoded
  alphabet in bytes
- alphabet: the block's distinct ids, delta-encoded as 32-bit integers and zlib-compressed
- the number of code words in each lane, as 16-bit integers
- the 32-bit code words, concatenated in lane order
- the CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from threadmill.llm.arrays import lengths_to_offsets

MAGIC, VERSION = b"TMRC", 2
HEADER = struct.Struct("<4sBIII")
# Use a prime so that periodic patterns do not align on the same step across lanes.
IDS_PER_LANE = 499

WEIGHT_BITS = 8
_WEIGHT_SHIFTS = np.array([[WEIGHT_BITS], [0]], np.int32)
ORDER_2_BITS = 16
HISTORY_BITS = 3
HISTORY_MASK = (1 << HISTORY_BITS) - 1
CONTEXT_MULTIPLIER = np.uint32(0x9E3779B1)

# The range stays between 2**31 and 2**63, leaving the top bit of its lower bound for a carry.
FLOOR_BITS, WORD_BITS = 31, 32
FLOOR = 1 << FLOOR_BITS
WORD_MASK = (1 << WORD_BITS) - 1


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, corrupted or in an unsupported format."""


class _ContextMixingModel:
    """Predicts each lane's next symbol by mixing order-0, order-1 and order-2 models.

    Order 0 uses the symbol frequencies observed so far. Orders 1 and 2 each predict a single symbol
    from the previous one or two. Each prediction tracks its recent hits and misses, and is replaced
    when that history contains only misses. Each pair of histories selects its own mixing weights,
    which adapt to each order's credit: its contribution to the probability of the observed symbols.
    In two-row arrays, the rows correspond to orders 1 and 2.
    """

    def __init__(self, symbols: int, n_lanes: int):
        self._order_0_bits = max(16, (symbols - 1).bit_length() + 2)
        self.bits = self._order_0_bits + WEIGHT_BITS
        if self.bits >= FLOOR_BITS:
            raise ValueError(f"a block cannot hold {symbols} distinct ids")
        self._counts = np.ones(symbols, np.int64)
        self._credit = np.full((3, 1 << 2 * HISTORY_BITS), 1 << WEIGHT_BITS, np.int64)
        self._followers = np.zeros((1 << ORDER_2_BITS) + symbols, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._previous = np.zeros(n_lanes, np.uint32)
        self._earned = np.zeros_like(self._credit)
        self._seen, self._steps = [], 0
        self._rescale()
        self._predict()

    def symbol_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain ``targets``."""
        if self._symbol_of is None:
            symbols = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._symbol_of = np.repeat(symbols, self._sizes)
        # Subtract both predictions' extra probability mass to recover the order-0 distribution.
        offsets = targets - self._starts.take(self._guesses) * self._weight
        second_is_lower = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._extras[1] * second_is_lower
        offsets[1] -= self._extras[0] * ~second_is_lower
        extra_below = np.minimum(np.maximum(offsets, 0), self._extras)
        return self._symbol_of.take(
            (targets - extra_below[0] - extra_below[1]) // self._weight
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval starts and sizes for ``symbols``, and update the model."""
        hits = self._guesses == symbols
        extra_below = self._extras * (self._guesses < symbols)
        extra_on_hit = self._extras * hits
        indices = symbols.astype(np.intp)
        starts = (
            self._starts.take(indices) * self._weight + extra_below[0] + extra_below[1]
        )
        sizes = (
            self._sizes.take(indices) * self._weight + extra_on_hit[0] + extra_on_hit[1]
        )

        history = (self._history + self._history + hits) & HISTORY_MASK
        predictions = self._guesses + (symbols - self._guesses) * (history == 0)
        self._followers[self._contexts.ravel()] = (
            predictions << HISTORY_BITS | history
        ).ravel()
        current = symbols.view(np.uint32)
        np.add(indices, 1 << ORDER_2_BITS, out=self._contexts[0])
        self._contexts[1] = (
            self._previous ^ current
        ) * CONTEXT_MULTIPLIER >> 32 - ORDER_2_BITS
        self._previous = current * CONTEXT_MULTIPLIER

        self._earn(hits, sizes)
        self._seen.append(symbols)
        self._steps += 1
        if 4 * len(self._seen) >= self._steps:
            self._learn()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        entries = self._followers.take(self._contexts)
        self._guesses, self._history = entries >> HISTORY_BITS, entries & HISTORY_MASK
        self._mixers = self._history[0] << HISTORY_BITS | self._history[1]
        weights = (
            self._weights.take(self._mixers) >> _WEIGHT_SHIFTS & (1 << WEIGHT_BITS) - 1
        )
        self._weight = (1 << WEIGHT_BITS) - weights[0] - weights[1]
        self._extras = weights << self._order_0_bits

    def _earn(self, hits: np.ndarray, sizes: np.ndarray) -> None:
        """Accumulate total credit in row 0, and correct predictions' shares in rows 1 and 2."""
        self._earned[0] += (
            np.bincount(self._mixers, minlength=len(self._weights)) << WEIGHT_BITS
        )
        for credit, is_hit, extra_mass in zip(
            self._earned[1:], hits, self._extras, strict=True
        ):
            (lanes,) = is_hit.nonzero()
            shares = (
                extra_mass.take(lanes).astype(np.int64) << WEIGHT_BITS
            ) // sizes.take(lanes)
            np.add.at(credit, self._mixers.take(lanes), shares)

    def _learn(self) -> None:
        """Update the symbol counts and each order's credit from the buffered observations."""
        self._counts += np.bincount(
            np.concatenate(self._seen), minlength=len(self._counts)
        )
        self._earned[0] -= self._earned[1] + self._earned[2]
        self._credit += self._earned - (self._credit >> 1)
        self._seen, self._earned = [], np.zeros_like(self._credit)
        self._rescale()

    def _rescale(self) -> None:
        """Quantise counts and credit into non-zero integer frequencies and mixing weights."""
        free_mass = (1 << self._order_0_bits) - len(self._counts)
        self._sizes = (self._counts * free_mass // self._counts.sum() + 1).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._symbol_of = None
        weights = (
            self._credit * ((1 << WEIGHT_BITS) - 3) // self._credit.sum(axis=0) + 1
        )
        self._weights = (weights[1] << WEIGHT_BITS | weights[2]).astype(np.int32)


def _lane_grid_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps per lane needed for ``n_ids`` ids."""
    return max(1, -(-n_ids // IDS_PER_LANE)), min(n_ids, IDS_PER_LANE)


def _encode_lanes(
    symbols_by_step: np.ndarray, model: _ContextMixingModel
) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode all lanes and return the concatenated code words and per-lane word counts."""
    n_lanes = symbols_by_step.shape[1]
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, FLOOR << WORD_BITS, np.uint64)
    buffer = np.zeros((len(symbols_by_step) + 1) * n_lanes, np.uint64)
    counts = np.zeros(n_lanes, np.intp)
    for symbols in symbols_by_step:
        starts, sizes = model.advance(symbols)
        width >>= model.bits
        low += width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < FLOOR)
        renorm_low = low[renorm_lanes]
        row = counts[renorm_lanes]
        buffer[row * n_lanes + renorm_lanes] = renorm_low >> FLOOR_BITS
        counts[renorm_lanes] = row + 1
        low[renorm_lanes] = (renorm_low & FLOOR - 1) << WORD_BITS
        width[renorm_lanes] <<= WORD_BITS
    buffer[counts * n_lanes + np.arange(n_lanes)] = (low + (FLOOR - 1)) >> FLOOR_BITS
    counts += 1
    words_by_lane = buffer.reshape(-1, n_lanes)[: counts.max()].T
    words = words_by_lane[np.arange(counts.max()) < counts[:, None]]
    while len(carry_indices := np.flatnonzero(words > WORD_MASK)):
        words[carry_indices] &= WORD_MASK
        words[carry_indices - 1] += 1
    return words, counts


def _decode_lanes(
    words: np.ndarray, counts: np.ndarray, n_steps: int, model: _ContextMixingModel
) -> np.ndarray:
    """Decode all lanes and return their symbols, one row per step."""
    offsets = lengths_to_offsets(counts)
    words = np.insert(words.astype(np.uint64), offsets[1:], 0)
    # The decoder reads 63 bits ahead, so each refill spans two code words.
    refills = (words[:-1] << FLOOR_BITS | words[1:] >> 1) & WORD_MASK
    positions = offsets[:-1] + np.arange(len(counts))
    code = words[positions] << FLOOR_BITS | words[positions + 1] >> 1
    width = np.full(len(counts), FLOOR << WORD_BITS, np.uint64)
    decoded = np.empty((n_steps, len(counts)), np.int32)
    for symbols in decoded:
        width >>= model.bits
        symbols[:] = model.symbol_at((code // width).astype(np.int32))
        starts, sizes = model.advance(symbols)
        code -= width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < FLOOR)
        positions[renorm_lanes] = next_positions = positions[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << WORD_BITS | refills[next_positions]
        width[renorm_lanes] <<= WORD_BITS
    return decoded


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a self-contained block. The ids must be non-negative."""
    is_present = np.bincount(ids, minlength=1) > 0
    alphabet = np.flatnonzero(is_present)
    n_lanes, n_steps = _lane_grid_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    symbols_by_step = np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T)
    words, counts = _encode_lanes(
        symbols_by_step, _ContextMixingModel(len(alphabet), n_lanes)
    )
    deltas = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"), 1)
    header = HEADER.pack(
        MAGIC, VERSION, len(ids), zlib.crc32(ids.astype("<u4")), len(deltas)
    )
    body = b"".join([header, deltas, counts.astype("<u2"), words.astype("<u4")])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block and return its ids as little-endian unsigned 32-bit integers."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if len(body) < HEADER.size or zlib.crc32(body) != checksum:
        raise CorruptBlockError("the block's bytes do not match their checksum")
    magic, version, n_ids, ids_checksum, alphabet_nbytes = HEADER.unpack_from(body)
    if (magic, version) != (MAGIC, VERSION):
        raise CorruptBlockError(f"unknown block format {magic!r}, version {version}")
    n_lanes, n_steps = _lane_grid_shape(n_ids)
    counts_offset = HEADER.size + alphabet_nbytes
    deltas = np.frombuffer(zlib.decompress(body[HEADER.size : counts_offset]), "<u4")
    counts = np.frombuffer(body, "<u2", n_lanes, counts_offset).astype(np.intp)
    words = np.frombuffer(body, "<u4", offset=counts_offset + 2 * n_lanes)
    symbols = _decode_lanes(
        words, counts, n_steps, _ContextMixingModel(len(deltas), n_lanes)
    )
    ids = np.cumsum(deltas, dtype="<u4").take(symbols.T.ravel()[:n_ids])
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
