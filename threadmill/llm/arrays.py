"""NumPy/Arrow conversion and hashing utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def encode_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def spans_to_strings(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract spans of UTF-8 bytes into an Arrow string array."""
    data = np.frombuffer(raw, np.uint8)[span_indices(starts, lengths)]
    return binary_array(data, lengths_to_offsets(lengths)).cast(pa.string())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a column into slices of bounded size. An oversized value gets its own slice."""
    if len(values) == 1 or (len(values) <= CHUNK_ROWS and values.nbytes <= max_bytes):
        if len(values):
            yield values
    else:
        yield from chunks(values[: len(values) // 2], max_bytes)
        yield from chunks(values[len(values) // 2 :], max_bytes)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, read in 8-byte blocks."""
    blocks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    hashes = blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes += lengths.astype(np.uint64) * MIX_MULTIPLIERS[0]
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, num_tail_blocks)
    byte_offsets = span_indices(np.ones_like(num_tail_blocks), num_tail_blocks) << 3
    tail_blocks = blocks[starts[span_ids] + byte_offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_ids] - byte_offsets, mode="clip"
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(tail_blocks + byte_offsets.view(np.uint64) * MIX_MULTIPLIERS[1]),
    )
    return mix64(hashes)
