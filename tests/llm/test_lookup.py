"""Test the array helpers and hash tables against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from threadmill.llm.arrays import chunks, hash_spans, mix64, encode_utf8
from threadmill.llm.lookup import HashTable, WordCache


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é", max_size=30)))
def test_span_hashes_are_equal_iff_bytes_are_equal(words):
    raw_bytes, offsets = encode_utf8(pa.array(words * 2, pa.string()))
    hashes = hash_spans(raw_bytes, offsets[:-1], np.diff(offsets)).tolist()
    assert (
        len(set(hashes))
        == len(set(words))
        == len(set(zip(words * 2, hashes, strict=True)))
    )


def test_chunks_respect_size_limit_and_cover_input():
    texts = pa.array(["x" * 10] * 3_000 + ["y" * 5_000, None])
    text_chunks = list(chunks(texts, 1_000))
    assert pa.concat_arrays(text_chunks).equals(texts)
    assert all(len(chunk) == 1 or chunk.nbytes <= 1_000 for chunk in text_chunks)


def test_full_hash_table_finds_only_inserted_keys_and_rejects_inserts():
    keys = mix64(np.arange(2_048, dtype=np.uint64))
    table = HashTable(1_024, np.int64)
    table.put(keys[:1_024], np.arange(1, 1_025))
    assert table.get(keys).tolist() == [*range(1, 1_025), *[0] * 1_024]
    with pytest.raises(ValueError, match="do not fit"):
        table.put(keys[-1:], np.ones(1))


def test_cache_encodes_each_word_once_and_handles_overflow():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        raw_bytes, offsets = encode_utf8(words)
        return np.frombuffer(raw_bytes, np.uint8), np.diff(offsets)

    def check_lookup(words):
        raw_bytes, offsets = encode_utf8(pa.array(words))
        assert cache.ids(raw_bytes, offsets, offsets[[0, -1]], encode_as_bytes)[
            0
        ].tolist() == list(raw_bytes)

    cache = WordCache(capacity=8)
    check_lookup(["a", "bb", "a"])
    check_lookup(["bb", "c"])
    assert sorted(cache_misses) == ["a", "bb", "c"]
    check_lookup([str(n) * 20 for n in range(50)])
    check_lookup(["a", "bb"])
