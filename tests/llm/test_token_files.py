"""Lossless round-trip tests for the range coder and token file storage."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from threadmill.llm.byte_bpe import ByteBpe
from threadmill.llm.queries import (
    BYTE_BPE_FILE,
    read_corpus_table,
    stored_token_ids,
    resolve_tokenizer_path,
)
from threadmill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from threadmill.llm.token_files import read_tokens, write_tokens


@pytest.fixture(scope="module")
def ids_of():
    library = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE))


def _bits_per_id(ids):
    block = encode_block(ids)
    assert decode_block(block).tolist() == ids.tolist()
    return 8 * len(block) / max(len(ids), 1)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 300_000), max_size=40),
    st.integers(1, 30),
)
def test_arbitrary_ids_round_trip(pattern, repeats):
    _bits_per_id(np.array(pattern * repeats, np.int32))


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    skewed_ids = rng.choice(4, 300_000, p=[0.5, 0.25, 0.125, 0.125])
    assert _bits_per_id(skewed_ids) < 1.75 + 0.3
    first_order_ids = np.tile(rng.permutation(1_000), 300)
    assert _bits_per_id(first_order_ids) < 0.7
    # Each id has many successors here, but the previous two ids determine the next one.
    second_order_ids = np.tile(
        [step * n % 31 for step in range(1, 31) for n in range(31)], 300
    )
    assert _bits_per_id(second_order_ids) < 0.7
    assert _bits_per_id(rng.integers(0, 1 << 17, 300_000)) < 19


def test_model_learns_equally_from_block_start_and_end():
    rng = np.random.default_rng(0)
    periodic = np.tile(np.arange(4), 65_000)
    noise = rng.integers(4, 6, 740_000)
    bit_rates = [
        _bits_per_id(np.concatenate(ids))
        for ids in ((periodic, noise), (noise, periodic))
    ]
    assert max(bit_rates) < 1.05 * min(bit_rates)


def test_detects_corrupt_blocks():
    # Deliberately corrupted copies of a block.
    block = encode_block(np.arange(1_000) % 7)
    bit_flipped = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in range(len(block))
    ]
    for corrupt_block in (*bit_flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_sample_data_matches_reference_tokenizer(spark, ids_of):
    data_dir = sample_dir("sf0.01")
    expected = []
    offset = 0
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(stored_token_ids(spark, data_dir)) == expected


def test_edge_case_rows_round_trip_across_blocks_and_shards(
    large, tokenizer, ids_of, tmp_path
):
    rows = [(n * 7 % 4_000, f"text {n}") for n in range(4_000)] + edge_case_rows()
    docs = with_conflicting_columns(documents(large, rows), "tie", "origin", "start")
    write_tokens(docs, str(tmp_path), tokenizer, end_id=50_256, block_ids=100)
    block_shards = collect_sorted_rows(
        large.read.parquet(f"{tmp_path}/blocks"), "shard"
    )
    assert len(block_shards) > len(set(block_shards)) > 1

    stored_rows = collect_dicts(read_tokens(large, str(tmp_path)).orderBy("start"))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == [
        (doc_id, [*ids_of(text), 50_256]) for doc_id, text in sorted_rows
    ]
    lengths = [row["n_tokens"] for row in stored_rows]
    assert [row["start"] for row in stored_rows] == np.cumsum(
        [0, *lengths[:-1]]
    ).tolist()


def test_empty_dataset_is_readable_and_not_overwritten(spark, tokenizer, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer, end_id=0)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents(spark, [(1, "a")]), str(tmp_path), tokenizer, end_id=0)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
