"""Tests for sequence packing: lossless token round trips, full sequences and balanced steps."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from threadmill.llm import packing
from threadmill.llm.byte_bpe import ByteBpe
from threadmill.llm.packing import (
    PackingLayout,
    DocumentSlice,
    pack_into_tiers,
    pack,
    with_model_inputs,
)
from threadmill.llm.queries import (
    BYTE_BPE_FILE,
    packed_pieces,
    read_corpus_table,
    resolve_tokenizer_path,
)

SMALL_LAYOUT = PackingLayout((8, 32, 64), devices=4, device_tokens=128)


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_BPE_FILE))
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE))


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), max_size=60), st.sampled_from([0, 3]))
def test_packs_each_token_once_and_at_most_one_sequence_exceeds_max_gap(
    lengths, max_gap
):
    tiers = pack_into_tiers(lengths, PackingLayout(SMALL_LAYOUT.tiers, max_gap=max_gap))
    pieces = [
        piece
        for sequences in tiers.values()
        for sequence in sequences
        for piece in sequence
    ]
    packed_tokens = [
        (doc, start + n) for length, doc, start in pieces for n in range(length)
    ]
    assert sorted(packed_tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    gaps = [
        tier - sum(p.length for p in sequence)
        for tier in tiers
        for sequence in tiers[tier]
    ]
    assert min(gaps, default=0) >= 0 and sum(gap > max_gap for gap in gaps) <= 1


def test_short_documents_fill_gaps_in_longer_sequences_or_stay_in_their_tier():
    assert pack_into_tiers([104, 20, 4, 30, 5, 5], SMALL_LAYOUT) == {
        64: [
            [DocumentSlice(64, 0, 0)],
            [DocumentSlice(40, 0, 64), DocumentSlice(20, 1, 0), DocumentSlice(4, 2, 0)],
        ],
        32: [[DocumentSlice(30, 3, 0), DocumentSlice(2, 4, 0)]],
        8: [[DocumentSlice(5, 5, 0), DocumentSlice(3, 4, 2)]],
    }


def test_rarely_splits_documents_that_fit_in_one_sequence():
    lengths = (
        np.random.default_rng(0)
        .lognormal(5.5, 1, 4000)
        .astype(int)
        .clip(1, 1024)
        .tolist()
    )
    tiers = pack_into_tiers(lengths, PackingLayout())
    piece_counts = Counter(
        p.doc
        for sequences in tiers.values()
        for sequence in sequences
        for p in sequence
    )
    assert sum(count > 1 for count in piece_counts.values()) < 0.05 * len(lengths)
    assert all(tiers.values())


def test_packs_sample_data_losslessly_into_full_sequences(spark, encode):
    sf_dir = sample_dir("sf0.001")
    texts = collect_sorted_rows(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: np.array(encode(text), "<u4") for doc_id, text in texts}
    pieces = collect_dicts(packed_pieces(spark, sf_dir))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], doc_lengths[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[start : start + piece["length"]]
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024
    assert (
        sum(size not in PackingLayout().tiers for size in sequence_lengths.values())
        <= 1
    )


def test_edge_case_rows_round_trip_across_multiple_tasks_and_pools(
    spark, tokenizer, encode, monkeypatch
):
    monkeypatch.setattr(packing, "MIN_TASK_BYTES", 1)
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "ids", "pieces", "tier"
    ).repartition(3)
    sequences = collect_dicts(pack(docs, tokenizer, 0, SMALL_LAYOUT, pool_ids=50))
    actual = Counter(
        (
            piece["doc_id"],
            piece["doc_tokens"],
            piece["start"] + n,
            row["ids"][piece["offset"] + n],
        )
        for row in sequences
        for piece in row["pieces"]
        for n in range(piece["length"])
    )
    encoded_docs = [(doc_id, encode(text)) for doc_id, text in edge_case_rows()]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)


def test_balances_tokens_and_attention_cost_across_devices_in_each_step(
    spark, tokenizer
):
    rng = random.Random(0)
    docs = documents(
        spark, [(n, random_text(rng, rng.randint(1, 25))) for n in range(3000)]
    )
    tiers = defaultdict(set)
    tokens = defaultdict(Counter)
    costs = defaultdict(Counter)
    for row in collect_dicts(pack(docs, tokenizer, 0, SMALL_LAYOUT, pool_ids=20_000)):
        tiers[row["step"]].add(row["tier"])
        tokens[row["step"]][row["device"]] += row["tier"]
        costs[row["step"]][row["device"]] += sum(
            piece["length"] ** 2 for piece in row["pieces"]
        )
    full_steps = [
        step
        for step, device_tokens in tokens.items()
        if device_tokens == dict.fromkeys(range(4), 128)
    ]
    assert (
        len(full_steps) >= len(tokens) - len(SMALL_LAYOUT.tiers)
        and len(full_steps) > 100
    )
    assert all(len(step_tiers) == 1 for step_tiers in tiers.values())
    straggler_cost = sum(max(costs[step].values()) for step in full_steps)
    assert straggler_cost < 1.01 * sum(costs[step].total() / 4 for step in full_steps)


def test_model_inputs_are_padded_to_tier_length_and_preserve_piece_boundaries(
    spark, tokenizer, encode
):
    rng = random.Random(0)
    texts = [None, "", *(random_text(rng, rng.randint(1, 40)) for _ in range(60))]
    packed_df = pack(
        documents(spark, [*enumerate(texts)]),
        tokenizer,
        0,
        replace(SMALL_LAYOUT, max_gap=3),
    )
    ignored_label = packing.IGNORED_LABEL
    pad_lengths = []
    for row in collect_dicts(with_model_inputs(packed_df, pad_id=1)):
        segments = [
            encode(texts[p["doc_id"]])[p["start"] :][: p["length"]]
            for p in row["pieces"]
        ]
        pad_lengths.append(pad_length := row["tier"] - sum(map(len, segments)))
        assert (
            row["input_ids"]
            == [n for segment in segments for n in segment] + [1] * pad_length
        )
        assert (
            row["position_ids"]
            == [n for segment in segments for n in range(len(segment))]
            + [0] * pad_length
        )
        assert (
            row["labels"]
            == [n for segment in segments for n in (ignored_label, *segment[1:])]
            + [ignored_label] * pad_length
        )
        assert row["boundaries"] == np.cumsum([0, *map(len, segments)]).tolist()
    assert any(pad_lengths)


def test_empty_input(spark, tokenizer):
    assert pack(documents(spark, []), tokenizer, 0).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"tiers": (512, 256)}, {"tiers": (1000,)}, {"devices": 0}]
)
def test_rejects_invalid_layouts(wrong):
    with pytest.raises(ValueError):
        PackingLayout(**wrong)
