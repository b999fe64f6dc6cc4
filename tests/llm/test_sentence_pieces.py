"""Round-trip and SentencePiece parity tests for the Viterbi encoder and the decoder."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df, sample_dir
from threadmill.llm.queries import (
    PIECE_MODEL_FILE,
    document_pieces,
    read_corpus_table,
    resolve_tokenizer_path,
)
from threadmill.llm.sentence_pieces import SPACE_SYMBOL, PieceModel, decode, encode

FRAGMENTS = [
    *"aeinrst =.1é\n中\U0001f600",
    "the",
    "ing",
    "=====",
    " " * 9,
    "<s>",
    SPACE_SYMBOL,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_bpe_encode_and_decode_match_sentencepiece(model, library, texts):
    piece_ids = model.encode(pa.array(texts))
    assert piece_ids.to_pylist() == library.encode(texts)
    decoded = model.decode(piece_ids).cast(pa.string()).to_pylist()
    assert decoded == [
        library.decode(ids) if ids else "" for ids in piece_ids.to_pylist()
    ]


@pytest.fixture
def lengths(monkeypatch):
    """Record the number of steps in each Viterbi search run during a test."""

    def viterbi_spy(self, words):
        step_counts.append(words.shape[1])
        return original_viterbi(self, words)

    step_counts = []
    original_viterbi = PieceModel._viterbi
    monkeypatch.setattr(PieceModel, "_viterbi", viterbi_spy)
    return step_counts


def test_long_unbroken_run_is_searched_in_short_windows(model, library, lengths):
    texts = ["".join(random.Random(0).choices("acgt", k=100_000))]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert sum(lengths) < 1_000
    periodic_texts = [
        prefix + unit * 700
        for prefix in ("", "x", "the")
        for unit in ("=", "a", "ab", " ")
    ]
    assert model.encode(pa.array(periodic_texts)).to_pylist() == library.encode(
        periodic_texts
    )


@pytest.mark.parametrize("unit", ["=", "-", "*", ".", " ", "a", "ab", "ha", "acgt"])
def test_long_periodic_run_takes_few_viterbi_steps(model, library, lengths, unit):
    texts = [prefix + unit * (30_000 // len(unit)) for prefix in ("", "x", "the")]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert sum(lengths) < 3_000


@settings(deadline=None, max_examples=25)
@given(
    st.lists(
        st.tuples(st.sampled_from([*"=-*ael ", "ab"]), st.integers(1, 500)), max_size=6
    )
)
def test_consecutive_runs_match_sentencepiece(model, library, runs):
    texts = ["".join(unit * repeats for unit, repeats in runs)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_returns_best_scoring_path(tmp_path):
    # Build a synthetic unigram model: the same pieces with random log probabilities.
    rng = random.Random(0)
    proto = ModelProto.FromString(resolve_tokenizer_path(PIECE_MODEL_FILE).read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(2, 14) if piece.type == piece.NORMAL else 0
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    texts = ["".join(rng.choices(FRAGMENTS, k=20)) for _ in range(300)]
    library = SentencePieceProcessor(model_file=str(path))
    piece_ids = PieceModel(path).encode(pa.array(texts)).to_pylist()
    for actual, expected in zip(piece_ids, library.encode(texts), strict=True):
        # Ignore order because permutations of the same pieces have equal scores.
        assert sorted(actual) == sorted(expected) and library.decode(
            actual
        ) == library.decode(expected)


def test_sample_data_matches_sentencepiece(spark, library):
    data_dir = sample_dir("sf0.001")
    docs = read_corpus_table(spark, data_dir, "documents")
    rows = collect_dicts(document_pieces(spark, data_dir).join(docs, "doc_id"))
    assert [row["piece_ids"] for row in rows] == library.encode(
        [row["text"] for row in rows]
    )
    assert sum(row["round_trip"] for row in rows) == docs.count()


def test_edge_case_rows_round_trip(spark, model, library):
    docs = documents(spark, [*edge_case_rows(), (1, f"a{SPACE_SYMBOL}b")])
    *rows, lossy_row = collect_dicts(
        decode(
            encode(with_conflicting_columns(docs, "piece_ids", "decoded"), model), model
        )
    )
    assert [(row["piece_ids"], row["decoded"], row["round_trip"]) for row in rows] == [
        (library.encode(text or ""), text or "", True) for _, text in edge_case_rows()
    ]
    assert (lossy_row["decoded"], lossy_row["round_trip"]) == ("a b", False)
    assert encode(documents(spark, []), model).isEmpty()


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    hello_id, invalid_byte_id = library.piece_to_id([f"{SPACE_SYMBOL}Hello", "<0xFF>"])
    piece_ids = [
        None,
        [],
        [library.bos_id(), hello_id, library.eos_id()],
        [invalid_byte_id],
        [-1],
        [None],
    ]
    rows = collect_dicts(
        decode(
            make_df(spark, "piece_ids array<int>", [(ids,) for ids in piece_ids]), model
        )
    )
    unk_text = library.decode([library.unk_id()])
    assert [row["decoded"] for row in rows] == [
        "",
        "",
        "Hello",
        "\ufffd",
        unk_text,
        unk_text,
    ]
