"""Tests for pre-tokenisation and token counts against the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import sample_dir
from threadmill.llm.arrays import hash_spans, list_array, encode_utf8
from threadmill.llm.byte_bpe import ByteBpe
from threadmill.llm.queries import (
    BYTE_BPE_FILE,
    document_token_counts,
    read_corpus_table,
    resolve_tokenizer_path,
)
from threadmill.llm.token_counts import count_tokens, build_token_count_cache

FRAGMENTS = [
    *"ast'1!é٣ \n\t\x1c\x85\xa0\u2003",
    "re",
    "ll",
    "  ",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert list_array(*tokenizer.encode(pa.array(texts))).to_pylist() == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_data_matches_reference_tokenizer(spark, library):
    data_dir = sample_dir("sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents")
    rows = collect_dicts(document_token_counts(spark, data_dir).join(docs, "doc_id"))
    assert len(rows) == docs.count()
    for row in rows:
        expected_count = len(library.encode(row["text"], add_special_tokens=False))
        assert (row["n_tokens"], row["over_limit"]) == (
            expected_count,
            expected_count > 512,
        )


@pytest.mark.parametrize("entries", [1, 1_000])
def test_edge_case_counts_are_independent_of_cache_size(
    spark, tokenizer, library, entries, capsys
):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "n_tokens", "values"
    )
    cache = build_token_count_cache(docs, tokenizer, entries=entries)
    counts_df = count_tokens(docs, tokenizer, frequent=cache)
    texts = [text or "" for _, text in edge_case_rows()]
    assert [
        (row["n_bytes"], row["n_tokens"], row["values"])
        for row in collect_dicts(counts_df)
    ] == [
        (
            len(text.encode()),
            len(library.encode(text, add_special_tokens=False)),
            "mine",
        )
        for text in texts
    ]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_cache_contains_most_frequent_sampled_words(spark, tokenizer, library):
    words = [" apple", " pear", " plum", " quince"]
    rows = [(n, f" {n}") for n in range(6_000)]
    for n, word in enumerate(words):
        rows[n * 1_500 + 7] = (n, word * 1_000)
    cache = build_token_count_cache(
        documents(spark, rows), tokenizer, entries=10, sample_texts=4_000
    )
    utf8_bytes, offsets = encode_utf8(pa.array(words))
    *sampled_counts, unsampled_count = cache.get(
        hash_spans(utf8_bytes, offsets[:-1], np.diff(offsets))
    )
    assert sampled_counts == [
        len(library.encode(w, add_special_tokens=False)) for w in words[:3]
    ]
    assert unsampled_count == cache.room == 0


def test_cache_build_and_token_counting_do_not_shuffle(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "token counts")
    try:
        document_token_counts(spark, sample_dir("sf0.001")).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("token counts"))
    assert {len(job.stageIds) for job in jobs} == {1}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_missing_text(spark, tokenizer, rows):
    actual = collect_dicts(count_tokens(documents(spark, rows), tokenizer))
    assert [row["n_tokens"] for row in actual] == [0] * len(rows)
