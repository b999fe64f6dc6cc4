"""Tests for the corpus pipeline stages, on synthetic cases and end to end."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_dicts,
    store,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_dir
from threadmill.sources.scratch import materialize

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [random_text(rng, 120) for _ in range(12)]
    question = random_text(rng, 15)
    rows = [
        (n, f"{text}\nAll rights reserved", "aa", f"site {n}")
        for n, text in enumerate(texts)
    ]
    rows += [
        (20, "1234 !!", "aa", "site 0"),
        (21, "All rights reserved", "aa", "site 0"),
        (22, f"{texts[3]} and more", "aa", "site 0"),
        (23, texts[4].upper(), "aa", "site 0"),
        (24, f"{random_text(rng, 50)} {question}", "aa", "site 0"),
    ]
    duplicated_text = f"{random_text(rng, 120)}\nAll rights reserved"
    rows += [
        (30 + n, f"{duplicated_text}\nby {n}", "aa", f"site {n}") for n in range(5)
    ]
    data_dir = store(
        tmp_path, benchmark=make_df(spark, BENCHMARK_SCHEMA, [(1, question)])
    )
    docs = documents(spark, rows + edge_case_rows())
    docs = with_conflicting_columns(
        docs, "doc", "key", "score", "ambiguous", "n_lines", "kept"
    )
    schema, removed_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == schema
        removed = set(collect_sorted_rows(input_docs, "doc_id")) - set(
            collect_sorted_rows(docs, "doc_id")
        )
        removed_by_stage.append(sorted(doc_id for (doc_id,) in removed))
    assert removed_by_stage == [
        [20, 9_000, 9_001, 9_002, 9_003, 9_005],
        [21],
        [22, 23, 31, 32, 33, 34],
        [24],
    ]
    cleaned_rows = collect_sorted_rows(
        docs.filter("doc_id BETWEEN 0 AND 11"), "doc_id", "text", "n_chars", "n_lines"
    )
    assert cleaned_rows == [
        (n, text, len(text), "mine") for n, text in enumerate(texts)
    ]
    encoded_rows = collect_dicts(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert [row["round_trip"] for row in encoded_rows] == [True] * docs.count()


def test_unlabelled_corpus_keeps_texts_and_logs_missing_labels(spark, caplog):
    rng = random.Random(0)
    docs = documents(
        spark, [*((n, random_text(rng, 30)) for n in range(9)), (9, None), (10, "12 !")]
    )
    filtered_df = corpus_pipeline.keep_identified(spark, docs, "unused")
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id < 9")
    )
    assert "no text has a language label" in caplog.text


def test_pipeline_on_sample_data(spark):
    rows = collect_dicts(corpus_pipeline.run(spark, sample_dir("sf0.001")))
    assert 120 < len(rows) < 200
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


def test_empty_tables(spark, tmp_path):
    data_dir = store(
        tmp_path,
        documents=documents(spark, []),
        benchmark=make_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
