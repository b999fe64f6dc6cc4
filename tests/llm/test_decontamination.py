"""Test the prefix-filtered join against a brute-force comparison of all windows and positions."""

import random

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    collect_dicts,
    store,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, sample_dir
from threadmill.llm import decontamination
from threadmill.llm.decontamination import drop_contaminated, find_contamination
from threadmill.llm.frames import materialize_ids
from threadmill.llm.queries import benchmark_contamination
from threadmill.llm.queries_sql import BENCHMARK_CONTAMINATION

BENCHMARK_SCHEMA = "item_id long, text string"


def test_matches_sql_on_sample_data(spark):
    sf_dir = sample_dir("sf0.01")
    result_df = benchmark_contamination(spark, sf_dir)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION, sf_dir)
    assert not result_df.filter("contaminated").isEmpty()


def test_varied_item_lengths_and_edge_cases_without_broadcast(large, tmp_path):
    # A two-word vocabulary makes every shingle frequent and produces many near matches.
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice("xXyY") + rng.choice([" ", "_", ".\n"]) for _ in range(num_words)
        )

    items = [(n, make_text(n)) for n in range(2, 25)]
    items += [
        (30, None),
        (31, "?!"),
        (None, "most"),
        (32, "École"),
        (33, "éCOLE İ"),
        items[9],
    ]
    docs = documents(
        large,
        [(n % 70, make_text(rng.randrange(40))) for n in range(80)] + edge_case_rows(),
    )
    sf_dir = store(
        tmp_path, documents=docs, benchmark=make_df(large, BENCHMARK_SCHEMA, items)
    )
    assert_matches_sql(
        benchmark_contamination(large, sf_dir), BENCHMARK_CONTAMINATION, sf_dir
    )


def test_spans_are_correct_when_benchmark_needs_multiple_scans(spark):
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "a b c d e f g"), (2, "f g h"), (3, "z")]
    )
    rows = [(1, "A b c d e f g h, then z"), (2, "b c d e f"), (3, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "doc", "words", "n_hit"
    )
    result_df = find_contamination(
        docs, benchmark_df, window_words=6, shingles_per_scan=2
    ).orderBy("doc_id")
    spans = [{"start": 0, "end": 8}, {"start": 9, "end": 10}]
    assert [list(row.values()) for row in collect_dicts(result_df)] == [
        [1, 10, 9, [1, 2, 3], spans],
        [2, 5, 0, [], []],
        [3, 0, 0, [], []],
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df), "doc_id", "key"
    ) == [(2, "mine"), (3, "mine")]


def test_does_not_materialize_context_for_common_benchmark_phrase(spark, monkeypatch):
    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    question = "which of the following is the lightest of all metals"
    rows = [(n, f"tell me which of the following is number {n}") for n in range(500)]
    docs = documents(spark, [*rows, (500, question)])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, question)])
    assert (
        collect_sorted_rows(drop_contaminated(docs, benchmark_df), "doc_id", "text")
        == rows
    )
    assert sum(df.count() for df in materialized_dfs if "context" in df.columns) == 1


@pytest.mark.parametrize(
    ("bound", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_broadcasts_ids_only_within_row_limit(large, bound, join, capsys):
    unmatched_df = large.range(5).join(
        materialize_ids(large.range(3), bound), "id", "left_anti"
    )
    unmatched_df.explain()
    assert join in capsys.readouterr().out and collect_sorted_rows(unmatched_df) == [
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_documents_or_benchmark(spark, tmp_path, docs, items):
    sf_dir = store(
        tmp_path,
        documents=documents(spark, docs),
        benchmark=make_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert_matches_sql(
        benchmark_contamination(spark, sf_dir), BENCHMARK_CONTAMINATION, sf_dir
    )
