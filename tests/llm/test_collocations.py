"""Test collocation mining against exhaustive phrase counts."""

import random

import pytest

from tests.llm.corpus import documents, edge_case_rows, store, with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, sample_dir
from threadmill.llm import collocations, queries_sql
from threadmill.llm.collocations import mine_collocations, top_collocations
from threadmill.llm.queries import document_collocations
from threadmill.operators import bloom

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
# Synthetic words with shared prefixes, followed by bytes that sort below, at and above a space.
WORDS = [
    "a",
    "A",
    "a\x01",
    'a"',
    "ab",
    "É",
    "é",
    "\U0001f600",
    "￮",
    "new york city hall",
]


def test_matches_sql_on_sample_data(spark):
    sf_dir = sample_dir("sf0.001")
    result_df = document_collocations(spark, sf_dir)
    assert assert_matches_sql(result_df, queries_sql.DOCUMENT_COLLOCATIONS, sf_dir) > 0


@pytest.mark.parametrize(("size", "absorb_percent"), [("spark", 100), ("large", 40)])
def test_matches_sql_with_ties_and_edge_cases(request, tmp_path, size, absorb_percent):
    rng = random.Random(0)
    separators = [" "] * 12 + ["\t", "  ", ".", " ! ", "\r\n", "\x0b"]
    rows = [
        (
            n,
            "".join(rng.choice(WORDS) + rng.choice(separators) for _ in range(n % 40)),
            lang,
        )
        for n, lang in enumerate(["en", "de", None, "und", ""] * 60)
    ]
    docs = documents(request.getfixturevalue(size), rows + edge_case_rows())
    conflicting_df = with_conflicting_columns(docs, "phrase", "count", "size", "score")
    result_df = top_collocations(
        mine_collocations(conflicting_df, 2, absorb_percent=absorb_percent), 300
    )
    sql = queries_sql.build_collocations_sql(2, absorb_percent, 300)
    assert (
        assert_matches_sql(
            result_df.select(*COLUMNS), sql, store(tmp_path, documents=docs)
        )
        > 500
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_ADDRESS_BITS", 1)
    sf_dir = sample_dir("sf0.001")
    result_df = top_collocations(
        mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3), 999
    )
    assert assert_matches_sql(
        result_df.select(*COLUMNS), queries_sql.build_collocations_sql(3, k=999), sf_dir
    )


def test_counts_overlapping_occurrences_and_drops_subsumed_phrases(spark):
    docs = documents(
        spark, [(1, "Ha ha ha ha"), (2, "in New York, in new york. New, york")]
    )
    result_df = mine_collocations(docs, min_count=2, max_words=3)
    assert collect_sorted_rows(
        result_df, "phrase", "a", "cut", "l", "r", "n", "score"
    ) == [
        ("ha ha", 3, 1, 4, 4, 12, 2250),
        ("ha ha ha", 2, 1, 4, 3, 12, 2000),
        ("in new york", 2, 2, 2, 3, 12, 4000),
    ]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total_count = 10**15 - 1
    left_count = 10**14
    right_count = 10**13
    joint_count = 10**12
    rows = [
        ("", 0, total_count),
        ("a", 1, left_count),
        ("b", 1, right_count),
        ("a b", 2, joint_count),
    ]
    counts_df = make_df(spark, "phrase string, size int, count long", rows).selectExpr(
        "*", "'en' lang"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *args: counts_df)
    assert collect_sorted_rows(mine_collocations(documents(spark, [])), "score") == [
        (999,)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " .,")]])
def test_returns_empty_result_without_rows_or_words(spark, rows):
    assert top_collocations(
        mine_collocations(documents(spark, rows), 1), 2000
    ).isEmpty()
