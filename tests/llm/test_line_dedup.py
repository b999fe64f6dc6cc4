"""Test boilerplate removal against exact distinct counts."""

import random

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_dicts,
    store,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, sample_dir
from threadmill.llm import line_dedup
from threadmill.llm.line_dedup import remove_boilerplate, find_cross_site_lines
from threadmill.llm.queries import documents_without_boilerplate
from threadmill.llm.queries_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from threadmill.operators.bloom import BloomFilter


def test_matches_sql_on_sample_data(spark):
    sf_dir = sample_dir("sf0.01")
    cleaned_df = documents_without_boilerplate(spark, sf_dir)
    assert_matches_sql(cleaned_df, DOCUMENTS_WITHOUT_BOILERPLATE, sf_dir)
    assert not cleaned_df.filter("n_removed_lines > 0").isEmpty()


def test_threshold_applies_to_distinct_site_count(spark):
    rows = [
        (n, f"own {n}\n  Accept cookies\r\n\nOur motto", None, "big") for n in range(50)
    ]
    rows += [
        (50, "Accept cookies\nOur motto", None, "other"),
        (51, "Accept cookies", None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "removed", "doc", "line", "n_lines"
    )
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(remove_boilerplate(docs, min_sites=3))
    }
    actual = [
        (rows_by_id[n]["text"], rows_by_id[n]["n_lines"], rows_by_id[n]["key"])
        for n in (0, 50, 51)
    ]
    assert actual == [
        ("own 0\n\nOur motto", 4, "mine"),
        ("Our motto", 2, "mine"),
        ("", 1, "mine"),
    ]


def test_bloom_filter_excludes_boilerplate_free_texts_from_join(spark, monkeypatch):
    def spy_sift(*args):
        join_inputs.append(original_sift(*args))
        return join_inputs[-1]

    join_inputs, original_sift = [], BloomFilter.sift
    monkeypatch.setattr(BloomFilter, "sift", spy_sift)
    rows = [
        (n, f"own {n}" + "\nAccept cookies" * (n < 100), None, str(n))
        for n in range(3_000)
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(documents(spark, rows), "_word", "_bits")
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (n, f"own {n}") for n in range(3_000)
    ]
    assert 100 <= join_inputs[0].count() < 150


def test_preserves_syndicated_articles_but_removes_their_boilerplate(either_size):
    rng = random.Random(0)
    article = f"{random_text(rng, 80)}\n\n{random_text(rng, 80)}"
    bodies = [
        (body, n)
        for n in range(5)
        for body in (f"own {n}", "A brief", f"{article}\nby {n}")
    ]
    rows = [
        (None, f"{body}\nAccept cookies", None, f"site {n}") for body, n in bodies
    ] * 2
    cleaned_df = remove_boilerplate(documents(either_size, rows), spare_copies=True)
    assert collect_sorted_rows(cleaned_df, "text") == sorted(
        (body,) for body, _ in bodies * 2
    )


def test_removes_notice_that_dominates_otherwise_distinct_pages(either_size):
    rng, rows, expected = random.Random(0), [], []
    for num_body_words, num_sites in [(200, 5), (150, 20), (75, 5)]:
        notice = random_text(rng, 300)
        for n in range(num_sites):
            body = random_text(rng, num_body_words)
            for _ in range(2):
                expected.append((len(rows), body))
                rows.append((len(rows), f"{body}\n{notice}", None, f"site {n}"))
    cleaned_df = remove_boilerplate(documents(either_size, rows), spare_copies=True)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_preserves_near_duplicates_that_each_edit_a_different_line(spark):
    rng = random.Random(0)
    paragraphs = [random_text(rng, 60) for _ in range(7)]
    texts = [
        "\n".join(paragraphs).replace(paragraph, f"{paragraph} too")
        for paragraph in paragraphs
    ]
    rows = [(n, text, None, f"site {n}") for n, text in enumerate(texts)]
    cleaned_df = remove_boilerplate(documents(spark, rows), spare_copies=True)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(enumerate(texts))


def test_matches_near_duplicates_when_base_article_ranks_first_for_every_blocking_key(
    spark,
):
    rng = random.Random(0)
    article = random_text(rng, 300)
    note = random_text(rng, 60)
    texts = [article, *(f"{article}\n{note} {n}" for n in range(6))]
    rows = [(n, text, None, f"site {n}") for n, text in enumerate(texts)]
    cleaned_df = remove_boilerplate(documents(spark, rows), spare_copies=True)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(enumerate(texts))


def test_duplicate_pages_match_all_pairs_comparison(either_size):
    rng = random.Random(0)
    bases = [range(0, 45), range(20, 65), range(100, 109), range(200, 290)]
    shingle_sets = []
    for _ in range(400):
        base = rng.choice(bases)
        shingle_sets.append(
            {
                *rng.sample(base, len(base) - rng.randrange(5)),
                *rng.sample(range(300), 4),
            }
        )
    rows = [
        ({"doc": n, "site": 0}, [n % 7], sorted(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    schema = (
        "page struct<doc long, site long>, traits array<long>, shingles array<long>"
    )
    expected = [
        (n,)
        for n, shingles in enumerate(shingle_sets)
        if any(
            9 * len(shingles & other) >= 8 * max(len(shingles), len(other))
            for other in shingle_sets[:n]
        )
    ]
    assert (
        collect_sorted_rows(
            line_dedup._find_duplicate_pages(make_df(either_size, schema, rows * 2)),
            "doc",
        )
        == expected
    )
    assert 50 < len(expected) < 350


def test_distinct_counts_are_exact_near_high_threshold(spark):
    lines_df = (
        spark.range(2_980, 3_020).union(spark.range(100, 6_000, 1_100)).toDF("line")
    )
    line_sites_df = lines_df.selectExpr(
        "line", "explode(sequence(line * 10000, line * 10001 - 1)) AS site"
    )
    assert collect_sorted_rows(
        find_cross_site_lines(line_sites_df, 3_000)
    ) == collect_sorted_rows(lines_df.filter("line >= 3000"))


@pytest.mark.parametrize("filled", [True, False])
def test_edge_cases_and_empty_input_without_broadcast(large, tmp_path, filled):
    rows = [(7, f"Shared\nown {n}\n\nShared", None, f"site {n}") for n in range(5)]
    rows += [
        (None, "Shared\nrest"),
        (None, "rest\nShared"),
        (8, "Shared\nlong\n" * 20_000),
        *rows,
    ]
    sf_dir = store(
        tmp_path, documents=documents(large, (rows + edge_case_rows()) * filled)
    )
    cleaned_df = documents_without_boilerplate(large, sf_dir)
    assert_matches_sql(cleaned_df, DOCUMENTS_WITHOUT_BOILERPLATE, sf_dir)
