"""Tests for spelling variant grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, sample_dir
from threadmill.llm.queries import spelling_variants
from threadmill.llm.queries_sql import SPELLING_VARIANTS
from threadmill.llm.spelling import find_candidate_pairs, group_variants, explode_words


def _is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    a, b = left[prefix_len:], right[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def _expected_variants(counts):
    neighbours = {
        word: [other for other in counts if _is_one_edit_apart(word, other)]
        for word in counts
    }
    forms = {}
    for word in filter(neighbours.get, counts):
        most_frequent = min(neighbours[word], key=lambda other: (-counts[other], other))
        if counts[most_frequent] >= 2 * counts[word]:
            forms[word] = most_frequent

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def _make_occurrences_df(spark, counts):
    return make_df(
        spark, "word string", [(word,) for word in Counter(counts).elements()]
    )


def test_sample_data_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert (
        assert_matches_sql(
            spelling_variants(spark, data_dir), SPELLING_VARIANTS, data_dir
        )
        > 100
    )


@pytest.mark.parametrize(
    ("size", "symbols"), [("spark", 1), ("spark", 7), ("large", 4)]
)
def test_dense_vocabulary_matches_brute_force_for_any_symbol_count(
    request, size, symbols
):
    rng = random.Random(symbols)
    words = {
        "".join(rng.choices("abé\U0001f600", k=rng.randint(1, 6))) for _ in range(900)
    }
    counts = {word: rng.choice([1, 2, 4, 8, 9]) for word in sorted(words)}
    occurrences_df = _make_occurrences_df(
        request.getfixturevalue(size), counts | {"": 3, None: 3}
    )
    variants_df = group_variants(
        occurrences_df, min_letters=0, min_count=1, symbols=symbols
    )
    assert collect_sorted_rows(variants_df) == _expected_variants(counts)


def test_resolves_forms_transitively_and_breaks_ties_lexicographically(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "dolor": 12,
        "kolor": 6,
        "kolos": 3,
        "kolas": 2,
        "olor": 9,
    }
    assert collect_sorted_rows(
        group_variants(_make_occurrences_df(spark, counts)), "word", "form", "root"
    ) == [
        ("color", "colour", "colour"),
        ("colour", None, "colour"),
        ("dolor", None, "dolor"),
        ("kolor", "color", "colour"),
        ("kolos", "kolor", "colour"),
    ]


def test_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(0).choices("acgt", k=200_000))
    rows = [
        *edge_case_rows(),
        (1, f"{long_word} {long_word.upper()}"),
        (2, long_word[:70_000] + long_word[70_001:]),
    ]
    words_df = explode_words(
        with_conflicting_columns(documents(spark, rows), "word", "n", "id", "root")
    )
    counts = Counter(
        word for (word,) in collect_sorted_rows(words_df, "word") if len(word) >= 5
    )
    assert (counts["École"], counts["école"], counts["twice"], counts[long_word]) == (
        2,
        1,
        2,
        2,
    )
    assert collect_sorted_rows(
        group_variants(words_df, min_count=1)
    ) == _expected_variants(counts)


def test_shared_reduced_form_does_not_generate_all_pairs(spark):
    rng = random.Random(0)
    words = {"".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(5000)}
    vocabulary_df = make_df(spark, "id long, word string", enumerate(words))
    assert find_candidate_pairs(vocabulary_df, symbols=1).count() < len(words)


def test_no_documents(spark):
    assert group_variants(explode_words(documents(spark, []))).isEmpty()
