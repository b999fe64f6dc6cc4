"""Test that the block matrix join finds every nearest neighbour that brute force does."""

import math

import numpy as np
import pytest

from tests.llm.corpus import store, with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, sample_dir
from threadmill.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from threadmill.llm.queries import embedding_neighbours
from threadmill.llm.queries_sql import EMBEDDING_NEIGHBOURS

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("dimension", [1, 64, 2_000])
def test_dot_product_bounds_are_valid_and_tight(dimension):
    rng = np.random.default_rng(0)
    left, right = rng.normal(size=(2, 50, dimension)) * 10 ** rng.uniform(
        -9, 9, (2, 50, 1)
    )
    lower, upper = QuantisedVectors.of(left).product_bounds(QuantisedVectors.of(right))
    assert ((lower <= left @ right.T) & (left @ right.T <= upper)).all()
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    assert ((upper - lower) / norms).max() < 0.05


def test_matches_sql_on_sample_data(spark):
    sf_dir = sample_dir("sf0.1")
    assert (
        assert_matches_sql(
            embedding_neighbours(spark, sf_dir), EMBEDDING_NEIGHBOURS, sf_dir
        )
        > 0
    )


def test_multiple_tiles_with_duplicate_and_invalid_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        (n, [9.0] * 8 if n % 3 == 0 else (rng.normal(size=8) * n).tolist())
        for n in range(400)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] * 8,
        [math.nan] * 8,
        [1.0] * 7 + [math.inf],
    ]
    rows += [(1_000 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0] * 8),
        rows[20],
        rows[21],
        (-20, [1.0, 2.0]),
        (-21, [3.0, -4.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), "id", "vector", "score", "rank"
    )
    block_sizes = {"queries_per_block": 10, "candidates_per_block": 90}
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, **block_sizes
    )
    sf_dir = store(tmp_path, embeddings=vectors_df)
    assert assert_matches_sql(result_df, EMBEDDING_NEIGHBOURS, sf_dir) == 401


def test_returns_no_neighbours_for_empty_input_or_single_vector(spark):
    single_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert (
            collect_sorted_rows(find_nearest_neighbours(queries_df, candidates_df, 3))
            == []
        )
