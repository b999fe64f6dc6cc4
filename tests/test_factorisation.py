"""Check factors computed from grouped aggregations against a dense linear algebra reference."""

import numpy as np
import pytest

from tests.support import make_df
from threadmill.learning.factorisation import ImplicitFactorisation

RATINGS_SCHEMA = "person long, author long, weight double"


def _collect_factor_matrix(factors):
    return np.array([values for _, values in sorted(factors.collect())])


def test_als_step_reaches_dense_optimum_with_skewed_ratings(either_size):
    rng = np.random.default_rng(0)
    als = ImplicitFactorisation(rank=3, sweeps=200)
    person_factors = (rng.random((1_000, 3)) ** 3).astype(np.float32).astype(float)
    weights = rng.uniform(1, 9, (1_000, 40)) * (rng.random((1_000, 40)) < 0.005)
    weights[:, 0] = weights[0, :] = 5
    ratings = [(int(p), int(a), float(weights[p, a])) for p, a in np.argwhere(weights)]
    fixed_factors = make_df(
        either_size,
        "person long, factors array<float>",
        [*enumerate(person_factors.tolist())],
    )
    result = als.best_factors(
        make_df(either_size, RATINGS_SCHEMA, ratings),
        "author",
        als.stored(fixed_factors),
    )

    author_factors = _collect_factor_matrix(result)
    preferences = weights > 0
    errors = (1 + weights) * (person_factors @ author_factors.T - preferences)
    gradient = (
        errors.T @ person_factors
        + als.penalty * preferences.sum(axis=0)[:, None] * author_factors
    )
    assert author_factors.min() == 0 and gradient.min() > -1e-3
    assert gradient[author_factors > 0] == pytest.approx(0, abs=1e-3)


def test_separates_two_communities_with_large_and_negative_ids(spark):
    pairs = [(p, a) for p in range(20) for a in range(20) if p % 2 == a % 2 and p != a]
    ratings = make_df(
        spark, RATINGS_SCHEMA, [((p - 10) << 40, a << 40, 3.0) for p, a in pairs]
    )
    person_factors, author_factors = map(
        _collect_factor_matrix,
        ImplicitFactorisation(rank=2).fit(ratings, "person", "author"),
    )
    same_community = np.add.outer(range(20), range(20)) % 2 == 0
    assert ((person_factors @ author_factors.T > 0.5) == same_community).all()


def test_hyperparameters_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        ImplicitFactorisation(penalty=0)
