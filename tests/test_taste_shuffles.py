"""Training author preferences and recommending authors keep shuffle volume near the minimum."""

from tests.plans import collect_plan_metric
from tests.support import collect_sorted_rows
from threadmill.learning.author_tastes import AuthorPreferenceModel, recommend_authors
from threadmill.learning.factorisation import ImplicitFactorisation
from threadmill.sources.scratch import materialize


def test_factor_update_does_not_shuffle_one_matrix_per_rating(spark):
    als, num_ratings = ImplicitFactorisation(), 400
    ratings = spark.range(num_ratings, numPartitions=8).selectExpr(
        "id % 50 AS reader", "id DIV 50 AS author", "1D AS weight"
    )
    authors = spark.range(8).selectExpr(
        "id AS author", "array_repeat(float(id), 8) AS factors"
    )
    factors = als.best_factors(ratings, "reader", als.stored(authors))
    assert sum(collect_plan_metric(factors, "Exchange", "dataSize")) < 120 * num_ratings


def test_weak_factors_generate_no_candidates(spark):
    people = spark.range(100, 120).selectExpr(
        "id AS person_id", "array(9F, 1F, 1F, 1F) AS tastes"
    )
    appeal_expr = "transform(sequence(0, 3), taste -> if(id % 4 = taste, float(99 - id), 0F)) AS appeal"
    authors = spark.range(80).selectExpr("id AS candidate_id", appeal_expr)
    interactions = materialize(people.selectExpr("person_id", "0L AS candidate_id"))
    recommendations = recommend_authors(
        AuthorPreferenceModel(materialize(people), materialize(authors)),
        interactions,
        2,
    )
    assert (
        max(collect_plan_metric(recommendations, "HashAggregate", "numOutputRows"))
        == 20 * 3
    )
    assert set(
        collect_sorted_rows(recommendations, "rank", "candidate_id", "score")
    ) == {(1, 4, 855), (2, 8, 819)}
