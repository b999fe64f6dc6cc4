"""Author recommendations from a matrix factorisation of person-author interactions.

People and authors have a non-negative weight for each latent factor (the ``taste`` column).
An author's score for a person is the maximum product of their weights over all factors. The
top candidates are therefore among the top-ranked authors of each factor, and can be found
without scoring every person-author pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.learning.factorisation import ImplicitFactorisation
from threadmill.operators.group_search import PAIR_KEY
from threadmill.operators.joins import semi_join, salted_join
from threadmill.operators.overlap import compute_search_depths
from threadmill.operators.ranking import join_top_ranked, top_k
from threadmill.sources.output import Output
from threadmill.sources.scratch import materialize_for_size_estimate

CONFIDENCE_SCALE = 10.0


@dataclass(frozen=True)
class AuthorPreferenceModel:
    """Latent factors: ``tastes`` per ``person_id`` and ``appeal`` per author (``candidate_id``)."""

    people: DataFrame
    authors: DataFrame

    def save(self, output: Output) -> None:
        """Write the factor tables under the ``model`` directory."""
        output.table("model/people", self.people)
        output.table("model/authors", self.authors)

    @classmethod
    def load(cls, output: Output) -> AuthorPreferenceModel:
        """Load a model written by :meth:`save`."""
        folders = (output.folder / "model" / name for name in ("people", "authors"))
        return cls(*(output.spark.read.parquet(folder.path) for folder in folders))


def train(
    interactions: DataFrame, als: ImplicitFactorisation = ImplicitFactorisation()
) -> AuthorPreferenceModel:
    """Factorise a materialized table of ``interactions`` per ``person_id`` and ``candidate_id``."""
    if interactions.isEmpty():
        people = authors = interactions.selectExpr("person_id", "array(0F)")
    else:
        ratings = interactions.select(
            *PAIR_KEY, (CONFIDENCE_SCALE * F.log1p("interactions")).alias("weight")
        )
        people, authors = als.fit(ratings, *PAIR_KEY)
    return AuthorPreferenceModel(
        people.toDF("person_id", "tastes"), authors.toDF("candidate_id", "appeal")
    )


def _with_score_lower_bounds(
    person_factors: DataFrame, top_authors: DataFrame
) -> DataFrame:
    """Add ``floor``, a per-person score lower bound met by one factor's top ``depth`` authors."""
    cutoffs = top_authors.selectExpr("taste", "rank AS depth", "strength")
    lower_bound = F.expr("max(double(liking) * nvl(strength, 0))").over(
        Window.partitionBy("person_id")
    )
    with_cutoffs = salted_join(
        person_factors, cutoffs, ["taste", "depth"], "left", costly=True
    )
    return with_cutoffs.withColumn("floor", lower_bound).drop("strength")


def recommend_authors(
    model: AuthorPreferenceModel, interactions: DataFrame, k: int
) -> DataFrame:
    """Return each person's top ``k`` authors by ``score``, excluding those they interacted with."""
    depths = compute_search_depths(model.people, interactions, k)
    person_factors = model.people.join(depths.rows, "person_id").selectExpr(
        "person_id", "depth", "posexplode(tastes) AS (taste, liking)"
    )
    author_factors = model.authors.selectExpr(
        "candidate_id", "posexplode(appeal) AS (taste, strength)"
    )
    order_by = [F.desc("strength"), "candidate_id"]
    top_authors = materialize_for_size_estimate(
        top_k(author_factors, ["taste"], order_by, depths.metrics["deepest"])
    )
    scored = (
        join_top_ranked(
            materialize_for_size_estimate(
                _with_score_lower_bounds(person_factors, top_authors)
            ),
            top_authors,
            ["taste"],
        )
        .filter("person_id <> candidate_id AND double(liking) * strength >= floor")
        .groupBy(*PAIR_KEY)
        .agg(F.expr("max(double(liking) * strength)").alias("score"))
        .join(interactions, list(PAIR_KEY), "left_anti")
    )
    recommendations = top_k(scored, ["person_id"], [F.desc("score"), "candidate_id"], k)
    return recommendations.select("person_id", "rank", "candidate_id", "score")


def quality(
    recommendations: DataFrame,
    model: AuthorPreferenceModel,
    train_df: DataFrame,
    holdout_df: DataFrame,
    k: int,
) -> dict[str, float | None]:
    """Compute the hit rate of the recommendations on the later interactions in ``holdout_df``.

    Only people who interact with an author new to them but known to the model are evaluated.
    ``hit_rate`` is the fraction for whom at least one such author was recommended, and
    ``random_hit_rate`` is the expected hit rate of ``k`` uniformly random recommendations.
    """
    new_pairs = holdout_df.select(*PAIR_KEY).join(train_df, list(PAIR_KEY), "left_anti")
    known_author_pairs = semi_join(
        new_pairs, model.authors.select("candidate_id"), costly=True
    )
    outcomes = (
        known_author_pairs.join(recommendations, list(PAIR_KEY), "left")
        .groupBy("person_id")
        .agg(F.count("*").alias("found"), F.count("rank").alias("hits"))
    )
    self_exclusions = model.authors.selectExpr("candidate_id AS person_id")
    exclusion_counts = (
        train_df.select("person_id").union(self_exclusions).groupBy("person_id").count()
    )
    evaluation_df = outcomes.join(model.people, "person_id", "left_semi").join(
        exclusion_counts, "person_id"
    )
    miss_probability = " * ".join(
        f"greatest(0, 1 - try_divide(found, eligible - {i}))" for i in range(k)
    )
    return (
        evaluation_df.withColumn("eligible", model.authors.count() - F.col("count"))
        .selectExpr(
            "count(*) AS people",
            "avg(sign(hits)) AS hit_rate",
            f"avg(1 - {miss_probability}) AS random_hit_rate",
        )
        .first()
        .asDict()
    )
