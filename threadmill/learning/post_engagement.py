"""Predict a post's future engagement from its first hour of activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.time import HOUR, to_micros
from threadmill.learning.training import feature_vector
from threadmill.operators.activity import activity, first_posts
from threadmill.operators.joins import salted_join
from threadmill.sources.scratch import materialize, materialize_for_size_estimate

OBSERVATION_PERIOD = HOUR
POST_LIFETIME = timedelta(hours=12)

FEATURE_EXPRESSIONS = (
    "sign(early_events)",
    "ln(1 + early_events)",
    "sqrt(ln(1 + early_events))",
    "ln(1 + early_likes)",
    "ln(1 + early_replies)",
    "ln(1 + second_half_events)",
)
REG_PARAM = 1e-3


def examples(feed: DataFrame) -> DataFrame:
    """Build one example per post.

    Includes ``posted_ts``, ``early_events``, ``later_events`` and first-hour ``features``.
    """
    posts = materialize_for_size_estimate(first_posts(feed).drop("author_id"))
    events = activity(feed).select("post_id", "kind", "event_ts")
    age_micros = F.unix_micros("event_ts") - F.unix_micros("posted_ts")
    is_early = age_micros < to_micros(OBSERVATION_PERIOD)
    conditions = {
        "early_events": is_early,
        "later_events": ~is_early,
        "early_likes": is_early & (F.col("kind") == "like"),
        "early_replies": is_early & (F.col("kind") == "reply"),
        "second_half_events": is_early
        & (age_micros >= to_micros(OBSERVATION_PERIOD / 2)),
    }
    counts = (
        salted_join(events, posts, ["post_id"])
        .filter((age_micros >= 0) & (age_micros < to_micros(POST_LIFETIME)))
        .groupBy("post_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    posts_with_counts = posts.join(counts, "post_id", "left").fillna(
        0, list(conditions)
    )
    return posts_with_counts.withColumn("features", feature_vector(FEATURE_EXPRESSIONS))


def train(past_examples: DataFrame) -> LinearRegressionModel:
    """Fit ``ln(1 + later_events)`` on rows from :func:`examples` whose post lifetime has ended."""
    labeled = past_examples.selectExpr("features", "ln(1 + later_events) AS label")
    # Add an all-zero example as a prior so the fit is defined even with no training data.
    prior = past_examples.sparkSession.sql("SELECT 0D AS label").withColumn(
        "features", feature_vector("0" for _ in FEATURE_EXPRESSIONS)
    )
    return LinearRegression(regParam=REG_PARAM).fit(
        materialize(labeled.unionByName(prior))
    )


def predict(model: LinearRegressionModel, posts: DataFrame) -> DataFrame:
    """Return each post's ``predicted_events`` with its actual early and later event counts."""
    predicted = F.expm1(F.greatest("prediction", F.lit(0.0))).alias("predicted_events")
    return model.transform(posts).select(
        "post_id", "early_events", "later_events", predicted
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the post count and the log-scale RMSE of the model and of a mean baseline."""
    return (
        predictions.selectExpr(
            "count(*) AS posts",
            "sqrt(avg(pow(ln(1 + predicted_events) - ln(1 + later_events), 2))) AS log_error",
            "stddev_pop(ln(1 + later_events)) AS log_error_of_mean",
        )
        .first()
        .asDict()
    )
