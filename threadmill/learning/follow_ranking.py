"""Predict whether a target and a candidate will interact soon from the recommender's features.

The model is trained with a cutoff one period in the past: features come from before the cutoff and
labels from the interactions after it. It is then applied to the current features.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.learning.training import (
    feature_vector,
    fit_classifier,
    with_probability,
)
from threadmill.operators.group_search import PAIR_KEY
from threadmill.operators.interactions import (
    exclude_self_interactions,
    symmetrize_interactions,
)
from threadmill.operators.joins import semi_join, salted_join
from threadmill.operators.profiles import TRAIT_FEATURES
from threadmill.operators.recommend import Audience
from threadmill.sources.scratch import ScratchTable, materialize_for_size_estimate

# Activity is normalized by the per-person mean so histories of different lengths are comparable.
FEATURE_EXPRESSIONS = {
    **{name: name for name in (*TRAIT_FEATURES, "is_friend")},
    "interactions": "ln(1 + earlier)",
    "target_activity": "ln(0.1 + coalesce(person_activity, 0))",
    "candidate_activity": "ln(0.1 + candidate_activity)",
}
REG_PARAM = 1e-5
MAX_ITERATIONS = 30


def build_examples(
    interactions: DataFrame, audience: Audience, cutoff: datetime, period: timedelta
) -> DataFrame:
    """Build one labeled example per target-candidate pair.

    ``features`` uses the interactions before ``cutoff``. ``interacted`` is true if the pair
    interacts during the following ``period``.
    """
    before_cutoff = F.col("event_ts") < cutoff
    events = symmetrize_interactions(
        exclude_self_interactions(
            interactions.filter(F.col("event_ts") < cutoff + period)
        )
    )
    person_counts = ScratchTable(
        events.filter(before_cutoff).groupBy("person_id").count(), mean=F.avg("count")
    )
    relative_activity = person_counts.rows.withColumn(
        "count", F.col("count") / (person_counts.metrics["mean"] or 1)
    )

    target_events = semi_join(events, audience.seekers).withColumnRenamed(
        "other_id", "candidate_id"
    )
    pair_counts = target_events.groupBy(*PAIR_KEY).agg(
        F.count_if(before_cutoff).alias("earlier"),
        F.count_if(~before_cutoff).alias("later"),
    )
    candidate_activity = relative_activity.toDF("candidate_id", "candidate_activity")
    pairs = audience.grid(
        audience.candidates.join(candidate_activity, "candidate_id", "left"),
        pair_counts.join(audience.candidates, "candidate_id", "left_semi"),
    )
    target_activity = materialize_for_size_estimate(
        semi_join(relative_activity, audience.seekers).toDF(
            "person_id", "person_activity"
        )
    )
    return salted_join(
        pairs, target_activity, ["person_id"], "left", costly=True
    ).select(
        *PAIR_KEY,
        (F.col("later") > 0).alias("interacted"),
        feature_vector(FEATURE_EXPRESSIONS.values()).alias("features"),
    )


def train(past_examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model on rows from :func:`build_examples` whose label period has ended."""
    zero_vector = feature_vector("0" for _ in FEATURE_EXPRESSIONS).alias("features")
    zero_features = past_examples.sparkSession.sql("SELECT 1").select(zero_vector)
    labeled = past_examples.withColumnRenamed("interacted", "label")
    return fit_classifier(labeled, zero_features, REG_PARAM, MAX_ITERATIONS)


def score(model: LogisticRegressionModel, current_examples: DataFrame) -> DataFrame:
    """Return each pair's predicted interaction ``probability`` with its actual label."""
    return with_probability(model, current_examples)


def weights(model: LogisticRegressionModel) -> dict[str, float]:
    """Return the model's log-odds coefficients by feature name."""
    return dict(
        zip(FEATURE_EXPRESSIONS, model.coefficients.toArray().tolist(), strict=True)
    )
