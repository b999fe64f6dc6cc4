"""Jobs that train and apply machine learning models on historical data.

Each supervised job trains on data before the ``cut`` timestamp, saves its model, scores with the
reloaded model, and writes evaluation metrics for the later holdout data to ``quality.json``.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.scoring import Weights
from threadmill.learning import (
    author_tastes,
    comment_risk,
    follow_ranking,
    online_weights,
    post_engagement,
    segments,
)
from threadmill.learning.training import evaluate_ranking
from threadmill.operators import trial
from threadmill.operators.interactions import count_directed_interactions
from threadmill.operators.recommend import (
    HORIZON,
    LIST_LENGTH,
    RecentInteractions,
    Recommender,
    best_lists,
)
from threadmill.plans.interactions import parent_interactions
from threadmill.plans.steps import read_export, read_target_audience
from threadmill.session import run_concurrently
from threadmill.sources.output import Output
from threadmill.sources.scratch import materialize
from threadmill.sources.tables import read_table

FEED_CUTOFF = datetime(2024, 4, 11, tzinfo=UTC)
EXPORT_CUTOFF = datetime(2024, 3, 18, tzinfo=UTC)


def _save_and_reload_model(model: Model, output: Output) -> Model:
    return type(model).load(output.store("model", model.save))


def learned_follow_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: datetime = FEED_CUTOFF,
    period: timedelta = timedelta(days=4),
) -> DataFrame:
    """Fit the recommender's feature weights and predict next-period interaction probabilities."""
    output = Output(spark, output_dir)
    audience = read_target_audience(spark, data_dir)
    history = materialize(
        parent_interactions(spark, data_dir).drop("delivery_id", "kind")
    )
    train_examples = follow_ranking.build_examples(
        history, audience, cut - period, period
    )
    model = _save_and_reload_model(follow_ranking.train(train_examples), output)
    test_examples = follow_ranking.build_examples(history, audience, cut, period)
    predictions = output.table(
        "follow_probabilities", follow_ranking.score(model, test_examples)
    )
    output.report("weights", follow_ranking.weights(model))
    output.report("quality", evaluate_ranking(predictions, "interacted", "probability"))
    return predictions


def learned_who_to_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Backfill hourly recommendations with retrained weights and compare them to a baseline.

    As in ``stream_learned_who_to_follow``, each hour is scored by a model trained on earlier hours.
    Recommendations are evaluated on later hours against a baseline using the fixed ``weights``.
    """
    output = Output(spark, output_dir)
    baseline, recent = run_concurrently(
        spark,
        lambda: Recommender(read_target_audience(spark, data_dir), weights, k),
        lambda: RecentInteractions.at_every_window(
            parent_interactions(spark, data_dir), horizon
        ),
    )
    models, candidates = run_concurrently(
        spark,
        lambda: output.table("models", online_weights.fit_history(baseline, recent)),
        lambda: materialize(baseline.contenders(recent)),
    )
    recommendations = output.table(
        "recommendations", online_weights.rank(candidates, models, k)
    )
    outcomes = trial.list_outcomes(
        best_lists(candidates, k), recommendations, baseline.audience, recent
    )
    output.report(
        "quality", trial.summarize_overall(output.table("list_outcomes", outcomes))
    )
    return recommendations


def learned_author_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: datetime = FEED_CUTOFF,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Learn preferences from interactions and recommend ``k`` new authors per active person."""
    output = Output(spark, output_dir)
    history = parent_interactions(spark, data_dir)
    column_mapping = {"actor_id": "person_id", "owner_id": "candidate_id"}
    is_before_cutoff = F.col("event_ts") < cut
    train_counts = materialize(
        count_directed_interactions(
            history.filter(is_before_cutoff)
        ).withColumnsRenamed(column_mapping)
    )
    test_counts = count_directed_interactions(
        history.filter(~is_before_cutoff)
    ).withColumnsRenamed(column_mapping)

    author_tastes.train(train_counts).save(output)
    model = author_tastes.AuthorPreferenceModel.load(output)
    recommendations = output.table(
        "author_suggestions", author_tastes.recommend_authors(model, train_counts, k)
    )
    output.report(
        "quality",
        author_tastes.quality(recommendations, model, train_counts, test_counts, k),
    )
    return recommendations


def predict_post_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: datetime = FEED_CUTOFF,
) -> DataFrame:
    """Use a post's first hour to predict its activity over the rest of its first 12 hours."""
    output = Output(spark, output_dir)
    feed = read_table(spark, data_dir, "feed")
    historical_examples = post_engagement.examples(feed.filter(F.col("event_ts") < cut))
    train_examples = historical_examples.filter(
        F.col("posted_ts") <= cut - post_engagement.POST_LIFETIME
    )
    model = _save_and_reload_model(post_engagement.train(train_examples), output)
    test_examples = post_engagement.examples(feed).filter(F.col("posted_ts") >= cut)
    predictions = output.table(
        "predictions", post_engagement.predict(model, test_examples)
    )
    output.report("quality", post_engagement.quality(predictions))
    return predictions


def predict_blacklisted_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: datetime = EXPORT_CUTOFF,
) -> DataFrame:
    """Train on past bans and score the risk of new comments to prioritize moderator review."""
    output = Output(spark, output_dir)
    export = read_export(spark, data_dir)
    is_before_cutoff = F.col("created_ts") < cut
    train_examples = comment_risk.label_comments(
        export.comments.filter(is_before_cutoff), export.blacklist
    )
    test_examples = comment_risk.label_comments(
        export.comments.filter(~is_before_cutoff), export.blacklist
    )
    model = _save_and_reload_model(comment_risk.train(train_examples), output)
    risk_scores = output.table(
        "comment_risks", comment_risk.score(model, test_examples)
    )
    output.report("quality", evaluate_ranking(risk_scores, "listed", "risk"))
    return risk_scores


def person_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 5
) -> DataFrame:
    """Cluster people into ``k`` segments by activity and store each segment's centroid."""
    activity_counts = materialize(
        segments.count_activity_per_person(read_table(spark, data_dir, "feed"))
    )
    clustered_points = segments.cluster_activity_counts(activity_counts, k)
    centroids = Output(spark, output_dir).table(
        "segment_means", segments.segment_means(clustered_points)
    )
    return segments.assign(activity_counts, clustered_points, centroids)
