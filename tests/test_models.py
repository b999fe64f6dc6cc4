"""Models are accurate on held-out data and do not leak labels from the evaluation period."""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.network import generate_edge_case_network, write_tables
from tests.support import at, connect_duckdb, report, collect_sorted_rows, sample_dir
from threadmill.learning import comment_risk
from threadmill.plans import models
from threadmill.plans.interactions_sql import PARENT_INTERACTIONS
from threadmill.plans.steps import read_export
from threadmill.session import run_concurrently

CUTOFF_TIME = at(15)


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def answers(sample):
    """Return the sample's interactions between different people, flagging those before the cutoff."""
    interactions = (
        connect_duckdb(sample)
        .execute(PARENT_INTERACTIONS)
        .fetchdf()
        .query("owner_id != actor_id")
    )
    return interactions.assign(
        earlier=interactions.event_ts < models.FEED_CUTOFF.replace(tzinfo=None)
    )


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case network without post-cutoff outcomes (likes and blacklist entries)."""
    network = generate_edge_case_network()
    post_times = {}
    for row in sorted(network["feed"], key=lambda row: (row[7], row[0])):
        if row[1] == "p":
            post_times.setdefault(row[3], row[6])

    def is_outcome(row):
        return row[1] == "l" and row[6] >= max(
            CUTOFF_TIME, post_times.get(row[3], CUTOFF_TIME) + timedelta(hours=1)
        )

    holdout_comment_ids = {
        row[0] for row in network["post_comments"] if row[2] >= CUTOFF_TIME
    }
    network["feed"] = [row for row in network["feed"] if not is_outcome(row)]
    network["blacklist"] = [
        row for row in network["blacklist"] if row[0] not in holdout_comment_ids
    ]
    return write_tables(tmp_path_factory.mktemp("other-future"), **network)


def _auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_follow_ranking(spark, sample, answers, tmp_path):
    pairs = models.learned_follow_ranking(spark, sample, tmp_path).toPandas()
    people = connect_duckdb(sample).execute("SELECT DISTINCT * FROM persons").fetchdf()
    assert len(pairs) == people.is_target.sum() * (~people.is_target).sum()
    positive_pairs = {
        frozenset(pair)
        for pair in answers[~answers.earlier][["owner_id", "actor_id"]].values
    }
    expected = [
        frozenset(pair) in positive_pairs
        for pair in pairs[["person_id", "candidate_id"]].values
    ]
    assert pairs.interacted.tolist() == expected
    auc = _auc(pairs.interacted, pairs.probability)
    assert pairs.probability.between(0, 1).all() and auc >= 0.7
    assert report(tmp_path, "quality")["auc"] == pytest.approx(auc, abs=0.01)


def test_author_recommendations(spark, sample, answers, tmp_path):
    recommendations = models.learned_author_recommendations(
        spark, sample, tmp_path
    ).toPandas()
    train, holdout = (
        answers[answers.earlier == is_train] for is_train in (True, False)
    )
    authors = set(train.owner_id)
    holdout_authors = holdout.groupby("actor_id").owner_id.agg(set)
    recommended_authors = recommendations.groupby("person_id").candidate_id.agg(set)
    hits, random_hit_probs = [], []
    for person, seen in train.groupby("actor_id").owner_id.agg(set).items():
        eligible = authors - seen - {person}
        assert (
            len(recommended_authors[person]) == 5
            and recommended_authors[person] <= eligible
        )
        if relevant := holdout_authors.get(person, set()) & eligible:
            hits.append(bool(relevant & recommended_authors[person]))
            random_hit_probs.append(
                1 - np.prod([1 - len(relevant) / (len(eligible) - n) for n in range(5)])
            )
    assert np.mean(hits) >= 3 * np.mean(random_hit_probs)
    assert recommendations.groupby("candidate_id").score.nunique().max() > 1
    expected = {
        "people": len(hits),
        "hit_rate": np.mean(hits),
        "random_hit_rate": np.mean(random_hit_probs),
    }
    assert report(tmp_path, "quality") == pytest.approx(expected)


def test_post_engagement(spark, sample):
    posts = (
        models.predict_post_engagement(spark, sample).toPandas().set_index("post_id")
    )
    feed = (
        connect_duckdb(sample)
        .execute("FROM feed ORDER BY arrival_ts, delivery_id")
        .fetchdf()
    )
    post_times = feed[feed.event_type == "p"].groupby("post_id").event_ts.first()
    assert set(posts.index) == set(post_times[post_times >= models.FEED_CUTOFF].index)
    activity = feed[feed.event_type != "p"]
    hours_since_post = (
        activity.event_ts - activity.post_id.map(post_times)
    ) / timedelta(hours=1)
    for column, start_hour, end_hour in (
        ("early_events", 0, 1),
        ("later_events", 1, 12),
    ):
        counts = activity.post_id[
            hours_since_post.between(start_hour, end_hour, "left")
        ].value_counts()
        assert (
            posts[column].tolist() == counts.reindex(posts.index, fill_value=0).tolist()
        )
    actual = np.log1p(posts.later_events)
    assert (posts.predicted_events >= 0).all()
    assert (
        np.sqrt(((np.log1p(posts.predicted_events) - actual) ** 2).mean())
        <= 0.85 * actual.std()
    )


def test_comment_risk(spark, sample, tmp_path):
    predictions = models.predict_blacklisted_comments(spark, sample, tmp_path)
    comments = predictions.toPandas()
    assert comments.comment_id.is_unique and comments.risk.between(0, 1).all()
    assert _auc(comments.listed, comments.risk) >= 0.7

    export = read_export(spark, sample)
    holdout = export.comments.where(export.comments.created_ts >= models.EXPORT_CUTOFF)
    reloaded_model = LogisticRegressionModel.load(f"{tmp_path}/model")
    reloaded_predictions = comment_risk.score(
        reloaded_model, comment_risk.label_comments(holdout, export.blacklist)
    )
    assert collect_sorted_rows(reloaded_predictions) == collect_sorted_rows(predictions)


def test_segments(spark, sample):
    people = models.person_segments(spark, sample).toPandas()
    features = np.log1p(people.filter(like="_count"))
    centroids = features.groupby(people.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert people.distance.values == pytest.approx(
        distances[people.index, people.segment]
    )
    assert (distances.argmin(axis=1) == people.segment).mean() >= 0.95
    assert (people.distance**2).sum() <= 0.35 * (
        (features - features.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (models.learned_follow_ranking, ("person_id", "candidate_id", "probability")),
        (models.learned_author_recommendations, ("person_id", "rank", "score")),
        (models.predict_post_engagement, ("post_id", "predicted_events")),
        (models.predict_blacklisted_comments, ("comment_id", "risk")),
    ],
)
def test_outcomes_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, other_future, job, columns
):
    options = (
        {"period": timedelta(hours=5)} if job is models.learned_follow_ranking else {}
    )
    runs = (
        partial(job, spark, data_dir, cut=CUTOFF_TIME, **options)
        for data_dir in (awkward_dir, other_future)
    )
    baseline, without_outcomes = (
        np.array(collect_sorted_rows(df, *columns))
        for df in run_concurrently(spark, *runs)
    )
    assert baseline.size and np.isfinite(baseline).all()
    assert baseline == pytest.approx(without_outcomes, rel=0, abs=1e-5)
