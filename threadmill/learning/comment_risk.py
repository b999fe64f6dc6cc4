"""Predict the probability that moderators ban a comment from its text and author."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.learning.training import fit_classifier, with_probability

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASHED_FEATURES = 1 << 18
REG_PARAM = 1e-4
MAX_ITERATIONS = 20


def label_comments(comments: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Deduplicate comments and add ``listed``, true if the comment's own id is blacklisted."""
    blacklisted_ids = blacklist.selectExpr("comment_id", "true AS listed").distinct()
    distinct_comments = comments.select(
        "comment_id", "person_id", "body_text"
    ).distinct()
    return distinct_comments.join(blacklisted_ids, "comment_id", "left").fillna(
        {"listed": False}
    )


def _with_features(comments: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("body_text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    tokens_df = comments.withColumn(
        "tokens", F.array_append(words, F.concat(F.lit("@"), "person_id"))
    )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(tokens_df)


def train(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the output of :func:`label_comments`."""
    placeholder_df = labelled_df.sparkSession.sql(
        "SELECT '' AS person_id, '' AS body_text"
    )
    train_df = _with_features(labelled_df).withColumnRenamed("listed", "label")
    return fit_classifier(
        train_df, _with_features(placeholder_df), REG_PARAM, MAX_ITERATIONS
    )


def score(model: LogisticRegressionModel, labelled_df: DataFrame) -> DataFrame:
    """Return each comment's label and predicted ``risk``, from 0 to 1."""
    predictions = with_probability(model, _with_features(labelled_df))
    return predictions.selectExpr("comment_id", "listed", "probability AS risk")
