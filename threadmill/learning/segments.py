"""Segment users by clustering their post, comment, reply and like counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.learning.training import feature_vector
from threadmill.operators.activity import COUNT_COLUMNS, activity_kind, count_by_kind
from threadmill.operators.joins import salted_join
from threadmill.session import cached
from threadmill.sources.scratch import ScratchTable, materialize

ACTIVITY_COLUMNS = ("post_count", *COUNT_COLUMNS)
# Each person has one log-scaled feature per activity type.
FEATURE_EXPRESSIONS = {f"log_{name}": f"ln(1 + {name})" for name in ACTIVITY_COLUMNS}
MIN_TASKS = 4
POINTS_PER_TASK = 500_000
MAX_ITERATIONS = 50


def count_activity_per_person(feed: DataFrame) -> DataFrame:
    """Count each person's posts, comments, replies and likes."""
    events = feed.filter("event_type IN ('p', 'c', 'l')").select("*", activity_kind())
    post_count = F.count_if(F.col("event_type") == "p").alias("post_count")
    return events.groupBy("person_id").agg(post_count, *count_by_kind())


def cluster_activity_counts(activity_counts: DataFrame, k: int) -> DataFrame:
    """Return the ``segment`` and number of ``people`` for each combination of activity counts.

    Most people have the same counts as many others, so k-means runs on distinct points weighted by
    frequency. Deterministic partitioning and sorting make the seeded initialization reproducible.
    """
    distinct_points = activity_counts.groupBy(*ACTIVITY_COLUMNS).agg(
        F.count("*").alias("people")
    )
    points = ScratchTable(distinct_points, points=F.count("*"))
    if points.metrics["points"] < 2:
        return points.rows.withColumn("segment", F.lit(0).cast("long"))
    num_partitions = MIN_TASKS + points.metrics["points"] // POINTS_PER_TASK
    sorted_points = points.rows.repartition(
        num_partitions, *ACTIVITY_COLUMNS
    ).sortWithinPartitions(*ACTIVITY_COLUMNS)
    with cached(
        sorted_points.withColumn(
            "features", feature_vector(FEATURE_EXPRESSIONS.values())
        )
    ) as features_df:
        model = KMeans(k=k, weightCol="people", maxIter=MAX_ITERATIONS, seed=0).fit(
            features_df
        )
        clustered = model.transform(features_df)
        return materialize(
            clustered.selectExpr(
                *ACTIVITY_COLUMNS, "people", "bigint(prediction) AS segment"
            )
        )


def segment_means(points: DataFrame) -> DataFrame:
    """Compute the size and centroid of each segment."""
    mean_exprs = (
        f"sum(people * {expr}) / sum(people) AS {name}"
        for name, expr in FEATURE_EXPRESSIONS.items()
    )
    return points.groupBy("segment").agg(
        F.sum("people").alias("size"), *map(F.expr, mean_exprs)
    )


def assign(
    activity_counts: DataFrame, points: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each person's ``segment`` and Euclidean ``distance`` from its centroid."""
    squared_distance = " + ".join(
        f"pow({expr} - {name}, 2)" for name, expr in FEATURE_EXPRESSIONS.items()
    )
    # Safe to broadcast: there is only one centroid per segment.
    assignments = points.join(F.broadcast(centroids), "segment")
    assignments = assignments.selectExpr(
        *ACTIVITY_COLUMNS, "segment", f"sqrt({squared_distance}) AS distance"
    )
    return salted_join(activity_counts, assignments, ACTIVITY_COLUMNS).select(
        "person_id", *assignments.columns
    )
