"""Jobs that use sketches and prefix filtering to avoid exhaustive counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import sketches
from threadmill.operators.activity import activity
from threadmill.operators.similarity import find_similar_interests
from threadmill.sources.output import Output
from threadmill.sources.tables import read_table


def approx_post_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each post's cumulative unique users by day, from persisted daily sketches."""
    daily_sketches = sketches.build_daily_audience_sketches(
        activity(read_table(spark, data_dir, "feed"))
    )
    return sketches.estimate_lifetime_audience(
        Output(spark, output_dir).table("audience_sketches", daily_sketches)
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay percentiles, to help choose a watermark delay."""
    return sketches.estimate_delay_percentiles(read_table(spark, data_dir, "feed"))


def approx_heavy_posts(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find each day's heavy-hitter posts without keeping a counter for every post."""
    return sketches.find_heavy_hitter_posts(
        activity(read_table(spark, data_dir, "feed")), share
    )


def approx_similar_interests(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of people with similar interests, without comparing all pairs."""
    return find_similar_interests(
        read_table(spark, data_dir, "interests"), min_similarity
    )
