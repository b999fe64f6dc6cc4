"""Find pairs of people with similar interests using a set similarity join with prefix filtering.

Each person's tags are sorted by ascending frequency. If two people share enough tags, their first
common tags fall in a prefix of both lists, so only the prefixes need to be joined. Frequent tags
sort last and only match when the pair would qualify anyway. There are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import many_to_many_join, salted_join
from threadmill.operators.profiles import count_common_tags
from threadmill.operators.ranking import with_row_number
from threadmill.sources.scratch import (
    ScratchTable,
    materialize,
    materialize_for_size_estimate,
)

MIN_COMMON_TAGS = 2
MAX_PAIRED_TAGS = 32


def _meets_threshold_sql(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    """Build a SQL predicate for Jaccard similarity >= ``threshold`` using integer arithmetic."""
    union_size = f"({size} + {other_size} - ({overlap}))"
    return (
        f"({overlap}) * {threshold.denominator} >= {union_size} * {threshold.numerator}"
    )


def _match_short_lists(tags: DataFrame, threshold: Fraction) -> DataFrame:
    """Join on the first two common tags and on the length of the shorter list."""
    tag_lists = (
        tags.filter("holders > 1")
        .groupBy("person_id", "tag_count")
        .agg(
            F.expr("sort_array(collect_list(struct(holders, tag_id))).tag_id").alias(
                "tags"
            )
        )
    )
    tag_pairs = (
        materialize(tag_lists)
        .selectExpr("*", "posexplode(tags) AS (i, first_tag)")
        .selectExpr(
            "*", "posexplode(slice(tags, i + 2, size(tags))) AS (j, second_tag)"
        )
        .selectExpr("* EXCEPT (i, j)", "size(tags) - i - j AS most_common")
    )
    shorter = tag_pairs.filter(
        _meets_threshold_sql("most_common", "tag_count", "tag_count", threshold)
    )
    longer = tag_pairs.selectExpr(
        "first_tag",
        "second_tag",
        "most_common",
        "person_id AS other_id",
        "tags AS other_tags",
        "tag_count AS other_tag_count",
        f"explode(sequence({MIN_COMMON_TAGS}L, tag_count)) AS tag_count",
    ).filter(
        _meets_threshold_sql(
            "least(most_common, tag_count)", "tag_count", "other_tag_count", threshold
        )
    )
    candidate_pairs = many_to_many_join(
        shorter.drop("most_common"),
        longer.drop("most_common"),
        ["first_tag", "second_tag", "tag_count"],
    )
    return (
        candidate_pairs.filter("tag_count < other_tag_count OR person_id < other_id")
        .withColumn("shared", F.array_intersect("tags", "other_tags"))
        .filter("slice(shared, 1, 2) = array(first_tag, second_tag)")
        .withColumn("common_tags", F.size("shared").cast("long"))
    )


def _match_long_lists(
    tags: DataFrame, threshold: Fraction, max_paired_tags: int
) -> DataFrame:
    """Join on the first common tag, for lists too long to enumerate all tag pairs."""
    eligible_tags = tags.filter(F.col("tag_count") > int(threshold * max_paired_tags))
    ranked_tags = with_row_number(eligible_tags, ["person_id"], ["holders", "tag_id"])
    suffix_size = "tag_count - rank + 1"
    prefixes = ranked_tags.filter(
        _meets_threshold_sql(suffix_size, "tag_count", suffix_size, threshold)
    )
    prefixes = materialize(prefixes.select("tag_id", "person_id", "tag_count"))
    long_lists = prefixes.filter(F.col("tag_count") > max_paired_tags)
    long_lists = long_lists.toDF("tag_id", "other_id", "other_tag_count")
    candidate_pairs = (
        many_to_many_join(prefixes, long_lists, ["tag_id"])
        .filter("(tag_count, person_id) < (other_tag_count, other_id)")
        .filter(
            _meets_threshold_sql("tag_count", "tag_count", "other_tag_count", threshold)
        )
        .drop("tag_id")
    )
    candidate_pairs = materialize(candidate_pairs.distinct())
    common_tag_counts = count_common_tags(
        candidate_pairs, eligible_tags.select("person_id", "tag_id")
    )
    return candidate_pairs.join(common_tag_counts, ["person_id", "other_id"])


def find_similar_interests(
    interests: DataFrame,
    min_similarity: float = 0.5,
    max_paired_tags: int = MAX_PAIRED_TAGS,
) -> DataFrame:
    """Return all pairs with two or more common tags and Jaccard ``similarity >= min_similarity``."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    tags = materialize_for_size_estimate(
        interests.select("person_id", "tag_id").distinct()
    )
    tag_frequencies = materialize_for_size_estimate(
        tags.groupBy("tag_id").agg(F.count("*").alias("holders"))
    )
    tag_counts = tags.groupBy("person_id").agg(F.count("*").alias("tag_count"))
    enriched_tags = salted_join(
        salted_join(tags, tag_frequencies, ["tag_id"]), tag_counts, ["person_id"]
    )
    enriched_tags = enriched_tags.filter(F.col("tag_count") >= MIN_COMMON_TAGS)
    tag_table = ScratchTable(
        enriched_tags, longest=F.expr("coalesce(max(tag_count), 0)")
    )

    columns = ["person_id", "other_id", "tag_count", "other_tag_count", "common_tags"]
    short_lists = tag_table.rows.filter(F.col("tag_count") <= max_paired_tags)
    pairs = _match_short_lists(short_lists, threshold).select(columns)
    if tag_table.metrics["longest"] > max_paired_tags:
        pairs = pairs.union(
            _match_long_lists(tag_table.rows, threshold, max_paired_tags)[columns]
        )
    return (
        pairs.filter(F.col("common_tags") >= MIN_COMMON_TAGS)
        .filter(
            _meets_threshold_sql(
                "common_tags", "tag_count", "other_tag_count", threshold
            )
        )
        .selectExpr(
            "least(person_id, other_id) AS person_id",
            "greatest(person_id, other_id) AS other_id",
            "common_tags",
            "common_tags / (tag_count + other_tag_count - common_tags) AS similarity",
        )
    )
