"""Graph analytics jobs over the full interaction or friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import graph
from threadmill.operators.group_search import PAIR_KEY
from threadmill.operators.interactions import count_directed_interactions, ties
from threadmill.operators.joins import semi_join
from threadmill.operators.profiles import get_candidates, targets
from threadmill.operators.ranking import top_k
from threadmill.operators.recommend import LIST_LENGTH
from threadmill.plans.interactions import parent_interactions
from threadmill.sources.scratch import materialize_for_size_estimate
from threadmill.sources.tables import read_tables

# Round closeness before ranking so that floating-point summation order cannot change a rank.
CLOSENESS_DECIMALS = 9


def _load_interaction_edges(
    spark: SparkSession, data_dir: str, only_mutual: bool = False
) -> DataFrame:
    pairs = ties(parent_interactions(spark, data_dir))
    pairs = pairs.filter("is_mutual") if only_mutual else pairs
    return pairs.selectExpr(
        "person_id AS node", "other_id AS neighbour", "interactions AS weight"
    )


def mutual_interaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the mutual interaction graph to identify isolated groups."""
    components = graph.connected_components(
        _load_interaction_edges(spark, data_dir, only_mutual=True)
    )
    return components.toDF("person_id", "group_id", "group_size")


def influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Score each person's influence with weighted PageRank on the directed interaction graph."""
    edges = count_directed_interactions(
        parent_interactions(spark, data_dir)
    ).selectExpr("actor_id AS node", "owner_id AS neighbour", "interactions AS weight")
    return graph.page_rank(edges, iterations).toDF("person_id", "influence")


def interaction_communities(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Detect communities using label propagation weighted by interaction count."""
    labels = graph.propagate_labels(
        _load_interaction_edges(spark, data_dir), iterations
    )
    return labels.toDF("person_id", "community_id", "community_size")


def random_walk_recommendations(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each target's top ``k`` non-friends by personalized PageRank over interactions."""
    persons, knows = read_tables(spark, data_dir, "persons", "knows")
    target_ids = materialize_for_size_estimate(targets(persons))
    scores = graph.personalized_page_rank(
        _load_interaction_edges(spark, data_dir), target_ids.toDF("origin"), iterations
    )
    friends = materialize_for_size_estimate(
        semi_join(knows, target_ids).toDF(*PAIR_KEY).distinct()
    )
    candidates = (
        scores.toDF(*PAIR_KEY, "closeness")
        .join(get_candidates(persons), "candidate_id", "left_semi")
        .join(friends, list(PAIR_KEY), "left_anti")
    )
    order_by = [F.round("closeness", CLOSENESS_DECIMALS).desc(), "candidate_id"]
    top_candidates = top_k(candidates, ["person_id"], order_by, k)
    return top_candidates.select("person_id", "rank", "candidate_id", "closeness")


def friend_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths from each target to everyone reachable in the friendship graph."""
    persons, knows = read_tables(spark, data_dir, "persons", "knows")
    paths = graph.shortest_paths(
        knows.toDF("node", "neighbour"), targets(persons).toDF("origin")
    )
    return paths.toDF("person_id", "other_id", "hops", "via_id")
