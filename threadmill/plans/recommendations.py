"""Jobs that generate, explain and evaluate who-to-follow recommendations."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.scoring import Weights
from threadmill.operators import recommend, reports, trial
from threadmill.operators.interactions import build_export_interactions
from threadmill.operators.profiles import Profiles
from threadmill.operators.recommend import (
    HORIZON,
    LIST_LENGTH,
    Audience,
    RecentInteractions,
    Recommender,
)
from threadmill.plans.interactions import parent_interactions
from threadmill.plans.steps import (
    read_export,
    read_profiles,
    read_target_audience,
    scan_cleaned_events,
    scan_profile_facts,
    scan_roster,
    write_clean_export,
)
from threadmill.session import run_concurrently
from threadmill.sources.output import Output
from threadmill.sources.scratch import materialize
from threadmill.sources.tables import read_table, read_tables
from threadmill.sources.topics import write_reports

# By default, a trial evaluates doubling the interaction weight.
PROPOSED_WEIGHTS = Weights(interaction=60)


def _prepare_target_recommender(
    spark: SparkSession,
    data_dir: str,
    weights: Weights,
    horizon: timedelta,
    k: int,
    load_interactions: Callable[[SparkSession, str], DataFrame] = parent_interactions,
) -> tuple[Recommender, RecentInteractions]:
    """Build the recommender and recent interactions concurrently, since they are independent."""
    recommender, recent_interactions = run_concurrently(
        spark,
        lambda: Recommender(read_target_audience(spark, data_dir), weights, k),
        lambda: RecentInteractions.at_every_window(
            load_interactions(spark, data_dir), horizon
        ),
    )
    return recommender, recent_interactions


def who_to_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write the top ``k`` recommendations for each target and hourly window.

    Candidates are scored on being online within ``horizon`` (four hours by default), interacting
    with the target in that period, and sharing the target's place, organisation and tags. Existing
    friends rank last, and ties are broken by lowest candidate id.
    """
    recommender, recent_interactions = _prepare_target_recommender(
        spark, data_dir, weights, horizon, k
    )
    return Output(spark, output_dir).table(
        "recommendations", recommender.rank(recent_interactions)
    )


def export_to_who_to_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Backfill the hourly recommendations from a raw export, storing the cleaned events too."""
    writer = Output(spark, output_dir)

    def load_cleaned_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
        return build_export_interactions(
            write_clean_export(writer, read_export(spark, data_dir))
        )

    recommender, recent_interactions = _prepare_target_recommender(
        spark, data_dir, weights, horizon, k, load_cleaned_interactions
    )
    recommendations_df = writer.table(
        "recommendations", recommender.rank(recent_interactions)
    )
    writer.report_counts()
    return recommendations_df


def files_to_who_to_follow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_ids: tuple[int, ...] = (),
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute the hourly recommendations directly from event, profile and person text files.

    Targets are read from the files in ``targets`` unless ``target_ids`` is given. Everyone else
    in the ``persons`` files is a candidate, with or without a profile.
    """
    writer = Output(spark, output_dir)

    def build_recommender() -> Recommender:
        roster, facts_df = run_concurrently(
            spark,
            lambda: scan_roster(writer, data_dir, target_ids),
            lambda: materialize(scan_profile_facts(writer, data_dir)),
        )
        return Recommender(Audience(*roster, Profiles.from_facts(facts_df)), weights, k)

    def load_recent_interactions() -> RecentInteractions:
        events = scan_cleaned_events(writer, data_dir)
        return RecentInteractions.at_every_window(
            build_export_interactions(events), horizon
        )

    recommender, recent_interactions = run_concurrently(
        spark, build_recommender, load_recent_interactions
    )
    recommendations_df = writer.table(
        "recommendations", recommender.rank(recent_interactions)
    )
    writer.report_counts()
    return recommendations_df


def who_to_follow_online(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return hourly recommendations for each target, restricted to online non-friends."""
    recommender, recent_interactions = _prepare_target_recommender(
        spark, data_dir, weights, horizon, k
    )
    return recommender.rank_online_strangers(recent_interactions).drop(
        "online_points", "friend_penalty"
    )


def who_to_follow_everyone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Overwrite the current top ``k`` recommendations for every person, including non-targets."""
    feed_df, persons_df = read_tables(spark, data_dir, "feed", "persons")
    profiles = read_profiles(spark, data_dir)
    recommender, recent_interactions = run_concurrently(
        spark,
        lambda: Recommender(
            Audience.among_everyone(persons_df, persons_df, profiles), weights, k
        ),
        lambda: RecentInteractions.at_newest_window(feed_df, horizon),
    )
    recommendations_df = recommender.rank(recent_interactions).drop("window_start")
    return Output(spark, output_dir).table(
        "current_recommendations", recommendations_df
    )


def target_candidate_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Return each target-candidate pair's current features and score to explain the rankings."""
    recent_interactions = RecentInteractions.at_newest_window(
        read_table(spark, data_dir, "feed"), horizon
    )
    return recommend.score_all_candidates(
        read_target_audience(spark, data_dir), recent_interactions, weights
    )


def cold_start_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Weights = Weights(),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend non-friends by profile similarity to people with no activity in the feed."""
    feed_df, persons_df = read_tables(spark, data_dir, "feed", "persons")
    active_ids_df = feed_df.select("person_id").distinct()
    inactive_ids_df = (
        persons_df.select("person_id")
        .distinct()
        .join(active_ids_df, "person_id", "left_anti")
    )
    audience = Audience.among_everyone(
        inactive_ids_df, persons_df, read_profiles(spark, data_dir)
    )
    return Recommender(audience, weights, k).rank_by_profile()


def friends_of_friends(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each person's top ``k`` non-friends by mutual friend count."""
    return recommend.find_friends_of_friends(read_table(spark, data_dir, "knows"), k)


def closest_interests(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each person's top ``k`` matches by shared tag count, along with the shared tags."""
    return recommend.find_closest_interests(read_table(spark, data_dir, "interests"), k)


def recommendation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write each hour's recommendations, with every feature, as one text report."""
    writer = Output(spark, output_dir)
    recommender, recent_interactions = _prepare_target_recommender(
        spark, data_dir, weights, horizon, k
    )
    reports_df = writer.table(
        "report_texts",
        reports.format_recommendation_reports(recommender.rank(recent_interactions)),
    )
    writer.store(
        "reports", lambda path: write_reports(reports.to_single_pages(reports_df), path)
    )
    return reports_df


def recommendation_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the changes in each target's recommendations between consecutive hourly windows."""
    recommender, recent_interactions = _prepare_target_recommender(
        spark, data_dir, weights, horizon, k
    )
    return recommend.diff_recommendations(recommender.rank(recent_interactions))


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Weights = Weights(),
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Measure how often a recommended person interacts with the target in the next four hours."""
    recommender, recent_interactions = _prepare_target_recommender(
        spark, data_dir, weights, horizon, k
    )
    return recommend.backtest(
        recommender.rank(recent_interactions), recommender.audience, recent_interactions
    )


def follow_weights_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Weights = Weights(),
    proposed: Weights = PROPOSED_WEIGHTS,
    horizon: timedelta = HORIZON,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Backtest the proposed weights against the current weights and compare daily hit rates.

    Hit counts per recommendation list are stored for both sets of weights. ``quality.json``
    reports the overall gain and its standard error.
    """
    writer = Output(spark, output_dir)
    baseline, recent_interactions = _prepare_target_recommender(
        spark, data_dir, weights, horizon, k
    )
    recommendation_dfs = run_concurrently(
        spark,
        lambda: baseline.rank(recent_interactions),
        lambda: Recommender(baseline.audience, proposed, k).rank(recent_interactions),
    )
    outcomes_df = writer.table(
        "list_outcomes",
        trial.list_outcomes(
            *recommendation_dfs, baseline.audience, recent_interactions
        ),
    )
    writer.report("quality", trial.summarize_overall(outcomes_df))
    return trial.summarize_by_day(outcomes_df)
