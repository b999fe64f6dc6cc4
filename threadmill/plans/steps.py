"""Pipeline steps shared by multiple jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.fields import sentinel_to_null
from threadmill.operators import cleaning
from threadmill.operators.cleaning import RawExport
from threadmill.operators.joins import union_all
from threadmill.operators.profiles import RELATIONS, Profiles, get_current_facts
from threadmill.operators.recommend import Audience
from threadmill.session import run_concurrently
from threadmill.sources import text_files
from threadmill.sources.output import Output
from threadmill.sources.tables import read_table, read_tables
from threadmill.sources.text_files import LOAD_LAYOUTS, FileLayout, profile_layout

FILE_ORDER = ["file_name", "line_id"]


def read_export(spark: SparkSession, data_dir: str) -> RawExport:
    """Read the four raw export tables."""
    table_names = ("posts", "post_comments", "post_likes", "blacklist")
    return RawExport(*read_tables(spark, data_dir, *table_names))


def read_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    """Read the four profile tables."""
    table_names = ("knows", "interests", "person_places", "person_studies")
    return Profiles(*read_tables(spark, data_dir, *table_names))


def read_target_audience(spark: SparkSession, data_dir: str) -> Audience:
    """Read the target users, with all other users as recommendation candidates."""
    persons = read_table(spark, data_dir, "persons")
    return Audience.of_targets(persons, read_profiles(spark, data_dir))


def scan_files(
    output: Output, data_dir: str, *layouts: FileLayout, name: str = ""
) -> DataFrame:
    """Write valid lines to ``accepted/<name>`` and malformed lines to ``quarantine/<name>``.

    All layouts must have the same columns. Returns the accepted rows with their source ``folder``,
    ``file_name`` and ``line_id``.
    """
    name = name or layouts[0].folder
    parsed_df = union_all(
        text_files.read_files(output.spark, data_dir, layout) for layout in layouts
    )
    return output.judged(name, parsed_df, kept_as=f"accepted/{name}").drop("line_text")


def scan_cleaned_events(output: Output, data_dir: str) -> DataFrame:
    """Read events from the cleaned post, comment and like files."""
    scans = (
        partial(scan_files, output, data_dir, layout)
        for layout in LOAD_LAYOUTS.values()
    )
    events = cleaning.union_as_events(*run_concurrently(output.spark, *scans))
    return events.withColumn(
        "reply_to_comment_id", sentinel_to_null("reply_to_comment_id")
    )


def scan_profile_facts(output: Output, data_dir: str) -> DataFrame:
    """Read the current ``(relation, person_id, value_id)`` rows from the profile files."""
    lines = scan_files(
        output, data_dir, *map(profile_layout, RELATIONS), name="profiles"
    )
    return get_current_facts(
        lines.withColumnRenamed("folder", "relation"), F.struct(*FILE_ORDER)
    )


def scan_roster(
    output: Output, data_dir: str, target_ids: tuple[int, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read the distinct targets and candidates from the ``targets`` and ``persons`` files.

    Everyone in ``persons`` who is not a target is a candidate. If given, ``target_ids`` overrides
    the ``targets`` file.
    """
    layouts = (
        [text_files.PERSONS] if target_ids else [text_files.PERSONS, text_files.TARGETS]
    )
    lines = scan_files(output, data_dir, *layouts, name="roster")
    explicit_targets = output.spark.range(1).select(
        F.explode(F.lit([*target_ids]).cast("array<long>"))
    )
    file_targets = lines.filter(F.col("folder") == text_files.TARGETS.folder).select(
        "person_id"
    )
    targets = file_targets.union(explicit_targets).distinct()
    return targets, lines.select("person_id").subtract(targets).toDF("candidate_id")


def write_clean_export(output: Output, export: RawExport) -> DataFrame:
    """Write the cleaned ``posts``, ``comments`` and ``likes``, and return them as events."""

    def clean_comments() -> DataFrame:
        validated_df = cleaning.validate_comments(export.comments, export.blacklist)
        accepted_df = output.judged("comments", validated_df, cleaning.COMMENT_REASONS)
        if not accepted_df.filter("post_id IS NULL").isEmpty():
            raise RuntimeError(
                f"a comment kept in {output.folder.path} has no root post"
            )
        return accepted_df

    def clean_likes() -> DataFrame:
        validated_df = cleaning.validate_likes(export.likes, export.posts)
        return output.judged("likes", validated_df, cleaning.LIKE_REASONS)

    tables = run_concurrently(
        output.spark,
        lambda: output.table("posts", export.posts),
        clean_comments,
        clean_likes,
    )
    return cleaning.union_as_events(*tables)
