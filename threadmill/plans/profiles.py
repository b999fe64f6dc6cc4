"""Jobs that build and update person profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import profiles
from threadmill.plans.steps import read_profiles, scan_profile_facts
from threadmill.sources.output import Output
from threadmill.sources.stored import KeyedTable
from threadmill.sources.tables import read_table


def scan_profile_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read profile files, keeping all friends and tags and the latest place and organisation."""
    writer = Output(spark, output_dir)
    facts_df = scan_profile_facts(writer, data_dir)
    writer.report_counts()
    return facts_df


def person_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per person, with current place, organisation, tags and friends."""
    persons_df = read_table(spark, data_dir, "persons")
    profiles_df = profiles.build_profile_rows(
        persons_df, read_profiles(spark, data_dir)
    )
    return Output(spark, output_dir).table("person_profiles", profiles_df)


def upsert_person_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert facts from profile files: add friends and tags, overwrite place and organisation.

    The table ``profile_facts`` is created from the profile tables on the first run. Each row's
    ``status`` records its last change: ``kept`` since the initial load, ``added`` or ``replaced``.
    The upsert is idempotent.
    """
    writer = Output(spark, output_dir)
    initial_facts_df = profiles.with_slot(
        read_profiles(spark, data_dir).facts()
    ).selectExpr("*", "'kept' AS status", "bigint(NULL) AS old_value_id")
    facts_table = KeyedTable(
        writer.folder / "profile_facts", initial_facts_df.schema, profiles.FACT_KEY
    )
    facts_table.create(lambda: initial_facts_df)
    facts_table.upsert(
        profiles.detect_fact_changes(
            facts_table.read(), scan_profile_facts(writer, data_dir)
        )
    )
    writer.report_counts()
    return facts_table.read().drop("slot")
