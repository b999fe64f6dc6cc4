"""Profile operators for friends, interests, locations and places of study."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import semi_join, salted_join, union_all
from threadmill.sources.scratch import ScratchTable, materialize

# The first two relations are multi-valued; the others hold one value per person.
KNOWS, INTERESTS, PLACES, STUDIES = RELATIONS = (
    "knows",
    "interests",
    "places",
    "studies",
)
FACT_KEY = ("relation", "person_id", "slot")

# A trait is an attribute two people can share, encoded as its relation's initial plus an id.
TRAIT_FEATURES = {
    "same_location": PLACES[0],
    "same_org": STUDIES[0],
    "common_tags": INTERESTS[0],
}

MAX_PACKED_TAGS = 64
LIST_CHUNK_BITS = 16


@dataclass(frozen=True)
class Profiles:
    """Raw profile tables, including duplicate and superseded rows."""

    knows: DataFrame
    interests: DataFrame
    places: DataFrame
    studies: DataFrame

    @classmethod
    def from_facts(cls, facts: DataFrame) -> Profiles:
        """Build profile tables from rows with the schema of :meth:`facts`."""
        value_cols = {
            KNOWS: "friend_id",
            INTERESTS: "tag_id",
            PLACES: "place_id",
            STUDIES: "org_id",
        }
        tables = (
            facts.filter(F.col("relation") == relation).withColumnRenamed(
                "value_id", value_col
            )
            for relation, value_col in value_cols.items()
        )
        return cls(*(table.withColumn("line_id", F.lit(0)) for table in tables))

    def facts(self, *relations: str) -> DataFrame:
        """Return current ``(relation, person_id, value_id)`` rows, for all relations by default."""
        return get_current_facts(self.statements(*relations), F.col("line_id"))

    def statements(self, *relations: str) -> DataFrame:
        """Return the raw rows with the schema of :meth:`facts`, plus ``line_id`` for ordering."""
        tables = {
            KNOWS: (self.knows, "friend_id", "0L"),
            INTERESTS: (self.interests, "tag_id", "0L"),
            PLACES: (self.places, "place_id", "line_id"),
            STUDIES: (self.studies, "org_id", "line_id"),
        }
        return union_all(
            table.selectExpr(
                f"'{name}' AS relation",
                "person_id",
                f"{value} AS value_id",
                f"{order} AS line_id",
            )
            for name, (table, value, order) in tables.items()
            if name in (relations or RELATIONS)
        )

    def traits(self) -> DataFrame:
        """Return each person's distinct traits: current place, current organisation and tags."""
        facts = self.facts(INTERESTS, PLACES, STUDIES)
        return facts.selectExpr(
            "person_id", "concat(left(relation, 1), value_id) AS trait"
        )


def with_slot(facts: DataFrame) -> DataFrame:
    """Add the upsert key column ``slot``: ``value_id`` for multi-valued relations, otherwise 0."""
    is_multi_valued = F.col("relation").isin(KNOWS, INTERESTS)
    return facts.withColumn(
        "slot", F.when(is_multi_valued, F.col("value_id")).otherwise(0)
    )


def get_current_facts(raw_facts: DataFrame, order: Column) -> DataFrame:
    """Deduplicate friends and tags, and keep the latest place and organisation unless null."""
    grouped = with_slot(raw_facts).groupBy(*FACT_KEY)
    latest = grouped.agg(F.max_by("value_id", order).alias("value_id"))
    return latest.filter("value_id IS NOT NULL").drop("slot")


def detect_fact_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that change ``existing``, with ``status`` and ``old_value_id``."""
    old_values = existing.selectExpr(*FACT_KEY, "value_id AS old_value_id")
    return (
        with_slot(updates)
        .join(old_values, list(FACT_KEY), "left")
        .filter("value_id IS DISTINCT FROM old_value_id")
        .withColumn("status", F.expr("if(old_value_id IS NULL, 'added', 'replaced')"))
    )


def targets(persons: DataFrame) -> DataFrame:
    """Return the distinct people who receive hourly recommendations."""
    return persons.filter("is_target").select("person_id").distinct()


def get_candidates(persons: DataFrame) -> DataFrame:
    """Return the distinct people who can be recommended to targets, as ``candidate_id``."""
    return (
        persons.filter("NOT is_target")
        .selectExpr("person_id AS candidate_id")
        .distinct()
    )


def build_profile_rows(persons: DataFrame, profiles: Profiles) -> DataFrame:
    """Build one row per person, with tags and friends as ascending comma-separated lists.

    Lists are deduplicated, sorted and formatted in chunks of a bounded id range. This limits skew:
    for a person with a very large list, the final task only concatenates the formatted chunks.
    """
    facts = union_all(
        [profiles.statements(KNOWS, INTERESTS), profiles.facts(PLACES, STUDIES)]
    )
    chunks = (
        facts.groupBy(
            "person_id", "relation", F.shiftright("value_id", LIST_CHUNK_BITS)
        )
        .agg(F.sort_array(F.collect_set("value_id")).alias("ids"))
        .selectExpr(
            "person_id",
            "relation",
            "ids[0] AS first_id",
            "size(ids) AS size",
            "array_join(cast(ids AS array<string>), ',') AS text",
        )
    )

    def when_relation(relation: str, value: Column) -> Column:
        return F.when(F.col("relation") == relation, value)

    def concat_chunks(relation: str) -> Column:
        ordered = F.sort_array(
            F.collect_list(when_relation(relation, F.struct("first_id", "text")))
        )
        return F.array_join(ordered["text"], ",")

    return (
        union_all([persons, chunks])
        .groupBy("person_id")
        .agg(
            F.max("is_target").alias("is_target"),
            F.max(when_relation(PLACES, F.col("first_id"))).alias("place_id"),
            F.max(when_relation(STUDIES, F.col("first_id"))).alias("org_id"),
            concat_chunks(INTERESTS).alias("tag_ids"),
            concat_chunks(KNOWS).alias("friend_ids"),
            F.sum(when_relation(INTERESTS, F.col("size")).otherwise(0)).alias(
                "tag_count"
            ),
            F.sum(when_relation(KNOWS, F.col("size")).otherwise(0)).alias(
                "friend_count"
            ),
        )
        .filter("is_target IS NOT NULL")
    )


def count_common_tags(pairs: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute ``common_tags`` for distinct pairs that share a tag, for tag lists of any size.

    ``pairs`` has ``person_id``, ``other_id`` and their ``tag_count`` and ``other_tag_count``. The
    shorter list of each pair is looked up in the longer one.
    """
    probes = pairs.selectExpr(
        "struct(person_id, other_id) AS pair",
        "if(tag_count <= other_tag_count, person_id, other_id) AS person_id",
        "if(tag_count <= other_tag_count, other_id, person_id) AS longer_id",
    )
    probe_tags = salted_join(probes, tags, ["person_id"], costly=True)
    probe_tags = probe_tags.selectExpr("pair", "longer_id AS person_id", "tag_id")
    matches = semi_join(probe_tags, tags.select("person_id", "tag_id"), costly=True)
    return matches.groupBy("pair.person_id", "pair.other_id").agg(
        F.count("*").alias("common_tags")
    )


def compare_profiles(pairs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``same_location``, ``same_org``, ``shares_tag`` and ``is_friend`` to distinct pairs.

    Tag lists up to ``MAX_PACKED_TAGS`` are compared as arrays. Longer lists fall back to a join.
    """
    tags = profiles.interests.select("person_id", "tag_id").distinct()
    tag_counts = tags.groupBy("person_id").agg(F.count("*").alias("tag_count"))
    oversized = ScratchTable(
        tag_counts.filter(F.col("tag_count") > MAX_PACKED_TAGS), people=F.count("*")
    )
    facts = profiles.facts(INTERESTS, PLACES, STUDIES)
    is_tag = f"relation = '{INTERESTS}'"
    summaries = materialize(
        salted_join(facts, oversized.rows, ["person_id"], "left", costly=True)
        .groupBy("person_id")
        .agg(
            F.expr(f"max(value_id) FILTER (WHERE relation = '{PLACES}') AS place_id"),
            F.expr(f"max(value_id) FILTER (WHERE relation = '{STUDIES}') AS org_id"),
            F.expr(
                f"collect_list(value_id) FILTER (WHERE {is_tag} AND tag_count IS NULL) AS tags"
            ),
            F.expr(f"count_if({is_tag}) AS tag_count"),
        )
    )
    other_summaries = summaries.toDF(
        "other_id", *(f"other_{name}" for name in summaries.columns[1:])
    )
    friends = profiles.knows.selectExpr(
        "person_id", "friend_id AS other_id", "true AS is_friend"
    )

    joined = pairs.join(friends.distinct(), ["person_id", "other_id"], "left")
    joined = salted_join(joined, summaries, ["person_id"], "left", costly=True)
    joined = salted_join(joined, other_summaries, ["other_id"], "left", costly=True)
    shares_tag = F.arrays_overlap("tags", "other_tags")
    if oversized.metrics["people"]:
        joined = materialize(joined)
        large_pairs = joined.filter(
            F.greatest("tag_count", "other_tag_count") > MAX_PACKED_TAGS
        )
        large_pairs = large_pairs.filter("tag_count > 0 AND other_tag_count > 0")
        joined = joined.join(
            count_common_tags(large_pairs, tags), ["person_id", "other_id"], "left"
        )
        shares_tag |= F.isnotnull("common_tags")
    flags = {
        "same_location": F.col("place_id") == F.col("other_place_id"),
        "same_org": F.col("org_id") == F.col("other_org_id"),
        "shares_tag": shares_tag,
        "is_friend": F.col("is_friend"),
    }
    return (
        joined.withColumns(flags)
        .select(*pairs.columns, *flags)
        .fillna(False, list(flags))
    )
