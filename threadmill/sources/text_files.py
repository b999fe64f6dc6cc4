"""Read pipe-separated input files and validate them strictly against declared layouts.

Fields are never quoted or trimmed, the first line of a file is its header, and the column order
may differ between files. Malformed lines get a rejection ``reason`` instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.fields import (
    parse_id,
    parse_parent_id,
    parse_text,
    parse_time,
)
from threadmill.operators.joins import salted_join
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import materialize_for_size_estimate
from threadmill.sources.tables import read_table, get_table_path

REJECTED_LINE_SCHEMA = (
    "folder string, file_name string, line_id long, line_text string, reason string"
)


@dataclass(frozen=True)
class Field:
    """An output column and its ``source``: a header name or a zero-based position."""

    name: str
    source: str | int
    parse: Callable[[Column], Column] = parse_id
    optional: bool = False


@dataclass(frozen=True)
class FileLayout:
    """The schema of the files in one directory. ``open_ended`` allows extra trailing fields."""

    folder: str
    fields: tuple[Field, ...]
    open_ended: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the output columns."""
        return [field.name for field in self.fields]

    @property
    def by_name(self) -> bool:
        """Whether fields are resolved by header name rather than by position."""
        return isinstance(self.fields[0].source, str)


POST_EXPORT = FileLayout(
    "post_export",
    (
        Field("post_id", "id"),
        Field("person_id", "personId"),
        Field("created_ts", "creationDate", parse_time),
        Field("location_ip", "locationIP", parse_text, optional=True),
        Field("body_text", "content", parse_text, optional=True),
        Field("tags", "tags", parse_text, optional=True),
        Field("forum_id", "forumId", optional=True),
        Field("place_id", "placeId", optional=True),
    ),
)
COMMENT_EXPORT = FileLayout(
    "comment_export",
    (
        Field("comment_id", "id"),
        Field("person_id", "personId"),
        Field("created_ts", "creationDate", parse_time),
        Field("location_ip", "locationIP", parse_text, optional=True),
        Field("body_text", "content", parse_text, optional=True),
        Field("reply_to_post_id", "reply_to_postId", optional=True),
        Field("reply_to_comment_id", "reply_to_commentId", optional=True),
        Field("place_id", "placeId", optional=True),
    ),
)
LIKE_EXPORT = FileLayout(
    "like_export",
    (
        Field("person_id", 0),
        Field("post_id", 1, optional=True),
        Field("created_ts", 2, parse_time),
    ),
)
BLACKLIST = FileLayout("blacklist", (Field("comment_id", "comment_id"),))

# Layouts of cleaned files. Messages include the timestamp verbatim, so its raw text is kept too.
_LOAD_TIME_FIELDS = (
    Field("created_ts", 2, parse_time),
    Field("created_text", 2, parse_text),
)
POST_LOAD = FileLayout(
    "post_load",
    (Field("post_id", 0), Field("person_id", 1), *_LOAD_TIME_FIELDS),
    open_ended=True,
)
COMMENT_LOAD = FileLayout(
    "comment_load",
    (
        Field("comment_id", 0),
        Field("person_id", 1),
        *_LOAD_TIME_FIELDS,
        Field("post_id", 3),
        Field("reply_to_comment_id", 4, parse_parent_id),
    ),
    open_ended=True,
)
LIKE_LOAD = FileLayout(
    "like_load",
    (Field("person_id", 0), Field("post_id", 1), *_LOAD_TIME_FIELDS),
    open_ended=True,
)
LOAD_LAYOUTS = {"p": POST_LOAD, "c": COMMENT_LOAD, "l": LIKE_LOAD}

# All people in the network, and the subset who receive hourly recommendations.
PERSONS = FileLayout("persons", (Field("person_id", 0),), open_ended=True)
TARGETS = FileLayout("targets", PERSONS.fields, open_ended=True)


def profile_layout(relation: str) -> FileLayout:
    """Return the layout of a profile relation's update files, in the directory named after it."""
    return FileLayout(
        relation, (Field("person_id", 0), Field("value_id", 1)), open_ended=True
    )


def line_position() -> Column:
    """Return an ID that increases in line order within each file of a text scan.

    Large files are read in splits. A split has no more lines than bytes, so its byte offset plus
    the row's index within the task preserves file order without a sort.
    """
    return F.col("_metadata.file_block_start") + F.monotonically_increasing_id() % (
        1 << 33
    )


def read_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read a directory's lines as ``file_name``, ``line_id`` (in file order) and ``line_text``.

    Uses the ``file_lines`` table (``roster_lines`` for lists of people) if it exists in
    ``data_dir``, and falls back to the text files in ``data_dir/folder``.
    """
    table = (
        "roster_lines" if folder in (PERSONS.folder, TARGETS.folder) else "file_lines"
    )
    if get_table_path(spark, data_dir, table).exists():
        lines = read_table(spark, data_dir, table)
        return lines.filter(F.col("folder") == folder).select(
            "file_name", "line_id", "line_text"
        )
    return spark.read.text((Location(spark, str(data_dir)) / folder).path).select(
        F.url_decode(F.expr("replace(_metadata.file_name, '+', '%2B')")).alias(
            "file_name"
        ),
        line_position().alias("line_id"),
        F.col("value").alias("line_text"),
    )


def _parse_headers(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's ``header_id``, field ``positions`` and field count (``width``)."""
    by_file = lines.groupBy("file_name")
    header_id = F.min("line_id").alias("header_id")
    sources = [field.source for field in layout.fields]
    if not layout.by_name:
        fixed_layout = {"positions": F.lit(sources), "width": F.lit(max(sources) + 1)}
        return by_file.agg(header_id).withColumns(fixed_layout)
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in sources)
    )
    headers = by_file.agg(
        header_id, F.split(F.min_by("line_text", "line_id"), r"\|").alias("names")
    )
    return headers.withColumns({"positions": positions, "width": F.size("names")}).drop(
        "names"
    )


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse non-header lines into the layout's columns and a rejection ``reason``, null if valid.

    ``line_text`` is retained only for rejected lines.
    """
    joined = salted_join(
        lines,
        materialize_for_size_estimate(_parse_headers(lines, layout)),
        ["file_name"],
    )
    split_lines = joined.filter("line_id > header_id").withColumn(
        "cells", F.split("line_text", r"\|")
    )

    has_extra_fields = (
        F.lit(False) if layout.open_ended else F.expr("size(cells) > width")
    )
    reason = F.when(F.array_contains("positions", -1), "header lacks a column")
    reason = reason.when(
        F.expr("size(cells) < width") | has_extra_fields, "wrong number of fields"
    )
    parsed_cols = {}
    for index, field in enumerate(layout.fields):
        raw_value = F.expr(f"get(cells, positions[{index}])")
        parsed_cols[field.name] = field.parse(raw_value)
        must_parse = raw_value != "" if field.optional else F.lit(True)
        reason = reason.when(must_parse & F.isnull(field.name), f"bad {field.name}")
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the line.
    result_cols = F.inline(F.array(F.struct(*layout.columns, reason.alias("reason"))))
    source_cols = [
        F.lit(layout.folder).alias("folder"),
        "file_name",
        "line_id",
        "line_text",
    ]
    parsed = split_lines.withColumns(parsed_cols).select(*source_cols, result_cols)
    return parsed.withColumn("line_text", F.expr("nvl2(reason, line_text, NULL)"))


def read_files(spark: SparkSession, data_dir: str, layout: FileLayout) -> DataFrame:
    """Read and parse the files described by ``layout``."""
    return parse_lines(read_lines(spark, data_dir, layout.folder), layout)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed.filter("reason IS NULL")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine table schema."""
    rejected_lines = parsed.filter("reason IS NOT NULL")
    return rejected_lines.select(
        "folder", "file_name", "line_id", "line_text", "reason"
    )
