"""Write a job's output: Parquet tables, pipe-separated files and metrics."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions.time import utc_date
from threadmill.sources.filesystem import Location
from threadmill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# For large tables: uses more CPU than Spark's default codec, but about half the storage.
COMPACT_CODEC = "zstd"
PIPE_SEPARATED_OPTIONS = {
    "sep": "|",
    "header": "true",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_pipe_separated(folder: Location, schema: StructType | str) -> DataFrame:
    """Losslessly read the files written by :meth:`Output.files`."""
    # Use a null marker that matches no text, so only unquoted empty fields are null and "" is kept.
    options = {
        **PIPE_SEPARATED_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }
    return folder.spark.read.schema(schema).options(**options).csv(folder.path)


class Output:
    """Writes named outputs under one directory and records their row counts.

    An output replaces its previous version only once fully written, and that version is archived
    under ``_earlier``. A failed job therefore leaves the old tables readable and is safe to rerun.
    ``folder`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            Location(spark, str(folder))
            if folder
            else new_scratch_path(spark, "output")
        )
        self.counts: dict[str, int] = {}

    def store(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging directory, commit it as ``name`` and return its path.

        Raises ``FileExistsError`` if the target exists but was not written by a previous job.
        """
        label = name.replace("/", "-")
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        target = self.folder / name
        archive = self.folder / "_earlier" / label
        if target.exists() and not archive.exists():
            raise FileExistsError(
                f"{target.path} is not an earlier result; it is left alone"
            )
        staging = self.folder / "_staging" / f"{label}-{timestamp}"
        write_fn(staging.path)
        archive.make_folder()
        if target.exists():
            target.rename_to(archive / timestamp)
        staging.rename_to(target)
        return target.path

    def table(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Write a Parquet table with the given writer ``options`` and read it back."""
        self._write(name, df, "parquet", options)
        return self.spark.read.schema(df.schema).parquet((self.folder / name).path)

    def daily_table(self, name: str, df: DataFrame, time_col: str) -> DataFrame:
        """Like :meth:`table`, but partitioned by the UTC ``date`` of ``time_col`` for pruning."""
        dated_df = df.withColumn("date", utc_date(time_col))
        self._write(name, dated_df, "parquet", {"partitionBy": "date"})
        return (
            self.spark.read.schema(dated_df.schema)
            .parquet((self.folder / name).path)
            .drop("date")
        )

    def files(self, name: str, df: DataFrame) -> DataFrame:
        """Write pipe-separated files with a header and read them back."""
        self._write(name, df, "csv", PIPE_SEPARATED_OPTIONS)
        return read_pipe_separated(self.folder / name, df.schema)

    def judged(
        self,
        name: str,
        df: DataFrame,
        reasons: tuple[str, ...] = (),
        as_files: bool = False,
        kept_as: str | None = None,
    ) -> DataFrame:
        """Write the valid rows (null ``reason``) to ``kept_as`` or ``name`` and return them.

        Rejected rows go to ``quarantine/<name>``, partitioned by reason, with a count for each of
        ``reasons``. A single write produces both outputs, so no caching is needed. The format is
        Parquet, or pipe-separated text if ``as_files`` is set.
        """
        file_format, options = (
            ("csv", PIPE_SEPARATED_OPTIONS) if as_files else ("parquet", {})
        )
        valid_name = kept_as or name
        quarantine_name = f"quarantine/{name}"
        observation = Observation()
        conditions = {
            valid_name: F.isnull("reason"),
            quarantine_name: F.isnotnull("reason"),
        }
        conditions |= {
            f"{quarantine_name}/{reason}": F.col("reason") == reason
            for reason in reasons
        }
        conditions[f"read/{name}"] = F.lit(True)
        observed_df = df.observe(
            observation, *(F.count_if(cond).alias(n) for n, cond in conditions.items())
        )
        staging = self.folder / "_staging" / uuid.uuid4().hex
        writer = observed_df.fillna({"reason": "none"}).write.partitionBy("reason")
        writer.save(staging.path, file_format, **options)

        def commit_output(
            output_name: str, source: Location, schema_df: DataFrame
        ) -> None:
            # An empty output still needs a file that records its schema.
            if not source.names("part-") and not source.names("reason="):
                schema_df.limit(0).write.save(
                    source.path, file_format, "append", **options
                )
            (source / "_SUCCESS").write_text("")
            self.store(
                output_name, lambda path: source.rename_to(Location(self.spark, path))
            )

        data_df = df.drop("reason")
        commit_output(valid_name, staging / "reason=none", data_df)
        commit_output(quarantine_name, staging, df)
        self.counts.update(observation.get)
        if as_files:
            return read_pipe_separated(self.folder / valid_name, data_df.schema)
        return self.spark.read.schema(data_df.schema).parquet(
            (self.folder / valid_name).path
        )

    def report(self, name: str, metrics: Mapping[str, float | None]) -> None:
        """Log ``metrics`` and write them to ``<name>.json``."""
        log.info("%s in %s: %s", name, self.folder.path, dict(metrics))
        document = json.dumps(metrics, indent=2, sort_keys=True)
        (self.folder / f"{name}.json").write_text(document + "\n")

    def report_counts(self, **extra_counts: int) -> None:
        """Report the row counts recorded so far, plus ``extra_counts``, in ``row_counts.json``."""
        self.report("row_counts", {**self.counts, **extra_counts})

    def _write(
        self, name: str, df: DataFrame, file_format: str, options: Mapping[str, str]
    ) -> None:
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias(name)).write
        self.store(name, lambda path: writer.save(path, file_format, **options))
        self.counts.update(observation.get)
