"""Helpers for comparing Spark results with DuckDB and with hand-written rows."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.plans.catalog import discover_jobs

JOBS = discover_jobs()
# Force the code paths that operators use on a cluster. The time zone has a half-hour UTC offset
# and switches to daylight saving time the night after START_TIME; neither may affect results.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/St_Johns",
}
START_TIME = datetime(2024, 3, 9, 12, tzinfo=UTC)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def report(output_dir: Path, name: str = "row_counts") -> dict:
    """Load a JSON metrics report from a job's output directory."""
    return json.loads((output_dir / f"{name}.json").read_text())


def get_reference_sql(job_name: str) -> str | None:
    """Return the DuckDB reference query for a job, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def connect_duckdb(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a connection with a view for each table in ``data_dir`` and each DataFrame in ``results``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    for name, df in results.items():
        connection.register(name, _normalize_types(df.toArrow()))
    return connection


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return _normalize_types(table).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that its size is known and it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _to_tuples(
        table.sort_by([(name, "ascending") for name in table.column_names])
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the schema and rows of ``sql`` in DuckDB, and return the row count."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(pa.table(connect_duckdb(data_dir).sql(sql)))
    assert actual.schema == expected.schema, f"{actual.schema}\n---\n{expected.schema}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    if not actual.drop_columns(float_columns).equals(
        expected.drop_columns(float_columns)
    ):
        actual_counts, expected_counts = (
            Counter(_to_tuples(t.drop_columns(float_columns)))
            for t in (actual, expected)
        )
        extra = actual_counts - expected_counts
        missing = expected_counts - actual_counts
        raise AssertionError(
            f"{extra.total()} unexpected rows, such as {list(extra)[:3]}; "
            f"{missing.total()} missing rows, such as {list(missing)[:3]}"
        )
    for name in float_columns:
        assert actual[name].to_numpy() == pytest.approx(
            expected[name].to_numpy(), rel=1e-9
        )
    return actual.num_rows
