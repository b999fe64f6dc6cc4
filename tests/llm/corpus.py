"""Synthetic documents for the corpus tests, and helpers to write them to Parquet."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\n",
    "x",
    "12 345 !?",
    "It's <|endoftext|> they'll  say,\u00a0 'tis\u2003so\n\n  here   ",
    "ÉCOLE École école \u0130 \U0001f600 中文字 \x00 e\u0301",
    "<s> </s> [INST] back\\slash",
    "a" * 3_000,
    "the same words " * 40_000,
]


def random_text(
    rng: random.Random, num_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with edge-case texts, a duplicate, and null and extreme ids."""
    rows = [(9_000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (8_000, "this very row is there twice over")
    return [
        *rows,
        duplicate,
        duplicate,
        (None, "no id at all"),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from rows of ``doc_id, text`` and optionally ``lang, source``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or 0) for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, padded_rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "dotted.name")})


def store(output_dir: Path, **tables: DataFrame) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()
