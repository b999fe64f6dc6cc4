"""Joins that handle data skew by salting hot keys.

A viral post, a celebrity or a burst of duplicates would send all its rows to one task. These hot
keys are detected by sampling. Their rows are distributed across salt buckets, and only the matching
rows on the other side are replicated to every bucket. All other keys are joined as usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.session import (
    estimated_bytes,
    get_fixed_partitions,
    is_broadcastable,
    plan_hash,
    get_shuffle_partitions,
    split_by,
)
from threadmill.sources.scratch import materialize, materialize_for_size_estimate

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
REMEMBERED_SAMPLES = 64
VALUES_PER_BLOCK = 1024
FAN_OUT_BYTES = 64 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_key(columns: Sequence[str]) -> dict[str, Column]:
    """Build a null-safe join key from ``columns``. The hash keeps sorting cheap."""
    return {"_key_hash": F.xxhash64(*columns), "_key": F.struct(*columns)}


@dataclass(frozen=True)
class _KeyHashes:
    """Per-row key hashes, compared by query plan and estimated size for use as a cache key."""

    plan: int
    size: int
    rows: DataFrame = field(compare=False)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> _KeyHashes:
        hashes = rows.select(F.xxhash64(*keys).alias("key"))
        return cls(plan_hash(hashes), estimated_bytes(hashes), hashes)


# Cache the sample per table and key: a stale result can cause skew but never loses rows.
@lru_cache(REMEMBERED_SAMPLES)
def _find_hot_key_hashes(hashes: _KeyHashes, lanes: int) -> tuple[int, ...]:
    counts_df = hashes.rows.sample(SAMPLE_FRACTION, seed=0).rollup("key").count()
    counts = dict(counts_df.orderBy(F.desc("count"), "key").take(2 * lanes + 1))
    threshold = max(counts.pop(None, 0) / (2 * lanes), MIN_SAMPLED_ROWS)
    return tuple(key for key, count in counts.items() if count >= threshold)


@dataclass(frozen=True)
class Salt:
    """A table's hot key hashes, salt bucket count (``lanes``) and salt column name (``lane``)."""

    keys: tuple[str, ...]
    hot: tuple[int, ...]
    lanes: int
    lane: str

    @classmethod
    def sampled_from(
        cls, rows: DataFrame, keys: Sequence[str], salt_col: str = "_lane"
    ) -> Salt:
        """Sample ``rows`` for keys that would fill at least half an average shuffle partition.

        There cannot be more than two such keys per partition.
        """
        num_buckets = get_shuffle_partitions(rows.sparkSession)
        return cls(
            tuple(keys),
            _find_hot_key_hashes(_KeyHashes.of(rows, keys), num_buckets),
            num_buckets,
            salt_col,
        )

    @property
    def columns(self) -> list[str]:
        """Extra join key columns: the salt column, or none if there are no hot keys."""
        return [self.lane] if self.hot else []

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket.

        Hashing the partition id helps separate identical rows. Unlike a random number it is stable
        across task retries, so a retry can neither drop nor duplicate a row.
        """
        if not self.hot:
            return rows
        bucket = F.pmod(
            F.hash(F.spark_partition_id(), *rows.columns), F.lit(self.lanes)
        )
        return rows.withColumn(self.lane, F.when(self.is_hot(), bucket).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket used by its key."""
        if not self.hot:
            return rows
        max_bucket = F.when(self.is_hot(), self.lanes - 1).otherwise(0)
        return rows.withColumn(self.lane, F.explode(F.sequence(F.lit(0), max_bucket)))

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(list(self.hot))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
    tasks: float = 0,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Sampling adds a scan of ``rows``,
    so set ``costly`` to materialize them first if they are expensive to compute. ``tasks`` is the
    minimum number of tasks for a shuffle join.
    """
    if is_broadcastable(lookup) or is_broadcastable(rows):
        return rows.join(lookup, list(keys), how)
    if costly:
        rows = materialize(rows)
    salt = Salt.sampled_from(rows, keys)
    join_keys = [*keys, *salt.columns]
    left, right = (
        split_by(side, join_keys, tasks)
        for side in (salt.spread(rows), salt.replicate(lookup))
    )
    return left.join(right, join_keys, how).drop(*salt.columns)


def semi_join(rows: DataFrame, listed: DataFrame, *, costly: bool = False) -> DataFrame:
    """Left semi join ``rows`` on all columns of ``listed``, whose rows must be distinct."""
    return salted_join(rows, listed, listed.columns, "left_semi", costly=costly)


def repartition_for_fan_out(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so that a later fan-out does not run in a single task."""
    num_tasks = min(
        estimated_bytes(rows) // FAN_OUT_BYTES, get_fixed_partitions(rows.sparkSession)
    )
    return (
        rows.repartition(num_tasks, *rows.columns)
        if num_tasks > 1 and is_broadcastable(rows)
        else rows
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized DataFrames that may have hot keys on either side."""
    columns = [
        *keys,
        *(name for name in left.columns + right.columns if name not in keys),
    ]
    smaller, larger = sorted((left, right), key=estimated_bytes)
    if is_broadcastable(smaller):
        return (
            repartition_for_fan_out(larger)
            .join(F.broadcast(smaller), list(keys))
            .select(columns)
        )
    left_salt = Salt.sampled_from(left, keys, "_down")
    right_salt = Salt.sampled_from(right, keys, "_across")
    left, right = right_salt.replicate(left_salt.spread(left)), left_salt.replicate(
        right_salt.spread(right)
    )
    return left.join(right, [*keys, *left_salt.columns, *right_salt.columns]).select(
        columns
    )


def cross_join_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``values``, for results that require the full Cartesian product.

    The values are packed into arrays of bounded size and exploded only after the join.
    """
    values = materialize_for_size_estimate(values)
    num_blocks = max(1, math.ceil(values.count() / VALUES_PER_BLOCK))
    block_id = F.pmod(F.hash(*values.columns), F.lit(num_blocks)).alias("_block")
    value_blocks = values.groupBy(block_id).agg(
        F.collect_list(F.struct(*values.columns)).alias("_values")
    )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    replicated = repartition_for_fan_out(rows).withColumn("_block", all_block_ids)
    return salted_join(replicated, value_blocks, ["_block"]).select(
        *rows.columns, F.inline("_values")
    )
