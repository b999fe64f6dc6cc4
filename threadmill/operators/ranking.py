"""Skew-tolerant rankings and running aggregates that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.joins import SAMPLE_FRACTION, many_to_many_join, salted_join
from threadmill.session import is_broadcastable
from threadmill.sources.scratch import ScratchTable, materialize_for_size_estimate

Order = Sequence[Column | str]

FIRST_TIER_SIZE = 16
# Quantiles used as bucket boundaries, spaced geometrically so the lowest buckets are the narrowest.
RANGE_FRACTIONS = [0.7**n for n in range(1, 26)]


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate of ``values`` within each group.

    Rows are evenly range-partitioned, so a hot key spans many partitions. Each partition is
    aggregated independently, then merged with the group's aggregate over the preceding partitions.
    """
    rows = rows.withColumns(dict(values))
    window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if keys and is_broadcastable(rows):
        window = window.partitionBy(*keys)
        return rows.withColumns({name: aggregate(name).over(window) for name in values})

    partitioned = rows.repartitionByRange(*keys, *order)
    helper_cols = {"_slice": F.spark_partition_id()}
    if not keys:
        keys, helper_cols["_group"] = ["_group"], F.lit(0)
    scratch = ScratchTable(
        partitioned.withColumns(helper_cols), slices=F.max("_slice") + 1
    )
    staged = scratch.rows
    partition_keys = [*keys, "_slice"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        staged.groupBy(*partition_keys)
        .agg(*(aggregate(name).alias(name) for name in values))
        .select(
            *partition_keys,
            F.count("*").over(preceding).alias("_earlier_slices"),
            F.struct(
                *(aggregate(name).over(preceding).alias(name) for name in values)
            ).alias("_in"),
        )
        .filter("_earlier_slices > 0")
    )
    window = window.partitionBy(*partition_keys)
    merged = {
        name: merge(aggregate(name).over(window), F.col("_in")[name]) for name in values
    }
    repartitioned = staged.repartitionById(scratch.metrics["slices"] or 1, "_slice")
    # Broadcast at most one row per partition: only its first group can start in an earlier one.
    joined = repartitioned.join(F.broadcast(prefix_aggs), partition_keys, "left")
    return joined.withColumns(merged).select(rows.columns)


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add the running sum of each of ``values``. ``order`` must be unique within a group."""
    return _running_aggregate(
        rows,
        keys,
        order,
        values,
        F.sum,
        lambda local, prefix: local + F.zeroifnull(prefix),
    )


def running_min(
    rows: DataFrame, keys: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add the running minimum of each of ``values``, ignoring nulls."""
    return _running_aggregate(rows, keys, order, values, F.min, F.least)


def running_max(
    rows: DataFrame, keys: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add the running maximum of each of ``values``, ignoring nulls."""
    return _running_aggregate(rows, keys, order, values, F.max, F.greatest)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return running_sums(rows, keys, order, **{name: F.lit(1)})


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to the window group limit threshold, Spark prunes each group before the shuffle.
    Larger values fall back to range-partitioned row numbering.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(rows, keys, order).filter(F.col("rank") <= k)
    if not keys:
        return with_row_number(rows.orderBy(*order).limit(k), keys, order)
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def prefilter_top_k(
    rows: DataFrame, keys: Sequence[str], column: str, k: int
) -> DataFrame:
    """Return a superset of the ``k`` rows per group with the smallest values in ``column``.

    This avoids a full sort in :func:`top_k`. ``rows`` must be materialized and have no nulls.
    Bucket boundaries come from a sample; exact counts determine how many buckets each group needs.
    """
    if is_broadcastable(rows):
        return rows
    sample = rows.sample(SAMPLE_FRACTION, seed=0)
    bounds = (
        sample.select(F.percentile_approx(column, RANGE_FRACTIONS)).first()[0] or []
    )
    bucket_id = sum(
        ((F.col(column) > bound).cast("int") for bound in set(bounds)), F.lit(0)
    )
    bucketed = rows.withColumn("_range", bucket_id)
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    cutoffs = (
        bucketed.groupBy(*keys, "_range")
        .count()
        .withColumn("_below", running_count - F.col("count"))
        .filter(F.col("_below") < k)
        .groupBy(*keys)
        .agg(F.max("_range").alias("_last"))
    )
    return (
        salted_join(bucketed, materialize_for_size_estimate(cutoffs), keys)
        .filter("_range <= _last")
        .select(rows.columns)
    )


def top_k_per_bit(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, mask_col: str
) -> DataFrame:
    """Compute up to 64 top-k rankings in one sort, one per bit of the long column ``mask_col``.

    A set bit enters the row in that ranking, and stays set if the row is in its group's top ``k``.
    Rows with no bits left are dropped. All rankings are counted at once by a bit-sliced counter,
    with one running XOR per binary digit, initialized to overflow on the ``k``-th row. ``order``
    must be unique within a group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_digits = (k - 1).bit_length()
    start = 2**num_digits - k
    counted = rows.withColumn("_carry", F.col(mask_col))
    for i in range(num_digits):
        digit = F.zeroifnull(F.bit_xor("_carry").over(preceding)).bitwiseXOR(
            -(start >> i & 1)
        )
        counted = counted.withColumn("_carry", digit.bitwiseAND(F.col("_carry")))
    within_limit = F.bitwise_not(F.zeroifnull(F.bit_or("_carry").over(preceding)))
    masked = counted.withColumn(mask_col, within_limit.bitwiseAND(F.col(mask_col)))
    return masked.filter(F.col(mask_col) != 0).drop("_carry")


def join_top_ranked(
    queries: DataFrame, ranked: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each query row to the rows of its group whose ``rank`` is at most its ``depth``.

    Ranks are joined in tiers that double in size, so one query with a large depth does not
    increase the join fan-out of the others.
    """

    def get_tier(column: str) -> Column:
        return F.ceil(F.log2(F.greatest(F.col(column) / FIRST_TIER_SIZE, F.lit(1))))

    left = queries.withColumn(
        "_tier", F.explode(F.sequence(F.lit(0), get_tier("depth")))
    )
    right = materialize_for_size_estimate(ranked).withColumn("_tier", get_tier("rank"))
    joined = many_to_many_join(left, right, [*keys, "_tier"])
    return joined.filter("rank <= depth").drop("_tier", "rank", "depth")
