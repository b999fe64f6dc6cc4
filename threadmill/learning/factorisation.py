"""Non-negative matrix factorisation for implicit feedback, using alternating least squares.

Each id's normal equations are grouped sums over its ratings. The sums are much wider than a
rating row, so ratings are repartitioned by id before aggregation. Hot keys instead use map-side
partial aggregation, which shuffles one row per key and task. MLlib's ALS would hold all of a hot
key's ratings in one block, and requires 32-bit ids.

See Hu, Koren and Volinsky, "Collaborative filtering for implicit feedback datasets" (2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import Salt, salted_join, union_all
from threadmill.session import is_broadcastable
from threadmill.sources.scratch import ScratchTable


@dataclass(frozen=True)
class ImplicitFactorisation:
    """Fits ``rank`` factors per id, with dot products near 1 for rated pairs and 0 for others.

    The confidence is ``1 + weight`` for rated pairs and 1 for all others. Each id's factors are
    L2-regularised by a positive ``penalty`` times its number of ratings, and are solved with
    ``sweeps`` passes of coordinate descent.
    """

    rank: int = 8
    iterations: int = 6
    penalty: float = 0.1
    sweeps: int = 8

    def __post_init__(self):
        if min(self.rank, self.iterations, self.penalty, self.sweeps) <= 0:
            raise ValueError(f"every setting must be positive, got {self}")

    def fit(
        self, ratings: DataFrame, left_col: str, right_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Fit ``factors`` for both id columns of materialized, distinct pairs with a ``weight``."""
        left_factors = self.stored(
            ratings.select(left_col)
            .distinct()
            .withColumn("factors", self._seed(left_col))
        )
        right_factors = None
        for _ in range(self.iterations):
            stale_tables = filter(None, (left_factors, right_factors))
            right_factors = self.stored(
                self.best_factors(ratings, right_col, left_factors)
            )
            left_factors = self.stored(
                self.best_factors(ratings, left_col, right_factors)
            )
            for table in stale_tables:
                table.discard()
        return left_factors.rows, right_factors.rows

    def stored(self, factors: DataFrame) -> ScratchTable:
        """Materialize the ``factors`` per id and compute their Gram matrix in the same pass."""
        return ScratchTable(factors, gram=self._summed_products("1D"))

    def best_factors(
        self, ratings: DataFrame, id_col: str, fixed_factors: ScratchTable
    ) -> DataFrame:
        """Solve for the ``factors`` per ``id_col``, given ``fixed_factors`` from :meth:`stored`."""
        joined = salted_join(
            ratings, fixed_factors.rows, fixed_factors.rows.drop("factors").columns
        )
        rhs_terms = (
            F.expr(f"sum((1D + weight) * factors[{i}])") for i in range(self.rank)
        )
        aggregations = (
            self._summed_products("weight").alias("own"),
            F.array(*rhs_terms).alias("target"),
            (F.count("*") * self.penalty).alias("ridge"),
        )
        splits = [joined.repartition(id_col)]
        if (
            not is_broadcastable(ratings)
            and (salt := Salt.sampled_from(ratings, [id_col])).hot
        ):
            splits = [
                joined.filter(~salt.is_hot()).repartition(id_col),
                joined.filter(salt.is_hot()),
            ]
        sums = union_all(split.groupBy(id_col).agg(*aggregations) for split in splits)
        gram = F.expr(
            "array({})".format(
                ", ".join(f"{x!r}D" for x in fixed_factors.metrics["gram"])
            )
        )
        equations = sums.withColumn(
            "matrix", F.zip_with("own", gram, lambda a, b: a + b)
        )
        return equations.select(id_col, self._solution().alias("factors"))

    def _seed(self, id_col: str) -> Column:
        """Derive initial factors from the id's hash. The exponent makes a few factors dominate."""
        samples = (
            F.xxhash64(id_col, F.lit(i)) / 2.0**64 + 0.5 for i in range(self.rank)
        )
        return F.array(*(sample**4 for sample in samples)).cast("array<float>")

    def _summed_products(self, weight_expr: str) -> Column:
        """Return the weighted sum of the outer products of ``factors``, in row-major order."""
        index_pairs = map(sorted, product(range(self.rank), repeat=2))
        sums = (
            f"sum({weight_expr} * factors[{i}] * factors[{j}])" for i, j in index_pairs
        )
        return F.expr(f"array({', '.join(sums)})")

    def _solution(self) -> Column:
        """Approximately solve ``(matrix + ridge) x = target`` subject to ``x >= 0``.

        Rounding to single precision nearly eliminates differences due to summation order.
        """
        dot_product = " + ".join(
            f"matrix[i * {self.rank} + {j}] * x[{j}]" for j in range(self.rank)
        )
        step = f"(target[i] - ({dot_product}) - ridge * old) / (matrix[i * {self.rank + 1}] + ridge)"
        coordinates = (
            f"flatten(array_repeat(sequence(0, {self.rank - 1}), {self.sweeps}))"
        )
        update_expr = (
            f"transform(x, (old, j) -> if(j = i, greatest(0D, old + {step}), old))"
        )
        descent_expr = f"aggregate({coordinates}, array_repeat(0D, {self.rank}), (x, i) -> {update_expr})"
        return F.expr(descent_expr).cast("array<float>")
