"""Exact nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is a
tile. Each tile multiplies int8-quantised vectors and uses the quantisation errors to bound the
true inner products. Only pairs that could still be in a query's top k are rescored from the
original vectors. The per-tile results are then merged with heaps. The bounds are guaranteed, so no
neighbour is missed.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import list_array, lengths_to_offsets, span_indices
from threadmill.llm.tasks import ship_library

QUERIES_PER_BLOCK = 4_096
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_MATMUL = 64
QUERIES_PER_MERGE = 64

MAX_INT8_CODE = 127
# Allowance for floating-point rounding error, relative to the product of the two norms.
ROUNDING_TOLERANCE = 1e-9

NEIGHBOUR_LISTS_SCHEMA = "query_id long, vec_id array<long>, score array<double>"


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors as int8 ``codes`` times ``scales``. ``norms`` and ``errors`` are in code units."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise each row to int8. Rows must be finite and non-zero."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * MAX_INT8_CODE
        codes = np.rint(scaled)
        norms, errors = (
            np.linalg.norm(matrix, axis=1) for matrix in (scaled, scaled - codes)
        )
        return cls(codes.astype(np.int8), max_abs / MAX_INT8_CODE, norms, errors)

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise inner products of the original vectors."""
        # BLAS has no integer kernels, but floats represent these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * MAX_INT8_CODE**2 < 1 << 24
            else np.float64
        )
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        error_terms = np.column_stack(
            [self.norms + self.errors, self.errors + ROUNDING_TOLERANCE * self.norms]
        )
        error_bounds = error_terms @ np.stack([other.errors, other.norms])
        scales = np.outer(self.scales, other.scales)
        return (products - error_bounds) * scales, (products + error_bounds) * scales


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    values = block["vector"].combine_chunks().flatten().to_numpy()
    return block["id"].to_numpy(), values.astype(np.float64).reshape(block.num_rows, -1)


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted row indices of the first ``max_copies`` occurrences of each vector."""
    _, inverse, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    first_positions = span_indices(
        lengths_to_offsets(counts)[:-1], np.minimum(counts, max_copies)
    )
    return np.sort(np.argsort(inverse, kind="stable")[first_positions])


def _build_neighbour_lists(
    query_ids: Iterable, ids: Iterable, scores: Iterable, counts: Iterable
) -> pa.Table:
    offsets = lengths_to_offsets(np.fromiter(counts, np.int64))
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": list_array(pa.array(ids, pa.int64()), offsets),
            "score": list_array(pa.array(scores, pa.float64()), offsets),
        }
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield the top ``k`` candidates for each query, with their exact scores."""
    (query_ids, query_vectors), (ids, vectors) = _unpack_block(queries), _unpack_block(
        candidates
    )
    # Ties go to the smaller id, so keep only k copies of a vector, plus one for a self-match.
    eligible = _limit_duplicate_vectors(vectors, k + 1)
    ids = ids[eligible]
    columns = vectors[eligible].T.copy()
    quantised = QuantisedVectors.of(vectors[eligible])
    for start in range(0, len(query_vectors), QUERIES_PER_MATMUL):
        query_slice = slice(start, start + QUERIES_PER_MATMUL)
        lower, upper = QuantisedVectors.of(query_vectors[query_slice]).product_bounds(
            quantised
        )
        is_self_match = query_ids[query_slice, None] == ids
        lower[is_self_match] = -np.inf
        kth = max(0, len(ids) - k)
        threshold = np.partition(lower, kth, axis=1)[:, kth, None]
        query_idx, candidate_idx = np.nonzero((upper >= threshold) & ~is_self_match)
        scores = np.zeros(len(query_idx))
        for left, right in zip(query_vectors[query_slice].T, columns, strict=True):
            scores += left[query_idx] * right[candidate_idx]
        candidate_counts = np.bincount(query_idx, minlength=len(lower))
        counts = np.minimum(candidate_counts, k)
        top_k = np.lexsort((candidate_idx, -scores, query_idx))[
            span_indices(lengths_to_offsets(candidate_counts)[:-1], counts)
        ]
        yield _build_neighbour_lists(
            query_ids[query_slice], ids[candidate_idx[top_k]], scores[top_k], counts
        )


def _merge_neighbour_lists(batches: Iterator[pa.RecordBatch], k: int) -> pa.Table:
    """Merge each query's partial neighbour lists using a heap of at most ``k`` entries."""
    heaps = defaultdict(list)
    for batch in batches:
        for query_id, ids, scores in zip(*batch.to_pydict().values(), strict=True):
            heap = heaps[query_id]
            for vec_id, score in zip(ids, scores, strict=True):
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (score, -vec_id)
                )
    top_k = [entry for heap in heaps.values() for entry in sorted(heap, reverse=True)]
    ids = [-negated_id for _, negated_id in top_k]
    scores = [score for score, _ in top_k]
    return _build_neighbour_lists(list(heaps), ids, scores, map(len, heaps.values()))


def _clean_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    df = df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda v: v != 0)
    )
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id, rank, vec_id, score``.

    Scores are computed in double precision from the original vectors, and ties go to the smaller
    id. A query is compared with every candidate of the same dimension except the one with its own
    id; if there are fewer than ``k``, all are returned. Rows are skipped if the id is null or the
    vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    ship_library(queries.sparkSession)
    num_queries = max(queries.count(), 1)
    num_query_blocks = math.ceil(num_queries / queries_per_block)
    num_candidate_blocks = math.ceil(max(candidates.count(), 1) / candidates_per_block)

    def group_by_tile(df: DataFrame, tile_row: Column, tile_column: Column):
        tile_keys = {
            "tile_row": tile_row,
            "tile_column": tile_column,
            "dimension": F.size("vector"),
        }
        return (
            _clean_vectors(df, key, vector).withColumns(tile_keys).groupBy(*tile_keys)
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        results = (
            _search_tile(left, right, k) if left.num_rows and right.num_rows else []
        )
        return pa.concat_tables([_build_neighbour_lists([], [], [], []), *results])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_neighbour_lists(batches, k).to_batches()

    query_tiles = group_by_tile(
        queries,
        _block("id", num_query_blocks),
        _explode_block_ids(num_candidate_blocks),
    )
    candidate_tiles = group_by_tile(
        candidates,
        _explode_block_ids(num_query_blocks),
        _block("id", num_candidate_blocks),
    )
    partial_lists = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, NEIGHBOUR_LISTS_SCHEMA
    )
    merge_groups = partial_lists.groupBy(
        _block("query_id", math.ceil(num_queries / QUERIES_PER_MERGE))
    )
    entries = F.posexplode(F.arrays_zip("vec_id", "score"))
    ranked = merge_groups.applyInArrow(merge, NEIGHBOUR_LISTS_SCHEMA).select(
        "query_id", entries
    )
    return ranked.selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
