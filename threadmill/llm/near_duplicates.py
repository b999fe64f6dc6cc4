"""Near-duplicate document detection with SuperMinHash and locality-sensitive hashing (LSH).

1. A single scan computes each text's shingle set fingerprint and LSH band keys. Documents with
   identical sets are deduplicated, with the smallest id as their representative.
2. The smallest id in each LSH bucket is its pivot. All documents that share a bucket with a pivot
   form its candidate cluster, so a document is in few clusters, however many bands it shares.
3. Clusters are partitioned into blocks of bounded size. A task compares a block's full sets
   exactly, merges matches with union-find, and emits one edge per merged document, not per pair.
4. In multi-block clusters, the *strays* (members outside the largest component) are then compared
   with all other members, block by block, so every pair that shares a bucket is either compared or
   already connected. A large cluster of near-duplicates has few strays. A cluster that only shares
   a passage has many, but is first pruned with an exact bound: an edge requires enough shingles
   that also occur in another component.

Skewed buckets are salted. Every other join is against a materialized table, which lets adaptive
query execution split skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    binary_array,
    chunks,
    list_array,
    mix64,
    lengths_to_offsets,
    struct_array,
)
from threadmill.llm.frames import materialize_ids, unique_column_name
from threadmill.llm.shingles import ShingleSets
from threadmill.llm.tasks import with_kernel_columns
from threadmill.llm.union_find import merged, find_roots
from threadmill.operators.joins import semi_join, salted_join
from threadmill.sources.scratch import ScratchTable, materialize

SIGNATURE_SLOTS = 192
MISS_CHANCE = 1e-6
BLOCK_BYTES = 4 << 20
# Per-row overhead added to a document's size, which also caps the number of documents per block.
ROW_BYTES = 1024
# Up to this many stray blocks, comparing them directly is cheaper than pruning them first.
FEW_BLOCKS = 4

SKETCH = "n_shingles long, fingerprint binary, buckets array<long>"
TILE = ["pivot", "row_block", "column_block"]

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``shingle_words``-word shingles meet a Jaccard ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                "the threshold must be in (0, 1] and a shingle needs a word"
            )

    @property
    def band_slots(self) -> int:
        """The widest band whose false negative rate at the threshold is at most ``MISS_CHANCE``."""
        widths = range(1, SIGNATURE_SLOTS + 1)
        miss_rates = {
            n: (1 - self.threshold**n) ** (SIGNATURE_SLOTS // n) for n in widths
        }
        return max((n for n in widths if miss_rates[n] <= MISS_CHANCE), default=1)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the size, fingerprint and LSH buckets of each text's shingle set."""
        sets = ShingleSets.of(texts, self.shingle_words)
        band_width = self.band_slots
        num_bands = SIGNATURE_SLOTS // band_width
        row_offsets = np.arange(len(texts) + 1)
        slot_hashes = mix64(
            sets.signatures(num_bands * band_width)
            + np.arange(num_bands * band_width, dtype=np.uint64)
        )
        buckets = slot_hashes.reshape(-1, band_width).sum(axis=1).view(np.int64)
        return struct_array(
            n_shingles=sets.sizes,
            fingerprint=binary_array(
                np.ascontiguousarray(sets.fingerprints()), 16 * row_offsets
            ),
            buckets=list_array(buckets, num_bands * row_offsets),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text."""
        sets = ShingleSets.of(texts, self.shingle_words)
        return struct_array(
            shingles=list_array(
                sets.hashes.view(np.int64), lengths_to_offsets(sets.sizes)
            )
        )

    def suffices(self, shared: Counts, union: Counts) -> Counts:
        """Check whether ``shared / union`` meets the threshold, using exact integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return shared * denominator >= union * numerator

    def unite(
        self, texts: pa.Array, component_ids: np.ndarray, num_leading: int
    ) -> np.ndarray:
        """Merge components by matching the first ``num_leading`` texts against all texts.

        Returns each text's new component id, which is the smallest of the merged ids.
        """
        chunk_sets = [
            ShingleSets.of(chunk, self.shingle_words) for chunk in chunks(texts)
        ]
        sets = ShingleSets(
            *map(np.concatenate, zip(*((s.hashes, s.sizes) for s in chunk_sets)))
        )
        unique_ids, inverse = np.unique(component_ids, return_inverse=True)
        roots = np.arange(len(unique_ids))
        for i, shared in enumerate(sets.intersections(num_leading)):
            is_match = self.suffices(shared, sets.sizes[i] + sets.sizes - shared)
            merge_mask = np.zeros(len(unique_ids), bool)
            merge_mask[roots[inverse[is_match]]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
            if not roots.any():
                break
        return unique_ids[roots[inverse]]

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between components. Input must be sorted by tile, ``leading`` rows first."""
        for _, tile_batches in groupby(_split_batches_by_tile(batches), itemgetter(0)):
            tile = pa.concat_batches([batch for _, batch in tile_batches])
            component_ids = tile["group"].to_numpy()
            parents = self.unite(
                tile["text"], component_ids, tile["leading"].true_count
            )
            _, first_rows = np.unique(component_ids, return_index=True)
            if len(
                merged_rows := first_rows[
                    parents[first_rows] != component_ids[first_rows]
                ]
            ):
                yield pa.record_batch(
                    {"node": component_ids[merged_rows], "parent": parents[merged_rows]}
                )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches at tile boundaries, yielding each slice with its tile key."""
    for batch in filter(len, batches):
        tile_keys = np.column_stack([batch[name].to_numpy() for name in TILE])
        boundaries = np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tile_keys[start].tolist(), batch[start:end]


def _build_candidate_clusters(sketches: DataFrame) -> DataFrame:
    """Return the ``id`` and ``weight`` of each cluster member by ``pivot``, including the pivot."""
    banded = sketches.select("id", "weight", F.explode("buckets").alias("bucket"))
    id_ranges = banded.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    shared_buckets = materialize(id_ranges.filter("pivot < last").drop("last"))
    members = salted_join(banded, shared_buckets, ["bucket"])
    return materialize(
        members.groupBy("pivot", "id").agg(F.max("weight").alias("weight"))
    )


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(blocks))


def _assign_cluster_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one of its cluster's ``blocks``, replicating the pivot to all."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_blocks = F.when(F.col("id") == F.col("pivot"), all_blocks).otherwise(
        F.array(_block("blocks"))
    )
    return members.withColumn("row_block", F.explode(assigned_blocks)).selectExpr(
        "pivot",
        "row_block",
        "row_block AS column_block",
        "id",
        "id AS group",
        "true AS leading",
    )


def _with_components(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Add each member's current component as ``group`` and merge clusters with connected pivots."""
    for node_col, root_col in (("pivot", "pivot"), ("id", "group")):
        members = members.join(forest.toDF(node_col, "parent"), node_col, "left")
        members = members.withColumn(root_col, F.nvl("parent", node_col)).drop("parent")
    return materialize(members.select("pivot", "id", "group", "weight").distinct())


def _plan_block_layouts(members: DataFrame, block_bytes: int) -> ScratchTable:
    """Compute the ``largest`` component and the block counts of each cluster that has strays."""
    weights = members.groupBy("pivot", "group").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("pivot").agg(
        F.max_by("group", F.struct("weight", "group")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("stray_blocks"),
        F.ceil(F.max("weight") / block_bytes).alias("main_blocks"),
    )
    return ScratchTable(
        layouts.filter("stray_blocks > 0"), most=F.zeroifnull(F.max("stray_blocks"))
    )


def _join_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Join each member to its text on ``id``."""
    member_texts = texts.join(
        materialize_ids(members.select("id").distinct()), "id", "left_semi"
    )
    distinct_texts = member_texts.filter(F.col("text").rlike(r"\S")).distinct()
    return distinct_texts.join(members.hint("shuffle_hash"), "id")


def _filter_cross_component_candidates(
    texts: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the ``members`` that share enough shingles with other components to possibly match."""
    member_texts = _join_texts(
        texts, materialize(members.select("id", "group").distinct())
    )
    sets = with_kernel_columns(
        member_texts, F.col("text"), similarity.shingles, "shingles array<long>"
    )
    doc_shingles = materialize(sets.drop("text")).selectExpr(
        "id", "group", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    shared_shingles = semi_join(
        doc_shingles, materialize(shingle_flags.filter("several").select("shingle"))
    )
    counts = shared_shingles.groupBy("id", "size").count()
    candidates = materialize(
        counts.filter(similarity.suffices(F.col("count"), F.col("size")))
    )
    return materialize(members.join(candidates, "id", "left_semi"))


def _outer_tiles(members_with_layout: DataFrame) -> DataFrame:
    """Assign members to tiles covering all pairs in a cluster, except within its largest component.

    Stray blocks are numbered first, followed by those of the largest component. Each stray block
    is the ``leading`` side of one tile with itself and one with every later block.
    """
    main_block = F.col("stray_blocks") + _block("main_blocks")
    own_block = F.when(F.col("group") == F.col("largest"), main_block).otherwise(
        _block("stray_blocks")
    )
    paired_blocks = F.expr(
        "sequence(0, stray_blocks + if(group = largest, 0, main_blocks) - 1)"
    )
    return members_with_layout.select(
        "*", own_block.alias("own"), F.explode(paired_blocks).alias("other")
    ).selectExpr(
        *(
            "pivot",
            "least(own, other) AS row_block",
            "greatest(own, other) AS column_block",
        ),
        *("id", "group", "own <= other AS leading"),
    )


def _verify_edges(
    texts: DataFrame, tile_assignments: DataFrame, similarity: Similarity
) -> ScratchTable:
    """Join texts to their ``tile_assignments`` and materialize the edges verified in each tile."""
    tiles = _join_texts(texts, tile_assignments).drop("id").repartition(*TILE)
    sorted_tiles = tiles.sortWithinPartitions(*TILE, F.desc("leading"))
    edges = sorted_tiles.mapInArrow(similarity.links, "node long, parent long")
    return ScratchTable(edges, links=F.count("*"))


def _find_connected_components(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return each non-root ``node`` with the smallest id in its component as ``parent``.

    ``sketches`` must already be deduplicated to one id per shingle set.
    """
    members = _build_candidate_clusters(sketches)
    num_blocks = F.ceil(
        F.sum(F.when(F.col("id") != F.col("pivot"), F.col("weight"))) / block_bytes
    )
    cluster_sizes = members.groupBy("pivot").agg(num_blocks.alias("blocks"))
    large_clusters = ScratchTable(
        cluster_sizes.filter("blocks > 1"), circles=F.count("*")
    )
    members = members.join(large_clusters.rows, "pivot", "left").fillna({"blocks": 1})
    forest = find_roots(
        _verify_edges(texts, _assign_cluster_tiles(members), similarity).rows
    )
    if not large_clusters.metrics["circles"]:
        return forest
    members = _with_components(members.filter("blocks > 1"), forest)
    layouts = _plan_block_layouts(members, block_bytes)
    if layouts.metrics["most"] > FEW_BLOCKS:
        members = _filter_cross_component_candidates(texts, members, similarity)
        layouts = _plan_block_layouts(members, block_bytes)
    if not layouts.metrics["most"]:
        return forest
    extra_edges = _verify_edges(
        texts, _outer_tiles(members.join(layouts.rows, "pivot")), similarity
    )
    return merged(forest, extra_edges.rows) if extra_edges.metrics["links"] else forest


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest id in the document's connected component, and that document is
    kept. Texts are split on ASCII whitespace, with A-Z lowercased; a text with too few words forms
    a single shingle. Every match is verified on the full sets of shingle hashes, and the threshold
    is inclusive. A task holds about two blocks of ``block_bytes`` in memory.

    Null or blank texts have no shingles and never match. Rows with a null id never match either,
    and are kept with a null component. An id shared by rows with different shingles is ambiguous,
    so those rows are all kept unmatched. Each input row yields one output row, and duplicate rows
    yield identical results. Long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select(F.col(doc_id).cast("long"), text).toDF("id", "text")
    sketched = with_kernel_columns(texts, F.col("text"), similarity.sketch, SKETCH)
    weight = F.octet_length("text").cast("long") + ROW_BYTES
    sketches = materialize(sketched.withColumn("weight", weight).drop("text"))

    is_matchable = F.expr("id IS NOT NULL AND n_shingles > 0")
    has_conflict = F.expr(
        "min(xxhash64(fingerprint)) < max(xxhash64(fingerprint)) AS contested"
    )
    ambiguous_ids = (
        sketches.filter(is_matchable)
        .groupBy("id")
        .agg(has_conflict)
        .filter("contested")
    )
    ambiguous_ids = ScratchTable(ambiguous_ids, ids=F.count("*"))
    if ambiguous_ids.metrics["ids"]:
        sketches = materialize(sketches.join(ambiguous_ids.rows, "id", "left"))
        is_matchable &= F.isnull("contested")
    id_range = F.min("id").alias("original"), F.max("id").alias("last")
    duplicate_sets = (
        sketches.filter(is_matchable)
        .groupBy("fingerprint")
        .agg(*id_range)
        .filter("original < last")
    )
    doc_nodes = sketches.join(
        materialize(duplicate_sets.drop("last")), "fingerprint", "left"
    )
    doc_nodes = doc_nodes.withColumn(
        "node", F.when(is_matchable, F.nvl("original", "id"))
    )
    doc_nodes = materialize(doc_nodes.drop("fingerprint", "original"))

    forest = _find_connected_components(
        texts, doc_nodes.filter("id = node"), similarity, block_bytes
    )
    doc_parents = doc_nodes.select("id", "n_shingles", "node").join(
        forest, "node", "left"
    )
    component = F.coalesce("parent", "node", "id")
    return doc_parents.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` keeps, with all their columns.

    Rows that share a kept id are deduplicated by text.
    """
    join_key = unique_column_name(docs)
    keep_flags = group_near_duplicates(docs, similarity, text, doc_id).select(
        doc_id, "kept"
    )
    id_stats = keep_flags.toDF("id", "kept").filter("id IS NOT NULL").groupBy("id")
    id_stats = id_stats.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    duplicate_ids = ScratchTable(
        id_stats.filter("NOT kept OR rows > 1"), repeated=F.max("kept")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            materialize_ids(ids.select("id").toDF(join_key)),
            F.col(doc_id) == F.col(join_key),
            how,
        )

    unique_docs = filter_by_ids(duplicate_ids.rows, "left_anti")
    if not duplicate_ids.metrics["repeated"]:
        return unique_docs
    repeated_docs = filter_by_ids(duplicate_ids.rows.filter("kept"), "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates([doc_id, text]))
