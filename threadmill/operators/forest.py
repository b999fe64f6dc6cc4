"""Traversals of parent links to any depth in a logarithmic number of joins.

All traversals use pointer jumping: a row that covers its first ``n`` ancestors is joined to the
next ancestor's row and then covers ``2n``. Resolved rows are excluded from later iterations, so a
few deep chains do not cause the whole table to be reprocessed.

All inputs have one row per ``node``, with a nullable ``parent``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import salted_join, union_all
from threadmill.session import is_broadcastable
from threadmill.sources.scratch import ScratchTable, materialize

BROADCAST_JUMPS = 7


def _jump_pointers(
    rows: DataFrame, ancestors: DataFrame, merge_exprs: Sequence[str]
) -> tuple[DataFrame, int]:
    """Merge each row with its ``parent`` row, exposed to ``merge_exprs`` as ``up``.

    Returns the merged rows and the factor by which the covered depth grows. Broadcast joins need
    no shuffle, so several jumps are made at once when ``ancestors`` can be broadcast.
    """
    parents = ancestors.selectExpr("node AS parent", "struct(*) AS up")
    if not is_broadcastable(ancestors):
        return (
            salted_join(rows, parents, ["parent"], "left").selectExpr(*merge_exprs),
            2,
        )
    parents = F.broadcast(parents)
    for _ in range(BROADCAST_JUMPS):
        rows = rows.join(parents, "parent", "left").selectExpr(*merge_exprs)
    return rows, BROADCAST_JUMPS + 1


def find_nearest_marks(links: DataFrame, mark_cols: Sequence[str]) -> DataFrame:
    """Find the nearest non-null value of each of ``mark_cols`` at or above each node.

    Returns ``node``, each mark and ``<mark>_steps``, the distance to it. Both are null if the
    chain ends, references a missing parent or cycles before a value is found. Any other
    columns are passed through.
    """
    other_cols = [name for name in links.columns if name not in ("parent", *mark_cols)]
    unmarked = " OR ".join(f"{mark} IS NULL" for mark in mark_cols)
    still_unmarked = " OR ".join(
        f"coalesce({mark}, up.{mark}) IS NULL" for mark in mark_cols
    )
    init_exprs = [*other_cols, f"if({unmarked}, parent, NULL) AS parent", "1L AS seen"]
    merge_exprs = [
        *other_cols,
        f"if({still_unmarked}, up.parent, NULL) AS parent",
        "seen + up.seen AS seen",
    ]
    for mark in mark_cols:
        init_exprs += [mark, f"if({mark} IS NULL, NULL, 0L) AS {mark}_steps"]
        merge_exprs += [
            f"coalesce({mark}, up.{mark}) AS {mark}",
            f"coalesce({mark}_steps, seen + up.{mark}_steps) AS {mark}_steps",
        ]
    max_distance = F.max(F.greatest(F.lit(0), *(f"{mark}_steps" for mark in mark_cols)))
    payload_cols = [name for name in other_cols if name != "node"]

    rows = materialize(links.selectExpr(*init_exprs))
    ancestors = rows.drop(*payload_cols)
    finished = []
    covered_depth = 1
    checkpoint = None
    while True:
        finished.append(rows.filter("parent IS NULL"))
        active = rows.filter("parent IS NOT NULL")
        if not is_broadcastable(ancestors):
            # Prune ancestors that no active row references; they cannot be referenced again.
            parent_ids = active.selectExpr("parent AS node").distinct()
            previous = checkpoint
            checkpoint = ScratchTable(ancestors.join(parent_ids, "node", "left_semi"))
            ancestors = checkpoint.rows
            if previous:
                previous.discard()
        advanced, depth_factor = _jump_pointers(active, ancestors, merge_exprs)
        step = ScratchTable(advanced, climbing=F.count("parent"), farthest=max_distance)
        rows = step.rows
        covered_depth = covered_depth * depth_factor
        # If a mark lay beyond the covered depth, some node on the path to it would have found it
        # at distance covered_depth - 1.
        if not step.metrics["climbing"] or step.metrics["farthest"] < covered_depth - 1:
            if checkpoint:
                checkpoint.discard()
            return union_all([*finished, rows]).drop("parent", "seen")
        ancestors = ancestors.filter("parent IS NULL").unionByName(
            rows.drop(*payload_cols)
        )


def find_cycle_minimums(links: DataFrame) -> DataFrame:
    """Find the ``lowest`` node of the cycle each node leads to. All nodes must lead to a cycle."""
    paths = ScratchTable(
        links.selectExpr("node", "parent", "node AS lowest"), nodes=F.count("*")
    )
    merge_exprs = ["node", "up.parent AS parent", "least(lowest, up.lowest) AS lowest"]
    rows, covered_depth = paths.rows, 1
    while covered_depth < paths.metrics["nodes"]:
        advanced, depth_factor = _jump_pointers(rows, rows, merge_exprs)
        rows = materialize(advanced)
        covered_depth = covered_depth * depth_factor
    # Every pointer now targets a node on a cycle, and that node's path covers the whole cycle.
    cycle_minimums = rows.selectExpr("node AS parent", "lowest")
    return salted_join(rows.drop("lowest"), cycle_minimums, ["parent"]).select(
        "node", "lowest"
    )


def compute_subtree_sizes(links: DataFrame) -> DataFrame:
    """Compute ``children``, ``descendants`` and ``height`` for each node of an acyclic forest.

    Each node adds its count of nodes fewer than ``n`` levels below it to its ``n``-th ancestor,
    which then covers ``2n`` levels. Each iteration stores at most one row per node, whereas
    enumerating ancestor pairs would be quadratic in the depth.
    """
    init_exprs = ["node", "parent", "0L AS children", "1L AS size", "0L AS height"]
    merge_exprs = [
        "up.parent AS parent",
        "children",
        "size",
        "height",
        "path || array(parent) AS path",
    ]
    rows = materialize(links.selectExpr(*init_exprs))
    finished = []
    covered_depth = 1
    while True:
        finished.append(rows.filter("parent IS NULL"))
        active = rows.filter("parent IS NOT NULL")
        paths = active.withColumn("path", F.array("node"))
        advanced, depth_factor = _jump_pointers(
            paths, active.select("node", "parent"), merge_exprs
        )
        levels = F.col("jumps").cast("long") * covered_depth
        children = (
            F.when(levels == 0, F.col("children")).when(levels == 1, 1).otherwise(0)
        )
        subtree_totals = (
            advanced.select("*", F.posexplode("path").alias("jumps", "node"))
            .filter("node IS NOT NULL")
            .groupBy("node")
            .agg(
                F.max(F.when(levels == 0, F.col("parent"))).alias("parent"),
                F.sum(children).alias("children"),
                F.sum("size").alias("size"),
                F.max(F.col("height") + levels).alias("height"),
            )
        )
        step = ScratchTable(subtree_totals, climbing=F.count("parent"))
        rows = step.rows
        covered_depth = covered_depth * depth_factor
        if not step.metrics["climbing"]:
            break
    return (
        union_all([*finished, rows])
        .groupBy("node")
        .agg(
            F.sum("children").alias("children"),
            (F.sum("size") - 1).alias("descendants"),
            F.max("height").alias("height"),
        )
    )
