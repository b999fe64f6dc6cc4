"""Distributed union-find over an edge table that never collects a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.sources.scratch import ScratchTable, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    ``edges`` must be materialized and point from a ``node`` to a smaller ``parent``. The result has
    the same schema and no rows for the roots themselves. Each iteration keeps a node's smallest
    parent, unions its other parents with that one and applies path halving. The number of
    iterations is logarithmic in the length of the longest chain.
    """
    previous = None
    while True:
        min_parents = ScratchTable(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents = min_parents.rows.toDF("parent", "above")
        # Both sides are materialized, so adaptive execution can split a skewed parent key.
        joined = edges.join(min_parents.rows, "node").join(
            grandparents, "parent", "left"
        )
        source = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        target = F.nvl("above", "parent")
        updated_edges = joined.select(
            F.greatest(source, target).alias("node"),
            F.least(source, target).alias("parent"),
            F.expr("parent <> least OR above IS NOT NULL").alias("moved"),
        )
        grouped_edges = updated_edges.filter("node <> parent").groupBy("node", "parent")
        current = ScratchTable(
            grouped_edges.agg(F.max("moved").alias("moved")), moved=F.max("moved")
        )
        for stale_table in filter(None, (min_parents, previous)):
            stale_table.discard()
        edges = current.rows.drop("moved")
        previous = current
        if not current.metrics["moved"]:
            return edges


def merged(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a ``find_roots`` result with materialized ``edges`` between its component roots."""
    new_roots = find_roots(edges)
    with_roots = forest.join(new_roots.toDF("parent", "root"), "parent", "left")
    return materialize(
        new_roots.union(with_roots.select("node", F.nvl("root", "parent")))
    )
