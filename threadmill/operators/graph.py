"""Iterative algorithms on the interaction and friendship graphs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.forest import find_nearest_marks
from threadmill.operators.joins import Salt, semi_join, salted_join, union_all
from threadmill.operators.ranking import with_row_number
from threadmill.session import (
    cached,
    run_concurrently,
    estimated_bytes,
    is_broadcastable,
)
from threadmill.sources.scratch import (
    ScratchTable,
    materialize,
    materialize_for_size_estimate,
)

DAMPING = 0.85
STEPS_PER_CHECKPOINT = 5
MAX_SEARCH_LAYERS = 8
WALKS_PER_ROW = 16
TILE_BYTES = 128 << 20

Step = Callable[[DataFrame], DataFrame]


@contextmanager
def along(edges: DataFrame) -> Iterator[Step]:
    """Yield a function that joins rows to the materialized ``edges`` on the source ``node``.

    Unless they can be broadcast, the edges are salted, partitioned and sorted once and then cached.
    Each iteration then shuffles only the values, and high-degree nodes do not cause task skew.
    """
    if is_broadcastable(edges):
        yield lambda rows: rows.join(edges, "node")
        return
    salt = Salt.sampled_from(edges, ["node"])
    join_keys = ["node", *salt.columns]
    with cached(
        salt.spread(edges)
        .repartition(salt.lanes, *join_keys)
        .sortWithinPartitions(join_keys)
    ) as cached_edges:
        yield lambda rows: cached_edges.join(salt.replicate(rows), join_keys).drop(
            *salt.columns
        )


@contextmanager
def along_tiles(edges: DataFrame) -> Iterator[Step]:
    """Like :func:`along`, but for wide, materialized rows that are then summed per ``neighbour``.

    The edges are cached as a square grid of tiles, 2D-partitioned by source and destination. A
    node's incoming edges lie in one strip of tiles, so it needs one partial sum per tile in that
    strip rather than one per edge.
    """
    if is_broadcastable(edges):
        yield lambda rows: rows.join(edges, "node")
        return
    spark = edges.sparkSession
    num_tiles = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(edges) / TILE_BYTES
    )
    grid_size = math.ceil(math.sqrt(num_tiles))
    strip_id = F.pmod(F.xxhash64("neighbour"), F.lit(grid_size))
    with ExitStack() as stack:
        splits = (
            edges.filter(strip_id == n).repartition(grid_size, "node")
            for n in range(grid_size)
        )
        strips = [
            stack.enter_context(cached(split.sortWithinPartitions("node")))
            for split in splits
        ]
        # The planner only knows a cached table's partitioning once the cache is populated.
        run_concurrently(spark, *(strip.count for strip in strips))
        yield lambda rows: union_all(
            strip.join(rows.hint("merge"), "node") for strip in strips
        )


def _iterate(
    state: DataFrame,
    step: Step,
    iterations: int,
    store_every: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically to truncate its lineage."""
    checkpoint = None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % store_every == 0 or iteration == iterations:
            previous = checkpoint
            checkpoint = ScratchTable(state)
            state = checkpoint.rows
            if previous:
                previous.discard()
    return state


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``weight`` with its ``share`` of the node's total outgoing weight."""
    totals = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    joined = salted_join(edges, totals, ["node"])
    return materialize(
        joined.selectExpr("node", "neighbour", "weight / total AS share")
    )


def _with_group_sizes(members: DataFrame, group_col: str) -> DataFrame:
    sizes = materialize_for_size_estimate(
        members.groupBy(group_col).agg(F.count("*").alias("size"))
    )
    return salted_join(members, sizes, [group_col]).select("node", group_col, "size")


def page_rank(edges: DataFrame, iterations: int, damping: float = DAMPING) -> DataFrame:
    """Compute each node's PageRank as ``rank`` from the edges ``(node, neighbour, weight)``.

    Dangling nodes (no outgoing edges) distribute their rank to all nodes, so ranks always sum to 1.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, sends)"
    )
    # Ranks are scaled by the number of nodes and normalized at the end.
    metrics = {"nodes": F.count("*"), "stranded": F.expr("sum(if(sends, 0D, rank))")}
    initial_ranks = endpoints.groupBy("node").agg(
        F.max("sends").alias("sends"), F.lit(1.0).alias("rank")
    )
    state = ScratchTable(initial_ranks, **metrics)
    num_nodes = state.metrics["nodes"]
    with along(_normalize_edge_weights(edges)) as join_edges:
        for _ in range(iterations if num_nodes else 0):
            base_rank = 1 - damping + damping * state.metrics["stranded"] / num_nodes
            contributions = join_edges(state.rows).selectExpr(
                "neighbour AS node", "false", "rank * share"
            )
            ranks = (
                state.rows.selectExpr("node", "sends", "0D AS gain")
                .union(contributions)
                .groupBy("node")
                .agg(
                    F.max("sends").alias("sends"),
                    (F.sum("gain") * damping + base_rank).alias("rank"),
                )
            )
            previous, state = state, ScratchTable(ranks, **metrics)
            previous.discard()
    return state.rows.select("node", (F.col("rank") / max(num_nodes, 1)).alias("rank"))


def personalized_page_rank(
    edges: DataFrame, origins: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Compute the ``closeness`` of nodes reached by a random walk with restart from each ``origin``.

    Walks quickly reach nearly every node, so they are batched into rows with one column per walk.
    Each iteration then traverses an edge once per batch instead of once per walk.
    """
    walks = ScratchTable(with_row_number(origins, [], ["origin"]), origins=F.count("*"))
    batch_size = max(1, min(walks.metrics["origins"], WALKS_PER_ROW))
    slots = walks.rows.selectExpr(
        "origin",
        f"(rank - 1) DIV {batch_size} AS pack",
        f"int((rank - 1) % {batch_size}) AS seat",
    )
    walk_cols = [f"walk_{slot}" for slot in range(batch_size)]
    initial_state = slots.selectExpr(
        "origin AS node",
        "pack",
        *(f"double(seat = {slot}) AS {name}" for slot, name in enumerate(walk_cols)),
    )
    restart = initial_state.withColumn("share", F.lit(1 - damping))
    agg_exprs = [F.expr(f"sum({name} * share) AS {name}") for name in walk_cols]
    with along_tiles(_normalize_edge_weights(materialize(edges))) as join_edges:

        def step(state: DataFrame) -> DataFrame:
            contributions = join_edges(state).select(
                "neighbour", "pack", *walk_cols, F.col("share") * damping
            )
            return restart.union(contributions).groupBy("node", "pack").agg(*agg_exprs)

        batched_scores = _iterate(initial_state, step, iterations, store_every=1)
    exploded_scores = F.posexplode(F.array(walk_cols)).alias("seat", "closeness")
    reached = batched_scores.select("node", "pack", exploded_scores).filter(
        "closeness > 0"
    )
    return salted_join(reached, slots, ["pack", "seat"]).select(
        "origin", "node", "closeness"
    )


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each ``node`` of a symmetric weighted graph with its community ``label`` and ``size``.

    Nodes synchronously adopt the label with the highest total weight among their neighbours.
    Ties go to the smallest label.
    """
    edges = materialize(edges)
    best_label = F.min_by("label", F.struct(-F.col("votes"), "label")).alias("label")
    with along(edges) as join_edges:

        def step(labels: DataFrame) -> DataFrame:
            grouped = join_edges(labels).groupBy(
                F.col("neighbour").alias("node"), "label"
            )
            return (
                grouped.agg(F.sum("weight").alias("votes"))
                .groupBy("node")
                .agg(best_label)
            )

        labels = _iterate(
            edges.selectExpr("node", "node AS label").distinct(), step, iterations
        )
    return _with_group_sizes(labels, "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a symmetric graph with its ``component`` (minimum node id) and ``size``.

    Each node links to its smallest neighbour with a lower id, and the resulting trees are
    contracted. The graph shrinks by at least half every two passes, regardless of path length.
    """
    graph = ScratchTable(edges.select("node", "neighbour"), edges=F.count("*"))
    nodes = graph.rows.selectExpr("node", "bigint(NULL) AS parent")
    merges = []
    while graph.metrics["edges"]:
        parent = F.expr("min(if(neighbour < node, neighbour, NULL))").alias("parent")
        roots = _find_component_roots(graph.rows.groupBy("node").agg(parent))
        merges.append(
            roots.filter("node <> component").selectExpr("node", "component AS parent")
        )
        source_mapped = salted_join(graph.rows, roots, ["node"])
        source_mapped = source_mapped.selectExpr(
            "neighbour AS node", "component AS far"
        )
        contracted = salted_join(source_mapped, roots, ["node"], costly=True).filter(
            "component <> far"
        )
        contracted = contracted.selectExpr(
            "component AS node", "far AS neighbour"
        ).distinct()
        graph = ScratchTable(contracted, edges=F.count("*"))
    links = (
        union_all([nodes, *merges]).groupBy("node").agg(F.min("parent").alias("parent"))
    )
    return _with_group_sizes(_find_component_roots(links), "component")


def _find_component_roots(links: DataFrame) -> DataFrame:
    marked = links.selectExpr("*", "if(parent IS NULL, node, NULL) AS component")
    return find_nearest_marks(marked, ["component"]).select("node", "component")


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each ``origin`` to every other reachable ``node``.

    ``via`` is the smallest first-hop node among the shortest paths. The search is breadth-first:
    only the current frontier is joined to the edges.
    """
    edges = materialize(edges.filter("node <> neighbour").distinct())
    first_hops = semi_join(
        edges, materialize_for_size_estimate(origins.selectExpr("origin AS node"))
    ).selectExpr(
        "node AS origin", "neighbour AS node", "1L AS hops", "neighbour AS via"
    )
    frontier = ScratchTable(first_hops, nodes=F.count("*"))
    layers = [frontier.rows]
    with along(edges) as join_edges:
        while frontier.metrics["nodes"]:
            if len(layers) > MAX_SEARCH_LAYERS:
                layers = [materialize(union_all(layers))]
            reached = (
                join_edges(frontier.rows)
                .filter("neighbour <> origin")
                .groupBy("origin", F.col("neighbour").alias("node"))
                .agg(F.expr("min(hops) + 1").alias("hops"), F.min("via").alias("via"))
                .join(union_all(layers), ["origin", "node"], "left_anti")
            )
            frontier = ScratchTable(reached, nodes=F.count("*"))
            layers.append(frontier.rows)
    return union_all(layers)
