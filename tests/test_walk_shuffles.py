"""A graph iteration shuffles only a few rows per node, regardless of its in-degree."""

from tests.plans import collect_plan_metric
from tests.support import collect_sorted_rows
from threadmill.operators import graph
from threadmill.session import estimated_bytes, overridden
from threadmill.sources.scratch import materialize


def test_shuffles_one_partial_sum_per_destination_node_and_tile(large, monkeypatch):
    num_nodes = 60
    grid_size = int(large.sparkContext.defaultParallelism**0.5) + 1
    endpoint_exprs = f"id % {num_nodes} AS node", f"id DIV {num_nodes} AS neighbour"
    edges = materialize(large.range(num_nodes**2).selectExpr(*endpoint_exprs))
    values = large.range(num_nodes).selectExpr("id AS node", "id AS value")
    monkeypatch.setattr(
        graph, "TILE_BYTES", estimated_bytes(edges) / (grid_size**2 - 0.5)
    )
    shuffle_conf = {"spark.sql.shuffle.partitions": "50"}
    with overridden(large, shuffle_conf), graph.along_tiles(edges) as send:
        sums = send(values).groupBy("neighbour").sum("value")
        assert collect_plan_metric(sums, "Exchange", "shuffleRecordsWritten") == [
            grid_size * num_nodes,
            num_nodes,
        ]
        assert collect_sorted_rows(sums) == [
            (node, sum(range(num_nodes))) for node in range(num_nodes)
        ]
