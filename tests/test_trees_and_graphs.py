"""Check tree and graph algorithms against plain Python reference implementations."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, collect_sorted_rows
from threadmill.operators import forest, graph

NUM_NODES = 25


def _find_marked_ancestor(parents, marks, node):
    visited = []
    while node in parents and node not in visited:
        if marks[node] is not None:
            return marks[node], len(visited)
        visited.append(node)
        node = parents[node]
    return None, None


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.integers(0, NUM_NODES + 2),
        min_size=NUM_NODES,
        max_size=NUM_NODES,
    ),
    st.sets(st.integers(0, NUM_NODES), max_size=4),
)
def test_nearest_marks_match_reference_for_arbitrary_parent_links(
    spark, parent_list, marked_nodes
):
    parents = dict(enumerate(parent_list))
    marks = {node: 100 + node if node in marked_nodes else None for node in parents}
    rows = [(node, parent, marks[node]) for node, parent in parents.items()]
    links = make_df(spark, "node long, parent long, mark long", rows)
    result = forest.find_nearest_marks(links, ["mark"])
    assert collect_sorted_rows(result) == [
        (node, *_find_marked_ancestor(parents, marks, node)) for node in parents
    ]


def test_nearest_marks_on_deep_chain_with_two_mark_columns(either_size):
    links = either_size.range(1100).selectExpr(
        "id AS node",
        "id - 1 AS parent",
        "if(id = 0, 5, NULL) AS top",
        "if(id = 64, 6, NULL) AS ban",
    )
    assert collect_sorted_rows(forest.find_nearest_marks(links, ["top", "ban"])) == [
        (node, 5, node, *((6, node - 64) if node >= 64 else (None, None)))
        for node in range(1100)
    ]


def test_cycle_minimum_ignores_smaller_ids_outside_the_cycle(either_size):
    tail = [(node, node + 1) for node in range(10)]
    cycle = [(node, node + 1) for node in range(10, 30)] + [(30, 10)]
    links = make_df(either_size, "node long, parent long", [*tail, *cycle, (40, 40)])
    assert collect_sorted_rows(forest.find_cycle_minimums(links)) == [
        (n, 10) for n in range(31)
    ] + [(40, 40)]


def test_subtree_sizes_of_deep_branching_forest(either_size):
    rng = random.Random(0)
    parents = {
        n: max(n - rng.choice([1, 1, 1, 3]), 0) if n % 90 else None for n in range(200)
    }
    children, descendants, height = (dict.fromkeys(parents, 0) for _ in range(3))
    for node, parent in reversed(parents.items()):
        if parent is not None:
            children[parent] += 1
            descendants[parent] += descendants[node] + 1
            height[parent] = max(height[parent], height[node] + 1)
    sizes = forest.compute_subtree_sizes(
        make_df(either_size, "node long, parent long", parents.items())
    )
    assert collect_sorted_rows(sizes) == [
        (n, children[n], descendants[n], height[n]) for n in parents
    ]


def test_connected_components_of_long_paths_in_random_id_order(spark):
    ids = random.Random(0).sample(range(400), 400)
    paths = [ids[:300], ids[300:398], ids[398:]]
    links = [link for path in paths for link in zip(path, path[1:], strict=False)]
    edges = make_df(
        spark, "node long, neighbour long", links + [link[::-1] for link in links]
    )
    expected = sorted((node, min(path), len(path)) for path in paths for node in path)
    assert collect_sorted_rows(graph.connected_components(edges)) == expected


def test_shortest_paths_longer_than_max_search_layers(spark):
    length = graph.MAX_SEARCH_LAYERS + 4
    cycle = [(node, (node + 1) % length) for node in range(length)]
    edges = make_df(spark, "node long, neighbour long", [*cycle, (0, -1), (-1, 2)])
    paths = graph.shortest_paths(edges, make_df(spark, "origin long", [(0,)]))
    multi_hop_paths = [(0, node, node, -1) for node in range(2, length)]
    assert collect_sorted_rows(paths) == [
        (0, -1, 1, -1),
        (0, 1, 1, 1),
        *multi_hop_paths,
    ]


def test_page_rank_with_salted_hub(large):
    num_spokes = 3000
    edges = large.range(1, num_spokes + 1).selectExpr(
        "0L AS node", "id AS neighbour", "1 AS weight"
    )
    hub_rank = 1 / (num_spokes + 1)
    for _ in range(3):
        hub_rank = (0.15 + 0.85 * (1 - hub_rank)) / (num_spokes + 1)
    ranks = dict(collect_sorted_rows(graph.page_rank(edges, iterations=3)))
    assert ranks[0] == pytest.approx(hub_rank)
    assert ranks[num_spokes] == pytest.approx((1 - hub_rank) / num_spokes)


@pytest.mark.parametrize("node", ["id", "if(id % 3 = 0, 0, id)"], ids=["even", "hub"])
def test_iteration_shuffles_values_but_not_edges(large, capsys, node):
    edges = large.range(9000).selectExpr(f"{node} AS node", "id + 1 AS neighbour")
    with graph.along(edges) as send:
        messages = send(large.range(9000).toDF("node"))
        assert len(messages.collect()) == 9000
        messages.explain()
    edge_plan = (
        capsys.readouterr().out.split("SortMergeJoin")[1].split("InMemoryTableScan")[0]
    )
    assert "Exchange" not in edge_plan and "Sort" not in edge_plan
