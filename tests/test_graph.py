"""Check the graph algorithms against brute force on topologies not found in a well-formed drainage network."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from drainfeed.operators import graph, upstream
from drainfeed.sources.folders import materialize
from tests.support import assert_same_rows


def chain(length):
    return [(n, n + 1) for n in range(length)]


def make_cycle(size, first=0):
    return [(first + n, first + (n + 1) % size) for n in range(size)]


def make_diamond_chain(count):
    return [
        edge
        for n in range(0, 3 * count, 3)
        for side in (1, 2)
        for edge in ((n, n + side), (n + side, n + 3))
    ]


def braid(levels):
    return [
        (2 * level + a, 2 * level + 2 + b)
        for level in range(levels)
        for a in (0, 1)
        for b in (0, 1)
    ]


def make_random_graph(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def make_drainage_network(num_nodes, num_cross_links, seed):
    """Return the edges of a deep tree plus a few random cross links in any direction."""
    rng = random.Random(seed)
    return [
        (n, rng.randrange(max(0, n - 6), n)) for n in range(1, num_nodes)
    ] + make_random_graph(num_nodes, num_cross_links, seed)


def side_by_side(*subgraphs):
    """Return the disjoint union of the subgraphs, with random node IDs unrelated to the topology."""
    rng = random.Random(0)
    node_ids = defaultdict(lambda: f"{rng.randrange(10**9)}")
    return [
        (node_ids[i, src], node_ids[i, dst])
        for i, subgraph in enumerate(subgraphs)
        for src, dst in subgraph
    ]


GRAPHS = {
    "small shapes": side_by_side(
        [(0, 0)],
        [(0, 1), (0, 1), (1, 1)],
        *[
            make_cycle(size) + [(size, 0), (size + 1, size)]
            for size in (2, 3, 4, 5, 16, 17)
        ],
        make_cycle(5) + make_cycle(4, first=10) + [(2, 11)],
        make_cycle(5) + make_cycle(4, first=10) + [(2, 11), (13, 0), (12, 20)],
        [(n, 0) for n in range(1, 60)] + [(0, n) for n in range(60, 120)],
        [(0, 1), (0, 2)],
        make_diamond_chain(5),
    ),
    "tangles": side_by_side(
        *[
            make_random_graph(30, num_edges, seed)
            for seed in range(8)
            for num_edges in (25, 35, 50, 90)
        ]
    ),
    "trees with cross links": side_by_side(
        *[make_drainage_network(50, seed % 8, seed) for seed in range(80)]
    ),
    "braid": side_by_side(braid(40)),
}


def compute_distances(edges):
    """Return the hop count from every node to each node reachable from it, using breadth-first search."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for successor in successors[node] - hops.keys():
                hops[successor] = hops[node] + 1
                queue.append(successor)
        distances[start] = hops
    return distances


def create_df(spark, rows, columns=("src", "dst")):
    return materialize(spark.createDataFrame(pd.DataFrame(rows, columns=columns)))


def groups(df):
    members = defaultdict(set)
    for node, label in df.collect():
        members[label].add(node)
    return {frozenset(group) for group in members.values()}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture(autouse=True)
def passes(monkeypatch):
    """Record the DataFrame materialized by each pass, and fail if an algorithm does not converge."""
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        assert len(materialized_dfs) < 150
        return materialized_dfs[-1]

    monkeypatch.setattr(graph, "materialize", materialize_and_record)
    monkeypatch.setattr(upstream, "materialize", materialize_and_record)
    return materialized_dfs


def test_connected_components(spark, edges):
    expected = {
        frozenset(reachable)
        for reachable in compute_distances(
            edges + [(dst, src) for src, dst in edges]
        ).values()
    }
    assert groups(graph.connected_components(create_df(spark, edges))) == expected


def test_nearest_sinks(spark, edges):
    distances = compute_distances(edges)
    expected = [
        (
            node,
            *reversed(
                min(
                    ((n, dst) for dst, n in hops.items() if len(distances[dst]) == 1),
                    default=(None, None),
                )
            ),
        )
        for node, hops in distances.items()
    ]
    assert_same_rows(graph.find_nearest_sinks(create_df(spark, edges)), expected)


def test_cycle_members(spark, edges):
    distances = compute_distances(edges)
    sccs = {
        frozenset(other for other in hops if node in distances[other])
        for node, hops in distances.items()
    }
    assert groups(graph.find_cycle_members(create_df(spark, edges))) == {
        scc for scc in sccs if len(scc) > 1
    }


def assert_upstream_totals(spark, edges, **options):
    distances = compute_distances(edges)
    expected = defaultdict(int)
    for node, hops in distances.items():
        for downstream_node in hops:
            expected[downstream_node] += int(node)
    weights_df = create_df(
        spark, [(node, int(node)) for node in distances], ("node", "weight")
    )
    assert_same_rows(
        upstream.compute_upstream_totals(
            create_df(spark, edges), weights_df, **options
        ),
        expected.items(),
    )


def test_block_exceeding_max_rows_raises(spark):
    with pytest.raises(upstream.BlockTooLargeError, match="a task may hold 1;"):
        assert_upstream_totals(
            spark, side_by_side(make_diamond_chain(2)), max_block_rows=1
        )


def test_upstream_totals(spark, edges):
    assert_upstream_totals(spark, edges)


def test_long_diamond_chains_and_large_cycles_with_forks_split_across_tasks(spark):
    subgraphs = (
        make_diamond_chain(30),
        make_diamond_chain(30) + [(90, 3), (45, 100)],
        braid(20),
        make_random_graph(80, 110, seed=1),
    )
    assert_upstream_totals(spark, side_by_side(*subgraphs), forks_per_task=3)


def test_diamond_chain_is_split_into_blocks_where_branches_merge(spark, passes):
    assert_upstream_totals(spark, side_by_side(make_diamond_chain(100)))
    assert passes[-1].groupBy("block").count().selectExpr("max(count)").first()[0] == 2


def test_grid_graph_intermediate_results_do_not_exceed_input_size(spark, passes):
    cells = [(row, column) for row in range(100) for column in range(100)]
    grid_edges = [
        ((r, c), dst)
        for r, c in cells
        for dst in ((r + 1, c), (r, c + 1))
        if max(dst) < 100
    ]
    edges_df = create_df(spark, [(str(src), str(dst)) for src, dst in grid_edges])
    cell_weights = np.random.default_rng(0).integers(0, 1000, (100, 100))
    weights_df = create_df(
        spark, [(str(cell), cell_weights[cell]) for cell in cells], ("node", "weight")
    )
    prefix_sums = cell_weights.cumsum(axis=0).cumsum(axis=1)
    totals_df = upstream.compute_upstream_totals(
        edges_df, weights_df, forks_per_task=2500
    )
    assert_same_rows(totals_df, [(str(cell), int(prefix_sums[cell])) for cell in cells])
    assert max(df.count() for df in passes) <= len(cells) + len(grid_edges)


def test_pass_count_is_logarithmic_in_graph_depth(spark, passes):
    sinks_df = graph.find_nearest_sinks(
        create_df(spark, side_by_side(chain(4000), braid(500)))
    )
    assert sinks_df.selectExpr("max(hops)").first()[0] == 4000
    assert len(passes) < 50
