"""Exact upstream totals for each node of a directed graph, without computing the transitive closure.

Selecting one outgoing edge per node gives a spanning forest, whose subtree sums take a few passes. The remaining
non-tree edges are chords. A node is a cut node (`is_gate`) if no chord enters its subtree from outside or leaves it
from upstream of the node. Its subtree then contains exactly its upstream nodes, so the subtree sum is its total.
In a drainage network most nodes are cut nodes.

The other nodes form independent blocks separated by cut nodes. Within a block, a weight that passes a fork (a node
with multiple outgoing edges) could be double-counted, so each node tracks a bitmap of the forks that reach it. Each
task processes one block and one shard of its forks, and reduces each bitmap to sums immediately.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainfeed.operators.graph import (
    connected_components,
    resolve_paths,
    sum_along_paths,
    build_sum_exprs,
)
from drainfeed.operators.keyed import join_aggregate, union_all
from drainfeed.sources.folders import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORKS_PER_TASK = 16_384

# A task needs less than 1 KB of memory per node and edge in its block.
MAX_BLOCK_ROWS = 1_000_000

# Each chord adds this 95-bit hash at its source and subtracts it at its destination. A subtree's checksum (`stamps`)
# is therefore zero exactly when every chord has both endpoints or neither in the subtree.
_EDGE_HASH_EXPR = "CAST(CAST(xxhash64(src, dst) AS decimal(19)) * 2147483648 + hash(src, dst) AS decimal(38))"


class BlockTooLargeError(RuntimeError):
    """Raised when a block's node and edge count exceeds the per-task limit."""


def _materialize_spanning_forest(
    edges: DataFrame, weights: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Materialize the spanning forest, with each `node`, its `value_columns` and its parent (`next`).

    `stamps` is the sum of the node's signed chord hashes, and `leaving` is the sum for its outgoing chords only.
    """
    candidate_edges = union_all(
        [weights.select("node"), edges.selectExpr("src AS node", "dst AS next")]
    )
    selected_edges = materialize(
        candidate_edges.groupBy("node").agg(F.expr("min(next) AS next"))
    )
    forest = selected_edges.join(resolve_paths(selected_edges), "node").selectExpr(
        "node", "if(node = root, NULL, next) AS next"
    )
    chords = edges.join(
        forest.toDF("src", "dst"), ["src", "dst"], "left_anti"
    ).withColumn("stamp", F.expr(_EDGE_HASH_EXPR))
    chord_endpoints = chords.selectExpr(
        "stack(2, src, stamp, stamp, dst, -stamp, NULL) AS (node, stamps, leaving)"
    )
    grouped_by_node = union_all([weights, forest, chord_endpoints]).groupBy("node")
    return materialize(
        grouped_by_node.agg(
            *build_sum_exprs([*value_columns, "stamps", "leaving"]),
            F.expr("max(next) AS next"),
        )
    )


def compute_upstream_totals(
    edges: DataFrame,
    weights: DataFrame,
    forks_per_task: int = FORKS_PER_TASK,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Sum the value columns of `weights` over each `node` and all its upstream nodes, counting each node once.

    `weights` must have one row for every endpoint of `edges`, which run from `src` to `dst`. No materialized
    result is larger than the graph. Each task holds the edges of one block, and blocks are sharded so that a task
    tracks at most about `forks_per_task` forks. Raises `BlockTooLargeError` if a block has more than
    `max_block_rows` nodes and edges.
    """
    value_columns = weights.drop("node").columns
    edges = materialize(edges.filter("src <> dst").select("src", "dst").distinct())
    forest = _materialize_spanning_forest(edges, weights, value_columns)
    subtree_sums = sum_along_paths(forest.drop("leaving"), [*value_columns, "stamps"])
    nodes = materialize(
        forest.alias("own")
        .join(subtree_sums.alias("subtree"), "node")
        .withColumn(
            "is_gate", F.expr("coalesce(subtree.stamps, 0) = coalesce(leaving, 0)")
        )
        .selectExpr(
            "node",
            "is_gate",
            "leaving IS NOT NULL AS has_chord",
            *[
                f"if(is_gate, subtree.{column}, own.{column}) AS {column}"
                for column in value_columns
            ],
        )
    )

    interior_nodes = nodes.filter("NOT is_gate")
    incoming_edges = materialize(
        edges.selectExpr("src", "dst AS node")
        .join(interior_nodes, "node", "left_semi")
        .join(nodes.withColumnRenamed("node", "src"), "src")
    )
    blocks = connected_components(
        incoming_edges.filter("NOT is_gate").selectExpr("src", "node AS dst")
    )
    # A cut node with one outgoing edge just adds to its successor's weight. One with more joins each block it feeds.
    contributions = union_all(
        [
            interior_nodes.selectExpr("node", "node AS holder", *value_columns),
            incoming_edges.filter("is_gate AND NOT has_chord").selectExpr(
                "node", "node AS holder", *value_columns
            ),
        ]
    )
    block_edges = incoming_edges.filter("has_chord OR NOT is_gate").withColumn(
        "holder", F.expr("if(is_gate, src, NULL)")
    )
    block_rows = materialize(
        union_all(
            [
                contributions.groupBy("node", "holder").agg(
                    *build_sum_exprs(value_columns)
                ),
                block_edges.drop("is_gate"),
            ]
        )
        .join(blocks, "node", "left")
        .selectExpr("* EXCEPT (component)", "coalesce(component, node) AS block")
    )
    block_sizes = block_rows.groupBy("block").agg(
        F.count("*").alias("size"), F.count_if("has_chord").alias("chords")
    )
    if oversized := block_sizes.filter(F.col("size") > max_block_rows).first():
        raise BlockTooLargeError(
            f"the mesh around node {oversized.block} has {oversized.size} nodes and edges, and a task may hold "
            f"{max_block_rows}; give the executors more memory and raise max_block_rows"
        )
    shard_counts = block_sizes.selectExpr(
        "block", f"chords div {2 * forks_per_task} + 1 AS shares"
    )
    sharded_rows = join_aggregate(block_rows, shard_counts, ["block"]).withColumn(
        "share", F.expr("explode(sequence(0, shares - 1))")
    )
    cut_node_totals = nodes.filter("is_gate").select("node", *value_columns)
    partial_totals = sharded_rows.groupBy("block", "share").applyInArrow(
        lambda block: _compute_block_totals(block, value_columns),
        cut_node_totals.schema,
    )
    return cut_node_totals.unionByName(
        partial_totals.groupBy("node").agg(*build_sum_exprs(value_columns))
    )


def _dfs_postorder(
    starts: Iterable[str], adjacency: Mapping[str, list[str]], visited: set[str]
) -> list[str]:
    """Return the unvisited nodes reachable from `starts` in depth-first postorder, adding them to `visited`."""
    postorder, stack = [], [(None, iter(starts))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_node)
            stack.append((next_node, iter(adjacency[next_node])))
    return postorder[:-1]


def _label_strong_components(
    nodes: Sequence[str], edges: Sequence[tuple[str, str]]
) -> dict[str, int]:
    """Map each node to its strongly connected component, numbered in topological order (Kosaraju's algorithm)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
        predecessors[dst].append(src)
    visited: set[str] = set()
    components = (
        _dfs_postorder([node], predecessors, visited)
        for node in _dfs_postorder(nodes, successors, set())[::-1]
    )
    return {
        node: component_id
        for component_id, component in enumerate(filter(None, components))
        for node in component
    }


def _compute_block_totals(block: pa.Table, value_columns: Sequence[str]) -> pa.Table:
    """Compute partial node totals for one shard of a block's forks. Shard 0 also adds weights that pass no fork."""
    block = block.sort_by([("node", "ascending"), ("src", "ascending")])
    shard_index = block["share"][0].as_py()
    shard_count = block["shares"][0].as_py()
    nodes, sources, weight_owners = (
        block[name].to_pylist() for name in ("node", "src", "holder")
    )
    edges = [edge for edge in zip(sources, nodes) if edge[0] is not None]
    row_by_owner = {
        owner: row_index
        for row_index, owner in enumerate(weight_owners)
        if owner is not None
    }
    component_by_node = _label_strong_components(list(row_by_owner), edges)
    component_dag = [set() for _ in range(max(component_by_node.values()) + 1)]
    for src, dst in edges:
        component_dag[component_by_node[src]] |= {component_by_node[dst]} - {
            component_by_node[src]
        }

    cumulative_sums = []
    for column in value_columns:
        node_weights = block[column].take(list(row_by_owner.values())).to_numpy()
        cumulative_sums.append(np.zeros(len(component_dag), node_weights.dtype))
        np.add.at(
            cumulative_sums[-1],
            [component_by_node[owner] for owner in row_by_owner],
            node_weights,
        )
        for component_id, successors in enumerate(component_dag):
            if len(successors) == 1:
                cumulative_sums[-1][min(successors)] += cumulative_sums[-1][
                    component_id
                ]

    is_fork = np.array([len(successors) > 1 for successors in component_dag])
    forks = np.array_split(np.flatnonzero(is_fork), shard_count)[shard_index]
    fork_weights = [sums[forks] for sums in cumulative_sums]
    totals = [
        np.where(is_fork | (shard_index > 0), 0, sums) for sums in cumulative_sums
    ]
    reachability = defaultdict(
        int, {int(fork): 1 << bit for bit, fork in enumerate(forks)}
    )
    for component_id, successors in enumerate(component_dag):
        if bitmap := reachability.pop(component_id, 0):
            packed = np.frombuffer(
                bitmap.to_bytes(len(forks) // 8 + 1, "little"), np.uint8
            )
            bits = np.unpackbits(packed, count=len(forks), bitorder="little")
            for total, weight in zip(totals, fork_weights):
                total[component_id] += np.where(bits, weight, 0).sum()
            for successor in successors:
                reachability[successor] |= bitmap
    unique_nodes = list(dict.fromkeys(nodes))
    component_ids = [component_by_node[node] for node in unique_nodes]
    return pa.table(
        [unique_nodes, *[total[component_ids] for total in totals]],
        names=["node", *value_columns],
    )
