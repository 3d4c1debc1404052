"""Connectivity, shortest paths and cycle detection on a directed graph of `src` to `dst` edges.

A drainage network is nearly a forest: all but a few nodes have exactly one successor. Every algorithm
here first contracts those paths by pointer jumping, in a number of iterations logarithmic in the depth,
and runs the general algorithm only on the small remaining graph of branch nodes. Results are exact on
any graph. Each iteration is materialized to shared storage, and only row counts reach the driver.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from drainfeed.operators.keyed import join_aggregate, union_all
from drainfeed.sources.folders import materialize

# Each iteration joins the same table this many times, which quadruples the distance covered.
_JOINS_PER_PASS = 3

# Shortcut edges are built only if their join produces at most this many rows per graph node.
_ROWS_PER_NODE = 16

_HASH_DIGITS = 16


class Forest(NamedTuple):
    """A graph decomposed into trees formed by the outgoing edges of single-successor nodes.

    Attributes:
        nodes: `node`, its successor `next` if it has exactly one, and its out-degree `ways_out`, capped at 2.
        paths: `node`, the `root` of its tree, and the `hops` to it. A root is a sink, a branch node,
            or the smallest node of a cycle with no exit, in which case `hops` is null.
        exits: the `src` to `dst` edges that leave a root, with the `dst_root` and `dst_hops` of their destination.
        size: the number of nodes.
    """

    nodes: DataFrame
    paths: DataFrame
    exits: DataFrame
    size: int


def _materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df`, counting the rows that satisfy `condition` during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.expr(f"count_if({condition}) AS rows"))
    )
    return materialized, observation.get["rows"]


def _count_join_rows(left: DataFrame, right: DataFrame) -> float:
    """Compute the join cardinality of two single-column DataFrames without running the join."""
    tagged_keys = union_all(
        [
            left.toDF("key").selectExpr("key", "1D AS l"),
            right.toDF("key").selectExpr("key", "1D AS r"),
        ]
    )
    return (
        tagged_keys.groupBy("key")
        .agg(F.expr("sum(l) * sum(r) AS rows"))
        .agg(F.sum("rows"))
        .first()[0]
        or 0
    )


def _build_successors(edges: DataFrame) -> DataFrame:
    """Return every edge endpoint in the schema of `Forest.nodes`. Self-loops do not count as successors."""
    endpoints = edges.selectExpr(
        "stack(2, src, nullif(dst, src), dst, NULL) AS (node, next)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("min(next) AS lowest"), F.expr("max(next) AS highest"))
        .selectExpr(
            "node",
            "if(lowest = highest, lowest, NULL) AS next",
            "CASE WHEN lowest IS NULL THEN 0 WHEN lowest = highest THEN 1 ELSE 2 END AS ways_out",
        )
    )


def resolve_paths(pointers: DataFrame) -> DataFrame:
    """Follow `next` from every `node` until it is null, returning rows in the schema of `Forest.paths`.

    Each path tracks its smallest node. When two consecutive segments have the same smallest node, the
    path has traversed a cycle, and that node is the smallest in the cycle.
    """
    paths = pointers.selectExpr(
        "node",
        "coalesce(next, node) AS root",
        "if(next IS NULL, 0L, 1L) AS hops",
        "node AS low",
        "next IS NULL AS done",
    )
    while True:
        jump_table = paths.toDF(
            "root", "root_ahead", "hops_ahead", "low_ahead", "done_ahead"
        )
        active_paths = paths.filter("NOT done")
        for _ in range(_JOINS_PER_PASS):
            active_paths = active_paths.join(jump_table, "root", "left").selectExpr(
                "node",
                "CASE WHEN done THEN root WHEN low = low_ahead AND NOT done_ahead THEN low ELSE root_ahead END AS root",
                "CASE WHEN done THEN hops WHEN low <> low_ahead THEN hops + hops_ahead END AS hops",
                "least(low, low_ahead) AS low",
                "done OR done_ahead OR low = low_ahead AS done",
            )
        paths, active_count = _materialize_and_count(
            active_paths.unionByName(paths.filter("done")), "NOT done"
        )
        if not active_count:
            return paths.select("node", "root", "hops")


def sum_along_paths(pointers: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Sum `value_columns` over each `node` and all nodes upstream of it. The `next` pointers must be acyclic."""
    totals = pointers
    while True:
        active_paths = totals.filter("next IS NOT NULL").selectExpr(
            "*", "array(node) AS visited"
        )
        jump_table = active_paths.selectExpr("node AS next", "next AS beyond")
        for _ in range(_JOINS_PER_PASS):
            active_paths = active_paths.join(jump_table, "next", "left").selectExpr(
                *value_columns,
                "array_append(visited, next) AS visited",
                "beyond AS next",
            )
        contributions = active_paths.selectExpr(
            *value_columns, "next", "posexplode(visited) AS (step, node)"
        ).selectExpr("node", *value_columns, "if(step = 0, next, NULL) AS next")
        summed = (
            contributions.filter("node IS NOT NULL")
            .unionByName(
                totals.filter("next IS NULL").select("node", *value_columns, "next")
            )
            .groupBy("node")
            .agg(F.expr("max(next) AS next"), *build_sum_exprs(value_columns))
        )
        totals, active_count = _materialize_and_count(summed, "next IS NOT NULL")
        if not active_count:
            return totals.drop("next")


def build_sum_exprs(value_columns: Sequence[str]) -> list:
    return [F.expr(f"sum({name}) AS {name}") for name in value_columns]


def split_into_trees(edges: DataFrame) -> Forest:
    nodes, node_count = _materialize_and_count(_build_successors(edges))
    paths = resolve_paths(nodes)
    roots = paths.filter("node = root").selectExpr("node AS src")
    exit_edges = (
        edges.filter("src <> dst")
        .join(roots, "src", "left_semi")
        .select("src", "dst")
        .distinct()
    )
    return Forest(
        nodes,
        paths,
        materialize(exit_edges.join(paths.toDF("dst", "dst_root", "dst_hops"), "dst")),
        node_count,
    )


def _add_hash_prefix(edges: DataFrame) -> DataFrame:
    """Prefix each node ID with its hash, so that ID order is independent of the graph's topology."""
    return edges.selectExpr(
        *[
            f"concat(lpad(hex(xxhash64({endpoint})), {_HASH_DIGITS}, '0'), {endpoint}) AS {endpoint}"
            for endpoint in ("src", "dst")
        ]
    )


def _strip_hash_prefix(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        *[f"substring({name}, {_HASH_DIGITS + 1}) AS {name}" for name in nodes.columns]
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `leader`: the smallest node reachable from it, including itself.

    Each node takes the minimum label of its successors and its current leader. With hash-prefixed IDs,
    that shortcut propagates labels over a geometrically growing distance in each iteration.
    """
    initial_labels = edges.selectExpr(
        "stack(2, src, least(src, dst), dst, dst) AS (node, leader)"
    )
    labels, changed_count = _materialize_and_count(
        initial_labels.groupBy("node").agg(F.expr("min(leader) AS leader"))
    )
    while changed_count:
        augmented_edges = edges.unionByName(
            labels.selectExpr("node AS src", "explode(array(node, leader)) AS dst")
        )
        neighbor_labels = augmented_edges.join(
            labels.selectExpr("node AS dst", "leader"), "dst"
        ).groupBy(F.expr("src AS node"))
        labels, changed_count = _materialize_and_count(
            neighbor_labels.agg(
                F.expr("min(leader) AS leader"),
                F.expr("min(if(src = dst, leader, NULL)) AS earlier"),
            ),
            "leader < earlier",
        )
    return labels.select("node", "leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` with its weakly connected `component`."""
    forest = split_into_trees(edges)
    undirected_edges = forest.exits.selectExpr(
        "stack(2, src, dst_root, dst_root, src) AS (src, dst)"
    )
    labels = _strip_hash_prefix(
        _propagate_min_labels(_add_hash_prefix(undirected_edges))
    ).withColumnRenamed("node", "root")
    return forest.paths.join(labels, "root", "left").selectExpr(
        "node", "coalesce(leader, root) AS component"
    )


def find_nearest_sinks(edges: DataFrame) -> DataFrame:
    """Return every `node` with its nearest `sink` and the `hops` to it, or nulls if none. Ties go to the smallest sink."""
    forest = split_into_trees(edges)
    sinks = forest.nodes.filter("ways_out = 0").selectExpr(
        "node AS root", "struct(0L AS hops, node AS sink) AS best"
    )
    steps = forest.exits.filter("dst_hops IS NOT NULL").selectExpr(
        "src", "dst_root AS root", "dst_hops + 1 AS hops"
    )
    direct_paths = (
        _relax_edges(steps, sinks).groupBy("root").agg(F.expr("min(best) AS best"))
    )
    best, improved_count = _materialize_and_count(
        sinks.unionByName(direct_paths), "best.hops > 0"
    )
    steps = steps.join(sinks, "root", "left_anti")
    for iteration in count(1):
        if not improved_count:
            break
        candidate_paths = union_all(
            [
                _relax_edges(steps, best),
                best.selectExpr("root", "best", "best AS earlier"),
            ]
        )
        best, improved_count = _materialize_and_count(
            candidate_paths.groupBy("root").agg(
                F.expr("min(best) AS best"), F.expr("min(earlier) AS earlier")
            ),
            "best IS DISTINCT FROM earlier",
        )
        if improved_count and iteration % 4 == 0:
            steps = _double_steps_if_sparse(steps, _ROWS_PER_NODE * forest.size)
    sink_paths = forest.paths.join(best, "root", "left")
    return sink_paths.selectExpr(
        "node", "best.sink AS sink", "hops + best.hops AS hops"
    )


def _relax_edges(steps: DataFrame, best: DataFrame) -> DataFrame:
    """Return a candidate path to a sink for each step's source, extending the `best` path from its destination."""
    return steps.join(best, "root").selectExpr(
        "src AS root", "struct(hops + best.hops AS hops, best.sink) AS best"
    )


def _double_steps_if_sparse(steps: DataFrame, max_rows: int) -> DataFrame:
    """Replace `steps` with two-step shortcuts, unless the self-join would exceed `max_rows`.

    Long chains of branch nodes then converge in few iterations, while a dense graph does not grow.
    """
    if _count_join_rows(steps.select("root"), steps.select("src")) > max_rows:
        return steps
    shortcuts = steps.join(
        steps.selectExpr("src AS root", "root AS beyond", "hops AS more"), "root"
    )
    return materialize(
        shortcuts.groupBy("src", F.expr("beyond AS root")).agg(
            F.expr("min(hops + more) AS hops")
        )
    )


def _trim_dead_ends(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop the edges of source and sink nodes, repeating while that removes at least a quarter of the edges."""
    edges, edge_count = _materialize_and_count(edges)
    while edge_count:
        internal_nodes = edges.selectExpr(
            "stack(2, src, 1, dst, 2) AS (node, side)"
        ).groupBy("node")
        internal_nodes = (
            internal_nodes.agg(F.expr("bit_or(side) AS sides"))
            .filter("sides = 3")
            .select("node")
        )
        internal_edges = join_aggregate(
            join_aggregate(edges, internal_nodes.toDF("src"), ["src"], "left_semi"),
            internal_nodes.toDF("dst"),
            ["dst"],
            "left_semi",
        )
        previous_count, (edges, edge_count) = edge_count, _materialize_and_count(
            internal_edges
        )
        if edge_count > 0.75 * previous_count:
            break
    return edges, edge_count


def _find_strong_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative of its strongly connected component as `loop`; singletons may be omitted.

    A node with the same downstream and upstream label is in that label's component. An edge whose endpoints
    have different labels cannot be on a cycle, so it is dropped and the rest is split again. The smallest node
    of each subgraph is its own label in both directions, so each iteration resolves at least one component per subgraph.
    """
    components = [edges.selectExpr("src AS node", "src AS loop").limit(0)]
    while True:
        edges, edge_count = _trim_dead_ends(edges)
        if not edge_count:
            return union_all(components)
        # Process the forward and reversed graphs together so they share iterations.
        combined_labels = _propagate_min_labels(
            edges.selectExpr(
                "stack(2, 'D' || src, 'D' || dst, 'U' || dst, 'U' || src) AS (src, dst)"
            )
        )
        downstream_labels = combined_labels.filter("node LIKE 'D%'").selectExpr(
            "substring(node, 2) AS node", "substring(leader, 2) AS down"
        )
        upstream_labels = combined_labels.filter("node LIKE 'U%'").selectExpr(
            "substring(node, 2) AS node", "substring(leader, 2) AS up"
        )
        labels = downstream_labels.join(upstream_labels, "node")
        components.append(labels.filter("down = up").selectExpr("node", "down AS loop"))
        unresolved = labels.filter("down <> up")
        edges = (
            edges.join(unresolved.withColumnRenamed("node", "src"), "src")
            .join(
                unresolved.withColumnRenamed("node", "dst"),
                ["dst", "down", "up"],
                "left_semi",
            )
            .select("src", "dst")
        )


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return every `node` on a cycle, ignoring self-loops, with a member of its strongly connected component as `loop`."""
    forest = split_into_trees(edges)
    cross_tree_edges = (
        forest.exits.filter("src <> dst_root")
        .selectExpr("src", "dst_root AS dst")
        .distinct()
    )
    components = _strip_hash_prefix(
        _find_strong_components(_add_hash_prefix(cross_tree_edges))
    )
    cycle_entries, entry_count = _materialize_and_count(
        forest.exits.join(components.toDF("src", "src_loop"), "src", "left")
        .join(components.toDF("dst_root", "dst_loop"), "dst_root", "left")
        .filter("coalesce(src_loop, src) = coalesce(dst_loop, dst_root)")
        .selectExpr(
            "dst AS node", "dst_root AS root", "coalesce(src_loop, src) AS loop"
        )
        .distinct()
    )
    if not entry_count:
        return cycle_entries.select("node", "loop")
    # A cycle includes every node from where it enters a tree down to that tree's root.
    trees = join_aggregate(
        forest.paths, cycle_entries.select("root", "loop").distinct(), ["root"], "inner"
    )
    flagged_nodes = (
        trees.join(forest.nodes, "node")
        .join(cycle_entries.selectExpr("node", "1L AS entries"), "node", "left")
        .selectExpr(
            "node",
            "if(node = root, NULL, next) AS next",
            "coalesce(entries, 0L) AS entries",
            "loop",
        )
    )
    flagged_nodes = materialize(flagged_nodes)
    cycle_nodes = sum_along_paths(flagged_nodes.drop("loop"), ["entries"]).filter(
        "entries > 0"
    )
    return flagged_nodes.join(cycle_nodes, "node", "left_semi").select("node", "loop")
