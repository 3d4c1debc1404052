"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The upper levels of the trees are fitted on a bounded sample. If the sample is too small for the table, passes over
all vectors split the leaves further. Every vector is assigned to one leaf per tree. A query traverses all trees
using a single priority queue, nearest leaves first. Queries and vectors are then cogrouped by branch (a few
neighbouring leaves) in blocks of bounded size, where the candidates are scored exactly.

The number of trees and the number of leaves probed per query are tuned against a brute-force search on a sample of
the queries, to reach the target recall at the lowest cost.
"""

import copy
import heapq
import logging
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from drainfeed.llm.batches import ddl_to_arrow_schema
from drainfeed.llm.frames import collect_bounded_sample
from drainfeed.sources.folders import materialize
from drainfeed.sources.tables import create_empty_df

log = logging.getLogger(__name__)

OUTPUT_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}

# The target sample size is the larger of a fixed minimum and a per-leaf quota.
_LEAST_SAMPLE_ROWS = 16_384
_SAMPLE_ROWS_PER_LEAF = 8

# Fixed-point scale for summing projections, so that their mean does not depend on summation order.
_HEIGHT_STEPS = 1 << 20

# Minimum number of branches per tree, so that even a small table is distributed across tasks.
_MIN_BRANCHES = 16

_PAIR_BATCH_SIZE = 1 << 20

# Each additional tree shuffles every vector again, so it must save this many leaf probes per query to be worthwhile.
_INDEXING_COST_IN_LEAVES = 2

# Query row indices and vector row indices whose cross product forms the candidate pairs.
CandidateBlock = tuple[np.ndarray, np.ndarray]


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Convert the `embedding` column to a float64 matrix, zero-padding shorter vectors."""
    matrix = np.zeros((rows.num_rows, dim))
    has_value = (
        np.arange(dim) < pc.list_value_length(rows["embedding"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(rows["embedding"]).to_numpy()
    return matrix


def _random_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a normalized random combination of the centered points, which favours high-variance directions."""
    direction = rng.standard_normal(len(points)) @ (points - points.mean(axis=0))
    return direction / (np.linalg.norm(direction) or 1)


class Forest:
    """Complete binary trees in which each node splits the sample at the median of a random projection.

    An extra coordinate maps all vectors onto a sphere whose radius is the maximum norm, reducing maximum inner product
    search to nearest neighbour search. Node n has children 2n and 2n + 1. Leaf IDs are consecutive across all trees.
    Below the levels fitted on the sample, the nodes of a level share one direction and differ only in their offset.
    """

    def __init__(
        self, sample: np.ndarray, max_norm: float, trees: int, depth: int, seed: int
    ):
        self.width = sample.shape[1]
        self.max_norm = max_norm
        self.depth = depth
        points = self._on_sphere(sample)
        rng = np.random.default_rng(seed)
        self.level_normals = np.zeros((trees, 0, self.width + 1))
        self.normals = np.zeros((trees, 1 << depth, self.width + 1))
        self.offsets = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            self._split(points, tree, 1, rng)
        self.leaf_rows = np.bincount(
            self.leaves(sample).ravel(), minlength=trees << depth
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _split(
        self, points: np.ndarray, tree: int, node: int, rng: np.random.Generator
    ) -> None:
        if node >> self.depth or not len(points):
            return
        normal = _random_direction(points, rng)
        projections = points @ normal
        self.normals[tree, node], self.offsets[tree, node] = normal, np.median(
            projections
        )
        is_above = projections > self.offsets[tree, node]
        self._split(points[~is_above], tree, 2 * node, rng)
        self._split(points[is_above], tree, 2 * node + 1, rng)

    def _normals(self, tree: int, level: int, nodes: np.ndarray | int) -> np.ndarray:
        extra_level = level - self.depth + self.level_normals.shape[1]
        return (
            self.normals[tree, nodes]
            if extra_level < 0
            else self.level_normals[tree, extra_level]
        )

    def deepen(self, vectors_df: DataFrame, sample: np.ndarray, seed: int) -> None:
        """Split every leaf at the mean projection of its vectors, collecting only one value per leaf to the driver."""
        rng = np.random.default_rng([seed, self.depth])
        normals = np.array(
            [_random_direction(self._on_sphere(sample), rng) for _ in self.normals]
        )

        def compute_projections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in (
                _to_embedding_matrix(batch, self.width) for batch in batches
            ):
                quantized = np.rint(
                    (self._on_sphere(matrix)[:, None] * normals).sum(axis=2)
                    * _HEIGHT_STEPS
                )
                yield pa.record_batch(
                    {
                        "leaf": self.leaves(matrix).ravel(),
                        "steps": quantized.astype(np.int64).ravel(),
                    }
                )

        by_leaf = vectors_df.mapInArrow(
            compute_projections, "leaf long, steps long"
        ).groupBy("leaf")
        means = by_leaf.agg(
            F.expr(f"sum(steps) / count(*) / {_HEIGHT_STEPS} AS height")
        ).toArrow()
        offsets = np.bincount(
            means["leaf"].to_numpy(), means["height"].to_numpy(), self.offsets.size
        )
        self.offsets = np.hstack([self.offsets, offsets.reshape(self.offsets.shape)])
        self.level_normals, self.depth = (
            np.hstack([self.level_normals, normals[:, None]]),
            self.depth + 1,
        )

    def count_rows(self, index_df: DataFrame) -> None:
        counts = (
            index_df.select(F.explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        self.leaf_rows = np.bincount(
            counts["leaf"].to_numpy(), counts["count"].to_numpy(), self.offsets.size
        )

    def first_trees(self, num_trees: int) -> "Forest":
        subforest = copy.copy(self)
        subforest.normals, subforest.level_normals = (
            self.normals[:num_trees],
            self.level_normals[:num_trees],
        )
        subforest.offsets, subforest.leaf_rows = (
            self.offsets[:num_trees],
            self.leaf_rows[: num_trees << self.depth],
        )
        return subforest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in each tree."""
        points, leaf_ids = self._on_sphere(vectors), []
        for tree, offsets in enumerate(self.offsets):
            nodes = np.ones(len(points), np.int64)
            for level in range(self.depth):
                nodes = 2 * nodes + (
                    (points * self._normals(tree, level, nodes)).sum(axis=1)
                    > offsets[nodes]
                )
            leaf_ids.append(nodes + ((tree - 1) << self.depth))
        return np.column_stack(leaf_ids)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the sum of squared distances from `query` to the separating hyperplanes."""
        direction = query / np.abs(query).max()
        point = np.append(direction / np.linalg.norm(direction), 0)
        queue = [(0.0, tree, 1) for tree in range(len(self.normals))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while not node >> self.depth:
                margin = float(
                    self._normals(tree, node.bit_length() - 1, node) @ point
                    - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin**2, tree, node ^ 1))
            yield node + ((tree - 1) << self.depth)

    def search(self, query: np.ndarray, num_probes: int, min_rows: int) -> list[int]:
        """Return the `num_probes` nearest leaves, adding more until those of one tree are known to hold `min_rows`."""
        visited = []
        rows_per_tree = [0] * len(self.normals)
        for leaf in self.nearest_leaves(query):
            visited.append(leaf)
            rows_per_tree[leaf >> self.depth] += self.leaf_rows[leaf]
            if len(visited) >= num_probes and max(rows_per_tree) >= min_rows:
                break
        return visited


def compute_forest_shape(num_vectors: int, sample_size: int) -> tuple[int, int, int]:
    """Return the sample row count, the depth it can fit, and the full depth (about sqrt(`num_vectors`) leaves)."""
    depth = max(1, (num_vectors.bit_length() - 1) // 2)
    sample_rows = min(
        max(_LEAST_SAMPLE_ROWS, _SAMPLE_ROWS_PER_LEAF << depth),
        num_vectors,
        sample_size,
    )
    return (
        sample_rows,
        max(1, min(depth, (sample_rows // _SAMPLE_ROWS_PER_LEAF).bit_length() - 1)),
        depth,
    )


def _exact_inner_products(
    left: np.ndarray, right: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so that a pair's score is bit-identical in every task."""
    scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(left.T, right.T):
        scores += query_values[query_idx] * vector_values[vector_idx]
    return scores


def _split_into_tiles(
    candidate_blocks: Iterable[CandidateBlock],
) -> Iterator[CandidateBlock]:
    for query_rows, vector_rows in candidate_blocks:
        step = max(1, _PAIR_BATCH_SIZE // len(vector_rows))
        yield from (
            (query_rows[start : start + step], vector_rows)
            for start in range(0, len(query_rows), step)
        )


def _top_k_pairs(
    queries: pa.Table,
    vectors: pa.Table,
    candidate_blocks: Iterable[CandidateBlock],
    dim: int,
    k: int,
) -> pa.Table:
    """Return each query's top `k` candidates, excluding itself, as `query_id`, the vector's columns and `score`.

    A matrix product, with a tolerance for rounding error, identifies the candidates that could enter the current
    top k. Only those are scored exactly.
    """
    left = _to_embedding_matrix(queries, dim)
    right = _to_embedding_matrix(vectors, dim)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    tolerance = (
        1e-12
        * np.linalg.norm(left, axis=1)
        * np.linalg.norm(right, axis=1).max(initial=0)
    )
    best_idx = np.full((len(left), k), -1)
    best_scores = np.full((len(left), k), -np.inf)
    for query_rows, vector_rows in _split_into_tiles(candidate_blocks):
        is_not_self = query_ids[query_rows, None] != vec_ids[vector_rows]
        approx_scores = np.where(
            is_not_self, left[query_rows] @ right[vector_rows].T, -np.inf
        )
        threshold = (
            np.partition(
                np.hstack([best_scores[query_rows], approx_scores]), -k, axis=1
            )[:, -k]
            - tolerance[query_rows]
        )
        row, column = np.nonzero(is_not_self & (approx_scores >= threshold[:, None]))
        query_idx = query_rows[row]
        vector_idx = vector_rows[column]
        updated_rows = np.unique(query_rows[row])
        scores = np.append(
            best_scores[updated_rows],
            _exact_inner_products(left, right, query_idx, vector_idx),
        )
        query_idx = np.append(np.repeat(updated_rows, k), query_idx)
        vector_idx = np.append(best_idx[updated_rows], vector_idx)
        order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
        ]
        best_idx[updated_rows], best_scores[updated_rows] = (
            vector_idx[top_k],
            scores[top_k],
        )
    query_idx, rank = np.nonzero(best_idx >= 0)
    matches = vectors.drop_columns("embedding").take(best_idx[query_idx, rank])
    return matches.add_column(0, "query_id", [query_ids[query_idx]]).append_column(
        "score", [best_scores[query_idx, rank]]
    )


def _iter_leaf_candidates(
    queries: pa.Table, vectors: pa.Table
) -> Iterator[CandidateBlock]:
    """Yield the query and vector row indices for each `leaf` of `vectors` that appears in a query's `leaves`."""
    query_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    vector_leaves = vectors["leaf"].to_numpy()
    query_rows = pc.list_parent_indices(queries["leaves"].combine_chunks()).to_numpy()
    for leaf in np.intersect1d(query_leaves, vector_leaves):
        yield query_rows[query_leaves == leaf], np.flatnonzero(vector_leaves == leaf)


def _rank_pairs(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` distinct pairs. Spark applies the limit in every task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs_df.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(is_valid)


def _deduplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Return distinct valid rows. Ties go to the smaller ID, so only the first `k + 1` per embedding are needed."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        _filter_valid_vectors(df)
        .distinct()
        .withColumn("turn", row_number)
        .filter(F.col("turn") <= k + 1)
        .drop("turn")
    )


def _add_computed_column(
    df: DataFrame,
    column_ddl: str,
    compute_fn: Callable[[np.ndarray], Iterable],
    dim: int,
) -> DataFrame:
    """Append the column defined by `column_ddl`, computed by applying `compute_fn` to each batch's embedding matrix."""
    field = ddl_to_arrow_schema(column_ddl).field(0)

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                field,
                pa.array(
                    list(compute_fn(_to_embedding_matrix(batch, dim))), field.type
                ),
            )

    return df.mapInArrow(add_column, f"{df.schema.toNullable().toDDL()}, {column_ddl}")


def _tune_search_params(
    forest: Forest, index_df: DataFrame, query_sample: pa.Table, k: int, recall: float
) -> tuple[Forest, int]:
    """Return the cheapest subforest and probe count that reach `recall` on `query_sample`.

    At least two trees are used if available. More trees find close neighbours in fewer probes, but only produce
    duplicate candidates when no neighbour is clearly closer than the rest.
    """
    dim = forest.width

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = np.arange(len(query_sample)), np.arange(len(batch))
            yield from _top_k_pairs(
                query_sample, pa.table(batch), [all_pairs], dim, k
            ).to_batches()

    pairs_df = index_df.mapInArrow(
        brute_force_search,
        "query_id long, vec_id long, leaves array<long>, score double",
    )
    ground_truth = _rank_pairs(pairs_df, k).select("query_id", "leaves").collect()
    queries = zip(
        query_sample["vec_id"].to_pylist(), _to_embedding_matrix(query_sample, dim)
    )
    by_query = groupby(sorted(ground_truth), lambda row: row.query_id)
    true_leaves = {
        query_id: [row.leaves for row in rows] for query_id, rows in by_query
    }
    eval_set = [
        (query, np.array(true_leaves[query_id]))
        for query_id, query in queries
        if query_id in true_leaves
    ]

    def estimate_probes(trees: Forest) -> int:
        leaf_ranks = (
            (np.argsort(list(trees.nearest_leaves(query))) + 1, leaves)
            for query, leaves in eval_set
        )
        min_ranks = [
            rank
            for ranks, leaves in leaf_ranks
            for rank in ranks[leaves[:, : len(trees.normals)]].min(axis=1)
        ]
        return int(np.quantile(min_ranks or [1], recall, method="higher"))

    max_trees = len(forest.normals)
    configs = [
        (trees, estimate_probes(trees))
        for trees in map(forest.first_trees, range(min(2, max_trees), max_trees + 1))
    ]
    trees, num_probes = min(
        configs,
        key=lambda config: config[1]
        + len(config[0].normals) * _INDEXING_COST_IN_LEAVES,
    )
    log.info(
        "%d trees; a query scores %.2f times the table's rows",
        len(trees.normals),
        num_probes / (1 << forest.depth),
    )
    return trees, num_probes


def _branch_height(depth: int, num_vectors: int, block_rows: int) -> int:
    """Return the number of tree levels per branch, chosen so that a branch's vectors fit in one block."""
    leaves_per_branch = min(
        (block_rows << depth) // num_vectors, (1 << depth) // _MIN_BRANCHES
    )
    return max(leaves_per_branch, 1).bit_length() - 1


def _route_queries_to_branches(
    queries_df: DataFrame, forest: Forest, num_probes: int, k: int, height: int
) -> DataFrame:
    """Return one row per query and probed `branch`, with the `leaves` to search in that branch."""

    def group_leaves_by_branch(matrix: np.ndarray) -> Iterator[list[list[int]]]:
        for query in matrix:
            leaves = sorted(forest.search(query, num_probes, k + 1))
            yield [
                list(branch_leaves)
                for _, branch_leaves in groupby(leaves, lambda leaf: leaf >> height)
            ]

    probes_df = materialize(
        _add_computed_column(
            queries_df,
            "visits array<array<long>>",
            group_leaves_by_branch,
            forest.width,
        )
    )
    routed_df = probes_df.selectExpr("vec_id", "embedding", "explode(visits) AS leaves")
    return routed_df.withColumn("branch", F.shiftright(F.col("leaves")[0], height))


def _score_in_blocks(
    queries_df: DataFrame, vectors_df: DataFrame, dim: int, k: int, block_rows: int
) -> DataFrame:
    """Score each branch's queries against its vectors, splitting both sides of a skewed branch into blocks."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("branch").agg(
            F.ceil(F.count("*") / block_rows).alias(f"{side}_blocks")
        )

    # Small enough to broadcast: at most one row per branch, and the forest's sample bounds the number of branches.
    block_counts_df = count_blocks(queries_df, "query").join(
        count_blocks(vectors_df, "vector"), "branch"
    )

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salted_df = df.join(F.broadcast(block_counts_df), "branch").selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return salted_df.groupBy("branch", "query_block", "vector_block")

    def rerank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _top_k_pairs(
            queries,
            vectors.select(["vec_id", "embedding"]),
            _iter_leaf_candidates(queries, vectors),
            dim,
            k,
        )

    blocks = group_by_block(queries_df, "query", "vector").cogroup(
        group_by_block(vectors_df, "vector", "query")
    )
    return blocks.applyInArrow(rerank, "query_id long, vec_id long, score double")


def _l2_norm(vector_col: str) -> Column:
    return F.aggregate(vector_col, F.lit(0.0), lambda norm, value: F.hypot(norm, value))


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 4,
    sample_size: int = 262_144,
    max_sample_values: int = 1 << 24,
    trial_queries: int = 200,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product. Both inputs have `vec_id` and `embedding`.

    The trees are fitted on at most `sample_size` vectors containing at most `max_sample_values` values in total, and
    each has about sqrt(row count) leaves. The search uses up to `trees` trees and is tuned to reach `recall` on at
    most `trial_queries` queries; a lower recall is cheaper. With `recall` 1 the search is exact: every query probes
    every leaf of a single tree. `block_rows` bounds the work per task and does not affect the result.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact double-precision `score`, with ties broken by
    ascending `vec_id`. A query never matches its own ID, and matches all other vectors if there are at most `k`.

    Rows with a null ID are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Shorter vectors are zero-padded. Identical rows are deduplicated; otherwise IDs must be unique. Empty input
    produces no rows. Other columns are ignored.
    """
    vectors_df = materialize(_deduplicate_vectors(vectors_df, k))
    queries_df = materialize(_filter_valid_vectors(queries_df).distinct())
    num_vectors, max_norm, dim = vectors_df.select(
        F.count("*"), F.max(_l2_norm("embedding")), F.max(F.size("embedding"))
    ).first()
    query_dim = queries_df.select(F.max(F.size("embedding"))).first()[0]
    if not num_vectors or not query_dim:
        return create_empty_df(vectors_df.sparkSession, OUTPUT_COLUMNS)

    dim = max(dim, query_dim)
    sample_rows, fitted_depth, depth = compute_forest_shape(
        num_vectors, min(sample_size, max(max_sample_values // dim, 1))
    )
    sample = _to_embedding_matrix(
        collect_bounded_sample(vectors_df, sample_rows, "vec_id"), dim
    )
    forest = Forest(sample, max_norm, trees if recall < 1 else 1, fitted_depth, seed)
    while forest.depth < depth:
        forest.deepen(vectors_df, sample, seed)
    index_df = materialize(
        _add_computed_column(vectors_df, "leaves array<long>", forest.leaves, dim)
    )
    forest.count_rows(index_df)
    num_probes = 1 << depth
    if recall < 1:
        query_sample = collect_bounded_sample(queries_df, trial_queries, "vec_id")
        forest, num_probes = _tune_search_params(
            forest, index_df, query_sample, k, recall
        )

    height = _branch_height(depth, num_vectors, block_rows)
    assigned_df = index_df.selectExpr(
        "vec_id",
        "embedding",
        f"explode(slice(leaves, 1, {len(forest.normals)})) AS leaf",
    )
    assigned_df = assigned_df.withColumn("branch", F.shiftright("leaf", height))
    pairs_df = _score_in_blocks(
        _route_queries_to_branches(queries_df, forest, num_probes, k, height),
        assigned_df,
        dim,
        k,
        block_rows,
    )
    return _rank_pairs(pairs_df, k).select(*OUTPUT_COLUMNS)
