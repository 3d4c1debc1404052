"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from drainfeed.llm.neighbours import (
    Forest,
    compute_forest_shape,
    find_nearest_neighbours,
)
from drainfeed.llm.queries import embedding_neighbours
from tests.llm.support import make_df, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate vectors with varying norms, clustered around 40 centres."""
    rng = np.random.default_rng(0)
    points = rng.standard_normal((40, 16))[rng.integers(0, 40, count)] + rng.normal(
        0, 0.2, (count, 16)
    )
    return (points * rng.uniform(0.8, 1.2, (count, 1))).astype(np.float32).astype(float)


def compute_recall(results: list, embeddings: np.ndarray, k: int) -> float:
    """Check each query's row count, ordering and scores, then return the mean recall@k."""
    recalls = []
    for query_id in range(0, len(embeddings), 20):
        rows = sorted(row for row in results if row.query_id == query_id)
        scores = (embeddings * embeddings[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-12
        )
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        recalls.append(len({row.vec_id for row in rows} & set(true_neighbours)) / k)
    return np.mean(recalls)


def test_query_meets_recall_target(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = embedding_neighbours(spark, str(data_dir / "sf0.1")).collect()
    assert compute_recall(results, np.array(table["embedding"].to_pylist()), 20) >= 0.9


def test_meets_recall_target_out_of_sample_with_duplicates_and_small_blocks(spark):
    embeddings = make_clustered_vectors(4000)
    embeddings[::3] = embeddings[0]
    vectors_df = make_df(spark, list(enumerate(embeddings.tolist())), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    options = {"k": 10, "sample_size": 500, "trial_queries": 60}
    large_block_results, small_block_results = (
        sorted(
            find_nearest_neighbours(
                vectors_df, queries_df, block_rows=n, **options
            ).collect()
        )
        for n in (5000, 30)
    )
    assert large_block_results == small_block_results
    assert compute_recall(small_block_results, embeddings, 10) >= 0.9


def test_priority_queue_search_finds_neighbours_in_few_leaves():
    embeddings = make_clustered_vectors(4000)
    forest = Forest(
        embeddings, np.linalg.norm(embeddings, axis=1).max(), trees=4, depth=6, seed=0
    )
    leaves, hits = forest.leaves(embeddings), []
    for query in embeddings[:100]:
        hits += list(
            np.isin(
                leaves[np.argsort(-embeddings @ query)[:10]],
                forest.search(query, 12, 1),
            ).any(axis=1)
        )
    assert np.mean(hits) > 0.9
    assert sorted(forest.nearest_leaves(embeddings[0])) == list(range(256))


def test_tree_depth_grows_with_row_count_while_sample_size_stays_bounded():
    assert [
        compute_forest_shape(count, 262_144)[2]
        for count in (1, 2**10, 2**20, 2**30, 2**40)
    ] == [1, 5, 10, 15, 20]
    assert compute_forest_shape(2**30, 500) == (500, 5, 15)


def test_deepen_splits_leaves_using_full_dataset_when_sample_is_too_small(spark):
    embeddings = make_clustered_vectors(4000)
    vectors_df = make_df(spark, list(enumerate(embeddings.tolist())), VECTOR_SCHEMA)
    forest = Forest(
        embeddings[:32],
        np.linalg.norm(embeddings, axis=1).max(),
        trees=2,
        depth=2,
        seed=0,
    )
    initial_leaves = forest.leaves(embeddings)
    for _ in range(4):
        forest.deepen(vectors_df, embeddings[:32], seed=0)
    assert (forest.leaves(embeddings) >> 4 == initial_leaves).all()
    assert (
        np.bincount(forest.leaves(embeddings).ravel()).max()
        < np.bincount(initial_leaves.ravel()).max() / 5
    )


def test_full_recall_is_exact_for_queries_outside_trial_sample(spark):
    embeddings = (
        np.random.default_rng(2)
        .standard_normal((1500, 32))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = make_df(spark, list(enumerate(embeddings.tolist())), VECTOR_SCHEMA)
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), recall=1, trial_queries=1
    ).collect()
    assert compute_recall(results, embeddings, 20) == 1


def test_breaks_ties_between_distinct_vectors_by_lowest_id_across_leaves(spark):
    embeddings = (
        np.random.default_rng(1).permutation(np.arange(1, 512))[:, None] >> np.arange(9)
        & 1
    )
    vectors_df = make_df(
        spark, list(enumerate(embeddings.astype(float).tolist())), VECTOR_SCHEMA
    )
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=5, recall=1
    ).collect()
    expected = []
    for query_id in range(0, len(embeddings), 20):
        scores = embeddings @ embeddings[query_id]
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(true_neighbours, 1)
        ]
    assert sorted(results) == expected


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [nan, 1.0]),
        (10, [-inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (4, [-1.0, -1.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, invalid_rows + valid_rows, VECTOR_SCHEMA)
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4 OR vec_id IS NULL")
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_neighbours_returns_empty_result_with_expected_schema(spark, rows):
    result_df = find_nearest_neighbours(
        make_df(spark, rows, VECTOR_SCHEMA), make_df(spark, rows, VECTOR_SCHEMA)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []
