"""Test that the permutation is bijective and that shards are balanced, contiguous and deterministic."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from drainfeed.llm.queries import shard_assignments
from drainfeed.llm.sharding import (
    assign_shards,
    feistel_permute,
    with_row_numbers,
    write_shards,
)
from drainfeed.llm.statements import DOCUMENT_SIZES_SQL, SHARD_SLOTS_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    make_empty_documents,
    make_edge_case_documents,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support import assert_same_rows, session_settings


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1090, 10_001])
def test_permutation_is_bijective(spark, count):
    positions = (
        spark.range(count).select(feistel_permute(F.col("id"), count, seed=3)).collect()
    )
    assert sorted(position for (position,) in positions) == list(range(count))


def spark_hash(*values: tuple[int, int]) -> int:
    """Compute Spark's `xxhash64` of integers given as (value, width in bytes) pairs."""
    state = 42
    for value, width in values:
        state = xxhash.xxh64_intdigest(
            value.to_bytes(width, "little", signed=True), state
        )
    return state - (state >> 63 << 64)


def test_positions_match_reference_feistel_network_with_cycle_walking(spark):
    count = 1030
    radix = math.ceil(math.sqrt(1030))
    seed = 5
    expected = []
    for position, row_id in enumerate(
        sorted(range(count), key=lambda row_id: spark_hash((row_id, 8)))
    ):
        while True:
            left, right = divmod(position, radix)
            for round_key in range(1, 7):
                left, right = (
                    right,
                    (left + spark_hash((seed, 4), (round_key, 4), (right, 8))) % radix,
                )
            if (position := left * radix + right) < count:
                break
        expected.append((row_id, position % 7, position // 7))
    assert_same_rows(
        assign_shards(spark.range(count), 7, key="id", seed=seed), expected
    )


def test_consecutive_ids_are_distributed_uniformly_over_large_range(spark):
    count = 10**12 + 1
    positions = (
        spark.range(count - 5000, count)
        .select(feistel_permute(F.col("id"), count, seed=0))
        .toPandas()
        .iloc[:, 0]
    )
    assert positions.is_unique and positions.between(0, count - 1).all()
    assert np.histogram(positions, 10, (0, count))[0].min() > 400
    assert abs(positions.autocorr()) < 0.05


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def collect_assignments(num_partitions: int, seed: int) -> list:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return sorted(
                assign_shards(
                    spark.range(0, 1000, 1, num_partitions), 7, key="id", seed=seed
                ).collect()
            )

    assert (
        collect_assignments(2, seed=1)
        == collect_assignments(11, seed=1)
        != collect_assignments(2, seed=2)
    )


def test_row_numbering_stays_ordered_and_distributed_with_skewed_keys_and_duplicates(
    spark,
):
    # A third of the rows are exact duplicates, and another third have a null key.
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id",
        "if(id % 3 = 0, '', string(id)) AS text",
    )
    df = with_clashing_columns(df).withColumns(
        {"tie": F.lit(1), "earlier": F.lit(2), "odd.name": F.lit(3)}
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        numbered = with_row_numbers(df, "doc_id", "number")
        actual = sorted(
            numbered.select(
                "number", F.spark_partition_id().alias("task"), "doc_id", "text"
            ).collect()
        )
    expected = df.orderBy(
        F.xxhash64("doc_id"), F.xxhash64(*[f"`{name}`" for name in df.columns])
    ).collect()
    assert numbered.columns == [*df.columns, "number"] and not uses_python_workers(
        numbered
    )
    assert [(row.number, row.doc_id, row.text) for row in actual] == [
        (n, *row[:2]) for n, row in enumerate(expected)
    ]
    assert np.bincount([row.task for row in actual]).max() < 900


def test_query_assigns_balanced_contiguous_shards_without_python_workers(
    spark, small_source
):
    result = shard_assignments(spark, small_source)
    assert_matches_statement(result, SHARD_SLOTS_SQL, small_source)
    assert_matches_statement(result, DOCUMENT_SIZES_SQL, small_source)
    assert not uses_python_workers(result)


def test_sizes_and_checksums(spark):
    documents = spark.createDataFrame(
        [(1, None), (2, "123456789"), (3, "é")], "doc_id long, text string"
    )
    actual = shard_assignments(spark, {"documents": documents}).select(
        "doc_id", "size", "text_crc32", "law"
    )
    assert_same_rows(
        actual,
        [(1, 8, 0, "rows"), (2, 17, 0xCBF43926, "rows"), (3, 10, 0x0E048D3E, "rows")],
    )


def test_written_shards_are_sorted_by_slot(spark, output):
    sharded = assign_shards(
        spark.range(500).selectExpr("id AS doc_id", "string(id) AS text"), 3
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_shards(sharded, output)
    files = sorted(Path(output, "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(167))
    assert_same_rows(spark.read.parquet(output).select(sharded.columns), sharded)


def test_edge_case_rows(spark):
    documents = make_edge_case_documents(spark).withColumns(
        {"shard": F.lit("old"), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    sharded = assign_shards(documents, 4)
    assert_same_rows(
        sharded.select("shard", "slot"),
        [(n % 4, n // 4) for n in range(len(EDGE_CASE_ROWS))],
    )
    assert_same_rows(sharded.drop("shard", "slot"), documents.drop("shard"))


def test_empty_input(spark):
    assert assign_shards(make_empty_documents(spark), 4).collect() == []
