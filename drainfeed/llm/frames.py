"""DataFrame helpers for joins, sampling, ranking and digests that scale to large inputs and skewed keys."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.sources.folders import materialize

# Keys with fewer rows are not worth salting, regardless of their share of the data.
_MIN_HOT_KEY_ROWS = 100


def task_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, so other input columns cannot collide with an operator's own."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    extra_condition: Column | bool = True,
) -> DataFrame:
    """Join on `key` using null-safe equality, so that null keys match each other."""
    right_key = unique_column_name(left, f"other_{key}")
    return left.join(
        right.withColumnRenamed(key, right_key),
        F.col(key).eqNullSafe(F.col(right_key)) & extra_condition,
        how,
    ).drop(right_key)


def shuffle_hash_join(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `documents` to `results`, which cover a fixed fraction of the corpus, grow with it and are never broadcast.

    Each task builds a hash table from its partition of the narrow results, which avoids sorting the texts.
    """
    return null_safe_join(documents, results.hint("shuffle_hash"), "doc_id", how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup`, salting each hot `key` with a hash of `spread_by` to spread its rows across tasks.

    A key is hot if it has more than one task's share of the rows, so there are fewer hot keys than tasks.
    Only the hot keys are broadcast. `df` is scanned more than once and should be materialized.
    """
    threshold = max(df.count() // task_count(df) + 1, _MIN_HOT_KEY_ROWS)
    counts = df.groupBy(key).count().filter(F.col("count") > threshold)
    hot_keys = F.broadcast(
        counts.select(key, F.ceil(F.col("count") * 4 / threshold).alias("salts"))
    )
    salted = null_safe_join(df, hot_keys, key, "left").selectExpr(
        "* EXCEPT (salts)", f"pmod(xxhash64({spread_by}), coalesce(salts, 1)) AS salt"
    )
    replicated = null_safe_join(lookup, hot_keys, key, "left").selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0L, coalesce(salts, 1) - 1)) AS for_salt"
    )
    return null_safe_join(
        salted, replicated, key, how, F.col("salt") == F.col("for_salt")
    ).drop("salt", "for_salt")


def sample_by_hash(df: DataFrame, target_size: int, *keys: str) -> DataFrame:
    """Sample about `target_size` rows, or all if there are fewer, using a deterministic `draw` hashed from `keys`."""
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *keys), 11) / 2.0**53
    )
    return df.withColumn("draw", uniform_hash).filter(
        F.col("draw") * df.count() < target_size
    )


def collect_bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> pa.Table:
    """Collect at most `max_rows` rows for model fitting. The sample and its order are independent of partitioning."""
    return (
        sample_by_hash(df, 2 * max_rows, *keys)
        .orderBy("draw")
        .limit(max_rows)
        .drop("draw")
        .toArrow()
    )


def add_global_rank(df: DataFrame, *order_by: Column, name: str = "rank") -> DataFrame:
    """Add column `name` with a zero-based global row number, sorted by `order_by`.

    Only the per-partition counts pass through a single task. The range partitions are materialized because
    their bounds are sampled and would differ if recomputed.
    """
    partition_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "earlier")
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    offsets = (
        partitioned.groupBy(partition_col)
        .count()
        .selectExpr(
            partition_col,
            f"sum(count) OVER (ORDER BY {partition_col}) - count AS {offset_col}",
        )
    )
    rank = (
        F.col(offset_col)
        + F.row_number().over(Window.partitionBy(partition_col).orderBy(*order_by))
        - 1
    )
    return (
        partitioned.join(F.broadcast(offsets), partition_col)
        .withColumn(name, rank)
        .drop(partition_col, offset_col)
    )


def compute_id_list_digests(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """For each binary `key`, compute the hex `sha256` of its `id_col` values as ascending, comma-separated decimals.

    The full list is never held in memory. Chunks of up to 4,096 ids are serialized in parallel, then hashed in order.
    """
    serialized_ids = (
        F.array_join(F.sort_array(F.collect_list(id_col)).cast("array<string>"), ",")
        .cast("binary")
        .alias("spelt")
    )
    chunks = df.groupBy(key, F.shiftright(id_col, 12).alias("stretch")).agg(
        serialized_ids
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sorted_pairs = (
            pair
            for batch in batches
            for pair in zip(batch[key].to_pylist(), batch["spelt"].to_pylist())
        )
        for key_value, group in groupby(sorted_pairs, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, chunk in group:
                digest.update(b"," + chunk)
            yield {key: key_value, "sha256": digest.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while records := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(records)

    sorted_chunks = chunks.repartition(key).sortWithinPartitions(key, "stretch")
    return sorted_chunks.mapInArrow(iter_digest_batches, f"{key} binary, sha256 string")
