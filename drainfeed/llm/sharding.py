"""Deterministic shuffling into equal-sized shards using a Feistel permutation of global row numbers.

Given the row count and the seed, a row's shard and slot are computed directly from its row number.
Only built-in Spark expressions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.llm.frames import add_global_rank, task_count, unique_column_name
from drainfeed.sources.folders import materialize

FEISTEL_ROUNDS = 6

# Cycle walking takes at most one step per out-of-range value. If there are more such values than this limit, they
# make up under 1/16 of the domain, so a longer walk has probability below 2^-256. Exceeding the limit raises an error.
_MAX_CYCLE_WALK_STEPS = 64

# Caps the range offset table at 262,144 rows, since it is summed in a single task and broadcast.
_MAX_RANGE_BITS = 18

# A range is skewed if its row count exceeds the mean times this factor, plus this margin.
_CROWDED_FACTOR, _CROWDED_MARGIN = 16, 100


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def feistel_permute(index: Column, count: int, seed: int) -> Column:
    """Apply a permutation of the integers from 0 to `count - 1`, determined by `seed`.

    The Feistel network's domain size is the smallest perfect square that covers them. Out-of-range results are
    permuted again until they are in range (cycle walking), which keeps the mapping bijective.
    """
    radix = math.isqrt(max(count, 1) - 1) + 1
    round_keys = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))

    def apply_round(value: Column, key: Column) -> Column:
        left = _int_div(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(F.lit(seed), key, right), F.lit(radix))) % radix
        )

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.when(value < count, 0).otherwise(_MAX_CYCLE_WALK_STEPS)
        )
        return F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < count, acc).otherwise(
                F.aggregate(round_keys, acc, apply_round)
            ),
            lambda acc: F.when(acc < count, acc).otherwise(
                F.raise_error("a row number lies beyond the row count")
            ),
        )

    return F.aggregate(round_keys, index.cast("long"), apply_round, cycle_walk)


def _content_hash(df: DataFrame) -> Column:
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*["`" + name.replace("`", "``") + "`" for name in hashable_cols])


def with_row_numbers(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add zero-based row numbers as `output_col`, ordered by the hash of `key` and independent of partitioning.

    The hash's leading bits define equal-width ranges without sampling. A first pass over the keys counts the rows
    per range, then each range is numbered independently. Ranges skewed by a hot key are numbered in the same
    order by a distributed sort, which spreads even identical rows across tasks.
    """
    range_col, offset_col, tie_col = (
        unique_column_name(df, prefix) for prefix in ("part", "rows_before", "tie")
    )
    range_bits = min((16 * task_count(df)).bit_length(), _MAX_RANGE_BITS)
    ranged = df.withColumn(range_col, F.shiftright(F.xxhash64(key), 64 - range_bits))
    skew_threshold = f"{_CROWDED_FACTOR} * sum(count) OVER () / {1 << range_bits} + {_CROWDED_MARGIN}"
    ranges = materialize(
        ranged.groupBy(range_col)
        .count()
        .withColumn("crowded", F.expr(f"count > {skew_threshold}"))
    )

    def join_offsets(count_sql: str, range_filter: str) -> DataFrame:
        offsets = ranges.withColumn(
            offset_col,
            F.expr(f"sum({count_sql}) OVER (ORDER BY {range_col}) - {count_sql}"),
        )
        return ranged.join(
            F.broadcast(offsets.filter(range_filter).select(range_col, offset_col)),
            range_col,
        )

    order = F.xxhash64(key), _content_hash(df)
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(*order)) - 1
    )
    numbered = join_offsets("count", "NOT crowded").withColumn(
        output_col, index_in_range
    )
    if not ranges.filter("crowded").isEmpty():
        # The global rank already counts rows in earlier skewed ranges, so exclude them from the offsets.
        skewed = join_offsets("if(crowded, 0, count)", "crowded").withColumn(
            tie_col, F.monotonically_increasing_id()
        )
        numbered = numbered.unionByName(
            add_global_rank(
                materialize(skewed), *order, F.col(tie_col), name=output_col
            ).drop(tie_col)
        )
    return numbered.withColumn(output_col, F.col(offset_col) + F.col(output_col)).drop(
        range_col, offset_col
    )


def assign_shards(
    df: DataFrame, shard_count: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` from 0 to `shard_count - 1` and a contiguous, zero-based `slot` within it.

    Shard row counts differ by at most one. The result depends only on the rows and the seed. `df` is
    evaluated more than once and must be deterministic.

    Every row is assigned, regardless of its text. Null keys are treated like any other key, ties are broken by
    the other columns, and duplicate rows each get their own slot. Empty input produces empty output. Existing
    `shard` and `slot` columns are overwritten, and all others are preserved.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    pos_col = unique_column_name(df, "place")
    return (
        with_row_numbers(df, key, pos_col)
        .withColumn(pos_col, feistel_permute(F.col(pos_col), df.count(), seed))
        .withColumns(
            {
                "shard": (F.col(pos_col) % shard_count).cast("int"),
                "slot": _int_div(F.col(pos_col), shard_count),
            }
        )
        .drop(pos_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, with one `shard=N` partition per shard.

    Large shards are written by multiple tasks. Reading a shard's files in filename order yields rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
