"""Skew-tolerant helpers for deduplicating and joining rows by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ranked by `order_by`.

    Spark applies a rank-one filter within each input partition before it shuffles, so a hot key
    sends only one row per partition to the task that does the final ranking.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a DataFrame that was just aggregated by those keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come straight from a
    shuffle, but `aggregated` would reuse its partitioning. Wrapping its keys in `greatest(k, k)` forces a new
    shuffle without changing any value. This costs nothing when it is small enough to be broadcast.
    """
    return df.join(
        aggregated.withColumns({key: F.greatest(key, key) for key in keys}),
        list(keys),
        how,
    )


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join two DataFrames where `right` may be heavily skewed.

    Spark cannot split the right side of a left outer join, so this unions an inner join with the unmatched rows.
    `right_keys` is an optional, cheaper source of the keys in `right`, which avoids computing `right` twice.
    """
    unmatched = join_aggregate(
        left, (right_keys or right).select(*keys).distinct(), keys, "left_anti"
    )
    return union_all([left.join(right, list(keys)), unmatched])


def select_truncated(
    df: DataFrame, columns: Iterable[str], widths: Mapping[str, int]
) -> DataFrame:
    """Select `columns`, truncating those listed in `widths` to that many code points."""
    return df.selectExpr(
        *[
            (
                f"substring({name}, 1, {widths[name]}) AS {name}"
                if name in widths
                else name
            )
            for name in columns
        ]
    )
