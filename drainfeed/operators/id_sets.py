"""Bitmap ID sets for running membership tests on large tables without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions import ColumnOrName
from drainfeed.sources.folders import materialize

# `approx_semi_join` hashes keys to this many bits, so it broadcasts at most 2 ** 19 words.
HASH_BITS = 25


def _word(ids: ColumnOrName) -> Column:
    return F.shiftright(ids, 6)


def _bit_mask(ids: ColumnOrName) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(ids, F.lit(64)).cast("int")
    )


def _is_bit_set(bitmap_column: str, ids: ColumnOrName) -> Column:
    return F.coalesce(
        F.col(bitmap_column).bitwiseAND(_bit_mask(ids)) != 0, F.lit(False)
    )


def with_membership(
    df: DataFrame, column: str, members: DataFrame, key: str, **conditions: Column
) -> DataFrame:
    """Add a flag per condition: whether `column` matches the bigint `key` of a `members` row that satisfies it.

    The join is on bitmap words of 64 consecutive IDs. Sequential IDs pack densely, so tens of millions can still be
    broadcast. Sparse IDs take one word each and are shuffled as in a regular join.
    """
    bitmaps = [
        F.bit_or(F.when(condition, _bit_mask(key))).alias(name)
        for name, condition in conditions.items()
    ]
    words = materialize(members.groupBy(_word(key).alias("_word")).agg(*bitmaps))
    joined = df.join(words, _word(column) == F.col("_word"), "left")
    return joined.withColumns(
        {name: _is_bit_set(name, column) for name in conditions}
    ).drop("_word")


def build_id_bitmaps(df: DataFrame, key: str, group: Column) -> DataFrame:
    """Encode each `group`'s bigint `key` values as bitmap words of 64 consecutive IDs, with a `row_count` per word."""
    words = df.groupBy(group, _word(key).alias("_word"))
    return materialize(
        words.agg(
            F.bit_or(_bit_mask(key)).alias("_bits"), F.count("*").alias("row_count")
        )
    )


def join_bitmap_groups(df: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """Join each row to every group that contains its `key`, given `bitmaps` from `build_id_bitmaps`."""
    return df.join(
        bitmaps, (_word(key) == F.col("_word")) & _is_bit_set("_bits", key)
    ).drop("_word", "_bits", "row_count")


def approx_semi_join(
    df: DataFrame, key: Sequence[ColumnOrName], lookup_keys: DataFrame
) -> DataFrame:
    """Keep the rows whose `key` is in `lookup_keys`, plus false positives from hash collisions. Key types must match.

    This prefilters wide rows before the shuffle of an exact join, without shuffling them itself.
    """
    return _join_hash_bitmap(df, key, lookup_keys, "left_semi")


def bitmap_anti_join(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join `df` on the columns of `excluded_keys`. Only rows with a hash collision are shuffled in full."""
    misses, false_positives = _find_misses_and_false_positives(df, excluded_keys)
    return misses.unionByName(
        false_positives.join(excluded_keys, excluded_keys.columns, "left_anti")
    )


def approx_anti_join(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `bitmap_anti_join` plus a few others, to prefilter an exact anti join. No full row is shuffled."""
    misses, false_positives = _find_misses_and_false_positives(df, excluded_keys)
    return misses.unionByName(false_positives)


def _find_misses_and_false_positives(
    df: DataFrame, excluded_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key = excluded_keys.columns
    hits, misses = (
        _join_hash_bitmap(df, key, excluded_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return misses, approx_semi_join(
        hits, key, hits.select(key).join(excluded_keys, key, "left_anti")
    )


def _join_hash_bitmap(
    df: DataFrame, key: Sequence[ColumnOrName], lookup_keys: DataFrame, how: str
) -> DataFrame:
    probe_hash, build_hash = (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)
        for columns in (key, lookup_keys.columns)
    )
    words = lookup_keys.groupBy(_word(build_hash).alias("_word")).agg(
        F.bit_or(_bit_mask(build_hash)).alias("_bits")
    )
    return df.join(
        F.broadcast(words),
        (_word(probe_hash) == F.col("_word")) & _is_bit_set("_bits", probe_hash),
        how,
    )
