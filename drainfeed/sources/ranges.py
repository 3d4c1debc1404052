"""Key lookups on large source tables using predicate pushdown, without copying or indexing the table.

The keys are covered by a few range predicates, which Spark pushes down to the scan. Parquet then skips row groups
using min/max statistics, and a database can use its own index. The ranges may match extra rows but never exclude
a requested one, so a join on the keys returns the same result as on the full table.
"""

import heapq
from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.session import side_by_side
from drainfeed.sources.schemas import LOOKUP_KEYS, TABLE_SCHEMAS
from drainfeed.sources.tables import Tables

Key = int | str
KeyRange = tuple[Key, Key]

# Maximum number of range predicates evaluated per scanned row.
MAX_RANGES = 32

# Keys are binned into progressively coarser cells until at most this many remain. Only cell bounds are collected.
MAX_CELLS = 4096
_DROPPED_BITS = (0, 6, 12, 18, 24, 36, 52, 63)
_PREFIX_LENGTHS = (32, 12, 9, 7, 5, 3, 1, 0)


def _get_cell_bounds(keys: DataFrame) -> list[KeyRange]:
    """Return the minimum and maximum `key` of each cell, in sorted order."""
    if dict(keys.dtypes)["key"] == "string":
        cell_exprs = (F.substring("key", 1, length) for length in _PREFIX_LENGTHS)
    else:
        cell_exprs = (
            F.shiftright(F.col("key").cast("long"), bits) for bits in _DROPPED_BITS
        )
    bounds_dfs = (
        keys.groupBy(expr.alias("cell")).agg(F.min("key"), F.max("key")).drop("cell")
        for expr in cell_exprs
    )
    candidates = (bounds_df.take(MAX_CELLS + 1) for bounds_df in bounds_dfs)
    return sorted(
        map(tuple, next(cells for cells in candidates if len(cells) <= MAX_CELLS))
    )


def _key_to_ordinal(key: Key) -> int:
    """Map a key to an order-preserving integer, so that gaps between string keys can also be compared."""
    width = _PREFIX_LENGTHS[0]
    return (
        int.from_bytes(key.encode()[:width].ljust(width, b"\0"), "big")
        if isinstance(key, str)
        else key
    )


def compute_covering_ranges(keys: DataFrame) -> list[KeyRange]:
    """Return at most `MAX_RANGES` inclusive ranges covering all non-null values in the single-column `keys`.

    Ranges are split at the widest gaps, so an outlier, such as one old task among a day's recent ones, adds one
    range instead of pulling in every key in between.
    """
    cells = _get_cell_bounds(keys.toDF("key").dropna())
    if not cells:
        return []
    gaps = {
        i: _key_to_ordinal(cells[i][0]) - _key_to_ordinal(cells[i - 1][1])
        for i in range(1, len(cells))
    }
    splits = sorted(heapq.nlargest(MAX_RANGES - 1, gaps, key=gaps.get))
    return [
        (cells[start][0], cells[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(cells)])
    ]


def build_range_filter(column: str, keys: DataFrame) -> Column:
    """Build a pushdown predicate that matches every row whose `column` is in `keys`, and possibly others."""
    ranges = compute_covering_ranges(keys)
    # Invalid UTF-8 is collected as a replacement character, which sorts differently and makes the bounds unsafe.
    if any("\N{REPLACEMENT CHARACTER}" in f"{low}{high}" for low, high in ranges):
        return F.lit(True)
    return reduce(
        or_, (F.col(column).between(low, high) for low, high in ranges), F.lit(False)
    )


def _read_lookup_rows(tables: Tables, name: str, keys: DataFrame) -> DataFrame:
    key_column = LOOKUP_KEYS[name]
    # A database's string collation may differ from Spark's.
    if TABLE_SCHEMAS[name][key_column] == "string" and not tables.is_on_disk(name):
        return tables[name]
    return tables[name].filter(build_range_filter(key_column, keys))


def prune_lookup_tables(tables: Tables, keys: Mapping[str, DataFrame]) -> Tables:
    """Return `tables` with each table named in `keys` filtered to ranges covering the given `LOOKUP_KEYS` values."""
    pruned_dfs = side_by_side(
        tables.spark,
        *[
            partial(_read_lookup_rows, tables, name, keys_df)
            for name, keys_df in keys.items()
        ],
    )
    for name, df in zip(keys, pruned_dfs):
        tables = tables.with_table(name, df)
    return tables
