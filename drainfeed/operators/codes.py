"""Lookups that map free-text materials and shapes to the receiver's codes."""

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.text import empty_to_null, normalize_text
from drainfeed.operators.keyed import join_aggregate, union_all
from drainfeed.sources.tables import Tables

# Source table -> column to look up -> code map name.
CODED_COLUMNS = {
    "drain_pipes": {"material": "MATERIAL", "shape": "SHAPE"},
    "service_connections": {"pipetype": "MATERIAL"},
    "access_structures": {
        "shape": "SHAPE",
        "cone": "WALL",
        "bench": "WALL",
        "channel": "WALL",
    },
}

MAX_INLINE_ENTRIES = 300


def get_code_entries(code_maps: DataFrame) -> DataFrame:
    """Return `map_name`, `lookup_key` and `code` for every entry with a non-null lookup key."""
    return code_maps.select(
        "map_name",
        normalize_text("source_value").alias("lookup_key"),
        empty_to_null("target_code").alias("code"),
    ).filter("lookup_key IS NOT NULL")


def get_smallest_codes(code_maps: DataFrame) -> DataFrame:
    """Return the smallest code per map and lookup key, or null if the key has no code."""
    return (
        get_code_entries(code_maps)
        .groupBy("map_name", "lookup_key")
        .agg(F.min("code").alias("code"))
    )


class CodeLookup:
    """Maps values to codes. A value with several codes yields one row per code, unless `smallest_only` is set.

    Up to `MAX_INLINE_ENTRIES` entries in total, the maps are inlined as literals in the plan. Above that they are joined.
    """

    def __init__(self, code_maps: DataFrame, smallest_only: bool = False):
        self._entries = (
            get_smallest_codes(code_maps)
            if smallest_only
            else get_code_entries(code_maps).distinct()
        )
        self._first_entries = self._entries.take(MAX_INLINE_ENTRIES + 1)

    def add(
        self, df: DataFrame, map_name: str, value_col: str, code_col: str
    ) -> DataFrame:
        """Add `code_col` by looking up `value_col` in the given map. Unmatched values get null."""
        if len(self._first_entries) > MAX_INLINE_ENTRIES:
            entries = self._entries.filter(F.col("map_name") == map_name).selectExpr(
                "lookup_key", f"code AS {code_col}"
            )
            return join_aggregate(
                df.withColumn("lookup_key", normalize_text(value_col)),
                entries,
                ["lookup_key"],
            ).drop("lookup_key")
        codes_by_key = defaultdict(list)
        for entry in self._first_entries:
            if entry.map_name == map_name:
                codes_by_key[entry.lookup_key].append(entry.code)
        map_literal = F.from_json(
            F.lit(json.dumps(codes_by_key)), "map<string, array<string>>"
        )
        return df.withColumn(
            code_col,
            F.explode_outer(F.try_element_at(map_literal, normalize_text(value_col))),
        )


def count_lookup_values(tables: Tables) -> DataFrame:
    """Compute `row_count` per `source_column`, `map_name` and `lookup_key`, scanning each table once."""
    tables.open_together(*CODED_COLUMNS)
    values = union_all(
        tables[table].select(
            F.stack(
                F.lit(len(columns)),
                *[
                    expr
                    for column, map_name in columns.items()
                    for expr in (
                        F.lit(f"{table}.{column}"),
                        F.lit(map_name),
                        normalize_text(column),
                    )
                ],
            ).alias("source_column", "map_name", "lookup_key")
        )
        for table, columns in CODED_COLUMNS.items()
    )
    return (
        values.groupBy(*values.columns)
        .agg(F.count("lookup_key").alias("row_count"))
        .filter("row_count > 0")
    )


def _explode_segments(df: DataFrame, max_distance: int) -> DataFrame:
    """Split each row's `length` into `max_distance + 1` segments, one row per `segment` with its `start` and `size`."""
    num_segments = max_distance + 1
    return (
        df.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("start", F.expr(f"int(segment * length div {num_segments})"))
        .withColumn(
            "size", F.expr(f"int((segment + 1) * length div {num_segments}) - start")
        )
    )


def find_fuzzy_candidates(
    values: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each `lookup_key` of `values` with every `entry` of its map that may be within `max_distance` edits.

    Each entry is split into `max_distance + 1` segments. By the pigeonhole principle, a match leaves some segment
    unedited, with no more edits than segments on either side of it. Only the few substrings of a value that could
    equal that segment are used as join keys.
    """
    entry_segments = _explode_segments(
        entries.withColumn("length", F.length("lookup_key")), max_distance
    ).selectExpr(
        "map_name",
        "length",
        "segment",
        "code",
        "substring(lookup_key, start + 1, size) AS piece",
        "lookup_key AS entry",
    )
    length_deltas = values.withColumn(
        "grown", F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
    )
    value_substrings = (
        _explode_segments(
            length_deltas.withColumn("length", F.expr("length(lookup_key) - grown")),
            max_distance,
        )
        .withColumn("shift", F.expr("explode(sequence(-segment, segment))"))
        .filter(
            f"length > 0 AND start + shift >= 0 AND abs(grown - shift) <= {max_distance} - segment"
        )
        .withColumn("piece", F.expr("substring(lookup_key, start + shift + 1, size)"))
    )
    candidates = value_substrings.join(
        entry_segments, ["map_name", "length", "segment", "piece"]
    )
    return candidates.select("map_name", "lookup_key", "entry", "code")


def with_closest_entry(
    values: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Add the closest entry's `suggested_value`, `suggested_code` and `edit_distance` to the distinct `values`."""
    closest = (
        find_fuzzy_candidates(values, entries, max_distance)
        .withColumn("distance", F.levenshtein("lookup_key", "entry", max_distance))
        .filter("distance >= 0")
        .groupBy("map_name", "lookup_key")
        .agg(F.expr("min(struct(distance, entry, code)) AS closest"))
    )
    return values.join(closest, ["map_name", "lookup_key"], "left").selectExpr(
        *values.columns,
        "closest.entry AS suggested_value",
        "closest.code AS suggested_code",
        "closest.distance AS edit_distance",
    )
