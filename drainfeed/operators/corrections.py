"""Detect feed rows that a merge would not fix: those with the wrong project or inspection type, or with stale codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.identifiers import to_bare_uuid, remove_hyphens
from drainfeed.functions.text import normalize_text
from drainfeed.operators.keyed import join_aggregate, first_per_key

# Feed columns populated from the code maps.
CODED_FEED_COLUMNS = (
    "material",
    "shape",
    "cover_shape",
    "wall_material",
    "bench_material",
    "channel_material",
)


def find_misfiled_rows(source_rows: DataFrame) -> DataFrame:
    """Return rows whose project or inspection type differs from the `stored` feed row, with old values and an `action`."""
    matched_rows = source_rows.filter("stored IS NOT NULL").selectExpr(
        "* EXCEPT (stored)",
        "stored.project_sid AS old_project_sid",
        "stored.inspection_type AS old_type",
        "stored.feed_status AS old_status",
        "stored.lastupdate_dttm AS old_update",
    )
    old_key, new_key = (
        F.upper(remove_hyphens(F.trim(name)))
        for name in ("old_project_sid", "project_sid")
    )
    action = (
        F.when(
            F.expr("coalesce(old_update > lastupdate_dttm, old_update IS NOT NULL)"),
            "HELD",
        )
        .when(F.expr("old_project_sid = project_sid"), "RETYPED")
        .when(old_key == new_key, "RESPELT")
        .otherwise("MOVED")
    )
    is_misfiled = "old_project_sid IS DISTINCT FROM project_sid OR old_type IS DISTINCT FROM inspection_type"
    return (
        matched_rows.filter(is_misfiled).withColumn("action", action).drop("old_update")
    )


def with_staged_row_count(misfiled_rows: DataFrame, staging: DataFrame) -> DataFrame:
    """Add `staged_rows`, the number of staging rows flagged for each row's project (0 for HELD rows)."""
    staged_counts = staging.groupBy(F.upper("task_uuid").alias("task_key")).agg(
        F.count("*").alias("staged_rows")
    )
    keyed = misfiled_rows.withColumn(
        "task_key", F.when(F.col("action") != "HELD", to_bare_uuid("project_sid"))
    )
    return (
        join_aggregate(keyed, staged_counts, ["task_key"])
        .fillna({"staged_rows": 0})
        .drop("task_key")
    )


def deduplicate_corrections(corrections: DataFrame) -> DataFrame:
    """Keep the `code_maps` correction with the smallest code per map and `lookup_key`, dropping blank source values."""
    keyed = corrections.withColumn("lookup_key", normalize_text("source_value")).dropna(
        subset=["map_name", "lookup_key"]
    )
    return first_per_key(
        keyed,
        ["map_name", "lookup_key"],
        [F.asc_nulls_last("target_code"), "source_value"],
    )


def recoded_cells(old_profiles: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Diff two sets of facility profiles, returning the old and new value per changed `facilityoi` and `column_name`."""
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in CODED_FEED_COLUMNS
    )
    return (
        old_profiles.select("facilityoi", F.struct(*CODED_FEED_COLUMNS).alias("old"))
        .join(
            new_profiles.select(
                "facilityoi", F.struct(*CODED_FEED_COLUMNS).alias("new")
            ),
            "facilityoi",
        )
        .selectExpr(
            "facilityoi",
            f"stack({len(CODED_FEED_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_cell_changes(feed_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Join feed rows to their `recoded_cells`, adding `stored_value`, a `changed` flag and the resulting status."""
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in CODED_FEED_COLUMNS)
    return (
        feed_rows.join(cells, "facilityoi")
        .withColumn("stored_value", F.expr(f"CASE column_name {when_clauses} END"))
        .withColumn("changed", F.expr("stored_value IS DISTINCT FROM new_value"))
        .selectExpr(
            "inspectionid",
            "column_name",
            "old_value",
            "new_value",
            "stored_value",
            "changed",
            "if(any(changed) OVER (PARTITION BY inspectionid), 'NEW', feed_status) AS feed_status",
        )
    )


def apply_cell_changes(feed_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `compute_cell_changes` and return only the updated feed rows, with status NEW."""
    new_values = F.map_from_entries(
        F.collect_list(F.struct("column_name", "new_value"))
    ).alias("recoded")
    row_updates = changes.filter("changed").groupBy("inspectionid").agg(new_values)
    updated_columns = {
        name: F.when(
            F.map_contains_key("recoded", name), F.col("recoded")[name]
        ).otherwise(F.col(name))
        for name in CODED_FEED_COLUMNS
    }
    return (
        feed_rows.join(row_updates, "inspectionid")
        .withColumns(updated_columns | {"feed_status": F.lit("NEW")})
        .drop("recoded")
    )
