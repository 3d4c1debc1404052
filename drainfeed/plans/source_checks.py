"""Data quality checks for source table issues that would duplicate, drop or miscode inspections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions import assets
from drainfeed.functions.text import normalize_text
from drainfeed.operators.codes import (
    get_smallest_codes,
    count_lookup_values,
    with_closest_entry,
)
from drainfeed.operators.inspections import with_inspection_id
from drainfeed.operators.keyed import join_aggregate, union_all
from drainfeed.session import side_by_side
from drainfeed.sources.files import validate_files
from drainfeed.sources.schemas import CONTEXT_TABLES, DETAIL_TABLES, TABLE_SCHEMAS
from drainfeed.sources.tables import Source, Tables

# Maps each facility type to the relationship that joins it to its detail table.
_DETAIL_RELATIONSHIPS = {
    assets.PIPE: "facility_pipe",
    assets.MANHOLE: "facility_manhole",
    assets.CATCH_BASIN: "facility_catchbasin",
    assets.SERVICE_CONNECTION: "facility_service",
}
_RELATIONSHIPS = (
    "history_task",
    "history_facility",
    "task_order",
    *_DETAIL_RELATIONSHIPS.values(),
)


def _column_profile_expr(column: str, data_type: str) -> str:
    blank_count_expr = (
        f"count_if(trim({column}) = '')" if data_type == "string" else "0L"
    )
    max_bytes_expr = f"max(octet_length({column}))" if data_type == "string" else "NULL"
    return f"""struct('{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
                      {blank_count_expr} AS blank_count, bigint({max_bytes_expr}) AS max_bytes)"""


def load_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all file schemas and profile each column: row, null and blank counts, and maximum byte length."""
    tables = Tables(spark, source).open_together(*TABLE_SCHEMAS)
    return union_all(
        tables[table_name]
        .selectExpr(
            f"array({', '.join(_column_profile_expr(*field) for field in schema.items())}) AS profiles"
        )
        .selectExpr(f"'{table_name}' AS table_name", "inline(profiles)")
        for table_name, schema in TABLE_SCHEMAS.items()
    )


def source_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every file of every source table, without failing on the first invalid table as other jobs do.

    `file_status` is UNREADABLE for a corrupt footer or page, MISSING_COLUMN, WRONG_TYPE, NULL_KEY for a null in
    a required column, or otherwise LOADED. `bad_column` and `reason` give the details. This scans all rows.
    """
    tables = Tables(spark, source)

    def audit_table(table_name: str) -> DataFrame:
        return validate_files(
            tables.folder(table_name), tables.files(table_name), table_name
        ).select(F.lit(table_name).alias("table_name"), "*")

    return union_all(
        side_by_side(
            spark, *[partial(audit_table, table_name) for table_name in TABLE_SCHEMAS]
        )
    ).drop("modified")


def history_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report inspection ids shared by multiple history records, and whether those differ in task or facility."""
    records = with_inspection_id(Tables(spark, source)["work_history"])
    # Conflicts are rare, so a cheap min/max prefilter keeps all other ids out of the three distinct counts.
    conflict_flags = records.groupBy("inspectionid").agg(
        F.expr("min(workhistoryoi) < max(workhistoryoi) AS contested")
    )
    conflict_kind_expr = "CASE WHEN task_count > 1 THEN 'TASK' WHEN facility_count > 1 THEN 'FACILITY' ELSE 'VERSION' END"
    return (
        join_aggregate(
            records, conflict_flags.filter("contested"), ["inspectionid"], "left_semi"
        )
        .groupBy("inspectionid")
        .agg(
            F.count_distinct("workhistoryoi").alias("record_count"),
            F.min("workhistoryoi").alias("first_workhistoryoi"),
            F.max("workhistoryoi").alias("last_workhistoryoi"),
            F.count_distinct("wotask_oi").alias("task_count"),
            F.count_distinct("facility_oi").alias("facility_count"),
        )
        .withColumn("conflict_kind", F.expr(conflict_kind_expr))
    )


def code_map_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate lookup keys, with their codes and usage counts in the source tables.

    An empty code counts as a distinct code here, because the lookup's maintainer needs to resolve it too.
    """
    tables = Tables(spark, source)
    key_cols = ["map_name", "lookup_key"]
    entries = (
        tables["code_maps"]
        .withColumn("lookup_key", normalize_text("source_value"))
        .filter("lookup_key IS NOT NULL")
    )
    entry_counts = entries.groupBy(*key_cols).agg(
        F.count("*").alias("entry_count"), F.collect_set("target_code").alias("codes")
    )
    usage_counts = (
        count_lookup_values(tables)
        .groupBy(*key_cols)
        .agg(F.sum("row_count").alias("uses"))
    )
    return (
        entry_counts.filter("entry_count > 1")
        .join(usage_counts, key_cols, "left")
        .selectExpr(
            *key_cols,
            "entry_count",
            "array_join(sort_array(codes), ',') AS codes",
            "size(codes) > 1 AS ambiguous",
            "coalesce(uses, 0) AS use_count",
        )
    )


def _find_unmapped_codes(tables: Tables) -> DataFrame:
    entries = get_smallest_codes(tables["code_maps"]).withColumn("listed", F.lit(True))
    unmapped_values = (
        count_lookup_values(tables)
        .join(entries, ["map_name", "lookup_key"], "left")
        .filter("code IS NULL")
    )
    return unmapped_values.selectExpr(
        "source_column",
        "lookup_key",
        "map_name",
        "row_count",
        "listed IS NOT NULL AS listed",
    )


def unmapped_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Report source materials and shapes that have no mapped code, and so are sent as raw values or omitted."""
    return _find_unmapped_codes(Tables(spark, source))


def code_suggestions(tables: Tables, max_distance: int = 2) -> DataFrame:
    unmapped_values = (
        _find_unmapped_codes(tables)
        .groupBy("map_name", "lookup_key")
        .agg(F.sum("row_count").alias("row_count"))
    )
    entries = get_smallest_codes(tables["code_maps"]).filter("code IS NOT NULL")
    return with_closest_entry(unmapped_values, entries, max_distance)


def unmapped_code_suggestions(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unmapped value to the closest mapped entry of its lookup, within `max_distance` edits."""
    return code_suggestions(Tables(spark, source), max_distance)


def _find_duplicate_details(
    records: DataFrame, kind_expr: str, id_col: str
) -> DataFrame:
    variants = records.filter(f"{id_col} <> ''").groupBy(*records.columns).count()
    return (
        variants.groupBy(
            F.expr(f"{kind_expr} AS detail_kind"), F.expr(f"{id_col} AS detail_id")
        )
        .agg(F.sum("count").alias("record_count"), F.count("*").alias("variant_count"))
        .filter("record_count > 1")
    )


def detail_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Report structures and connections with multiple detail records, and count the history rows they fan out.

    A `variant_count` of 1 means exact duplicates, which are harmless; a higher count means conflicting records.
    """
    tables = Tables(spark, source)
    duplicates = _find_duplicate_details(
        tables["access_structures"], "structure_kind", "structureid"
    ).unionByName(
        _find_duplicate_details(
            tables["service_connections"], "'SERVICE'", "connectionid"
        )
    )
    facilities = tables["facilities"].selectExpr(
        "facilityoi AS facility_oi", "facilityid AS detail_id"
    )
    history_counts = (
        tables["work_history"]
        .join(facilities.join(duplicates, "detail_id", "left_semi"), "facility_oi")
        .groupBy("detail_id")
        .agg(F.count_distinct("workhistoryoi").alias("history_rows"))
    )
    return duplicates.join(history_counts, "detail_id", "left").selectExpr(
        *duplicates.columns, "coalesce(history_rows, 0) AS history_rows"
    )


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity by counting null and dangling foreign keys for each join in the inspection view."""
    tables = Tables(spark, source).open_together(*CONTEXT_TABLES, *DETAIL_TABLES)
    when_clauses = " ".join(
        f"WHEN {facility_type} THEN '{relationship}'"
        for facility_type, relationship in _DETAIL_RELATIONSHIPS.items()
    )
    foreign_keys = [
        tables["work_history"]
        .select("workhistoryoi", "wotask_oi", "facility_oi")
        .distinct()
        .selectExpr(
            "stack(2, 'history_task', string(wotask_oi), 'history_facility', string(facility_oi))"
        ),
        tables["work_tasks"].selectExpr("'task_order'", "string(workorder_oi)"),
        tables["facilities"].selectExpr(
            f"CASE facilitytype {when_clauses} END",
            f"if(facilitytype = {assets.PIPE}, string(pipe_oi), nullif(facilityid, ''))",
        ),
    ]
    target_keys = [
        tables["work_tasks"].selectExpr("'history_task'", "string(workordertaskoi)"),
        tables["facilities"].selectExpr("'history_facility'", "string(facilityoi)"),
        tables["work_orders"].selectExpr("'task_order'", "string(workordersoi)"),
        tables["drain_pipes"].selectExpr("'facility_pipe'", "string(pipeoi)"),
        tables["service_connections"].selectExpr("'facility_service'", "connectionid"),
        tables["access_structures"]
        .filter("structure_kind IN ('MANHOLE', 'CATCHBASIN')")
        .selectExpr("'facility_' || lower(structure_kind)", "structureid"),
        # Placeholder rows ensure every relationship is reported, even one with no rows on either side.
        spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(_RELATIONSHIPS))), F.lit("")
        ),
    ]
    # A single aggregation over foreign and target keys replaces all seven joins and avoids skew from hot keys.
    all_keys = union_all(
        df.toDF("link_name", "value").withColumn(
            "is_target", F.lit(key_dfs is target_keys)
        )
        for key_dfs in (foreign_keys, target_keys)
        for df in key_dfs
    )
    return (
        all_keys.filter("link_name IS NOT NULL")
        .groupBy("link_name", "value")
        .agg(
            F.expr("count_if(NOT is_target) AS rows"),
            F.expr("value IS NOT NULL AND NOT any(is_target) AS dangling"),
        )
        .groupBy("link_name")
        .agg(
            F.expr("sum(rows) AS checked_rows"),
            F.expr("sum(if(value IS NULL, rows, 0)) AS null_rows"),
            F.expr("sum(if(dangling, rows, 0)) AS dangling_rows"),
            F.expr("count_if(dangling) AS dangling_values"),
        )
    )
