"""Reports on field-work volume, coverage and frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.assets import area_label, valid_length_or_zero
from drainfeed.functions.times import month_label
from drainfeed.operators.facilities import explode_inspection_types
from drainfeed.operators.inspections import (
    join_history,
    build_task_profiles,
    with_inspected_flag,
)
from drainfeed.operators.keyed import union_all
from drainfeed.operators.sequences import compute_visit_gaps
from drainfeed.sources.schemas import CONTEXT_TABLES
from drainfeed.sources.tables import Source, Tables


def facility_inspection_intervals(
    spark: SparkSession, source: Source, quick_return_days: int = 30
) -> DataFrame:
    """Report each facility's last visit, longest gap between visits, and repeat visits within `quick_return_days`."""
    tables = Tables(spark, source)
    visits_df = (
        tables["work_history"]
        .select("workhistoryoi", "facility_oi", "createdate_dttm")
        .dropna()
        .distinct()
    )
    return (
        tables["facilities"]
        .join(
            compute_visit_gaps(visits_df, quick_return_days),
            F.expr("facilityoi = facility_oi"),
            "left",
        )
        .selectExpr(
            "facilityoi",
            "facilityid",
            "coalesce(visit_count, 0) AS visit_count",
            "last.workhistoryoi AS last_workhistoryoi",
            "last.createdate_dttm AS last_visit_at",
            "longest_gap_days",
            "coalesce(quick_returns, 0) AS quick_returns",
        )
    )


def area_inspection_coverage(
    spark: SparkSession, source: Source, year: int = 2025
) -> DataFrame:
    """Compute each drainage area's inspection coverage in `year`, by pipe count and by length."""
    tables = Tables(spark, source)
    start, end = (
        f"TIMESTAMP_NTZ '{boundary_year:04d}-01-01'"
        for boundary_year in (year, year + 1)
    )
    history_df = tables["work_history"].filter(
        f"createdate_dttm >= {start} AND createdate_dttm < {end}"
    )
    return (
        with_inspected_flag(tables["drain_pipes"], tables["facilities"], history_df)
        .withColumn("length", valid_length_or_zero(F.col("length_fl")))
        .groupBy(area_label("usneighbour").alias("area"))
        .agg(
            F.expr("count(*) AS pipe_count"),
            F.expr("count_if(inspected) AS inspected_pipes"),
            F.expr("sum(length) AS total_length"),
            F.expr("sum(if(inspected, length, 0D)) AS inspected_length"),
        )
        .withColumn("coverage", F.try_divide("inspected_length", "total_length"))
    )


def inspection_volume_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count inspections, distinct facilities and distinct tasks by site, inspection type and month, with subtotals."""
    group_keys = ("site_oi", "inspection_type", "created_month")
    tables = Tables(spark, source).open_together(*CONTEXT_TABLES)
    month = month_label("createdate_dttm").alias("created_month")
    history_df = (
        tables["work_history"]
        .select("workhistoryoi", "wotask_oi", "facility_oi", month)
        .distinct()
    )
    inspections_df = join_history(
        history_df,
        build_task_profiles(tables),
        explode_inspection_types(tables["facilities"]),
    )
    # Pre-aggregate each facility and task by month, and repartition the small result by id once.
    # The distinct ids at all four rollup levels can then be computed without shuffling those rows again.
    monthly_counts_df = (
        inspections_df.selectExpr(
            *group_keys, "stack(2, true, wotask_oi, false, facilityoi) AS (is_task, id)"
        )
        .groupBy("is_task", "id", *group_keys)
        .count()
        .repartition("is_task", "id")
    )
    rollup_sql = f"""stack(4, 'MONTH', site_oi, inspection_type, created_month,
                          'KIND', site_oi, inspection_type, NULL,
                          'SITE', site_oi, NULL, NULL,
                          'ALL', NULL, NULL, NULL) AS (total_level, {", ".join(group_keys)})"""
    rollup_counts_df = (
        monthly_counts_df.selectExpr("is_task", "id", "count", rollup_sql)
        .groupBy("is_task", "id", "total_level", *group_keys)
        .agg(F.sum("count").alias("inspections"))
    )
    grand_total_placeholder_df = spark.sql("SELECT 'ALL' AS total_level")
    return (
        union_all([rollup_counts_df, grand_total_placeholder_df])
        .groupBy("total_level", *group_keys)
        .agg(
            F.expr("sum(if(is_task, inspections, 0)) AS inspection_count"),
            F.expr("count_if(NOT is_task) AS facility_count"),
            F.expr("count_if(is_task) AS task_count"),
        )
    )
