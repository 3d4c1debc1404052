"""Inspection views built from field-work history."""

from pyspark.sql import DataFrame, SparkSession

from drainfeed.operators import legacy
from drainfeed.operators.facilities import build_facility_profiles
from drainfeed.operators.inspections import classify_history, inspections, join_history
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.tables import Source, Tables, publish_view

_KIND_COLUMNS = {
    "MACP": """
        access_type manhole_number mh_use cover_shape wall_material bench_material channel_material
        wall_bysize wall_depth elevation frame_material pipe_segment_reference street drainage_area
    """.split(),
    "PACP": """
        pip_type pipe_use material shape pipe_segment_reference upstream_mh downstream_mh height up_elevation
        up_grade_to_invert down_elevation down_grade_to_invert street total_length year_constructed drainage_area
    """.split(),
    "LACP": "pip_type pipe_use material lateral_segment_reference street total_length pipe_size drainage_area".split(),
}


def inspections_view(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    view_name: str = "inspections_view",
) -> DataFrame:
    """Return all inspections, coded and cleaned, in one 45-column schema, and publish them as a SQL view.

    A record produces several rows if its facility has two inspection types, differing detail records, or a value
    that maps to two codes. The view keeps them all; `feed_source_rows` deduplicates them.
    """
    return publish_view(
        inspections(Tables(spark, source), settings.view_cleaner), view_name
    )


def inspection_context(spark: SparkSession, source: Source) -> DataFrame:
    """Join each field-work record to its task, work order and facility, with one row per inspection type."""
    return classify_history(Tables(spark, source)).selectExpr(
        "workhistoryoi",
        "inspection_type",
        "wotask_oi AS workordertaskoi",
        "site_oi",
        "work_orders_number",
        "work_order_task_title",
        "asset_number",
        "work_order_task_uuid",
        "work_order_uuid",
        "dr_uuid",
        "facilityoi",
        "facility_id",
        "facility_type",
        "unknown_type",
        "createdate_dttm",
        "lastupdate_dttm",
    )


def _get_inspections_by_kind(tables: Tables, kind: str) -> DataFrame:
    history_df = (
        tables["work_history"]
        .select("workhistoryoi", "wotask_oi", "facility_oi")
        .distinct()
    )
    tasks_df = tables["work_tasks"].selectExpr("workordertaskoi AS wotask_oi")
    joined_df = join_history(
        history_df, tasks_df, build_facility_profiles(tables, [kind])
    )
    return joined_df.select("workhistoryoi", "facilityoi", *_KIND_COLUMNS[kind])


def inspections_macp(spark: SparkSession, source: Source) -> DataFrame:
    """Return manhole and catch-basin inspections with structure attributes mapped to the target system's codes."""
    return _get_inspections_by_kind(Tables(spark, source), "MACP")


def inspections_pacp(spark: SparkSession, source: Source) -> DataFrame:
    """Return pipe inspections with the pipe's reference, endpoints, elevations and codes."""
    return _get_inspections_by_kind(Tables(spark, source), "PACP")


def inspections_lacp(spark: SparkSession, source: Source) -> DataFrame:
    """Return service-lateral inspections with the connection's reference, size and codes."""
    return _get_inspections_by_kind(Tables(spark, source), "LACP")


def legacy_segment_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's inspection type, segment references and manhole number under the legacy load's rules."""
    return legacy.build_segment_references(Tables(spark, source))


def legacy_attribute_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's material, use and shape codes under the legacy load's rules."""
    return legacy.build_attribute_codes(Tables(spark, source))
