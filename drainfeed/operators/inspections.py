"""Build inspections by joining field-work records to their task and facility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions import ColumnOrName
from drainfeed.functions.identifiers import canonicalize_uuid, remove_hyphens
from drainfeed.functions.markup import VIEW_CLEANERS
from drainfeed.functions.text import empty_to_null, concat_with_separator, truncate
from drainfeed.operators.facilities import (
    build_facility_profiles,
    explode_inspection_types,
)
from drainfeed.operators.keyed import select_truncated
from drainfeed.sources.schemas import CONTEXT_TABLES, DETAIL_TABLES, VIEW_SCHEMA
from drainfeed.sources.tables import Tables

# Maximum width in code points of each text column in the view; the description is never truncated.
VIEW_WIDTHS = {
    **{
        name: 200
        for name, data_type in VIEW_SCHEMA.items()
        if data_type == "string" and name != "additional_information"
    },
    **dict.fromkeys(["work_order_task_title", "street"], 400),
    **dict.fromkeys(["work_orders_number", "frame_material", "pipe_size"], 100),
    **dict.fromkeys(["work_order_task_uuid", "work_order_uuid", "dr_uuid"], 100),
    **dict.fromkeys(["pipe_use", "access_type", "mh_use"], 50),
    **dict.fromkeys(
        ["shape", "cover_shape", "wall_material", "bench_material", "channel_material"],
        20,
    ),
}


def format_view_text(column: str) -> Column:
    """Truncate a text column to its width in the view."""
    return truncate(column, VIEW_WIDTHS[column])


def build_task_profiles(tables: Tables) -> DataFrame:
    """Return one row per task, keyed by `wotask_oi`, with its work order's columns (null if unmatched)."""
    tasks = tables["work_tasks"].join(
        tables["work_orders"], F.expr("workorder_oi = workordersoi"), "left"
    )
    return tasks.select(
        F.col("workordertaskoi").alias("wotask_oi"),
        "workordersoi",
        "site_oi",
        concat_with_separator("wonumber", ".", "tasknumber").alias(
            "work_orders_number"
        ),
        empty_to_null("wotasktitle").alias("work_order_task_title"),
        empty_to_null("assetnumber").alias("asset_number"),
        empty_to_null("task_uuid").alias("work_order_task_uuid"),
        empty_to_null("work_order_uuid").alias("work_order_uuid"),
        "longdescript",
    )


def with_inspection_id(history: DataFrame, uuid: ColumnOrName = "dr_uuid") -> DataFrame:
    """Keep the history rows that have a UUID and add its canonical form as `inspectionid`."""
    return history.filter(remove_hyphens(uuid) != "").withColumn(
        "inspectionid", canonicalize_uuid(uuid)
    )


def join_history(
    history: DataFrame, tasks: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Inner join `history` to `facilities` and `tasks`.

    Tasks are joined last to keep their long descriptions out of the first shuffle.
    """
    return history.join(facilities, F.expr("facility_oi = facilityoi")).join(
        tasks, "wotask_oi"
    )


def _get_distinct_history(tables: Tables) -> DataFrame:
    return (
        tables["work_history"]
        .distinct()
        .withColumn("dr_uuid", empty_to_null("dr_uuid"))
    )


def classify_history(tables: Tables) -> DataFrame:
    """Return one row per distinct history record and inspection type, without facility details."""
    tables.open_together(*CONTEXT_TABLES)
    return join_history(
        _get_distinct_history(tables),
        build_task_profiles(tables),
        explode_inspection_types(tables["facilities"]),
    )


def inspections(tables: Tables, cleaner: str) -> DataFrame:
    """Build the 45-column inspections view for all inspection types and sites."""
    tables.open_together(*CONTEXT_TABLES, *DETAIL_TABLES, "code_maps")
    tasks = tables.on_all_cores("work_tasks", build_task_profiles(tables))
    tasks = tasks.withColumn(
        "additional_information", VIEW_CLEANERS[cleaner]("longdescript")
    )
    joined = join_history(
        _get_distinct_history(tables), tasks, build_facility_profiles(tables)
    )
    return select_truncated(joined, VIEW_SCHEMA, VIEW_WIDTHS)


def with_inspected_flag(
    pipes: DataFrame, facilities: DataFrame, history: DataFrame
) -> DataFrame:
    """Add `inspected`: whether any facility that references the pipe has a row in `history`."""
    inspected_facilities = facilities.join(
        history.selectExpr("facility_oi AS facilityoi").distinct(),
        "facilityoi",
        "left_semi",
    )
    inspected_pipes = (
        inspected_facilities.selectExpr("pipe_oi AS pipeoi")
        .distinct()
        .withColumn("inspected", F.lit(True))
    )
    return pipes.join(inspected_pipes, "pipeoi", "left").fillna({"inspected": False})
