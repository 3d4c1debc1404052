"""Transformation rules of the legacy feed load, whose rows are still present in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainfeed.functions import assets
from drainfeed.functions.identifiers import to_bare_uuid, is_well_formed_uuid
from drainfeed.functions.text import empty_to_null, truncate
from drainfeed.operators.codes import CodeLookup
from drainfeed.operators.feed import REFERENCE_WIDTH, REFERENCE_FIELDS
from drainfeed.operators.inspections import build_task_profiles
from drainfeed.operators.keyed import join_aggregate, first_per_key
from drainfeed.sources.schemas import DETAIL_TABLES, FEED_SCHEMA, FEED_BYTE_LIMITS
from drainfeed.sources.tables import Tables

REFERENCE_COLUMNS = ("inspection_type", *REFERENCE_FIELDS)
CODE_COLUMNS = ("material", "pipe_use", "cover_shape")


def _join_facility_records(tables: Tables) -> DataFrame:
    """Join each facility to its pipe and to the minimum codes of the basins and connections with the same id."""
    tables.open_together("facilities", "code_maps", *DETAIL_TABLES)
    code_lookup = CodeLookup(tables["code_maps"], smallest_only=True)
    pipes = code_lookup.add(
        tables["drain_pipes"], "MATERIAL", "material", "pipe_material"
    )
    pipes = code_lookup.add(pipes, "SHAPE", "shape", "pipe_shape")
    basins = tables["access_structures"].filter("structure_kind = 'CATCHBASIN'")
    basins = code_lookup.add(basins, "SHAPE", "shape", "basin_shape").select(
        F.col("structureid").alias("facilityid"),
        "basin_shape",
        assets.lookup_use_code("wwtype", assets.LEGACY_USE_CODES).alias("basin_use"),
    )
    connections = code_lookup.add(
        tables["service_connections"], "MATERIAL", "pipetype", "lateral_material"
    )
    codes_by_facility = (
        basins.unionByName(
            connections.selectExpr("connectionid AS facilityid", "lateral_material"),
            True,
        )
        .filter("facilityid <> ''")
        .groupBy("facilityid")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("basin_shape", "basin_use", "lateral_material")
            ]
        )
    )
    return join_aggregate(
        _with_pipe(tables["facilities"], pipes), codes_by_facility, ["facilityid"]
    )


def _with_pipe(facilities: DataFrame, pipes: DataFrame) -> DataFrame:
    return facilities.join(pipes, F.expr("pipe_oi = pipeoi"), "left")


def _with_references(facilities: DataFrame, connections: DataFrame) -> DataFrame:
    hyphenated_ids = (
        connections.filter("connectionid LIKE '%-%'")
        .selectExpr("connectionid AS facilityid")
        .distinct()
    )
    inspection_type = F.col("inspection_type")
    base_reference = F.when(
        F.col("is_connection"), assets.before_last_hyphen("facilityid")
    ).otherwise(assets.pipe_reference("pipeid"))
    pipe_segment = (
        F.when(inspection_type.isin("MACP", "LACP"), None)
        .when(
            F.col("facilitytype") == assets.UNKNOWN,
            assets.strip_prefix(F.upper("unknfacid"), "U"),
        )
        .otherwise(base_reference)
    )
    return (
        join_aggregate(
            facilities,
            hyphenated_ids.withColumn("is_connection", F.lit(True)),
            ["facilityid"],
        )
        .withColumn(
            "inspection_type", assets.first_matching_kind(("MACP", "PACP", "LACP"))
        )
        .withColumns(
            {
                "pipe_segment_reference": truncate(pipe_segment, REFERENCE_WIDTH),
                "lateral_segment_reference": F.when(
                    inspection_type == "LACP", truncate(base_reference, REFERENCE_WIDTH)
                ),
                "manhole_number": F.when(
                    inspection_type == "MACP",
                    assets.manhole_number(F.upper("facilityid")),
                ),
                "upstream_mh": truncate(empty_to_null("usfacilityid"), REFERENCE_WIDTH),
                "downstream_mh": truncate(
                    empty_to_null("dsfacilityid"), REFERENCE_WIDTH
                ),
            }
        )
    )


def _with_codes(facilities: DataFrame) -> DataFrame:
    facility_type = F.col("facilitytype")
    lateral_material = F.when(
        facility_type == assets.SERVICE_CONNECTION, F.col("lateral_material")
    )
    shape = F.when(facility_type == assets.PIPE, F.col("pipe_shape")).otherwise(
        F.col("basin_shape")
    )
    return facilities.withColumns(
        {
            "material": F.coalesce(
                lateral_material, "pipe_material", empty_to_null("material")
            ),
            "pipe_use": F.when(assets.is_catch_basin(), F.col("basin_use")).when(
                assets.matches_facility_type([assets.PIPE], or_like=[4]),
                assets.lookup_use_code("wwtype", assets.LEGACY_USE_CODES),
            ),
            "cover_shape": F.coalesce(shape, F.lit("Z")),
        }
    )


def build_segment_references(tables: Tables) -> DataFrame:
    """Return the `REFERENCE_COLUMNS` for each facility."""
    facility_pipes = _with_pipe(tables["facilities"], tables["drain_pipes"])
    return _with_references(facility_pipes, tables["service_connections"]).select(
        "facilityoi", *REFERENCE_COLUMNS
    )


def build_attribute_codes(tables: Tables) -> DataFrame:
    """Return the `CODE_COLUMNS` for each facility."""
    return _with_codes(_join_facility_records(tables)).select(
        "facilityoi", *CODE_COLUMNS
    )


def build_facility_columns(tables: Tables) -> DataFrame:
    """Return the reference and code columns for each facility in a single pass over the facilities."""
    enriched = _with_references(
        _with_codes(_join_facility_records(tables)), tables["service_connections"]
    )
    return enriched.select("facilityoi", *REFERENCE_COLUMNS, *CODE_COLUMNS)


def candidates(tables: Tables, site: int) -> DataFrame:
    """Return the work history rows for `site` with their task's feed columns and a rejection `reason` if invalid."""
    tasks = build_task_profiles(tables).filter(F.col("site_oi") == site)
    tasks = tasks.select(
        "wotask_oi",
        to_bare_uuid("work_order_task_uuid").alias("project_sid"),
        F.when(
            ~is_well_formed_uuid("work_order_task_uuid"),
            "task_uuid is not 32 hex digits",
        ).alias("reason"),
        "work_order_uuid",
        truncate("work_orders_number", FEED_BYTE_LIMITS["workorder"]).alias(
            "workorder"
        ),
        truncate("work_order_task_title", FEED_BYTE_LIMITS["project"]).alias("project"),
        truncate("asset_number", FEED_BYTE_LIMITS["po_number"]).alias("po_number"),
        empty_to_null("longdescript").alias("additional_information"),
    )
    rejection_reason = F.coalesce(
        "reason",
        F.when(~is_well_formed_uuid("dr_uuid"), "dr_uuid is not 32 hex digits"),
    )
    joined = tables["work_history"].join(tasks, "wotask_oi")
    return joined.withColumns(
        {"inspectionid": to_bare_uuid("dr_uuid"), "reason": rejection_reason}
    )


def build_missing_feed_rows(
    valid_candidates: DataFrame, facilities: DataFrame, feed: DataFrame
) -> DataFrame:
    """Build a 17-column row from the first record of each inspection whose normalized UUID is not in the feed."""
    enriched = valid_candidates.join(
        facilities, F.expr("facility_oi = facilityoi"), "left"
    )
    enriched = enriched.drop("facilityoi", "createdate_dttm", "lastupdate_dttm")
    existing_ids = feed.select(
        to_bare_uuid("inspectionid").alias("inspectionid")
    ).distinct()
    missing_rows = (
        first_per_key(enriched, ["inspectionid"], ["workhistoryoi"])
        .join(existing_ids, "inspectionid", "left_anti")
        .fillna({"cover_shape": "Z"})
        .withColumn("feed_status", F.lit("NEW"))
    )
    available_columns = set(missing_rows.columns)
    return missing_rows.selectExpr(
        *[name for name in FEED_SCHEMA if name in available_columns]
    )
