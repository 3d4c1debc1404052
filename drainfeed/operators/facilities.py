"""Map facilities to the receiver's schema and codes.

All code lookups happen here, once per detail record or facility rather than once per inspection. The three
detail tables are normalized to a common schema and join key, so a single join covers all inspection types.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainfeed.functions import assets
from drainfeed.functions.text import empty_to_null
from drainfeed.operators.codes import CodeLookup
from drainfeed.operators.keyed import join_aggregate, skew_safe_left_join, union_all
from drainfeed.sources.tables import Tables

RECORD_KEY = ["record_kind", "record_id"]

# Subtypes of unknown facilities that are treated as pipes but referenced by their own ID, not the pipe record's.
_PIPE_TYPES_WITH_OWN_REFERENCE = (4, 5)


def _get_keyed_details(tables: Tables, kind: str) -> DataFrame:
    """Return the raw detail records for inspection type `kind`, with the `RECORD_KEY` columns added.

    Manhole records are emitted twice, because presumed manholes also use them (without the wall materials).
    """
    structure_kind_expr = """
        explode(CASE structure_kind
            WHEN 'MANHOLE' THEN array('MANHOLE', 'PRESUMED_MANHOLE')
            WHEN 'CATCHBASIN' THEN array('CATCHBASIN')
        END)"""
    table, record_kind, record_id = {
        "MACP": ("access_structures", structure_kind_expr, "structureid"),
        "PACP": ("drain_pipes", "'PIPE'", "CAST(pipeoi AS string)"),
        "LACP": ("service_connections", "'SERVICE'", "connectionid"),
    }[kind]
    keyed = tables[table].selectExpr(
        "*", f"{record_kind} AS record_kind", f"{record_id} AS record_id"
    )
    return keyed.filter("record_id <> ''")


def _build_structure_records(structures: DataFrame, codes: CodeLookup) -> DataFrame:
    coded = codes.add(structures, "SHAPE", "shape", "cover_shape")
    for component in ("cone", "bench", "channel"):
        coded = codes.add(coded, "WALL", component, f"{component}_code")
    return coded.withColumn(
        "mh_use", assets.lookup_use_code("wwtype", assets.STRUCTURE_USE_CODES)
    ).selectExpr(
        *RECORD_KEY,
        "CAST(NULL AS string) AS record_reference",
        "mh_use",
        "cover_shape",
        "if(record_kind = 'MANHOLE', cone_code, NULL) AS wall_material",
        "if(record_kind = 'MANHOLE', bench_code, NULL) AS bench_material",
        "if(record_kind = 'MANHOLE', channel_code, NULL) AS channel_material",
        "diameter_fl AS wall_bysize",
        "depth_fl AS wall_depth",
        "if(record_kind = 'CATCHBASIN', NULL, groundelevat_fl) AS elevation",
        "if(record_kind = 'CATCHBASIN', nullif(framecover, ''), NULL) AS frame_material",
        "nullif(street, '') AS street",
        "nullif(neighbourhd, '') AS drainage_area",
    )


def _build_pipe_records(pipes: DataFrame, codes: CodeLookup) -> DataFrame:
    coded = codes.add(pipes, "MATERIAL", "material", "material_code")
    coded = codes.add(coded, "SHAPE", "shape", "shape_code")
    return coded.withColumns(
        {
            "record_reference": assets.pipe_reference("pipeid"),
            "pipe_use": assets.lookup_use_code("wwtype", assets.PIPE_USE_CODES),
        }
    ).selectExpr(
        *RECORD_KEY,
        "record_reference",
        "pipe_use",
        "coalesce(material_code, nullif(material, '')) AS material",
        "shape_code AS shape",
        "nullif(usfacilityid, '') AS upstream_mh",
        "nullif(dsfacilityid, '') AS downstream_mh",
        "diameter_fl AS height",
        "usgroundelev_fl AS up_elevation",
        "usinvertelev_fl AS up_grade_to_invert",
        "dsgroundelev_fl AS down_elevation",
        "dsinvertelev_fl AS down_grade_to_invert",
        "length_fl AS total_length",
        "yearconst AS year_constructed",
        "nullif(street, '') AS street",
        "nullif(usneighbour, '') AS drainage_area",
    )


def _build_connection_records(connections: DataFrame, codes: CodeLookup) -> DataFrame:
    coded = codes.add(connections, "MATERIAL", "pipetype", "material_code")
    return coded.withColumns(
        {
            "record_reference": assets.lateral_reference("connectionid"),
            "pipe_use": assets.lookup_use_code("recordtype", assets.LATERAL_USE_CODES),
        }
    ).selectExpr(
        *RECORD_KEY,
        "record_reference",
        "pipe_use",
        "coalesce(material_code, nullif(pipetype, '')) AS material",
        "pipelength AS total_length",
        "nullif(pipesize, '') AS pipe_size",
        "nullif(street, '') AS street",
        "nullif(neighbourhd, '') AS drainage_area",
    )


def build_detail_records(tables: Tables, kinds: Sequence[str]) -> DataFrame:
    """Build the coded detail records for `kinds`, with one row per combination of matching codes."""
    codes = CodeLookup(tables["code_maps"])
    builders = {
        "MACP": _build_structure_records,
        "PACP": _build_pipe_records,
        "LACP": _build_connection_records,
    }
    return union_all(
        build(_get_keyed_details(tables, kind), codes)
        for kind, build in builders.items()
        if kind in kinds
    )


def get_detail_keys(facilities: DataFrame) -> dict[str, DataFrame]:
    """Return the IDs to look up in each detail table, based on each facility's `inspection_type`."""
    return {
        "access_structures": facilities.filter("inspection_type = 'MACP'").select(
            "facilityid"
        ),
        "drain_pipes": facilities.filter("inspection_type = 'PACP'").select("pipe_oi"),
        "service_connections": facilities.filter("inspection_type = 'LACP'").select(
            "facilityid"
        ),
    }


def explode_inspection_types(
    facilities: DataFrame, kinds: Sequence[str] = assets.INSPECTION_KINDS
) -> DataFrame:
    """Return one row per facility and applicable `inspection_type` in `kinds`."""
    candidates = F.array(
        *[F.when(assets.has_inspection_kind(kind), kind) for kind in kinds]
    )
    return _with_record_key(
        facilities.withColumn("inspection_type", F.explode(candidates))
    )


def with_primary_inspection_type(
    facilities: DataFrame, priority: Sequence[str]
) -> DataFrame:
    """Set each facility's `inspection_type` to its first match in `priority`, dropping facilities with no match."""
    return _with_record_key(
        facilities.withColumn("inspection_type", assets.first_matching_kind(priority))
    )


def _with_record_key(facilities: DataFrame) -> DataFrame:
    """Add facility identifier columns and the detail record join key, dropping rows with no inspection type."""
    kind = F.col("inspection_type")
    record_kind = (
        F.when(kind == "PACP", "PIPE")
        .when(kind == "LACP", "SERVICE")
        .when(assets.is_catch_basin(), "CATCHBASIN")
        .when(F.col("facilitytype") == assets.MANHOLE, "MANHOLE")
        .otherwise("PRESUMED_MANHOLE")
    )
    return facilities.filter(kind.isNotNull()).withColumns(
        {
            "facility_id": empty_to_null("facilityid"),
            "facility_type": F.col("facilitytype"),
            "unknown_type": F.col("unknfactype"),
            "record_kind": record_kind,
            "record_id": F.expr(
                "if(inspection_type = 'PACP', CAST(pipe_oi AS string), facilityid)"
            ),
        }
    )


def with_references(facility_details: DataFrame) -> DataFrame:
    """Add the receiver's reference columns to facilities already joined to their detail records."""
    kind = F.col("inspection_type")
    facility_id = F.col("facility_id")
    record_reference = F.col("record_reference")
    is_structure, is_pipe, is_lateral = (
        kind == name for name in assets.INSPECTION_KINDS
    )
    facility_type = F.col("facilitytype")
    return facility_details.withColumns(
        {
            "pip_type": F.when(is_pipe, "Pipe").when(is_lateral, "Service Connection"),
            "access_type": F.when(
                is_structure, F.when(assets.is_catch_basin(), "ACB").otherwise("AMH")
            ),
            "manhole_number": F.when(is_structure, assets.manhole_number(facility_id)),
            "pipe_segment_reference": F.when(
                is_structure & (facility_type != assets.MANHOLE), facility_id
            )
            .when(
                is_pipe
                & assets.matches_facility_type(or_like=_PIPE_TYPES_WITH_OWN_REFERENCE),
                facility_id,
            )
            .when(is_pipe, record_reference),
            "lateral_segment_reference": F.when(
                is_lateral,
                F.when(facility_type == assets.UNKNOWN, facility_id).otherwise(
                    record_reference
                ),
            ),
        }
    )


def build_facility_profiles(
    tables: Tables, kinds: Sequence[str] = assets.INSPECTION_KINDS
) -> DataFrame:
    """Build the distinct profiles per facility and inspection type in `kinds`. Details are null if no record matches."""
    facilities = explode_inspection_types(tables["facilities"], kinds)
    records = build_detail_records(tables, kinds).distinct()
    record_keys = union_all(
        _get_keyed_details(tables, kind).select(RECORD_KEY) for kind in kinds
    )
    return with_references(
        skew_safe_left_join(facilities, records, RECORD_KEY, record_keys)
    )


def build_facility_references(tables: Tables) -> DataFrame:
    """Build only the references for each facility and inspection type. These are the same across all its profiles."""
    records = build_detail_records(tables, ["PACP", "LACP"])
    references = records.select(
        *RECORD_KEY, "record_reference", "upstream_mh", "downstream_mh"
    ).distinct()
    return with_references(
        join_aggregate(
            explode_inspection_types(tables["facilities"]), references, RECORD_KEY
        )
    )
