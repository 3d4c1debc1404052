"""Table schemas and the feed's column length limits."""

Schema = dict[str, str]


def _parse_schema(ddl: str) -> Schema:
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


FEED_SCHEMA = _parse_schema("""
    inspectionid string, project_sid string, inspection_type string, work_order_uuid string,
    workorder string, project string, po_number string, additional_information string,
    pipe_segment_reference string, lateral_segment_reference string, manhole_number string,
    material string, pipe_use string, cover_shape string, upstream_mh string, downstream_mh string,
    facility_type int, facility_id string, facilityoi bigint, pip_type string, shape string,
    access_type string, mh_use string, wall_material string, bench_material string,
    channel_material string, wall_bysize double, wall_depth double, elevation double,
    frame_material string, height double, up_elevation double, up_grade_to_invert double,
    down_elevation double, down_grade_to_invert double, street string, total_length double,
    year_constructed int, pipe_size string, drainage_area string, unknown_type int,
    createdate_dttm timestamp_ntz, lastupdate_dttm timestamp_ntz, feed_status string
""")

FEED_UUID_COLUMNS = ("inspectionid", "project_sid", "work_order_uuid")

VIEW_SCHEMA = _parse_schema("""
    work_orders_number string, work_order_task_title string, asset_number string,
    additional_information string, facilityoi bigint, facility_id string, facility_type int,
    facility_oi bigint, workhistoryoi bigint, createdate_dttm timestamp_ntz,
    lastupdate_dttm timestamp_ntz, inspection_type string, pip_type string, pipe_use string,
    material string, shape string, access_type string, manhole_number string, mh_use string,
    cover_shape string, wall_material string, bench_material string, channel_material string,
    wall_bysize double, wall_depth double, elevation double, frame_material string,
    pipe_segment_reference string, lateral_segment_reference string, upstream_mh string,
    downstream_mh string, work_order_task_uuid string, work_order_uuid string, dr_uuid string,
    unknown_type int, height double, up_elevation double, up_grade_to_invert double,
    down_elevation double, down_grade_to_invert double, street string, total_length double,
    year_constructed int, pipe_size string, drainage_area string
""")

TABLE_SCHEMAS: dict[str, Schema] = {
    "work_history": _parse_schema("""
        workhistoryoi bigint, wotask_oi bigint, facility_oi bigint, createdate_dttm timestamp_ntz,
        lastupdate_dttm timestamp_ntz, dr_uuid string
    """),
    "work_tasks": _parse_schema("""
        workordertaskoi bigint, workorder_oi bigint, tasknumber int, assetnumber string,
        wotasktitle string, longdescript string, task_uuid string
    """),
    "work_orders": _parse_schema("""
        workordersoi bigint, wonumber string, site_oi int, work_order_uuid string
    """),
    "facilities": _parse_schema("""
        facilityoi bigint, facilityid string, facilitytype int, pipe_oi bigint, unknfactype int,
        unknfacid string
    """),
    "access_structures": _parse_schema("""
        structureid string, structure_kind string, wwtype string, neighbourhd string, street string,
        cone string, bench string, channel string, shape string, framecover string,
        diameter_fl double, depth_fl double, groundelevat_fl double
    """),
    "drain_pipes": _parse_schema("""
        pipeoi bigint, pipeid string, material string, shape string, wwtype string,
        usfacilityid string, dsfacilityid string, street string, usneighbour string,
        diameter_fl double, usgroundelev_fl double, usinvertelev_fl double, dsgroundelev_fl double,
        dsinvertelev_fl double, length_fl double, yearconst int
    """),
    "service_connections": _parse_schema("""
        connectionid string, recordtype string, street string, neighbourhd string, pipetype string,
        pipesize string, pipelength double
    """),
    "code_maps": _parse_schema("""
        map_name string, source_value string, target_code string
    """),
    "task_staging": _parse_schema("""
        staging_id bigint, task_uuid string, feed_status string, wotasktitle string,
        plndstrtdate_dttm string, plndcompdate_dttm string
    """),
    "inspection_feed": FEED_SCHEMA,
    "wr_changes": _parse_schema("""
        changeid bigint, requestid string, changed_milestone_type string,
        status_lastupdated_dt timestamp_ntz, changed_milestone_date timestamp_ntz,
        milestone_lastupdated_dt timestamp_ntz, comm_lastupdated_dt timestamp_ntz,
        created_dt timestamp_ntz, call_status string, call_error string
    """),
    "service_replies": _parse_schema("""
        reply_id bigint, endpoint string, sid string, changeid bigint, sent_at timestamp_ntz,
        replied_at timestamp_ntz, http_status int, success boolean, error_text string
    """),
}

# Non-nullable columns. Jobs assume this constraint holds; the file audits validate it.
REQUIRED_COLUMNS = {
    "work_history": ["workhistoryoi"],
    "work_tasks": ["workordertaskoi"],
    "work_orders": ["workordersoi"],
    "facilities": ["facilityoi"],
    "access_structures": ["structure_kind"],
    "drain_pipes": ["pipeoi"],
    "service_connections": [],
    "code_maps": ["map_name"],
    "task_staging": ["staging_id"],
    "inspection_feed": ["inspectionid"],
    "wr_changes": ["changeid"],
    "service_replies": ["reply_id", "endpoint"],
}

# Context tables define an inspection; detail tables hold the attributes of its facility.
CONTEXT_TABLES = ("work_history", "work_tasks", "work_orders", "facilities")
DETAIL_TABLES = ("access_structures", "drain_pipes", "service_connections")

# Join key of each lookup table used to enrich history records.
LOOKUP_KEYS = {
    "work_tasks": "workordertaskoi",
    "work_orders": "workordersoi",
    "facilities": "facilityoi",
    "access_structures": "structureid",
    "drain_pipes": "pipeoi",
    "service_connections": "connectionid",
}

# Primary key of each table that jobs write to.
TABLE_KEYS = {
    "inspection_feed": "inspectionid",
    "task_staging": "staging_id",
    "wr_changes": "changeid",
}

# The subset of those tables whose source may contain duplicate rows from repeated polling.
POLLED_TABLES = ("wr_changes",)

# Maximum length in UTF-8 bytes of each string column in the feed. The description has no limit.
FEED_BYTE_LIMITS = {
    column: limit
    for limit, columns in {
        5: "inspection_type",
        15: "workorder pipe_segment_reference lateral_segment_reference manhole_number upstream_mh downstream_mh",
        20: "cover_shape shape wall_material bench_material channel_material",
        36: "inspectionid project_sid work_order_uuid",
        50: "po_number pipe_use access_type mh_use feed_status",
        100: "frame_material pipe_size",
        200: "material facility_id pip_type drainage_area",
        400: "street",
        503: "project",
    }.items()
    for column in columns.split()
}
