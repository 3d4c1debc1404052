"""Input tables for a small sample town and each job's expected output, calculated by hand from the business rules."""

from datetime import date, datetime

from tests.support import hex_uuid, uuid

A, B, C = uuid(100), uuid(200), uuid(300)
LONG_WORK_ORDER_NUMBER = "W" * 100


def at(day, hour=0, minute=0, second=0):
    return datetime(2025, 1, day, hour, minute, second)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TOWN_TABLES = {
    "work_orders": table(
        "workordersoi wonumber site_oi work_order_uuid",
        (1, "WORKORDER-00001", 58, hex_uuid(900)),
        (2, LONG_WORK_ORDER_NUMBER, 7, hex_uuid(901)),
    ),
    "work_tasks": table(
        "workordertaskoi workorder_oi tasknumber task_uuid wotasktitle assetnumber longdescript",
        (1, 1, 1, A, "Flush", None, "<style>p</style><b>Roots</b> &amp;  silt"),
        (2, 1, 2, hex_uuid(200), "Jet", "é" * 26, "&lt;i&gt;Grease"),
        (3, 2, 1, C, "Far", None, None),
        (4, 2, 2, None, "", None, " "),
    ),
    "facilities": table(
        "facilityoi facilityid facilitytype pipe_oi unknfactype unknfacid",
        (1, "MH1", 1, None, None, None),
        (2, "CB2", 2, None, None, None),
        (3, "SC3-1", 4, None, None, None),
        (4, "P4", 8, 1, None, None),
        (5, "X5", 10, None, 6, "u55"),
        (6, "mh6", 1, None, None, None),
        (7, "V7", 9, None, None, None),
    ),
    "access_structures": table(
        "structureid structure_kind wwtype cone bench shape framecover depth_fl groundelevat_fl street",
        (
            "MH1",
            "MANHOLE",
            " storm",
            "brick",
            "mud",
            "Round",
            "iron",
            2.5,
            600.0,
            "Elm",
        ),
        *[
            (
                "CB2",
                "CATCHBASIN",
                "Foundation Drain",
                "brick",
                None,
                "ROUNDD",
                "iron",
                1.0,
                601.0,
                "",
            )
        ]
        * 2,
    ),
    "drain_pipes": table(
        "pipeoi pipeid material shape wwtype usfacilityid dsfacilityid length_fl usneighbour",
        (1, "pip77", "Clay ", "round", "COMBINED", "CB2", "MH1", 30.0, "north"),
        (2, "PIP78", "PVC", None, None, "MH1", "OUT", 10.0, " North"),
        (3, "PIP79", None, None, None, "L1", "L2", -1.0, None),
        (4, "PIP80", None, None, None, "L2", "L1", None, ""),
    ),
    "service_connections": table(
        "connectionid recordtype pipetype pipesize pipelength",
        ("SC3-1", "COMBINED", "Tar", "100", 8.0),
    ),
    "code_maps": table(
        "map_name source_value target_code",
        ("MATERIAL", "CLAY", "VCP"),
        ("MATERIAL", "pvc", ""),
        ("MATERIAL", "PVC ", "A"),
        ("SHAPE", "ROUND", "C"),
        ("WALL", "Brick", "BR"),
        ("WALL", "MUD", None),
    ),
    "work_history": table(
        "workhistoryoi wotask_oi facility_oi dr_uuid createdate_dttm lastupdate_dttm",
        *[(1, 1, 1, uuid(1), at(1), at(1))] * 2,
        (2, 1, 1, hex_uuid(1), at(3), at(3)),
        (3, 1, 2, uuid(2), at(1), at(1)),
        (4, 2, 3, uuid(3), at(1), at(1)),
        (5, 1, 4, uuid(4), at(2), at(2)),
        (6, 3, 5, uuid(5), at(2), at(2)),
        (7, 4, 6, None, None, None),
        (8, 99, 7, "{x}", at(2), None),
    ),
    "inspection_feed": table(
        "inspectionid project_sid inspection_type feed_status facilityoi createdate_dttm lastupdate_dttm total_length",
        (uuid(1), A, "MACP", "SENT", 1, at(1), at(1), 1.0),
        (uuid(2), B, "MACP", "NEW", 2, at(1), at(1), None),
        (hex_uuid(2), hex_uuid(200), "X", "SENT", None, None, None, None),
        (uuid(8), A, "PACP", " new", None, at(2), None, 3.048),
        (uuid(9), C, "LACP", "NEW", None, None, None, None),
    ),
    "task_staging": table(
        "staging_id task_uuid feed_status wotasktitle plndstrtdate_dttm plndcompdate_dttm",
        (1, hex_uuid(100), "NEW", "Flush", "2025-01-02", "2025-01-03T08:30+01:00"),
        (2, B, "SENT", "Jet", "2025-02-30", "2025-01-03 08:30:00.50"),
        (3, hex_uuid(400).lower(), "UPDATED", "Lost", None, None),
        (4, "no uuid", "NEW", None, None, None),
    ),
    "wr_changes": table(
        "changeid requestid changed_milestone_type created_dt call_status",
        (1, "R1", "received", at(1, 8), "FAILED"),
        *[(2, "R1", "RECEIVED", at(1, 9), "SUCCESS")] * 2,
        (3, "R1", "DONE", at(1, 10), None),
        (4, "R1", "RECEIVED", at(1, 10, 30), " "),
    ),
    "service_replies": table(
        "reply_id endpoint sid changeid sent_at replied_at http_status success error_text",
        (1, "PROJECT", uuid(400), None, None, None, 400, False, "No such account"),
        (2, "INSPECTION", uuid(1), None, at(2), at(2, 0, 0, 1), 200, True, None),
        (
            3,
            "INSPECTION",
            uuid(1),
            None,
            at(2, 0, 1),
            at(2, 0, 1, 1),
            422,
            False,
            "Bad depth",
        ),
        (4, "CHANGE", None, 3, at(1, 10), at(1, 10, 0, 1), 503, None, "Down"),
        (5, "CHANGE", None, 3, at(1, 10, 0, 2), at(1, 10, 0, 3), 503, None, "Down"),
        (6, "CHANGE", None, 3, at(1, 10, 0, 4), at(1, 10, 0, 5), 503, None, "Down"),
        (7, "CHANGE", None, 4, None, at(1, 12), 200, True, None),
    ),
}

FAULT = "Fault received from service invocation"
COMPARED_COLUMNS = (
    "inspection_type pipe_segment_reference lateral_segment_reference manhole_number upstream_mh downstream_mh "
    "material pipe_use cover_shape"
).split()

_MERGED_FEED = table(
    "inspectionid project_sid inspection_type facility_id feed_status",
    (uuid(1), A, "MACP", "MH1", "NEW"),
    (uuid(2), B, "MACP", None, "NEW"),
    (hex_uuid(2), hex_uuid(200), "X", None, "SENT"),
    (uuid(3), B, "LACP", "SC3-1", "NEW"),
    (uuid(4), A, "PACP", "P4", "NEW"),
    (uuid(8), A, "PACP", None, " new"),
    (uuid(9), C, "LACP", None, "NEW"),
)
_DELIVERY_LOG = table(
    "item_kind sid project_sid outcome message inspection_count",
    ("PROJECT", A, A, "SENT", None, 1),
    ("PROJECT", uuid(400), uuid(400), "ERROR", None, 0),
    ("INSPECTION", uuid(8), A, "SENT", "OK", None),
)
_SYNCED_CHANGES = table(
    "changeid call_status call_error outcome_source",
    (1, "FAILED", None, None),
    (2, "SUCCESS", None, None),
    (3, "FAILED", FAULT, "FAULT"),
    (4, "SUCCESS", "NA", "REPLY"),
)

# For each (facility type, column) where the current and legacy loads differ, the index of the count that equals 1:
# 0 = same, 1 = current only, 2 = legacy only, 3 = different.
_MISMATCH_COUNTS = {
    (1, "cover_shape"): 3,
    (2, "pipe_segment_reference"): 1,
    (2, "pipe_use"): 2,
    (4, "material"): 1,
    (8, "cover_shape"): 3,
}

_REQUEST_FIELDS = {
    "MACP": "street manhole_number access_type mh_use wall_material wall_depth",
    "PACP": "street pipe_segment_reference upstream_mh downstream_mh material pipe_use height year_constructed",
    "LACP": "street lateral_segment_reference material pipe_use pipe_size total_length",
}

EXPECTED = {
    "inspection_context": table(
        "workhistoryoi inspection_type site_oi work_orders_number work_order_task_title",
        *[(number, "MACP", 58, "WORKORDER-00001.1", "Flush") for number in (1, 2, 3)],
        (4, "LACP", 58, "WORKORDER-00001.2", "Jet"),
        (5, "PACP", 58, "WORKORDER-00001.1", "Flush"),
        *[
            (6, kind, 7, f"{LONG_WORK_ORDER_NUMBER}.1", "Far")
            for kind in ("PACP", "LACP")
        ],
        (7, "MACP", 7, f"{LONG_WORK_ORDER_NUMBER}.2", None),
    ),
    "inspections_view": table(
        "workhistoryoi inspection_type work_orders_number additional_information",
        *[
            (number, "MACP", "WORKORDER-00001.1", "p Roots & silt")
            for number in (1, 2, 3)
        ],
        (4, "LACP", "WORKORDER-00001.2", "Grease"),
        (5, "PACP", "WORKORDER-00001.1", "p Roots & silt"),
        *[
            (number, kind, LONG_WORK_ORDER_NUMBER, None)
            for number, kind in ((6, "PACP"), (6, "LACP"), (7, "MACP"))
        ],
    ),
    "inspections_macp": table(
        "workhistoryoi access_type manhole_number mh_use cover_shape wall_material bench_material wall_depth "
        "elevation frame_material pipe_segment_reference street",
        *[
            (number, "AMH", "1", "SW", "C", "BR", None, 2.5, 600.0, None, None, "Elm")
            for number in (1, 2)
        ],
        (3, "ACB", "2", "ZZ", None, None, None, 1.0, None, "iron", "CB2", None),
        (7, "AMH", "mh6", *[None] * 9),
    ),
    "inspections_pacp": table(
        "workhistoryoi pip_type pipe_use material shape pipe_segment_reference upstream_mh downstream_mh total_length",
        (5, "Pipe", "CB", "VCP", "C", "77", "CB2", "MH1", 30.0),
        (6, "Pipe", *[None] * 7),
    ),
    "inspections_lacp": table(
        "workhistoryoi pip_type pipe_use material lateral_segment_reference total_length pipe_size",
        (4, "Service Connection", None, "Tar", "SC3", 8.0, "100"),
        (6, "Service Connection", None, None, "X5", None, None),
    ),
    "legacy_segment_references": table(
        "facilityoi inspection_type pipe_segment_reference lateral_segment_reference manhole_number upstream_mh",
        (1, "MACP", None, None, "1", None),
        (2, "MACP", None, None, "2", None),
        (3, "LACP", None, "SC3", None, None),
        (4, "PACP", "77", None, None, "CB2"),
        (5, "PACP", "55", None, None, None),
        (6, "MACP", None, None, "6", None),
        (7, None, None, None, None, None),
    ),
    "legacy_attribute_codes": table(
        "facilityoi material pipe_use cover_shape",
        (2, None, "PN", "Z"),
        (4, "VCP", "CB", "C"),
        *[(facility_oi, None, None, "Z") for facility_oi in (1, 3, 5, 6, 7)],
    ),
    "feed_source_rows": table(
        "inspectionid project_sid workorder work_order_uuid cover_shape lastupdate_dttm",
        (uuid(1), A, "WORKORDER-00001", hex_uuid(900), "C", at(3)),
        (uuid(2), A, "WORKORDER-00001", hex_uuid(900), "Z", at(1)),
        (uuid(3), B, "WORKORDER-00001", hex_uuid(900), "Z", at(1)),
        (uuid(4), A, "WORKORDER-00001", hex_uuid(900), "Z", at(2)),
    ),
    "feed_upsert": _MERGED_FEED,
    "stream_feed_upsert": _MERGED_FEED,
    "stream_feed_live": _MERGED_FEED,
    "feed_upsert_all_sites": table(
        "inspectionid work_order_uuid lateral_segment_reference",
        (uuid(1), uuid(900), None),
        (uuid(3), uuid(900), "SC3"),
        (uuid(4), uuid(900), None),
        (uuid(5), uuid(901), "X5"),
        *[
            (unchanged_id, None, None)
            for unchanged_id in (uuid(2), hex_uuid(2), uuid(8), uuid(9))
        ],
    ),
    "feed_catch_up": table(
        "inspectionid merge_action",
        (uuid(1), "UPDATED"),
        (uuid(3), "INSERTED"),
        (uuid(4), "INSERTED"),
    ),
    "unfed_history": table(
        "workhistoryoi reason",
        (2, "NEWER"),
        *[(number, "ABSENT") for number in (4, 5, 6, 8)],
    ),
    "task_status_flip": table(
        "staging_id feed_status flipped",
        (1, "UPDATED", True),
        (2, "SENT", False),
        (3, "UPDATED", False),
        (4, "NEW", False),
    ),
    "feed_backfill": table(
        "created_month inspection_type loaded_rows rejected_rows projects",
        ("2025-01", "MACP", 2, 0, 1),
        ("2025-01", "PACP", 1, 0, 1),
        ("2025-01", "LACP", 0, 1, 0),
    ),
    "feed_id_migration": table(
        "inspectionid inspection_type merged_rows",
        (uuid(1), "MACP", 1),
        (uuid(2), "MACP", 2),
        (uuid(8), "PACP", 1),
        (uuid(9), "LACP", 1),
    ),
    "feed_full_cycle": table(
        "inspectionid merge_action outcome feed_status",
        (uuid(1), "UPDATED", "ERROR", "NEW"),
        (uuid(2), "KEPT", None, "NEW"),
        (hex_uuid(2), "KEPT", None, "SENT"),
        (uuid(3), "INSERTED", None, "NEW"),
        (uuid(4), "INSERTED", "SENT", "SENT"),
        (uuid(8), "KEPT", "SENT", "SENT"),
        (uuid(9), "KEPT", None, "NEW"),
    ),
    "feed_incremental_cycle": table(
        "sid outcome message inspection_count cause",
        (A, "SENT", None, 3, "WAITING"),
        (B, "SENT", None, 2, "REQUEUED"),
        (uuid(400), "ERROR", None, 0, "WAITING"),
        (
            uuid(1),
            "ERROR",
            "PutVideos failed: http=422; fault=Bad depth",
            None,
            "UPDATED",
        ),
        *[(uuid(number), "SENT", "OK", None, "INSERTED") for number in (3, 4)],
        *[(uuid(number), "SENT", "OK", None, "WAITING") for number in (2, 8)],
    ),
    "inspections_to_send": table(
        "inspectionid project_sid city", (uuid(2), B, "Exampleton")
    ),
    "ship_projects": table(
        "staging_id outcome feed_status",
        (1, "SENT", "SENT"),
        (2, "SKIPPED", "SENT"),
        (3, "ERROR", "UPDATED"),
        (4, "REJECTED", "NEW"),
    ),
    "ship_inspections": table(
        "inspectionid kind outcome message feed_status",
        (uuid(2), "MACP", "SENT", "OK", "SENT"),
    ),
    "ship_run": _DELIVERY_LOG,
    "stream_ship_run": _DELIVERY_LOG,
    "requeue_stranded_tasks": table("staging_id waiting_inspections", (2, 1)),
    "project_documents": table("project_sid staging_id", (A, 1), (uuid(400), 3)),
    "project_requests": table(
        "name date_started date_due",
        ("Flush", "2025-01-02T00:00:00Z", "2025-01-03T08:30:00+01:00"),
        ("Lost", "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z"),
    ),
    "inspection_documents": table("file_name", (f"inspect_{B}_{uuid(2)}.json",)),
    "macp_requests": table(
        "inspectionid project_sid inspection_type", (uuid(2), B, "MACP")
    ),
    "ship_failure_notices": table(
        "project_sid staged_rows reply_id http_status fault",
        (uuid(400), 1, 1, 400, "No such account"),
    ),
    "wr_change_sync": _SYNCED_CHANGES,
    "stream_wr_change_sync": _SYNCED_CHANGES,
    "wr_failed_replay": table("changeid superseded_by call_status", (1, 2, "FAILED")),
    "wr_update_messages": table(
        "changeid title created_dt",
        (3, "R1-DONE", at(1, 3)),
        (4, "R1-RECEIVED", at(1, 3, 30)),
    ),
    "wr_fault_alerts": table(
        "changeid title reply_id http_status error_text", (3, "R1-DONE", 6, 503, "Down")
    ),
    "wr_milestone_timeline": table(
        "step_number milestone change_count entered_at left_at seconds_spent",
        (1, "RECEIVED", 2, at(1, 8), at(1, 10), 7200),
        (2, "DONE", 1, at(1, 10), at(1, 10, 30), 1800),
        (3, "RECEIVED", 1, at(1, 10, 30), None, None),
    ),
    "clean_text_decode_first": table(
        "clean_text", ("Roots & silt",), ("Grease",), (None,), (None,)
    ),
    "clean_text_tags_first": table(
        "clean_text", ("p Roots & silt",), ("Grease",), (None,), (None,)
    ),
    "clean_text_escaped": table(
        "clean_text",
        ("<style>p</style><b>Roots</b> & silt",),
        ("Grease",),
        (None,),
        (None,),
    ),
    "clean_text_stored_variants": table(
        "workordertaskoi tags_first_differs escaped_differs",
        (1, True, False),
        *[(n, False, False) for n in (2, 3, 4)],
    ),
    "history_uuid_forms": table(
        "workhistoryoi canonical_uuid match_key well_formed",
        *[
            (number, uuid(n), hex_uuid(n), True)
            for number, n in enumerate((1, 1, 2, 3, 4, 5), start=1)
        ],
        (7, None, None, False),
        (8, "{x}", "{X}", False),
    ),
    "staged_uuid_decode": table(
        "uuid_form project_sid",
        ("HEX", A),
        ("HYPHENATED", B),
        ("HEX", uuid(400)),
        ("INVALID", None),
    ),
    "planned_dates_iso": table(
        "staging_id date_due started_defaulted",
        (1, "2025-01-03T08:30:00+01:00", False),
        (2, "2025-01-03T08:30:00.5Z", True),
        *[(staging_id, "2026-01-01T00:00:00Z", True) for staging_id in (3, 4)],
    ),
    "history_key_conflicts": table(
        "inspectionid record_count first_workhistoryoi last_workhistoryoi conflict_kind",
        (uuid(1), 2, 1, 2, "VERSION"),
    ),
    "code_map_conflicts": table(
        "map_name lookup_key entry_count codes ambiguous use_count",
        ("MATERIAL", "PVC", 2, ",A", True, 1),
    ),
    "detail_fanout": table(
        "detail_kind detail_id record_count variant_count history_rows",
        ("CATCHBASIN", "CB2", 2, 1, 1),
    ),
    "unmapped_codes": table(
        "source_column lookup_key row_count listed",
        ("access_structures.bench", "MUD", 1, True),
        ("access_structures.shape", "ROUNDD", 2, False),
        ("service_connections.pipetype", "TAR", 1, False),
    ),
    "unmapped_code_suggestions": table(
        "lookup_key suggested_value suggested_code edit_distance",
        ("MUD", None, None, None),
        ("ROUNDD", "ROUND", "C", 1),
        ("TAR", None, None, None),
    ),
    "broken_references": table(
        "link_name checked_rows null_rows dangling_rows dangling_values",
        ("history_task", 8, 0, 1, 1),
        ("history_facility", 8, 0, 0, 0),
        ("task_order", 4, 0, 0, 0),
        ("facility_manhole", 2, 0, 1, 1),
        *[
            (f"facility_{detail}", 1, 0, 0, 0)
            for detail in ("pipe", "catchbasin", "service")
        ],
    ),
    "feed_duplicate_ids": table(
        "match_key row_count spellings project_count sent_rows",
        (hex_uuid(2), 2, f"{hex_uuid(2)},{uuid(2)}", 1, 1),
    ),
    "task_uuid_match_rules": table(
        "staging_id exact_rows caseless_rows normalized_rows decoded_rows rules_agree",
        (1, 0, 2, 2, 2, False),
        (2, 0, 0, 2, 1, False),
        (3, 0, 0, 0, 0, True),
        (4, 0, 0, 0, 0, True),
    ),
    "feed_byte_overflow": table(
        "inspectionid column_name byte_limit byte_count char_count",
        (uuid(3), "po_number", 50, 52, 26),
    ),
    "branch_overlap": table(
        "project_sid inspectionid kinds record_count same_record",
        (C, uuid(5), "LACP,PACP", 1, True),
    ),
    "truncation_collisions": table(
        "column_name cut_value value_count first_full_value last_full_value history_rows",
        (
            "work_orders_number",
            "WORKORDER-00001",
            2,
            "WORKORDER-00001.1",
            "WORKORDER-00001.2",
            5,
        ),
    ),
    "history_feed_funnel": table(
        "created_month stage record_count",
        ("2025-01", "FED", 4),
        *[("2025-01", stage, 1) for stage in ("SUPERSEDED", "OTHER_SITE", "NO_TASK")],
        ("unknown", "OTHER_SITE", 1),
    ),
    "feed_reconciliation": table(
        "inspectionid finding",
        (uuid(1), "OUTDATED"),
        (uuid(2), "PROJECT"),
        (uuid(3), "MISSING"),
        (uuid(4), "MISSING"),
        (hex_uuid(2), "ORPHAN"),
        (uuid(8), "ORPHAN"),
        (uuid(9), "ORPHAN"),
    ),
    "feed_change_log": table(
        "inspectionid erased_count resent changed_columns",
        (
            uuid(1),
            1,
            True,
            "access_type,additional_information,cover_shape,createdate_dttm,elevation,facility_id,facility_type,"
            "lastupdate_dttm,manhole_number,mh_use,project,street,total_length,wall_depth,wall_material,"
            "work_order_uuid,workorder",
        ),
    ),
    "legacy_rule_differences": table(
        "facility_type column_name same_rows current_only_rows legacy_only_rows different_rows",
        *[
            (
                facility_type,
                column,
                *[
                    int(i == _MISMATCH_COUNTS.get((facility_type, column), 0))
                    for i in range(4)
                ],
            )
            for facility_type in (1, 2, 4, 8)
            for column in COMPARED_COLUMNS
        ],
    ),
    "eligible_counts_per_project": table(
        "project_sid inspection_count macp_count unknown_count", (B, 1, 1, 0)
    ),
    "project_expected_totals": table(
        "project_sid pacp_expected_inspection_count pacp_expected_linear_feet macp_expected_inspection_count",
        (A, 1, 10.0, 1),
        (uuid(400), 0, 0.0, 0),
    ),
    "request_field_gaps": table(
        "kind area field_name empty_share",
        ("PACP", "UNKNOWN", "total_length", 0.0),
        *[
            (kind, "UNKNOWN", field, 1.0)
            for kind, fields in _REQUEST_FIELDS.items()
            for field in fields.split()
        ],
    ),
    "stuck_inspections": table(
        "inspectionid reason waiting_days",
        (uuid(2), "TASK_NOT_POLLED", 365),
        (uuid(8), "DUE", 364),
        (uuid(9), "NOT_STAGED", None),
    ),
    "inspection_backlog_daily": table(
        "kind backlog_day opened closed backlog oldest_days",
        ("MACP", date(2025, 1, 1), 2, 0, 2, 0),
        ("MACP", date(2025, 1, 2), 0, 1, 1, 1),
        ("PACP", date(2025, 1, 1), 0, 0, 0, None),
        ("PACP", date(2025, 1, 2), 1, 0, 1, 0),
    ),
    "unconfirmed_deliveries": table(
        "inspectionid finding reply_id",
        (uuid(1), "REFUSED", 3),
        (hex_uuid(2), "NO_REPLY", None),
    ),
    "run_summary": table(
        "item_kind outcome item_count outcome_share top_message",
        ("PROJECT", "SENT", 1, 0.5, None),
        ("PROJECT", "ERROR", 1, 0.5, None),
        ("INSPECTION", "SENT", 1, 1.0, "OK"),
        ("CHANGE", "SUCCESS", 1, 0.5, "NA"),
        ("CHANGE", "FAILED", 1, 0.5, FAULT),
    ),
    "delivery_retry_report": table(
        "endpoint call_count fault_count final_result elapsed_ms early_retries gave_up_early",
        ("PROJECT", 1, 0, "REFUSED", None, 0, False),
        ("INSPECTION", 2, 0, "REFUSED", 61_000, 0, False),
        ("CHANGE", 3, 3, "FAULT", 5000, 1, True),
        ("CHANGE", 1, 0, "SUCCESS", None, 0, False),
    ),
    "facility_inspection_intervals": table(
        "facilityoi visit_count last_workhistoryoi longest_gap_days quick_returns",
        (1, 2, 2, 2, 1),
        *[
            (facility_oi, 1, facility_oi + 1, None, 0)
            for facility_oi in (2, 3, 4, 5, 7)
        ],
        (6, 0, None, None, 0),
    ),
    "area_inspection_coverage": table(
        "area pipe_count inspected_pipes total_length inspected_length coverage",
        ("NORTH", 2, 1, 40.0, 30.0, 0.75),
        ("UNKNOWN", 2, 0, 0.0, 0.0, None),
    ),
    "inspection_volume_totals": table(
        "total_level site_oi inspection_type inspection_count facility_count task_count",
        ("ALL", None, None, 8, 6, 4),
        ("SITE", 58, None, 5, 4, 2),
        ("SITE", 7, None, 3, 2, 2),
        *[(level, 58, "MACP", 3, 2, 1) for level in ("KIND", "MONTH")],
        *[
            (level, site, kind, 1, 1, 1)
            for level in ("KIND", "MONTH")
            for site, kind in (
                (58, "PACP"),
                (58, "LACP"),
                (7, "MACP"),
                (7, "PACP"),
                (7, "LACP"),
            )
        ],
    ),
    "stream_history_latest": table(
        "inspectionid workhistoryoi version_count",
        (uuid(1), 2, 2),
        *[(uuid(number), number + 1, 1) for number in (2, 3, 4, 5)],
        ("{x}", 8, 1),
    ),
    "stream_daily_inspections": table(
        "last_created_at site_oi inspection_type inspection_count",
        (at(1), 58, "MACP", 2),
        (at(1), 58, "LACP", 1),
        (at(3), 58, "MACP", 1),
        (at(2), 58, "PACP", 1),
        (at(2), 7, "PACP", 1),
        (at(2), 7, "LACP", 1),
    ),
    "stream_wr_latest_state": table(
        "requestid change_count last_changeid milestone", ("R1", 4, 4, "RECEIVED")
    ),
    "stream_change_reply_match": table(
        "changeid reply_id delay_ms",
        (3, 4, 1000),
        (3, 5, 3000),
        (3, 6, 5000),
        *[(change_id, None, None) for change_id in (1, 2, 4)],
    ),
    "stream_fault_bursts": table(
        "endpoint first_fault_at last_fault_at fault_count",
        ("CHANGE", at(1, 10, 0, 1), at(1, 10, 0, 5), 3),
    ),
    "approx_facilities_inspected": table(
        "site_oi time_period facility_estimate",
        *[
            (site, period, count)
            for site, count in ((58, 4), (7, 1), (None, 1))
            for period in ("2025-01", "2025", "all")
        ],
    ),
    "approx_reply_latency": table(
        "endpoint sent_month call_count p50_ms p99_ms",
        ("INSPECTION", "2025-01", 2, 1000, 1000),
        ("CHANGE", "2025-01", 3, 1000, 1000),
    ),
    "approx_heavy_tasks": table(
        "wotask_oi row_estimate total_rows",
        (1, 5, 9),
        *[(task_oi, 1, 9) for task_oi in (2, 3, 4, 99)],
    ),
    "pipe_network_components": table(
        "node_id component_id node_count pipe_count",
        *[(node, "CB2", 3, 2) for node in ("CB2", "MH1", "OUT")],
        *[(node, "L1", 2, 2) for node in ("L1", "L2")],
    ),
    "pipe_outfall_trace": table(
        "node_id outfall_id hops",
        ("CB2", "OUT", 2),
        ("MH1", "OUT", 1),
        ("OUT", "OUT", 0),
        ("L1", None, None),
        ("L2", None, None),
    ),
    "pipe_upstream_coverage": table(
        "node_id upstream_pipes upstream_length uninspected_pipes",
        ("CB2", 0, 0.0, 0),
        ("MH1", 1, 30.0, 0),
        ("OUT", 2, 40.0, 1),
        ("L1", 2, 0.0, 2),
        ("L2", 2, 0.0, 2),
    ),
    "pipe_flow_loops": table("pipeoi loop_id loop_nodes", (3, "L1", 2), (4, "L1", 2)),
}
