"""Minimal sample dataset for the feed load tests."""

from datetime import datetime

from tests.support import hex_uuid, uuid, write_source

PROJECT, OTHER_PROJECT = uuid(100), uuid(200)


def record(history_id, inspection, task=1, facility=1, day=1):
    ids = {"workhistoryoi": history_id, "wotask_oi": task, "facility_oi": facility}
    return {
        **ids,
        "dr_uuid": hex_uuid(inspection),
        "lastupdate_dttm": datetime(2025, 1, day),
    }


def stored(inspection, project=PROJECT):
    ids = {"inspectionid": uuid(inspection), "project_sid": project, "facilityoi": 1}
    return {
        **ids,
        "inspection_type": "OLD",
        "feed_status": "SENT",
        "lastupdate_dttm": datetime(2025, 1, 1),
    }


def town(source_dir, **overrides):
    """Write source tables with two tasks at site 58, a manhole, an ambiguous pipe/lateral facility and three feed rows."""
    defaults = {
        "work_orders": [{"workordersoi": 1, "site_oi": 58, "wonumber": "W1"}],
        "work_tasks": [
            {"workordertaskoi": 1, "workorder_oi": 1, "task_uuid": PROJECT},
            {
                "workordertaskoi": 2,
                "workorder_oi": 1,
                "task_uuid": OTHER_PROJECT,
                "assetnumber": "é" * 26,
            },
        ],
        "facilities": [
            {"facilityoi": 1, "facilitytype": 1, "facilityid": "MH1"},
            {"facilityoi": 2, "facilitytype": 10, "unknfactype": 6, "facilityid": "U2"},
        ],
        "inspection_feed": [stored(1), stored(2, OTHER_PROJECT), stored(3)],
        "task_staging": [
            {
                "staging_id": 1,
                "task_uuid": hex_uuid(100),
                "feed_status": "SENT",
                "wotasktitle": "Flush",
            },
            {"staging_id": 2, "task_uuid": hex_uuid(200), "feed_status": "SENT"},
        ],
    }
    return write_source(source_dir, **defaults | overrides)


def summarize_feed(feed_df):
    return {
        r.inspectionid: (r.project_sid, r.inspection_type, r.facility_id, r.feed_status)
        for r in feed_df.collect()
    }
