"""Check that repairs for late replies and missing tasks are applied exactly once, even after a crash."""

from drainfeed.plans import repairs
from drainfeed.plans.shipping import ship_run
from drainfeed.sources.runs import current_state
from tests.support import (
    assert_same_rows,
    hex_uuid,
    crash_after_publish,
    crash_before_publish,
    uuid,
    write_source,
    read_output,
)


def make_inspection(inspection_id, project, status):
    ids = {"inspectionid": uuid(inspection_id), "project_sid": uuid(project)}
    return {**ids, "inspection_type": "PACP", "feed_status": status}


def make_reply(reply_id, endpoint, item_id, success):
    item_key = {"changeid": item_id} if endpoint == "CHANGE" else {"sid": uuid(item_id)}
    return {
        "reply_id": reply_id,
        "endpoint": endpoint,
        "success": success,
        "error_text": f"text {reply_id}",
        **item_key,
    }


def test_late_replies_are_applied_once_even_after_resend(spark, tmp_path, output):
    tables = {
        "inspection_feed": [
            make_inspection(1, 100, " sent") | {"street": "Elm"},
            make_inspection(2, 200, "SENT"),
        ],
        "task_staging": [
            {"staging_id": n, "task_uuid": hex_uuid(n), "feed_status": "SENT"}
            for n in (100, 200, 300)
        ],
        "wr_changes": [
            {"changeid": n, "call_status": s}
            for n, s in [(1, "SUCCESS"), (2, "FAILED"), (3, None)] * 2
        ],
    }
    replies = [
        make_reply(1, "INSPECTION", 1, False),
        make_reply(2, "INSPECTION", 2, False),
        make_reply(3, "INSPECTION", 2, True),
        make_reply(4, "PROJECT", 200, None),
        make_reply(5, "CHANGE", 1, None),
        make_reply(6, "CHANGE", 2, True),
        make_reply(7, "CHANGE", 3, False),
    ]
    source = write_source(tmp_path, **tables, service_replies=replies * 2)
    with crash_before_publish("tables/task_staging/"):
        repairs.store_late_replies(spark, source, output)
    assert_same_rows(
        repairs.store_late_replies(spark, source, output),
        [
            ("INSPECTION", uuid(1), " sent", "NEW", "REFUSED", 1, "text 1"),
            ("PROJECT", "100", "SENT", "UPDATED", "INSPECTION", None, None),
            ("PROJECT", "200", "SENT", "UPDATED", "FAULT", 4, "text 4"),
            ("CHANGE", "1", "SUCCESS", "FAILED", "FAULT", 5, "text 5"),
            ("CHANGE", "2", "FAILED", "SUCCESS", "ACCEPTED", 6, "text 6"),
        ],
    )
    state = current_state(spark, source, output)
    assert_same_rows(
        state["inspection_feed"].select("feed_status", "street"),
        [("NEW", "Elm"), ("SENT", None)],
    )
    outcomes_df = state["wr_changes"].select("changeid", "call_status", "call_error")
    assert_same_rows(
        outcomes_df, [(1, "FAILED", "text 5"), (2, "SUCCESS", "NA"), (3, None, None)]
    )
    assert repairs.store_late_replies(spark, source, output).isEmpty()

    resent_df = ship_run(
        spark, write_source(tmp_path / "silent", **tables), output
    ).select("sid", "outcome")
    assert_same_rows(resent_df, [(uuid(n), "SENT") for n in (1, 100, 200)])
    assert repairs.store_late_replies(spark, source, output).isEmpty()
    write_source(
        tmp_path, service_replies=[*replies, make_reply(8, "INSPECTION", 1, None)]
    )
    assert_same_rows(
        repairs.store_late_replies(spark, source, output).select("item_id"),
        [[uuid(1)], ["100"]],
    )


def test_missing_tasks_are_staged_once_and_unblock_their_inspections(
    spark, tmp_path, output
):
    base64_uuid_row = {
        "staging_id": 7,
        "task_uuid": "q83vAAAAAAAAAAAAAAAAAA==",
        "feed_status": "sent ",
        "wotasktitle": "Jet",
    }
    source = write_source(
        tmp_path,
        inspection_feed=[
            make_inspection(n, project, "NEW")
            for n, project in enumerate([0, 0, 100, 200], start=1)
        ],
        task_staging=[
            base64_uuid_row | {"plndstrtdate_dttm": "2025-01-02"},
            base64_uuid_row | {"staging_id": 6},
        ],
        work_tasks=[
            {
                "workordertaskoi": n,
                "task_uuid": hex_uuid(n // 2 * 100),
                "wotasktitle": f"T{n}",
            }
            for n in range(4)
        ],
    )
    with crash_after_publish("tables/task_staging/"):
        repairs.stage_missing_tasks(spark, source, output)
    unknown_project_row = (uuid(200), 1, "NONE", None, None, None, None, None)
    assert_same_rows(
        repairs.stage_missing_tasks(spark, source, output),
        [
            (
                uuid(0),
                2,
                "STAGING",
                hex_uuid(0).lower(),
                "UPDATED",
                "Jet",
                "2025-01-02",
                None,
            ),
            (uuid(100), 1, "TASK", hex_uuid(100).lower(), "NEW", "T3", None, None),
            unknown_project_row,
        ],
    )
    assert repairs.stage_missing_tasks(spark, source, output).collect() == [
        unknown_project_row
    ]
    assert read_output(spark, output, repairs.UNKNOWN_PROJECTS).select(
        "project_sid"
    ).collect() == [(uuid(200),)]
    ids = sorted(
        row.staging_id
        for row in current_state(spark, source, output)["task_staging"].collect()
    )
    assert ids[:2] == [6, 7] and len(ids) == len(set(ids)) == 4
    sent_df = (
        ship_run(spark, source, output)
        .filter("item_kind = 'INSPECTION' AND outcome = 'SENT'")
        .select("sid")
    )
    assert_same_rows(sent_df, [[uuid(n)] for n in (1, 2, 3)])
