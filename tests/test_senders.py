"""Tests for the outbox contents of both senders and for idempotent restarts."""

import json
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest

from drainfeed.plans import shipping, work_requests
from drainfeed.settings import Settings
from drainfeed.sources.runs import current_state
from drainfeed.statements import load_statement
from drainfeed.streaming.senders import stream_ship_run, stream_wr_change_sync
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    hex_uuid,
    crash_before_publish,
    uuid,
    write_rows,
    write_source,
    read_output,
    read_output_lines,
)


def assert_outboxes_match_log(log_rows, spark, output):
    project_sids = sorted(row.sid for row in log_rows if row.item_kind == "PROJECT")
    inspections = [row for row in log_rows if row.item_kind == "INSPECTION"]
    assert project_sids and inspections
    for outbox in (shipping.PROJECT_DOCUMENTS, shipping.PROJECT_REQUESTS):
        assert (
            sorted(
                json.loads(line)["sid"]
                for line in read_output_lines(spark, output, outbox)
            )
            == project_sids
        )
    archived_df = read_output(spark, output, shipping.INSPECTION_DOCUMENTS).select(
        "inspectionid"
    )
    assert_same_rows(archived_df, [[row.sid] for row in inspections])
    requests = map(
        json.loads, read_output_lines(spark, output, shipping.INSPECTION_REQUESTS)
    )
    routed_sids = sorted(
        row.sid for row in inspections if not row.message.startswith("Unknown")
    )
    assert (
        sorted(request["items"][0]["header"]["InspectionID"] for request in requests)
        == routed_sids
    )
    failed_projects = [
        [row.sid]
        for row in log_rows
        if (row.item_kind, row.outcome) == ("PROJECT", "ERROR")
    ]
    assert_same_rows(
        read_output(spark, output, shipping.FAILURE_NOTICES).select("project_sid"),
        failed_projects,
    )


@pytest.mark.parametrize(
    "job, stops",
    [
        (
            shipping.ship_run,
            ["project_requests", "journal/inspection_calls", "tables/inspection_feed"],
        ),
        (stream_ship_run, ["inspection_requests.*batch=1"]),
    ],
    ids=["batch", "stream"],
)
def test_sender_sends_exactly_once_after_crash(spark, small_source, output, job, stops):
    for crash_point in stops:
        with crash_before_publish(crash_point):
            job(spark, small_source, output)
    log_df = job(spark, small_source, output)
    assert_matches_sql(log_df, load_statement("ship_run"), small_source)
    assert_outboxes_match_log(log_df.collect(), spark, output)
    feed_df = current_state(spark, small_source, output)["inspection_feed"]
    statuses = (
        log_df.join(feed_df, log_df.sid == feed_df.inspectionid)
        .select("outcome", "feed_status")
        .collect()
    )
    assert all(
        (outcome == "SENT") == (status == "SENT") for outcome, status in statuses
    )
    assert (
        shipping.ship_projects(spark, small_source, output)
        .filter("outcome = 'SENT'")
        .isEmpty()
    )


def test_full_cycle_resumes_between_stages(spark, small_source, output):
    for crash_point in ("journal/project_calls", "inspection_feed/.*sent"):
        with crash_before_publish(crash_point):
            shipping.feed_full_cycle(spark, small_source, output)
    result_df = shipping.feed_full_cycle(spark, small_source, output)
    assert_matches_sql(result_df, load_statement("feed_full_cycle"), small_source)
    archived_df = read_output(spark, output, shipping.INSPECTION_DOCUMENTS).select(
        "inspectionid"
    )
    assert_same_rows(
        archived_df, result_df.filter("outcome IS NOT NULL").select("inspectionid")
    )


@pytest.fixture
def one_project(tmp_path):
    inspection = {
        "inspectionid": uuid(1),
        "project_sid": uuid(0),
        "inspection_type": "PACP",
        "feed_status": "NEW",
    }
    raw_uuids = ["q83vAAAAAAAAAAAAAAAAAA==", "not a uuid", hex_uuid(0)]
    return write_source(
        tmp_path,
        task_staging=[
            {"staging_id": n, "task_uuid": text, "feed_status": "NEW"}
            for n, text in enumerate(raw_uuids)
        ],
        inspection_feed=[
            inspection
            | {"street": 'Søndre "A" \\ 😀', "total_length": 1e-5, "material": ""}
        ],
    )


def test_project_sent_with_base64_uuid_sends_inspections_when_hex_row_arrives(
    spark, one_project, output
):
    log_df = stream_ship_run(spark, one_project, output).select(
        "item_kind", "outcome", "inspection_count"
    )
    assert_same_rows(log_df, [("PROJECT", "SENT", 1), ("INSPECTION", "SENT", None)])
    assert read_output(spark, output, "quarantine/staged_tasks").select(
        "reason"
    ).collect() == [("task_uuid is invalid",)]


def list_part_files(output, *folders):
    return {path for folder in folders for path in Path(output, folder).rglob("part-*")}


def test_stream_skips_projects_already_sent_by_batch_sender(
    spark, small_source, output
):
    failed_df = shipping.ship_run(spark, small_source, output).filter(
        "item_kind = 'PROJECT' AND outcome = 'ERROR'"
    )
    rejected_rows = read_output(spark, output, shipping.REJECTED_TASKS).collect()
    assert_same_rows(stream_ship_run(spark, small_source, output, batches=2), failed_df)
    assert_same_rows(read_output(spark, output, shipping.REJECTED_TASKS), rejected_rows)


@pytest.mark.parametrize("arrival", ["new file", "rewritten file", "rewritten row"])
def test_stream_sends_updates_and_skips_unchanged_input(
    spark, tmp_path, output, arrival
):
    initial = {
        "staging_id": 1,
        "task_uuid": hex_uuid(0),
        "feed_status": "NEW",
        "wotasktitle": "Flush",
    }
    invalid = {"staging_id": 2, "task_uuid": "?", "feed_status": "NEW"}
    update = initial | {"feed_status": "UPDATED", "wotasktitle": "Jet"}
    update["staging_id"] = 1 if arrival == "rewritten row" else 3
    path = tmp_path / "task_staging.parquet"
    write_rows(
        path / "0.parquet" if arrival == "new file" else path,
        "task_staging",
        [initial, invalid],
    )
    source = write_source(tmp_path)
    assert stream_ship_run(spark, source, output, batches=1).count() == 1

    files_before = list_part_files(output, "outbox", "quarantine", "inbox")
    assert stream_ship_run(spark, source, output).isEmpty()
    assert list_part_files(output, "outbox", "quarantine", "inbox") == files_before

    rows = {
        "new file": [update],
        "rewritten file": [initial, invalid, update],
        "rewritten row": [update, invalid],
    }[arrival]
    write_rows(
        path / "1.parquet" if arrival == "new file" else path, "task_staging", rows
    )
    stream_ship_run(spark, source, output, batches=1)
    requests = map(
        json.loads, read_output_lines(spark, output, shipping.PROJECT_REQUESTS)
    )
    assert sorted(request["name"] for request in requests) == ["Flush", "Jet"]
    assert read_output(spark, output, shipping.REJECTED_TASKS).select(
        "staging_id"
    ).collect() == [(2,)]


def test_stream_sends_latest_project_row_regardless_of_batching(
    spark, tmp_path, output
):
    rows = [
        {
            "staging_id": n,
            "task_uuid": hex_uuid(0),
            "feed_status": "NEW",
            "wotasktitle": f"Take {n}",
        }
        for n in (1, 2)
    ]
    stream_ship_run(spark, write_source(tmp_path, task_staging=rows), output, batches=2)
    (request,) = map(
        json.loads, read_output_lines(spark, output, shipping.PROJECT_REQUESTS)
    )
    assert request["name"] == "Take 2"


def test_stream_skips_changes_already_sent_by_batch_sender(spark, tmp_path, output):
    work_requests.wr_change_sync(
        spark, write_source(tmp_path, wr_changes=[{"changeid": 1}]), output
    )
    source = write_source(
        tmp_path, wr_changes=[{"changeid": 1}, {"changeid": 2}, {"changeid": 2}]
    )
    assert stream_wr_change_sync(spark, source, output, batches=1).count() == 2
    assert_same_rows(
        read_output(spark, output, work_requests.CHANGE_MESSAGES).select("changeid"),
        [[1], [2]],
    )


@pytest.mark.parametrize(
    "job, dataset, column",
    [
        (shipping.project_documents, shipping.PROJECT_DOCUMENTS, "document"),
        (shipping.project_requests, shipping.PROJECT_REQUESTS, "request"),
        (shipping.lacp_requests, shipping.INSPECTION_REQUESTS, "request"),
        (shipping.macp_requests, shipping.INSPECTION_REQUESTS, "request"),
        (shipping.pacp_requests, shipping.INSPECTION_REQUESTS, "request"),
        (shipping.inspection_documents, shipping.INSPECTION_DOCUMENTS, None),
        (shipping.ship_failure_notices, shipping.FAILURE_NOTICES, None),
        (work_requests.wr_update_messages, work_requests.CHANGE_MESSAGES, None),
        (work_requests.wr_fault_alerts, work_requests.FAULT_ALERTS, None),
    ],
)
def test_written_output_matches_returned_rows(
    spark, data_dir, output, job, dataset, column
):
    result_df = job(spark, str(data_dir / "sf0.01"), output)
    assert not result_df.isEmpty()
    if column:
        assert read_output_lines(spark, output, dataset) == sorted(
            row[column] for row in result_df.collect()
        )
    else:
        expected_df = result_df.drop("document_base64")
        assert_same_rows(
            read_output(spark, output, dataset).select(expected_df.columns), expected_df
        )


def test_requeue_resends_failed_inspection(spark, tmp_path, one_project, output):
    fault = {"reply_id": 1, "endpoint": "INSPECTION", "sid": uuid(1)}
    shipping.ship_run(spark, write_source(tmp_path, service_replies=[fault]), output)
    write_source(
        tmp_path, service_replies=[fault, fault | {"reply_id": 2, "success": True}]
    )
    assert shipping.requeue_stranded_tasks(spark, one_project, output).collect() == [
        (2, hex_uuid(0), 1)
    ]
    log_df = shipping.ship_run(spark, one_project, output).select(
        "item_kind", "outcome"
    )
    assert_same_rows(log_df, [("PROJECT", "SENT"), ("INSPECTION", "SENT")])


def test_settings_are_applied_to_payloads(spark, one_project, output):
    settings = Settings(city="O'Town", account_sid="a-9", run_time="2030-01-01T00:00Z")
    shipping.ship_run(spark, one_project, output, settings)
    (project,) = map(
        json.loads, read_output_lines(spark, output, shipping.PROJECT_REQUESTS)
    )
    assert (project["account"], project["date_finished"]) == (
        {"sid": "a-9"},
        "2030-01-01T00:00Z",
    )
    (request,) = spark.read.json(f"{output}/{shipping.INSPECTION_REQUESTS}").collect()
    header = {
        "InspectionID": uuid(1),
        "Total_Length": 1e-5,
        "Street": 'Søndre "A" \\ 😀',
        "City": "O'Town",
    }
    assert (request.kind, request["items"][0].header.asDict()) == ("PACP", header)


def test_audit_parses_archive_and_quarantines_malformed_documents(
    spark, one_project, output
):
    shipping.ship_run(spark, one_project, output)
    archive = f"{output}/{shipping.INSPECTION_DOCUMENTS}"
    # These malformed documents are synthetic test data.
    malformed_sql = """VALUES ('cut', '{"items":[{"header":{"City":"x"'), ('hollow', '{"items":[]}'), ('null', NULL)"""
    spark.sql(f"{malformed_sql} AS t(file_name, document)").write.parquet(
        f"{archive}/run=other/batch=0"
    )
    audited_df = shipping.audit_documents(spark, archive, output).select(
        "file_name", "street", "total_length", "project"
    )
    assert audited_df.collect() == [
        (f"inspect_{uuid(0)}_{uuid(1)}.json", 'Søndre "A" \\ 😀', 1e-5, None)
    ]
    quarantined_df = read_output(
        spark, output, "quarantine/unreadable_documents"
    ).select("file_name")
    assert_same_rows(quarantined_df, [["cut"], ["hollow"], ["null"]])


@pytest.mark.parametrize(
    "job, stop",
    [
        (work_requests.wr_change_sync, "tables/wr_changes"),
        (stream_wr_change_sync, r"wr_changes/.*\.1\.outcomes"),
    ],
    ids=["batch", "stream"],
)
def test_change_sync_writes_messages_and_alerts_exactly_once_after_crash(
    spark, small_source, output, job, stop
):
    with crash_before_publish(stop):
        job(spark, small_source, output)
    result_df = job(spark, small_source, output)
    assert_matches_sql(result_df, load_statement("wr_change_sync"), small_source)
    job(spark, small_source, output)
    assert_same_rows(
        current_state(spark, small_source, output)["wr_changes"],
        result_df.drop("outcome_source"),
    )
    outboxes = {
        work_requests.CHANGE_MESSAGES: "wr_update_messages",
        work_requests.FAULT_ALERTS: "wr_fault_alerts",
    }
    for dataset, statement_name in outboxes.items():
        assert_matches_sql(
            read_output(spark, output, dataset),
            load_statement(statement_name),
            small_source,
        )


def test_replay_skips_superseded_changes(spark, tmp_path, output):
    base_change = {"requestid": "WR1", "changed_milestone_type": "DONE"}
    statuses = ["FAILED", "SUCCESS", "FAILED"]
    changes = [
        base_change | {"changeid": n, "call_status": status}
        for n, status in enumerate(statuses)
    ]
    replies = [
        {"reply_id": n, "endpoint": "CHANGE", "changeid": n, "success": True}
        for n in range(3)
    ]
    source = write_source(tmp_path, wr_changes=changes, service_replies=replies)
    work_requests.wr_failed_replay(spark, source, output)
    assert read_output(spark, output, work_requests.CHANGE_MESSAGES).select(
        "changeid"
    ).collect() == [(2,)]
    stored_df = current_state(spark, source, output)["wr_changes"].select(
        "changeid", "call_status"
    )
    assert_same_rows(stored_df, [(0, "FAILED"), (1, "SUCCESS"), (2, "SUCCESS")])


def test_changes_round_trip_through_xml_request_bodies(spark, tmp_path):
    edge_case = {
        "changeid": 1,
        "requestid": ' <a&"é😀]]>\r\n',
        "created_dt": datetime(2025, 7, 1, 12, 0, 0, 5),
    }
    source = write_source(
        tmp_path,
        wr_changes=[
            edge_case,
            edge_case,
            {"changeid": 2, "changed_milestone_type": "\x01"},
        ],
    )
    bodies = (
        work_requests.wr_service_request_body(spark, source)
        .orderBy("changeid")
        .collect()
    )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert [
        {element.tag: element.text for element in ElementTree.fromstring(row.body)}
        for row in bodies
    ] == [
        {
            "changeid": "1",
            "requestid": edge_case["requestid"],
            "title": edge_case["requestid"] + "-",
            "created_dt": "2025-07-01T06:00:00.000005",
        },
        {
            "changeid": "2",
            "changed_milestone_type": replacement_char,
            "title": f"-{replacement_char}",
        },
    ]
