"""Tests for the output, idempotency and crash recovery of the feed load jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from drainfeed.functions.markup import VIEW_CLEANERS
from drainfeed.plans import feed
from drainfeed.plans.shipping import (
    INSPECTION_DOCUMENTS,
    feed_incremental_cycle,
    ship_projects,
)
from drainfeed.settings import Settings
from drainfeed.sources.runs import current_state
from drainfeed.sources.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from drainfeed.statements import load_statement
from drainfeed.streaming.history import stream_feed_upsert
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    hex_uuid,
    crash_after_publish,
    crash_before_publish,
    uuid,
    write_rows,
    read_output,
)
from tests.town import OTHER_PROJECT, PROJECT, record, stored, summarize_feed, town


@pytest.fixture
def source(tmp_path):
    return town(
        tmp_path, work_history=[record(1, 1), record(2, 2), record(4, 4, facility=2)]
    )


EXPECTED_MERGED_FEED = {
    uuid(1): (PROJECT, "OLD", "MH1", "NEW"),
    uuid(2): (OTHER_PROJECT, "OLD", None, "SENT"),
    uuid(3): (PROJECT, "OLD", None, "SENT"),
    uuid(4): (PROJECT, "LACP", "U2", "NEW"),
}


def test_upsert_writes_feed_and_conflicts_idempotently(spark, source, output):
    assert (
        summarize_feed(feed.feed_upsert(spark, source, output)) == EXPECTED_MERGED_FEED
    )
    assert dict(
        spark.read.parquet(f"{output}/tables/inspection_feed/*").dtypes
    ) == FEED_SCHEMA | {"status": "string"}
    assert (
        summarize_feed(feed.feed_upsert(spark, source, output)) == EXPECTED_MERGED_FEED
    )
    conflicts_df = read_output(spark, output, feed.ID_CONFLICTS).select(
        "workhistoryoi", "reason"
    )
    assert conflicts_df.collect() == [
        (2, f"inspectionid is stored under project {OTHER_PROJECT}")
    ]


def test_kind_priority_and_site_are_configurable(spark, source):
    pipe_priority_df = feed.feed_source_rows(
        spark, source, Settings(kind_priority=("MACP", "PACP", "LACP"))
    )
    assert summarize_feed(pipe_priority_df)[uuid(4)][1] == "PACP"
    assert feed.feed_source_rows(spark, source, Settings(site=57)).isEmpty()


@pytest.mark.parametrize(
    "cleaner, text",
    [("tags_first", "hidden shown"), ("escaped", "shown"), ("thorough", "shown")],
)
def test_view_cleaner_determines_stored_description(spark, tmp_path, cleaner, text):
    task = {
        "workordertaskoi": 1,
        "workorder_oi": 1,
        "task_uuid": PROJECT,
        "longdescript": "<style>hidden</style>shown",
    }
    source = town(tmp_path, work_tasks=[task], work_history=[record(1, 1)])
    assert (
        feed.feed_source_rows(spark, source, Settings(view_cleaner=cleaner))
        .first()
        .additional_information
        == text
    )


def test_status_update_survives_crash_between_feed_and_staging_writes(
    spark, source, output
):
    with crash_before_publish("tables/task_staging/"):
        feed.task_status_flip(spark, source, output)
    assert (
        summarize_feed(current_state(spark, source, output)["inspection_feed"])
        == EXPECTED_MERGED_FEED
    )
    feed.task_status_flip(spark, source, output)
    staging_df = current_state(spark, source, output)["task_staging"].select(
        "staging_id", "feed_status", "wotasktitle"
    )
    assert_same_rows(staging_df, [(1, "UPDATED", "Flush"), (2, "SENT", None)])


def test_inserts_from_earlier_upsert_flag_tasks_once(spark, source, output):
    feed.feed_upsert(spark, source, output)
    assert feed.task_status_flip(spark, source, output).filter("flipped").select(
        "staging_id"
    ).collect() == [(1,)]
    ship_projects(spark, source, output)
    assert feed.task_status_flip(spark, source, output).filter("flipped").isEmpty()


def test_catch_up_skips_delivered_rows_and_snapshot_preserves_its_changes(
    spark, source, output
):
    feed.feed_catch_up(spark, source, output)
    assert summarize_feed(
        feed.feed_snapshot(spark, source, output)
    ) == EXPECTED_MERGED_FEED | {uuid(1): (PROJECT, "OLD", None, "SENT")}


@pytest.mark.parametrize(
    "parts",
    [
        ("workhistoryoi % 2 = 0", "workhistoryoi % 2 = 1"),
        ("workhistoryoi % 2 = 1", "true"),
    ],
    ids=["each run sees its own part", "the second sees all"],
)
def test_catch_up_selects_same_latest_records_regardless_of_history_split(
    spark, tmp_path, output, parts
):
    facilities = [
        {"facilityoi": n, "facilitytype": 1, "facilityid": f"MH{n}"} for n in range(12)
    ]
    history = [record(n, n // 3, facility=n) for n in range(9)]
    history += [
        record(n, 9, facility=n)
        | {"lastupdate_dttm": None, "dr_uuid": "a" * 119 + f"{n}"}
        for n in (10, 11)
    ]
    source = town(
        tmp_path, work_history=history, facilities=facilities, inspection_feed=[]
    )
    table_paths = {table: f"{source}/{table}.parquet" for table in TABLE_SCHEMAS}
    for predicate in parts:
        batch_df = spark.read.parquet(table_paths["work_history"]).filter(predicate)
        feed.feed_catch_up(spark, table_paths | {"work_history": batch_df}, output)
    feed_df = current_state(spark, source, output)["inspection_feed"]
    assert sorted(row.facilityoi for row in feed_df.collect()) == [2, 5, 8, 11]
    assert_same_rows(feed_df, feed.feed_source_rows(spark, source))
    assert feed.feed_catch_up(spark, source, output).isEmpty()


def test_timestamp_tie_updates_externally_loaded_row_only_if_record_differs(
    spark, tmp_path
):
    existing_rows = [
        stored(1),
        stored(2) | {"facilityoi": 2},
        stored(3) | {"facilityoi": None},
    ]
    source = town(
        tmp_path,
        work_history=[record(n, n) for n in (1, 2, 3)],
        inspection_feed=existing_rows,
    )
    merged_df = feed.feed_catch_up(spark, source).select("inspectionid", "merge_action")
    assert_same_rows(merged_df, [(uuid(2), "UPDATED"), (uuid(3), "UPDATED")])


def test_incremental_cycle_delivers_only_pending_changes_despite_crashes(
    spark, tmp_path, output
):
    def collect_attempts(log_df):
        return {row.sid: (row.outcome, row.cause) for row in log_df.collect()}

    first_day = [record(1, 1), record(4, 4), record(5, 5)]
    fault_reply = {"reply_id": 1, "endpoint": "INSPECTION", "sid": uuid(5)}
    source = town(tmp_path, work_history=first_day, service_replies=[fault_reply])
    assert collect_attempts(feed_incremental_cycle(spark, source, output)) == {
        PROJECT: ("SENT", "FLAGGED"),
        uuid(4): ("SENT", "INSERTED"),
        uuid(5): ("ERROR", "INSERTED"),
    }

    second_day = [record(6, 1, day=2), record(7, 7, task=2, day=2)]
    replies = [fault_reply, fault_reply | {"reply_id": 2, "success": True}]
    town(tmp_path, work_history=first_day + second_day, service_replies=replies)
    for crash_point in ("task_staging/.*flip", "inspection_feed/.*sent"):
        with crash_before_publish(crash_point):
            feed_incremental_cycle(spark, source, output)
    assert collect_attempts(feed_incremental_cycle(spark, source, output)) == {
        PROJECT: ("SENT", "REQUEUED"),
        uuid(1): ("ERROR", "UPDATED"),
        uuid(5): ("SENT", "WAITING"),
        OTHER_PROJECT: ("SENT", "FLAGGED"),
        uuid(7): ("SENT", "INSERTED"),
    }
    archived_df = read_output(spark, output, INSPECTION_DOCUMENTS).select(
        "inspectionid"
    )
    assert_same_rows(archived_df, [[uuid(n)] for n in (4, 5, 1, 5, 7)])


def test_insert_absent_avoids_duplicates_and_quarantines_malformed_ids(
    spark, tmp_path, output
):
    source = town(
        tmp_path,
        work_history=[record(1, 1), record(4, 4), record(5, 5) | {"dr_uuid": "short"}],
    )
    with crash_before_publish("tables/inspection_feed"):
        feed.feed_insert_absent(spark, source, output)
    assert [
        row.inspectionid
        for row in feed.feed_insert_absent(spark, source, output).collect()
    ] == [hex_uuid(4)]
    malformed_df = read_output(spark, output, "quarantine/malformed_ids").select(
        "workhistoryoi", "reason"
    )
    assert malformed_df.collect() == [(5, "dr_uuid is not 32 hex digits")]
    assert feed.feed_insert_absent(spark, source, output).isEmpty()
    feed_df = current_state(spark, source, output)["inspection_feed"]
    assert (dict(feed_df.dtypes), feed_df.count()) == (FEED_SCHEMA, 4)


def test_backfill_resumes_reports_oversized_columns_and_requires_empty_feed(
    spark, tmp_path, output
):
    source = town(tmp_path, work_history=[record(1, 1), record(2, 2, task=2)])
    source = {
        table: f"{source}/{table}.parquet"
        for table in TABLE_SCHEMAS
        if table != "inspection_feed"
    }
    with crash_before_publish("quarantine"):
        feed.feed_backfill(spark, source, output)
    assert feed.feed_backfill(spark, source, output).collect() == [
        ("unknown", "MACP", 1, 1, 1)
    ]
    rejected_df = read_output(spark, output, "quarantine/oversized_rows").select(
        "inspectionid", "oversized_columns"
    )
    assert rejected_df.collect() == [(uuid(2), "po_number")]
    with pytest.raises(feed.ConstraintError, match="not empty"):
        feed.feed_backfill(spark, source, output)
    assert feed.feed_snapshot(spark, source, output).count() == 1


def test_id_migration_quarantines_dropped_rows_and_is_idempotent(
    spark, tmp_path, output
):
    source = town(
        tmp_path,
        inspection_feed=[
            stored(1),
            stored(1) | {"inspectionid": hex_uuid(1), "street": "old"},
        ],
    )
    migrated_df = feed.feed_id_migration(spark, source, output)
    dropped_df = read_output(spark, output, "quarantine/merged_away").select(
        "inspectionid", "street", "survivor_id"
    )
    assert dropped_df.collect() == [(hex_uuid(1), "old", uuid(1))]
    assert_same_rows(
        feed.feed_id_migration(spark, source, output).drop("merged_rows"),
        migrated_df.drop("merged_rows"),
    )


def test_stream_upsert_is_correct_after_crash_and_compaction(
    spark, small_source, output, monkeypatch
):
    monkeypatch.setattr("drainfeed.sources.keyed_table.MAX_LAYERS", 2)
    with crash_after_publish(r"inspection_feed/.*\.2\.merge"):
        stream_feed_upsert(spark, small_source, output, batches=4)
    result_df = stream_feed_upsert(spark, small_source, output, batches=4)
    assert_matches_sql(result_df, load_statement("feed_upsert"), small_source)


@pytest.mark.parametrize(
    "order", [(0, 1), (1, 0)], ids=["winners last", "winners first"]
)
def test_stream_upsert_keeps_latest_records_regardless_of_arrival_order(
    spark, tmp_path, output, order
):
    batches = [
        [record(1, 1), record(2, 2), record(4, 4)],
        [
            record(11, 1, task=2, day=2),
            record(12, 2, task=2, day=2),
            record(14, 4, task=2, facility=2),
            record(4, 4),
        ],
    ]
    for batch_index in order:
        write_rows(
            tmp_path / "work_history.parquet" / f"{batch_index}.parquet",
            "work_history",
            batches[batch_index],
        )
        source = town(tmp_path)
        result_df = stream_feed_upsert(spark, source, output)
    assert summarize_feed(result_df)[uuid(1)] == (PROJECT, "OLD", None, "SENT")
    assert summarize_feed(result_df)[uuid(4)] == (OTHER_PROJECT, "LACP", "U2", "NEW")
    assert_matches_sql(result_df, load_statement("feed_upsert"), source)
    staging_df = current_state(spark, source, output)["task_staging"]
    assert staging_df.filter("staging_id = 2").first().feed_status == "UPDATED"


def test_stream_upsert_cleans_only_tasks_in_batch_and_none_when_idle(
    spark, source, output, monkeypatch
):
    def make_cleaner(task):
        return lambda column: F.when(
            F.col("wotask_oi") == task, F.col(column)
        ).otherwise(F.raise_error("needless work"))

    monkeypatch.setitem(VIEW_CLEANERS, "tags_first", make_cleaner(task=1))
    assert (
        summarize_feed(stream_feed_upsert(spark, source, output, batches=1))
        == EXPECTED_MERGED_FEED
    )
    files_before = set(Path(output).rglob("part-*"))
    monkeypatch.setitem(VIEW_CLEANERS, "tags_first", make_cleaner(task=0))
    assert (
        summarize_feed(stream_feed_upsert(spark, source, output))
        == EXPECTED_MERGED_FEED
    )
    assert set(Path(output).rglob("part-*")) == files_before
