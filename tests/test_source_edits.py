"""Tests that the senders pick up external edits to the staging source."""

import json
import os
from random import Random

import pytest

from drainfeed.operators.revisions import detect_source_edits, merge_staging_edits
from drainfeed.plans import shipping
from drainfeed.plans.feed import task_status_flip
from drainfeed.plans.repairs import stage_missing_tasks
from drainfeed.sources.runs import SOURCE_EDITS, current_state, open_run
from drainfeed.sources.schemas import TABLE_SCHEMAS, to_ddl
from drainfeed.streaming.senders import stream_ship_run
from tests.support import (
    assert_same_rows,
    hex_uuid,
    corrupt_files,
    crash_before_publish,
    uuid,
    write_rows,
    write_source,
    read_output,
    read_output_lines,
)
from tests.town import record, town


def task(staging_id, status="NEW", title="Flush"):
    return {
        "staging_id": staging_id,
        "task_uuid": hex_uuid(staging_id),
        "feed_status": status,
        "wotasktitle": title,
    }


def make_inspection(number, project):
    return {
        "inspectionid": uuid(number),
        "project_sid": uuid(project),
        "inspection_type": "PACP",
        "feed_status": "NEW",
    }


def read_sent_project_names(spark, output):
    return sorted(
        json.loads(line)["name"]
        for line in read_output_lines(spark, output, shipping.PROJECT_REQUESTS)
    )


def test_merge_matches_reference_implementation_on_random_edits(spark):
    rng = Random(0)

    def make_rows(ids):
        statuses = ["NEW", "new", None]
        titles = ["", None]
        return {
            n: (n, hex_uuid(n), rng.choice(statuses), rng.choice(titles), None, None)
            for n in ids
        }

    snapshot = make_rows(range(200))
    source = make_rows(range(20, 230))
    stored = make_rows(range(200))
    edits = {n: row for n, row in source.items() if row != snapshot.get(n)}
    dfs = [
        spark.createDataFrame(rows.values(), to_ddl(TABLE_SCHEMAS["task_staging"]))
        for rows in (source, stored, snapshot)
    ]
    assert_same_rows(merge_staging_edits(*dfs), (stored | edits).values())
    edits_df = detect_source_edits(dfs[0], dfs[2]).select("staging_id", "edit")
    assert_same_rows(
        edits_df, [(n, "CHANGED" if n in snapshot else "ADDED") for n in edits]
    )


@pytest.mark.parametrize(
    "sender", [shipping.ship_run, stream_ship_run], ids=["batch", "stream"]
)
def test_edited_row_is_resent_once_if_eligible(spark, tmp_path, output, sender):
    def poll(*tasks):
        write_rows(
            tmp_path / "task_staging.parquet" / "all.parquet",
            "task_staging",
            list(tasks),
        )
        source = write_source(tmp_path, inspection_feed=[make_inspection(9, project=1)])
        log_df = sender(
            spark,
            source,
            output,
            **({"batches": 1} if sender is stream_ship_run else {}),
        )
        return sorted(int(row.sid[-2:]) for row in log_df.collect())

    assert poll(task(1), task(2), task(3), task(4)) == [1, 2, 3, 4, 9]
    edited_tasks = (
        task(1, "UPDATED"),
        task(2, title="Jet"),
        task(3, "HOLD"),
        task(4),
        task(5),
    )
    assert poll(*edited_tasks) == [1, 2, 5]
    assert poll(*edited_tasks[:2], task(3)) == [3]
    assert read_sent_project_names(spark, output) == ["Flush"] * 7 + ["Jet"]
    journal_df = (
        read_output(spark, output, SOURCE_EDITS)
        .filter("edit = 'CHANGED'")
        .select("staging_id", "edited_columns")
    )
    assert_same_rows(
        journal_df,
        [
            (1, "feed_status"),
            (2, "wotasktitle"),
            (3, "feed_status"),
            (3, "feed_status"),
        ],
    )


def test_crash_recovery_preserves_edits_made_before_and_during_downtime(
    spark, tmp_path, output
):
    source = write_source(tmp_path, task_staging=[task(1, title="A"), task(2, "SENT")])
    shipping.ship_projects(spark, source, output)
    write_source(tmp_path, task_staging=[task(1, title="B"), task(2, "SENT")])
    assert (
        current_state(spark, source, output)["task_staging"]
        .filter("feed_status = 'NEW'")
        .count()
        == 1
    )
    with crash_before_publish("task_staging_as_seen"):
        shipping.ship_poll(spark, source, output)
    write_source(tmp_path, task_staging=[task(1, title="C"), task(2, "SENT")])
    with crash_before_publish("task_staging/.*sent"):
        shipping.ship_poll(spark, source, output)
    report_df = shipping.ship_poll(spark, source, output).select(
        "staging_id", "edited", "outcome", "inspection_count"
    )
    assert_same_rows(report_df, [(1, True, "SENT", 0), (2, False, "SKIPPED", None)])
    assert read_sent_project_names(spark, output) == ["A", "B"]
    shipping.ship_projects(spark, source, output)
    assert read_sent_project_names(spark, output) == ["A", "B", "C"]


def test_earlier_edit_does_not_overwrite_later_status_update(spark, tmp_path, output):
    shipping.ship_projects(
        spark, town(tmp_path, task_staging=[task(100, "SENT")]), output
    )
    source = town(
        tmp_path, task_staging=[task(100, "SENT", "Jet")], work_history=[record(4, 4)]
    )
    task_status_flip(spark, source, output)
    shipping.ship_projects(spark, source, output)
    assert read_sent_project_names(spark, output) == ["Jet"]


def test_later_source_row_supersedes_backfilled_task(spark, tmp_path, output):
    work_task = {"workordertaskoi": 1, "task_uuid": hex_uuid(1), "wotasktitle": "Old"}
    source = write_source(
        tmp_path,
        inspection_feed=[make_inspection(9, project=1)],
        work_tasks=[work_task],
    )
    stage_missing_tasks(spark, source, output)
    shipping.ship_projects(
        spark, write_source(tmp_path, task_staging=[task(1, title="New")]), output
    )
    assert read_sent_project_names(spark, output) == ["New"]


def write_staging_file(source_dir, name, mtime, *tasks):
    """Write a staging file under `source_dir` and set its modification time to `mtime` (epoch seconds)."""
    path = source_dir / "task_staging.parquet" / f"{name}.parquet"
    write_rows(path, "task_staging", list(tasks))
    os.utime(path, (mtime, mtime))
    return path


def poll_source_edits(spark, source, output):
    with open_run(spark, source, output, "poll") as run:
        run.staging()
        return sorted(
            map(tuple, run.source_edits.select("staging_id", "wotasktitle").collect())
        )


def test_poll_reads_only_changed_files_and_ignores_stale_rows_in_late_files(
    spark, tmp_path, output
):
    unchanged_file = write_staging_file(tmp_path, "a", 100, task(1), task(2))
    write_staging_file(tmp_path, "b", 200, task(3), task(4))
    source = write_source(tmp_path)
    assert poll_source_edits(spark, source, output) == []
    corrupt_files([unchanged_file])
    write_staging_file(tmp_path, "b", 400, task(3, title="Jet"), task(4))
    assert poll_source_edits(spark, source, output) == [(3, "Jet")]

    write_staging_file(
        tmp_path, "late", 300, task(2, title="Reline"), task(3, title="Stale")
    )
    titles_df = current_state(spark, source, output)["task_staging"].select(
        "staging_id", "wotasktitle"
    )
    assert_same_rows(titles_df, [(1, "Flush"), (2, "Reline"), (3, "Jet"), (4, "Flush")])
    assert poll_source_edits(spark, source, output) == [(2, "Reline")]

    corrupt_files(
        [
            *unchanged_file.parent.iterdir(),
            *(tmp_path / "output" / "tables").rglob("*.parquet"),
        ]
    )
    assert poll_source_edits(spark, source, output) == []


@pytest.mark.parametrize(
    "stop", ["polled_files", "source_edits", "task_staging_as_seen"]
)
def test_file_arriving_during_downtime_is_ingested_once(spark, tmp_path, output, stop):
    write_staging_file(tmp_path, "a", 100, task(1), task(2))
    source = write_source(tmp_path)
    poll_source_edits(spark, source, output)
    write_staging_file(tmp_path, "b", 200, task(1, title="Jet"))
    with crash_before_publish(stop):
        poll_source_edits(spark, source, output)
    write_staging_file(tmp_path, "c", 300, task(2, title="Reline"))
    assert poll_source_edits(spark, source, output) + poll_source_edits(
        spark, source, output
    ) == [(1, "Jet"), (2, "Reline")]
