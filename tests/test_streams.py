"""Tests for stateful streams under restarts, duplicate delivery and late-arriving data."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from drainfeed.sources.runs import open_run
from drainfeed.statements import load_statement
from drainfeed.streaming import history, monitors
from drainfeed.streaming.runner import run_available_batches, read_stream
from tests.support import (
    assert_matches_sql,
    crash_after_publish,
    write_rows,
    write_source,
    read_output,
)

NOON = datetime(2025, 6, 1, 12)


@pytest.mark.parametrize(
    "job",
    [
        history.stream_history_latest,
        history.stream_daily_inspections,
        monitors.stream_wr_latest_state,
        monitors.stream_change_reply_match,
        monitors.stream_fault_bursts,
    ],
    ids=lambda job: job.__name__,
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, small_source, output, job
):
    with crash_after_publish(r"tables/.*\.1\.|change_replies.*batch=1"):
        job(spark, small_source, output)
    assert not Path(output, "progress", job.__name__, "commits", "1").exists()
    assert_matches_sql(
        job(spark, small_source, output), load_statement(job.__name__), small_source
    )


def test_input_is_split_into_micro_batches_with_aqe_enabled(spark, small_source):
    batch_stats = []

    def record_batch_stats(batch, batch_df):
        batch_stats.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    with open_run(spark, small_source, None, "look") as run:
        run_available_batches(
            run, read_stream(run, "work_history", batches=4), record_batch_stats
        )
        assert (
            sum(count for count, _ in batch_stats) == run.tables["work_history"].count()
        )
    assert [aqe_enabled for _, aqe_enabled in batch_stats] == ["true"] * 4


def fault(reply_id, minutes):
    return {
        "reply_id": reply_id,
        "endpoint": "CHANGE",
        "changeid": 1,
        "replied_at": NOON + timedelta(minutes=minutes),
    }


def test_late_fault_in_backdated_file_merges_two_outages(spark, tmp_path, output):
    def ingest_faults(name, faults):
        path = tmp_path / "service_replies.parquet" / f"{name}.parquet"
        write_rows(path, "service_replies", faults)
        if name == "late":
            os.utime(path, (0, 0))
        outages_df = monitors.stream_fault_bursts(spark, write_source(tmp_path), output)
        return sorted(outages_df.select("first_reply_id", "fault_count").collect())

    assert ingest_faults(
        "early", [fault(n, minutes) for n, minutes in enumerate([0, 5, 15, 35, 36, 46])]
    ) == [(0, 3), (3, 3)]
    assert ingest_faults("late", [fault(9, 25), fault(0, 0)]) == [(0, 7)]


def test_change_is_unmatched_until_reply_arrives(spark, tmp_path, output):
    def collect_matches(**tables):
        result_df = monitors.stream_change_reply_match(
            spark, write_source(tmp_path, **tables), output, batches=1
        )
        return result_df.select("changeid", "reply_id", "delay_ms").collect()

    assert collect_matches(wr_changes=[{"changeid": 1, "created_dt": NOON}]) == [
        (1, None, None)
    ]
    assert collect_matches(
        service_replies=[fault(1, -1), fault(2, 60), fault(3, 61)]
    ) == [(1, 2, 3_600_000)]


def test_reply_matches_change_arriving_in_later_batch(spark, tmp_path, output):
    write_rows(
        tmp_path / "service_replies.parquet" / "0.parquet",
        "service_replies",
        [fault(7, 1)] * 3,
    )
    for changeid in (2, 1):
        change = {"changeid": changeid, "created_dt": NOON}
        write_rows(
            tmp_path / "wr_changes.parquet" / f"{changeid}.parquet",
            "wr_changes",
            [change] * 2,
        )
        result_df = monitors.stream_change_reply_match(
            spark, write_source(tmp_path), output
        )
    assert sorted(result_df.select("changeid", "reply_id").collect()) == [
        (1, 7),
        (2, None),
    ]


def test_replies_for_skewed_key_are_spread_across_tasks(spark, tmp_path, output):
    changes = [{"changeid": n, "created_dt": NOON} for n in range(3000)]
    replies = [fault(n, 1) | {"changeid": n if n % 3 else 1} for n in range(3000)]
    source = write_source(tmp_path, wr_changes=changes, service_replies=replies)
    result_df = monitors.stream_change_reply_match(spark, source, output, batches=1)
    assert result_df.filter("changeid = 1").count() == 1001
    skewed_df = read_output(spark, output, "journal/change_replies").filter(
        "changeid = 1 AND reply_id IS NOT NULL"
    )
    assert (
        max(
            row["count"]
            for row in skewed_df.groupBy(F.input_file_name()).count().collect()
        )
        < 400
    )


def test_records_without_uuid_are_quarantined_once(spark, tmp_path, output):
    records = [
        {"workhistoryoi": 1},
        {"workhistoryoi": 2, "dr_uuid": "-"},
        {"workhistoryoi": 1},
    ]
    assert history.stream_history_latest(
        spark, write_source(tmp_path, work_history=records), output
    ).isEmpty()
    quarantined_df = read_output(spark, output, "quarantine/history_without_uuid")
    assert sorted(row.workhistoryoi for row in quarantined_df.collect()) == [1, 2]
