"""Check that job cost scales with the changed data: no stored-table shuffles, needless reads or leftover scratch files.

Files that a job must skip are deliberately corrupted.
"""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from drainfeed.plans import feed, shipping
from drainfeed.sources.folders import Folder, frees_scratch, materialize, scratch_scope
from drainfeed.sources.prepared import PartitionedLookupTable
from drainfeed.sources.runs import current_state
from drainfeed.streaming.history import stream_feed_upsert
from drainfeed.streaming.senders import stream_ship_run, stream_wr_change_sync
from tests.support import (
    assert_same_rows,
    hex_uuid,
    session_settings,
    corrupt_files,
    uuid,
    write_rows,
    write_source,
)
from tests.town import OTHER_PROJECT, PROJECT, record, stored, town


def count_shuffles_above_scans(plan, column: str, num_exchanges: int = 0) -> list[int]:
    """Return the number of exchanges above each bucketed table scan that reads `column`."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffles_above_scans(plan.executedPlan(), column)
    if "drainfeed_" in plan.nodeName():
        return [num_exchanges] * (column in plan.schema().catalogString())
    children, num_exchanges = plan.children(), num_exchanges + (
        "Exchange" in plan.nodeName()
    )
    return [
        count
        for i in range(children.size())
        for count in count_shuffles_above_scans(
            children.apply(i), column, num_exchanges
        )
    ]


def test_upsert_does_not_shuffle_stored_feed(spark, small_source, output):
    expected_count = feed.feed_upsert(spark, small_source, output).count()
    shipping.ship_inspections(spark, small_source, output)
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(
            Folder, "publish", autospec=True, side_effect=Folder.publish
        ) as publish_spy,
    ):
        merged_df = feed.feed_upsert(spark, small_source, output)
        for dataset in (feed.FEED_CHANGES, "tables/inspection_feed"):
            (df,) = [
                call.args[1]
                for call in publish_spy.call_args_list
                if dataset in call.args[0].path
            ]
            assert count_shuffles_above_scans(
                df._jdf.queryExecution().executedPlan(), "project_sid"
            ) == [0]
        assert (
            merged_df.count()
            == len({row.inspectionid for row in merged_df.collect()})
            == expected_count
        )
    assert (
        len(
            list(
                Path(output).glob(
                    "tables/inspection_feed/*3-feed_upsert*/status=NEW/part-*"
                )
            )
        )
        <= 2 * 8
    )


def waiting(inspection_id, project):
    return stored(inspection_id, project) | {
        "inspection_type": "PACP",
        "feed_status": " new",
    }


@pytest.mark.parametrize(
    "sender", [shipping.ship_run, stream_ship_run], ids=["batch", "stream"]
)
def test_sender_skips_files_with_only_sent_rows(spark, tmp_path, output, sender):
    def send(*projects):
        staging_rows = [
            {"staging_id": n, "task_uuid": hex_uuid(n), "feed_status": "NEW"}
            for n in projects
        ]
        for file in (
            set(Path(output, "tables", "inspection_feed").rglob("part-*"))
            - corrupted_files
        ):
            if set(pq.ParquetFile(file).read()["feed_status"].to_pylist()) == {"SENT"}:
                corrupted_files.add(file)
        corrupt_files(corrupted_files)
        log_df = sender(
            spark, write_source(tmp_path, task_staging=staging_rows), output
        )
        return [row.sid for row in log_df.filter("item_kind = 'INSPECTION'").collect()]

    rows = [*map(stored, range(10, 40)), waiting(1, PROJECT), waiting(2, OTHER_PROJECT)]
    corrupted_files = set()
    feed.feed_snapshot(spark, town(tmp_path, inspection_feed=rows), output)
    assert send(100) == [uuid(1)]
    assert send(100, 200) == [uuid(2)]
    assert len(corrupted_files) == 8 + 1


def test_pending_row_list_is_invalidated_when_source_feed_changes(
    spark, tmp_path, output
):
    for rows, expected_id in [
        ([waiting(1, PROJECT)], 1),
        ([waiting(1, PROJECT), waiting(2, PROJECT)], 2),
    ]:
        source = town(tmp_path, inspection_feed=rows)
        assert [
            row.inspectionid
            for row in shipping.ship_inspections(spark, source, output).collect()
        ] == [uuid(expected_id)]
    corrupt_files([tmp_path / "inspection_feed.parquet"])
    assert shipping.ship_inspections(spark, source, output).isEmpty()


def test_partitioned_lookup_reads_at_most_one_partition_per_id(
    spark, output, monkeypatch
):
    monkeypatch.setattr("drainfeed.sources.prepared.IDS_PER_SLICE", 100)
    df = spark.range(-100, 1400).selectExpr("id AS key", "-id AS value")
    table = PartitionedLookupTable(Folder(spark, output), "key", df, df.count)
    corrupt_files(
        file
        for file in Path(output).rglob("part-*")
        if file.parent.name not in ("slice=0", "slice=7")
    )
    ids_df = spark.createDataFrame(
        [[-5], [701], [701], [799], [None], [1_500_000_000_000]], "id long"
    )
    assert_same_rows(table.exactly(ids_df), [(-5, 5), (701, -701), (799, -799)])


def test_micro_batch_reads_only_referenced_partitions_until_source_changes(
    spark, tmp_path, output, monkeypatch
):
    def make_facilities(prefix):
        return [
            {"facilityoi": n, "facilitytype": 1, "facilityid": f"{prefix}{n}"}
            for n in range(50)
        ]

    def ingest_record(record_id, lookup_id):
        path = tmp_path / "work_history.parquet" / f"{record_id}.parquet"
        write_rows(
            path,
            "work_history",
            [record(record_id, record_id, task=lookup_id, facility=lookup_id)],
        )
        result_df = stream_feed_upsert(spark, str(tmp_path), output)
        return (
            result_df.filter(f"inspectionid = '{uuid(record_id)}'")
            .select("project_sid", "facility_id")
            .first()
        )

    monkeypatch.setattr("drainfeed.sources.prepared.IDS_PER_SLICE", 10)
    tasks = [
        {"workordertaskoi": n, "workorder_oi": 1, "task_uuid": uuid(n)}
        for n in range(50)
    ]
    (tmp_path / "work_history.parquet").mkdir()
    town(tmp_path, facilities=make_facilities("MH"), work_tasks=tasks)
    assert ingest_record(4, 5) == (uuid(5), "MH5")
    corrupt_files(
        file
        for file in Path(output, "prepared").rglob("part-*")
        if file.parent.name != "slice=3"
    )
    assert ingest_record(5, 35) == (uuid(35), "MH35")
    write_source(tmp_path, facilities=make_facilities("CB"))
    assert ingest_record(6, 36) == (uuid(36), "CB36")


def test_change_stream_keeps_one_state_row_per_id_range(spark, tmp_path, output):
    ids = [*range(-10, 20_000), 2**63 - 1, -(2**63)]
    edge_case_row = {
        "changeid": 2**53 + 1,
        "requestid": "é\x00",
        "created_dt": datetime(9999, 12, 30, 0, 0, 0, 1),
    }
    for name, batch_ids in [("first", ids[::2]), ("second", ids + ids[:99])]:
        rows = [{"changeid": n} for n in batch_ids] + [edge_case_row]
        write_rows(
            tmp_path / "wr_changes.parquet" / f"{name}.parquet", "wr_changes", rows
        )
    result_df = stream_wr_change_sync(spark, write_source(tmp_path), output, batches=2)
    sent_ids = pq.read_table(f"{output}/outbox/change_messages", columns=["changeid"])[
        "changeid"
    ].to_pylist()
    assert sorted(sent_ids) == sorted([*ids, edge_case_row["changeid"]])
    assert result_df.filter("requestid IS NOT NULL").select(
        *edge_case_row
    ).collect() == [tuple(edge_case_row.values())]
    state_reader = spark.read.format("statestore").option("stateVarName", "seen")
    assert state_reader.load(f"{output}/progress/stream_wr_change_sync").count() == 6


def test_completed_job_cleans_up_only_its_own_scratch_files(spark, tmp_path, output):
    checkpoint_dir = tmp_path / "shared"
    source = town(tmp_path, work_history=[record(4, 4)])
    (checkpoint_dir / "step-of-someone-else").mkdir(parents=True)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            assert feed.feed_catch_up(spark, source, output).count() == 1
    assert [folder.name for folder in checkpoint_dir.iterdir()] == [
        "step-of-someone-else"
    ]
    assert current_state(spark, source, output)["inspection_feed"].count() == 4


def test_scratch_files_backing_result_are_retained_until_outer_scope_exits(spark):
    folders = []

    @frees_scratch
    def double_ids_twice(df):
        for _ in range(2):
            df = materialize(df.selectExpr("2 * id AS id"))
            folders.append(Folder(spark, df.inputFiles()[0].rpartition("/")[0]))
        return df

    with scratch_scope():
        assert_same_rows(double_ids_twice(spark.range(2)), [[0], [4]])
        assert [folder.exists() for folder in folders] == [False, True]
    assert not folders[1].exists()
