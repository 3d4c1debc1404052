"""Check that the incremental load reads only the history files added since the last run."""

from pathlib import Path

from drainfeed.plans import feed
from drainfeed.sources.runs import current_state
from tests.support import (
    assert_same_rows,
    corrupt_files,
    crash_before_publish,
    uuid,
    write_rows,
    read_output,
)
from tests.town import record, town


def test_each_run_reads_only_new_files_and_ledger_counts_them_once(
    spark, tmp_path, output
):
    landing_dir = tmp_path / "work_history.parquet"
    day1_rows = [
        record(1, 1, day=2),
        record(2, 2, day=2),
        record(4, 4, day=2),
        record(4, 4, day=2),
    ]
    day2_rows = [record(5, 5), record(6, 4, day=3), record(7, 1, facility=2)]
    write_rows(landing_dir / "monday" / "a.parquet", "work_history", day1_rows[:2])
    write_rows(landing_dir / "monday" / "b.parquet", "work_history", day1_rows[2:])
    source = town(tmp_path)
    with crash_before_publish("delivery_ledger"):
        feed.load_history_files(spark, source, output)
    write_rows(landing_dir / "tuesday.parquet", "work_history", day2_rows)
    write_rows(landing_dir / "repeat.parquet", "work_history", day1_rows)
    assert feed.load_history_files(spark, source, output).collect() == [
        (1, "monday", 4, 1, 1, 1)
    ]

    corrupt_files((landing_dir / "monday").iterdir())
    expected_ledger = [
        (1, "monday", 4, 1, 1, 1),
        (2, "repeat.parquet", 4, 0, 0, 1),
        (2, "tuesday.parquet", 3, 1, 1, 0),
    ]
    assert_same_rows(feed.load_history_files(spark, source, output), expected_ledger)
    assert read_output(spark, output, feed.ID_CONFLICTS).select(
        "workhistoryoi"
    ).collect() == [(2,)]
    full_load_df = feed.feed_upsert(
        spark, town(tmp_path / "at once", work_history=day1_rows + day2_rows)
    )
    state = current_state(spark, source, output)
    assert_same_rows(state["inspection_feed"], full_load_df)
    assert_same_rows(
        state["task_staging"].select("staging_id", "feed_status"),
        [(1, "UPDATED"), (2, "SENT")],
    )

    stored_files = set(Path(output, "tables").rglob("*"))
    assert_same_rows(feed.load_history_files(spark, source, output), expected_ledger)
    assert set(Path(output, "tables").rglob("*")) == stored_files


def test_record_is_deferred_until_facility_arrives_and_reread_loads_reclassified_records(
    spark, tmp_path, output
):
    def run_incremental_load(*facility_types, **options):
        facilities = [
            {"facilityoi": n, "facilitytype": facility_type}
            for n, facility_type in enumerate(facility_types)
        ]
        result_df = feed.feed_catch_up(
            spark, town(tmp_path, facilities=facilities), output, **options
        )
        return [row.inspectionid for row in result_df.collect()]

    town(tmp_path, work_history=[record(4, 4, facility=0), record(5, 5, facility=1)])
    assert run_incremental_load(99) == []
    assert run_incremental_load(1, 1) == [uuid(5)]
    assert run_incremental_load(1, 1, reread=True) == [uuid(4)]
