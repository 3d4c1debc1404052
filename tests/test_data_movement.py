"""Tests that feed jobs minimize shuffles and storage. Plans are captured with auto-broadcast joins off by default."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drainfeed.functions.identifiers import pack_uuid_columns, unpack_uuid_columns
from drainfeed.operators.feed import FeedSource, bucketed_feed_rows
from drainfeed.operators.id_sets import (
    approx_semi_join,
    with_membership,
    bitmap_anti_join,
)
from drainfeed.plans import feed, shipping
from drainfeed.settings import Settings
from drainfeed.sources.bucketed import FeedTable
from drainfeed.sources.folders import Folder
from drainfeed.sources.tables import Tables
from drainfeed.streaming.history import stream_feed_live, stream_feed_upsert
from tests.support import (
    assert_same_rows,
    hex_uuid,
    session_settings,
    crash_after_publish,
    uuid,
    write_rows,
    write_source,
    read_output,
    read_output_lines,
)
from tests.town import OTHER_PROJECT, PROJECT, record, summarize_feed, town


def nodes(plan) -> list[tuple[str, set[str]]]:
    """Return the name and output columns of every node in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return nodes(plan.initialPlan())
    children = plan.children()
    descendants = [
        node for i in range(children.size()) for node in nodes(children.apply(i))
    ]
    return [(plan.nodeName(), set(plan.schema().fieldNames())), *descendants]


def get_plan_nodes(df) -> list[tuple[str, set[str]]]:
    return nodes(df._jdf.queryExecution().executedPlan())


def count_shuffles(plan_nodes, *columns: str) -> int:
    """Count the shuffles whose output includes all of `columns`."""
    return sum(
        name == "Exchange" and node_columns >= set(columns)
        for name, node_columns in plan_nodes
    )


@contextmanager
def watched(spark, dataset: str = "", broadcast: str = "-1"):
    """Capture the plan nodes of every write in this context whose path contains `dataset`."""
    plan_nodes, original_publish = [], Folder.publish

    def capture_and_publish(folder, rows, *args, **kwargs):
        if dataset in folder.path:
            # Add a parent node, as a write would, so Spark can eliminate a redundant final shuffle.
            plan_nodes.extend(get_plan_nodes(rows.coalesce(1)))
        original_publish(folder, rows, *args, **kwargs)

    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}),
        mock.patch.object(Folder, "publish", capture_and_publish),
    ):
        yield plan_nodes


@pytest.fixture
def source(tmp_path):
    return town(
        tmp_path, work_history=[record(1, 1), record(2, 2), record(4, 4, facility=2)]
    )


def test_uuid_packing_is_compact_and_lossless(spark):
    standard_ids = [uuid(1), uuid(1).upper(), hex_uuid(1), hex_uuid(1).lower()]
    edge_cases = [
        None,
        "",
        "0" * 32,
        "x" * 16,
        "\0" * 17,
        "é",
        uuid(1).title(),
        f"{uuid(1)}\n",
        f" {hex_uuid(1)}",
    ]
    packed_df = pack_uuid_columns(
        spark.createDataFrame(
            [(text, text) for text in standard_ids + edge_cases], "a string, b string"
        ),
        "b",
    )
    assert [len(row.b) for row in packed_df.take(4)] == [16, 17, 17, 17]
    assert unpack_uuid_columns(packed_df, "b").collect() == [
        (text, text) for text in standard_ids + edge_cases
    ]


def test_id_bitmaps_are_exact_and_hash_bitmaps_have_no_false_negatives(spark):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    members_df = spark.createDataFrame([[n] for n in [*ids, 0, None]], "key long")
    probe_ids = [*ids, -63, -2, 1, 33, 62, 127, 2**40, None]
    probe_df = spark.createDataFrame([[n] for n in probe_ids], "id long")
    result_df = with_membership(
        probe_df, "id", members_df, "key", any=F.lit(True), negative=F.col("key") < 0
    )
    assert_same_rows(result_df, [(n, n in ids, n in ids and n < 0) for n in probe_ids])
    assert_same_rows(
        approx_semi_join(probe_df, ["id"], members_df), [[n] for n in [*ids, None]]
    )


def test_incremental_cycle_shuffles_inspections_once_to_store_and_once_to_send(
    spark, source, output
):
    with watched(spark) as plan_nodes:
        log_df = shipping.feed_incremental_cycle(spark, source, output)
    assert_same_rows(
        log_df.select("sid", "cause"), [(PROJECT, "FLAGGED"), (uuid(4), "INSERTED")]
    )
    # The third shuffle buckets the initial feed on the first run.
    assert count_shuffles(plan_nodes, "inspectionid", "street") == 3
    assert {file.suffix for file in Path(output, "outbox").rglob("part-*.txt*")} == {
        ".gz"
    }
    assert len(read_output_lines(spark, output, shipping.INSPECTION_REQUESTS)) == 1


def test_outbox_compression_can_be_disabled(spark, tmp_path, output):
    source = town(
        tmp_path,
        task_staging=[
            {"staging_id": 1, "task_uuid": hex_uuid(200), "feed_status": "NEW"}
        ],
    )
    shipping.ship_projects(spark, source, output, Settings(outbox_compression="none"))
    assert OTHER_PROJECT in "".join(
        file.read_text() for file in Path(output, "outbox").rglob("part-*")
    )


def test_full_cycle_report_does_not_shuffle_feed(spark, source, output):
    with watched(spark):
        outcomes_df = shipping.feed_full_cycle(spark, source, output)
        assert (
            count_shuffles(get_plan_nodes(outcomes_df), "project_sid")
            == count_shuffles(get_plan_nodes(outcomes_df), "merge_action")
            == 0
        )
    assert_same_rows(
        outcomes_df,
        [
            (uuid(1), PROJECT, "OLD", "UPDATED", "ERROR", "NEW"),
            (uuid(2), OTHER_PROJECT, "OLD", "KEPT", None, "SENT"),
            (uuid(3), PROJECT, "OLD", "KEPT", None, "SENT"),
            (uuid(4), PROJECT, "LACP", "INSERTED", "SENT", "SENT"),
        ],
    )


def write_source_with_history(folder: Path, *records_per_file: list[dict]) -> str:
    for index, records in enumerate(records_per_file):
        write_rows(
            folder / "work_history.parquet" / f"{index}.parquet",
            "work_history",
            records,
        )
    return town(folder)


def test_bitmap_anti_join_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr("drainfeed.operators.id_sets.HASH_BITS", 7)
    df = spark.range(-1, 300).selectExpr("nullif(id, -1) AS id")
    assert_same_rows(
        bitmap_anti_join(df, df.filter("id IS NULL OR id < 100")),
        [[n] for n in [None, *range(100, 300)]],
    )


def test_live_stream_does_not_shuffle_stored_rows_or_their_state(
    spark, tmp_path, output
):
    source = write_source_with_history(
        tmp_path,
        [record(1, 1), record(4, 4)],
        [record(5, 4, facility=2, day=2), record(6, 6)],
    )
    with watched(spark, "feed_changes") as plan_nodes:
        result_df = stream_feed_live(spark, source, output)
    assert (
        count_shuffles(plan_nodes, "_changed")
        == count_shuffles(get_plan_nodes(result_df), "street")
        == 0
    )
    assert_same_rows(result_df, feed.feed_upsert(spark, source))


def test_stream_upsert_computes_batch_changes_without_shuffling_facilities(
    spark, tmp_path, output
):
    with watched(spark, "feed_changes") as plan_nodes:
        result_df = stream_feed_upsert(
            spark,
            write_source_with_history(tmp_path, [record(4, 4, facility=2)]),
            output,
        )
    assert (
        count_shuffles(plan_nodes, "facilityoi")
        == count_shuffles(plan_nodes, "facilityoi", "inspectionid")
        == 1
    )
    assert summarize_feed(result_df)[uuid(4)] == (PROJECT, "LACP", "U2", "NEW")


def test_stream_upsert_prefilters_initial_feed_before_restoring_row(
    spark, tmp_path, output
):
    stream_feed_upsert(
        spark, write_source_with_history(tmp_path, [record(1, 1)]), output
    )
    write_rows(
        tmp_path / "work_history.parquet" / "later.parquet",
        "work_history",
        [record(2, 1, task=2, day=2)],
    )
    with watched(spark, "tables/inspection_feed") as plan_nodes:
        assert summarize_feed(stream_feed_upsert(spark, str(tmp_path), output))[
            uuid(1)
        ] == (PROJECT, "OLD", None, "SENT")
    assert any(
        name == "BroadcastHashJoin" and "feed_status" in columns
        for name, columns in plan_nodes
    )


def test_ingestion_finds_early_records_without_shuffling_history(
    spark, tmp_path, output
):
    write_source_with_history(
        tmp_path, [record(4, 4), record(5, 5, task=-1), record(6, 6, facility=20_000)]
    )
    tasks = [
        {"workordertaskoi": n, "workorder_oi": 1, "task_uuid": uuid(n)}
        for n in range(20_000)
    ]
    source = town(
        tmp_path,
        work_tasks=tasks,
        facilities=[{"facilityoi": n, "facilitytype": 1} for n in range(20_000)],
    )
    with watched(spark, feed.EARLY_RECORDS, broadcast="8k") as plan_nodes:
        assert (
            feed.take_in_history_files(spark, source, output).first().inserted_rows == 1
        )
    # The one expected shuffle deduplicates the early records.
    assert count_shuffles(plan_nodes, "dr_uuid") == 1
    assert_same_rows(
        read_output(spark, output, feed.EARLY_RECORDS).select("workhistoryoi"),
        [[5], [6]],
    )


def test_initial_file_load_ranks_and_compares_records_with_one_shuffle(
    spark, tmp_path, output
):
    with watched(spark, feed.FEED_CHANGES) as plan_nodes:
        ledger_df = feed.load_history_files(
            spark,
            write_source_with_history(tmp_path, [record(4, 4), record(5, 4, day=2)]),
            output,
        )
    assert ledger_df.collect() == [(1, "0.parquet", 2, 1, 0, 0)]
    assert (
        [name for name, _ in plan_nodes].count("Window")
        == count_shuffles(plan_nodes, "workhistoryoi", "project_sid")
        == 1
    )


def test_all_sites_upsert_shuffles_initial_feed_once(spark, source, output):
    with watched(spark) as plan_nodes:
        assert feed.feed_upsert_all_sites(spark, source, output).count() == 4
    assert count_shuffles(plan_nodes, "street", "additional_information") == 1


def test_catch_up_writes_latest_records_without_shuffle(spark, source, output):
    with watched(spark, "tables/feed_winners") as plan_nodes:
        changes_df = feed.feed_catch_up(spark, source, output)
    assert changes_df.select("inspectionid", "merge_action").collect() == [
        (uuid(4), "INSERTED")
    ]
    assert plan_nodes and count_shuffles(plan_nodes) == 0


def test_resumed_upsert_preserves_projects_and_does_not_reshuffle_records(
    spark, tmp_path, source, output
):
    with crash_after_publish("feed_changes"):
        feed.feed_upsert(spark, source, output)
    write_source(
        tmp_path,
        work_tasks=[{"workordertaskoi": 1, "workorder_oi": 1, "task_uuid": uuid(300)}],
    )
    with watched(spark, "tables/inspection_feed") as plan_nodes:
        assert summarize_feed(feed.feed_upsert(spark, source, output))[uuid(4)] == (
            PROJECT,
            "LACP",
            "U2",
            "NEW",
        )
    assert count_shuffles(plan_nodes, "wotask_oi", "lastupdate_dttm") == 0


def test_task_status_flip_compresses_tables_and_journals(spark, source, output):
    assert feed.task_status_flip(spark, source, output).filter("flipped").count() == 1
    footers = [pq.read_metadata(file) for file in Path(output).rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_backfill_builds_feed_rows_once(spark, source, output):
    with watched(spark) as plan_nodes:
        manifest_df = feed.feed_backfill(spark, source, output)
    assert_same_rows(
        manifest_df, [("unknown", "MACP", 2, 0, 1), ("unknown", "LACP", 1, 0, 1)]
    )
    assert count_shuffles(plan_nodes, "wotask_oi", "street") == 1


def test_ledger_counts_record_once_per_file_without_shuffling_history(
    spark, tmp_path, output
):
    source = write_source_with_history(
        tmp_path,
        [record(4, 4), record(4, 4), record(68, 5)],
        [record(4, 4), record(5, 5)],
    )
    with watched(spark, feed.HISTORY_LEDGER) as plan_nodes:
        ledger_df = feed.take_in_history_files(spark, source, output)
    assert ledger_df.orderBy("path").select("row_count", "inserted_rows").collect() == [
        (3, 2),
        (2, 1),
    ]
    assert plan_nodes and count_shuffles(plan_nodes, "origin", "workhistoryoi") == 0


def test_incremental_file_load_ranks_and_compares_records_in_same_buckets(
    spark, tmp_path, output
):
    source = write_source_with_history(tmp_path, [record(4, 4)])
    feed.load_history_files(spark, source, output)
    write_rows(
        tmp_path / "work_history.parquet" / "1.parquet",
        "work_history",
        [record(5, 4, day=2), record(6, 6)],
    )
    with watched(spark, feed.FEED_CHANGES) as plan_nodes:
        ledger_df = feed.load_history_files(spark, source, output)
    assert ledger_df.filter("run_no = 2").collect() == [(2, "1.parquet", 2, 1, 1, 0)]
    assert (
        [name for name, _ in plan_nodes].count("Window")
        == count_shuffles(plan_nodes, "workhistoryoi", "project_sid")
        == 1
    )


def test_skewed_inspection_is_ranked_before_bucketing(spark, tmp_path):
    source = town(
        tmp_path, work_history=[record(1, 1), *[record(n, 4) for n in range(2, 40_000)]]
    )
    tables = Tables(spark, source)
    latest_df = FeedSource(tables, Settings()).winners_to_merge(tables["work_history"])
    assert [name for name, _ in get_plan_nodes(latest_df)].count("Window") == 2
    assert_same_rows(
        latest_df.select("inspectionid", "workhistoryoi"),
        [(uuid(1), 1), (uuid(4), 39_999)],
    )


@pytest.mark.parametrize("hash_bits", [7, 25])
def test_upsert_prefilters_replaced_rows_and_preserves_all_others(
    spark, tmp_path, output, monkeypatch, hash_bits
):
    monkeypatch.setattr("drainfeed.operators.id_sets.HASH_BITS", hash_bits)
    existing_rows = [
        {"inspectionid": uuid(n), "project_sid": PROJECT, "feed_status": "SENT"}
        for n in range(1, 101)
    ]
    source = town(
        tmp_path,
        inspection_feed=existing_rows,
        work_history=[record(n, n) for n in range(1, 61)],
    )
    with mock.patch.object(
        FeedTable, "_deal", autospec=True, side_effect=FeedTable._deal
    ) as bucketing_spy:
        merged_df = feed.feed_upsert_all_sites(spark, source, output)
    expected = [(uuid(n), "NEW" if n <= 60 else "SENT") for n in range(1, 101)]
    assert_same_rows(merged_df.select("inspectionid", "feed_status"), expected)
    (shuffled_count,) = [
        call.args[1].count()
        for call in bucketing_spy.call_args_list
        if "street" in call.args[1].columns
    ]
    assert shuffled_count == 40 if hash_bits == 25 else 40 < shuffled_count < 100


@pytest.mark.parametrize("job", [feed.feed_catch_up, feed.feed_upsert])
def test_large_history_uses_more_buckets_without_extra_shuffles(
    spark, tmp_path, output, monkeypatch, job
):
    monkeypatch.setattr("drainfeed.sources.bucketed.ROWS_PER_BUCKET", 3)
    source = town(tmp_path, work_history=[record(n, n) for n in range(4, 37)])
    with watched(spark) as plan_nodes:
        assert (
            job(spark, source, output)
            .filter(F.col("inspectionid").isin([*map(uuid, range(4, 37))]))
            .count()
            == 33
        )
    snapshots = Path(output, "tables").glob("*feed*/*.snapshot.*")
    assert [Folder(spark, snapshot).bucket_count() for snapshot in snapshots] == [
        11,
        11,
    ]
    assert (
        count_shuffles(plan_nodes, "workhistoryoi", "project_sid")
        == count_shuffles(plan_nodes, "street", "additional_information")
        == 1
    )


def test_snapshot_files_are_sorted_by_project(spark, tmp_path, output):
    feed.feed_upsert(
        spark,
        town(
            tmp_path, work_history=[record(n, n, task=1 + n % 2) for n in range(4, 99)]
        ),
        output,
    )
    files = Path(output, "tables", "inspection_feed").rglob("part-*.parquet")
    projects_per_file = [
        pq.ParquetFile(file).read()["project_sid"].to_pylist() for file in files
    ]
    assert sum(map(len, projects_per_file)) == 98 and all(
        projects == sorted(projects) for projects in projects_per_file
    )


def test_upsert_enriches_only_inspected_facilities(spark, tmp_path, output):
    source = town(tmp_path, work_history=[record(4, 4, facility=2)])
    facility_ids = []

    def capture_facility_ids(records, tasks, facilities, buckets):
        facility_ids.extend(
            row.facilityoi for row in facilities.select("facilityoi").collect()
        )
        return bucketed_feed_rows(records, tasks, facilities, buckets)

    with mock.patch(
        "drainfeed.operators.feed.bucketed_feed_rows", capture_facility_ids
    ):
        assert summarize_feed(feed.feed_upsert(spark, source, output))[uuid(4)] == (
            PROJECT,
            "LACP",
            "U2",
            "NEW",
        )
    assert facility_ids == [2]


def test_task_status_flip_prefilters_staged_tasks_before_shuffle(spark, source, output):
    with watched(spark, "tables/task_staging/") as plan_nodes:
        assert (
            feed.task_status_flip(spark, source, output).filter("flipped").count() == 1
        )
    full_row_nodes = [name for name, columns in plan_nodes if "wotasktitle" in columns]
    assert "BroadcastHashJoin" in full_row_nodes[full_row_nodes.index("Exchange") :]
