"""Test the output, crash recovery and idempotency of feed refiling and code map rollouts."""

from datetime import datetime

from drainfeed.plans.corrections import REFILED_ROWS, code_map_rollout, feed_refile
from drainfeed.plans.feed import feed_source_rows, feed_upsert
from drainfeed.sources.runs import current_state
from drainfeed.sources.schemas import TABLE_SCHEMAS, to_ddl
from drainfeed.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    hex_uuid,
    crash_before_publish,
    uuid,
    read_output,
)
from tests.town import OTHER_PROJECT, PROJECT, record, stored, town


def test_refile_overwrites_misfiled_rows_and_marks_task_updated(
    spark, tmp_path, output
):
    rows = [
        stored(1),
        stored(2, OTHER_PROJECT) | {"street": "Elm"},
        stored(3, f" {hex_uuid(100)}"),
        stored(4, None) | {"lastupdate_dttm": None},
        stored(5, OTHER_PROJECT) | {"lastupdate_dttm": datetime(2025, 2, 1)},
        stored(6) | {"inspection_type": "MACP"},
        stored(7),
    ]
    source = town(
        tmp_path,
        inspection_feed=rows,
        work_history=[record(n, n) for n in (1, 2, 3, 4, 5, 6, 8)],
    )
    with crash_before_publish("tables/task_staging/"):
        feed_refile(spark, source, output)
    refiled_values = (PROJECT, "MACP", "NEW", 1)
    held_row = (uuid(5), "HELD", *(OTHER_PROJECT, "OLD", "SENT") * 2, 0)
    actions = [
        (1, "RETYPED", PROJECT),
        (2, "MOVED", OTHER_PROJECT),
        (3, "RESPELT", f" {hex_uuid(100)}"),
    ]
    actions.append((4, "MOVED", None))
    expected = [
        (uuid(n), action, project, "OLD", "SENT", *refiled_values)
        for n, action, project in actions
    ]
    assert_same_rows(feed_refile(spark, source, output), [*expected, held_row])

    state = current_state(spark, source, output)
    original_feed = Tables(spark, source)["inspection_feed"]
    is_replaced = f"inspectionid <= '{uuid(4)}'"
    expected_feed = (
        feed_source_rows(spark, source)
        .filter(is_replaced)
        .union(original_feed.filter(f"NOT {is_replaced}"))
    )
    assert_same_rows(state["inspection_feed"], expected_feed)
    assert_same_rows(
        read_output(spark, output, REFILED_ROWS).drop("action"),
        original_feed.filter(is_replaced),
    )
    assert_same_rows(
        state["task_staging"].select("staging_id", "feed_status"),
        [(1, "UPDATED"), (2, "SENT")],
    )
    assert feed_refile(spark, source, output).collect() == [held_row]


def test_corrections_update_only_affected_values_and_apply_to_later_upserts(
    spark, tmp_path, output
):
    materials = {1: "pvc ", 2: "CLAY", 3: "IRON"}
    source = town(
        tmp_path,
        facilities=[
            {"facilityoi": n, "facilitytype": 8, "pipe_oi": n} for n in materials
        ],
        drain_pipes=[
            {"pipeoi": n, "material": material, "shape": "EGG"}
            for n, material in materials.items()
        ],
        code_maps=[
            {"map_name": "MATERIAL", "source_value": " Pvc", "target_code": code}
            for code in ("A", "B")
        ],
        work_history=[
            record(n, n, facility=facility)
            for n, facility in [(1, 1), (2, 2), (3, 3), (4, 2), (5, 1)]
        ],
        inspection_feed=[
            stored(1) | {"material": "A", "street": "Elm"},
            stored(2) | {"facilityoi": 2, "material": "VCP"},
            stored(3) | {"facilityoi": 3},
            stored(4),
            stored(5, OTHER_PROJECT),
        ],
    )
    entries = [
        ("MATERIAL", "PVC", "PVC"),
        ("MATERIAL", "clay", "VCP"),
        ("MATERIAL", " ", "X"),
        ("WALL", "IRON", "X"),
    ]
    corrections = spark.createDataFrame(entries * 2, to_ddl(TABLE_SCHEMAS["code_maps"]))
    with crash_before_publish("tables/code_maps"):
        code_map_rollout(spark, source, output, corrections=corrections)
    assert_same_rows(
        code_map_rollout(spark, source, output, corrections=corrections),
        [
            (uuid(1), "material", "A", "PVC", "A", True, "NEW"),
            (uuid(2), "material", "CLAY", "VCP", "VCP", False, "SENT"),
        ],
    )
    state = current_state(spark, source, output)
    original_rows = Tables(spark, source)["inspection_feed"].collect()
    recoded_row = original_rows[0].asDict() | {"material": "PVC", "feed_status": "NEW"}
    assert_same_rows(
        state["inspection_feed"], [recoded_row.values(), *original_rows[1:]]
    )
    assert_same_rows(
        state["code_maps"], [entry for entry in entries if entry[1] != " "]
    )
    assert code_map_rollout(spark, source, output, corrections=corrections).isEmpty()
    assert (
        feed_upsert(spark, source, output)
        .filter(f"inspectionid = '{uuid(4)}'")
        .first()
        .material
        == "VCP"
    )
