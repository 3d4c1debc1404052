"""Check that source lookups return every matching row and read only the row groups overlapping their key ranges.

Row groups that a job must skip are deliberately corrupted.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from drainfeed.plans import feed
from drainfeed.sources import ranges
from drainfeed.sources.runs import current_state
from drainfeed.sources.schemas import LOOKUP_KEYS
from drainfeed.sources.tables import Tables
from drainfeed.streaming.history import stream_feed_live, stream_feed_upsert
from drainfeed.streaming.intake import stream_change_files
from drainfeed.streaming.senders import stream_wr_change_sync
from tests.support import (
    assert_same_rows,
    crash_after_publish,
    crash_before_publish,
    uuid,
    write_rows,
    write_source,
)
from tests.town import record, town

ROW_GROUP_SIZE = 10

BATCH_AND_STREAM = pytest.mark.parametrize(
    "load", [feed.feed_catch_up, stream_feed_live], ids=["batch", "stream"]
)


def get_covering_ranges(spark, keys: list, data_type: str) -> list[tuple]:
    return ranges.compute_covering_ranges(
        spark.createDataFrame([[key] for key in keys], f"id {data_type}")
    )


def test_ranges_exclude_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    assert get_covering_ranges(
        spark, [5, 5, None, 9000, 9003, 9010, 400, 402], "long"
    ) == [(5, 5), (400, 402), (9000, 9010)]
    string_keys = ["MH100", "MH101", "MH900", "MH905", "CB7", "CB8"]
    assert get_covering_ranges(spark, string_keys, "string") == [
        ("CB7", "CB8"),
        ("MH100", "MH101"),
        ("MH900", "MH905"),
    ]
    assert (
        get_covering_ranges(spark, [None], "long")
        == get_covering_ranges(spark, [], "string")
        == []
    )


@pytest.mark.parametrize("cells", [2, 60])
def test_ranges_cover_every_key_regardless_of_cell_limit(spark, monkeypatch, cells):
    monkeypatch.setattr(ranges, "MAX_CELLS", cells)
    rng = random.Random(0)
    long_keys = [
        -(2**63),
        2**63 - 1,
        *(rng.choice([-1, 1]) * rng.getrandbits(n % 63) for n in range(300)),
    ]
    string_keys = [
        "".join(rng.choices("\0 aAé\uffff\U0001f600", k=n % 40)) for n in range(300)
    ]
    for keys, data_type in [(long_keys, "long"), (string_keys, "string")]:
        key_ranges = get_covering_ranges(spark, keys, data_type)
        assert len(key_ranges) <= min(cells, ranges.MAX_RANGES)
        assert all(
            sum(low <= key <= high for low, high in key_ranges) == 1 for key in keys
        )


def test_pruning_retains_id_with_invalid_utf8(spark, tmp_path):
    null_row_df = Tables(spark, write_source(tmp_path, service_connections=[{}]))[
        "service_connections"
    ]
    invalid_utf8_df = null_row_df.selectExpr(
        "* EXCEPT (connectionid)", "CAST(X'5343FF' AS string) AS connectionid"
    )
    invalid_utf8_df.write.parquet(str(tmp_path / "odd"))
    tables = Tables(spark, {"service_connections": str(tmp_path / "odd")})
    pruned_tables = ranges.prune_lookup_tables(
        tables,
        {"service_connections": tables["service_connections"].select("connectionid")},
    )
    assert pruned_tables["service_connections"].count() == 1


def write_lookup_tables(folder: Path, num_rows: int) -> str:
    """Write lookup tables where row n belongs to task and facility n, cycling through manhole, pipe and lateral."""
    ids = range(num_rows)
    source = town(
        folder,
        work_tasks=[
            {
                "workordertaskoi": n,
                "workorder_oi": n,
                "task_uuid": uuid(n),
                "longdescript": f"<b>{n}</b>",
            }
            for n in ids
        ],
        work_orders=[
            {"workordersoi": n, "site_oi": 58, "wonumber": f"W{n}"} for n in ids
        ],
        facilities=[
            {
                "facilityoi": n,
                "facilitytype": (1, 8, 4)[n % 3],
                "facilityid": f"F{n:03}",
                "pipe_oi": n,
            }
            for n in ids
        ],
        access_structures=[
            {"structureid": f"F{n:03}", "structure_kind": "MANHOLE", "street": f"M{n}"}
            for n in ids
        ],
        drain_pipes=[{"pipeoi": n, "street": f"P{n}"} for n in ids],
        service_connections=[
            {"connectionid": f"F{n:03}", "street": f"L{n}"} for n in ids
        ],
    )
    for table in LOOKUP_KEYS:
        file = folder / f"{table}.parquet"
        pq.write_table(pq.ParquetFile(file).read(), file, row_group_size=ROW_GROUP_SIZE)
    return source


def corrupt_row_groups(file: Path, but: set[int]) -> None:
    footer = pq.read_metadata(file)
    content = bytearray(file.read_bytes())
    for group in set(range(footer.num_row_groups)) - but:
        for chunk in map(footer.row_group(group).column, range(footer.num_columns)):
            start = chunk.dictionary_page_offset or chunk.data_page_offset
            content[start : start + chunk.total_compressed_size] = (
                b"\xff" * chunk.total_compressed_size
            )
    file.write_bytes(content)


def write_history_file(folder: Path, name: str, *record_ids: int) -> None:
    records = [record(n, n, task=n, facility=n) for n in record_ids]
    write_rows(
        folder / "work_history.parquet" / f"{name}.parquet", "work_history", records
    )


def load_streets(spark, source: str, output: str) -> list[str]:
    feed_df = current_state(spark, source, output)["inspection_feed"]
    return sorted(row.street for row in feed_df.filter("street IS NOT NULL").collect())


@BATCH_AND_STREAM
def test_incremental_load_reads_only_matching_row_groups_after_sources_grow(
    spark, tmp_path, output, load
):
    ids_by_day = {"monday": (20, 31, 41), "tuesday": (9, 90, 91, 92)}
    for day, record_ids in ids_by_day.items():
        write_history_file(tmp_path / "at once", day, *record_ids)
    full_load_df = feed.feed_upsert(
        spark, write_lookup_tables(tmp_path / "at once", 100)
    )

    write_history_file(tmp_path, "monday", *ids_by_day["monday"])
    load(spark, write_lookup_tables(tmp_path, 80), output)
    write_history_file(tmp_path, "tuesday", *ids_by_day["tuesday"])
    source = write_lookup_tables(tmp_path, 100)
    for table in LOOKUP_KEYS:
        corrupt_row_groups(
            tmp_path / f"{table}.parquet",
            but={n // ROW_GROUP_SIZE for n in ids_by_day["tuesday"]},
        )
    load(spark, source, output)

    assert load_streets(spark, source, output) == [
        "L20",
        "L41",
        "L92",
        "M9",
        "M90",
        "P31",
        "P91",
    ]
    assert_same_rows(
        current_state(spark, source, output)["inspection_feed"], full_load_df
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Tables(spark, source)["work_tasks"].collect()


def test_live_stream_resumes_from_upsert_stream_and_retains_early_records(
    spark, tmp_path, output
):
    write_history_file(tmp_path, "monday", 6)
    stream_feed_upsert(spark, write_lookup_tables(tmp_path, 10), output)
    write_history_file(tmp_path, "tuesday", 7, 12, 500)
    with crash_after_publish("feed_changes"):
        stream_feed_live(spark, str(tmp_path), output)
    stream_feed_live(spark, str(tmp_path), output)
    assert load_streets(spark, str(tmp_path), output) == ["M6", "P7"]
    write_history_file(tmp_path, "wednesday", 13)
    stream_feed_live(spark, write_lookup_tables(tmp_path, 20), output)
    assert load_streets(spark, str(tmp_path), output) == ["M12", "M6", "P13", "P7"]


@BATCH_AND_STREAM
def test_record_is_not_lost_when_task_arrives_between_crash_and_restart(
    spark, tmp_path, output, load
):
    write_history_file(tmp_path, "monday", 6, 12)
    with crash_before_publish("journal/(early|waiting_stream)_records"):
        load(spark, write_lookup_tables(tmp_path, 10), output)
    load(spark, write_lookup_tables(tmp_path, 20), output)
    write_history_file(tmp_path, "tuesday", 13)
    load(spark, str(tmp_path), output)
    assert load_streets(spark, str(tmp_path), output) == ["M12", "M6", "P13"]


@pytest.mark.parametrize(
    "sender", [stream_wr_change_sync, stream_change_files], ids=["rows", "files"]
)
def test_change_batch_reads_only_matching_reply_row_groups(
    spark, tmp_path, output, sender
):
    replies = [
        {"reply_id": n, "endpoint": "CHANGE", "changeid": n, "success": n % 2 == 0}
        for n in range(100)
    ]
    late_reply = {
        "reply_id": 100,
        "endpoint": "CHANGE",
        "changeid": 4,
        "success": False,
    }
    write_rows(
        tmp_path / "wr_changes.parquet" / "a.parquet",
        "wr_changes",
        [{"changeid": n} for n in (4, 71, 72, 72)],
    )
    source = write_source(tmp_path, service_replies=[*replies, late_reply])
    replies_path = tmp_path / "service_replies.parquet"
    pq.write_table(
        pq.ParquetFile(replies_path).read(), replies_path, row_group_size=ROW_GROUP_SIZE
    )
    corrupt_row_groups(replies_path, but={0, 7, 10})
    sender(spark, source, output)
    changes_df = current_state(spark, source, output)["wr_changes"].select(
        "changeid", "call_status"
    )
    assert_same_rows(changes_df, [(4, "FAILED"), (71, "FAILED"), (72, "SUCCESS")])
