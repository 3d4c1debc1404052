"""Tests for per-file source validation. All corrupt files are created deliberately."""

import os
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drainfeed.plans import feed, work_requests
from drainfeed.plans.source_checks import load_sources, source_file_audit
from drainfeed.sources import files
from drainfeed.sources.runs import BAD_FILES, current_state, open_run
from drainfeed.sources.schemas import TABLE_SCHEMAS
from drainfeed.sources.tables import SourceError, Tables
from drainfeed.streaming.history import stream_history_latest
from drainfeed.streaming.intake import stream_change_files
from tests.support import (
    assert_same_rows,
    corrupt_files,
    crash_before_publish,
    uuid,
    write_rows,
    write_source,
    read_output,
)
from tests.town import record, town


def write_changes(path: Path, *ids, alter=lambda table: table, **options) -> Path:
    write_rows(
        path,
        "wr_changes",
        [{"changeid": n, "call_status": "SUCCESS" if n == 2 else None} for n in ids],
    )
    pq.write_table(alter(pq.ParquetFile(path).read()), path, **options)
    return path


def with_text_ids(table):
    return table.set_column(0, "changeid", table["changeid"].cast(pa.string()))


def corrupt_second_row_group(file: Path) -> None:
    """Corrupt a data page in the second row group, leaving the footer and the first row group intact."""
    offset = pq.read_metadata(file).row_group(1).column(0).data_page_offset
    content = file.read_bytes()
    file.write_bytes(content[:offset] + b"\xff" * 20 + content[offset + 20 :])


def write_corrupt_history(path: Path, *records) -> None:
    write_rows(path, "work_history", list(records))
    pq.write_table(pq.ParquetFile(path).read(), path, row_group_size=1)
    corrupt_second_row_group(path)


def validate_change_files(tables: Tables):
    return files.validate_files(
        tables.folder("wr_changes"), tables.files("wr_changes"), "wr_changes"
    )


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "wr_changes.parquet"
    write_changes(
        folder / "sound [1] é+%41.parquet",
        1,
        1,
        2,
        alter=lambda table: table.append_column("x", [[0] * 3]),
    )
    write_changes(
        folder / "lacking.parquet",
        3,
        alter=lambda table: with_text_ids(table).drop_columns("requestid"),
    )
    write_changes(folder / "mistyped.parquet", 4, alter=with_text_ids)
    write_changes(folder / "keyless.parquet", 5, None)
    truncated_file = write_changes(folder / "later" / "cut.parquet", 6)
    truncated_file.write_bytes(truncated_file.read_bytes()[:500])
    (folder / "empty.parquet").touch()
    corrupt_second_row_group(
        write_changes(folder / "torn.parquet", 7, 8, row_group_size=1)
    )
    return folder


EXPECTED_FILE_STATUSES = {
    "sound [1] é+%41": ("LOADED", None, 3),
    "lacking": ("MISSING_COLUMN", "requestid", 0),
    "mistyped": ("WRONG_TYPE", "changeid", 0),
    "keyless": ("NULL_KEY", "changeid", 0),
    "cut": ("UNREADABLE", None, 0),
    "torn": ("UNREADABLE", None, 0),
}


def index_by_file_stem(df, *columns):
    return {
        Path(path).stem: tuple(values)
        for path, *values in df.select("path", *columns).collect()
    }


def test_missing_column_raises_error_naming_file_and_column(spark, tmp_path):
    folder = tmp_path / "work_orders.parquet"
    write_rows(
        folder / "a.parquet", "work_orders", [{"workordersoi": 1, "wonumber": "W1"}]
    )
    pq.write_table(
        pq.read_table(folder).rename_columns({"wonumber": "number"}),
        folder / "b.parquet",
    )
    with pytest.raises(
        SourceError,
        match="table work_orders, file .*/b.parquet: column wonumber is missing",
    ):
        load_sources(spark, write_source(tmp_path))


def test_stream_fails_before_ingesting_file_with_missing_column(
    spark, tmp_path, output
):
    (tmp_path / "work_history.parquet").mkdir()
    pq.write_table(
        pa.table({"workhistoryoi": [1]}),
        tmp_path / "work_history.parquet" / "narrow.parquet",
    )
    with pytest.raises(
        SourceError, match="narrow.parquet: column wotask_oi is missing"
    ):
        stream_history_latest(spark, write_source(tmp_path), output)
    assert not Path(output, "progress").exists()


def test_accepts_partition_columns_and_equivalent_type_encodings(spark, tmp_path):
    (tmp_path / "site_oi=58").mkdir()
    string_columns = {
        "WONUMBER": pa.array(["W1"]).dictionary_encode(),
        "work_order_uuid": pa.array(["u"], pa.large_string()),
    }
    pq.write_table(
        pa.table({"workordersoi": [1]} | string_columns),
        tmp_path / "site_oi=58" / "a.parquet",
    )
    tables = Tables(spark, {"work_orders": str(tmp_path)})
    paths = files.collect_paths(tables.files("work_orders"))
    loaded_df = files.read_files(
        tables.folder("work_orders"), paths, TABLE_SCHEMAS["work_orders"]
    )
    assert (
        tables["work_orders"].collect()
        == loaded_df.drop("path").collect()
        == [(1, "W1", 58, "u")]
    )


def test_audit_reports_status_of_every_file(spark, tmp_path, landing):
    audit_df = source_file_audit(spark, write_source(tmp_path))
    other_statuses = {
        table: ("LOADED", None, 0) for table in TABLE_SCHEMAS if table != "wr_changes"
    }
    assert (
        index_by_file_stem(audit_df, "file_status", "bad_column", "row_count")
        == EXPECTED_FILE_STATUSES | other_statuses
    )


def test_footer_validation_on_hadoop_only_filesystem_matches_local(
    spark, tmp_path, landing
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./in", f"file://{tmp_path}"
    )

    def get_file_statuses(location):
        tables = Tables(spark, {"wr_changes": location})
        validation_df = files.validate_footers(
            tables.folder("wr_changes"),
            tables.files("wr_changes"),
            TABLE_SCHEMAS["wr_changes"],
        )
        return index_by_file_stem(
            validation_df, "file_status", "bad_column", "row_count"
        )

    assert get_file_statuses(
        f"viewfs://landing/in/{landing.name}"
    ) == get_file_statuses(str(landing))


def test_stream_quarantines_bad_files_and_ingests_repaired_files_once(
    spark, tmp_path, landing, output
):
    source = write_source(tmp_path)
    ledger_columns = ("file_status", "row_count", "new_changes", "sent_changes")
    for crash_point in ("file_ledger", "bad_files"):
        with crash_before_publish(crash_point):
            stream_change_files(spark, source, output, batches=1)
    first_ledger_df = stream_change_files(spark, source, output, batches=1)
    assert index_by_file_stem(
        first_ledger_df, "file_status", "bad_column", "row_count"
    ) == EXPECTED_FILE_STATUSES | {"empty": ("UNREADABLE", None, 0)}
    assert index_by_file_stem(
        first_ledger_df.filter("new_changes > 0"), *ledger_columns
    ) == {"sound [1] é+%41": ("LOADED", 3, 2, 1)}
    quarantined = index_by_file_stem(
        read_output(spark, output, BAD_FILES), "content", "reason"
    )
    assert (
        len(quarantined) == 6
        and quarantined["cut"][0] == (landing / "later" / "cut.parquet").read_bytes()
    )
    assert quarantined["mistyped"][1] == "column changeid is string, expected bigint"

    write_changes(landing / "later" / "cut.parquet", 6)
    write_changes(landing / "empty.parquet", 9)
    write_changes(landing / "again.parquet", 1, 3, 7)
    write_changes(landing / "and again.parquet", 3, 8)
    ledger_df = stream_change_files(spark, source, output, batches=1)
    assert ledger_df.count() == 11
    assert index_by_file_stem(ledger_df.filter("pass_no = 2"), *ledger_columns) == {
        "cut": ("LOADED", 1, 1, 1),
        "empty": ("LOADED", 1, 1, 1),
        "again": ("LOADED", 3, 2, 2),
        "and again": ("LOADED", 2, 1, 1),
    }
    for outbox in (work_requests.CHANGE_MESSAGES, work_requests.FAULT_ALERTS):
        assert_same_rows(
            read_output(spark, output, outbox).select("changeid"),
            [[n] for n in (1, 3, 6, 7, 8, 9)],
        )
    stored_df = current_state(spark, source, output)["wr_changes"].select(
        "changeid", "call_status"
    )
    assert_same_rows(
        stored_df,
        [(n, "SUCCESS" if n == 2 else "FAILED") for n in (1, 2, 3, 6, 7, 8, 9)],
    )


def test_file_is_valid_after_transient_read_failure(spark, tmp_path):
    file = write_changes(tmp_path / "flaky.parquet", 1, 2, row_group_size=1)
    original_bytes = file.read_bytes()
    corrupt_second_row_group(file)
    with mock.patch.object(
        files,
        "_fetch_every_byte",
        side_effect=lambda *_: file.write_bytes(original_bytes),
    ) as mock_fetch:
        validation_df = validate_change_files(
            Tables(spark, {"wr_changes": str(tmp_path)})
        )
    assert mock_fetch.called and index_by_file_stem(
        validation_df, "file_status", "row_count"
    ) == {"flaky": ("LOADED", 2)}


def test_fetch_raises_on_io_error_but_ignores_missing_file(spark, tmp_path):
    def fetch(name):
        paths_df = spark.createDataFrame([(f"file:{tmp_path / name}",)], "path string")
        files._fetch_every_byte(
            Tables(spark, {"wr_changes": str(tmp_path)}).folder("wr_changes"), paths_df
        )

    fetch("gone.parquet")
    # A self-referencing symlink exists, but every attempt to open it fails with a filesystem error.
    (tmp_path / "down.parquet").symlink_to(tmp_path / "down.parquet")
    with pytest.raises(Exception, match="down.parquet"):
        fetch("down.parquet")


def test_skips_file_modified_after_validation(spark, tmp_path):
    write_changes(tmp_path / "steady.parquet", 1)
    os.utime(write_changes(tmp_path / "rewritten.parquet", 2), (1000, 1000))
    tables = Tables(spark, {"wr_changes": str(tmp_path)})
    validation_df = validate_change_files(tables)
    write_changes(
        tmp_path / "rewritten.parquet",
        2,
        alter=lambda table: table.drop_columns("requestid"),
    )
    assert files.read_valid_files(
        tables.folder("wr_changes"), validation_df, "wr_changes"
    ).select("changeid").collect() == [(1,)]


def test_corrupt_history_file_fails_load_or_is_quarantined_until_repaired(
    spark, tmp_path, output
):
    landing = tmp_path / "work_history.parquet"
    late_records = [record(5, 5), record(6, 4, day=2)]
    write_rows(landing / "sound.parquet", "work_history", [record(4, 4, day=3)])
    write_corrupt_history(landing / "torn.parquet", *late_records)
    source = town(tmp_path)
    corrupt_bytes = (landing / "torn.parquet").read_bytes()
    with pytest.raises(
        SourceError, match="torn.parquet: only 1 of its 2 rows can be read"
    ):
        feed.feed_catch_up(spark, source, output)
    with open_run(spark, source, output, "another_job"):
        assert not Path(output, "tables").exists()

    with crash_before_publish("bad_files"):
        feed.take_in_history_files(spark, source, output)
    ledger_columns = "file_status", "row_count", "inserted_rows", "updated_rows"
    ledger_df = feed.take_in_history_files(spark, source, output)
    assert index_by_file_stem(ledger_df, *ledger_columns) == {
        "sound": ("LOADED", 1, 1, 0),
        "torn": ("UNREADABLE", 0, 0, 0),
    }

    corrupt_files([landing / "sound.parquet"])
    write_rows(landing / "torn.parquet", "work_history", late_records)
    ledger_df = feed.take_in_history_files(spark, source, output)
    assert index_by_file_stem(ledger_df.filter("run_no = 4"), *ledger_columns) == {
        "torn": ("LOADED", 2, 1, 0)
    }
    assert read_output(spark, output, BAD_FILES).select("content").collect() == [
        (corrupt_bytes,)
    ]
    stored_df = current_state(spark, source, output)["inspection_feed"].filter(
        "feed_status = 'NEW'"
    )
    assert_same_rows(
        stored_df.selectExpr("inspectionid", "day(lastupdate_dttm)"),
        [(uuid(4), 3), (uuid(5), 1)],
    )
