"""Tests for source loading, stored tables and run tracking."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from drainfeed.plans.inspections import inspections_view
from drainfeed.plans.shipping import inspections_to_send
from drainfeed.plans.source_checks import load_sources
from drainfeed.sources.bucketed import BucketedTable
from drainfeed.sources.folders import Folder, create_scratch_folder
from drainfeed.sources.keyed_table import KeyedTable
from drainfeed.sources.runs import UnfinishedRunError, open_run
from drainfeed.sources.tables import SourceError, Tables
from tests.support import session_settings, corrupt_files


def test_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="table work_history is missing"):
        load_sources(spark, str(tmp_path))


def test_error_reports_missing_column_and_type_mismatch(spark):
    codes_df = spark.sql("SELECT 'SHAPE' AS map_name, 1 AS source_value")
    with pytest.raises(
        SourceError,
        match="code_maps: column source_value is int.*column target_code is missing",
    ):
        Tables(spark, {"code_maps": codes_df})["code_maps"]


def test_extra_columns_are_ignored(spark):
    codes_df = spark.sql(
        "SELECT 1 AS extra, 'C' AS target_code, 'SHAPE' AS MAP_NAME, 'round' AS source_value"
    )
    assert Tables(spark, {"code_maps": codes_df})["code_maps"].collect() == [
        ("SHAPE", "round", "C")
    ]


@pytest.mark.parametrize(
    "job", [inspections_view, inspections_to_send], ids=lambda job: job.__name__
)
def test_views_can_be_queried_by_name(spark, small_source, job):
    columns = job(spark, small_source).columns
    assert spark.table(job.__name__).columns == columns
    assert not spark.newSession().table(f"global_temp.{job.__name__}").isEmpty()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").path.startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")


@pytest.fixture
def rows(spark):
    return lambda **values: spark.sql(
        f"VALUES {', '.join(map(repr, values.items()))} AS t(key, value)"
    )


@pytest.fixture
def table(spark, output, rows, monkeypatch):
    monkeypatch.setattr("drainfeed.sources.keyed_table.MAX_LAYERS", 2)
    return KeyedTable(
        Folder(spark, output),
        ["key"],
        {"key": "string", "value": "int"},
        lambda: rows(a=0, b=0),
    )


def test_upserts_are_compacted_and_support_time_travel(table, rows):
    for i, changes in enumerate([{"a": 1, "c": 1}, {"c": 2}, {"d": 3}, {"a": 4}]):
        table.upsert(rows(**changes), f"write-{i}")
    assert [version.content for version in table.versions()] == [
        "changes",
        "changes",
        "folded",
        "changes",
    ]
    assert sorted(table.read().collect()) == [("a", 4), ("b", 0), ("c", 2), ("d", 3)]
    assert sorted(table.read(before="write-1").collect()) == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]


def test_compaction_skips_larger_older_layer(spark, table, rows, output):
    for i, key in enumerate("cdecf"):
        table.upsert(rows(**{key: i}), f"write-{i}")
    assert sorted(spark.read.parquet(f"{output}/*write-4").collect()) == [
        ("c", 3),
        ("f", 4),
    ]
    assert sorted(table.read().collect()) == [
        ("a", 0),
        ("b", 0),
        ("c", 3),
        ("d", 1),
        ("e", 2),
        ("f", 4),
    ]


def test_lookup_prunes_buckets_by_key(spark, output, rows):
    table = BucketedTable(
        Folder(spark, output), ["key"], {"key": "string", "value": "int"}
    )
    keys_df = rows(k1=0, k7=0, absent=0).select("key")
    assert table.with_stored(keys_df, ["value"]).dropna().isEmpty()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        table.replace(
            spark.range(1000).selectExpr("'k' || id AS key", "0 AS value"), "start"
        )
    table.upsert(rows(k1=1, k2=2), "change")
    bucket_tags = [
        f"_{bucket:05d}."
        for (bucket,) in keys_df.selectExpr("pmod(hash(key), 32)").collect()
    ]
    pruned_files = [
        file
        for file in Path(output).glob("*start/part-*")
        if not any(tag in file.name for tag in bucket_tags)
    ]
    # Corrupt the files that should be pruned so that reading any of them fails.
    corrupt_files(pruned_files)
    assert len(pruned_files) >= 29
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = table.with_stored(keys_df, ["value"], keys=keys_df).select(
            "key", "stored.value"
        )
        assert sorted(result_df.collect()) == [("absent", None), ("k1", 1), ("k7", 0)]


def test_snapshot_replaces_all_rows_and_writes_are_idempotent_per_label(table, rows):
    table.upsert(rows(a=1), "first")
    table.replace(rows(z=2), "second")
    table.upsert(rows(a=3), "first")
    assert table.read().collect() == [("z", 2)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "write")
    assert sorted(table.read().collect()) == [("a", 0), ("b", 0)]
    table.replace(rows(c=1), "write")
    assert table.read().collect() == [("c", 1)]


def test_interrupted_run_blocks_other_jobs_until_resumed(spark, output):
    with pytest.raises(InterruptedError), open_run(spark, {}, output, "load"):
        raise InterruptedError
    with pytest.raises(UnfinishedRunError, match="000001-load"), open_run(
        spark, {}, output, "send"
    ):
        pass
    for job in ("load", "send", "load"):
        with open_run(spark, {}, output, job):
            pass
    assert sorted(run.name for run in Path(output, "runs").iterdir()) == [
        "000001-load",
        "000002-send",
        "000003-load",
    ]
