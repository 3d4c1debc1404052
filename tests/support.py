"""Test helpers for building small tables and comparing results."""

import math
import os
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drainfeed.sources.folders import Folder
from drainfeed.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "binary": "BLOB",
}


def uuid(number: int) -> str:
    """Return a UUID in canonical format, with letters so that tests exercise case handling."""
    return f"abcdef00-0000-0000-0000-{number:012d}"


def hex_uuid(number: int) -> str:
    return uuid(number).replace("-", "").upper()


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of `table` to one Parquet file. Omitted columns are null."""
    assert all(set(row) <= set(TABLE_SCHEMAS[table]) for row in rows)
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write `tables` to a source folder and return its path. Other tables are created empty if missing."""
    for table in TABLE_SCHEMAS:
        if table in tables or not (folder / f"{table}.parquet").exists():
            write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def corrupt_files(files) -> None:
    """Corrupt `files` while preserving their size and timestamps, so that only reading them reveals it."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _row_sort_key(row: tuple) -> str:
    return repr(
        [round(value, 4) if isinstance(value, float) else value for value in row]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames or lists of rows match, ignoring row order and floating-point rounding error."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(result, sql: str, source: str) -> None:
    """Assert that a DataFrame's schema and rows match those of `sql` run in DuckDB over the tables in `source`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(source, f"{table}.parquet")
            connection.sql(
                f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = connection.sql(sql)
        columns = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result.dtypes
        ]
        assert columns == [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result, expected.fetchall())


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_output(spark, output: str, dataset: str):
    """Read a Parquet output dataset across all runs, as a downstream job would."""
    return spark.read.parquet(f"{output}/{dataset}").drop("run", "batch")


def read_output_lines(spark, output: str, dataset: str) -> list[str]:
    return sorted(row.value for row in spark.read.text(f"{output}/{dataset}").collect())


@contextmanager
def _crash_on_publish(pattern: str, once_written: bool):
    original_publish = Folder.publish

    def publish_or_crash(folder, *args, **kwargs):
        should_crash = re.search(pattern, folder.path)
        if once_written or not should_crash:
            original_publish(folder, *args, **kwargs)
        if should_crash:
            raise InterruptedError("stopped on purpose")

    with mock.patch.object(Folder, "publish", publish_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def crash_before_publish(pattern: str):
    """Inject and expect a crash just before the job publishes the first folder whose path matches `pattern`."""
    return _crash_on_publish(pattern, once_written=False)


def crash_after_publish(pattern: str):
    return _crash_on_publish(pattern, once_written=True)
