"""File-level table access: list files, validate each against the declared schema, and read a subset.

Spark infers a table's schema from a single file and fills columns missing from other files with nulls, so this
module reads every footer on the executors. A file is identified by its path, size and modification time; a file
overwritten at the same path counts as a new file.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import suppress
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drainfeed.sources.folders import Folder, materialize
from drainfeed.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS, Schema, to_ddl

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_KEY = ["path", "size", "modified"]
FILE_LIST_SCHEMA = "path string, size bigint, modified bigint"
VALIDATION_SCHEMA = f"{FILE_LIST_SCHEMA}, file_status string, bad_column string, reason string, row_count bigint"
VALID_FILE_STATUS = "LOADED"

# Maps Arrow type names to Spark SQL type names where they differ.
_SPARK_TYPES = {
    "large_string": "string",
    "string_view": "string",
    "int64": "bigint",
    "int32": "int",
    "bool": "boolean",
    "timestamp[ms]": "timestamp_ntz",
    "timestamp[us]": "timestamp_ntz",
}

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"

_FETCH_SIZE_BYTES = 1 << 23


def file_path() -> Column:
    """Return the path of each row's source file, URL-decoded so that it can be opened."""
    return F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    ).alias("path")


def file_key_columns() -> list[Column]:
    size = F.col("_metadata.file_size")
    modified = F.unix_millis("_metadata.file_modification_time")
    return [file_path(), size.alias("size"), modified.alias("modified")]


def _scan_binary_files(folder: Folder) -> DataFrame:
    return (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path)
    )


def list_files(folder: Folder) -> DataFrame:
    """List files recursively as `FILE_LIST_SCHEMA` rows without opening them. Hidden and empty files are skipped."""
    return (
        _scan_binary_files(folder)
        .select(file_key_columns())
        .coalesce(folder.spark.sparkContext.defaultParallelism)
    )


def list_empty_files(folder: Folder) -> DataFrame:
    """Return `FILE_LIST_SCHEMA` rows for zero-byte files, which Spark lists but never scans."""
    paths = pa.array(
        [
            unquote(uri).replace(":///", ":/", 1)
            for uri in _scan_binary_files(folder).inputFiles()
        ],
        pa.string(),
    )
    paths_df = folder.spark.createDataFrame(pa.table({"path": paths}))
    return paths_df.join(list_files(folder), "path", "left_anti").selectExpr(
        "path", "0L AS size", "0L AS modified"
    )


def collect_paths(files_df: DataFrame) -> list[str]:
    """Collect file paths to the driver. This is safe because Spark holds such a list to plan any scan anyway."""
    return files_df.select("path").toArrow()["path"].to_pylist()


def _escape_globs(paths: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _parse_partition_columns(path: str) -> set[str]:
    """Return the names of the Hive-style partition columns in `path`, as in `site_oi=58`."""
    return set(re.findall(r"([^/=]+)=[^/]*/", path.lower()))


def read_files(
    folder: Folder, paths: Sequence[str], schema: Schema, tolerant: bool = False
) -> DataFrame:
    """Read the given files under `folder`, adding each row's source `path`.

    If `tolerant`, a corrupt file is read only up to the first error; `validate_files` detects such files.
    """
    reader = folder.spark.read.schema(to_ddl(schema)).option(
        "parquet.page.verify-checksum.enabled", True
    )
    if tolerant:
        reader = reader.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
    if any(_parse_partition_columns(path) & set(schema) for path in paths):
        reader = reader.option("basePath", folder.path)
    df = reader.parquet(*_escape_globs(paths)).select(*schema, file_path())
    return df if paths else df.limit(0)


def read_file_contents(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read `paths` as `FILE_LIST_SCHEMA` rows plus binary `content`, skipping missing and empty files."""
    reader = spark.read.format("binaryFile").option("ignoreMissingFiles", True)
    return reader.load(_escape_globs(paths)).select(*file_key_columns(), "content")


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", path
    ).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(fs_path)}"
    )


def _is_arrow_accessible(path: str) -> bool:
    """Return whether Arrow can access `path`, or its parent folder before the first wildcard."""
    try:
        file_system, fs_path = _resolve_arrow_path(re.sub(r"[^/]*[*?\[{].*", "", path))
        return file_system.get_file_info(fs_path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _read_footer_bytes(path: str) -> bytes:
    """Read from the footer to the end of the file. Return the last 8 bytes if it has no footer, or none if missing."""
    file_system, fs_path = _resolve_arrow_path(path)
    try:
        with file_system.open_input_file(fs_path) as file:
            size = file.size()
            trailer = file.read_at(min(size, 8), max(size - 8, 0))
            length = int.from_bytes(trailer[:4], "little") + 8
            return (
                file.read_at(length, size - length)
                if trailer[4:] == _PARQUET_MAGIC and length <= size
                else trailer
            )
    except FileNotFoundError:
        return b""


def _to_spark_type(kind: pa.DataType) -> str:
    type_name = str(kind.value_type if pa.types.is_dictionary(kind) else kind)
    return _SPARK_TYPES.get(type_name, type_name)


def _validate_footer(path: str, footer_bytes: bytes, schema: Schema) -> dict:
    try:
        footer = pq.read_metadata(pa.BufferReader(footer_bytes))
        actual = {
            field.name.lower(): _to_spark_type(field.type)
            for field in footer.schema.to_arrow_schema()
        }
    except (pa.ArrowException, OSError, UnicodeError) as error:
        return {
            "file_status": "UNREADABLE",
            "reason": f"its footer cannot be read: {error}",
        }
    actual = {
        column: schema.get(column) for column in _parse_partition_columns(path)
    } | actual
    mismatched = sorted(
        (column for column in schema if actual.get(column) != schema[column]),
        key=actual.__contains__,
    )
    if not mismatched:
        return {"file_status": VALID_FILE_STATUS, "row_count": footer.num_rows}
    errors = (
        f"column {column} is {actual.get(column, 'missing')}, expected {schema[column]}"
        for column in mismatched
    )
    status = "WRONG_TYPE" if mismatched[0] in actual else "MISSING_COLUMN"
    return {
        "file_status": status,
        "bad_column": mismatched[0],
        "reason": "; ".join(errors),
    }


def validate_footers(folder: Folder, files_df: DataFrame, schema: Schema) -> DataFrame:
    """Validate each file's footer against `schema` and return `VALIDATION_SCHEMA` rows.

    The status is UNREADABLE, MISSING_COLUMN, WRONG_TYPE or, for a valid file, LOADED. Tasks fetch only the footers,
    unless Arrow cannot access the file system, in which case whole files are read through Spark.
    """
    if not _is_arrow_accessible(folder.qualified_path()):
        empty_files_df = files_df.where("size = 0").withColumn("content", F.lit(b""))
        files_df = read_file_contents(
            folder.spark, collect_paths(files_df)
        ).unionByName(empty_files_df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(VALIDATION_SCHEMA))

    def validate_file(file: dict) -> dict:
        return file | _validate_footer(
            file["path"],
            file["content"] if "content" in file else _read_footer_bytes(file["path"]),
            schema,
        )

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(validate_file, batch.to_pylist())), arrow_schema
            )

    return files_df.mapInArrow(validate_batches, VALIDATION_SCHEMA)


def _with_row_check(
    validation_df: DataFrame, data_df: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Update the footer validation results using `data_df`, a tolerant read of the files with valid footers.

    A file with fewer readable rows than its footer declares is UNREADABLE. A file with a null in a `required`
    column is NULL_KEY. Any file that is not LOADED has a `row_count` of 0.
    """
    first_null = F.coalesce(
        *[F.when(F.isnull(name), name) for name in required], F.lit(None).cast("string")
    )
    # Make the count depend on every value to force Spark to decode all pages.
    decoded_count = F.count_if(F.hash(*data_df.drop("path").columns) % 2 < 2)
    stats_df = data_df.groupBy("path").agg(
        decoded_count.alias("decoded"), F.min(first_null).alias("null_column")
    )
    return (
        validation_df.join(stats_df, "path", "left")
        .withColumn("is_short", F.expr("coalesce(decoded, 0) <> row_count"))
        .selectExpr(
            *FILE_KEY,
            "CASE WHEN is_short THEN 'UNREADABLE' ELSE nvl2(null_column, 'NULL_KEY', file_status) END AS file_status",
            "if(is_short, NULL, coalesce(null_column, bad_column)) AS bad_column",
            """if(is_short, concat('only ', coalesce(decoded, 0), ' of its ', row_count, ' rows can be read'),
                  coalesce(concat('column ', null_column, ' holds a null'), reason)) AS reason""",
            "if(is_short OR null_column IS NOT NULL, 0, coalesce(row_count, 0)) AS row_count",
        )
    )


def filter_valid_files(validation_df: DataFrame) -> DataFrame:
    return validation_df.where(F.col("file_status") == VALID_FILE_STATUS)


def bad_files(validation_df: DataFrame) -> DataFrame:
    return validation_df.where(F.col("file_status") != VALID_FILE_STATUS)


def _fetch_every_byte(folder: Folder, files_df: DataFrame) -> None:
    """Read each file in full without decoding it, so that I/O errors are raised. Missing files are skipped."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_system, fs_path in map(
                _resolve_arrow_path, batch["path"].to_pylist()
            ):
                with suppress(FileNotFoundError), file_system.open_input_file(
                    fs_path
                ) as file:
                    while file.read(_FETCH_SIZE_BYTES):
                        pass
            yield batch

    if _is_arrow_accessible(folder.qualified_path()):
        paths_df = files_df.select("path").repartition(
            folder.spark.sparkContext.defaultParallelism
        )
        fetched_df = paths_df.mapInArrow(fetch, "path string")
    else:
        fetched_df = read_file_contents(folder.spark, collect_paths(files_df))
    fetched_df.write.format("noop").mode("append").save()


def validate_files(folder: Folder, files_df: DataFrame, table: str) -> DataFrame:
    """Validate the footers, pages and keys of files in `table`. Return materialized `VALIDATION_SCHEMA` rows.

    A tolerant read cannot distinguish a file system outage from a corrupt page. A file with missing rows is
    therefore fetched without decoding, which raises during an outage, and then read again. It is marked UNREADABLE
    only if the retry is also incomplete.
    """

    def validate_rows(footers_df: DataFrame) -> DataFrame:
        data_df = read_files(
            folder,
            collect_paths(filter_valid_files(footers_df)),
            TABLE_SCHEMAS[table],
            tolerant=True,
        )
        return materialize(
            _with_row_check(footers_df, data_df, REQUIRED_COLUMNS[table])
        )

    footers_df = materialize(validate_footers(folder, files_df, TABLE_SCHEMAS[table]))
    validation_df = validate_rows(footers_df)
    retry_df = filter_valid_files(footers_df).join(
        validation_df.where("file_status = 'UNREADABLE'"), "path", "left_semi"
    )
    if retry_df.isEmpty():
        return validation_df
    _fetch_every_byte(folder, retry_df)
    return validation_df.join(retry_df, "path", "left_anti").unionByName(
        validate_rows(retry_df)
    )


def read_valid_files(folder: Folder, validation_df: DataFrame, table: str) -> DataFrame:
    """Read the files that passed validation, adding each row's source `path`. Read errors are raised.

    A file overwritten since validation yields no rows. It counts as a new file and is validated separately.
    """
    valid_files_df = filter_valid_files(validation_df)
    if not (paths := collect_paths(valid_files_df)):
        return read_files(folder, paths, TABLE_SCHEMAS[table])
    df = read_files(folder, paths, TABLE_SCHEMAS[table]).select(
        *TABLE_SCHEMAS[table], *file_key_columns()
    )
    return df.join(valid_files_df, FILE_KEY, "left_semi").select(
        *TABLE_SCHEMAS[table], "path"
    )
