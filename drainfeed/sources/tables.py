"""Read source tables and validate them against their declared schemas."""

import copy
import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.session import enable_skew_splitting, side_by_side
from drainfeed.sources.files import bad_files, validate_footers, list_files
from drainfeed.sources.folders import Folder
from drainfeed.sources.schemas import TABLE_SCHEMAS, Schema

Source = str | Mapping[str, str | DataFrame]

# Maximum number of bad files listed in an error message. `source_file_audit` reports all of them.
_MAX_REPORTED_FILES = 5


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


class Tables:
    """Source tables by name, each loaded and validated file by file on first access.

    `source` is a folder containing `NAME.parquet` for each table, or a mapping from table name to
    a Parquet location or to a DataFrame, such as one read over JDBC or from a catalog.
    """

    def __init__(self, spark: SparkSession, source: Source):
        enable_skew_splitting(spark)
        self.spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def location(self, name: str) -> str | DataFrame:
        if not isinstance(self._source, Mapping):
            return f"{self._source}/{name}.parquet"
        if name not in self._source:
            raise SourceError(f"table {name} is missing: no location was given for it")
        return self._source[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = enforce_schema(self._read(name), name)
        return self._opened[name]

    def open_together(self, *names: str) -> "Tables":
        """List and validate several tables concurrently, instead of sequentially on first access."""
        side_by_side(
            self.spark,
            *[
                partial(self.__getitem__, name)
                for name in names
                if name not in self._opened
            ],
        )
        return self

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """Return a copy with table `name` replaced by `df`."""
        tables = copy.copy(self)
        tables._opened = self._opened | {name: enforce_schema(df, name)}
        return tables

    def is_on_disk(self, name: str) -> bool:
        return not isinstance(self.location(name), DataFrame)

    def folder(self, name: str) -> Folder:
        if not self.is_on_disk(name):
            raise SourceError(
                f"table {name} must be given as a location, since this job works on its files"
            )
        return Folder(self.spark, self.location(name))

    def files(self, name: str) -> DataFrame:
        try:
            return list_files(self.folder(name))
        except AnalysisException as error:
            raise SourceError(
                f"table {name} is missing: nothing at {self.location(name)}"
            ) from error

    def require_sound(self, name: str, files_df: DataFrame) -> None:
        """Raise `SourceError` unless every file's Parquet footer has the declared columns of table `name`."""
        if errors := format_file_errors(
            name, validate_footers(self.folder(name), files_df, TABLE_SCHEMAS[name])
        ):
            raise SourceError(errors)

    def fingerprint(self, *names: str, parameters: object = None) -> str:
        """Return a short hash of the tables and `parameters`. Files are only listed; DataFrames are scanned."""

        def get_signature(name: str) -> object:
            if self.is_single_file(name):
                return (
                    self.folder(name).qualified_path(),
                    self.folder(name).size_and_time(),
                )
            return compute_content_digest(
                self.files(name) if self.is_on_disk(name) else self.location(name)
            )

        return hashlib.sha256(
            repr([*map(get_signature, names), parameters]).encode()
        ).hexdigest()[:24]

    def is_single_file(self, name: str) -> bool:
        return self.is_on_disk(name) and self.folder(name).is_file()

    def on_all_cores(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Return a table, or a `df` derived from it, partitioned for expensive per-row work.

        A single file may be read by a single task, so it is repartitioned first. Other tables are not shuffled.
        """
        df = self[name] if df is None else df
        return (
            df.repartition(self.spark.sparkContext.defaultParallelism)
            if self.is_single_file(name)
            else df
        )

    def _read(self, name: str) -> DataFrame:
        location = self.location(name)
        if isinstance(location, DataFrame):
            return location
        if not self.is_single_file(name):
            self.require_sound(name, self.files(name))
        try:
            return self.spark.read.parquet(location)
        except AnalysisException as error:
            raise SourceError(
                f"table {name} is missing: no Parquet data at {location}"
            ) from error


def format_file_errors(table_name: str, validation_df: DataFrame) -> str:
    """Return one error line for each of the first few bad files, or an empty string if all files are valid."""
    failures = bad_files(validation_df).orderBy("path").take(_MAX_REPORTED_FILES)
    return "\n".join(
        f"table {table_name}, file {file.path}: {file.reason}" for file in failures
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
        )
    )


def compute_content_digest(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent hash of the rows."""
    columns = [df["`" + name.replace("`", "``") + "`"] for name in df.columns]
    hashable_columns = [
        column.cast("string") if "map<" in dtype else column
        for column, (_, dtype) in zip(columns, df.dtypes)
    ]
    row_hash = F.xxhash64(*hashable_columns, *map(F.isnull, columns))
    row_count, digest = df.select(
        F.count("*"), F.sum(row_hash.cast("decimal(38)"))
    ).first()
    return row_count, int(digest or 0)


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name`, raising `SourceError` on missing columns or type mismatches.

    Passing the schema to the Parquet reader is not enough: it fills missing columns with nulls,
    which would then overwrite valid values in an upsert.
    """
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = [
        f"column {column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in TABLE_SCHEMAS[name].items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SourceError(f"table {name}: {'; '.join(errors)}")
    return df.selectExpr(*TABLE_SCHEMAS[name])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Let SQL read `rows` as `name` in this session, and as `global_temp.name` in the application's others."""
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    return df
