"""Folders on the cluster's shared file system."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BUCKET_MARKER = "_buckets-"

# UUIDs make up much of the stored data and do not compress with Spark's default codec.
PARQUET_CODEC = "zstd"

# Folders created by `materialize` in the innermost `scratch_scope`.
_scoped_scratch_folders: ContextVar[list["Folder"]] = ContextVar("made_in_scope")


class BucketSpec(NamedTuple):
    key: Sequence[str]
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` into one partition per bucket. Spark skips the shuffle if the partitioning matches."""
        return rows.repartition(self.count, *self.key)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table and drop the table on exit, leaving its files in place.

    This is needed because Spark reads bucketing metadata only from the catalog.
    """
    table_name = f"spark_catalog.default.drainfeed_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Folder:
    """A path on any Hadoop file system that supports atomic folder renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path) and file_system.getFileStatus(path).isFile()

    def qualified_path(self) -> str:
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time."""
        file_system, path = self._hadoop()
        status = file_system.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def count_files(self) -> int:
        """Count files recursively, excluding the top-level `_SUCCESS` marker."""
        file_system, path = self._hadoop()
        return (
            file_system.getContentSummary(path).getFileCount()
            - (self / "_SUCCESS").exists()
        )

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted entry names. Entries that Spark treats as hidden are included only if `hidden` is set."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def create(self) -> None:
        file_system, path = self._hadoop()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def publish(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        marker: str | None = None,
        sort_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Atomically write `rows` to this folder. Do nothing if it already exists.

        Data is written to a hidden staging folder that is then renamed, so partial output is never
        visible and nothing is overwritten. `marker` names an empty entry published along with the data.
        `sort_by` sorts the rows within each bucket.
        """
        if self.exists():
            return
        staging = (
            Folder(self.spark, self.path.rpartition("/")[0]) / f"_draft-{uuid4().hex}"
        )
        options |= {"format": file_format, "partitionBy": list(partition_by) or None}
        if buckets:
            with _temp_catalog_table(rows.sparkSession) as table_name:
                writer = rows.write.bucketBy(buckets.count, *buckets.key)
                writer = writer.sortBy(*sort_by) if sort_by else writer
                writer.saveAsTable(table_name, path=staging.qualified_path(), **options)
            (staging / f"{_BUCKET_MARKER}{buckets.count}").create()
        else:
            rows.write.save(staging.path, **options)
        if marker:
            (staging / marker).create()
        file_system, target = self._hadoop()
        if file_system.exists(target) or not file_system.rename(
            staging._hadoop()[1], target
        ):
            raise OSError(
                f"could not publish {self.path}; is another job writing to it?"
            )

    def read(
        self, schema: StructType | str, entries: Sequence[str] | None = None
    ) -> DataFrame:
        """Recursively read the Parquet files in this folder, or only those in the given `entries`."""
        paths = (
            [self.path] if entries is None else [(self / name).path for name in entries]
        )
        df = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        # `limit(0)` lets the optimizer eliminate joins against an empty relation.
        return df if paths else df.limit(0)

    def bucket_count(self) -> int | None:
        """Return the number of buckets the folder was published with, or None if it is not bucketed."""
        markers = [
            name for name in self.names(hidden=True) if name.startswith(_BUCKET_MARKER)
        ]
        return int(markers[0].removeprefix(_BUCKET_MARKER)) if markers else None

    def read_bucketed(self, schema: str, buckets: BucketSpec) -> DataFrame:
        """Read the folder recursively as a bucketed table, so joins and aggregations on its key avoid a shuffle."""
        with _temp_catalog_table(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true)
                    CLUSTERED BY ({", ".join(buckets.key)}) INTO {buckets.count} BUCKETS LOCATION :path""",
                {"path": self.qualified_path()},
            )
            return self.spark.table(name)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="drainfeed-")
        context.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir) / f"{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics
    for choosing broadcast joins. The files are deleted when the enclosing `scratch_scope`, if any, exits.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    _scoped_scratch_folders.get([]).append(folder)
    rows.write.parquet(folder.path)
    return folder.read(rows.schema)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created within this scope."""
    scratch_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            file_system, path = folder._hadoop()
            file_system.delete(path, True)


def frees_scratch(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap `compute` in a `scratch_scope`. Folders its result still reads are transferred to the enclosing scope."""

    @wraps(compute)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        outer_folders = _scoped_scratch_folders.get([])
        with scratch_scope():
            result = compute(*args, **kwargs)
            inner_folders = _scoped_scratch_folders.get()
            in_use = {file.split("/")[-2] for file in result.inputFiles()}
            for folder in [
                folder
                for folder in inner_folders
                if folder.path.rpartition("/")[2] in in_use
            ]:
                inner_folders.remove(folder)
                outer_folders.append(folder)
        return result

    return wrapper
