"""Run management for jobs that write data: output layout and recovery of interrupted runs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drainfeed.functions.text import normalize_text
from drainfeed.operators import revisions
from drainfeed.operators.keyed import first_per_key, skew_safe_left_join
from drainfeed.session import side_by_side
from drainfeed.sources.bucketed import FeedTable
from drainfeed.sources.files import (
    FILE_KEY,
    FILE_LIST_SCHEMA,
    bad_files,
    read_file_contents,
    file_key_columns,
    collect_paths,
    read_files,
)
from drainfeed.sources.folders import (
    PARQUET_CODEC,
    BucketSpec,
    Folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from drainfeed.sources.keyed_table import KeyedTable
from drainfeed.sources.schemas import POLLED_TABLES, TABLE_KEYS, TABLE_SCHEMAS, to_ddl
from drainfeed.sources.tables import Source, SourceError, Tables, create_empty_df

SOURCE_EDITS = "journal/source_edits"
POLLED_FILES = "journal/polled_files"
FILE_LEDGERS = "journal/file_ledger"
BAD_FILES = "quarantine/bad_files"

# Bad files up to this size are copied to quarantine. Larger files are recorded without their content.
MAX_COPIED_BYTES = 1 << 28


class UnfinishedRunError(RuntimeError):
    """Raised when another job has an unfinished run in the output folder."""


class RunAbortedError(RuntimeError):
    """Raised when a job aborts before modifying any table or outbox, leaving nothing to resume."""


class CorruptFileError(SourceError, RunAbortedError):
    """Raised when an incoming file is corrupt. Nothing was ingested, and other jobs are not blocked."""


@dataclass(frozen=True)
class Run:
    """A single batch job run or streaming micro-batch.

    Writes are idempotent: each output is named after the run and written at most once. Jobs first
    journal their planned changes with `record` and derive all other output from that journal, so a
    retry skips completed writes and finishes the rest from the same plan.
    """

    tables: Tables
    output: Folder
    job: str
    name: str
    batch: int = 0

    @property
    def number(self) -> int:
        """The run's sequence number within its output folder. Not defined for micro-batches."""
        return int(self.name.partition("-")[0])

    def begin_batch(self, batch_id: int) -> "Run":
        """Register and return a micro-batch. Its name omits the run number because batch ids continue across runs."""
        (self.output / "runs" / self.name / "batches" / f"batch={batch_id}").create()
        return replace(self, name=self.job, batch=batch_id)

    def label(self, step: str) -> str:
        """Return the version label this run uses when writing `step` to a stored table."""
        return f"{self.name}.{self.batch}.{step}"

    def stored(self, table_name: str, start_empty: bool = False) -> KeyedTable:
        return get_stored_table(self.tables, self.output, table_name, start_empty)

    def feed(self) -> FeedTable:
        return get_feed_table(self.tables, self.output)

    def staging(self) -> KeyedTable:
        """Apply this run's `source_edits` to the stored staging table and return it. Call this before writing to it."""
        table = self.stored("task_staging")
        seen = get_seen_staging_table(self.tables, self.output)
        label = self.label("edits")
        edits_df = self.source_edits
        if seen.versions()[-1].label != label and not edits_df.isEmpty():
            table.upsert(
                revisions.build_replacement_rows(
                    edits_df, table.read(before=label), seen.read()
                ),
                label,
            )
            seen.upsert(edits_df, label)
        return table

    @cached_property
    def source_edits(self) -> DataFrame:
        """Staging rows inserted or updated in the source since the last poll. Empty on the initial load.

        Changes are captured once per run, so edits made while a run is interrupted are picked up by the next run.
        For folder sources, unchanged files are skipped.
        """
        seen = get_seen_staging_table(self.tables, self.output)
        label = self.label("edits")
        source_df, files_df = _read_unpolled_staging(self.tables, self.output)
        # Save the listing first. If saved after a restart, it could include files newer than the journaled edits.
        if files_df is not None:
            self.save(POLLED_FILES, files_df)
        if not seen.snapshot(before=label):
            seen.replace(source_df, label)
            return create_empty_df(self.tables.spark, TABLE_SCHEMAS["task_staging"])
        return self.record(
            SOURCE_EDITS,
            revisions.detect_source_edits(source_df, seen.read(before=label)),
        )

    def new_files(self, table_name: str, manifest: str) -> DataFrame:
        """Return the table's files that no run has saved to the `manifest` dataset. Only footers are validated."""
        new_df = materialize(
            self.tables.files(table_name).join(
                self.recorded_by_all(manifest, FILE_LIST_SCHEMA), FILE_KEY, "left_anti"
            )
        )
        self.tables.require_sound(table_name, new_df)
        return new_df

    def set_aside(self, validation_df: DataFrame) -> None:
        """Copy the bad files in `validation_df` to quarantine with their failure reasons. The originals stay in place."""
        spark = self.tables.spark
        bad_df = bad_files(validation_df).select(
            "path", "size", "file_status", "bad_column", "reason"
        )
        # A bad file may have been removed while the run was interrupted.
        paths = [
            path
            for path in collect_paths(bad_df.filter(f"size <= {MAX_COPIED_BYTES}"))
            if Folder(spark, path).exists()
        ]
        self.save(
            BAD_FILES,
            skew_safe_left_join(
                bad_df,
                read_file_contents(spark, paths).select("path", "content"),
                ["path"],
            ),
        )

    def folder(self, dataset: str) -> Folder:
        return self.output / dataset / f"run={self.name}" / f"batch={self.batch}"

    def save(
        self,
        dataset: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        compression = compression or (
            PARQUET_CODEC if file_format == "parquet" else "none"
        )
        self.folder(dataset).publish(
            df, file_format, partition_by, compression=compression
        )

    def record(self, dataset: str, df: DataFrame) -> DataFrame:
        """Save `df` and read it back. After a restart, this returns the rows saved by the first attempt."""
        self.save(dataset, df)
        return self.folder(dataset).read(df.schema)

    def record_bucketed(
        self, dataset: str, df: DataFrame, bucket_spec: BucketSpec, *sort_by: str
    ) -> DataFrame:
        """Like `record`, but bucket the rows for a shuffle-free join to a table with the same `bucket_spec`."""
        folder = self.folder(dataset)
        folder.publish(
            bucket_spec.deal(df),
            buckets=bucket_spec,
            sort_by=sort_by,
            compression=PARQUET_CODEC,
        )
        if num_buckets := folder.bucket_count():
            return folder.read_bucketed(
                to_ddl(dict(df.dtypes)), BucketSpec(bucket_spec.key, num_buckets)
            )
        return folder.read(df.schema)

    def recorded_by_all(
        self,
        dataset: str,
        schema: str,
        run_filter: Callable[[str], bool] = lambda run: True,
    ) -> DataFrame:
        """Read the `schema` columns recorded so far by all runs and streams whose name matches `run_filter`."""
        dataset_dir = self.output / dataset
        return dataset_dir.read(
            schema,
            [
                name
                for name in dataset_dir.names()
                if run_filter(name.removeprefix("run="))
            ],
        )

    def recorded_since(self, earlier_run: str, dataset: str, schema: str) -> DataFrame:
        """Read the `schema` columns recorded by batch runs after `earlier_run`, up to and including this run."""
        return self.recorded_by_all(
            dataset, schema, lambda run: earlier_run < run <= self.name
        )

    def recorded_last(self, dataset: str, schema: str) -> DataFrame:
        """Read the `schema` columns from the most recent prior batch run that recorded `dataset`."""
        run_names = [
            name.removeprefix("run=") for name in (self.output / dataset).names()
        ]
        previous_run = max((run for run in run_names if run < self.name), default=None)
        return self.recorded_by_all(dataset, schema, lambda run: run == previous_run)

    def recorded_by_stream(self, dataset: str, schema: StructType | str) -> DataFrame:
        """Read the `schema` columns recorded so far by this job's micro-batches."""
        return self.recorded_by_all(dataset, schema, lambda run: run == self.job)

    def recorded_by_last_batch(self, dataset: str, schema: str) -> DataFrame:
        """Read the `schema` columns from the most recent prior micro-batch that recorded `dataset`."""
        stream_dir = self.output / dataset / f"run={self.job}"
        batch_ids = sorted(
            int(name.removeprefix("batch=")) for name in stream_dir.names()
        )
        return stream_dir.read(
            schema,
            [f"batch={batch_id}" for batch_id in batch_ids if batch_id < self.batch][
                -1:
            ],
        )

    def batches(self) -> list["Run"]:
        """Return the micro-batches started by any attempt of this streaming run, ordered by batch id."""
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in (self.output / "runs" / self.name / "batches").names()
        )
        return [
            replace(self, name=self.job, batch=batch_id)
            for batch_id in sorted(batch_ids)
        ]

    def recorded_by_batches(self, dataset: str, schema: str) -> DataFrame:
        """Read the `schema` columns recorded so far by this run's own `batches`."""
        partitions = [
            f"batch={batch.batch}"
            for batch in self.batches()
            if batch.folder(dataset).exists()
        ]
        return (self.output / dataset / f"run={self.job}").read(schema, partitions)

    def side_by_side(self, *actions: Callable[[], object]) -> list:
        return side_by_side(self.tables.spark, *actions)


def _has_staging_folder(tables: Tables) -> bool:
    return tables.is_on_disk("task_staging") and not tables.is_single_file(
        "task_staging"
    )


def _deduplicate_by_latest_file(df: DataFrame) -> DataFrame:
    """Deduplicate by staging id, keeping the row from the most recently modified file."""
    keyed_df = df.select(*TABLE_SCHEMAS["task_staging"], *file_key_columns())
    newest_first = [F.desc("modified"), F.desc("path")]
    return first_per_key(keyed_df, ["staging_id"], newest_first).drop(*FILE_KEY)


def _read_source_staging(tables: Tables) -> DataFrame:
    return (
        _deduplicate_by_latest_file(tables["task_staging"])
        if _has_staging_folder(tables)
        else tables["task_staging"]
    )


def _read_polled_files(output: Folder) -> DataFrame:
    """Read the staging folder's file listing as saved by the last finished run that polled it."""
    polls_dir = output / POLLED_FILES
    runs_dir = output / "runs"
    finished_polls = (
        name
        for name in polls_dir.names()[::-1]
        if (runs_dir / name.removeprefix("run=") / "finished").exists()
    )
    return polls_dir.read(FILE_LIST_SCHEMA, list(islice(finished_polls, 1)))


def _read_unpolled_staging(
    tables: Tables, output: Folder
) -> tuple[DataFrame, DataFrame | None]:
    """Return the source staging rows that may have changed since the last poll, and the folder listing, if any.

    For folder sources, these are the rows of new and rewritten files. A late-arriving file with an old modification
    time is read together with all newer files, because their rows take precedence.
    """
    if not _has_staging_folder(tables):
        return tables["task_staging"], None
    files_df = tables.files("task_staging")
    schema = TABLE_SCHEMAS["task_staging"]
    new_files_df = files_df.join(_read_polled_files(output), FILE_KEY, "left_anti")
    if (min_modified := new_files_df.agg(F.min("modified")).first()[0]) is None:
        return create_empty_df(tables.spark, schema), files_df
    tables.require_sound("task_staging", new_files_df)
    df = read_files(
        tables.folder("task_staging"),
        collect_paths(files_df.filter(F.col("modified") >= min_modified)),
        schema,
    )
    return _deduplicate_by_latest_file(df), files_df


def get_seen_staging_table(tables: Tables, output: Folder) -> KeyedTable:
    """Return the last polled snapshot of the source staging rows, without status updates made by jobs."""
    folder = output / "tables" / "task_staging_as_seen"
    return KeyedTable(
        folder,
        ["staging_id"],
        TABLE_SCHEMAS["task_staging"],
        lambda: _read_source_staging(tables),
    )


def read_current_staging(tables: Tables, output: Folder) -> DataFrame:
    """Return the staging rows with pending source edits merged in, for read-only jobs."""
    stored_df = get_stored_table(tables, output, "task_staging").read()
    seen = get_seen_staging_table(tables, output)
    if not seen.snapshot():
        return stored_df
    source_df, _ = _read_unpolled_staging(tables, output)
    return revisions.merge_staging_edits(source_df, stored_df, seen.read())


def get_feed_table(
    tables: Tables, output: Folder, start_empty: bool = False
) -> FeedTable:
    @cache
    def get_fingerprint() -> str | None:
        return (
            tables.fingerprint("inspection_feed")
            if tables.is_on_disk("inspection_feed")
            else None
        )

    load_initial = None if start_empty else lambda: tables["inspection_feed"]
    return FeedTable(
        output / "tables" / "inspection_feed",
        output / "backlog",
        load_initial,
        get_fingerprint,
    )


def get_code_maps_table(tables: Tables, output: Folder) -> KeyedTable:
    """Return the code maps table, where each correction overrides the source entries with the same `lookup_key`."""

    def load_initial() -> DataFrame:
        return tables["code_maps"].withColumn(
            "lookup_key", normalize_text("source_value")
        )

    schema = TABLE_SCHEMAS["code_maps"] | {"lookup_key": "string"}
    return KeyedTable(
        output / "tables" / "code_maps",
        ["map_name", "lookup_key"],
        schema,
        load_initial,
    )


def get_stored_table(
    tables: Tables, output: Folder, name: str, start_empty: bool = False
) -> KeyedTable:
    """Return the table stored in `output`, which falls back to the source table until a job writes to it."""
    if name == "inspection_feed":
        return get_feed_table(tables, output, start_empty)

    def load_initial() -> DataFrame:
        if name == "task_staging":
            return get_seen_staging_table(tables, output).read()
        return tables[name].distinct() if name in POLLED_TABLES else tables[name]

    return KeyedTable(
        output / "tables" / name,
        [TABLE_KEYS[name]],
        TABLE_SCHEMAS[name],
        None if start_empty else load_initial,
    )


class _CorrectedTables(Tables):
    """Source tables with the code map corrections from `output` applied."""

    def __init__(self, spark: SparkSession, source: Source, output: Folder):
        super().__init__(spark, source)
        self._codes = get_code_maps_table(Tables(spark, source), output)

    def location(self, name: str) -> str | DataFrame:
        if name == "code_maps" and self._codes.versions():
            return self._codes.read().select(*TABLE_SCHEMAS[name])
        return super().location(name)


def current_state(spark: SparkSession, source: Source, output_dir: str) -> Source:
    """Return a source for reports that reflects the current state of every table that jobs have written to."""
    output = Folder(spark, output_dir)
    tables = _CorrectedTables(spark, source, output)
    written_tables = set((output / "tables").names()) & set(TABLE_KEYS)
    # A landing folder ingested file by file may contain corrupt files, and all its valid rows are already stored.
    ingested_tables = set((output / FILE_LEDGERS).names())

    def resolve_table(name: str) -> str | DataFrame:
        if name not in written_tables:
            return tables.location(name)
        if name == "task_staging":
            return read_current_staging(tables, output)
        return get_stored_table(
            tables, output, name, start_empty=name in ingested_tables
        ).read()

    return {
        name: resolve_table(name)
        for name in (source if isinstance(source, Mapping) else TABLE_SCHEMAS)
    }


@contextmanager
def open_run(
    spark: SparkSession, source: Source, output_dir: str | None, job: str
) -> Iterator[Run]:
    """Start the next run in `output_dir`, or resume the last one if it did not finish.

    Without `output_dir`, this is a dry run that writes to a new scratch folder. Intermediate results are deleted
    when a run ends, so any DataFrame the job returns must read from recorded datasets or stored tables.
    """
    output = (
        Folder(spark, output_dir) if output_dir else create_scratch_folder(spark, job)
    )
    runs_dir = output / "runs"
    previous_runs = runs_dir.names()
    run_number = int(previous_runs[-1].partition("-")[0]) if previous_runs else 0
    if not previous_runs or (runs_dir / previous_runs[-1] / "finished").exists():
        run_number += 1
    elif previous_runs[-1].partition("-")[2] != job:
        raise UnfinishedRunError(
            f"run {previous_runs[-1]} in {output.path} has not finished; run that job again first"
        )
    run_name = f"{run_number:06d}-{job}"
    (runs_dir / run_name).create()
    finished_marker = runs_dir / run_name / "finished"
    try:
        with scratch_scope():
            yield Run(_CorrectedTables(spark, source, output), output, job, run_name)
    except RunAbortedError:
        finished_marker.create()
        raise
    finished_marker.create()
