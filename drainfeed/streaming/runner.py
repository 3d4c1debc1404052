"""Helpers for reading tables as streams and running checkpointed streaming queries."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from drainfeed.sources.folders import PARQUET_CODEC, Folder
from drainfeed.sources.keyed_table import KeyedTable
from drainfeed.sources.runs import SOURCE_EDITS, Run, get_seen_staging_table
from drainfeed.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl
from drainfeed.sources.tables import compute_content_digest

DEFAULT_BATCHES = 3

# Upper limit on files per micro-batch, regardless of backlog size.
MAX_FILES_PER_BATCH = 2000

# State grows with the history, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, schema: str, file_count: int = 1, batches: int = 1
) -> DataStreamReader:
    """Create a recursive file stream reader that splits `file_count` files into about `batches` micro-batches."""
    files_per_batch = min(MAX_FILES_PER_BATCH, max(1, math.ceil(file_count / batches)))
    # By default, Spark ignores files more than a week older than the newest one.
    options = {
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options)


def _get_inbox(run: Run, table: str) -> Folder:
    inbox = run.output / "inbox" / run.job / table
    inbox.create()
    return inbox


def _publish_rows(
    df: DataFrame, row_count: int, target_folder: Folder, file_count: int
) -> None:
    if row_count:
        target_folder.publish(
            df,
            maxRecordsPerFile=math.ceil(row_count / file_count),
            compression=PARQUET_CODEC,
        )


def _read_inbox_stream(inbox: Folder, table: str, batches: int) -> DataFrame:
    file_count = sum((inbox / latest).count_files() for latest in inbox.names()[-1:])
    return create_file_stream_reader(
        inbox.spark, to_ddl(TABLE_SCHEMAS[table]), file_count, batches
    ).parquet(inbox.path)


def read_stream(run: Run, table: str, batches: int) -> DataFrame:
    """Read `table` as a stream that takes about `batches` micro-batches to catch up.

    Reads are incremental, so unchanged input produces no batches. For a folder, only new files are read, after their
    footers are validated. A single file or a DataFrame is reread in full whenever its content changes, and is
    staged in an inbox folder because Spark cannot split it into micro-batches.
    """
    if run.tables.is_on_disk(table) and not run.tables.is_single_file(table):
        manifest = f"journal/checked_files/{run.job}/{table}"
        new_files = run.new_files(table, manifest)
        run.save(manifest, new_files)
        reader = create_file_stream_reader(
            run.tables.spark, to_ddl(TABLE_SCHEMAS[table]), new_files.count(), batches
        )
        return (
            reader.option("recursiveFileLookup", False)
            .parquet(run.tables.location(table))
            .select(*TABLE_SCHEMAS[table])
        )
    df = run.tables[table]
    inbox = _get_inbox(run, table)
    inbox_entries, (row_count, digest) = inbox.names(), compute_content_digest(df)
    if (
        not inbox_entries
        or inbox_entries[-1].partition("_")[2] != f"{row_count}_{digest}"
    ):
        _publish_rows(
            df,
            row_count,
            inbox / f"{len(inbox_entries):09d}_{row_count}_{digest}",
            batches,
        )
    return _read_inbox_stream(inbox, table, batches)


def read_staging_edits(run: Run, batches: int) -> DataFrame:
    """Stream the source's staging rows: all on the first run, then those inserted or updated since the previous run."""
    run.staging()
    inbox = _get_inbox(run, "task_staging")
    if inbox_entries := inbox.names():
        df = run.recorded_since(
            inbox_entries[-1], SOURCE_EDITS, to_ddl(TABLE_SCHEMAS["task_staging"])
        )
    else:
        df = get_seen_staging_table(run.tables, run.output).read()
    _publish_rows(df, df.count(), inbox / run.name, batches)
    return _read_inbox_stream(inbox, "task_staging", batches)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_batches(
    run: Run,
    stream: DataFrame,
    process_batch: Callable[[Run, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of the currently available input, blocking until all are done."""
    spark = run.tables.spark
    checkpoint_dir = run.output / "progress" / run.job
    started_batch_ids = set((checkpoint_dir / "offsets").names())
    caller_context = copy_context()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in started_batch_ids:
            # On replay, `process_batch` skips completed writes, but the batch must be evaluated to update stream state.
            batch_df.write.format("noop").mode("append").save()
        caller_context.run(process_batch, run.begin_batch(batch_id), batch_df)

    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    one_partition_per_core = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _temporary_conf_defaults(spark, _STATE_SETTINGS | one_partition_per_core):
        query = writer.option("checkpointLocation", checkpoint_dir.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_result_table(run: Run, key_cols: Sequence[str], schema: Schema) -> KeyedTable:
    """Return the table that stores a stream's result. It is named after the job and starts out empty."""
    return KeyedTable(run.output / "tables" / run.job, key_cols, schema)


def upsert_stream_aggregate(
    run: Run, aggregate_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the result table, writing only the groups that each batch changes."""
    table = get_result_table(run, key_cols, dict(aggregate_df.dtypes))
    run_available_batches(
        run,
        aggregate_df,
        lambda batch, batch_df: table.upsert(batch_df, batch.label("update")),
        "update",
    )
    return table.read()
