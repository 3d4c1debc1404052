"""Streaming ingestion from a landing folder. Invalid files are quarantined without blocking the others."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.operators.keyed import first_per_key
from drainfeed.operators.work_requests import is_pending
from drainfeed.plans.work_requests import send_changes
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources import files
from drainfeed.sources.folders import materialize, scratch_scope
from drainfeed.sources.ranges import build_range_filter
from drainfeed.sources.runs import FILE_LEDGERS, Run, open_run
from drainfeed.sources.tables import Source
from drainfeed.streaming.runner import (
    DEFAULT_BATCHES,
    MAX_FILES_PER_BATCH,
    run_available_batches,
    create_file_stream_reader,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_files(
    run: Run,
    table: str,
    load_batch: Callable[[Run, DataFrame], DataFrame],
    batches: int,
) -> None:
    """Validate each file in the landing folder of `table` once and pass the rows of valid files to `load_batch`.

    `load_batch` receives the rows of a micro-batch, each with its `path`. It returns counts per `path`, which are
    joined to the validation results in the ledger and must be identical if the batch is replayed. Files are not moved.

    Spark's file source lists each path only once and skips empty files. Any files it misses, such as those
    repaired in place, are therefore fed into the same stream through an inbox folder.
    """
    spark = run.tables.spark
    landing = run.tables.folder(table)
    inbox = run.output / "inbox" / run.job / "files"
    dataset = f"{FILE_LEDGERS}/{table}"

    def filter_unprocessed(files_df: DataFrame) -> DataFrame:
        return files_df.join(
            run.recorded_by_stream(dataset, files.FILE_LIST_SCHEMA),
            files.FILE_KEY,
            "left_anti",
        )

    @scratch_scope()
    def process_batch(batch: Run, batch_df: DataFrame) -> None:
        validation_results = files.validate_files(
            landing,
            first_per_key(filter_unprocessed(batch_df), ["path"], [F.desc("modified")]),
            table,
        )
        counts = load_batch(
            batch, files.read_valid_files(landing, validation_results, table)
        )
        ledger = (
            validation_results.join(counts, "path", "left")
            .fillna(0)
            .withColumn("pass_no", F.lit(run.number))
        )
        batch.set_aside(batch.record(dataset, ledger))

    inbox.create()
    landing_reader = create_file_stream_reader(
        spark,
        _BINARY_FILE_SCHEMA,
        filter_unprocessed(run.tables.files(table)).count(),
        batches,
    ).format("binaryFile")
    inbox_stream = create_file_stream_reader(spark, files.FILE_LIST_SCHEMA).parquet(
        inbox.path
    )
    stream = (
        landing_reader.load(landing.path)
        .select(files.file_key_columns())
        .unionByName(inbox_stream)
    )
    run_available_batches(run, stream, process_batch)
    missed_files = materialize(
        filter_unprocessed(
            files.list_files(landing).unionByName(files.list_empty_files(landing))
        )
    )
    if not missed_files.isEmpty():
        (inbox / f"{len(inbox.names()):09d}").publish(
            missed_files.hint("rebalance"), maxRecordsPerFile=MAX_FILES_PER_BATCH
        )
        run_available_batches(run, stream, process_batch)


def stream_change_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Send work-request changes as their files land in the `wr_changes` folder. Return the ledger of all files.

    Each file is classified by content alone: UNREADABLE, MISSING_COLUMN, WRONG_TYPE, NULL_KEY or otherwise LOADED.
    An invalid file is rejected entirely and recorded in `quarantine/bad_files` with its `reason`. A repaired copy is
    ingested like any other file, under a new name or the original one.

    A change is stored, and sent if pending, the first time it appears in a valid file. The ledger counts rows,
    `new_changes` and `sent_changes` per file and run (`pass_no`). A change found in several files of one batch is
    attributed to the first file by name. Each batch reads stored changes and replies only within its own id ranges.
    """
    with open_run(spark, source, output_dir, "stream_change_files") as run:
        table = run.stored("wr_changes", start_empty=True)

        def send_new_changes(batch: Run, changes: DataFrame) -> DataFrame:
            label = batch.label("outcomes")
            range_filter = build_range_filter("changeid", changes.select("changeid"))
            existing_keys = table.keys_written(
                where=lambda write_label: write_label != label
            ).filter(range_filter)
            new_changes = first_per_key(changes, ["changeid"], ["path"]).join(
                existing_keys, "changeid", "left_anti"
            )
            calls = send_changes(
                batch,
                new_changes,
                is_pending(settings.pending_statuses),
                settings,
                range_filter,
            )
            table.upsert(calls, label)
            sent_count = F.count("outcome_source").alias("sent_changes")
            return calls.groupBy("path").agg(
                F.count("*").alias("new_changes"), sent_count
            )

        ingest_files(run, "wr_changes", send_new_changes, batches)
        ledger_schema = f"pass_no int, {files.VALIDATION_SCHEMA}, new_changes bigint, sent_changes bigint"
        return run.recorded_by_stream(f"{FILE_LEDGERS}/wr_changes", ledger_schema).drop(
            "size", "modified"
        )
