"""Jobs that load field-work history into the inspection feed."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.identifiers import canonicalize_uuid
from drainfeed.functions.times import month_label
from drainfeed.operators import feed, legacy
from drainfeed.operators.id_sets import build_id_bitmaps, join_bitmap_groups
from drainfeed.operators.keyed import join_aggregate, union_all
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.bucketed import BucketedTable
from drainfeed.sources.files import (
    FILE_KEY,
    FILE_LIST_SCHEMA,
    VALIDATION_SCHEMA,
    validate_files,
    read_valid_files,
)
from drainfeed.sources.runs import CorruptFileError, Run, RunAbortedError, open_run
from drainfeed.sources.schemas import FEED_SCHEMA, TABLE_SCHEMAS, to_ddl
from drainfeed.sources.tables import Source, Tables, format_file_errors, create_empty_df

FEED_CHANGES = "journal/feed_changes"
BACKFILL_ROWS = "journal/backfill_rows"
CONSUMED_FILES = "journal/consumed_files"
EARLY_RECORDS = "journal/early_records"
DELIVERY_LEDGER = "journal/delivery_ledger"
HISTORY_LEDGER = "journal/history_ledger"
ID_CONFLICTS = "quarantine/id_conflicts"

_MERGE_COUNTS_SCHEMA = "inserted_rows bigint, updated_rows bigint, conflict_rows bigint"


class ConstraintError(RunAbortedError):
    """Raised when a load would violate a constraint of the feed table."""


def get_latest_records_table(run: Run) -> BucketedTable:
    """Return the table that tracks the source history record of each merged inspection."""
    schema = {
        "inspectionid": "string",
        "lastupdate_dttm": "timestamp_ntz",
        "workhistoryoi": "bigint",
    }
    return BucketedTable(
        run.output / "tables" / "feed_winners", ["inspectionid"], schema
    )


def _write_merge_results(
    run: Run,
    feed_source: feed.FeedSource,
    target: BucketedTable,
    plan_df: DataFrame,
    as_snapshot: bool,
    is_resumed: bool,
) -> None:
    """Apply the journaled merge plan to the `target` feed and the latest-records table, and quarantine new conflicts."""
    accepted_df = feed.filter_accepted_changes(plan_df)
    label = run.label("merge")
    buckets = target.next_buckets()
    records_df = feed.get_records_to_enrich(plan_df, is_resumed)
    quarantined_df = run.recorded_by_all(ID_CONFLICTS, "workhistoryoi bigint")

    def build_feed_rows() -> DataFrame:
        return (
            feed_source.bucketed_rows(records_df, buckets)
            if as_snapshot
            else feed_source.rows_of_few(records_df)
        )

    def write_changes(table: BucketedTable, df: DataFrame) -> None:
        if as_snapshot:
            table.merge(
                df, accepted_df, label, accepted_df.filter("merge_action = 'UPDATED'")
            )
        else:
            table.upsert(df, label)

    run.side_by_side(
        lambda: write_changes(target, build_feed_rows()),
        lambda: write_changes(
            get_latest_records_table(run).with_buckets(buckets.count), accepted_df
        ),
        lambda: run.save(
            ID_CONFLICTS,
            feed.get_conflicting_changes(plan_df).join(
                quarantined_df, "workhistoryoi", "anti"
            ),
        ),
    )


def merge_into_feed(run: Run, feed_source: feed.FeedSource) -> DataFrame:
    """Merge all history into the stored feed, and return the latest records with their `merge_action`.

    The merge plan is journaled first because later steps need to know which rows were inserted, and the merged feed
    does not show that. The table is rewritten bucket by bucket, so only the changes are shuffled once it has a snapshot.
    """
    table = run.feed().sized_for(run.tables["work_history"])
    is_resumed = run.folder(FEED_CHANGES).exists()
    latest_df = feed_source.winners_to_merge(
        run.tables["work_history"], table.next_buckets()
    )
    joined_df = table.with_stored(
        latest_df, ["project_sid", "inspection_type"], run.label("merge")
    )
    plan_df = run.record_bucketed(
        FEED_CHANGES, feed.plan_merge(joined_df), table.next_buckets(), "wotask_oi"
    )
    _write_merge_results(
        run, feed_source, table, plan_df, as_snapshot=True, is_resumed=is_resumed
    )
    return plan_df


def consume_history_files(run: Run, settings: Settings) -> DataFrame:
    """Return validation results for history files not yet consumed for the site. A retry gets the same results.

    Files are read in full before the run commits to them, as it could never finish with a corrupt one. A bad file
    aborts the run or, with `settings.quarantine_files`, is quarantined. Once repaired it counts as a new file.
    """
    manifest_path = f"{CONSUMED_FILES}/site={settings.site}"
    if not run.folder(manifest_path).exists():
        new_files_df = run.tables.files("work_history").join(
            run.recorded_by_all(manifest_path, FILE_LIST_SCHEMA), FILE_KEY, "left_anti"
        )
        validation_df = validate_files(
            run.tables.folder("work_history"), new_files_df, "work_history"
        )
        if not settings.quarantine_files and (
            errors := format_file_errors("work_history", validation_df)
        ):
            raise CorruptFileError(errors)
        run.save(manifest_path, validation_df)
    validation_df = run.folder(manifest_path).read(VALIDATION_SCHEMA)
    if settings.quarantine_files:
        run.set_aside(validation_df)
    return validation_df


def read_new_history(run: Run, settings: Settings) -> DataFrame:
    """Read the new, valid history files, adding each row's `path`. A DataFrame source is returned in full."""
    if not run.tables.is_on_disk("work_history"):
        return run.tables["work_history"]
    return read_valid_files(
        run.tables.folder("work_history"),
        consume_history_files(run, settings),
        "work_history",
    )


def merge_new_history(
    run: Run, settings: Settings, incoming_df: DataFrame
) -> DataFrame:
    """Like `merge_into_feed`, but merge only the history rows in `incoming_df` that are not yet in the feed.

    Records that arrive before their task or facility are saved and retried with every later batch. The first merge
    initializes the stored feed from the source as a snapshot. Later merges write only their changes, and prune their
    reads of tasks, facilities and details to the rows near those that the records reference.
    """
    table = run.feed()
    label = run.label("merge")
    columns = TABLE_SCHEMAS["work_history"]
    feed_source = feed.FeedSource(run.tables, settings, whole_history=False)
    early_path = f"{EARLY_RECORDS}/site={settings.site}"
    history_df = incoming_df.select(*columns).unionByName(
        run.recorded_last(early_path, to_ddl(columns))
    )
    is_first_merge = not table.snapshot(before=label)
    is_resumed = run.folder(FEED_CHANGES).exists()
    scoped_source = feed_source if is_first_merge else feed_source.around(history_df)
    # Save early records first. If saved after a restart, they could omit a record that the merge plan skipped as early.
    run.save(early_path, scoped_source.early(history_df))

    if is_first_merge:
        table = table.sized_for(history_df)
    latest_df = scoped_source.winners_to_merge(history_df, table.next_buckets())
    keys = None if is_first_merge else scoped_source.candidates(history_df)
    compare_columns = [
        "project_sid",
        "inspection_type",
        "lastupdate_dttm",
        "facilityoi",
        "createdate_dttm",
    ]
    joined_df = table.with_stored(latest_df, compare_columns, label, keys)
    version_columns = ["lastupdate_dttm", "workhistoryoi"]
    joined_df = get_latest_records_table(run).with_stored(
        joined_df, version_columns, label, keys, name="absorbed"
    )
    changes_df = feed.plan_merge(feed.filter_new_or_updated(joined_df))
    plan_df = run.record_bucketed(
        FEED_CHANGES, changes_df, table.next_buckets(), "wotask_oi"
    )
    if not plan_df.isEmpty():
        _write_merge_results(
            run,
            feed_source,
            table,
            plan_df,
            as_snapshot=is_first_merge,
            is_resumed=is_resumed,
        )
    return plan_df


def flag_tasks(run: Run, plan_df: DataFrame, step: str = "flip") -> DataFrame:
    """Set the staged tasks of inserted inspections to UPDATED, and return all staging rows with a `flipped` flag."""
    table, label = run.staging(), run.label(step)
    staging_df = table.read(before=label)
    inserted_df = plan_df.filter("merge_action = 'INSERTED'")
    table.upsert(feed.get_newly_updated_tasks(staging_df, inserted_df), label)
    return feed.mark_tasks_updated(staging_df, inserted_df)


def flag_outstanding_tasks(run: Run) -> DataFrame:
    """Run `flag_tasks` for this run's merge and for every earlier merge whose tasks have not been flagged yet."""
    labels = [version.label for version in run.stored("task_staging").versions()]
    flagging_runs = [
        label.partition(".")[0] for label in labels if label.endswith(".flip")
    ]
    last_flagging_run = max(
        (name for name in flagging_runs if name < run.name), default=""
    )
    return flag_tasks(
        run,
        run.recorded_since(
            last_flagging_run, FEED_CHANGES, "project_sid string, merge_action string"
        ),
    )


def feed_source_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one feed row per inspection from the site's current history.

    Ids are canonical, references are truncated to the feed's column widths and the description is plain text.
    Records are deduplicated by uuid, keeping the most recently updated and breaking ties by the highest id.
    """
    feed_source = feed.FeedSource(Tables(spark, source), settings)
    return feed_source.rows(feed_source.winners())


def feed_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the site's history into the feed, marking merged rows NEW. Returns the feed.

    A stored row with the same project and inspection id is replaced, but keeps its inspection type. An id that is
    stored under another project is left unchanged, and the change goes to `quarantine/id_conflicts`.
    """
    with open_run(spark, source, output_dir, "feed_upsert") as run:
        merge_into_feed(run, feed.FeedSource(run.tables, settings))
        return run.stored("inspection_feed").read()


def feed_upsert_all_sites(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the history of every site, and of tasks without a work order, into the feed. Returns the feed."""
    with open_run(spark, source, output_dir, "feed_upsert_all_sites") as run:
        merge_into_feed(run, feed.FeedSource(run.tables, settings, all_sites=True))
        return run.stored("inspection_feed").read()


def task_status_flip(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the site's history, then flag the staged tasks with a newly inserted inspection for resending.

    Inspections inserted by an earlier `feed_upsert` also trigger flagging, but only once.
    """
    with open_run(spark, source, output_dir, "task_status_flip") as run:
        merge_into_feed(run, feed.FeedSource(run.tables, settings))
        return flag_outstanding_tasks(run).select(
            "staging_id", "task_uuid", "old_status", "feed_status", "flipped"
        )


def unfed_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the history records whose feed row is missing or stale."""
    tables = Tables(spark, source)
    unmerged_df = feed.find_unmerged_records(
        tables["work_history"], tables["inspection_feed"]
    )
    columns = (
        "workhistoryoi",
        "inspectionid",
        "reason",
        "lastupdate_dttm AS history_updated",
        "feed_updated",
    )
    return unmerged_df.selectExpr(*columns).distinct()


def feed_catch_up(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    reread: bool = False,
) -> DataFrame:
    """Incrementally merge new history into the feed, and flag its tasks. Returns the merge actions.

    Only files that no earlier run has consumed are opened. Set `reread` to reprocess all files after older work has
    become eligible, because its work order moved to this site or its facility was reclassified.

    Unlike `feed_upsert`, this updates a delivered inspection only if a record supersedes its source record, by update
    time and then by id. The same records are selected however the history is split across runs. As in any merge,
    though, a stored inspection keeps its project and inspection type; see `feed_refile`.
    """
    with open_run(spark, source, output_dir, "feed_catch_up") as run:
        plan_df = merge_new_history(
            run,
            settings,
            run.tables["work_history"] if reread else read_new_history(run, settings),
        )
        flag_outstanding_tasks(run)
        return plan_df.select(
            "inspectionid",
            "project_sid",
            "inspection_type",
            "lastupdate_dttm",
            "merge_action",
        )


def _count_merge_actions(
    incoming_df: DataFrame, plan_df: DataFrame, files_df: DataFrame, group_key: Column
) -> DataFrame:
    """Count the incoming rows and their resulting merge actions for each `group_key` value in `files_df`."""
    id_bitmaps_df = build_id_bitmaps(
        incoming_df, "workhistoryoi", group_key.alias("origin")
    )
    changes_df = join_bitmap_groups(plan_df, "workhistoryoi", id_bitmaps_df)
    return (
        union_all(
            [id_bitmaps_df, changes_df, files_df.select(group_key.alias("origin"))]
        )
        .groupBy("origin")
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.expr("count_if(merge_action = 'INSERTED') AS inserted_rows"),
            F.expr("count_if(merge_action = 'UPDATED') AS updated_rows"),
            F.expr("count_if(merge_action = 'CONFLICT') AS conflict_rows"),
        )
    )


def load_history_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load the `work_history` landing folder, as in `feed_catch_up`. Returns the ledger of all runs.

    A delivery is a file, or a folder of files, directly in the landing folder. For each run and each delivery it
    consumed, the ledger counts the rows and the resulting inserts, updates and conflicts. A duplicate delivery
    inserts and updates nothing. Its conflicts are counted again, but quarantined only once.
    """
    with open_run(spark, source, output_dir, "load_history_files") as run:
        files_df = consume_history_files(run, settings)
        incoming_df = read_new_history(run, settings)
        plan_df = merge_new_history(run, settings, incoming_df)
        if not files_df.isEmpty():
            flag_outstanding_tasks(run)
            relative_path = F.substr(
                "path",
                F.lit(len(run.tables.folder("work_history").qualified_path()) + 2),
            )
            ledger_df = _count_merge_actions(
                incoming_df, plan_df, files_df, F.substring_index(relative_path, "/", 1)
            )
            ledger_df = ledger_df.withColumnRenamed("origin", "delivery").withColumn(
                "run_no", F.lit(run.number)
            )
            run.save(DELIVERY_LEDGER, ledger_df)
        return run.recorded_by_all(
            DELIVERY_LEDGER,
            f"run_no int, delivery string, row_count bigint, {_MERGE_COUNTS_SCHEMA}",
        )


def take_in_history_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the landing folder as in `feed_catch_up`, quarantining bad files. Returns the ledger of all files.

    A file is UNREADABLE, MISSING_COLUMN, WRONG_TYPE, NULL_KEY or else LOADED. A bad file is rejected in full, including
    its readable rows. It goes to `quarantine/bad_files` with its `reason`, does not block other files, and is not read
    again. A repaired copy is loaded once, under a new name or the old one, and its records replace only older ones.

    For each run and file, the ledger counts the rows and the resulting inserts, updates and conflicts.
    """
    settings = replace(settings, quarantine_files=True)
    with open_run(spark, source, output_dir, "take_in_history_files") as run:
        files_df = consume_history_files(run, settings)
        incoming_df = read_valid_files(
            run.tables.folder("work_history"), files_df, "work_history"
        )
        plan_df = merge_new_history(run, settings, incoming_df)
        flag_outstanding_tasks(run)
        counts_df = _count_merge_actions(
            incoming_df, plan_df, files_df, F.col("path")
        ).withColumnRenamed("origin", "path")
        run.save(
            HISTORY_LEDGER,
            files_df.drop("row_count")
            .join(counts_df, "path")
            .withColumn("run_no", F.lit(run.number)),
        )
        return run.recorded_by_all(
            HISTORY_LEDGER, f"run_no int, {VALIDATION_SCHEMA}, {_MERGE_COUNTS_SCHEMA}"
        ).drop("size", "modified")


def feed_insert_absent(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the legacy load: insert a 17-column row for each inspection missing from the feed. Returns those rows.

    It stores ids as upper-case hex and descriptions uncleaned, and never updates. Records whose ids are not
    16 bytes of hex go to `quarantine/malformed_ids`.
    """
    with open_run(spark, source, output_dir, "feed_insert_absent") as run:
        table = run.stored("inspection_feed")
        label = run.label("insert")
        candidates_df = legacy.candidates(run.tables, settings.site)
        valid_df = candidates_df.filter("reason IS NULL")
        malformed_df = (
            candidates_df.filter("reason IS NOT NULL")
            .select(*TABLE_SCHEMAS["work_history"], "reason")
            .distinct()
        )
        missing_df = legacy.build_missing_feed_rows(
            valid_df,
            legacy.build_facility_columns(run.tables),
            table.read(before=label),
        )
        inserted_df, _ = run.side_by_side(
            lambda: run.record("journal/legacy_inserts", missing_df),
            lambda: run.save("quarantine/malformed_ids", malformed_df),
        )
        table.upsert(
            union_all([create_empty_df(spark, FEED_SCHEMA), inserted_df]), label
        )
        return inserted_df


def feed_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill an empty feed with the site's full history, enforcing column byte limits. Returns a manifest.

    Rows over a limit go to `quarantine/oversized_rows`. The manifest counts the rows actually stored and rejected,
    by month and inspection type.
    """
    with open_run(spark, source, output_dir, "feed_backfill") as run:
        table = run.stored("inspection_feed", start_empty=True)
        label = run.label("backfill")
        if not table.read(before=label).isEmpty():
            raise ConstraintError(
                f"the feed in {table.folder.path} is not empty; use feed_upsert instead"
            )
        feed_source = feed.FeedSource(run.tables, settings)
        latest_df = feed_source.winners_to_merge(run.tables["work_history"])
        # Journal the full rows, which is much cheaper than recomputing the joins.
        rows_df = feed_source.rows(
            latest_df.drop("project_sid"), "workhistoryoi", "wotask_oi"
        )
        checked_df = run.record(
            BACKFILL_ROWS,
            rows_df.withColumn("oversized_columns", feed.oversized_columns()),
        )
        oversized_df = checked_df.filter("oversized_columns <> ''").select(
            *latest_df.columns, "oversized_columns"
        )
        if not feed.find_duplicate_keys(checked_df, ["inspectionid"]).isEmpty():
            raise ConstraintError("the rows to load repeat an inspectionid")
        _, rejected_df = run.side_by_side(
            lambda: table.replace(checked_df.filter("oversized_columns = ''"), label),
            lambda: run.record("quarantine/oversized_rows", oversized_df),
        )
        results_df = union_all([table.read(), rejected_df]).withColumn(
            "loaded", F.isnull("oversized_columns")
        )
        return results_df.groupBy(
            month_label("createdate_dttm").alias("created_month"), "inspection_type"
        ).agg(
            F.expr("count_if(loaded) AS loaded_rows"),
            F.expr("count_if(NOT loaded) AS rejected_rows"),
            F.expr("count(DISTINCT if(loaded, project_sid, NULL)) AS projects"),
        )


def feed_id_migration(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Canonicalize all feed ids and deduplicate the rows by canonical inspection id. Returns the feed.

    The row already stored under the canonical id is kept, or else the most recently updated one.
    """
    with open_run(spark, source, output_dir, "feed_id_migration") as run:
        table = run.stored("inspection_feed")
        label = run.label("migration")
        feed_df = table.read(before=label).withColumn(
            "survivor_id", canonicalize_uuid("inspectionid")
        )
        sort_key = F.expr(
            """
            struct(inspectionid <> survivor_id, lastupdate_dttm IS NULL,
                   TIMESTAMP_NTZ '1970-01-01 00:00:00' - lastupdate_dttm, inspectionid)"""
        )
        # Choose the row to keep from just three columns, so full rows are joined only to the small set of duplicate ids.
        duplicate_ids_df = run.record(
            "journal/shared_ids",
            feed_df.groupBy("survivor_id")
            .agg(
                F.count("*").alias("merged_rows"),
                F.min(sort_key)["inspectionid"].alias("kept_id"),
            )
            .filter("merged_rows > 1"),
        )
        joined_df = join_aggregate(feed_df, duplicate_ids_df, ["survivor_id"])
        deduplicated_df = joined_df.filter(
            "kept_id IS NULL OR kept_id = inspectionid"
        ).withColumns(
            {
                "inspectionid": F.col("survivor_id"),
                "project_sid": canonicalize_uuid("project_sid"),
            }
        )
        dropped_df = joined_df.filter("kept_id <> inspectionid").selectExpr(
            *FEED_SCHEMA, "survivor_id"
        )
        run.side_by_side(
            lambda: table.replace(deduplicated_df, label),
            lambda: run.save("quarantine/merged_away", dropped_df),
        )
        counts_df = duplicate_ids_df.selectExpr(
            "survivor_id AS inspectionid", "merged_rows"
        )
        return (
            table.read()
            .join(counts_df, "inspectionid", "left")
            .fillna({"merged_rows": 1})
        )


def feed_snapshot(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compact the stored feed and all its changes into one Parquet folder, partitioned by status. Returns the feed."""
    with open_run(spark, source, output_dir, "feed_snapshot") as run:
        table = run.feed()
        empty_df = create_empty_df(spark, FEED_SCHEMA)
        table.merge(empty_df, empty_df, run.label("snapshot"))
        return table.read()
