"""Streaming jobs that process inserts into the field-work history."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.identifiers import canonical_uuid
from drainfeed.operators import feed
from drainfeed.operators.facilities import explode_inspection_types
from drainfeed.operators.id_sets import approx_semi_join
from drainfeed.operators.inspections import join_history, build_task_profiles
from drainfeed.operators.keyed import union_all
from drainfeed.plans.feed import (
    FEED_CHANGES,
    ID_CONFLICTS,
    flag_tasks,
    get_latest_records_table,
)
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.bucketed import FullyBucketedTable
from drainfeed.sources.folders import materialize, scratch_scope
from drainfeed.sources.prepared import PartitionedLookupTable
from drainfeed.sources.runs import Run, open_run
from drainfeed.sources.schemas import DETAIL_TABLES, TABLE_SCHEMAS, to_ddl
from drainfeed.sources.tables import Source, create_empty_df
from drainfeed.streaming.redelivery import deduplicate_stream
from drainfeed.streaming.runner import (
    DEFAULT_BATCHES,
    run_available_batches,
    read_stream,
    get_result_table,
)

WAITING_RECORDS = "journal/waiting_stream_records"
OUTDATED_ROWS = "journal/outdated_feed_rows"

# Merge state per inspection: its values in the initial feed, its latest version so far, and whether a
# record has overwritten the initial row.
_MERGE_STATE_SCHEMA = {
    "inspectionid": "string",
    "is_stored": "boolean",
    "stored_project_sid": "string",
    "stored_type": "string",
    "best": "struct<lastupdate_dttm: timestamp_ntz, workhistoryoi: bigint>",
    "was_updated": "boolean",
}


def _plan_batch(latest_df: DataFrame) -> DataFrame:
    """Keep the records that are newer than the version in their `stored` merge state, and add their `merge_action`."""
    flattened_df = latest_df.selectExpr("* EXCEPT (stored)", "stored.*")
    newer_df = flattened_df.filter(
        F.isnull("best")
        | (F.struct("lastupdate_dttm", "workhistoryoi") > F.col("best"))
    )
    return feed.with_merge_action(newer_df.drop("best"))


def _build_merge_state(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumns(
        {
            "best": F.struct("lastupdate_dttm", "workhistoryoi"),
            "was_updated": F.expr("merge_action = 'UPDATED'"),
        }
    )


def _prepare_lookup_tables(
    run: Run, feed_source: feed.FeedSource, settings: Settings
) -> list[PartitionedLookupTable]:
    """Build lookup tables for the site's tasks and the enriched facilities, each stored under a fingerprint of its inputs."""

    def build_lookup(
        key: str, df: DataFrame, setting: object, table: str, *joined_tables: str
    ) -> PartitionedLookupTable:
        folder = (
            run.output
            / "prepared"
            / table
            / run.tables.fingerprint(table, *joined_tables, parameters=setting)
        )
        return PartitionedLookupTable(folder, key, df, run.tables[table].count)

    detail_tables = [*DETAIL_TABLES, "code_maps"]
    return run.side_by_side(
        lambda: build_lookup(
            "wotask_oi", feed_source.tasks, settings.site, "work_tasks", "work_orders"
        ),
        lambda: build_lookup(
            "facilityoi",
            feed_source.described_facilities(),
            settings.kind_priority,
            "facilities",
            *detail_tables,
        ),
    )


def stream_feed_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_BATCHES,
    live_lookups: bool = False,
) -> DataFrame:
    """Upsert incoming history into the feed, flag the staged tasks of new inspections, and return the feed.

    The result matches `feed_upsert` regardless of arrival order: a version is applied only if it is newer than
    those already seen, and is always compared against the feed as it was when the stream started. If the latest
    version turns out to be an id conflict, the row that an older version overwrote is restored.

    Task and facility joins and code mappings are precomputed, and rebuilt only when their sources or the settings
    change. Each batch reads only the lookup partitions it references, cleans only its own tasks, and looks up its
    inspections in a narrow, bucketed state table instead of the feed. The staging table is read once per run, and
    a run without new input is a no-op. For `live_lookups`, see `stream_feed_live`.
    """
    with open_run(spark, source, output_dir, "stream_feed_upsert") as run:
        feed_table = run.feed()
        feed_source = feed.FeedSource(run.tables, settings, whole_history=False)
        initial_feed_df = feed_table.read(before=f"{run.job}.")
        state_table = FullyBucketedTable(
            run.output / "tables" / run.job, ["inspectionid"], _MERGE_STATE_SCHEMA
        )
        get_lookups = cache(lambda: _prepare_lookup_tables(run, feed_source, settings))

        def plan_changes(
            batch: Run, history_df: DataFrame, latest_df: DataFrame
        ) -> DataFrame:
            state_columns = list(_MERGE_STATE_SCHEMA)[1:]
            joined_df = state_table.with_stored(
                latest_df,
                state_columns,
                batch.label("merge"),
                feed.with_feed_inspection_id(history_df),
            )
            return batch.record_bucketed(
                FEED_CHANGES, _plan_batch(joined_df), state_table.next_buckets()
            )

        def upsert_feed_rows(
            batch: Run, changes_df: DataFrame, upserts_df: DataFrame
        ) -> None:
            rollback_df = feed.get_conflicting_changes(changes_df).filter("was_updated")
            # Rollbacks are rare, and the only case that requires reading full feed rows.
            if not rollback_df.isEmpty():
                candidates_df = approx_semi_join(
                    initial_feed_df,
                    ["inspectionid"],
                    rollback_df.select("inspectionid"),
                )
                upserts_df = upserts_df.unionByName(
                    candidates_df.join(rollback_df, "inspectionid", "left_semi")
                )
            feed_table.upsert(upserts_df, batch.label("merge"))

        def write_changes(
            batch: Run,
            changes_df: DataFrame,
            enrich: Callable[[DataFrame], DataFrame],
            is_resumed: bool,
        ) -> None:
            batch.side_by_side(
                lambda: upsert_feed_rows(
                    batch,
                    changes_df,
                    enrich(feed.get_records_to_enrich(changes_df, is_resumed)),
                ),
                lambda: state_table.upsert(
                    _build_merge_state(changes_df), batch.label("merge")
                ),
                lambda: batch.save(
                    ID_CONFLICTS, feed.get_conflicting_changes(changes_df)
                ),
            )

        @scratch_scope()
        def merge_prepared(batch: Run, history_df: DataFrame) -> None:
            (task_lookup, facility_lookup), is_resumed = (
                get_lookups(),
                batch.folder(FEED_CHANGES).exists(),
            )
            pruned_dfs = task_lookup.around(
                history_df.select("wotask_oi")
            ), facility_lookup.around(history_df.select("facility_oi"))
            changes_df, cleaned_tasks_df = batch.side_by_side(
                lambda: plan_changes(
                    batch,
                    history_df,
                    feed.winners_to_merge(
                        history_df, *pruned_dfs, state_table.next_buckets()
                    ),
                ),
                lambda: materialize(
                    feed_source.cleaned(
                        task_lookup.exactly(history_df.select("wotask_oi"))
                    )
                ),
            )
            facility_ids_df = changes_df.select("facilityoi")
            facilities_df = approx_semi_join(
                facility_lookup.around(facility_ids_df), ["facilityoi"], facility_ids_df
            )
            write_changes(
                batch,
                changes_df,
                lambda df: feed.build_feed_rows(df, cleaned_tasks_df, facilities_df),
                is_resumed,
            )

        @scratch_scope()
        def merge_live(batch: Run, batch_df: DataFrame) -> None:
            pending_dataset = f"{WAITING_RECORDS}/site={settings.site}"
            schema = TABLE_SCHEMAS["work_history"]
            history_df = batch_df.select(*schema).unionByName(
                batch.recorded_by_last_batch(pending_dataset, to_ddl(schema))
            )
            pruned_source = feed_source.around(history_df)
            is_resumed = batch.folder(FEED_CHANGES).exists()
            # Save pending records first. If saved after a restart, they could omit a record that the journaled plan deferred.
            batch.save(pending_dataset, pruned_source.early(history_df))
            latest_df = pruned_source.winners_to_merge(
                history_df, state_table.next_buckets()
            )
            write_changes(
                batch,
                plan_changes(batch, history_df, latest_df),
                feed_source.rows_of_few,
                is_resumed,
            )

        initial_state_df = union_all(
            [
                create_empty_df(spark, _MERGE_STATE_SCHEMA),
                feed.select_merge_columns(initial_feed_df),
            ]
        )
        merge_batch, lookup_steps = (
            (merge_live, []) if live_lookups else (merge_prepared, [get_lookups])
        )
        init_steps = (
            []
            if state_table.snapshot()
            else [lambda: state_table.replace(initial_state_df, "start"), *lookup_steps]
        )
        stream_df, *_ = run.side_by_side(
            lambda: read_stream(run, "work_history", batches), *init_steps
        )
        run_available_batches(run, stream_df, merge_batch)
        if run.batches():
            latest_table = get_latest_records_table(run)
            changes_ddl = to_ddl(
                latest_table.schema
                | {"project_sid": "string", "merge_action": "string"}
            )
            changes_df = run.recorded_by_batches(FEED_CHANGES, changes_ddl)
            run.side_by_side(
                lambda: flag_tasks(run, changes_df, "flag"),
                lambda: latest_table.upsert(
                    feed.get_latest_records(feed.filter_accepted_changes(changes_df)),
                    run.label("merge"),
                ),
            )
        return feed_table.read_in_place(run.output / OUTDATED_ROWS)


def stream_feed_live(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Run `stream_feed_upsert` with live lookups, for tasks and facilities that change too often to precompute.

    Each batch looks up its records directly in the source tables, as of the start of the run, and reads only the
    row groups near the ids it references. A record that arrives before its task, work order or facility is deferred
    and retried in every later batch of this job. Either stream can resume from the other's output folder.
    """
    return stream_feed_upsert(
        spark, source, output_dir, settings, batches, live_lookups=True
    )


def stream_history_latest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the latest version and the version count of each inspection.

    Records without a UUID are not inspections and are written to `quarantine/history_without_uuid`.
    """
    record_columns = ("workhistoryoi", "wotask_oi", "facility_oi", "lastupdate_dttm")
    with open_run(spark, source, output_dir, "stream_history_latest") as run:
        history_df = read_stream(run, "work_history", batches).select(
            *record_columns, "dr_uuid"
        )
        latest_version = F.max(
            F.struct("lastupdate_dttm", "workhistoryoi", "wotask_oi", "facility_oi")
        )
        versions_df = (
            deduplicate_stream(history_df, "workhistoryoi")
            .withColumn("inspectionid", canonical_uuid("dr_uuid"))
            .groupBy(
                "inspectionid",
                F.expr("if(inspectionid IS NULL, workhistoryoi, NULL) AS lone_record"),
            )
            .agg(latest_version.alias("latest"), F.count("*").alias("version_count"))
            .select(
                "inspectionid",
                *[f"latest.{name}" for name in record_columns],
                "version_count",
            )
        )
        table = get_result_table(run, ["inspectionid"], dict(versions_df.dtypes))

        def write_batch(batch: Run, updates_df: DataFrame) -> None:
            updates_df.persist()
            try:
                table.upsert(
                    updates_df.filter("inspectionid IS NOT NULL"), batch.label("update")
                )
                batch.save(
                    "quarantine/history_without_uuid",
                    updates_df.filter("inspectionid IS NULL").select(*record_columns),
                )
            finally:
                updates_df.unpersist()

        run_available_batches(run, versions_df, write_batch, "update")
        return table.read()


def stream_daily_inspections(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain running inspection counts by day, site and inspection type."""
    key_schema = {"created_day": "date", "site_oi": "int", "inspection_type": "string"}
    with open_run(spark, source, output_dir, "stream_daily_inspections") as run:
        tables = run.tables.open_together("work_tasks", "work_orders", "facilities")
        tasks_df = build_task_profiles(tables)
        facilities_df = explode_inspection_types(tables["facilities"])
        table = get_result_table(
            run,
            list(key_schema),
            {
                **key_schema,
                "inspection_count": "bigint",
                "last_created_at": "timestamp_ntz",
            },
        )

        def update_counts(batch: Run, batch_df: DataFrame) -> None:
            # Spark does not split skewed keys in a stateful stream, so the joins run on the materialized batch.
            inspections_df = join_history(
                batch.record("journal/counted_history", batch_df),
                tasks_df,
                facilities_df,
            ).selectExpr(
                "to_date(createdate_dttm) AS created_day",
                "site_oi",
                "inspection_type",
                "1L AS inspection_count",
                "createdate_dttm AS last_created_at",
            )
            label = batch.label("add")
            grouped = (
                table.read(before=label)
                .unionByName(inspections_df)
                .groupBy(*key_schema)
            )
            totals_df = grouped.agg(
                F.sum("inspection_count").alias("inspection_count"),
                F.max("last_created_at").alias("last_created_at"),
            )
            table.replace(totals_df, label)

        history_df = read_stream(run, "work_history", batches)
        non_null_df = history_df.select(
            "workhistoryoi", "wotask_oi", "facility_oi", "createdate_dttm"
        ).dropna()
        run_available_batches(
            run, deduplicate_stream(non_null_df, "workhistoryoi"), update_counts
        )
        return table.read()
