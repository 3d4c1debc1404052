"""Jobs that correct stored inspections and requeue them for delivery without sending them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.operators.corrections import (
    compute_cell_changes,
    find_misfiled_rows,
    recoded_cells,
    apply_cell_changes,
    deduplicate_corrections,
    with_staged_row_count,
)
from drainfeed.operators.feed import FeedSource, with_feed_inspection_id
from drainfeed.plans.feed import flag_tasks, get_latest_records_table
from drainfeed.plans.source_checks import code_suggestions
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.folders import materialize
from drainfeed.sources.runs import open_run, get_code_maps_table
from drainfeed.sources.tables import Source, Tables

REFILED_ROWS = "quarantine/refiled_rows"


def feed_refile(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rewrite feed rows whose project or inspection type differs from the source tables.

    A merge cannot fix these: it quarantines project mismatches and keeps the stored type. Each row is fully replaced
    and reset to NEW, and its staged tasks are flagged as for an insert. `action` is RETYPED if only the type was wrong,
    RESPELT if the project ID differed only in format, and MOVED otherwise. A stored row that is newer than the
    source row is reported as HELD and left unchanged. Replaced rows are saved to `quarantine/refiled_rows`.
    """
    with open_run(spark, source, output_dir, "feed_refile") as run:
        feed = run.feed()
        label = run.label("refile")
        feed_source = FeedSource(run.tables, settings)
        snapshot = feed.read(before=label)
        stored_columns = [
            "project_sid",
            "inspection_type",
            "feed_status",
            "lastupdate_dttm",
        ]
        misfiled = find_misfiled_rows(
            feed.with_stored(feed_source.winners(), stored_columns, label)
        )
        misfiled = run.record(
            "journal/refiled",
            with_staged_row_count(misfiled, run.staging().read(before=label)),
        )
        refiled = misfiled.filter("action <> 'HELD'")
        run.side_by_side(
            lambda: run.save(
                REFILED_ROWS,
                snapshot.join(refiled.select("inspectionid", "action"), "inspectionid"),
            ),
            lambda: feed.upsert(feed_source.rows_of_few(refiled), label),
            lambda: get_latest_records_table(run).upsert(refiled, label),
        )
        flag_tasks(run, refiled.withColumn("merge_action", F.lit("INSERTED")), "refile")
        return misfiled.selectExpr(
            "inspectionid",
            "action",
            "old_project_sid",
            "old_type",
            "old_status",
            "if(action = 'HELD', old_project_sid, project_sid) AS project_sid",
            "if(action = 'HELD', old_type, inspection_type) AS inspection_type",
            "if(action = 'HELD', old_status, 'NEW') AS feed_status",
            "staged_rows",
        )


def _get_suggested_corrections(tables: Tables, existing_codes: DataFrame) -> DataFrame:
    suggestions = code_suggestions(tables).filter("suggested_code IS NOT NULL")
    return suggestions.join(
        existing_codes, ["map_name", "lookup_key"], "left_anti"
    ).selectExpr(
        "map_name", "lookup_key AS source_value", "suggested_code AS target_code"
    )


def code_map_rollout(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    corrections: str | DataFrame = "",
) -> DataFrame:
    """Apply corrections to the code lookups and backfill only the stored inspections whose codes change.

    `corrections` is a table or Parquet location with the `code_maps` schema. Each row replaces the entries for its
    map and source value, in this job and all later jobs that use the same output directory. Defaults to the
    `unmapped_code_suggestions` for values missing from their map.

    Returns one row per inspection and recoded column, limited to inspections whose project and facility match
    between the feed and the sources. If the stored value differs from the new one, it is marked `changed` and the
    feed row is reset to NEW. No other columns are refreshed.
    """
    with open_run(spark, source, output_dir, "code_map_rollout") as run:
        feed = run.feed()
        code_maps = get_code_maps_table(Tables(spark, source), run.output)
        label = run.label("rollout")
        existing_codes = code_maps.read(before=label)
        old_tables = run.tables.with_table("code_maps", existing_codes)
        if isinstance(corrections, DataFrame) or corrections:
            raw_corrections = Tables(spark, {"code_maps": corrections})["code_maps"]
        else:
            raw_corrections = _get_suggested_corrections(old_tables, existing_codes)
        code_updates = run.record(
            "journal/code_corrections", deduplicate_corrections(raw_corrections)
        )
        corrected_codes = existing_codes.join(
            code_updates, code_maps.key, "left_anti"
        ).unionByName(code_updates)
        old_source = FeedSource(old_tables, settings)
        new_source = FeedSource(
            old_tables.with_table("code_maps", corrected_codes), settings
        )

        # Materialize the few affected facilities and rows so Spark knows their size and avoids shuffling large tables.
        cells = materialize(recoded_cells(old_source.facilities, new_source.facilities))
        affected = materialize(
            feed.read(before=label).join(cells, "facilityoi", "left_semi")
        )
        history = with_feed_inspection_id(old_tables["work_history"]).join(
            affected, "inspectionid", "left_semi"
        )
        matched = affected.join(
            old_source.winners(history),
            ["inspectionid", "project_sid", "facilityoi"],
            "left_semi",
        )
        changes = run.record(
            "journal/recoded_cells", compute_cell_changes(matched, cells)
        )
        feed.upsert(apply_cell_changes(affected, changes), label)
        code_maps.upsert(code_updates, label)
        return changes
