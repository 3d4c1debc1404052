"""Repair jobs for inconsistencies that the delivery jobs cannot detect. They update statuses and send nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.identifiers import (
    canonical_uuid,
    is_canonical_uuid,
    remove_hyphens,
)
from drainfeed.operators.delivery import (
    has_status,
    get_latest_replies,
    with_project_sid,
)
from drainfeed.operators.keyed import join_aggregate, first_per_key, union_all
from drainfeed.operators.revisions import FIRST_SYNTHETIC_STAGING_ID
from drainfeed.plans.delivery_reports import stuck_inspections
from drainfeed.sources.folders import materialize
from drainfeed.sources.runs import open_run
from drainfeed.sources.schemas import TABLE_KEYS, TABLE_SCHEMAS
from drainfeed.sources.tables import Source

LATE_REPLIES = "journal/late_replies"
UNKNOWN_PROJECTS = "quarantine/unknown_projects"

_TABLE_BY_KIND = {
    "INSPECTION": "inspection_feed",
    "PROJECT": "task_staging",
    "CHANGE": "wr_changes",
}


def _get_late_reply_changes(
    rows_by_kind: dict[str, DataFrame], replies: DataFrame, applied_replies: DataFrame
) -> DataFrame:
    """Compute status changes for `rows_by_kind` from each item's latest reply, skipping `applied_replies`."""
    reply_outcome = F.expr(
        "CASE WHEN success THEN 'ACCEPTED' WHEN NOT success THEN 'REFUSED' ELSE 'FAULT' END"
    )

    def get_unapplied_replies(endpoint: str, key: str, key_alias: str) -> DataFrame:
        latest_replies = get_latest_replies(replies, endpoint, key, key_alias)
        return latest_replies.join(applied_replies, "reply_id", "left_anti").withColumn(
            "cause", reply_outcome
        )

    def to_status_changes(
        df: DataFrame, kind: str, status_col: str, new_status_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS item_kind",
            f"string({TABLE_KEYS[_TABLE_BY_KIND[kind]]}) AS item_id",
            f"{status_col} AS old_status",
            f"{new_status_expr} AS new_status",
            "coalesce(cause, 'INSPECTION') AS cause",
            "reply_id",
            "error_text",
        )

    sent_inspections = (
        rows_by_kind["INSPECTION"]
        .filter(has_status("SENT"))
        .select("inspectionid", "project_sid", "feed_status")
    )
    inspections = sent_inspections.join(
        get_unapplied_replies("INSPECTION", "sid", "inspectionid"), "inspectionid"
    )
    inspections = materialize(inspections.filter("success IS NOT TRUE"))
    requeue_reasons = union_all(
        [
            get_unapplied_replies("PROJECT", "sid", "project_sid").filter(
                "success IS NOT TRUE"
            ),
            inspections.select("project_sid"),
        ]
    )
    reason_per_project = first_per_key(
        requeue_reasons, ["project_sid"], [F.asc_nulls_last("reply_id")]
    )
    sent_tasks = with_project_sid(rows_by_kind["PROJECT"].filter(has_status("SENT")))
    tasks = join_aggregate(sent_tasks, reason_per_project, ["project_sid"], "inner")
    has_failed, has_succeeded = (
        has_status(status, column="call_status") for status in ("FAILED", "SUCCESS")
    )
    changes = rows_by_kind["CHANGE"].join(
        get_unapplied_replies("CHANGE", "changeid", "changeid"), "changeid"
    )
    changes = changes.filter(
        F.when(F.col("success"), has_failed).otherwise(has_succeeded)
    )
    return union_all(
        [
            to_status_changes(inspections, "INSPECTION", "feed_status", "'NEW'"),
            to_status_changes(tasks, "PROJECT", "feed_status", "'UPDATED'"),
            to_status_changes(
                changes, "CHANGE", "call_status", "if(success, 'SUCCESS', 'FAILED')"
            ),
        ]
    )


def store_late_replies(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reconcile stored statuses with late-arriving replies. Returns one row per stored row changed.

    A SENT inspection whose latest reply is a refusal or a fault is reset to NEW. A SENT task becomes UPDATED if its
    project gets such a reply, or if one of its inspections is requeued (`cause` INSPECTION), so that the inspection
    can be resent. A work-request change takes the outcome of its latest reply. Each reply is applied at most once,
    so a resent row stays SENT until a new reply arrives.
    """
    with open_run(spark, source, output_dir, "store_late_replies") as run:
        label = run.label("replies")
        tables = {
            "INSPECTION": run.feed(),
            "PROJECT": run.staging(),
            "CHANGE": run.stored("wr_changes"),
        }
        rows_by_kind = {
            kind: table.read(before=label) for kind, table in tables.items()
        }
        applied_replies = run.recorded_by_all(LATE_REPLIES, "reply_id bigint")
        status_changes = run.record(
            LATE_REPLIES,
            _get_late_reply_changes(
                rows_by_kind, run.tables["service_replies"], applied_replies
            ),
        )
        # Each upsert ignores the columns that are not in the target table's schema.
        new_values = {
            "feed_status": F.col("new_status"),
            "call_status": F.col("new_status"),
            "call_error": F.expr("if(new_status = 'SUCCESS', 'NA', error_text)"),
        }
        for kind, table_name in _TABLE_BY_KIND.items():
            key = TABLE_KEYS[table_name]
            updates = status_changes.filter(F.col("item_kind") == kind)
            updates = updates.withColumn(
                key, F.col("item_id").try_cast(TABLE_SCHEMAS[table_name][key])
            )
            tables[kind].upsert(
                rows_by_kind[kind].join(updates, key).withColumns(new_values), label
            )
        return status_changes


def _build_missing_tasks(
    unstaged_projects: DataFrame, staging: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return each of the `unstaged_projects` with the values for its new staging row and their `origin`."""
    from_staging = with_project_sid(staging).select(
        "project_sid",
        "wotasktitle",
        "plndstrtdate_dttm",
        "plndcompdate_dttm",
        F.lit("STAGING").alias("origin"),
        F.col("staging_id").alias("recency"),
        F.when(has_status("SENT"), "UPDATED")
        .otherwise(F.col("feed_status"))
        .alias("feed_status"),
    )
    from_tasks = tasks.withColumn(
        "project_sid", canonical_uuid("task_uuid")
    ).selectExpr(
        "project_sid",
        "wotasktitle",
        "'TASK' AS origin",
        "workordertaskoi AS recency",
        "'NEW' AS feed_status",
    )
    candidates = join_aggregate(
        union_all([from_staging, from_tasks]),
        unstaged_projects,
        ["project_sid"],
        "left_semi",
    )
    best_matches = first_per_key(
        candidates, ["project_sid"], ["origin", F.desc("recency")]
    )
    return unstaged_projects.join(
        best_matches.withColumn("task_uuid", remove_hyphens("project_sid")),
        "project_sid",
        "left",
    ).selectExpr(
        "project_sid",
        "waiting_rows",
        "coalesce(origin, 'NONE') AS origin",
        "task_uuid",
        "feed_status",
        "wotasktitle",
        "plndstrtdate_dttm",
        "plndcompdate_dttm",
    )


def stage_missing_tasks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stage the projects whose pending inspections have no matching staging row. Returns those projects.

    The new staging row takes its values from the latest row with the same UUID in another format, such as base64
    (`origin` STAGING), falling back to the work task (TASK). A project with neither (NONE) is written to
    `quarantine/unknown_projects`. Existing rows are never modified. If the source later stages or edits the
    project, its values overwrite those of the synthetic row.
    """
    with open_run(spark, source, output_dir, "stage_missing_tasks") as run:
        staging_table = run.staging()
        label = run.label("stage")
        staging = staging_table.read(before=label)
        pending_rows = run.feed().waiting()
        stuck_rows = stuck_inspections(
            spark, {"inspection_feed": pending_rows, "task_staging": staging}
        )
        unstaged_rows = stuck_rows.filter("reason = 'NOT_STAGED'").filter(
            is_canonical_uuid(F.col("project_sid"))
        )
        unstaged_projects = materialize(
            unstaged_rows.groupBy("project_sid").agg(F.count("*").alias("waiting_rows"))
        )
        first_id = staging.select(
            F.greatest(F.max("staging_id") + 1, F.lit(FIRST_SYNTHETIC_STAGING_ID))
        ).first()[0]
        missing_tasks = _build_missing_tasks(
            unstaged_projects, staging, run.tables["work_tasks"]
        )
        missing_tasks = missing_tasks.withColumn(
            "staging_id", first_id + F.monotonically_increasing_id()
        )
        missing_tasks = run.record("journal/staged_tasks", missing_tasks)

        unknown_projects = missing_tasks.filter("origin = 'NONE'").selectExpr(
            "project_sid",
            "waiting_rows",
            "'no staging row and no work task has this uuid' AS reason",
        )
        already_quarantined = run.recorded_by_all(
            UNKNOWN_PROJECTS, "project_sid string"
        )
        run.save(
            UNKNOWN_PROJECTS,
            unknown_projects.join(already_quarantined, "project_sid", "left_anti"),
        )
        staging_table.upsert(missing_tasks.filter("origin <> 'NONE'"), label)
        return missing_tasks.drop("staging_id")
