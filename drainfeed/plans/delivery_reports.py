"""Read-only reports on the delivery backlog and call outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.assets import (
    INSPECTION_KINDS,
    area_label,
    valid_length_or_zero,
)
from drainfeed.functions.identifiers import is_canonical_uuid, match_key
from drainfeed.functions.text import normalize_space
from drainfeed.operators import delivery, work_requests
from drainfeed.operators.keyed import join_aggregate, union_all
from drainfeed.operators.payloads import DESCRIPTIVE_FIELDS
from drainfeed.operators.sequences import (
    MESSAGE_KEY,
    summarize_call_histories,
    compute_daily_backlog,
)
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.schemas import FEED_SCHEMA
from drainfeed.sources.tables import Source, Tables

METRES_PER_FOOT = 0.3048


def eligible_counts_per_project(spark: SparkSession, source: Source) -> DataFrame:
    """Count the inspections eligible for delivery in each project, in total and by kind."""
    tables = Tables(spark, source)
    # Eligibility depends only on these three columns, so pre-aggregate before the join.
    group_counts = (
        tables["inspection_feed"]
        .groupBy("project_sid", "inspection_type", "feed_status")
        .count()
    )
    eligible = delivery.get_eligible_rows(group_counts, tables["task_staging"])
    kind = normalize_space("inspection_type")
    count = F.col("count")
    return eligible.groupBy(normalize_space("project_sid").alias("project_sid")).agg(
        F.sum(count).alias("inspection_count"),
        *[
            F.sum(F.when(kind == name, count).otherwise(0)).alias(
                f"{name.lower()}_count"
            )
            for name in INSPECTION_KINDS
        ],
        F.sum(F.when(kind.isin(*INSPECTION_KINDS), 0).otherwise(count)).alias(
            "unknown_count"
        ),
    )


def project_expected_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute expected inspection counts and linear feet per due project. The project payload leaves these at zero."""
    tables = Tables(spark, source)
    metrics = {}
    for kind in ("PACP", "LACP", "MACP"):
        matches_kind = F.trim("inspection_type") == kind
        metrics[f"{kind.lower()}_expected_inspection_count"] = F.count_if(matches_kind)
        if kind != "MACP":
            metres = F.sum(
                F.when(matches_kind, valid_length_or_zero(F.col("total_length")))
            )
            metrics[f"{kind.lower()}_expected_linear_feet"] = metres / METRES_PER_FOOT
    by_task = tables["inspection_feed"].groupBy(
        match_key("project_sid").alias("task_key")
    )
    totals = by_task.agg(*[metric.alias(name) for name, metric in metrics.items()])
    projects = delivery.get_due_projects(
        delivery.poll_tasks(tables["task_staging"], settings.due_statuses)
    )
    joined = projects.withColumn("task_key", match_key("project_sid")).join(
        totals, "task_key", "left"
    )
    return joined.select("project_sid", *metrics).fillna(0)


def request_field_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often each descriptive request field is null or blank in the feed, per kind and drainage area."""
    fields = sorted(
        {field for kind_fields in DESCRIPTIVE_FIELDS.values() for field in kind_fields}
    )
    field_exprs = {
        field: f"nullif(trim({field}), '')" if FEED_SCHEMA[field] == "string" else field
        for field in fields
    }
    empty_counts = [
        F.expr(f"count_if({expr} IS NULL) AS {field}")
        for field, expr in field_exprs.items()
    ]
    stack_rows = [
        f"'{kind}', '{field}', {field}"
        for kind, names in DESCRIPTIVE_FIELDS.items()
        for field in names
    ]
    return (
        Tables(spark, source)["inspection_feed"]
        .groupBy(
            F.trim("inspection_type").alias("kind"),
            area_label("drainage_area").alias("area"),
        )
        .agg(F.count("*").alias("row_count"), *empty_counts)
        .selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (of_kind, field_name, empty_rows)",
        )
        .filter("kind = of_kind")
        .selectExpr(
            "kind",
            "area",
            "field_name",
            "row_count",
            "empty_rows",
            "empty_rows / row_count AS empty_share",
        )
    )


def stuck_inspections(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each NEW feed row is undelivered and how many days it has been waiting as of the run time.

    NO_TYPE, UNKNOWN_TYPE: the inspection cannot be routed.
    NOT_STAGED: the task is not queued; see `stage_missing_tasks`.
    ID_SPELLING: the project ID is not in the canonical format used for delivery.
    DUE: the next run will pick up the inspection.
    TASK_NOT_POLLED: the task is SENT and will not be polled again; see `requeue_stranded_tasks`.
    TASK_HELD: the task has any other status.
    """
    tables = Tables(spark, source)
    tasks = tables["task_staging"].groupBy(match_key("task_uuid").alias("task_key"))
    tasks = tasks.agg(
        F.count_if(delivery.has_status(*settings.due_statuses)).alias("due_rows"),
        F.count_if(delivery.has_status("SENT")).alias("sent_rows"),
    )
    reason = (
        F.when(F.expr("coalesce(inspection_type, '') = ''"), "NO_TYPE")
        .when(~F.trim("inspection_type").isin(*INSPECTION_KINDS), "UNKNOWN_TYPE")
        .when(F.isnull("due_rows"), "NOT_STAGED")
        .when(~is_canonical_uuid(F.trim("project_sid")), "ID_SPELLING")
        .when(F.col("due_rows") > 0, "DUE")
        .when(F.col("sent_rows") > 0, "TASK_NOT_POLLED")
        .otherwise("TASK_HELD")
    )
    run_date = F.lit(settings.run_time.partition("T")[0]).cast("date")
    waiting_days = F.datediff(
        run_date, F.to_date(F.coalesce("lastupdate_dttm", "createdate_dttm"))
    )
    pending = tables["inspection_feed"].filter(delivery.has_status("NEW"))
    return join_aggregate(
        pending.withColumn("task_key", match_key("project_sid")), tasks, ["task_key"]
    ).select(
        "inspectionid",
        "project_sid",
        reason.alias("reason"),
        waiting_days.alias("waiting_days"),
    )


def inspection_backlog_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Report `opened` and `closed` inspection counts and the remaining `backlog` size and age, per day and kind.

    An inspection opens on its creation date and closes on the date the receiver first accepted it, or on its
    creation date if that is later. Unroutable kinds are grouped as OTHER.
    """
    tables = Tables(spark, source)
    successes = tables["service_replies"].filter("endpoint = 'INSPECTION' AND success")
    accepted = successes.groupBy(F.col("sid").alias("inspectionid")).agg(
        F.min("replied_at").alias("accepted_at")
    )
    inspections = tables["inspection_feed"].filter("createdate_dttm IS NOT NULL")
    kind = F.trim("inspection_type")
    intervals = inspections.join(accepted, "inspectionid", "left").select(
        F.when(kind.isin(*INSPECTION_KINDS), kind).otherwise("OTHER").alias("kind"),
        F.expr("date(createdate_dttm) AS opened_on"),
        F.expr(
            "date(if(accepted_at < createdate_dttm, createdate_dttm, accepted_at)) AS closed_on"
        ),
    )
    return compute_daily_backlog(intervals, "kind").withColumnRenamed(
        "day", "backlog_day"
    )


def unconfirmed_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Find SENT feed rows not confirmed by the receiver's latest reply, classified as REFUSED, FAULT or NO_REPLY.

    The sender treats a missing reply as success and never rechecks. `store_late_replies` requeues the REFUSED
    and FAULT rows.
    """
    tables = Tables(spark, source)
    replies = delivery.get_latest_replies(
        tables["service_replies"], "INSPECTION", "sid", "inspectionid"
    )
    finding = "CASE WHEN reply_id IS NULL THEN 'NO_REPLY' WHEN success IS NULL THEN 'FAULT' ELSE 'REFUSED' END"
    return (
        tables["inspection_feed"]
        .filter(delivery.has_status("SENT"))
        .join(replies, "inspectionid", "left")
        .filter("success IS NOT TRUE")
        .selectExpr(
            "inspectionid",
            "project_sid",
            f"{finding} AS finding",
            "reply_id",
            "http_status",
            "error_text",
        )
    )


def run_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the outcomes `ship_run` and `wr_change_sync` would produce, each with its most frequent message."""
    tables = Tables(spark, source)
    staging = tables["task_staging"]
    replies = tables["service_replies"]
    polled = delivery.poll_tasks(staging, settings.due_statuses)
    projects = delivery.project_calls(delivery.get_due_projects(polled), replies)
    # Eligibility only requires that a SENT row exists, so the updated rows can be appended rather than upserted.
    staging = staging.unionByName(delivery.tasks_marked_sent(polled, projects))
    released = delivery.get_released_rows(tables["inspection_feed"], staging, projects)
    inspections = delivery.inspection_calls(released, replies)
    statuses = tables["wr_changes"].select("changeid", "call_status", "call_error")
    pending = work_requests.get_pending_changes(statuses, settings.pending_statuses)
    changes = work_requests.change_calls(pending, replies, F.lit(True))
    return delivery.summarize_outcomes(
        union_all(
            [
                inspections.selectExpr(
                    "'INSPECTION' AS item_kind", "outcome", "message"
                ),
                projects.selectExpr("'PROJECT' AS item_kind", "outcome"),
                changes.selectExpr(
                    "'CHANGE' AS item_kind",
                    "call_status AS outcome",
                    "call_error AS message",
                ),
            ]
        )
    )


def delivery_retry_report(
    spark: SparkSession,
    source: Source,
    retries: int = 4,
    first_wait: float = 1.0,
    max_wait: float = 120.0,
) -> DataFrame:
    """Report each message's call count, final result and compliance with the exponential backoff policy.

    The policy allows up to `retries` retries. The delay starts at `first_wait` seconds and doubles up to `max_wait`.
    """
    replies = (
        Tables(spark, source)["service_replies"]
        .drop("http_status", "error_text")
        .distinct()
    )
    return summarize_call_histories(replies, first_wait, max_wait).selectExpr(
        *MESSAGE_KEY,
        "call_count",
        "fault_count",
        "CASE WHEN last_success THEN 'SUCCESS' WHEN NOT last_success THEN 'REFUSED' ELSE 'FAULT' END AS final_result",
        "elapsed_ms",
        "early_retries",
        f"last_success IS NULL AND call_count <= {retries:d} AS gave_up_early",
    )
