"""Select the projects and inspections to send, and determine the outcome of each call.

Calls are not made from Spark tasks, because a task may run more than once. Requests are written to an
outbox, and the receiver's responses are read from the `service_replies` table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.assets import INSPECTION_KINDS
from drainfeed.functions.identifiers import (
    decode_staged_uuid,
    match_key,
    classify_staged_uuid,
    pack_uuid_columns,
    unpack_uuid_columns,
)
from drainfeed.functions.text import (
    normalize_space,
    normalize_text,
    null_to_empty,
    trim_whitespace,
    truncate,
)
from drainfeed.operators.id_sets import approx_semi_join
from drainfeed.operators.keyed import join_aggregate, first_per_key

MESSAGE_FAULT_WIDTH = 1000
NOTICE_FAULT_WIDTH = 2000

SENDABLE_COLUMNS = """
    inspection_type pip_type project_sid inspectionid workorder project po_number additional_info
    pipe_segment_reference lateral_segment_reference manhole_number material pipe_use cover_shape
    upstream_mh downstream_mh facility_type facility_id facilityoi shape access_type mh_use wall_material
    bench_material channel_material wall_bysize wall_depth elevation frame_material height up_elevation
    up_grade_to_invert down_elevation down_grade_to_invert street city total_length year_constructed
    pipe_size drainage_area feed_status
""".split()


def has_status(*statuses: str, column: str = "feed_status") -> Column:
    """Check whether `column` is one of `statuses`, ignoring case and leading or trailing spaces."""
    return normalize_text(column).isin(*[status.strip().upper() for status in statuses])


def get_latest_replies(
    replies: DataFrame, endpoint: str, key_col: str, key_alias: str
) -> DataFrame:
    """Return the latest reply from `endpoint` per `key_col`, with that column renamed to `key_alias`."""
    endpoint_replies = replies.filter(
        (F.col("endpoint") == endpoint) & F.col(key_col).isNotNull()
    )
    endpoint_replies = endpoint_replies.selectExpr(
        f"{key_col} AS {key_alias}", "reply_id", "http_status", "success", "error_text"
    )
    return first_per_key(endpoint_replies, [key_alias], [F.desc("reply_id")])


def _call_failed() -> Column:
    """Check whether a project or inspection call's latest reply is unsuccessful. Calls with no reply count as delivered."""
    return F.expr("reply_id IS NOT NULL AND success IS NOT TRUE")


def with_project_sid(staging: DataFrame) -> DataFrame:
    return staging.withColumn("project_sid", decode_staged_uuid("task_uuid"))


def poll_tasks(staging: DataFrame, due_statuses: Sequence[str]) -> DataFrame:
    """Return the staging rows that are due, with their `project_sid` (null if it cannot be decoded)."""
    return with_project_sid(staging.filter(has_status(*due_statuses)))


def get_rejected_tasks(polled_tasks: DataFrame) -> DataFrame:
    reason = F.concat(
        F.lit("task_uuid is "), F.lower(classify_staged_uuid("task_uuid"))
    )
    return (
        polled_tasks.filter("project_sid IS NULL")
        .drop("project_sid")
        .withColumn("reason", reason)
    )


def get_due_projects(polled_tasks: DataFrame) -> DataFrame:
    """Return one row per project, with the values of its latest polled row and a `staged_rows` count."""
    latest = F.max(
        F.struct("staging_id", "wotasktitle", "plndstrtdate_dttm", "plndcompdate_dttm")
    )
    return (
        polled_tasks.filter("project_sid IS NOT NULL")
        .groupBy("project_sid")
        .agg(F.count("*").alias("staged_rows"), latest.alias("latest"))
        .select("project_sid", "staged_rows", "latest.*")
    )


def project_calls(projects: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the latest reply and the `outcome` (SENT or ERROR) to each project."""
    with_replies = projects.join(
        get_latest_replies(replies, "PROJECT", "sid", "project_sid"),
        "project_sid",
        "left",
    )
    return with_replies.withColumn(
        "outcome", F.when(_call_failed(), "ERROR").otherwise("SENT")
    )


def get_sent_projects(calls: DataFrame) -> DataFrame:
    return calls.filter("outcome = 'SENT'").select("project_sid")


def tasks_marked_sent(polled_tasks: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the polled tasks whose project was sent, with their status set to SENT."""
    sent_tasks = join_aggregate(
        polled_tasks, get_sent_projects(calls), ["project_sid"], "left_semi"
    )
    return sent_tasks.drop("project_sid").withColumn("feed_status", F.lit("SENT"))


def compute_task_outcomes(
    staging: DataFrame, calls: DataFrame, due_statuses: Sequence[str]
) -> DataFrame:
    """Return each staging row's outcome (SKIPPED, REJECTED, ERROR or SENT) and resulting status."""
    outcome = F.when(
        has_status(*due_statuses), F.coalesce("outcome", F.lit("REJECTED"))
    ).otherwise("SKIPPED")
    return (
        join_aggregate(
            with_project_sid(staging),
            calls.select("project_sid", "outcome"),
            ["project_sid"],
        )
        .withColumn("outcome", outcome)
        .selectExpr(
            "staging_id",
            "project_sid",
            "outcome",
            "if(outcome = 'SENT', 'SENT', feed_status) AS feed_status",
        )
    )


def build_failure_notices(calls: DataFrame) -> DataFrame:
    """Build a support team notification for each project whose call failed."""
    body = F.concat(
        F.lit("Project "),
        "project_sid",
        F.lit(" could not be created.\nFault: "),
        "fault",
    )
    return (
        calls.filter("outcome = 'ERROR'")
        .withColumn("fault", null_to_empty(truncate("error_text", NOTICE_FAULT_WIDTH)))
        .select(
            "project_sid",
            "staged_rows",
            "reply_id",
            "http_status",
            "fault",
            body.alias("body"),
        )
    )


def _get_pending_rows(feed: DataFrame) -> DataFrame:
    """Return the NEW feed rows that have an inspection type, adding `task_key` as the join key to staging."""
    pending_rows = feed.filter(has_status("NEW")).filter("inspection_type <> ''")
    return pending_rows.withColumn("task_key", match_key("project_sid"))


def _get_sent_task_keys(staging: DataFrame) -> DataFrame:
    return (
        staging.filter(has_status("SENT"))
        .select(match_key("task_uuid").alias("task_key"))
        .distinct()
    )


def get_eligible_rows(feed: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the NEW feed rows that have an inspection type and whose task is SENT in staging."""
    return join_aggregate(
        _get_pending_rows(feed), _get_sent_task_keys(staging), ["task_key"], "left_semi"
    ).drop("task_key")


def prefilter_released_rows(feed: DataFrame, calls: DataFrame) -> DataFrame:
    """Filter the feed to the projects sent in `calls` without a shuffle. May include a few false positives."""
    return approx_semi_join(
        feed, [trim_whitespace("project_sid")], get_sent_projects(calls)
    )


def get_released_rows(
    feed: DataFrame,
    staging: DataFrame,
    calls: DataFrame,
    cluster_by_project: bool = False,
) -> DataFrame:
    """Return the eligible feed rows of the projects sent in `calls`, with the sent project ID as `sent_sid`.

    Projects are joined to their SENT tasks first, so the wide feed rows go through only one join. With
    `cluster_by_project` this is a sort-merge join, which keeps each project's rows contiguous.
    """
    projects = get_sent_projects(calls).toDF("sent_sid")
    sent_keys = projects.join(
        _get_sent_task_keys(staging),
        match_key("sent_sid") == trim_whitespace("task_key"),
    )
    if not cluster_by_project:
        pending_rows = _get_pending_rows(feed).withColumn(
            "sent_sid", trim_whitespace("project_sid")
        )
        return join_aggregate(
            pending_rows, sent_keys, ["sent_sid", "task_key"], "left_semi"
        ).drop("task_key")
    uuid_cols = ("inspectionid", "work_order_uuid")
    is_released = (trim_whitespace("project_sid") == F.col("sent_sid")) & (
        match_key("project_sid") == F.col("task_key")
    )
    # Spark might push a semi join below earlier joins. Each project is called once, so an inner join adds no duplicates.
    released_rows = pack_uuid_columns(
        _get_pending_rows(feed).drop("task_key"), *uuid_cols
    ).join(sent_keys.hint("merge"), is_released)
    return unpack_uuid_columns(released_rows.drop("task_key"), *uuid_cols)


def find_stranded_tasks(feed: DataFrame, staging: DataFrame) -> DataFrame:
    """The SENT staging rows that would release `waiting_inspections` of a known kind if they were sent again."""
    pending_counts = (
        _get_pending_rows(feed)
        .filter(trim_whitespace("inspection_type").isin(*INSPECTION_KINDS))
        .groupBy(trim_whitespace("project_sid").alias("project_sid"), "task_key")
        .agg(F.count("*").alias("waiting_inspections"))
    )
    sent_tasks = with_project_sid(staging.filter(has_status("SENT"))).withColumn(
        "task_key", match_key("task_uuid")
    )
    return join_aggregate(
        sent_tasks, pending_counts, ["project_sid", "task_key"], "inner"
    ).drop("project_sid", "task_key")


def find_tasks_with_eligible_rows(feed: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the SENT staging rows, regardless of UUID formatting, whose project has rows in `get_eligible_rows`."""
    groups = feed.select("project_sid", "inspection_type", "feed_status").distinct()
    eligible_projects = (
        get_eligible_rows(groups, staging)
        .select(trim_whitespace("project_sid").alias("project_sid"))
        .distinct()
    )
    return join_aggregate(
        with_project_sid(staging.filter(has_status("SENT"))),
        eligible_projects,
        ["project_sid"],
        "left_semi",
    )


def to_delivery_rows(feed_rows: DataFrame, city: str) -> DataFrame:
    """Convert feed rows to the 41-column schema used to build documents and requests."""
    renamed = feed_rows.withColumnRenamed("additional_information", "additional_info")
    return renamed.withColumn("city", F.lit(city)).selectExpr(*SENDABLE_COLUMNS)


def inspection_calls(feed_rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the routing `kind`, the call `outcome` and a `message` to each feed row."""
    is_unknown_kind = ~F.col("kind").isin(*INSPECTION_KINDS)
    fault = truncate("error_text", MESSAGE_FAULT_WIDTH)
    failure_message = F.concat_ws(
        "", F.lit("PutVideos failed: http="), "http_status", F.lit("; fault="), fault
    )
    message = (
        F.when(is_unknown_kind, F.concat(F.lit("Unknown inspectionType: "), "kind"))
        .when(_call_failed(), failure_message)
        .otherwise("OK")
    )
    failed_replies = get_latest_replies(
        replies, "INSPECTION", "sid", "inspectionid"
    ).filter(_call_failed())
    return (
        join_aggregate(
            feed_rows.withColumn("kind", normalize_space("inspection_type")),
            failed_replies,
            ["inspectionid"],
        )
        .withColumns(
            {
                "outcome": F.when(is_unknown_kind | _call_failed(), "ERROR").otherwise(
                    "SENT"
                ),
                "message": message,
            }
        )
        .drop("reply_id", "http_status", "success", "error_text")
    )


def filter_undelivered(feed_rows: DataFrame, calls: DataFrame) -> DataFrame:
    return feed_rows.join(calls.filter("outcome = 'SENT'"), "inspectionid", "left_anti")


def build_delivery_log(
    projects: DataFrame, inspections: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build one log row per project call and per inspection call. Inspection rows also include `extra_cols`."""
    inspection_counts = inspections.groupBy(F.col("sent_sid").alias("project_sid")).agg(
        F.count("*").alias("attempted")
    )
    project_rows = projects.join(inspection_counts, "project_sid", "left").selectExpr(
        "'PROJECT' AS item_kind",
        "project_sid AS sid",
        "project_sid",
        "outcome",
        "CAST(NULL AS string) AS message",
        "coalesce(attempted, 0) AS inspection_count",
    )
    inspection_rows = inspections.selectExpr(
        "'INSPECTION' AS item_kind",
        "inspectionid AS sid",
        "sent_sid AS project_sid",
        "outcome",
        "message",
        *extra_cols,
    )
    return project_rows.unionByName(inspection_rows, allowMissingColumns=True)


def summarize_outcomes(items: DataFrame) -> DataFrame:
    """Count items by `item_kind` and `outcome`, with each group's share of its kind and most frequent `message`."""
    return (
        items.groupBy("item_kind", "outcome", "message")
        .count()
        .groupBy("item_kind", "outcome")
        .agg(
            F.expr("sum(count) AS item_count"),
            F.expr(
                "min(struct(-count AS rank, message, count)) FILTER (WHERE message IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "item_kind",
            "outcome",
            "item_count",
            "item_count / sum(item_count) OVER (PARTITION BY item_kind) AS outcome_share",
            "top.message AS top_message",
            "coalesce(top.count, 0) AS top_message_count",
        )
    )
