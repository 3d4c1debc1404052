"""Delivery jobs that send staged tasks as projects, followed by the inspections of those projects.

Documents and requests are always written before their rows are marked as sent. Every poll first merges source
edits into the staging table, and reads only the pending feed rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.operators import delivery, feed, payloads
from drainfeed.operators.keyed import join_aggregate
from drainfeed.plans.feed import (
    merge_new_history,
    flag_outstanding_tasks,
    merge_into_feed,
    read_new_history,
)
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.folders import Folder
from drainfeed.sources.runs import Run, open_run, read_current_staging
from drainfeed.sources.tables import Source, Tables, publish_view

PROJECT_CALLS = "journal/project_calls"
INSPECTION_CALLS = "journal/inspection_calls"
PROJECT_DOCUMENTS = "outbox/project_documents"
PROJECT_REQUESTS = "outbox/project_requests"
INSPECTION_DOCUMENTS = "outbox/inspection_documents"
INSPECTION_REQUESTS = "outbox/inspection_requests"
FAILURE_NOTICES = "alerts/project_failures"
REJECTED_TASKS = "quarantine/staged_tasks"


def send_projects(
    run: Run, polled_tasks: DataFrame, projects: DataFrame, settings: Settings
) -> DataFrame:
    """Write the outboxes for `projects` and quarantine newly rejected `polled_tasks`. Returns the recorded calls."""
    calls = run.record(
        PROJECT_CALLS, delivery.project_calls(projects, run.tables["service_replies"])
    )
    already_quarantined = run.recorded_by_all(REJECTED_TASKS, "staging_id bigint")
    save_lines = partial(
        run.save, file_format="text", compression=settings.outbox_compression
    )
    run.side_by_side(
        lambda: save_lines(
            PROJECT_DOCUMENTS,
            payloads.project_documents(calls, settings).select("document"),
        ),
        lambda: save_lines(
            PROJECT_REQUESTS,
            payloads.project_requests(calls, settings).select("request"),
        ),
        lambda: run.save(FAILURE_NOTICES, delivery.build_failure_notices(calls)),
        lambda: run.save(
            REJECTED_TASKS,
            delivery.get_rejected_tasks(polled_tasks).join(
                already_quarantined, "staging_id", "left_anti"
            ),
        ),
    )
    return calls


def mark_tasks_sent(run: Run, polled_tasks: DataFrame, calls: DataFrame) -> DataFrame:
    """Mark the polled rows of delivered projects as SENT. Returns the updated staging table."""
    staging_table = run.stored("task_staging")
    staging_table.upsert(
        delivery.tasks_marked_sent(polled_tasks, calls), run.label("sent")
    )
    return staging_table.read()


def send_inspections(
    run: Run,
    feed_rows: DataFrame,
    settings: Settings,
    *callbacks: Callable[[DataFrame], None],
) -> DataFrame:
    """Write the outboxes for `feed_rows`, then mark the delivered rows as SENT. Returns the recorded calls.

    Each of the `callbacks` receives those calls and runs concurrently with the outbox writes.
    """
    return _send_calls(run, _get_inspection_calls(run, feed_rows), settings, *callbacks)


def _get_inspection_calls(run: Run, feed_rows: DataFrame) -> DataFrame:
    return delivery.inspection_calls(feed_rows, run.tables["service_replies"])


def _send_calls(
    run: Run,
    calls: DataFrame,
    settings: Settings,
    *callbacks: Callable[[DataFrame], None],
    by_project: bool = False,
) -> DataFrame:
    calls = run.record(INSPECTION_CALLS, calls)
    delivery_rows = delivery.to_delivery_rows(calls, settings.city)
    requests = payloads.build_routed_requests(delivery_rows)
    failed_calls = calls.filter("outcome = 'ERROR'").select(
        "inspectionid", "project_sid", "kind", "message"
    )
    run.side_by_side(
        lambda: run.save(
            INSPECTION_DOCUMENTS, payloads.build_archive_rows(delivery_rows, by_project)
        ),
        lambda: run.save(
            INSPECTION_REQUESTS, requests, "text", ["kind"], settings.outbox_compression
        ),
        lambda: run.save("quarantine/undelivered_inspections", failed_calls),
        *[partial(callback, calls) for callback in callbacks],
    )
    sent_rows = calls.filter("outcome = 'SENT'").withColumn(
        "feed_status", F.lit("SENT")
    )
    run.feed().upsert(sent_rows, run.label("sent"))
    return calls


def _send_pending_rows(
    run: Run,
    build_calls: Callable[[DataFrame], DataFrame],
    settings: Settings,
    by_project: bool = False,
) -> DataFrame:
    """Send the calls that `build_calls` derives from the pending feed rows; record undelivered rows for the next run."""
    feed_table, label = run.feed(), run.label("sent")
    pending_rows = feed_table.waiting(before=label)

    def record_undelivered(calls: DataFrame) -> None:
        feed_table.note_waiting(delivery.filter_undelivered(pending_rows, calls), label)

    return _send_calls(
        run,
        build_calls(pending_rows),
        settings,
        record_undelivered,
        by_project=by_project,
    )


def _read_staging_before_poll(run: Run) -> DataFrame:
    return run.staging().read(before=run.label("sent"))


def _get_due_projects(run: Run, settings: Settings) -> DataFrame:
    return delivery.get_due_projects(
        delivery.poll_tasks(
            read_current_staging(run.tables, run.output), settings.due_statuses
        )
    )


def _get_eligible_rows(run: Run) -> DataFrame:
    return delivery.get_eligible_rows(
        run.feed().waiting(), read_current_staging(run.tables, run.output)
    )


def _send_projects_and_inspections(
    run: Run, settings: Settings, metadata: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Send the due projects and their inspections. Any `metadata` is joined to the inspection calls on `inspectionid`."""
    polled_tasks = delivery.poll_tasks(
        _read_staging_before_poll(run), settings.due_statuses
    )
    project_calls = send_projects(
        run, polled_tasks, delivery.get_due_projects(polled_tasks), settings
    )
    staging = mark_tasks_sent(run, polled_tasks, project_calls)

    def build_calls(pending_rows: DataFrame) -> DataFrame:
        # Join on inspectionid first, while the rows are still bucketed by it, so only the last join shuffles them.
        candidate_calls = _get_inspection_calls(
            run, delivery.prefilter_released_rows(pending_rows, project_calls)
        )
        enriched_calls = (
            candidate_calls
            if metadata is None
            else candidate_calls.join(metadata, "inspectionid", "left")
        )
        return delivery.get_released_rows(enriched_calls, staging, project_calls)

    return project_calls, _send_pending_rows(
        run, build_calls, settings, by_project=True
    )


def inspections_to_send(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    view_name: str = "inspections_to_send",
) -> DataFrame:
    """Return the new feed rows that have an inspection type and a sent task, and publish them as a SQL view."""
    tables = Tables(spark, source)
    eligible_rows = delivery.get_eligible_rows(
        tables["inspection_feed"], tables["task_staging"]
    )
    return publish_view(
        delivery.to_delivery_rows(eligible_rows, settings.city), view_name
    )


def ship_projects(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send the due staged tasks as projects and mark them SENT. Returns the outcome of each staging row."""
    with open_run(spark, source, output_dir, "ship_projects") as run:
        staging = _read_staging_before_poll(run)
        polled_tasks = delivery.poll_tasks(staging, settings.due_statuses)
        calls = send_projects(
            run, polled_tasks, delivery.get_due_projects(polled_tasks), settings
        )
        mark_tasks_sent(run, polled_tasks, calls)
        return delivery.compute_task_outcomes(staging, calls, settings.due_statuses)


def ship_inspections(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send every eligible inspection, routed by kind, and mark it SENT. Failed inspections remain eligible."""
    with open_run(spark, source, output_dir, "ship_inspections") as run:
        staging = read_current_staging(run.tables, run.output)
        calls = _send_pending_rows(
            run,
            lambda pending_rows: _get_inspection_calls(
                run, delivery.get_eligible_rows(pending_rows, staging)
            ),
            settings,
        )
        return calls.selectExpr(
            "inspectionid",
            "project_sid",
            "kind",
            "outcome",
            "message",
            "if(outcome = 'SENT', 'SENT', feed_status) AS feed_status",
        )


def ship_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send the due projects and then their inspections. Returns a log of all delivery attempts.

    The receiving service only accepts inspections for existing projects, so inspections are limited to the projects
    sent in this run. A call counts as delivered unless its latest reply is a refusal or a fault.
    """
    with open_run(spark, source, output_dir, "ship_run") as run:
        return delivery.build_delivery_log(
            *_send_projects_and_inspections(run, settings)
        )


def ship_poll(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the `ship_run` delivery on the current source snapshot, reporting per staging row instead of per call.

    A row is `edited` if the source has inserted it, or updated any of its values, since it was last read. It then
    overwrites the stored row, including the status, so a sent task is resent if the edit makes it due.
    `outcome` and `feed_status` are the same as in `ship_projects`. `date_due` and `inspection_count` are the values
    sent for the row's project, regardless of which of its rows was polled.
    """
    with open_run(spark, source, output_dir, "ship_poll") as run:
        project_calls, inspection_calls = _send_projects_and_inspections(run, settings)
        project_log = delivery.build_delivery_log(
            project_calls, inspection_calls
        ).filter("item_kind = 'PROJECT'")
        sent_requests = payloads.project_requests(project_calls, settings).join(
            project_log, "project_sid"
        )
        outcomes = delivery.compute_task_outcomes(
            _read_staging_before_poll(run), project_calls, settings.due_statuses
        )
        return (
            join_aggregate(
                outcomes,
                sent_requests.select("project_sid", "date_due", "inspection_count"),
                ["project_sid"],
            )
            .join(
                run.source_edits.selectExpr("staging_id", "true AS edited"),
                "staging_id",
                "left",
            )
            .fillna({"edited": False})
            .select(
                "staging_id",
                "project_sid",
                "edited",
                "outcome",
                "feed_status",
                "date_due",
                "inspection_count",
            )
        )


def feed_full_cycle(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the history, flag the tasks, and send projects and inspections. Returns each feed row's outcome."""
    with open_run(spark, source, output_dir, "feed_full_cycle") as run:
        planned_changes = merge_into_feed(run, feed.FeedSource(run.tables, settings))
        flag_outstanding_tasks(run)
        _, inspection_calls = _send_projects_and_inspections(run, settings)
        merge_actions = feed.filter_accepted_changes(planned_changes).select(
            "inspectionid", "merge_action"
        )
        # Read the pre-delivery feed, which has the same bucketing as the changes. Delivery only updates statuses.
        return (
            run.feed()
            .read(before=run.label("sent"))
            .join(merge_actions, "inspectionid", "left")
            .join(
                inspection_calls.select("inspectionid", "outcome"),
                "inspectionid",
                "left",
            )
            .fillna({"merge_action": "KEPT"})
            .withColumn(
                "feed_status", F.expr("if(outcome = 'SENT', 'SENT', feed_status)")
            )
            .select(
                "inspectionid",
                "project_sid",
                "inspection_type",
                "merge_action",
                "outcome",
                "feed_status",
            )
        )


def feed_incremental_cycle(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the daily incremental load: merge new history files, requeue tasks with pending inspections, and send.

    A delivered inspection is resent only if a new record updated it. Returns the `ship_run` log with a `cause`
    column. For an inspection, it is INSERTED or UPDATED if merged in this run, otherwise WAITING. For a project, it
    is WAITING if already due, FLAGGED if triggered by an insert, or REQUEUED for an updated or failed inspection.

    A corrupt history file fails the run, unless `settings.quarantine_files` is set, in which case it is quarantined.
    """
    with open_run(spark, source, output_dir, "feed_incremental_cycle") as run:
        planned_changes = merge_new_history(
            run, settings, read_new_history(run, settings)
        )
        flagged_tasks = flag_outstanding_tasks(run)
        staging_table = run.stored("task_staging")
        label = run.label("requeue")
        tasks_to_requeue = delivery.find_tasks_with_eligible_rows(
            run.feed().waiting(run.label("sent")), staging_table.read(before=label)
        )
        staging_table.upsert(
            tasks_to_requeue.withColumn("feed_status", F.lit("UPDATED")), label
        )
        merge_actions = feed.filter_accepted_changes(planned_changes).select(
            "inspectionid", "merge_action"
        )
        delivery_log = delivery.build_delivery_log(
            *_send_projects_and_inspections(run, settings, merge_actions),
            "merge_action",
        )

        was_due = delivery.has_status(*settings.due_statuses, column="old_status")
        project_causes = (
            delivery.poll_tasks(flagged_tasks, settings.due_statuses)
            .groupBy("project_sid")
            .agg(
                F.when(F.bool_or(was_due), "WAITING")
                .otherwise("FLAGGED")
                .alias("cause")
            )
        )
        project_log = delivery_log.filter("item_kind = 'PROJECT'").join(
            project_causes, "project_sid", "left"
        )
        inspection_log = delivery_log.filter("item_kind = 'INSPECTION'")
        columns = delivery_log.drop("merge_action").columns
        return project_log.selectExpr(
            *columns, "coalesce(cause, 'REQUEUED') AS cause"
        ).unionByName(
            inspection_log.selectExpr(
                *columns, "coalesce(merge_action, 'WAITING') AS cause"
            )
        )


def requeue_stranded_tasks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Set SENT tasks that still have pending inspections to UPDATED. Returns those staging rows.

    Only an insert flags a task. An inspection that was updated, or whose call failed, would otherwise stay
    pending until another inspection is inserted for the same task.
    """
    with open_run(spark, source, output_dir, "requeue_stranded_tasks") as run:
        staging_table = run.stored("task_staging")
        label = run.label("requeue")
        stranded_tasks = delivery.find_stranded_tasks(
            run.stored("inspection_feed").read(), staging_table.read(before=label)
        )
        requeued_tasks = run.record(
            "journal/requeued_tasks",
            stranded_tasks.withColumn("feed_status", F.lit("UPDATED")),
        )
        staging_table.upsert(requeued_tasks, label)
        return requeued_tasks.select("staging_id", "task_uuid", "waiting_inspections")


def project_documents(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the JSON document of each project that is due, one per line. No status changes."""
    with open_run(spark, source, output_dir, "project_documents") as run:
        documents = payloads.project_documents(
            _get_due_projects(run, settings), settings
        )
        run.save(PROJECT_DOCUMENTS, documents.select("document"), "text")
        return documents


def project_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the create-project request of each project that is due, as JSON lines. No status changes."""
    with open_run(spark, source, output_dir, "project_requests") as run:
        requests = payloads.project_requests(_get_due_projects(run, settings), settings)
        run.save(PROJECT_REQUESTS, requests.select("request"), "text")
        return requests


def inspection_documents(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive the 42-field JSON document of each eligible inspection with its file name. No status changes."""
    with open_run(spark, source, output_dir, "inspection_documents") as run:
        delivery_rows = delivery.to_delivery_rows(
            _get_eligible_rows(run), settings.city
        )
        archive_rows = run.record(
            INSPECTION_DOCUMENTS, payloads.build_archive_rows(delivery_rows)
        )
        return payloads.with_base64(
            archive_rows.select("inspectionid", "file_name", "document")
        )


def _write_requests(run: Run, kind: str, settings: Settings) -> DataFrame:
    requests = payloads.inspection_requests(
        delivery.to_delivery_rows(_get_eligible_rows(run), settings.city), kind
    )
    run.save(
        INSPECTION_REQUESTS,
        requests.selectExpr(f"'{kind}' AS kind", "request"),
        "text",
        ["kind"],
    )
    return requests


def lacp_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the request of each eligible service-lateral inspection, as JSON lines. No status changes."""
    with open_run(spark, source, output_dir, "lacp_requests") as run:
        return _write_requests(run, "LACP", settings)


def macp_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the request of each eligible manhole or basin inspection, as JSON lines. No status changes."""
    with open_run(spark, source, output_dir, "macp_requests") as run:
        return _write_requests(run, "MACP", settings)


def pacp_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the request of each eligible pipe inspection, as JSON lines. No status changes."""
    with open_run(spark, source, output_dir, "pacp_requests") as run:
        return _write_requests(run, "PACP", settings)


def ship_failure_notices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a notice for each due project whose call failed. No status changes."""
    with open_run(spark, source, output_dir, "ship_failure_notices") as run:
        calls = delivery.project_calls(
            _get_due_projects(run, settings), run.tables["service_replies"]
        )
        return run.record(FAILURE_NOTICES, delivery.build_failure_notices(calls))


def audit_documents(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the inspection document archive at `source` into typed rows and quarantine malformed documents."""
    with open_run(spark, source, output_dir, "audit_documents") as run:
        archive = Folder(spark, source).read(payloads.ARCHIVE_SCHEMA)
        parsed_documents = run.record(
            "journal/audited_documents", payloads.parse_documents(archive)
        )
        malformed_documents = parsed_documents.filter(
            "unreadable IS NOT NULL"
        ).selectExpr("file_name", "unreadable AS document")
        run.save("quarantine/unreadable_documents", malformed_documents)
        return parsed_documents.filter("unreadable IS NULL").drop("unreadable")
