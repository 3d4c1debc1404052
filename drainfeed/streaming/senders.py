"""Streaming versions of the project and work-request change senders."""

from pyspark.sql import DataFrame, SparkSession

from drainfeed.operators import delivery, work_requests
from drainfeed.operators.keyed import join_aggregate
from drainfeed.plans import shipping
from drainfeed.plans.work_requests import CHANGE_CALLS, send_changes
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.bucketed import FeedTable
from drainfeed.sources.folders import materialize, scratch_scope
from drainfeed.sources.ranges import build_range_filter
from drainfeed.sources.runs import Run, open_run
from drainfeed.sources.tables import Source
from drainfeed.streaming.redelivery import deduplicate_stream
from drainfeed.streaming.runner import (
    DEFAULT_BATCHES,
    run_available_batches,
    read_staging_edits,
    read_stream,
)


def _read_project_calls(run: Run) -> DataFrame:
    return run.recorded_by_batches(
        shipping.PROJECT_CALLS, "project_sid string, outcome string"
    )


def _read_inspection_calls(run: Run) -> DataFrame:
    schema = "inspectionid string, sent_sid string, outcome string, message string"
    return run.recorded_by_batches(shipping.INSPECTION_CALLS, schema)


def _get_backlog(
    batch: Run, feed: FeedTable, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the stored staging rows due before `batch` and the feed rows that sending their projects would release."""
    label = batch.label("sent")
    staging = batch.stored("task_staging").read(before=label)
    due_tasks = materialize(delivery.poll_tasks(staging, settings.due_statuses))
    assumed_outcomes = due_tasks.selectExpr(
        "project_sid", "'SENT' AS outcome"
    ).distinct()
    staging = staging.unionByName(
        delivery.tasks_marked_sent(due_tasks, assumed_outcomes)
    )
    return due_tasks, materialize(
        delivery.get_released_rows(
            feed.waiting(before=label), staging, assumed_outcomes
        )
    )


def stream_ship_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Send projects and their inspections as staged tasks arrive. Return the delivery log for this run.

    A row enters the stream whenever the source inserts or updates it, as in `ship_poll`. Its stored status determines
    whether it is due, so rows that any job has since sent are not resent. Its project is sent once per run, with all
    of its due rows. Failed calls and tasks that another job flags later are resent by `ship_run`.

    Only the first batch of a run reads the stored tables. Later batches reuse its backlog.
    """
    with open_run(spark, source, output_dir, "stream_ship_run") as run:
        feed, backlog = run.feed(), None

        def process_batch(batch: Run, batch_df: DataFrame) -> None:
            nonlocal backlog
            due_tasks, releasable_rows = backlog = backlog or _get_backlog(
                batch, feed, settings
            )
            batch_tasks = due_tasks.join(batch_df, "staging_id", "left_semi")
            unattempted_projects = (
                batch_tasks.select("project_sid")
                .distinct()
                .join(_read_project_calls(run), "project_sid", "left_anti")
            )
            projects = delivery.get_due_projects(
                join_aggregate(
                    due_tasks, unattempted_projects, ["project_sid"], "left_semi"
                )
            )
            calls = shipping.send_projects(batch, batch_tasks, projects, settings)
            shipping.mark_tasks_sent(batch, due_tasks, calls)
            sent_projects = delivery.get_sent_projects(calls).toDF("sent_sid")
            shipping.send_inspections(
                batch,
                releasable_rows.join(sent_projects, "sent_sid", "left_semi"),
                settings,
            )

        run_available_batches(run, read_staging_edits(run, batches), process_batch)
        if completed_batches := run.batches():
            initial_pending_rows = feed.waiting(
                before=completed_batches[0].label("sent")
            )
            feed.note_waiting(
                delivery.filter_undelivered(
                    initial_pending_rows, _read_inspection_calls(run)
                ),
                completed_batches[-1].label("sent"),
            )
        return delivery.build_delivery_log(
            _read_project_calls(run), _read_inspection_calls(run)
        )


def stream_wr_change_sync(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Send each work-request change once as it arrives and store its outcome. Return the change table.

    Seen ids are tracked as bitmaps in the stream's state, so a batch never reads the output of earlier batches. For
    replies and rows stored by other jobs, it reads only the row groups that overlap its own id ranges.
    """
    with open_run(spark, source, output_dir, "stream_wr_change_sync") as run:
        table = run.stored("wr_changes", start_empty=True)
        keys_from_other_jobs = table.keys_written(
            where=lambda label: not label.startswith(f"{run.job}.")
        )

        @scratch_scope()
        def process_batch(batch: Run, batch_df: DataFrame) -> None:
            changes = materialize(batch_df)
            range_filter = build_range_filter("changeid", changes.select("changeid"))
            new_changes = changes.join(
                keys_from_other_jobs.filter(range_filter), "changeid", "left_anti"
            )
            calls = send_changes(
                batch,
                new_changes,
                work_requests.is_pending(settings.pending_statuses),
                settings,
                range_filter,
            )
            table.upsert(calls, batch.label("outcomes"))

        run_available_batches(
            run,
            deduplicate_stream(read_stream(run, "wr_changes", batches), "changeid"),
            process_batch,
        )
        outcome_sources = run.recorded_by_stream(
            CHANGE_CALLS, "changeid bigint, outcome_source string"
        )
        return table.read().join(outcome_sources, "changeid", "left")
