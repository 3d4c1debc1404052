"""Jobs that sync customer work request changes to the customer portal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.text import normalize_text
from drainfeed.operators import work_requests
from drainfeed.operators.sequences import compute_value_periods
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.runs import Run, open_run
from drainfeed.sources.schemas import TABLE_SCHEMAS
from drainfeed.sources.tables import Source, Tables

CHANGE_CALLS = "journal/change_calls"
CHANGE_MESSAGES = "outbox/change_messages"
FAULT_ALERTS = "alerts/change_faults"


def send_changes(
    run: Run,
    changes: DataFrame,
    should_send: Column,
    settings: Settings,
    reply_filter: Column | str = "true",
) -> DataFrame:
    """Write messages and alerts for the distinct `changes` that match `should_send`. Returns all with their outcome.

    `reply_filter` is a predicate on `changeid` used to prune the scan of replies. All `changes` must satisfy it.
    """
    replies = run.tables["service_replies"].filter(reply_filter)
    calls = run.record(
        CHANGE_CALLS, work_requests.change_calls(changes, replies, should_send)
    )
    sent_calls = calls.filter("outcome_source IS NOT NULL")
    run.side_by_side(
        lambda: run.save(
            CHANGE_MESSAGES,
            work_requests.build_update_messages(sent_calls, settings.time_zone),
        ),
        lambda: run.save(FAULT_ALERTS, work_requests.build_fault_alerts(calls)),
    )
    return calls


def _read_pending_changes(run: Run, settings: Settings) -> DataFrame:
    changes = run.stored("wr_changes").read(before=run.label("outcomes"))
    return work_requests.get_pending_changes(changes, settings.pending_statuses)


def wr_change_sync(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send each pending change and mark it SUCCESS or FAILED. Returns the change table.

    The portal's latest reply determines the status. If it reports neither success nor failure, the call is a fault:
    it is stored as FAILED, has the `outcome_source` FAULT, and raises an alert.
    """
    with open_run(spark, source, output_dir, "wr_change_sync") as run:
        changes_table = run.stored("wr_changes")
        calls = send_changes(
            run, _read_pending_changes(run, settings), F.lit(True), settings
        )
        changes_table.upsert(calls, run.label("outcomes"))
        unchanged_rows = changes_table.read(before=run.label("outcomes")).join(
            calls, "changeid", "left_anti"
        )
        return calls.select(*TABLE_SCHEMAS["wr_changes"], "outcome_source").unionByName(
            unchanged_rows, allowMissingColumns=True
        )


def wr_failed_replay(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retry failed changes, unless superseded by a later successful change to the same milestone."""
    with open_run(spark, source, output_dir, "wr_failed_replay") as run:
        changes_table = run.stored("wr_changes")
        label = run.label("outcomes")
        failed_changes = work_requests.get_failed_changes(
            changes_table.read(before=label)
        )
        calls = send_changes(run, failed_changes, F.isnull("superseded_by"), settings)
        changes_table.upsert(calls.filter("superseded_by IS NULL"), label)
        return calls.select(
            "changeid", "requestid", "superseded_by", "call_status", "call_error"
        )


def wr_update_messages(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the message of each pending change, with a title and local timestamps. No status changes."""
    with open_run(spark, source, output_dir, "wr_update_messages") as run:
        return run.record(
            CHANGE_MESSAGES,
            work_requests.build_update_messages(
                _read_pending_changes(run, settings), settings.time_zone
            ),
        )


def wr_service_request_body(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the XML request body of every change, regardless of status, with local timestamps."""
    changes = (
        Tables(spark, source)["wr_changes"].drop("call_status", "call_error").distinct()
    )
    return work_requests.build_request_bodies(
        work_requests.build_update_messages(changes, settings.time_zone)
    )


def wr_fault_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write an alert for each pending change whose call faulted. No status changes."""
    with open_run(spark, source, output_dir, "wr_fault_alerts") as run:
        calls = work_requests.change_calls(
            _read_pending_changes(run, settings),
            run.tables["service_replies"],
            F.lit(True),
        )
        return run.record(FAULT_ALERTS, work_requests.build_fault_alerts(calls))


def wr_milestone_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods that each work request spent at each milestone, numbered chronologically."""
    changes = (
        Tables(spark, source)["wr_changes"]
        .select(
            "changeid",
            "requestid",
            "created_dt",
            normalize_text("changed_milestone_type").alias("milestone"),
        )
        .filter("requestid <> '' AND created_dt IS NOT NULL AND milestone IS NOT NULL")
        .distinct()
    )
    return compute_value_periods(
        changes, "requestid", "milestone", "created_dt", "changeid"
    ).selectExpr(
        "requestid",
        "step_number",
        "milestone",
        "row_count AS change_count",
        "entered_at",
        "left_at",
        "CAST(left_at - entered_at AS bigint) AS seconds_spent",
    )
