"""Build portal messages for customer work request changes and resolve the outcome of each call."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.text import (
    empty_to_null,
    concat_with_separator,
    normalize_text,
    null_to_empty,
)
from drainfeed.functions.times import gmt_to_local
from drainfeed.operators.delivery import get_latest_replies
from drainfeed.operators.keyed import join_aggregate

FAULT_TEXT = "Fault received from service invocation"

TIME_COLUMNS = (
    "status_lastupdated_dt",
    "changed_milestone_date",
    "milestone_lastupdated_dt",
    "comm_lastupdated_dt",
    "created_dt",
)

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def is_pending(pending_statuses: Sequence[str]) -> Column:
    """Check whether `call_status` is in `pending_statuses`, ignoring case and surrounding spaces; "" matches null."""
    return null_to_empty(normalize_text("call_status")).isin(
        *[status.strip().upper() for status in pending_statuses]
    )


def get_pending_changes(
    changes: DataFrame, pending_statuses: Sequence[str]
) -> DataFrame:
    """Return the pending changes, dropping duplicate rows caused by repeated polling."""
    return changes.filter(is_pending(pending_statuses)).distinct()


def _build_title() -> Column:
    return concat_with_separator("requestid", "-", "changed_milestone_type").alias(
        "title"
    )


def build_update_messages(changes: DataFrame, time_zone: str) -> DataFrame:
    """Build one message per change, adding a title and converting timestamps from GMT to `time_zone`."""
    local_times = [gmt_to_local(name, time_zone).alias(name) for name in TIME_COLUMNS]
    return changes.select(
        "changeid", "requestid", "changed_milestone_type", _build_title(), *local_times
    )


def build_request_bodies(messages: DataFrame) -> DataFrame:
    """Serialize each message to XML with one element per non-null column. Invalid XML characters become U+FFFD."""
    elements = [
        (
            F.regexp_replace(col, _INVALID_XML_CHARS, _REPLACEMENT_CHAR)
            if dtype == "string"
            else F.col(col)
        ).alias(col)
        for col, dtype in messages.dtypes
    ]
    options = {
        "rowTag": "work_request_change",
        "indent": "",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return messages.select(
        "changeid", "requestid", F.to_xml(F.struct(*elements), options).alias("body")
    )


def change_calls(
    changes: DataFrame, replies: DataFrame, send_condition: Column
) -> DataFrame:
    """Set the status and error of each change matching `send_condition` from its latest reply.

    `outcome_source` is REPLY, FAULT if the portal neither accepted nor rejected the change, or null if the
    change was not sent. Unsent changes keep their values. The result also includes the latest reply's columns.
    """
    outcome_source = F.when(
        send_condition, F.expr("if(success IS NULL, 'FAULT', 'REPLY')")
    )
    status_sql = "CASE WHEN outcome_source IS NULL THEN call_status WHEN success THEN 'SUCCESS' ELSE 'FAILED' END"
    error_sql = f"""
        CASE WHEN outcome_source IS NULL THEN call_error
             WHEN success THEN 'NA'
             WHEN NOT success THEN error_text
             ELSE '{FAULT_TEXT}'
        END"""
    return (
        changes.join(
            get_latest_replies(replies, "CHANGE", "changeid", "changeid"),
            "changeid",
            "left",
        )
        .withColumn("outcome_source", outcome_source)
        .withColumns(
            {"call_status": F.expr(status_sql), "call_error": F.expr(error_sql)}
        )
    )


def build_fault_alerts(calls: DataFrame) -> DataFrame:
    """Build a support alert for each faulted call. Rejections are valid replies and do not trigger alerts."""
    body = F.expr(
        """
        concat('Change ', changeid, ' (', title, ') did not reach the customer portal. ',
               if(reply_id IS NULL, 'There was no reply.', concat_ws(' ', 'Last reply:', http_status, error_text)))"""
    )
    return (
        calls.filter("outcome_source = 'FAULT'")
        .select(
            "changeid",
            "requestid",
            _build_title(),
            "reply_id",
            "http_status",
            "error_text",
        )
        .withColumn("body", body)
    )


def get_failed_changes(changes: DataFrame) -> DataFrame:
    """Return FAILED changes with `superseded_by`, the latest subsequent SUCCESS for the same request and milestone."""
    keyed_changes = changes.withColumns(
        {
            "request_key": empty_to_null("requestid"),
            "milestone": normalize_text("changed_milestone_type"),
        }
    )
    status = normalize_text("call_status")
    keys = ["request_key", "milestone"]
    successes = (
        keyed_changes.filter(status == "SUCCESS")
        .groupBy(*keys)
        .agg(F.max("changeid").alias("last_success"))
    )
    return (
        join_aggregate(
            keyed_changes.filter(status == "FAILED").distinct(), successes, keys
        )
        .withColumn(
            "superseded_by", F.expr("if(last_success > changeid, last_success, NULL)")
        )
        .drop(*keys, "last_success")
    )
