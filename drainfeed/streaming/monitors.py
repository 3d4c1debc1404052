"""Streaming jobs that monitor work requests and service replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.text import normalize_text
from drainfeed.functions.times import MICROS_PER_SECOND, epoch_micros
from drainfeed.operators.keyed import skew_safe_left_join
from drainfeed.operators.sequences import sessionize_slots, aggregate_time_slots
from drainfeed.sources.runs import open_run
from drainfeed.sources.tables import Source
from drainfeed.streaming.redelivery import deduplicate_stream
from drainfeed.streaming.runner import (
    DEFAULT_BATCHES,
    run_available_batches,
    upsert_stream_aggregate,
    read_stream,
)

# Number of salt buckets for the replies to one change. The join's checkpointed state depends on this value.
_REPLY_SALTS = 16


def stream_wr_latest_state(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track each work request's latest change and current milestone; late older changes only add to the count."""
    with open_run(spark, source, output_dir, "stream_wr_latest_state") as run:
        changes = read_stream(run, "wr_changes", batches).filter("requestid <> ''")
        changes = changes.select(
            "changeid",
            "requestid",
            "created_dt",
            "changed_milestone_date",
            normalize_text("changed_milestone_type").alias("milestone"),
        )
        milestone_struct = F.struct(
            "created_dt", "changeid", "milestone", "changed_milestone_date"
        )
        requests = (
            deduplicate_stream(changes, "changeid")
            .groupBy("requestid")
            .agg(
                F.count("*").alias("change_count"),
                F.max(F.struct("created_dt", "changeid")).alias("last"),
                F.max(F.when(F.isnotnull("milestone"), milestone_struct)).alias(
                    "reached"
                ),
            )
            .selectExpr(
                "requestid",
                "change_count",
                "last.changeid AS last_changeid",
                "last.created_dt AS last_change_at",
                "reached.milestone",
                "reached.changed_milestone_date AS milestone_date",
            )
        )
        return upsert_stream_aggregate(run, requests, ["requestid"])


def stream_change_reply_match(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    within_seconds: int = 3600,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join each change to the replies received within `within_seconds`; unmatched changes get nulls.

    A stream-stream outer join would eventually have to expire unmatched changes. Instead, the stream stores
    every change and every match, and a change remains unmatched until a match references it.
    """
    window_micros = within_seconds * MICROS_PER_SECOND
    with open_run(spark, source, output_dir, "stream_change_reply_match") as run:
        changes = read_stream(run, "wr_changes", batches).filter(
            "created_dt IS NOT NULL"
        )
        changes = changes.select(
            "changeid", "requestid", epoch_micros(F.col("created_dt")).alias("created")
        )
        replies = read_stream(run, "service_replies", batches).filter(
            "endpoint = 'CHANGE'"
        )
        replies = replies.select(
            "changeid",
            "reply_id",
            "success",
            epoch_micros(F.col("replied_at")).alias("replied"),
        )
        replies = deduplicate_stream(
            replies.dropna(subset=["changeid", "replied"]), "reply_id"
        )
        # Spark cannot split a hot key in a stream-stream join, so salt the key to spread changes with many replies.
        matches = (
            deduplicate_stream(changes, "changeid")
            .withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.lit(_REPLY_SALTS - 1)))
            )
            .join(
                replies.withColumn(
                    "salt", F.pmod(F.hash("reply_id"), F.lit(_REPLY_SALTS))
                ),
                ["changeid", "salt"],
            )
            .filter(F.expr("replied - created").between(0, window_micros))
            .selectExpr(
                "changeid",
                "reply_id",
                "requestid",
                "success",
                "(replied - created) div 1000 AS delay_ms",
            )
        )
        events = matches.unionByName(changes.drop("created"), allowMissingColumns=True)
        run_available_batches(
            run,
            events,
            lambda batch, batch_df: batch.save("journal/change_replies", batch_df),
        )
        stored_events = run.recorded_by_stream("journal/change_replies", events.schema)
        distinct_changes = (
            stored_events.filter("reply_id IS NULL")
            .select("changeid", "requestid")
            .distinct()
        )
        joined_df = skew_safe_left_join(
            distinct_changes,
            stored_events.filter("reply_id IS NOT NULL").drop("requestid"),
            ["changeid"],
        )
        return joined_df.select(*events.columns)


def stream_fault_bursts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    gap_seconds: int = 600,
    min_faults: int = 3,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Detect outages per endpoint: at least `min_faults` faults, each within `gap_seconds` of the previous one.

    A session window would put all of an endpoint's faults in one task. Instead, the stream aggregates by
    endpoint and time slot, so a late fault can merge two outages simply by filling a slot.
    """
    with open_run(spark, source, output_dir, "stream_fault_bursts") as run:
        faults = read_stream(run, "service_replies", batches).filter(
            "success IS NULL AND replied_at IS NOT NULL"
        )
        faults = deduplicate_stream(
            faults.select("reply_id", "endpoint", "replied_at"), "reply_id"
        )
        slots = aggregate_time_slots(
            faults, ["endpoint"], "replied_at", "reply_id", gap_seconds
        )
        outages = sessionize_slots(
            upsert_stream_aggregate(run, slots, ["endpoint", "slot"]),
            ["endpoint"],
            gap_seconds,
        )
        return outages.filter(F.col("events") >= min_faults).toDF(
            "endpoint",
            "first_fault_at",
            "last_fault_at",
            "fault_count",
            "first_reply_id",
        )
