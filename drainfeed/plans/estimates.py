"""Approximate metrics from fixed-size sketches, which merge across Spark tasks without shuffling raw rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.times import millis_between, month_label
from drainfeed.operators.inspections import build_task_profiles
from drainfeed.sources.runs import open_run
from drainfeed.sources.tables import Source, Tables

# 2^14 registers give a standard error of 0.8%, so a 5% deviation is about six standard errors.
_HLL_LOG_REGISTERS = 14

# Number of intermediate tasks that merge the per-partition sketches before the final single-task merge.
_MERGE_TASKS = 256


def build_monthly_facility_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog `sketch` of the facilities in the work history, per `site_oi` and `month`."""
    history = tables["work_history"].filter(
        "facility_oi IS NOT NULL AND createdate_dttm IS NOT NULL"
    )
    return (
        history.join(build_task_profiles(tables), "wotask_oi", "left")
        .groupBy("site_oi", month_label("createdate_dttm").alias("month"))
        .agg(F.hll_sketch_agg("facility_oi", _HLL_LOG_REGISTERS).alias("sketch"))
    )


def facilities_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches from one or more runs into monthly, yearly and all-time estimates per site."""
    return (
        sketches.selectExpr(
            "*", "explode(array(month, substring(month, 1, 4), 'all')) AS time_period"
        )
        .groupBy("site_oi", "time_period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("facility_estimate")
        )
    )


def approx_facilities_inspected(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct facilities worked on per site and period, and store the monthly sketches."""
    with open_run(spark, source, output_dir, "approx_facilities_inspected") as run:
        return facilities_per_period(
            run.record(
                "reports/facility_sketches", build_monthly_facility_sketches(run.tables)
            )
        )


def approx_reply_latency(
    spark: SparkSession, source: Source, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per endpoint and month, with a relative rank error of at most `rank_error`."""
    calls = Tables(spark, source)["service_replies"].filter("replied_at >= sent_at")
    latency = millis_between(F.col("sent_at"), F.col("replied_at"))
    quantiles = F.percentile_approx(
        "latency", [0.5, 0.95, 0.99], math.ceil(1 / rank_error)
    )
    return (
        calls.select(
            "reply_id",
            "endpoint",
            month_label("sent_at").alias("sent_month"),
            latency.alias("latency"),
        )
        .distinct()
        .groupBy("endpoint", "sent_month")
        .agg(F.count("*").alias("call_count"), quantiles.alias("ms"))
        .selectExpr(
            "endpoint",
            "sent_month",
            "call_count",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
        )
    )


def approx_heavy_tasks(
    spark: SparkSession,
    source: Source,
    report_share: float = 0.005,
    ignore_share: float = 0.004,
) -> DataFrame:
    """Find heavy-hitter tasks in the work history in a single pass, without shuffling by task ID.

    Reports every task with at least `report_share` of the rows and none with less than `ignore_share`. The
    frequent-items sketch is sized so that its worst-case error is under half the gap between the two thresholds.
    """
    if not 0 < ignore_share < report_share:
        raise ValueError("ignore_share must lie between 0 and report_share")
    sketch_size = math.ceil(8 / (report_share - ignore_share))
    top_k = min(sketch_size, math.ceil(1 / ignore_share))
    return (
        Tables(spark, source)["work_history"]
        .filter("wotask_oi IS NOT NULL")
        .groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(wotask_oi, {sketch_size}) AS sketch"),
            F.expr("count(*) AS rows"),
        )
        # Without a grouping key, an empty partition would emit a sketch that Spark cannot serialize.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.expr("sum(rows) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (wotask_oi, row_estimate)",
            "total_rows",
        )
        .filter(
            F.col("row_estimate")
            >= F.col("total_rows") * (report_share + ignore_share) / 2
        )
    )
