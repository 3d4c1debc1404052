"""Skew-resistant analysis of consecutive rows per key, without sorting all of a key's rows in one task.

Each operator runs in two stages. A key's rows are split into ordered slices, such as days, and each slice
is aggregated independently. The per-key window then processes only one summary row per slice.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    micros_between,
    millis_between,
)
from drainfeed.sources.folders import materialize

MESSAGE_KEY = ("endpoint", "sid", "changeid")


def compute_visit_gaps(visits: DataFrame, quick_return_days: int) -> DataFrame:
    """Compute the visit count, latest visit and gaps in days per `facility_oi` from deduplicated `visits`."""
    daily_visits = visits.groupBy(
        "facility_oi", F.to_date("createdate_dttm").alias("day")
    ).agg(
        F.count("*").alias("visits"),
        F.max(F.struct("createdate_dttm", "workhistoryoi")).alias("last"),
    )
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("facility_oi").orderBy("day"))
    )
    same_day_returns = F.col("visits") - 1
    return (
        daily_visits.withColumn("gap", gap_days)
        .groupBy("facility_oi")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.max("last").alias("last"),
            F.max(F.coalesce("gap", F.when(same_day_returns > 0, 0))).alias(
                "longest_gap_days"
            ),
            (
                F.sum(same_day_returns) + F.count_if(F.col("gap") <= quick_return_days)
            ).alias("quick_returns"),
        )
    )


def summarize_call_histories(
    replies: DataFrame,
    initial_backoff: float,
    max_backoff: float,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Summarize call counts, final outcome and early retries per message from deduplicated `replies`.

    The exponential backoff, in seconds, starts at `initial_backoff` and doubles up to `max_backoff`, so it
    depends on the attempt number only for the first few calls. Each slice of `slice_size` reply ids keeps
    the delays before its first few calls, to be checked once its offset is known, and checks the rest
    against `max_backoff`.
    """
    backoff_steps = max(0, math.ceil(math.log2(max_backoff / initial_backoff)))
    sent_at = F.col("sent_at")
    retry_number = F.col("retry")
    slice_window = Window.partitionBy(*MESSAGE_KEY, "slice").orderBy("reply_id")
    calls = replies.withColumn(
        "slice", floor_div(F.col("reply_id"), slice_size)
    ).withColumns(
        {
            "retry": F.row_number().over(slice_window) - 1,
            "pause": micros_between(F.lag("replied_at").over(slice_window), sent_at),
        }
    )
    slices = calls.groupBy(*MESSAGE_KEY, "slice").agg(
        F.count("*").alias("calls"),
        F.count_if(F.isnull("success")).alias("faults"),
        F.min("sent_at").alias("earliest"),
        F.max("replied_at").alias("latest"),
        F.min_by("sent_at", "reply_id").alias("sent_at"),
        F.max_by("replied_at", "reply_id").alias("replied_at"),
        F.max_by("success", "reply_id").alias("success"),
        F.count_if(
            (retry_number > backoff_steps)
            & (F.col("pause") < max_backoff * MICROS_PER_SECOND)
        ).alias("early"),
        *[
            F.expr(f"max(if(retry = {n}, pause, NULL)) AS pause_{n}")
            for n in range(1, backoff_steps + 1)
        ],
    )
    message_window = Window.partitionBy(*MESSAGE_KEY).orderBy("slice")
    slices_with_offsets = slices.withColumns(
        {
            "calls_before": F.sum("calls").over(message_window) - F.col("calls"),
            "pause_0": micros_between(
                F.lag("replied_at").over(message_window), sent_at
            ),
        }
    )
    initial_early_retries_sql = " + ".join(
        f"if(pause_{n} < least({initial_backoff} * pow(2, calls_before + {n} - 1), {max_backoff}) * {MICROS_PER_SECOND}, 1, 0)"
        for n in range(backoff_steps + 1)
    )
    return slices_with_offsets.groupBy(*MESSAGE_KEY).agg(
        F.sum("calls").alias("call_count"),
        F.sum("faults").alias("fault_count"),
        F.max_by("success", "slice").alias("last_success"),
        millis_between(F.min("earliest"), F.max("latest")).alias("elapsed_ms"),
        F.expr(f"sum(early + {initial_early_retries_sql}) AS early_retries"),
    )


def compute_value_periods(
    df: DataFrame, key: str, value_column: str, time_column: str, tie_breaker: str
) -> DataFrame:
    """Return one row per run of consecutive rows with the same key and non-null `value_column` (gaps and islands).

    Returns `key`, `step_number`, `value_column`, `row_count`, `entered_at` and `left_at` (the next run's start).
    Only the first row of each run is kept; the run length is the distance to the next run's first row. Slices
    are range partitions, which stay balanced even when timestamps are skewed. They are materialized because
    their boundaries are sampled and would change on recomputation.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy(time_column, tie_breaker)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = materialize(
        df.repartitionByRange(key, time_column, tie_breaker).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    run_starts = (
        partitioned.withColumns(
            {
                "position": F.row_number().over(slice_window),
                "opens": ~F.col(value_column).eqNullSafe(
                    F.lag(value_column).over(slice_window)
                ),
                "slice_rows": F.count("*").over(full_slice_window),
            }
        )
        .filter("opens")
        .withColumns(
            {
                "run": F.row_number().over(slice_window),
                "next_position": F.lead("position").over(slice_window),
                "next_time": F.lead(time_column).over(slice_window),
            }
        )
    )
    return (
        run_starts.join(
            _compute_slice_offsets(run_starts, key, value_column, time_column),
            [key, "slice"],
        )
        .filter("run > carried")
        .selectExpr(
            key,
            "CAST(runs_before + run - carried AS int) AS step_number",
            value_column,
            "coalesce(next_position, later.position - rows_before, rows_from_here + 1) - position AS row_count",
            f"{time_column} AS entered_at",
            "coalesce(next_time, later.time) AS left_at",
        )
    )


def _compute_slice_offsets(
    run_starts: DataFrame, key: str, value_column: str, time_column: str
) -> DataFrame:
    """Compute the offsets needed to merge runs across slices. `carried` is 1 if a slice's first run began earlier."""
    slices = run_starts.groupBy(key, "slice").agg(
        F.max("slice_rows").alias("rows"),
        F.count("*").alias("runs"),
        F.max_by(value_column, "run").alias("last_value"),
        F.min_by(
            F.struct(
                value_column, "position", time_column, "next_position", "next_time"
            ),
            "run",
        ).alias("head"),
    )
    forward_window = Window.partitionBy(key).orderBy("slice")
    backward_window = Window.partitionBy(key).orderBy(F.desc("slice"))
    first_new_run = F.expr(f"""
        CASE WHEN carried = 0 THEN struct(rows_before + head.position AS position, head.{time_column} AS time)
             WHEN runs > 1 THEN struct(rows_before + head.next_position AS position, head.next_time AS time)
        END""")
    new_run_count = F.col("runs") - F.col("carried")
    return slices.withColumns(
        {
            "carried": F.col(f"head.{value_column}")
            .eqNullSafe(F.lag("last_value").over(forward_window))
            .cast("int"),
            "rows_before": F.sum("rows").over(forward_window) - F.col("rows"),
        }
    ).select(
        key,
        "slice",
        "carried",
        "rows_before",
        (F.sum(new_run_count).over(forward_window) - new_run_count).alias(
            "runs_before"
        ),
        F.sum("rows").over(backward_window).alias("rows_from_here"),
        F.min(first_new_run)
        .over(backward_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("later"),
    )


def aggregate_time_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    gap_seconds: int,
) -> DataFrame:
    """Aggregate batch or streaming events by key and time slot of `gap_seconds`, as input to `sessionize_slots`."""
    slot = floor_div(
        epoch_micros(F.col(time_column)), max(1, gap_seconds * MICROS_PER_SECOND)
    )
    return events.groupBy(*keys, slot.alias("slot")).agg(
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
        F.count("*").alias("events"),
        F.min(id_column).alias("first_id"),
    )


def sessionize_slots(
    slots: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge slots from `aggregate_time_slots` into sessions with at most `gap_seconds` between consecutive events.

    Gaps within a slot never exceed that threshold, so a session can only end at a slot boundary.
    """
    key_window = Window.partitionBy(*keys).orderBy("slot")
    gap_micros = micros_between(F.lag("last_at").over(key_window), F.col("first_at"))
    return (
        slots.withColumn("after_pause", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("burst", F.count_if("after_pause").over(key_window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
            F.min("first_id").alias("first_id"),
        )
        .drop("burst")
    )


def compute_daily_backlog(items: DataFrame, key: str) -> DataFrame:
    """Compute the daily backlog per `key` from `items` with `opened_on` and `closed_on` (null while open).

    Returns `key`, `day`, `opened`, `closed`, `backlog` and `oldest_days` for every day from the first to the last
    event across all keys. Items are pre-aggregated to one row per key and day, and all later steps use those rows.
    """
    events = items.selectExpr(
        key, "closed_on", "stack(2, opened_on, true, closed_on, false) AS (day, opens)"
    )
    daily_stats = materialize(
        events.filter("day IS NOT NULL")
        .groupBy(key, "day")
        .agg(
            F.expr("count_if(opens) AS opened"),
            F.expr("count_if(NOT opens) AS closed"),
            F.expr("max(if(opens, closed_on, NULL)) AS last_closed"),
            F.expr("any(closed_on IS NULL) AS stays_open"),
        )
    )
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in daily_stats.selectExpr(
            "string(min(day))", "string(max(day))"
        ).first()
    )
    calendar = (
        daily_stats.select(key)
        .distinct()
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
    )
    # Items opened on a given day become the oldest once all earlier items close, and remain so until they close.
    key_window = Window.partitionBy(key).orderBy("day")
    earlier_cleared_on = F.max("cleared").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_open = (
        daily_stats.filter("opened > 0")
        .withColumn(
            "cleared",
            F.when(F.col("stays_open"), F.date_add(last_day, 1)).otherwise(
                F.col("last_closed")
            ),
        )
        .withColumn("oldest_from", F.greatest("day", earlier_cleared_on))
        .filter("oldest_from < cleared")
        .selectExpr(
            key,
            "day AS opened_on",
            "explode(sequence(oldest_from, cleared - 1)) AS day",
        )
    )
    return (
        calendar.join(
            daily_stats.select(key, "day", "opened", "closed"), [key, "day"], "left"
        )
        .join(oldest_open, [key, "day"], "left")
        .fillna(0, ["opened", "closed"])
        .select(
            key,
            "day",
            "opened",
            "closed",
            F.sum(F.col("opened") - F.col("closed")).over(key_window).alias("backlog"),
            F.datediff("day", "opened_on").alias("oldest_days"),
        )
    )
