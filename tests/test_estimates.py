"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from drainfeed.plans import estimates
from drainfeed.sources.tables import Tables
from tests.support import assert_same_rows, session_settings, write_source, read_output


def test_facility_estimates_are_accurate_and_reproducible_from_stored_sketches(
    spark, tmp_path, output
):
    rng = random.Random(1)
    timestamps = [
        None,
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
        datetime(2025, 2, 1),
    ]
    history = [
        {
            "workhistoryoi": record_id,
            "wotask_oi": rng.choice([1] * 200 + [2, None]),
            "facility_oi": rng.choice(
                [None, rng.randrange(40_000), rng.randrange(40_000)]
            ),
            "createdate_dttm": rng.choice(timestamps),
        }
        for record_id in range(60_000)
    ]
    tasks = [{"workordertaskoi": 1, "workorder_oi": 1}]
    orders = [{"workordersoi": 1, "site_oi": 58}]
    source = write_source(
        tmp_path, work_history=history * 2, work_tasks=tasks, work_orders=orders
    )
    exact_facilities = defaultdict(set)
    for row in history:
        if row["createdate_dttm"] and row["facility_oi"] is not None:
            site = 58 if row["wotask_oi"] == 1 else None
            for period in ("%Y-%m", "%Y", "all"):
                exact_facilities[site, row["createdate_dttm"].strftime(period)].add(
                    row["facility_oi"]
                )

    result = estimates.approx_facilities_inspected(spark, source, output).collect()
    assert {(site, period) for site, period, _ in result} == set(exact_facilities)
    for site, period, estimate in result:
        assert estimate == pytest.approx(
            len(exact_facilities[site, period]), rel=0.05, abs=2
        )
    assert_same_rows(
        estimates.facilities_per_period(
            read_output(spark, output, "reports/facility_sketches")
        ),
        result,
    )


def test_latency_quantiles_are_observed_values_within_rank_error(spark, tmp_path):
    rng = random.Random(2)
    sent_at = datetime(2025, 3, 9, 1, 59)
    latencies_us = {
        "CHANGE": [rng.randrange(10**8) for _ in range(30_000)],
        "PROJECT": [0, 1999, 7000],
        "ONE": [5000],
    }
    calls = [
        (endpoint, latency)
        for endpoint, latencies in latencies_us.items()
        for latency in [*latencies, -1]
    ]
    replies = [
        {
            "reply_id": reply_id,
            "endpoint": endpoint,
            "sent_at": sent_at,
            "replied_at": sent_at + timedelta(microseconds=latency),
        }
        for reply_id, (endpoint, latency) in enumerate(calls)
    ]
    source = write_source(
        tmp_path,
        service_replies=[*replies, *replies[::3], {"reply_id": -1, "endpoint": "ONE"}],
    )
    result = estimates.approx_reply_latency(spark, source).collect()
    assert len(result) == len(latencies_us)
    for endpoint, month, count, *quantiles in result:
        latencies_ms = sorted(latency // 1000 for latency in latencies_us[endpoint])
        assert (month, count) == ("2025-03", len(latencies_ms))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(latencies_ms, value) + 1,
                bisect_right(latencies_ms, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("partitions", [1, 5])
def test_finds_heavy_hitters_when_task_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, partitions
):
    task_ids = [-1] * 33_000 + [-2] * 500 + [-3] * 399
    task_ids += range(100_000 - len(task_ids))
    exact_counts = Counter(task_ids)
    task_ids = random.Random(3).sample(task_ids, len(task_ids)) + [None] * 9000
    source = write_source(
        tmp_path,
        work_history=[
            {"workhistoryoi": n, "wotask_oi": t} for n, t in enumerate(task_ids)
        ],
    )
    history_df = Tables(spark, source)["work_history"].repartition(partitions)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = estimates.approx_heavy_tasks(
            spark, {"work_history": history_df}
        ).collect()
    assert {row.wotask_oi for row in result} == {-1, -2}
    assert all(
        abs(estimate - exact_counts[task_id]) <= 100 and total == 100_000
        for task_id, estimate, total in result
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_facilities_inspected,
        estimates.approx_reply_latency,
        estimates.approx_heavy_tasks,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, job):
    assert job(spark, write_source(tmp_path)).collect() == []
