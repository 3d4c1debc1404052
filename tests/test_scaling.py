"""Check query plan properties that only matter at scale: skew handling, predicate pushdown and column pruning."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from drainfeed.operators.codes import find_fuzzy_candidates, with_closest_entry
from drainfeed.operators.keyed import join_aggregate, first_per_key, skew_safe_left_join
from drainfeed.operators.sequences import summarize_call_histories
from drainfeed.plans.feed import feed_source_rows
from drainfeed.plans.feed_checks import feed_reconciliation
from drainfeed.plans.inspections import inspections_macp, legacy_attribute_codes
from drainfeed.plans.work_requests import wr_milestone_timeline
from drainfeed.sources.tables import Tables
from drainfeed.statements import load_statement
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    write_source,
)

NUM_ROWS = 90_000

# Simulate large tables: disable automatic broadcast joins and treat partitions of a few kilobytes as large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def hot(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with session_settings(spark, LARGE_TABLE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
        )


def get_largest_partition_share(df):
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [
        row.size
        for row in by_partition.agg(
            F.count("*").alias("size"), F.max(F.hash(*df.columns))
        ).collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_join_aggregate_splits_skewed_key(hot):
    counts_df = hot.groupBy("key").count()
    assert get_largest_partition_share(hot.join(counts_df, "key", "left")) > 1 / 3
    assert get_largest_partition_share(join_aggregate(hot, counts_df, ["key"])) < 1 / 6


def test_left_join_splits_skewed_key_on_right_side(spark, hot):
    keys_df = spark.range(NUM_ROWS).toDF("key")
    assert get_largest_partition_share(keys_df.join(hot, "key", "left")) > 1 / 4
    assert (
        get_largest_partition_share(skew_safe_left_join(keys_df, hot, ["key"])) < 1 / 6
    )


def test_first_per_key_applies_partial_limit_before_shuffle(hot, capsys):
    assert "row_number(), 1, Partial" in get_query_plan(
        first_per_key(hot, ["key"], ["payload"]), capsys
    )


@pytest.mark.parametrize("slice_size", [1, 50_000, 1_000_000])
def test_call_histories_are_independent_of_slice_size(spark, tmp_path, slice_size):
    replies_df = Tables(spark, write_source(tmp_path, **generate_messy_tables(seed=3)))[
        "service_replies"
    ].distinct()
    low_cardinality_df = replies_df.withColumns(
        {"sid": F.substring("sid", 1, 1), "changeid": F.col("changeid") % 2}
    )
    expected_df = summarize_call_histories(
        low_cardinality_df, 1, 120, slice_size=1 << 40
    )
    assert_same_rows(
        summarize_call_histories(low_cardinality_df, 1, 120, slice_size), expected_df
    )


@pytest.mark.parametrize("slices", [5, 40])
def test_timeline_is_independent_of_shuffle_partition_count(spark, tmp_path, slices):
    rng = random.Random(4)
    created_at = datetime(2025, 1, 1)
    milestones = [name for name in "ABACBABAB" for _ in range(rng.choice([1, 2, 40]))]
    hot_key_rows = [
        {
            "changeid": -n,
            "requestid": "WR0",
            "created_dt": created_at,
            "changed_milestone_type": milestone,
        }
        for n, milestone in enumerate(milestones, start=1)
    ]
    source = write_source(
        tmp_path, wr_changes=generate_messy_tables(seed=3)["wr_changes"] + hot_key_rows
    )
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": str(slices)}
    ):
        assert_matches_sql(
            wr_milestone_timeline(spark, source),
            load_statement("wr_milestone_timeline"),
            source,
        )


@pytest.mark.parametrize(
    "job", [inspections_macp, legacy_attribute_codes], ids=lambda job: job.__name__
)
def test_code_maps_too_large_to_inline_are_joined(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr("drainfeed.operators.codes.MAX_INLINE_ENTRIES", 3)
    source = write_source(tmp_path, **generate_messy_tables(seed=3))
    assert_matches_sql(job(spark, source), load_statement(job.__name__), source)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fuzzy_match_on_large_lookup_equals_brute_force_with_few_comparisons(
    spark, max_distance
):
    rng = random.Random(5)
    alphabet = "ABCDEFGHIKLMNOPRSTUÉ\U0001f600"
    lookup_keys = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 20))) for _ in range(11_000)}
    )

    def add_typos(text):
        for _ in range(rng.randint(1, 4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randint(0, 1) :]
            )
        return text or "A"

    input_keys = {add_typos(text) for text in rng.sample(lookup_keys, 300)}
    values_df = spark.createDataFrame(
        [("SHAPE", text) for text in input_keys], ["map_name", "lookup_key"]
    )
    lookup_df = spark.createDataFrame(
        [("SHAPE", text, "X") for text in lookup_keys],
        ["map_name", "lookup_key", "code"],
    )
    closest_expr = f"min(struct(distance, entry)) FILTER (WHERE distance <= {max_distance}) AS closest"
    expected_df = (
        values_df.join(
            F.broadcast(lookup_df.withColumnRenamed("lookup_key", "entry")), "map_name"
        )
        .withColumn("distance", F.levenshtein("lookup_key", "entry"))
        .groupBy("lookup_key")
        .agg(F.expr(closest_expr))
    )
    actual_df = with_closest_entry(values_df, lookup_df, max_distance).select(
        "lookup_key", "edit_distance", "suggested_value"
    )
    assert len(lookup_keys) >= 10_000
    assert_same_rows(actual_df, expected_df.select("lookup_key", "closest.*"))
    assert (
        find_fuzzy_candidates(values_df, lookup_df, max_distance).count()
        < len(input_keys) * len(lookup_keys) * 0.005 * 4**max_distance
    )


def test_feed_source_rows_pushes_down_filter_and_avoids_python_udfs_and_forced_broadcasts(
    spark, small_source, capsys
):
    with session_settings(spark, LARGE_TABLE_CONF):
        plan = get_query_plan(feed_source_rows(spark, small_source), capsys)
    assert "EqualTo(site_oi,58)" in plan
    assert not [node for node in ("Python", "Broadcast", "Cartesian") if node in plan]


def test_reconciliation_prunes_description_and_detail_columns(
    spark, small_source, capsys
):
    plan = get_query_plan(feed_reconciliation(spark, small_source), capsys)
    assert not [
        column
        for column in ("longdescript", "additional_information", "street")
        if column in plan
    ]
