"""Test the helpers shared by the operators."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from drainfeed.llm.batches import Texts, slices_by_weight, hash_spans, find_token_spans
from drainfeed.llm.frames import collect_bounded_sample, add_global_rank, salted_join
from tests.llm.support import make_df
from tests.support import session_settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_salted_join_distributes_hot_key_without_losing_rows(spark, hot_key):
    df = spark.range(20_000).selectExpr("id", f"if(id % 2 = 0, {hot_key}, id) AS key")
    lookup = (
        df.select("key").distinct().selectExpr("key", "coalesce(key, 7) * 2 AS doubled")
    )
    with session_settings(
        spark, NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "20"}
    ):
        joined = (
            salted_join(df, lookup, "key", spread_by="id")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(joined.id) == list(range(20_000))
    assert (joined.doubled == joined.key.fillna(7) * 2).all()
    assert joined.task.value_counts().max() < 3000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_bounded_sample(spark.range(0, 5000, 1, num_partitions), 50, "id")
        for num_partitions in (1, 7)
    )
    assert first.num_rows == 50
    assert first == second


def test_global_ranks_are_consecutive_across_range_partitions(spark):
    names = [f"{number:03d}" for number in range(200)] + ["é", "\U0001f600", None]
    df = make_df(spark, [(name,) for name in reversed(names)], "name string")
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        ranked_rows = add_global_rank(df, F.asc_nulls_last("name")).collect()
    assert sorted((row.rank, row.name) for row in ranked_rows) == list(enumerate(names))


def test_slices_cover_input_and_split_after_oversized_element():
    parts = list(slices_by_weight(np.array([0, 3, 3, 100, 1, 0]), 5))
    assert [(part.start, part.stop) for part in parts] == [(0, 3), (3, 4), (4, 6)]
    assert list(slices_by_weight(np.array([], int), 5)) == []


def test_token_hash_is_independent_of_batch_and_position():
    def hash_tokens(*strings):
        texts = Texts(strings)
        return hash_spans(
            texts.codes, *find_token_spans(texts.codes > ord(" "))
        ).tolist()

    first_hashes = hash_tokens("ab ba é")
    second_hashes = hash_tokens("", "a longer text", "é ba ab")
    assert first_hashes == second_hashes[:2:-1]
    assert len(set(first_hashes)) == 3
