"""Build a trie of shared conversation prefixes and count the tokens saved by processing each prefix once.

Each text is reduced to a hash and a word count at scan time. A prefix id is the XOR of the 128-bit hashes of its
(position, turn) pairs. Both ids and positions can be accumulated in chunks, so no conversation has to be processed
by a single task. Identical prefixes are then grouped into nodes, and tree contraction aggregates every subtree in
O(log depth) rounds.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.llm.contraction import compute_subtree_totals
from drainfeed.llm.frames import null_safe_join, salted_join
from drainfeed.llm.mixing import word_count
from drainfeed.operators.keyed import union_all
from drainfeed.sources.folders import materialize

_HASH_HALVES = ("high", "low")


class Trie(NamedTuple):
    """A prefix trie represented as two DataFrames.

    Attributes:
        nodes: one row per distinct prefix, with its hash (`node`), its `parent` hash, its `depth` in turns, the
            `turn_hash` and `words` of its last turn, its conversation count (`n_convs`) and minimum `conv_id`,
            `parent_conv_id`, `n_children`, and the subtree totals `n_leaves` and `saved_tokens`. Each node
            contributes `(n_convs - 1) * words` to `saved_tokens`.
        ends: maps each `conv_id` to its terminal `node`.
    """

    nodes: DataFrame
    ends: DataFrame


def _hash_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    turn_hash = F.expr(
        "unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), 32))"
    )
    return turns.filter("conv_id IS NOT NULL").withColumn("turn_hash", turn_hash)


def _prefix_scan(
    df: DataFrame,
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
) -> DataFrame:
    """Replace `columns` with running aggregates per conversation, computed in chunks ordered by `piece`.

    Each chunk is scanned independently, starting from a carry-in row that aggregates all preceding chunks.
    """
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_totals = df.groupBy("conv_id", "piece").agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    carry_in = chunk_totals.withColumns(
        {name: agg_func(name).over(preceding) for name in columns}
    ).dropna()
    combined = union_all([df.withColumn("is_own", F.lit(True)), carry_in])
    window = (
        Window.partitionBy("conv_id", "piece")
        .orderBy("is_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumns({name: agg_func(name).over(window) for name in columns})
        .filter("is_own")
        .drop("is_own")
    )


def _add_tie_breakers(turn_stats: DataFrame, turns: DataFrame) -> DataFrame:
    """Add `role` and `text` as sort tie-breakers to `turn_stats` rows that share a number with a different turn."""
    position = F.struct("conv_id", "turn").alias("place")
    tie_flags = turn_stats.groupBy(position).agg(
        F.expr("min(xxhash64(turn_hash)) < max(xxhash64(turn_hash)) AS is_tied")
    )
    ties = materialize(tie_flags.filter("is_tied").select("place").hint("rebalance"))
    if ties.isEmpty():
        return turn_stats.withColumns({"role": F.lit(""), "text": F.lit("")})
    join_key = F.struct("conv_id", "turn", "turn_hash").alias("which")
    texts = (
        turns.select("*", position)
        .join(ties, "place", "left_semi")
        .select(join_key, "role", "text")
        .distinct()
    )
    return salted_join(
        turn_stats.select("*", join_key), texts, "which", spread_by="row", how="left"
    ).drop("which")


def number_turns(conversations: DataFrame) -> DataFrame:
    """Convert `conversations` (`conv_id`, `turn`, `role`, `text`) to `conv_id`, `depth`, `turn_hash` and `words`.

    Depth starts at 1 and follows `turn` (nulls first), with ties broken by role and text. Each conversation also gets
    a root row at depth 0. A null role or text is treated as empty, and long texts are hashed without truncation.
    Duplicate rows count as separate turns. Rows with a null `conv_id` are dropped. Other columns are ignored.
    """
    turns = _hash_turns(conversations)
    order_by = ["turn", "role", "text", "row"]
    derived_columns = word_count("text").alias(
        "words"
    ), F.monotonically_increasing_id().alias("row")
    turn_stats = materialize(
        turns.select("conv_id", "turn", "turn_hash", *derived_columns)
    )
    # Materialize the range partitions, because their bounds are sampled and would change on recomputation.
    partitioned = _add_tie_breakers(turn_stats, turns).repartitionByRange(
        "conv_id", *order_by
    )
    chunked = materialize(
        partitioned.withColumn("piece", F.spark_partition_id())
    ).withColumn("place", F.lit(1))
    return (
        _prefix_scan(chunked, order_by, F.sum, ["place"])
        .withColumn(
            "depth", F.expr("explode(if(place = 1, array(0L, 1L), array(place)))")
        )
        .selectExpr(
            "conv_id", "depth", "if(depth > 0, turn_hash, NULL) AS turn_hash", "words"
        )
        .withColumn("words", F.expr("if(depth > 0, words, 0)"))
    )


def _node_id(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (high, low)]))


def build_prefix_trie(turns: DataFrame, turns_per_task: int = 1 << 16) -> Trie:
    """Build a `Trie` from `turns`, which must have the output schema of `number_turns`.

    Every conversation belongs to the root at depth 0, and one with no turns ends there. A node's subtree includes
    the node itself. Identical conversations end at the same node. Empty input produces no nodes, not even a root.
    A task scans at most `turns_per_task` turns of one conversation; this setting does not affect the result.
    """
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "depth", "turn_hash") for half in _HASH_HALVES
    }
    turns = materialize(
        turns.selectExpr("conv_id", "bigint(depth) AS depth", "turn_hash", "words")
    ).withColumns(turn_hashes)
    ends = turns.groupBy("conv_id").agg(
        _node_id(*map(F.bit_xor, _HASH_HALVES)).alias("node")
    )

    chunked = turns.withColumn("piece", F.expr(f"depth div {turns_per_task}"))
    parent_hashes = [
        F.col(half).bitwiseXOR(turn_hash) for half, turn_hash in turn_hashes.items()
    ]
    nodes = materialize(
        _prefix_scan(chunked, ["depth"], F.bit_xor, _HASH_HALVES)
        .groupBy(*_HASH_HALVES, "depth", "turn_hash", "words")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .select(
            _node_id(*map(F.col, _HASH_HALVES)).alias("node"),
            F.when(F.col("depth") > 0, _node_id(*parent_hashes)).alias("parent"),
            "depth",
            "turn_hash",
            "words",
            "conv_id",
            "n_convs",
            F.monotonically_increasing_id().alias("number"),
        )
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    parents = nodes.selectExpr(
        "node AS parent", "number AS parent_number", "conv_id AS parent_conv_id"
    )
    tree = salted_join(nodes, parents, "parent", spread_by="node", how="left").join(
        child_counts, "node", "left"
    )
    tree = materialize(tree.fillna({"n_children": 0}))
    weighted = tree.selectExpr(
        "number AS node",
        "parent_number AS parent",
        "depth",
        "n_children = 0 AS is_leaf",
        "int(n_children = 0) AS n_leaves",
        "(n_convs - 1) * words AS saved_tokens",
    )
    totals = compute_subtree_totals(
        weighted, ["n_leaves", "saved_tokens"]
    ).withColumnRenamed("node", "number")
    return Trie(tree.join(totals, "number").drop("number", "parent_number"), ends)


def with_last_turn(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the last turn's `role` and `text` to any subset of trie `nodes`. Both are null for the root."""
    texts = _hash_turns(conversations).select("turn_hash", "role", "text").distinct()
    return null_safe_join(nodes, texts, "turn_hash", "left")
