"""Tests for the prefix trie and subtree totals against a pure-Python reference. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq

from drainfeed.llm.contraction import run_contraction_rounds, compute_subtree_totals
from drainfeed.llm.prefix_trie import number_turns, build_prefix_trie, with_last_turn
from drainfeed.llm.queries import conversation_trie
from tests.llm.support import make_df, generate_text, with_clashing_columns
from tests.support import assert_same_rows, session_settings

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_SCHEMA = "node long, parent long, depth long, is_leaf boolean, weight long"


def group_ordered_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    normalized_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_totals = conv_ids_by_node[node], [
            totals[child] for child in children[node]
        ]
        node_words_saved = (
            (len(conv_ids) - 1) * len(node[-1][1].encode().split()) if node else 0
        )
        totals[node] = (
            sum(leaf_count for leaf_count, _ in child_totals) or 1,
            sum(words_saved for _, words_saved in child_totals) + node_words_saved,
        )
        ending_conv_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        node_key = (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
        )
        rows.append(
            (
                *node_key,
                len(conv_ids),
                len(child_totals),
                *totals[node],
                hashlib.sha256(ending_conv_ids.encode()).hexdigest(),
            )
        )
        children[node[:-1]].append(node)
    return rows


def make_forest(spark, parents: list[int | None]):
    """Build a node DataFrame, using each node's index as its ID and weight. Parents must precede their children."""
    depths, internal_nodes = [], set(parents)
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    return make_df(
        spark,
        [
            (n, parent, depths[n], n not in internal_nodes, n)
            for n, parent in enumerate(parents)
        ],
        NODE_SCHEMA,
    )


def test_contraction_computes_subtree_totals_for_chains_stars_and_random_trees(spark):
    rng, parents = Random(0), []
    parent_fns = [
        lambda n: n - 1,
        lambda n: 0,
        lambda n: n // 2,
        lambda n: (n - 1) // 2 * 2,
        rng.randrange,
    ]
    for parent_fn in [*parent_fns, lambda n: max(0, n - rng.randint(1, 3))]:
        parents += [None, *[len(parents) + parent_fn(n) for n in range(1, 120)]]
    parents.append(None)
    expected = list(range(len(parents)))
    for node, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            expected[parent] += expected[node]
    assert_same_rows(
        compute_subtree_totals(make_forest(spark, parents), ["weight"]),
        enumerate(expected),
    )


def test_each_contraction_round_halves_a_chain(spark):
    rounds = run_contraction_rounds(make_forest(spark, [None, *range(999)]), ["weight"])
    remaining_counts = [nodes_df.filter("heir IS NULL").count() for nodes_df in rounds]
    assert len(rounds) <= 12 and all(
        current <= previous // 2 + 2
        for previous, current in zip(remaining_counts, remaining_counts[1:])
    )


def test_sample_conversations_match_reference_trie(spark, small_source):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_source}/conversations.parquet").to_pylist()
    ]
    assert_same_rows(
        conversation_trie(spark, small_source),
        reference_trie(group_ordered_turns(rows)),
    )


def test_handles_edge_case_rows_skew_and_conversation_spanning_partitions(spark):
    rng = Random(1)
    long_text = generate_text(1, 40_000)
    edge_case_rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "assistant", "z"),
        (1, 0, "user", "a"),
        (2, -5, "", ""),
        (2, 7, "assistant", "z"),
        (None, 0, "user", "lost"),
        (3, 0, "us", "er"),
        (4, 0, "user", ""),
        (5, 0, "user", long_text),
        (6, 0, "user", long_text),
        (7, 0, "user", long_text + "!"),
        (-8, 0, "user", None),
    ]
    skewed_rows = [(n * 97, 0, "user", "hello\tthere \x0b") for n in range(100, 400)]
    branching_rows = [
        (n, turn, "user", rng.choice(["a b", "c"]))
        for n in range(10, 90)
        for turn in range(n % 6 + 1)
    ]
    rows = (
        edge_case_rows
        + skewed_rows
        + branching_rows
        + [(9, None, "user", "again")] * 20
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = conversation_trie(
            spark,
            {"conversations": with_clashing_columns(make_df(spark, rows, TURN_SCHEMA))},
        )
        assert_same_rows(result_df, reference_trie(group_ordered_turns(rows)))


def test_skewed_turn_key_is_numbered_without_gaps_across_partitions(spark):
    turns_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id) AS conv_id", "0 AS turn", "'' AS role", "'a' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = (
            number_turns(turns_df)
            .selectExpr("conv_id", "depth", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row.depth for row in numbered_rows if row.conv_id == -1) == list(
        range(1001)
    )
    assert len({row.task for row in numbered_rows if row.conv_id == -1}) > 1


def test_chunking_preserves_nodes_and_nodes_join_back_to_turn_text(spark):
    texts = {1: "abc", 2: "abd", 3: "ba"}
    turns_df = make_df(
        spark,
        [(n, turn, "user", text) for n in texts for turn, text in enumerate(texts[n])],
        TURN_SCHEMA,
    )
    trie = build_prefix_trie(number_turns(turns_df), turns_per_task=1)
    nodes_df = with_last_turn(trie.nodes, turns_df)
    assert_same_rows(
        nodes_df.filter("n_convs > 1").select("depth", "text"),
        [(0, None), (1, "a"), (2, "b")],
    )
    last_turns_df = trie.ends.join(nodes_df.select("node", "text"), "node").select(
        "conv_id", "text"
    )
    assert_same_rows(last_turns_df, [(1, "c"), (2, "d"), (3, "a")])


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_trie(
            spark, {"conversations": make_df(spark, [], TURN_SCHEMA)}
        ).collect()
        == []
    )
