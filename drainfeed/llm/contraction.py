"""Compute subtree totals for a forest using parallel tree contraction (Miller and Reif, 1985).

Each round rakes all leaves into their parents, then compresses chains by splicing out non-adjacent nodes that
have one remaining child. Once only roots remain, the expansion phase replays the rounds in reverse, and each
spliced node derives its total from its surviving child (the `heir` column).

Compression is deterministic. A node's rank is the lowest set bit of its depth, and it is spliced out if both
neighbours rank higher, which halves a chain each round. A forest of depth d with n leaves takes about log d rounds
if it is bushy or consists of long chains, and O(log d * log n) rounds in the worst case.

Child values reach their parent only through an aggregation with a map-side combine, and every join key is unique
on both sides, so nodes with many children do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.sources.folders import materialize

# Number of expansion rounds between materializations, which truncate the query plan.
_ROUNDS_PER_PLAN = 6


def _rank(depth: Column) -> Column:
    return F.when(depth > 0, depth.bitwiseAND(-depth)).otherwise(1 << 62)


def _rake(active_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Merge leaf and spliced-out totals into their parents. Return internal nodes with a remaining `children` count."""
    sum_exprs = [
        F.expr(f"sum(above.{name} + if(is_leaf, own.{name}, 0)) AS {name}")
        for name in value_columns
    ]
    child_stats_df = active_df.groupBy(F.col("parent").alias("node")).agg(
        F.expr("count_if(NOT is_leaf) AS children"),
        F.expr("min(if(is_leaf, NULL, node)) AS child"),
        F.expr("min(if(is_leaf, NULL, rank)) AS child_rank"),
        F.struct(*sum_exprs).alias("new"),
    )
    return (
        active_df.filter("NOT is_leaf")
        .join(child_stats_df, "node")
        .withColumns(
            {
                "own": _add_structs("own", "new", value_columns),
                "is_leaf": F.col("children") == 0,
            }
        )
    )


def _compress(raked_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Mark chain nodes as spliced out by setting `heir` to their only child.

    The child is reattached to the spliced node's parent and stores the spliced node's total in `above`.
    """
    marked_df = raked_df.withColumn(
        "heir",
        F.expr(
            "if(children = 1 AND rank < least(parent_rank, child_rank), child, NULL)"
        ),
    )
    spliced_df = marked_df.filter("heir IS NOT NULL").selectExpr(
        "heir AS node", "struct(parent, parent_rank, own) AS gone"
    )
    return marked_df.join(spliced_df, "node", "left").select(
        "node",
        "rank",
        "is_leaf",
        "heir",
        "own",
        F.coalesce("gone.parent", "parent").alias("parent"),
        F.coalesce("gone.parent_rank", "parent_rank").alias("parent_rank"),
        F.coalesce("gone.own", _zero_struct(value_columns)).alias("above"),
    )


def _add_structs(left: str, right: str, fields: Sequence[str]) -> Column:
    return F.struct(
        *[(F.col(left)[name] + F.col(right)[name]).alias(name) for name in fields]
    )


def _zero_struct(fields: Sequence[str]) -> Column:
    return F.struct(*[F.lit(0).cast("long").alias(name) for name in fields])


def run_contraction_rounds(
    nodes_df: DataFrame, value_columns: Sequence[str]
) -> list[DataFrame]:
    """Return the initial forest and its state after each round.

    A node's `own` total includes all descendants that have been merged into it.
    """
    rounds = [
        nodes_df.select(
            "node",
            "parent",
            "is_leaf",
            _rank(F.col("depth")).alias("rank"),
            _rank(F.col("depth") - 1).alias("parent_rank"),
            F.struct(
                *[F.col(name).cast("long").alias(name) for name in value_columns]
            ).alias("own"),
            _zero_struct(value_columns).alias("above"),
            F.lit(None).alias("heir"),
        )
    ]
    while (
        not (active_df := rounds[-1].filter("heir IS NULL"))
        .filter("NOT is_leaf")
        .isEmpty()
    ):
        rounds.append(
            materialize(_compress(_rake(active_df, value_columns), value_columns))
        )
    return rounds


def compute_subtree_totals(
    nodes_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Sum the integer `value_columns` over each `node` and all of its descendants.

    `nodes_df` must be materialized and contain `node`, `parent` (null for a root), `depth` (0 for a root),
    `is_leaf` and `value_columns`. No other nulls are allowed.
    """
    rounds = run_contraction_rounds(nodes_df, value_columns)
    totals_df = rounds[-1].filter("is_leaf").select("node", "own")
    for round_idx in range(len(rounds) - 1, 0, -1):
        spliced_df = (
            rounds[round_idx]
            .filter("heir IS NOT NULL")
            .selectExpr("heir AS node", "node AS gone", "own AS part")
        )
        stacked = F.stack(
            F.lit(2), "node", "own", "gone", _add_structs("own", "part", value_columns)
        ).alias("node", "own")
        totals_df = (
            totals_df.join(spliced_df, "node", "left")
            .select(stacked)
            .filter("node IS NOT NULL")
        )
        if round_idx % _ROUNDS_PER_PLAN == 0:
            totals_df = materialize(totals_df)
        totals_df = totals_df.unionByName(
            rounds[round_idx - 1].filter("is_leaf").select("node", "own")
        )
    return totals_df.select("node", "own.*")
