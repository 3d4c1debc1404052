"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source's target determines the expected number of copies of each of its documents. The integer part is guaranteed,
and the fractional part is an inclusion probability. These probabilities follow a random walk that preserves the
expected word and document counts until they reach 0 or 1. Each block of a source is processed independently and
leaves at most two documents undecided. Those are merged and processed again, until few enough remain for a linear
program to consider every possible rounding. Every step preserves each document's expected number of copies.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.llm.frames import (
    null_safe_join,
    shuffle_hash_join,
    salted_join,
    unique_column_name,
)
from drainfeed.operators.keyed import union_all
from drainfeed.sources.folders import materialize

NUM_CONSTRAINTS = 2

# Number of documents updated together. Each step decides one of them, at a cost linear in the window size.
_FLIGHT_WINDOW_SIZE = 128

# Number of documents per source left for the landing phase. Each additional document doubles its cost.
_LANDING = 14

# Big-M penalty on artificial variables, and the pivot limit, for the landing phase's linear program.
_PENALTY, _MAX_PIVOTS = 1e5, 5000

_MAX_DRAWS = 8

_SETTLED_TOLERANCE = 1e-9


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _null_space_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction in the constraints' null space: its sum and its `sizes`-weighted sum are both zero.

    It increases the first probability that is free to change, and the others compensate in proportion to their
    Bernoulli variance.
    """
    variances = probs * (1 - probs)
    weights = variances / variances.sum()
    centered_sizes = sizes - weights @ sizes
    size_variance = weights @ centered_sizes**2
    size_correction = (
        weights * centered_sizes / size_variance
        if size_variance > 1e-12
        else np.zeros_like(weights)
    )
    pivot = np.argmax(weights + size_correction * centered_sizes < 1 - 1e-6)
    direction = -weights - size_correction * centered_sizes[pivot]
    direction[pivot] += 1
    return direction


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = NUM_CONSTRAINTS,
) -> np.ndarray:
    """Round `probs` to 0 or 1 until at most `max_undecided` remain, preserving their expectations and both totals.

    Large documents are processed first, so that those left undecided are small.
    """
    probs = probs.copy()
    active = np.zeros(0, np.int64)
    pending = np.flatnonzero((probs > 0) & (probs < 1))
    for start in range(0, len(pending), _FLIGHT_WINDOW_SIZE):
        active = np.append(active, pending[start : start + _FLIGHT_WINDOW_SIZE])
        active = active[np.argsort(-sizes[active], kind="stable")]
        while len(active) > max_undecided:
            active_probs = probs[active]
            direction = _null_space_direction(active_probs, sizes[active])
            to_one = direction / (1 - active_probs)
            to_zero = direction / active_probs
            forward = 1 / max(to_one.max(), -to_zero.min())
            backward = 1 / max(to_zero.max(), -to_one.min())
            active_probs += direction * (
                forward if rng.random() * (forward + backward) < backward else -backward
            )
            is_undecided = np.abs(active_probs - 0.5) < 0.5 - _SETTLED_TOLERANCE
            probs[active] = np.where(is_undecided, active_probs, active_probs > 0.5)
            active = active[is_undecided]
    return probs


def compute_landing_design(
    probs: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return roundings of a few undecided `probs`, with sampling weights that preserve each inclusion probability.

    Every rounding approximately preserves the document count. Among such designs, the simplex method finds the one
    that minimizes the expected squared error in the word count.
    """
    roundings = np.arange(1 << len(probs))[:, None] >> np.arange(len(probs)) & 1
    roundings = roundings[
        np.abs(roundings.sum(axis=1) - probs.sum())
        < NUM_CONSTRAINTS - _SETTLED_TOLERANCE
    ]
    squared_errors = ((roundings - probs) @ sizes / sizes.max(initial=1)) ** 2
    rhs = np.append(probs, 1)
    tableau = np.column_stack(
        [np.vstack([roundings.T, np.ones(len(roundings))]), np.eye(len(rhs)), rhs]
    )
    costs = np.append(squared_errors, np.full(len(rhs), _PENALTY))
    basis = np.arange(len(rhs)) + len(roundings)
    for _ in range(_MAX_PIVOTS):
        gains = costs[basis] @ tableau[:, :-1] - costs
        if gains.max() < _SETTLED_TOLERANCE:
            break
        column = tableau[:, gains.argmax()].copy()
        row = np.argmin(
            np.where(
                column > _SETTLED_TOLERANCE,
                tableau[:, -1] / np.maximum(column, _SETTLED_TOLERANCE),
                np.inf,
            )
        )
        pivot = tableau[row] / column[row]
        tableau -= np.outer(column, pivot)
        tableau[row], basis[row] = pivot, gains.argmax()
    is_rounding = basis < len(roundings)
    weights = np.maximum(tableau[is_rounding, -1], 0)
    return roundings[basis[is_rounding]], weights / weights.sum()


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided `probs` to 0 or 1 by drawing from the result of `compute_landing_design`."""
    probs, undecided = probs.copy(), np.flatnonzero((probs > 0) & (probs < 1))
    roundings, weights = compute_landing_design(probs[undecided], sizes[undecided])
    probs[undecided] = roundings[rng.choice(len(weights), p=weights)]
    return probs


def sample(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight and landing phases, returning a 0/1 selection with exactly the inclusion probabilities `probs`."""
    return run_landing_phase(run_flight_phase(probs, sizes, rng, _LANDING), sizes, rng)


def _sample_within_tolerance(
    tolerance: float, probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the first sample within `tolerance` of the expected word count, or the closest of `_MAX_DRAWS` draws."""
    samples = [sample(probs, sizes, rng)]
    while abs((samples[-1] - probs) @ sizes) > tolerance and len(samples) < _MAX_DRAWS:
        samples.append(sample(probs, sizes, rng))
    return min(samples, key=lambda selection: abs((selection - probs) @ sizes))


def _sample_block(rows: pa.Table, max_miss: float | None) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("size", "ascending")])
    sizes = rows["size"].to_numpy().astype(float)
    num_blocks = rows["blocks"][0].as_py()
    probs = rows["chance"].to_numpy()
    rng = np.random.default_rng([rows["draw"][0].as_py() % 2**64, num_blocks])
    tolerance = np.inf if max_miss is None else max_miss * rows["target"][0].as_py()
    probs = (
        run_flight_phase(probs, sizes, rng)
        if num_blocks > 1
        else _sample_within_tolerance(tolerance, probs, sizes, rng)
    )
    return rows.set_column(
        rows.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def compute_source_targets(
    sources_df: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add a `target` size to each row of `sources_df` (`source_size`, `weight`).

    The budget, `budget_share` times the total size, is allocated by weight. Each target is capped at `max_repeats`
    times its source's size, and the excess is redistributed among the other sources.
    """
    max_target = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = max_target <= F.col("weight") * scale
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        new_scale = sources_df.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if new_scale is None or new_scale <= scale * (1 + 1e-14):
            return sources_df.withColumn(
                "target", F.least(max_target, F.col("weight") * scale)
            )
        scale = new_scale


def mix_sources(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_rows: int = 1024,
    max_miss: float | None = None,
) -> DataFrame:
    """Sample a copy count per row of `sizes_df` (`doc_id`, `source`, `size`) using `weights_df` (`source`, `weight`).

    Returns one row per input row, with its `source_size`, its source's `target` (see `compute_source_targets`) and
    its `copies`. A source's sampled size equals its target in expectation and deviates only by the landing phase's
    rounding error, typically a fraction of one document. The result depends only on the rows and the parameters. A
    task processes about `block_rows` documents at a time. `sizes_df` is read more than once and should be materialized.

    For a small source with a few very large documents, no design that preserves the inclusion probabilities is always
    close to the target. If `max_miss` is set, a sample that deviates by more than that fraction of the target is
    redrawn, which biases the inclusion probabilities.

    A null source is treated as a regular source, a null size counts as 0, and a null `doc_id` is preserved. Empty and
    very long texts have the same inclusion probability as the rest of their source and are never truncated. A source
    without a positive weight is not sampled, and multiple weights for a source are summed. Duplicate rows are separate
    documents, and documents of equal size are processed in hash order. Empty input produces no rows. Other columns
    are ignored.
    """
    if block_rows < 2 * NUM_CONSTRAINTS:
        raise ValueError(f"block_rows must be at least {2 * NUM_CONSTRAINTS}")
    sizes_df = sizes_df.selectExpr(
        "doc_id", "source", "coalesce(bigint(size), 0) AS size"
    )
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
    )
    weights_df = weights_df.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources_df = null_safe_join(sources_df, weights_df, "source", "left").withColumn(
        "weight", F.expr("greatest(weight, 0D)")
    )
    sources_df = materialize(sources_df)
    targets_df = compute_source_targets(sources_df, budget_share, max_repeats).drop(
        "weight"
    )

    rate = F.expr("coalesce(try_divide(target, source_size), 0)")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "size")
    pending_df = salted_join(
        sizes_df, targets_df, "source", spread_by="doc_id"
    ).withColumns(
        {
            "certain": F.floor(rate),
            "chance": rate % 1,
            "draw": row_hash,
            "block": F.pmod(row_hash, "blocks"),
        }
    )
    merge_factor = block_rows // NUM_CONSTRAINTS
    decided_dfs = []
    is_undecided = F.expr("chance > 0 AND chance < 1")
    max_blocks = sources_df.selectExpr("coalesce(max(blocks), 1)").first()[0]
    while True:
        blocks = pending_df.groupBy("source", "block")
        sampled_df = blocks.applyInArrow(
            lambda rows: _sample_block(rows, max_miss), pending_df.schema.toNullable()
        )
        if max_blocks == 1:
            break
        sampled_df = materialize(sampled_df)
        decided_dfs.append(sampled_df.filter(~is_undecided))
        pending_df = sampled_df.filter(is_undecided).withColumns(
            {
                "block": F.expr(f"block div {merge_factor}"),
                "blocks": F.ceil(F.col("blocks") / merge_factor),
            }
        )
        max_blocks = -(-max_blocks // merge_factor)
    return union_all([*decided_dfs, sampled_df]).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "int(certain + chance) AS copies",
    )


def replicate_documents(df: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Replicate each row of `df` by the `copies` count for its `doc_id` in `mix_df`, preserving all columns."""
    copies_col = unique_column_name(df, "copies")
    index_col = unique_column_name(df, "copy")
    selected_df = mix_df.filter("copies > 0").select(
        "doc_id", F.col("copies").alias(copies_col)
    )
    replicated_df = shuffle_hash_join(df, selected_df, "inner").withColumn(
        index_col, F.explode(F.sequence(F.lit(1), copies_col))
    )
    return replicated_df.drop(copies_col, index_col)
