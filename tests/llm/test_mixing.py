"""Tests that cube sampling preserves totals and inclusion probabilities, and that source mixing meets its targets."""

import numpy as np
import pytest

from drainfeed.llm.mixing import (
    NUM_CONSTRAINTS,
    run_flight_phase,
    compute_landing_design,
    mix_sources,
    sample,
    compute_source_targets,
)
from drainfeed.llm.queries import source_mix
from drainfeed.llm.statements import SOURCE_TARGETS_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    make_df,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

WEIGHT_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "sizes",
    [[7] * 300, [0] * 299 + [10**7], [1, 2] * 150, [3 ** (n % 14) for n in range(300)]],
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_probabilities(
    sizes,
):
    rng = np.random.default_rng(0)
    sizes = np.array(sizes, float)
    for probs in (
        rng.random(300),
        np.full(300, 0.5),
        np.full(300, 1e-4),
        np.full(300, 1 - 1e-12),
    ):
        updated_probs = run_flight_phase(probs, sizes, rng)
        assert ((updated_probs >= 0) & (updated_probs <= 1)).all() and (
            (updated_probs > 0) & (updated_probs < 1)
        ).sum() <= NUM_CONSTRAINTS
        assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
            (probs.sum(), probs @ sizes), rel=1e-5
        )


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = np.linspace(0.1, 0.9, 9)
    sizes = np.arange(1.0, 10) ** 2
    assert np.mean(
        [run_flight_phase(probs, sizes, rng) for _ in range(2000)], axis=0
    ) == pytest.approx(probs, abs=0.04)


@pytest.mark.parametrize(
    "sizes",
    [[5] * 9, [0] * 8 + [900], list(range(1, 10)), [2**n for n in range(9)], [7], []],
)
def test_landing_design_preserves_probabilities_and_is_no_worse_than_systematic_sampling(
    sizes,
):
    rng = np.random.default_rng(0)
    sizes = np.array(sizes, float)
    for probs in (
        np.full(len(sizes), 0.3),
        rng.random(len(sizes)),
        rng.random(len(sizes)) ** 9,
    ):
        roundings, weights = compute_landing_design(probs, sizes)
        assert weights @ roundings == pytest.approx(probs, abs=1e-7)
        assert (abs(roundings.sum(axis=1) - probs.sum()) < NUM_CONSTRAINTS).all()
        cumulative_probs = np.append(0, np.cumsum(probs))
        breakpoints = np.unique([0, 1, *(-cumulative_probs % 1)])
        systematic_samples = np.diff(
            np.floor(
                cumulative_probs + (breakpoints[:-1, None] + breakpoints[1:, None]) / 2
            )
        )
        systematic_variance = (
            np.diff(breakpoints) @ ((systematic_samples - probs) @ sizes) ** 2
        )
        assert (
            weights @ ((roundings - probs) @ sizes) ** 2 <= systematic_variance + 1e-3
        )


def test_flight_and_landing_phases_together_preserve_inclusion_probabilities(
    monkeypatch,
):
    monkeypatch.setattr("drainfeed.llm.mixing._LANDING", 6)
    rng = np.random.default_rng(0)
    probs = np.full(16, 0.3)
    sizes = 1.5 ** np.arange(16)
    assert np.mean(
        [sample(probs, sizes, rng) for _ in range(1500)], axis=0
    ) == pytest.approx(probs, abs=0.04)


@pytest.mark.parametrize(
    "budget_share, targets",
    [
        (0.1, [20, 60, 30, 0, 0]),
        (1.0, [20, 180, 900, 0, 0]),
        (9.0, [20, 180, 1000, 0, 0]),
    ],
)
def test_redistributes_excess_budget_until_no_target_exceeds_its_cap(
    spark, budget_share, targets
):
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 500, 1.0),
        ("d", 0, 5.0),
        ("e", 500, 0.0),
    ]
    sources_df = make_df(spark, rows, "source string, source_size long, weight double")
    results = compute_source_targets(sources_df, budget_share, max_repeats=2).collect()
    assert [row.target for row in sorted(results)] == pytest.approx(targets)


def test_skewed_source_is_balanced_across_blocks_and_deterministic(spark):
    def run_mix(num_partitions: int, seed: int = 0):
        sizes_df = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "id AS doc_id",
            "if(id % 3 > 0, 'hot', string(id % 2)) AS source",
            "1 + pmod(hash(id), 1000) AS size",
        )
        weights_df = make_df(
            spark, [("hot", 1.0), ("hot", 1.0), ("0", 1.0)], WEIGHT_SCHEMA
        )
        mixed_df = mix_sources(
            sizes_df, weights_df, budget_share=0.7, seed=seed, block_rows=20
        )
        return mixed_df.toPandas().sort_values("doc_id", ignore_index=True)

    mixed_pdf = run_mix(2)
    for _, group in mixed_pdf.groupby("source"):
        sampling_rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert abs(group.copies @ group["size"] - group.target.iloc[0]) <= 500
        assert abs(group.copies.sum() - sampling_rate * len(group)) < NUM_CONSTRAINTS
        assert set(group.copies) == {np.floor(sampling_rate), np.ceil(sampling_rate)}
    assert not mixed_pdf[mixed_pdf.source == "1"].copies.any()
    assert mixed_pdf.equals(run_mix(7)) and not mixed_pdf.equals(run_mix(2, seed=1))


def test_sampling_equal_size_documents_is_independent_of_row_order(spark):
    rows = [(n // 2, "a", 10) for n in range(40)]
    weights_df = make_df(spark, [("a", 1.0)], WEIGHT_SCHEMA)
    input_dfs = (
        make_df(spark, ordered_rows, "doc_id long, source string, size long")
        for ordered_rows in (rows, rows[::-1])
    )
    forward, backward = (
        sorted(mix_sources(df, weights_df, budget_share=0.5).collect())
        for df in input_dfs
    )
    assert forward == backward and sum(row.copies for row in forward) == 20


def test_query_targets_match_reference_sql_and_are_met_within_tolerance(
    spark, data_dir
):
    source = str(data_dir / "sf0.01")
    result_df = source_mix(spark, source)
    assert_matches_statement(result_df, SOURCE_TARGETS_SQL, source)
    for _, group in result_df.toPandas().groupby("source"):
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], rel=0.02)
        assert (group.taken <= 2 * group["size"]).all()


def test_handles_edge_case_rows(spark):
    results = source_mix(
        spark, {"documents": make_edge_case_documents(spark)}
    ).collect()
    assert_same_rows(
        [row[:2] for row in results],
        [(doc_id, len((text or "").split())) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert {row.source: row.target for row in results} == {
        "a": 0,
        "b": 480,
        None: 120,
        "c": 1.5 * 40_305 - 600,
    }
    assert {row.taken for row in results if row.source in ("b", None)} == {120}


def test_empty_input_returns_no_rows(spark):
    assert source_mix(spark, {"documents": make_empty_documents(spark)}).count() == 0
