"""Tests that each pipeline stage outputs the expected documents and that an interrupted run can be resumed."""

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from drainfeed.llm.outputs import OutputConflictError
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_df,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, crash_before_publish

LABELS = "doc_id long, quality int"
ITEMS = "item_id long, text string"


def test_drops_injected_documents_at_expected_stage_and_resumes_after_crash(
    spark, output
):
    benchmark_text = generate_text(999, 25)
    clean_ids = set(range(100))
    texts = {n: generate_text(n, 600) for n in clean_ids}
    # Add synthetic documents: low-quality text, an exact duplicate, near-duplicates and benchmark contamination.
    texts |= {n: generate_text(n).upper().replace(" ", "!! ") for n in range(100, 130)}
    texts |= {200: texts[1], 201: texts[2].replace(" ", "\n"), 202: texts[3] + " more"}
    texts |= {
        300: f"{generate_text(300, 300)} {benchmark_text} {generate_text(301, 300)}"
    }
    source = {
        "documents": make_df(
            spark,
            [(n, text, "en", f"s{n % 3}") for n, text in texts.items()],
            DOCUMENT_SCHEMA,
        ),
        "labels": make_df(spark, [(n, int(n < 100)) for n in range(60, 120)], LABELS),
        "benchmark": make_df(spark, [(0, benchmark_text)], ITEMS),
    }
    with crash_before_publish("4-mixing"):
        corpus_pipeline.run(spark, source, output)
    completed_stages = [
        (name, mock.Mock(side_effect=AssertionError))
        for name, _ in corpus_pipeline.STAGES[:3]
    ]
    with mock.patch.object(
        corpus_pipeline, "STAGES", completed_stages + corpus_pipeline.STAGES[3:]
    ):
        packed_df = corpus_pipeline.run(spark, source, output)

    def count_doc_ids(stage: str) -> Counter:
        return Counter(
            row.doc_id for row in spark.read.parquet(f"{output}/{stage}").collect()
        )

    assert count_doc_ids("1-quality") == Counter(clean_ids | {200, 201, 202, 300})
    assert count_doc_ids("2-near_duplicates") == Counter(clean_ids | {300})
    assert count_doc_ids("3-decontamination") == Counter(clean_ids)
    mixed_counts = count_doc_ids("4-mixing")
    assert Counter(doc_id % 3 for doc_id in mixed_counts.elements()) == {
        0: 68,
        1: 55,
        2: 27,
    }
    segments = packed_df.selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    ).collect()
    assert Counter(doc_id for doc_id, offset in segments if offset == 0) == mixed_counts
    with pytest.raises(OutputConflictError, match="1-quality"):
        corpus_pipeline.run(
            spark,
            source | {"documents": source["documents"].filter("doc_id > 0")},
            output,
        )


@pytest.fixture
def source(spark):
    labels = [(4, 1), (5, 1), (8, 1), (10, 1), (2, 0), (3, 0), (9, 0)]
    return {
        "labels": make_df(spark, labels, LABELS),
        "benchmark": make_df(spark, [(0, generate_text(7))], ITEMS),
    }


@pytest.mark.parametrize(
    "name, gone",
    [
        ("quality", [1, 2, 3, 9]),
        ("near_duplicates", [2, 3, 5, 6]),
        ("decontamination", [None]),
    ],
)
def test_filter_stages_return_retained_edge_case_rows_unchanged(
    spark, source, name, gone
):
    documents_df = make_edge_case_documents(spark)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, source)
    assert filtered_df.columns == documents_df.columns
    input_counts = Counter(documents_df.collect())
    output_counts = Counter(filtered_df.collect())
    assert not output_counts - input_counts
    assert Counter(
        row.doc_id for row in (input_counts - output_counts).elements()
    ) == Counter(gone)


def test_mixing_upsamples_edge_case_rows_unchanged(spark, source):
    documents_df = make_edge_case_documents(spark)
    small_source_filter = "source = 'b' OR source IS NULL"
    mixed_df = dict(corpus_pipeline.STAGES)["mixing"](spark, documents_df, source)
    assert mixed_df.columns == documents_df.columns
    assert_same_rows(
        mixed_df.filter(small_source_filter),
        documents_df.filter(small_source_filter).collect() * 2,
    )


def test_packing_includes_all_edge_case_rows(spark, source):
    packed_df = dict(corpus_pipeline.STAGES)["packing"](
        spark, make_edge_case_documents(spark), source
    )
    first_segments_df = packed_df.selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    ).filter("doc_offsets = 0")
    assert_same_rows(first_segments_df, [(doc_id, 0) for doc_id, *_ in EDGE_CASE_ROWS])


def test_deduplication_breaks_id_and_text_ties_by_remaining_columns(spark, source):
    documents_df = make_df(
        spark,
        [(1, generate_text(1), "en", source_name) for source_name in "cab"],
        DOCUMENT_SCHEMA,
    )
    deduplicated_df = dict(corpus_pipeline.STAGES)["near_duplicates"](
        spark, documents_df, source
    )
    assert deduplicated_df.collect() == [(1, generate_text(1), "en", "a")]


def test_empty_input_returns_no_rows(spark, source):
    assert (
        corpus_pipeline.run(
            spark, {**source, "documents": make_empty_documents(spark)}
        ).count()
        == 0
    )
