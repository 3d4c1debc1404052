"""Tests for BM25 search against a brute-force reference that scores every document for every item."""

import math
import re
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa

from drainfeed.llm import lexical_search
from drainfeed.llm.lexical_search import (
    TopKAccumulator,
    BM25Params,
    IndexSegment,
    bm25_search,
)
from drainfeed.llm.queries import benchmark_search
from drainfeed.llm.statements import BENCHMARK_SEARCH_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    make_df,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, session_settings

ITEM_SCHEMA = "item_id long, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_search(
    documents: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_terms = [
        (doc_id, term_freqs)
        for doc_id, text, *_ in documents
        if (term_freqs := count_terms(text))
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def compute_score(term_freqs: Counter, query_terms: Counter) -> int:
        length_norm = 100 - b + b * term_freqs.total() * len(doc_terms) // total_terms
        idfs = {
            term: math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term, idf in idfs.items()
        )

    rows = []
    for item_id, text in set(items):
        query_terms = count_terms(text)
        ranked = sorted(
            (-compute_score(term_freqs, query_terms), doc_id)
            for doc_id, term_freqs in doc_terms
            if doc_id is not None
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return rows


def test_query_matches_reference_sql(spark, data_dir):
    source = str(data_dir / "sf0.01")
    assert_matches_statement(
        benchmark_search(spark, source), BENCHMARK_SEARCH_SQL, source
    )


def test_batched_segmented_search_matches_reference_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_FIRST_WAVE", 1)
    monkeypatch.setattr(lexical_search, "_WAVE_GROWTH", 3)
    doc_ids = Random(0).sample(range(-500, 500), 900)
    documents = [
        (doc_id, generate_text(n if n % 3 else 0, 5 + n % 50 if n % 3 else 20))
        for n, doc_id in enumerate(doc_ids)
    ]
    items = [
        (0, generate_text(0, 20)),
        (1, "ka"),
        (2, generate_text(2000, 400)),
        *[(n, generate_text(1000 + n, n)) for n in range(3, 14)],
    ]
    corpus_df = make_df(spark, documents, "doc_id long, text string").repartition(6)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        result_df = bm25_search(
            corpus_df,
            make_df(spark, items, ITEM_SCHEMA),
            7,
            BM25Params(12, 75),
            1000,
            segment_documents=50,
        )
    assert_same_rows(result_df, reference_search(documents, items, 7, 12, 75))


def test_term_masks_give_score_upper_bounds_and_prune_most_documents(spark):
    texts = [generate_text(n) for n in range(1500)]
    vocabulary = list(count_terms(generate_text(7, 90)))
    corpus_df = make_documents_df(spark, texts).coalesce(1)
    index_df = lexical_search._build_inverted_index(
        corpus_df, pa.array(vocabulary, pa.large_binary()), 8192
    )
    segment = IndexSegment(
        index_df.first().asDict(),
        lexical_search._compute_corpus_statistics(index_df, len(vocabulary))[0],
        BM25Params(),
    )
    term_ids = np.arange(len(vocabulary))
    doc_indices = np.arange(len(texts))
    groups, upper_bounds = segment.mask_groups(term_ids, doc_indices)
    matched_terms = [
        frozenset(count_terms(texts[doc_id])).intersection(vocabulary)
        for doc_id in segment.doc_ids
    ]
    assert len(vocabulary) > 64 and len(set(zip(groups, matched_terms))) == len(
        set(matched_terms)
    ) == len(upper_bounds)
    assert (segment.scores(term_ids, doc_indices) <= upper_bounds[groups]).all()

    top_k = TopKAccumulator(1)
    with mock.patch.object(segment, "scores", wraps=segment.scores) as scores_spy:
        segment.search(term_ids, top_k)
    assert top_k.doc_ids.tolist() == [7]
    assert (
        sum(len(call.args[1]) for call in scores_spy.call_args_list) < len(texts) / 20
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, " ?! "),
        (3, "unheard"),
        (None, generate_text(7)),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (5, "KA_lo"),
    ]
    items += [
        (6, "X" * 200_000),
        (7, "İSTANBUL \U0001f600"),
        (8, "istanbul"),
        (9, generate_text(8, 40_000)),
    ]
    result_df = bm25_search(
        make_edge_case_documents(spark),
        with_clashing_columns(make_df(spark, items, ITEM_SCHEMA)),
    )
    assert_same_rows(result_df, reference_search(EDGE_CASE_ROWS, items, 50))
    assert {row.item_id for row in result_df.collect()} == {None, 5, 6, 7, 9}


def test_empty_inputs_and_texts_without_terms_return_no_rows(spark):
    items_df = make_df(spark, [(1, generate_text(1))], ITEM_SCHEMA)
    assert bm25_search(make_empty_documents(spark), items_df).collect() == []
    assert (
        bm25_search(make_documents_df(spark, [None, "", "..."]), items_df).collect()
        == []
    )
    assert (
        bm25_search(
            make_documents_df(spark, [generate_text(1)]),
            make_df(spark, [(1, None)], ITEM_SCHEMA),
        ).collect()
        == []
    )
    empty_df = bm25_search(
        make_documents_df(spark, [generate_text(1)]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert (dict(empty_df.dtypes), empty_df.collect()) == (
        lexical_search.OUTPUT_COLUMNS,
        [],
    )
