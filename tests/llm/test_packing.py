"""Tests that packed sequences decode to the original documents and are as full as with naive best-fit packing."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drainfeed.llm.outputs import OutputConflictError
from drainfeed.llm.packing import (
    Tokenizer,
    as_matrix,
    best_fit_decreasing,
    default_rank_file,
    pack_tokens,
    write_packed,
)
from drainfeed.llm.queries import packed_sequences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(Path(default_rank_file()).read_bytes())


def collect_segments(packed) -> dict:
    """Map each (document ID, token offset) to the token IDs of every segment that starts there."""
    segments = defaultdict(list)
    for token_ids, row in zip(as_matrix(packed), packed.to_pylist()):
        for *segment_key, start, end in zip(
            row["doc_ids"], row["doc_offsets"], row["cu_seqlens"], row["cu_seqlens"][1:]
        ):
            segments[tuple(segment_key)].append(token_ids[start:end].tolist())
    return segments


def decoded(packed, tokenizer) -> dict:
    tokens_by_doc = defaultdict(list)
    for (doc_id, offset), (token_ids, *_) in sorted(
        collect_segments(packed).items(), key=lambda entry: entry[0][1]
    ):
        assert offset == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += token_ids
    assert all(
        token_ids.pop() == tokenizer.end_id for token_ids in tokens_by_doc.values()
    )
    return {
        doc_id: tokenizer.encoding.decode(token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_linear_search_reference(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 16), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    rows = best_fit_decreasing(lengths, 16)
    assert sorted(index for row in rows for index in row) == list(range(len(lengths)))
    assert sorted(sum(lengths[index] for index in row) for row in rows) == sorted(
        bin_loads
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text(" |\n\t\xa0\u3000ast'1.é漢\U0001f600"), min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    actual = [
        token_ids.tolist()
        for token_ids in tokenizer.encode([text.encode() for text in texts])
    ]
    assert actual == [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]


def test_encoding_long_runs_matches_reference_tokenizer(tokenizer):
    rng = Random(0)
    runs = [
        (alphabet, 10_000)
        for alphabet in ("abcdefgh", "etaoin", "0123", "=-*", " \n", "漢字")
    ]
    runs += [("acgt", 600_000), ("ab1.'s\n", 600_000)]
    texts = [
        f"a {''.join(rng.choices(alphabet, k=length))} b" for alphabet, length in runs
    ]
    actual = [
        token_ids.tolist()
        for token_ids in tokenizer.encode([text.encode() for text in texts])
    ]
    assert actual == [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]


def test_run_exceeding_tokenizer_regex_limit_round_trips(tokenizer):
    text = "a" + "\n" * 1_100_000 + "b"
    assert (
        tokenizer.encoding.decode(tokenizer.encode([text.encode()])[0][:-1].tolist())
        == text
    )


def test_writes_to_empty_directory_reuses_matching_output_and_rejects_conflicts(
    spark, tmp_path
):
    documents_df = make_documents_df(spark, [generate_text(1), generate_text(2)])
    assert write_packed(documents_df, str(tmp_path)).count() == 1
    original_files = set(tmp_path.iterdir())
    assert write_packed(documents_df.repartition(3), str(tmp_path)).count() == 1
    for input_df, row_length in [
        (make_documents_df(spark, [generate_text(1), generate_text(3)]), 2048),
        (documents_df, 64),
    ]:
        with pytest.raises(OutputConflictError):
            write_packed(input_df, str(tmp_path), row_length)
    assert set(tmp_path.iterdir()) == original_files


def test_output_contains_all_documents_and_resets_position_ids_per_segment(
    spark, small_source, output, tokenizer
):
    row_count = packed_sequences(spark, small_source, output).count()
    packed = pq.read_table(output)
    documents = pq.read_table(f"{small_source}/documents.parquet").to_pylist()
    assert decoded(packed, tokenizer) == {
        row["doc_id"]: row["text"] for row in documents
    }
    assert as_matrix(packed).shape == (row_count, 2048)
    for token_ids, position_ids, row in zip(
        as_matrix(packed), as_matrix(packed, "position_ids"), packed.to_pylist()
    ):
        token_count = row["token_count"]
        assert position_ids[:token_count].tolist() == [
            position
            for length in np.diff(row["cu_seqlens"])
            for position in range(length)
        ]
        assert (token_ids[token_count:] == tokenizer.end_id).all() and not position_ids[
            token_count:
        ].any()
    assert np.mean(packed["token_count"]) > 0.98 * 2048


def test_multi_pack_output_is_independent_of_partitioning(spark, tokenizer):
    texts = [generate_text(n % 50, n % 40) for n in range(300)] + ["<|endoftext|>"]
    repartitioned_dfs = (
        make_documents_df(spark, texts).repartition(num_partitions)
        for num_partitions in (1, 5)
    )
    first, second = (
        pack_tokens(df, 32, pack_bytes=2000).sort("pack", "sequence").toArrow()
        for df in repartitioned_dfs
    )
    assert first == second and len(first["pack"].unique()) > 10
    assert decoded(first, tokenizer) == dict(enumerate(texts))


def test_heavily_duplicated_row_is_distributed_across_packs(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    skewed_dfs = (
        spark.range(2000, numPartitions=n).selectExpr("1L AS doc_id", "'a b c' AS text")
        for n in (1, 7)
    )
    packed, packed_again = (
        pack_tokens(df, 8, rank_file, 400).sort("pack", "sequence").toArrow()
        for df in skewed_dfs
    )
    assert packed == packed_again
    assert collect_segments(packed) == {(1, 0): [[64, 275, 269, 50256]] * 2000}
    pack_sizes = Counter(packed["pack"].to_pylist()).values()
    assert max(pack_sizes) < 110 and sum(pack_sizes) < 1040
    assert packed["sequence"].to_pylist() == [
        index for size in pack_sizes for index in range(size)
    ]


def test_copies_of_a_document_are_packed_into_different_sequences(spark):
    documents_df = make_documents_df(
        spark, [generate_text(n, n % 70) for n in range(200)]
    )
    packed = pack_tokens(
        documents_df.union(documents_df.filter("doc_id % 3 > 0")),
        128,
        pack_bytes=20_000,
    ).toArrow()
    assert all(
        len(set(doc_ids)) == len(doc_ids) for doc_ids in packed["doc_ids"].to_pylist()
    )
    copy_counts = {
        (doc_id, len(copies))
        for (doc_id, _), copies in collect_segments(packed).items()
    }
    assert copy_counts == {(n, 2 if n % 3 else 1) for n in range(200)}


def test_handles_edge_case_rows(spark, tokenizer):
    packed = pack_tokens(make_edge_case_documents(spark)).toArrow()
    assert decoded(packed, tokenizer) == {
        doc_id: text or "" for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert {
        segment_key
        for segment_key, copies in collect_segments(packed).items()
        if len(copies) > 1
    } == {(5, 0)}


def test_empty_input_returns_no_rows(spark):
    assert pack_tokens(make_empty_documents(spark)).count() == 0
