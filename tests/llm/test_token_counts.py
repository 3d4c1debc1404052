"""Test chunked token counts against each tokenizer library's encoding of the full text."""

import base64
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from drainfeed.llm.encoders import ENCODERS_BY_EXTENSION
from drainfeed.llm.packing import DEFAULT_RANK_FILENAME, SPLIT_PATTERN, pack_tokens
from drainfeed.llm.queries import document_token_counts
from drainfeed.llm.token_counts import (
    DEFAULT_TOKENIZER,
    count_chunk_tokens,
    count_tokens,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_empty_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    make_documents_df,
)
from tests.support import assert_same_rows

TOKENIZER_FILES = [
    DEFAULT_TOKENIZER,
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    DEFAULT_RANK_FILENAME,
]

# Inputs sensitive to chunk boundaries: special tokens, contractions, combining marks,
# case mappings that change length, and long runs of one character.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'re",
    "'",
    "e\u0301",
    "a" + "\u0316" * 40 + "\u0301",
    "\u1100\u1161",
    "İ",
    "ΟΔΟΣ",
    "漢字",
    "\U0001d4b3",
    "12345",
    "...",
    "x" * 90,
    " " * 50,
    "\n\n",
    "\xa0",
    "\x1c",
    "\x00",
    "\x0b",
    *[" the", " quick", "ly", " ", " fox, "] * 3,
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return lambda text: len(model.encode(text))
    if name.endswith(".tiktoken"):
        lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: len(encoding.encode_ordinary(text))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_accepted_chunk_counts_match_reference(name):
    encoder = ENCODERS_BY_EXTENSION[get_tokenizer_path(name).suffix](
        get_tokenizer_path(name).read_bytes()
    )
    reference_count = make_reference_counter(name)
    rng = Random(1)
    texts = generate_edge_case_texts(1200, 80)
    num_accepted = 0
    for text in texts:
        boundary = rng.randint(0, len(text) // 2)
        chunk_tokens = count_chunk_tokens(
            encoder, text[: boundary + rng.randint(50, 250)], boundary, is_whole=False
        )
        assert chunk_tokens in (
            None,
            reference_count(text) - reference_count(text[boundary:]),
        ), (text, boundary)
        num_accepted += chunk_tokens is not None
    assert 300 < num_accepted < 1100
    assert encoder.counts(pa.array(texts)).tolist() == list(map(reference_count, texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_are_exact_when_chunks_are_extended_and_merged(spark, name):
    texts = [
        *generate_edge_case_texts(40, 400),
        generate_text(1, 3000),
        "y" * 9000 + generate_text(2, 900),
        f"a{' ' * 5000}b",
    ]
    texts += ["z" * 200, "z" * 201]
    actual = collect_by_id(
        count_tokens(
            make_documents_df(spark, texts),
            str(get_tokenizer_path(name)),
            chunk=200,
            overlap=120,
        )
    )
    assert [actual[n].n_tokens for n in range(len(texts))] == list(
        map(make_reference_counter(name), texts)
    )
    assert actual[40].n_chunks > 0.9 * len(texts[40]) / 200
    assert 1 < actual[41].n_chunks < len(texts[41]) / 200 - 40


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_empty_batches_and_empty_strings_have_no_tokens(name):
    encoder = ENCODERS_BY_EXTENSION[get_tokenizer_path(name).suffix](
        get_tokenizer_path(name).read_bytes()
    )
    assert encoder.counts(pa.array([], pa.string())).tolist() == []
    assert encoder.counts(pa.array(["", ""])).tolist() == [0, 0]
    assert len(encoder.tokens("").ids) == 0


def test_packed_total_equals_counts_plus_one_eos_token_per_document(spark):
    documents = make_documents_df(
        spark,
        [
            *generate_edge_case_texts(20, 200),
            generate_text(3, 4000),
            "漢字、かな。" * 900,
        ],
    )
    counts = collect_by_id(
        count_tokens(
            documents, str(get_tokenizer_path(DEFAULT_RANK_FILENAME)), chunk=1000
        )
    )
    packed_total = pack_tokens(documents).selectExpr("sum(token_count)").first()[0]
    assert sum(row.n_tokens + 1 for row in counts.values()) == packed_total
    assert counts[21].n_chunks == 6


def test_query_counts_every_document(spark, data_dir):
    source = data_dir / "sf0.01"
    reference_count = make_reference_counter(DEFAULT_TOKENIZER)
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(source / "documents.parquet").to_pylist()
    }
    expected = [
        (doc_id, len(text.encode()), n_tokens := reference_count(text), n_tokens > 2048)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        document_token_counts(spark, str(source)).drop("n_chunks"), expected
    )


def test_edge_case_rows(spark):
    actual = collect_edge_case_results(count_tokens(make_edge_case_documents(spark)))
    reference_count = make_reference_counter(DEFAULT_TOKENIZER)
    expected = {
        doc_id: (len((text or "").encode()), reference_count(text or ""))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert {
        doc_id: (row.n_bytes, row.n_tokens) for doc_id, row in actual.items()
    } == expected
    assert actual[8].n_chunks > 5


def test_preserves_duplicate_long_rows_with_invalid_utf8(spark):
    # The text intentionally contains invalid UTF-8.
    documents = spark.range(4).selectExpr(
        "1L AS doc_id", "repeat(string(X'61FF20C320'), if(id < 2, 1, 300)) AS text"
    )
    tokens_per_repeat = make_reference_counter(DEFAULT_TOKENIZER)("a� � ")
    counts = count_tokens(documents, chunk=500).drop("n_chunks")
    assert_same_rows(
        counts, [(1, 5, tokens_per_repeat), (1, 1500, 300 * tokens_per_repeat)] * 2
    )


def test_empty_input(spark):
    assert count_tokens(make_empty_documents(spark)).collect() == []
