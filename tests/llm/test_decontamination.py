"""Test benchmark matching against a brute-force alignment of every document with every item."""

import re
from random import Random
from unittest import mock

import numpy as np
import pytest

from drainfeed.llm import decontamination
from drainfeed.llm.decontamination import (
    BloomFilter,
    align_local,
    find_benchmark_matches,
)
from drainfeed.llm.queries import benchmark_contamination
from tests.llm.support import (
    make_df,
    make_empty_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    make_documents_df,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_score(item: list, passage: list) -> int:
    best, previous_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    previous_row[i] + (2 if word == passage_word else -1),
                    previous_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best, previous_row = max(best, *row), row
    return best


def words_of(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def edited(text: str, edit_count: int, rng: Random) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    words = text.split()
    for i in rng.sample(range(len(words)), edit_count):
        words[i] = rng.choice(["other", "", f"{words[i]} more"])
    return " ".join(words)


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, passage = (rng.integers(0, 4, rng.integers(0, size)) for size in (12, 30))
        score, start, end = align_local(item, passage)
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


@pytest.mark.parametrize("filter_bits", [BloomFilter.MAX_BITS, 64])
def test_matches_equal_brute_force_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(BloomFilter, "MAX_BITS", filter_bits)
    rng = Random(0)
    items = [generate_text(1000 + n, 15 + 5 * n) for n in range(6)]
    texts = [
        f"{generate_text(n, 30)} {edited(items[n % 6], n % 10, rng)} {generate_text(-n, 20)}"
        for n in range(1, 41)
    ]
    texts += [generate_text(n) for n in range(100, 120)] + [
        " ".join(items[5].split()[:count]) for count in (4, 12, 13)
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(words_of, items))
        if (score := reference_score(item, words_of(text))) >= min(len(item), 26)
    }
    matches = find_benchmark_matches(
        make_documents_df(spark, texts),
        make_df(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert {
        (row.doc_id, row.item_id, row.score) for row in matches.collect()
    } == expected
    assert len(expected) > 35


def test_spans_ignore_case_and_punctuation_and_count_code_points(spark):
    items = [
        (1, "What is the capital of the small kingdom?"),
        (2, "小さな王国の首都はどこですか"),
    ]
    texts = [
        "\U0001f600 Quiz: WHAT is the “capital”\nof the small kingdom - answer",
        "問題：小さな王国の首都はどこですか。答え",
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert sorted(
        (row.item_id, row.similarity, texts[row.doc_id][row.start : row.end])
        for row in matches
    ) == [
        (1, 1.0, "WHAT is the “capital”\nof the small kingdom"),
        (2, 1.0, "小さな王国の首都はどこですか"),
    ]


def test_short_items_match_in_full_and_unspaced_scripts_match_by_character(spark):
    thai = "เมืองหลวงของอาณาจักรเล็กแห่งนี้ชื่อว่าอะไร จงอธิบายเหตุผลประกอบโดยละเอียด"
    items = ["Name the smallest kingdom.", "Vexillology quiz", "Zugzwang", thai]
    texts = [
        f"{generate_text(1)} {item.upper()} {generate_text(2)}" for item in items[:3]
    ]
    texts += [f"คำถามข้อแรก{thai}แล้วส่งครู", thai.replace("เล็ก", "ใหญ่")]
    texts += ["Name the smallest county", f"{thai[:16]}งกฤษ"]
    matches = find_benchmark_matches(
        make_documents_df(spark, texts),
        make_df(spark, list(enumerate(items)), ITEM_SCHEMA),
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_matches_copies_with_up_to_every_third_word_edited(spark):
    items = [generate_text(1000 + n, 30) for n in range(20)]
    edits = ("other", "", "more {}")
    texts = [
        " ".join(
            edit.format(word) if i % step == step - 1 else word
            for i, word in enumerate(item.split())
        )
        for step in (3, 4, 6)
        for edit in edits
        for item in items
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, texts),
        make_df(spark, list(enumerate(items)), ITEM_SCHEMA),
    ).collect()
    assert {(row.doc_id, row.item_id) for row in matches} == {
        (n, n % len(items)) for n in range(len(texts))
    }


def test_matches_item_leaked_into_many_documents(spark):
    item = generate_text(1, 20)
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('number ', id, ' {item}') AS text"
    )
    assert (
        find_benchmark_matches(
            documents, make_df(spark, [(1, item)], ITEM_SCHEMA)
        ).count()
        == 3000
    )


def test_document_containing_entire_benchmark_is_aligned_in_chunks(spark):
    items = [generate_text(n, 300 if n == 0 else 20).rstrip(",.") for n in range(1000)]
    dump = "\n\u00e9\U0001f600 ".join(items)
    with mock.patch.object(
        decontamination, "_within_reach", wraps=decontamination._within_reach
    ) as trim_spy:
        matches = find_benchmark_matches(
            make_documents_df(spark, [dump]),
            make_df(spark, list(enumerate(items)), ITEM_SCHEMA),
        )
    assert sorted(
        (row.item_id, dump[row.start : row.end]) for row in matches.collect()
    ) == list(enumerate(items))
    candidates = trim_spy.call_args.args[0]
    assert candidates.selectExpr("max(length(text))").first()[0] < len(dump) / 5
    assert trim_spy(candidates).selectExpr("sum(length(text))").first()[0] < 20 * len(
        dump
    )


def test_duplicate_documents_produce_duplicate_matches(spark):
    documents = make_df(spark, [(1, generate_text(1))] * 2, "doc_id long, text string")
    assert (
        find_benchmark_matches(
            documents, make_df(spark, [(1, generate_text(1))], ITEM_SCHEMA)
        ).count()
        == 2
    )


def test_edge_case_rows(spark):
    last_words = " ".join(generate_text(8, 40_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "ka lo"),
        (None, last_words),
        (6, generate_text(5)),
        (5, generate_text(5)),
        (5, generate_text(5)),
    ]
    source = {
        "documents": make_edge_case_documents(spark),
        "benchmark": make_df(spark, [*items, (7, generate_text(7))], ITEM_SCHEMA),
    }
    results = collect_edge_case_results(benchmark_contamination(spark, source))
    assert {
        doc_id: row.item_id for doc_id, row in results.items() if row.contaminated
    } == {5: 5, 6: 5, None: 7, 8: None}
    assert results[6].match_count == 2
    assert results[1][1:] == (False, 0, None, 0, 0.0, None, None)


def test_empty_tables(spark):
    assert (
        find_benchmark_matches(
            make_empty_documents(spark),
            make_df(spark, [(1, generate_text(1))], ITEM_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_benchmark_matches(
            make_documents_df(spark, [generate_text(1)]),
            make_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 0
    )
