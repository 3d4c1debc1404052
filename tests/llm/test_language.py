"""Test character n-gram models against a reference implementation, and their accuracy and rejection on unseen text."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from drainfeed.llm.language import (
    identify_languages,
    compute_ngram_probabilities,
    train_language_models,
)
from drainfeed.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    make_df,
    make_empty_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    make_documents_df,
)

LABELLED_SCHEMA = "text string, lang string"
OTHER_LANGUAGE_SYLLABLES = "str kch ung ach pfe sch ein tz".split()


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    """Compute cross-entropy under an interpolated Kneser-Ney 4-gram model, for lowercase, single-spaced text."""

    def extract_ngrams(sentence: str) -> list[str]:
        return [f"   {sentence} "[i : i + 4] for i in range(len(sentence) + 1)]

    counts = {
        4: Counter(
            ngram for sentence in training_texts for ngram in extract_ngrams(sentence)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 65536
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * compute_probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean(
        [math.log(compute_probability(ngram)) for ngram in extract_ngrams(text)]
    )


@pytest.mark.parametrize("held_entries", [10_000, 0])
def test_cross_entropy_matches_reference_kneser_ney(spark, held_entries):
    training_texts = [
        "the cat sat on the mat",
        "that hat",
        "the cat sat on the mat",
        "ｚｚ",
    ]
    texts = ["the rat", "ｚq", "a"]
    trained = train_language_models(
        make_df(spark, [(text, "en") for text in training_texts], LABELLED_SCHEMA),
        held_entries,
    )
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, [text.upper() for text in texts]), trained
        )
    )
    expected = [reference_cross_entropy(training_texts, text) for text in texts]
    assert [predictions[n].cross_entropy for n in range(3)] == pytest.approx(
        expected, rel=1e-5
    )


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        (generate_text(n, 40, syllables), lang)
        for n in range(700)
        for lang, syllables in (("a", SYLLABLES), ("b", OTHER_LANGUAGE_SYLLABLES))
    ]
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def trained(two_languages):
    return train_language_models(two_languages)


def test_probabilities_sum_to_one(trained):
    for context in ("   ", " ka", "alo", "qqq"):
        ngrams = int.from_bytes(context.encode("utf-16-be"), "big") << 16 | np.arange(
            1, 65536
        )
        assert compute_ngram_probabilities([trained.estimate.models["a"]], ngrams)[
            0
        ].sum() == pytest.approx(1, abs=1e-4)


def test_spilled_models_match_in_memory_models(spark, two_languages, trained):
    spilled = train_language_models(two_languages, held_entries=1600)
    assert trained.estimate.stored is None and spilled.estimate.stored.count() > 3200
    assert (
        600
        < sum(
            len(table.hashes)
            for model in spilled.estimate.models.values()
            for table in model
        )
        <= 1600
    )
    assert (spilled.limits, spilled.sharpness) == (trained.limits, trained.sharpness)
    mixed_texts = [
        generate_text(n, 1 + n % 9, SYLLABLES + OTHER_LANGUAGE_SYLLABLES)
        for n in range(100)
    ]
    documents = make_documents_df(spark, [*mixed_texts, None, "", "Это", "x" * 5000])
    assert collect_by_id(identify_languages(documents, spilled)) == collect_by_id(
        identify_languages(documents, trained)
    )


def test_rejects_unknown_languages_with_few_false_rejections(spark, trained):
    known_language_texts = [generate_text(n, 5 + n % 60) for n in range(1000, 1200)]
    unknown_language_texts = [
        "This sentence was written in a language that nobody taught it.",
        "Это предложение на другом языке",
    ]
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, unknown_language_texts + known_language_texts),
            trained,
        )
    )
    assert [
        (predictions[n].language, predictions[n].nearest in "ab") for n in (0, 1)
    ] == [("und", True)] * 2
    assert sum(row.language == "a" for row in predictions.values()) >= 190


def test_distinguishes_non_bmp_characters(spark):
    scripts = {
        lang: [chr(first_code_point + n) for n in range(9)]
        for lang, first_code_point in (("a", 0x20000), ("b", 0x20800))
    }
    trained = train_language_models(
        make_df(
            spark,
            [(generate_text(1, 200, scripts[lang]), lang) for lang in "ab"],
            LABELLED_SCHEMA,
        )
    )
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(
                spark, [generate_text(2, 9, scripts[lang]) for lang in "bab"]
            ),
            trained,
        )
    )
    assert [predictions[n].nearest for n in range(3)] == list("bab") and predictions[0][
        1:
    ] == predictions[2][1:]


def test_accepts_texts_much_longer_than_calibration_samples(spark, trained):
    predictions = identify_languages(
        make_documents_df(spark, [generate_text(n, 5000) for n in range(10)]), trained
    ).collect()
    assert [row.language for row in predictions] == ["a"] * 10


def test_classifies_held_out_documents_correctly_regardless_of_labels(spark, data_dir):
    documents = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    masked_df = documents.withColumn(
        "lang", F.expr("if(crc32(binary(string(doc_id))) % 5 = 0, 'hidden', lang)")
    )
    predictions = (
        document_languages(spark, {"documents": masked_df})
        .join(documents.drop("text"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1000 and 150 < len(held_out) < 250
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert predictions.score.between(0, 1).all() and "hidden" not in set(
        predictions.lang_pred
    )


def test_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    training_df = documents.unionByName(
        documents.where("lang = 'en'").withColumn("lang", F.lit("zz"))
    )
    predictions = collect_edge_case_results(
        identify_languages(documents, train_language_models(training_df))
    )
    assert {predictions[doc_id][1:] for doc_id in (1, 2, 3)} == {
        ("und", "und", 0.0, None)
    }
    assert {
        (predictions[doc_id].language, round(predictions[doc_id].score, 6))
        for doc_id in (None, 8, 9, 10)
    } == {("en", 0.5)}


def test_empty_tables(spark):
    trained = train_language_models(make_empty_documents(spark))
    assert identify_languages(make_empty_documents(spark), trained).count() == 0
    assert identify_languages(
        make_documents_df(spark, ["word"]), trained
    ).collect() == [(0, "und", "und", 0.0, None)]
