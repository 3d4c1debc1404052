"""Test the CRF against brute force, and the secret scan on unseen lines. All credentials are fake test data."""

import hashlib
import importlib
import inspect
import re
from base64 import b64encode
from itertools import product
from random import Random

import numpy as np
import pytest

from drainfeed.llm.crf import OUTSIDE, TAGS, forward_backward, viterbi
from drainfeed.llm.queries import secrets_report
from drainfeed.llm.secret_scan import (
    KINDS,
    find_secrets,
    sample_labelled_lines,
    train_tagger,
)
from tests.llm.support import (
    collect_by_id,
    make_df,
    make_empty_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    make_documents_df,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def path_score(path, emissions, transitions) -> float:
    return (
        emissions[np.arange(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    starts = np.array([1, 3, 10, 14])
    ends = np.array([2, 9, 13, 20])
    for _ in range(10):
        emissions, transitions = rng.normal(size=(21, 3)), rng.normal(size=(3, 3))
        expected = np.full(21, OUTSIDE)
        for start, end in zip(starts, ends):
            paths = (
                (OUTSIDE, *path, OUTSIDE) for path in product(TAGS, repeat=end - start)
            )
            window = slice(start - 1, end + 1)
            expected[window] = max(
                paths, key=lambda path: path_score(path, emissions[window], transitions)
            )
        assert (
            viterbi(emissions, transitions, starts, ends).tolist() == expected.tolist()
        )


def test_blockwise_viterbi_matches_reference_on_long_line_and_breaks_ties_as_outside():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5000, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = np.array([[0], [5000]])
    best_scores = transitions[OUTSIDE]
    for scores in emissions:
        best_scores = ((best_scores + scores)[:, None] + transitions).max(axis=0)
    path = [OUTSIDE, *viterbi(emissions, transitions, *bounds), OUTSIDE]
    assert path_score(
        path, np.pad(emissions, ((1, 1), (0, 0))), transitions
    ) == pytest.approx(best_scores[OUTSIDE])
    assert (viterbi(0 * emissions, 0 * transitions, *bounds) == OUTSIDE).all()


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(TAGS, repeat=5)))
    weights = np.exp([path_score(path, emissions, transitions) for path in paths])
    weights = weights / weights.sum()
    one_hot = np.eye(3)[paths]
    marginals, transition_counts = forward_backward(emissions[:, None], transitions)
    assert marginals[:, 0] == pytest.approx(np.einsum("p,pta->ta", weights, one_hot))
    assert transition_counts == pytest.approx(
        np.einsum("p,pta,ptb->ab", weights, one_hot[:, :-1], one_hot[:, 1:])
    )


def test_rule_based_spans_match_reference_rules(spark):
    rng = Random(0)
    fragments = [
        "Password",
        "passwd=",
        "TOKEN: ",
        "api_key",
        "apiKey = '",
        "\u017fecret=",
        "to\u212aen=",
        "AKIA",
        "ABCDEFGH2345",
        "0123456789ab",
        "deadbeefdead",
        "abc",
        *"\"'=: \né\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    actual = collect_by_id(
        secrets_report(spark, {"documents": make_documents_df(spark, texts)})
    )
    for doc_id, text in enumerate(texts):
        matches = [
            (match.start(), KINDS.index(kind), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        spans = [span for *_, span in sorted(matches)]
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert list(actual[doc_id][1:4]) == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert set(spans) <= set(actual[doc_id].spans.split(","))


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        make_documents_df(spark, [generate_text(n) for n in range(300)])
    )


def test_tagger_detects_secrets_missed_by_rules(spark, tagger):
    cases = {
        "curl -H Authorization: Bearer {} now": "q7Zk2LmXw9RtB4vNc8YpH3sJd6FgA1eU",
        "export DB_PASS='{}'": "Wint3r2xQ9z",
        "and the passphrase is {} for now": "tulipgarden4821",
        'config = {{"credential": "{}", "retries": 3}}': "h8Kp2xVb7Qm4",
        "\U0001f600 clone it with {} as usual": "ghp_16C7e42F292c6912E7710c838347Ae178B4z",
    }
    texts = [
        f"{generate_text(n, 9)}\n{template.format(secret)}\n{generate_text(-n, 9)}"
        for n, (template, secret) in enumerate(cases.items())
    ]
    actual = collect_by_id(find_secrets(make_documents_df(spark, texts), tagger))
    assert [
        [(text[s.start : s.end], s.learned) for s in actual[n].spans]
        for n, text in enumerate(texts)
    ] == [[(secret, True)] for secret in cases.values()]


def test_tagger_ignores_non_secrets(spark, tagger):
    texts = [
        "request 123e4567-e89b-12d3-a456-426614174000 took 1532 ms on 2024-05-17",
        "version = '3.11.4'\nhost: db01\nclass AbstractSingletonProxyFactoryBean",
        "Forgot your password? A token of thanks. The secret is patience.",
        "mail anna.77@mail3.example.com or ring +1 (555) 010-9999 about order 4111111111111111",
        *[generate_text(n) for n in range(1000, 1200)],
    ]
    assert (
        find_secrets(make_documents_df(spark, texts), tagger)
        .filter("size(spans) > 0")
        .collect()
        == []
    )


def test_precision_and_recall_on_real_code_with_injected_keys(spark, tagger):
    modules = (
        "configparser",
        "ftplib",
        "zipfile",
        "doctest",
        "pickle",
        "subprocess",
        "imaplib",
        "pydoc",
    )
    rng, texts, injected = Random(0), [], []
    templates = [
        '    SIGNING = "{}"',
        "    client = Client(key='{}')",
        '    headers = {{"X-Auth": "{}"}}',
        "    # old: {}",
    ]
    for name in modules:
        lines = inspect.getsource(importlib.import_module(name)).split("\n")
        for template in templates * 3:
            injected.append(b64encode(rng.randbytes(30), b"xy").decode())
            lines.insert(rng.randrange(len(lines)), template.format(injected[-1]))
        texts.append("\n".join(lines))
    rows = find_secrets(make_documents_df(spark, texts), tagger).collect()
    detected = [
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.learned
    ]
    true_positives = len(set(detected) & set(injected))
    assert true_positives >= 0.9 * len(injected) and true_positives >= 0.9 * len(
        detected
    ), set(detected) ^ set(injected)


def test_sampling_returns_full_lines_for_every_finding(spark):
    lines = [f"KEY_{n}_TOKEN=abcdef{n}" for n in range(5)] + [
        "DEBUG=1",
        generate_text(1, 300) + " secret=abcdefg",
    ]
    documents = make_documents_df(spark, ["\n".join(lines)])
    examples = sample_labelled_lines(documents, max_lines=100, max_characters=10_000)
    assert sorted(
        (example.text, len(example.secrets)) for example in examples
    ) == sorted(zip(lines, [1] * 5 + [0, 1]))
    assert (
        0
        < sum(
            len(example.text) for example in sample_labelled_lines(documents, 100, 90)
        )
        <= 90
    )


def test_preserves_spans_for_duplicate_rows_and_null_ids(spark, tagger):
    documents = make_df(
        spark,
        [(doc_id, "token=abcdef") for doc_id in (1, 1, None)],
        "doc_id long, text string",
    )
    assert find_secrets(documents, tagger).collect() == [
        (n, [(0, 12, "assign", False, 6)]) for n in (1, 1, None)
    ]


def test_detects_secret_at_end_of_long_line(spark, tagger):
    prefix = generate_text(1, 30_000) + " pwd: "
    (row,) = find_secrets(
        make_documents_df(spark, [prefix + "h8Kp2xVb7Qm4"]), tagger
    ).collect()
    assert row.spans == [(len(prefix), len(prefix) + 12, "assign", True, len(prefix))]


def test_edge_case_rows(spark):
    assert all(
        row.spans == []
        for row in collect_edge_case_results(
            find_secrets(make_edge_case_documents(spark))
        ).values()
    )


def test_empty_input(spark):
    assert find_secrets(make_empty_documents(spark)).count() == 0
