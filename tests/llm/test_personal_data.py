"""Tests for PII seed detection against reference rules, and for bootstrapping. All addresses and numbers are synthetic."""

import hashlib
import math
import re
from collections import defaultdict
from random import Random
from unittest import mock

import pytest

from drainfeed.llm import frames, personal_data
from drainfeed.llm.personal_data import KINDS, find_personal_data
from drainfeed.llm.queries import personal_data_report
from tests.llm.support import (
    collect_by_id,
    make_df,
    make_empty_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    uses_python_workers,
    make_documents_df,
)
from tests.support import assert_same_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_rules(spark):
    rng = Random(0)
    fragments = [
        "a@b.c",
        "x.y@z-1.org",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
        "5500-0000-0000-0004",
        "+1 (555) 010-9999",
        "+49.30",
        *"@.-_+ \n07é\U0001f600",
        "word",
        " and ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)]
    report_by_id = collect_by_id(
        personal_data_report(spark, {"documents": make_documents_df(spark, texts)})
    )
    for doc_id, expected_spans in enumerate(map(plain_spans, texts)):
        assert (
            report_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), texts[doc_id]
        assert list(report_by_id[doc_id][1:5]) == [
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS
        ]
        assert [
            span
            for span in report_by_id[doc_id].spans.split(",")
            if span in expected_spans
        ] == expected_spans


CONTEXTS = [
    *[f"Please call me on +44 20 7946 000{n}." for n in range(6)],
    *[f"Please call me on 020 7946 010{n}." for n in range(4)],
    *[f"Our hotline 020 7946 010{n}." for n in range(4)],
    "Our hotline (020) 7946-0999.",
    *[f"Write to user{n}@example.org!" for n in range(4)],
    "Write to “someone [at] example [dot] org”!",
    *[f"One of the 10.0.0.{n}" for n in range(5)],
    "One of the 123456789",
    "One of the best of the rest of the year. " * 20,
    *["Invoice 7654321 and host 10.1.1.1 is up; host 99887766 is up"] * 9,
]


@pytest.mark.parametrize(
    "rounds, further", [(1, set()), (3, {("phone", "(020) 7946-0999")})]
)
def test_reliable_contexts_discover_new_identifiers_over_successive_rounds(
    spark, rounds, further
):
    results = find_personal_data(make_documents_df(spark, CONTEXTS), rounds).collect()
    learned = {
        (span.kind, CONTEXTS[row.doc_id][span.start : span.end])
        for row in results
        for span in row.spans
        if span.learned
    }
    first_round_matches = {("phone", f"020 7946 010{n}") for n in range(4)} | {
        ("email", "someone [at] example [dot] org")
    }
    assert learned == first_round_matches | further


def collect_learned_spans(
    spark, texts: list[str], **options
) -> dict[str, tuple[str, float]]:
    results = find_personal_data(make_documents_df(spark, texts), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]: (span.kind, span.score)
        for row in results
        for span in row.spans
        if span.learned
    }


def test_few_seeds_discover_many_identifiers_unless_validation_rejects_pattern(spark):
    unseen_values = [f"020 7946 0{n}" for n in range(100, 200)] + ["x" * 60 + "7"]
    invoices = [f"Invoice {4111111111111000 + n}" for n in range(100)]
    texts = [f"Call me on +44 20 7946 000{n}" for n in range(6)] + [
        f"Call me on{' ' * 90}{value}" for value in unseen_values
    ]
    learned = collect_learned_spans(spark, texts + invoices)
    assert {value: kind for value, (kind, _) in learned.items()} == dict.fromkeys(
        unseen_values, "phone"
    )


def test_bootstrapping_matches_reference_scores_and_breaks_ties_by_last_kind(spark):
    rng = Random(3)
    seeds = {f"+44 20 7946 00{n:02}": "phone" for n in range(12)} | {
        f"user{n}@example.org": "email" for n in range(12)
    }
    phones = list(seeds)[:12]
    emails = list(seeds)[12:]
    candidates = [f"55501{n:02}" for n in range(40)]
    values_by_context = {
        context: rng.sample(candidates, 9) + rng.sample([phones, emails][n % 2], n)
        for n, context in enumerate("abcdef")
    }
    values_by_context |= {
        "tel": [*phones[:4], "7770000"],
        "mail": [*emails[:4], "7770000"],
    }
    values_by_context["both"] = phones[:3] + emails + candidates[:2]
    texts = [
        f"{context} {value}"
        for context, values in values_by_context.items()
        for value in values
    ] + ["e", "e", "f"]

    known = {value: (kind, 1.0) for value, kind in seeds.items()}
    for _ in range(2):
        error_probs = defaultdict(lambda: defaultdict(list))
        for context, values in values_by_context.items():
            scores, weight = [known[v] for v in values if v in known], len(values) / (
                len(values) + texts.count(context)
            )
            for kind in ("email", "phone"):
                kind_scores = [
                    score for known_kind, score in scores if known_kind == kind
                ]
                reliability = (
                    weight * sum(kind_scores) / (1 + sum(score for _, score in scores))
                )
                for value in (
                    values if len(kind_scores) >= 3 and reliability >= 0.4 else []
                ):
                    error_probs[value][kind].append(1 - reliability)
        learned = {
            value: max(
                (1 - math.prod(probs), kind)
                for kind, probs in error_probs[value].items()
            )[::-1]
            for value in error_probs.keys() - seeds
        }
        known = learned | {value: (kind, 1.0) for value, kind in seeds.items()}
    assert len(learned) > 20 and learned["7770000"][0] == "phone"
    expected = {
        value: (kind, pytest.approx(score, abs=1e-5))
        for value, (kind, score) in learned.items()
    }
    assert collect_learned_spans(spark, texts, rounds=2) == expected


def test_materialized_intermediates_contain_no_raw_text(spark):
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(frames.materialize(df))
        return materialized_dfs[-1]

    with mock.patch.object(personal_data, "materialize", materialize_and_record):
        find_personal_data(make_documents_df(spark, CONTEXTS), rounds=1)
    assert not re.search(
        "example|hotline|7946 0", str([df.collect() for df in materialized_dfs])
    )


def test_preserves_spans_for_duplicate_rows_and_null_ids(spark):
    documents_df = make_df(
        spark,
        [(1, "see a@b.org")] * 2 + [(None, "10.0.0.1"), (None, None)],
        "doc_id long, text string",
    )
    email_spans = [(4, 11, "email", False, 1.0)]
    ip_spans = [(0, 8, "ip", False, 1.0)]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_personal_data(documents_df).collect()
    ]
    assert_same_rows(
        actual, [(1, email_spans), (1, email_spans), (None, ip_spans), (None, [])]
    )


def test_long_runs_do_not_cause_excessive_backtracking_or_stack_overflow(spark):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a." * 150_000 + "@",
        "a-" * 150_000,
        "+1" + "(" * 300_000,
        generate_text(1, 50_000),
    ]
    results_by_id = collect_by_id(
        find_personal_data(
            make_documents_df(
                spark, [f"{run}; a@b.c" for run in runs] + ["a@b.c " * 20_000]
            )
        )
    )
    assert [
        [span.start for span in results_by_id[n].spans] for n in range(len(runs))
    ] == [[len(run) + 2] for run in runs]
    assert len(results_by_id[len(runs)].spans) == 20_000


def test_no_stage_uses_python_workers(spark, small_source):
    with mock.patch.object(
        personal_data, "materialize", wraps=frames.materialize
    ) as materialize_spy:
        result_df = personal_data_report(spark, small_source)
    assert not any(
        uses_python_workers(df)
        for df in [
            result_df,
            *[call.args[0] for call in materialize_spy.call_args_list],
        ]
    )


def test_handles_edge_case_rows(spark):
    assert all(
        row.spans == []
        for row in collect_edge_case_results(
            find_personal_data(make_edge_case_documents(spark))
        ).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_empty_documents(spark)).count() == 0
