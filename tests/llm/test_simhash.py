"""Test SimHash near-duplicate grouping against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from drainfeed.llm.queries import near_duplicates
from drainfeed.llm.simhash import (
    build_fingerprint_edges,
    group_near_duplicates,
    find_near_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_df,
    make_empty_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    make_documents_df,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def make_chained_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints by repeatedly flipping up to five bits of an earlier one."""
    rng = Random(1)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = make_chained_fingerprints(300) + [0, 0]
    buckets = np.repeat([1, 2, 3, 4], [1, 63, 130, len(fingerprints) - 194])
    actual = [
        pair
        for left, right in find_near_pairs(np.array(fingerprints), buckets, radius)
        for pair in zip(left, right)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if buckets[a] == buckets[b]
        and distance(fingerprints[a], fingerprints[b]) <= radius
    ]


@pytest.mark.parametrize("bucket_rows", [8, 4096])
def test_connected_components_match_brute_force_even_with_split_buckets(
    spark, bucket_rows
):
    fingerprints = make_chained_fingerprints(700)
    edges = build_fingerprint_edges(
        make_df(spark, [(value,) for value in fingerprints], "print long"),
        3,
        bucket_rows,
    ).collect()
    near_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= 3
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs
    )


def test_groups_match_brute_force(spark):
    words, texts = generate_text(0, 400).split(), []
    for step in range(60):
        words[step * 6] = f"edit{step}"
        texts.append(" ".join(words))
    texts += [generate_text(n % 20) for n in range(60)] + [
        "Ab",
        "aB \x0b",
        "É b",
        "é b",
        "a\u00a0b",
        "a b",
        "a\tb",
        "a b c d",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = reference_components(range(len(texts)), near_pairs)
    assert any(
        distance(fingerprints[member], fingerprints[root]) > 3
        for member, root in components.items()
    )
    actual = near_duplicates(
        spark, {"documents": make_documents_df(spark, texts)}
    ).collect()
    assert sorted(actual) == [
        (n, f"{value:016x}", components[n]) for n, value in enumerate(fingerprints)
    ]


def test_edge_case_rows(spark):
    actual = collect_edge_case_results(
        group_near_duplicates(make_edge_case_documents(spark))
    )
    assert all(
        int(actual[doc_id].fingerprint, 16) == reference_fingerprint(text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert [actual[doc_id].component_id for doc_id in (1, 2, 3, 4, 5, 6, None)] == [
        1,
        1,
        1,
        4,
        5,
        5,
        None,
    ]


def test_empty_input(spark):
    assert group_near_duplicates(make_empty_documents(spark)).count() == 0
