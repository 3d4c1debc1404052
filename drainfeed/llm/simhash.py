"""Near-duplicate detection using SimHash with bit-sliced fingerprint comparison.

Fingerprints are deduplicated first, so any number of exact copies collapses to one row. The distinct fingerprints
are bucketed so that any pair within the Hamming radius shares a bucket, and each task returns only a spanning
forest of the edges it finds. Document text is read once and never shuffled.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.llm.batches import map_batches, slices_by_weight, get_text_bytes
from drainfeed.llm.frames import select_id_and_text, salted_join, task_count
from drainfeed.operators.graph import connected_components
from drainfeed.session import enable_skew_splitting
from drainfeed.sources.folders import materialize

HASH_SEED = 42

_ROWS_PER_CALL = 1 << 16
_BLOCKS_PER_BATCH = 1 << 14
_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(65)], np.uint64)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the SimHash of `text`, the bitwise majority of its shingle hashes, as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    majority = _bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: word [b, k] holds bit b of the 64 fingerprints in block k, one per lane."""
    transposed = np.ascontiguousarray(
        _bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    )
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _find_pairs_within_radius(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each `probe` with the given `lanes` of its `block`, and return the index pairs within `radius`.

    A block's 64 Hamming distances are accumulated in parallel, with one word per counter bit. The counters are
    initialized to overflow once the radius is exceeded, which clears the lane. Blocks with no active lanes are pruned.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probe), _LOWER_LANE_MASKS[64 * (initial_count >> i & 1)])
        for i in range(counter_bits)
    ]
    value = fingerprints[probe]
    for bit in range(0, 64, 2):
        diff_lo, diff_hi = (
            planes[b].take(block) ^ (-(value >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        # Use a carry-save adder to process two bit planes at a time.
        partial_sum = diff_lo ^ diff_hi
        carry = (diff_lo & diff_hi) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lanes)
            probe, block, lanes, value, *counters = (
                array[active] for array in (probe, block, lanes, value, *counters)
            )
            if not len(active):
                break
    matches, lane = np.nonzero(_bits(lanes))
    return probe[matches], block[matches] * 64 + lane


def find_near_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints in the same bucket within `radius`. `buckets` must be sorted."""
    planes = to_bit_planes(fingerprints)
    start = np.arange(1, len(fingerprints) + 1)
    stop = np.searchsorted(buckets, buckets, "right")
    block_counts = np.where(start < stop, (stop - 1) // 64 - start // 64 + 1, 0)
    for batch in slices_by_weight(block_counts, _BLOCKS_PER_BATCH):
        counts = block_counts[batch]
        probe = np.repeat(np.arange(batch.start, batch.stop), counts)
        block = (
            start[probe] // 64
            + np.arange(len(probe))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        low_mask, high_mask = (
            _LOWER_LANE_MASKS[np.clip(bound[probe] - block * 64, 0, 64)]
            for bound in (start, stop)
        )
        yield _find_pairs_within_radius(
            fingerprints, planes, probe, block, high_mask & ~low_mask, radius
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each `left` and `right` pair in place, compressing paths so every member points to its set's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots[:] = next_roots


def _build_spanning_edges(table: pa.Table, radius: int) -> pa.Table:
    """Return a spanning forest of the same-bucket pairs within `radius`, with at most one edge per fingerprint."""
    table = table.sort_by("bucket")
    fingerprints = table["print"].to_numpy()
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in find_near_pairs(
        fingerprints, table["bucket"].to_numpy(), radius
    ):
        _union_sets(roots, node_ids[left], node_ids[right])
    is_child = distinct != distinct[roots]
    return pa.table({"src": distinct[is_child], "dst": distinct[roots[is_child]]})


def _bucket_keys(radius: int) -> Column:
    """Build one key per pair of `radius + 2` disjoint bit bands. Fingerprints within `radius` match on at least two."""
    bands = [
        sum(1 << bit for bit in range(offset, 64, radius + 2))
        for offset in range(radius + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(bands, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    return F.array(
        *[F.xxhash64(F.lit(mask), F.col("print").bitwiseAND(mask)) for mask in masks]
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Build (`src`, `dst`) edges over distinct `print` values with the same connectivity as all pairs within `radius`.

    Buckets larger than `max_bucket_rows` are split into slices of half that size, and each pair of slices becomes
    a new bucket. Every pair of fingerprints is still compared, but no task has to process the whole bucket.
    """
    bucketed = fingerprints.select(
        "print", F.explode(_bucket_keys(radius)).alias("bucket")
    )
    oversized = (
        bucketed.groupBy("bucket").count().filter(F.col("count") > max_bucket_rows)
    )
    oversized = materialize(
        oversized.withColumn("slices", F.ceil(F.col("count") * 2 / max_bucket_rows))
    )
    rebucketed = (
        bucketed.join(oversized.drop("count"), "bucket", "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(print), slices) AS own",
            "explode_outer(sequence(0, slices - 1)) AS other",
        )
        .filter("slices IS NULL OR own <> other")
        .selectExpr(
            "print",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS bucket",
        )
    )
    row_count = (
        bucketed.count()
        + oversized.selectExpr("coalesce(sum(count * (slices - 2)), 0)").first()[0]
    )
    group_count = max(row_count // _ROWS_PER_CALL, 4 * task_count(fingerprints))
    grouped = rebucketed.withColumn(
        "lot", F.pmod("bucket", F.lit(group_count))
    ).groupBy("lot")
    return grouped.applyInArrow(
        lambda table: _build_spanning_edges(table, radius), "src long, dst long"
    ).distinct()


def _to_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    max_bucket_rows: int = 4096,
) -> DataFrame:
    """Group `documents` (`doc_id`, `text`) into connected components of fingerprints within `max_distance` bits.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. `max_bucket_rows` limits the work
    per task and does not affect the result.

    Returns one row per input row: `doc_id`, the `fingerprint` as 16 hex digits, and `component_id`, the smallest
    `doc_id` in its group.

    A text with fewer than `shingle_size` words is a single shingle, and a bit set in exactly half of the hashes is 0.
    Null and blank texts have fingerprint zero and are matched like any other. Long texts are not truncated, and
    duplicate rows are preserved. `component_id` is null only if every `doc_id` in the group is null. Empty input
    produces empty output. Other columns are ignored.
    """
    enable_skew_splitting(documents.sparkSession)

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [
                fingerprint(text, shingle_size)
                for text in get_text_bytes(batch).to_pylist()
            ],
        ]

    hashed_docs = materialize(
        map_batches(
            select_id_and_text(documents), fingerprint_batch, "doc_id long, print long"
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_fingerprint_edges(fingerprints, max_distance, max_bucket_rows)
    components = connected_components(
        materialize(
            edges.select(_to_hex("src").alias("src"), _to_hex("dst").alias("dst"))
        )
    )
    members = materialize(
        fingerprints.join(components, _to_hex("print") == F.col("node")).drop("node")
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    labels = salted_join(
        members.drop("first_id"), min_ids, "component", spread_by="print"
    )
    groups = fingerprints.join(labels, "print", "left").selectExpr(
        "print", "least(group_id, first_id) AS component_id"
    )
    grouped = salted_join(hashed_docs, groups, "print", spread_by="doc_id")
    return grouped.select(
        "doc_id", _to_hex("print").alias("fingerprint"), "component_id"
    )
