"""Exact top-k search with integer BM25, scoring documents in groups that match the same query terms.

Each task indexes its own documents in segments, so no text or posting is shuffled. For each query item and segment,
the bitmaps of the query terms are transposed into one bitmask per document, and documents are grouped by mask. A
group's score upper bound is the sum of its terms' maximum scores in the segment. Groups are scored in descending
order of upper bound until the next group cannot displace the item's k-th best result. Documents that match only the
lowest-impact terms are pruned up front using the union of the other terms' bitmaps.

Segments are searched in waves of increasing size, each using the k-th best scores from earlier waves as thresholds,
so task output barely grows with the corpus. Items are sent to the tasks in blocks of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.llm.batches import (
    BATCH_BYTES,
    ddl_to_arrow_schema,
    slices_by_weight,
    get_text_bytes,
)
from drainfeed.llm.frames import select_id_and_text
from drainfeed.operators.keyed import union_all
from drainfeed.sources.folders import frees_scratch, materialize
from drainfeed.sources.tables import create_empty_df

OUTPUT_COLUMNS = {
    "item_id": "bigint",
    "rank": "int",
    "doc_id": "bigint",
    "score": "bigint",
}

# Postings are sorted by term, then by document position in the segment. `holders` is each term's document frequency.
_SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<int>, holders array<int>, places binary, counts binary"
_HIT_SCHEMA = "item int, item_id long, doc_id long, score long"

# Lowercases ASCII letters and maps delimiters (all non-alphanumeric ASCII bytes) to 0.
_CASE_FOLDING_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower()) * chr(code).isalnum()
    for code in range(256)
)

# A segment is flushed once it reaches `_SEGMENT_POSTINGS` postings. Counting each text as at least `_LEAST_WEIGHT`
# bytes when slicing batches keeps a segment below 2^16 documents.
_SEGMENT_POSTINGS = 1 << 22
_MAX_SEGMENT_DOCUMENTS = 1 << 14
_LEAST_WEIGHT = BATCH_BYTES >> 14

# Number of terms per mask. The remaining bits of the 64-bit value hold the document's current group ID.
_MASK_BITS = 48

# Number of index partitions searched in the first wave, and the growth factor for each later wave.
_FIRST_WAVE, _WAVE_GROWTH = 8, 32

_LOOKUP_BATCH_SIZE = 1 << 20


class BM25Params(NamedTuple):
    """BM25 parameters: `saturation` is k1 in tenths, and `length_share` is b (length normalization) in percent."""

    saturation: int = 20
    length_share: int = 50


class CorpusStatistics(NamedTuple):
    """The number of `documents` with at least one term, the total token count (`terms`) and per-term IDF `weights`."""

    documents: int
    terms: int
    weights: np.ndarray


def split_terms(rows: pa.RecordBatch | pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return a flat array of tokens and the token count of each text."""
    texts = get_text_bytes(rows).to_pylist()
    normalized = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_CASE_FOLDING_TABLE), np.uint8
    )
    in_token = normalized > 0
    edges = np.flatnonzero(in_token[1:] != in_token[:-1])
    offsets = np.append(0, np.cumsum(edges[1::2] - edges[::2]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized[in_token])]
    text_bounds = np.searchsorted(
        edges[::2], np.cumsum([0, *[len(text) + 1 for text in texts]])
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), np.diff(
        text_bounds
    )


def _build_segment_row(
    doc_ids: list,
    lengths: list,
    postings: list[np.ndarray],
    term_freqs: list[np.ndarray],
) -> list[list]:
    postings, term_freqs = np.concatenate(postings), np.concatenate(term_freqs)
    order = np.argsort(postings, kind="stable")
    terms, doc_freqs = (
        values.astype(np.int32)
        for values in np.unique(postings >> 16, return_counts=True)
    )
    doc_indices = postings[order].astype("<u2").tobytes()
    term_freqs = term_freqs[order].astype("<u4").tobytes()
    return [[doc_ids], [lengths], [terms], [doc_freqs], [doc_indices], [term_freqs]]


def _build_inverted_index(
    texts: DataFrame, vocabulary: pa.Array, segment_documents: int
) -> DataFrame:
    """Index the `vocabulary` terms in `texts`, returning one `_SEGMENT_SCHEMA` row per segment plus its `wave`."""
    schema = ddl_to_arrow_schema(_SEGMENT_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids = []
        lengths = []
        postings = []
        term_freqs = []
        for batch in batches:
            weights = np.maximum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _LEAST_WEIGHT
            )
            for chunk in slices_by_weight(weights, BATCH_BYTES):
                tokens, token_counts = split_terms(batch[chunk])
                term_ids = (
                    pc.index_in(tokens, vocabulary)
                    .fill_null(-1)
                    .to_numpy()
                    .astype(np.int64)
                )
                doc_indices = np.repeat(
                    np.arange(len(token_counts)) + len(doc_ids), token_counts
                )
                new_postings, new_freqs = np.unique(
                    (term_ids << 16 | doc_indices)[term_ids >= 0], return_counts=True
                )
                doc_ids = doc_ids + batch["doc_id"][chunk].to_pylist()
                lengths = lengths + token_counts.tolist()
                postings.append(new_postings)
                term_freqs.append(new_freqs)
                if (
                    len(doc_ids) >= segment_documents
                    or sum(map(len, postings)) >= _SEGMENT_POSTINGS
                ):
                    yield pa.record_batch(
                        _build_segment_row(doc_ids, lengths, postings, term_freqs),
                        schema=schema,
                    )
                    doc_ids = []
                    lengths = []
                    postings = []
                    term_freqs = []
        if doc_ids:
            yield pa.record_batch(
                _build_segment_row(doc_ids, lengths, postings, term_freqs),
                schema=schema,
            )

    wave = F.ceil(
        F.log(float(_WAVE_GROWTH), F.floor(F.spark_partition_id() / _FIRST_WAVE) + 1)
    )
    return texts.mapInArrow(index_partition, _SEGMENT_SCHEMA).withColumn("wave", wave)


def _compute_corpus_statistics(
    index_df: DataFrame, vocabulary_size: int
) -> tuple[CorpusStatistics, list[int]]:
    """Return the `CorpusStatistics` of the index and its distinct wave numbers in ascending order."""
    num_documents, total_tokens, waves = index_df.selectExpr(
        "coalesce(sum(size(array_remove(lengths, 0L))), 0)",
        "coalesce(sum(aggregate(lengths, 0L, (total, length) -> total + length)), 0)",
        "sort_array(collect_set(wave))",
    ).first()
    totals = (
        index_df.selectExpr("inline(arrays_zip(terms, holders))")
        .groupBy("terms")
        .agg(F.sum("holders"))
        .toArrow()
    )
    term_ids, doc_freqs = (column.to_numpy() for column in totals.columns)
    weights = np.zeros(vocabulary_size, np.int64)
    weights[term_ids] = [
        math.floor(1000 * math.log((2 * num_documents + 2) / (2 * freq + 1)))
        for freq in doc_freqs
    ]
    return CorpusStatistics(num_documents, total_tokens, weights), waves


class TopKAccumulator:
    """Tracks an item's top `k` documents among those that outrank the `(score, doc_id)` threshold stored in `bar`."""

    def __init__(self, k: int, threshold: tuple[int, int] | None = None):
        self.k = k
        self.bar = threshold or (0, np.iinfo(np.int64).min)
        self.scores = self.doc_ids = np.zeros(0, np.int64)

    @property
    def least_score(self) -> int:
        return max(self.bar[0], 1)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        qualifies = (scores > self.bar[0]) | (
            (scores == self.bar[0]) & (doc_ids < self.bar[1])
        )
        scores = np.append(self.scores, scores[qualifies])
        doc_ids = np.append(self.doc_ids, doc_ids[qualifies])
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]
        if len(order) == self.k:
            self.bar = self.scores[-1], self.doc_ids[-1]


class IndexSegment:
    """A searchable in-memory segment, loaded from one row of the inverted index."""

    def __init__(self, row: dict, statistics: CorpusStatistics, scoring: BM25Params):
        self.doc_ids = np.array([doc_id or 0 for doc_id in row["doc_ids"]], np.int64)
        self._has_id = np.packbits([doc_id is not None for doc_id in row["doc_ids"]])
        terms = np.array(row["terms"], np.int64)
        doc_freqs = np.array(row["holders"], np.int64)
        self._places = np.frombuffer(row["places"], "<u2")
        self._postings = np.repeat(terms << 16, doc_freqs) | self._places

        # Use Python integers so that document length times document count cannot overflow.
        b = scoring.length_share
        num_documents = statistics.documents
        total_tokens = max(statistics.terms, 1)
        norms = np.array(
            [
                100 - b + b * length * num_documents // total_tokens
                for length in row["lengths"]
            ]
        )
        term_freqs = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        saturated_tf = (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + scoring.saturation * norms[self._places])
        )
        self._impacts = np.repeat(statistics.weights[terms], doc_freqs) * saturated_tf
        self._ceilings = np.zeros_like(statistics.weights)
        self._ceilings[terms] = np.maximum.reduceat(
            self._impacts, np.cumsum(doc_freqs) - doc_freqs
        )
        self.bitmap = _make_bitmap_lookup(self._postings, len(self.doc_ids))

    def mask_groups(
        self, terms: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group documents by matched `terms`, returning each document's group and each group's score upper bound."""
        groups = np.zeros(len(doc_indices), np.int64)
        upper_bounds = np.zeros(1, np.int64)
        for start in range(0, len(terms), _MASK_BITS):
            chunk = terms[start : start + _MASK_BITS]
            present = np.unpackbits(
                np.stack([self.bitmap(term) for term in chunk.tolist()]), axis=1
            )[:, doc_indices]
            bits = np.arange(len(chunk))
            masks, groups = np.unique(
                groups << _MASK_BITS | (1 << bits) @ present, return_inverse=True
            )
            upper_bounds = (
                upper_bounds[masks >> _MASK_BITS]
                + (masks[:, None] >> bits & 1) @ self._ceilings[chunk]
            )
        return groups, upper_bounds

    def scores(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        posting_keys = terms[:, None] << 16 | doc_indices
        positions = np.searchsorted(self._postings[:-1], posting_keys)
        return np.where(
            self._postings[positions] == posting_keys, self._impacts[positions], 0
        ).sum(axis=0)

    def search(self, terms: np.ndarray, best: TopKAccumulator) -> None:
        """Score every document that could enter the top k and update `best`."""
        terms = terms[self._ceilings[terms] > 0]
        terms = terms[np.argsort(self._ceilings[terms])]
        essential_terms = terms[np.cumsum(self._ceilings[terms]) >= best.least_score]
        if not len(essential_terms):
            return
        candidate_bitmap = (
            reduce(np.bitwise_or, map(self.bitmap, essential_terms.tolist()))
            & self._has_id
        )
        doc_indices = np.flatnonzero(np.unpackbits(candidate_bitmap))
        groups, upper_bounds = self.mask_groups(terms, doc_indices)
        candidates = np.flatnonzero(upper_bounds[groups] >= best.least_score)
        queue = candidates[
            np.lexsort((groups[candidates], -upper_bounds[groups[candidates]]))
        ]
        batch_size = best.k
        while len(queue):
            batch_size = min(2 * batch_size, _LOOKUP_BATCH_SIZE // len(terms) + 1)
            batch_indices = np.sort(doc_indices[queue[:batch_size]])
            best.offer(self.scores(terms, batch_indices), self.doc_ids[batch_indices])
            queue = queue[batch_size:][
                upper_bounds[groups[queue[batch_size:]]] >= best.least_score
            ]


def _make_bitmap_lookup(
    postings: np.ndarray, documents: int
) -> Callable[[int], np.ndarray]:
    """Return a function that maps a term to its packed document bitmap, caching at most 32 MB of bitmaps."""

    @lru_cache(maxsize=1 << 13)
    def get_bitmap(term: int) -> np.ndarray:
        start, end = postings.searchsorted([term << 16, term + 1 << 16])
        present = np.zeros(documents, bool)
        present[postings[start:end] & 0xFFFF] = True
        return np.packbits(present)

    return get_bitmap


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct `items` into blocks of at most `block_bytes`, excluding each block's longest text."""
    items, size, num_blocks = (
        items.distinct(),
        F.expr("coalesce(octet_length(text), 0) + 64"),
        1,
    )
    while True:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        max_bytes = (
            items.groupBy(block)
            .agg((F.sum(size) - F.max(size)).alias("bytes"))
            .agg(F.max("bytes"))
            .first()[0]
        )
        if (max_bytes or 0) <= block_bytes:
            return filter(
                len,
                (
                    items.filter(block == block_id).toArrow()
                    for block_id in range(num_blocks)
                ),
            )
        num_blocks = math.ceil(1.2 * num_blocks * max_bytes / block_bytes)


@frees_scratch
def _search_block(
    texts: DataFrame,
    items: pa.Table,
    k: int,
    scoring: BM25Params,
    segment_documents: int,
) -> DataFrame:
    tokens, lengths = split_terms(items)
    encoded = tokens.dictionary_encode()
    item_ids = items["item_id"].combine_chunks()
    item_terms = list(
        map(
            np.unique,
            np.split(
                encoded.indices.to_numpy().astype(np.int64), np.cumsum(lengths)[:-1]
            ),
        )
    )
    index_df = materialize(
        _build_inverted_index(texts, encoded.dictionary, segment_documents)
    )
    statistics, waves = _compute_corpus_statistics(index_df, len(encoded.dictionary))
    schema = ddl_to_arrow_schema(_HIT_SCHEMA)

    def search_segments(
        segments_df: DataFrame, thresholds: dict[int, tuple[int, int]]
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = [
                TopKAccumulator(k, thresholds.get(item))
                for item in range(len(item_terms))
            ]
            for row in (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                segment = IndexSegment(row, statistics, scoring)
                for terms, best in zip(item_terms, top_k):
                    segment.search(terms, best)
            item_indices = np.repeat(
                np.arange(len(top_k), dtype=np.int32),
                [len(best.scores) for best in top_k],
            )
            doc_ids, scores = map(
                np.concatenate, zip(*[(best.doc_ids, best.scores) for best in top_k])
            )
            yield pa.record_batch(
                [item_indices, item_ids.take(item_indices), doc_ids, scores],
                schema=schema,
            )

        return segments_df.mapInArrow(search_partition, _HIT_SCHEMA)

    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    )
    ranked_df = create_empty_df(texts.sparkSession, {"item": "int"} | OUTPUT_COLUMNS)
    for wave in waves:
        thresholds = {
            row.item: (row.score, row.doc_id)
            for row in ranked_df.filter(F.col("rank") == k).collect()
        }
        candidates_df = union_all(
            [
                ranked_df,
                search_segments(index_df.filter(F.col("wave") == wave), thresholds),
            ]
        )
        ranked_df = materialize(
            candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        )
    return ranked_df.select(*OUTPUT_COLUMNS)


def bm25_search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    scoring: BM25Params = BM25Params(),
    block_bytes: int = 1 << 22,
    segment_documents: int = 8192,
) -> DataFrame:
    """Return the top `k` `documents` (`doc_id`, `text`) with a positive score for each of `items` (`item_id`, `text`).

    Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Let N be the number of
    documents with at least one term and L the total token count. A term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). With term frequency tf in a document of length n, it contributes its weight
    times 10^9 tf div (1000 tf + saturation m), where m is 100 - length_share + length_share n N div L. Each distinct
    term of an item counts once. Scores are integers, so they do not depend on summation order.

    Returns `item_id`, a 1-based `rank`, `doc_id` and `score`, with ties broken by ascending `doc_id`. The documents
    are scanned once per `block_bytes` of items. Neither `block_bytes` nor `segment_documents` affects the result.

    Null and empty texts have no terms, and long texts are not truncated. Duplicate documents are counted and ranked
    separately. A document with a null `doc_id` counts towards N, L and df but is never returned. Items are
    deduplicated, different texts with the same `item_id` are ranked separately, and a null `item_id` is preserved.
    Empty input produces no rows. Other columns are ignored.
    """
    if k < 1 or not 0 < segment_documents <= _MAX_SEGMENT_DOCUMENTS:
        raise ValueError(
            f"k must be at least 1, and segment_documents from 1 to {_MAX_SEGMENT_DOCUMENTS}"
        )
    texts, items = select_id_and_text(documents), items.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    )
    results = [
        _search_block(texts, block, k, scoring, segment_documents)
        for block in _iter_item_blocks(items, block_bytes)
    ]
    return union_all(
        [create_empty_df(documents.sparkSession, OUTPUT_COLUMNS), *results]
    )
