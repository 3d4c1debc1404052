"""Pack token ids into fixed-length rows using best-fit decreasing (Ding et al., 2024).

A document is split only if it is longer than a row, and is never truncated. Documents are hash-partitioned into
packs of a few megabytes, which also randomizes their order. Each pack is tokenized and packed in a single task
and fills hundreds of rows, enough to keep padding below one percent.
"""

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainfeed.llm.batches import ddl_to_arrow_schema, split_batches, get_text_bytes
from drainfeed.llm.frames import select_id_and_text
from drainfeed.llm.outputs import write_once
from drainfeed.sources.folders import Folder, materialize
from drainfeed.sources.tables import compute_content_digest

DEFAULT_RANK_FILENAME = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows its stack on a run of about a million characters. Words over this many bytes
# are pre-tokenized in Python with the same pattern instead. BPE is applied to each whole run either way.
_MAX_REGEX_INPUT_LENGTH = 1 << 19

OUTPUT_SCHEMA = (
    "pack long, sequence int, token_count int, id_type string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)

# Larger batches benefit more from word deduplication but use more memory.
_ENCODE_BATCH_SIZE = 1 << 22

# A document is hot if its copies total more than one pack and more than 1 / _MAX_HOT_DOCUMENTS of the corpus.
_MAX_HOT_DOCUMENTS = 1 << 14

# Word delimiter within a single tokenizer call. It cannot occur in a word, because text is split before that space.
_WORD_BREAK = "| |"


class Segment(NamedTuple):
    """A contiguous slice of a document's `tokens`, starting at token index `offset`."""

    doc_id: int | None
    offset: int
    tokens: np.ndarray


def _find_word_boundaries(text: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return `text_offsets` plus byte offsets at which `SPLIT_PATTERN` is guaranteed to split `text`.

    The pattern always splits before a space that is adjacent to a visible ASCII character.
    """
    data = np.frombuffer(text, np.uint8)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Tokenizer:
    """Byte-level BPE tokenizer built from a rank file's contents. The end-of-document id is the highest rank + 1."""

    def __init__(self, rank_data: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_data.splitlines())
        }
        self.end_id = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        special = {_WORD_BREAK: self.end_id}
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self._ranks = ranks

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "runs", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def _ended_words(self, words: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield arrays of token ids for `words` in order, with `end_id` after each word."""
        for is_oversized, group in groupby(
            words, lambda word: len(word) > _MAX_REGEX_INPUT_LENGTH
        ):
            if not is_oversized:
                joined = _WORD_BREAK.encode().join([*group, b""])
                yield self.encoding.encode_to_numpy(
                    joined.decode("utf-8", "replace"), allowed_special="all"
                )
                continue
            for word in group:
                runs = regex.findall(SPLIT_PATTERN, word.decode("utf-8", "replace"))
                yield np.array(
                    [
                        *chain.from_iterable(map(self._unsplit.encode_ordinary, runs)),
                        self.end_id,
                    ],
                    np.uint32,
                )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        ids = np.concatenate(
            [
                np.uint32([self.end_id]),
                *self._ended_words(words.to_numpy(zero_copy_only=False)),
            ]
        )
        delimiter_indices = np.flatnonzero(ids == self.end_id)
        offsets = delimiter_indices - np.arange(len(delimiter_indices))
        return pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, delimiter_indices).astype(self.id_type)
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, followed by `end_id`. Each distinct word is encoded only once."""
        text = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = _find_word_boundaries(text, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(text)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        text_starts = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:-1])
        ]
        end_token = np.array([self.end_id], self.id_type)
        return [
            np.concatenate([text_ids, end_token])
            for text_ids in np.split(ids.values.to_numpy(), text_starts)
        ]


class RowCapacityTree:
    """Segment tree that indexes rows by remaining capacity. Each node stores the maximum capacity in its range."""

    def __init__(self, row_length: int):
        self._leaves = 1 << row_length.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows = defaultdict(list)

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            self._most[node] = self._most[2 * node + 1] or self._most[2 * node]

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for `length` and return it with its remaining capacity, or None if no row fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._update(capacity)
        return row, capacity


def best_fit_decreasing(lengths: Sequence[int], row_length: int) -> list[list[int]]:
    """Bin-pack `lengths` (each from 1 to `row_length`) by best-fit decreasing and return the indices in each row."""
    rows = defaultdict(list)
    open_rows = RowCapacityTree(row_length)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, capacity = open_rows.take_tightest(lengths[index]) or (
            len(rows),
            row_length,
        )
        rows[row].append(index)
        open_rows.add(row, capacity - lengths[index])
    return list(rows.values())


def _assign_packs(texts: DataFrame, pack_bytes: int) -> DataFrame:
    """Add `pack`, `draw` (the sort key within a pack) and `copies` (the number of input rows represented).

    Duplicate rows hash to the same pack. To avoid skew, hot documents are aggregated before the shuffle and salted.
    """
    texts = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    size = F.expr("coalesce(octet_length(text), 0) + 1L")
    sizes = materialize(texts.select("draw", size.alias("bytes")))
    total_bytes = sizes.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    split_bytes = max(pack_bytes, total_bytes // _MAX_HOT_DOCUMENTS)
    key_stats = sizes.groupBy("draw").agg(
        F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
    )
    hot_keys = [
        row.draw
        for row in key_stats.filter(f"copies > 1 AND bytes > {split_bytes}")
        .select("draw")
        .collect()
    ]
    salted = (
        texts.filter(F.col("draw").isin(hot_keys))
        .groupBy("doc_id", "text", "draw")
        .count()
        .withColumn(
            "parts", F.least("count", F.ceil(F.col("count") * size / split_bytes))
        )
        .withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
        .selectExpr(
            "doc_id",
            "text",
            "draw ^ part AS draw",
            "(count + part) div parts AS copies",
        )
    )
    combined = (
        texts.filter(~F.col("draw").isin(hot_keys))
        .withColumn("copies", F.lit(1))
        .unionByName(salted)
    )
    return combined.withColumn(
        "pack", F.pmod("draw", F.lit(total_bytes // pack_bytes + 1))
    )


def _segment_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, row_length: int
) -> Iterator[tuple[int, int, list[Segment]]]:
    """Tokenize the sorted `batches` and yield (pack, copy index, segments) for each copy of each document."""
    last_sort_key, copies_seen = None, 0
    for batch in split_batches(batches, _ENCODE_BATCH_SIZE):
        columns = [
            batch[name].to_pylist() for name in ("pack", "draw", "copies", "doc_id")
        ]
        for pack, sort_key, copies, doc_id, ids in zip(
            *columns, tokenizer.encode(get_text_bytes(batch).to_pylist())
        ):
            segments = [
                Segment(doc_id, i, ids[i : i + row_length])
                for i in range(0, len(ids), row_length)
            ]
            first_copy = copies_seen if sort_key == last_sort_key else 0
            last_sort_key = sort_key
            copies_seen = first_copy + copies
            for copy_index in range(first_copy, copies_seen):
                yield pack, copy_index, segments


def _group_segments(
    documents: Iterable[tuple[int, int, list[Segment]]], max_tokens: int
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield (pack, segments) groups to bin-pack together, buffering at most about `max_tokens` tokens.

    Copies of a document alternate between two groups. They have the same length, so they would otherwise share a row.
    """
    current_pack, groups, buffered_tokens = None, ([], []), 0
    for pack, copy_index, segments in documents:
        if pack != current_pack or buffered_tokens >= max_tokens:
            yield from ((current_pack, group) for group in groups if group)
            current_pack, groups, buffered_tokens = pack, ([], []), 0
        groups[copy_index % 2].extend(segments)
        buffered_tokens += sum(len(segment.tokens) for segment in segments)
    yield from ((current_pack, group) for group in groups if group)


def _build_packed_row(
    segments: Iterable[Segment], tokenizer: Tokenizer, row_length: int
) -> dict:
    doc_ids, offsets, tokens = zip(*segments)
    cu_seqlens = np.cumsum([0, *map(len, tokens)]).tolist()
    padding = np.full(row_length - cu_seqlens[-1], tokenizer.end_id, tokenizer.id_type)
    positions = [
        np.arange(len(segment_tokens), dtype=tokenizer.id_type)
        for segment_tokens in tokens
    ]
    return {
        "token_count": cu_seqlens[-1],
        "id_type": tokenizer.id_type.str,
        "input_ids": np.concatenate([*tokens, padding]).tobytes(),
        "position_ids": np.concatenate([*positions, np.zeros_like(padding)]).tobytes(),
        "cu_seqlens": cu_seqlens,
        "doc_ids": doc_ids,
        "doc_offsets": offsets,
    }


def default_rank_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILENAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILENAME)


def pack_tokens(
    documents: DataFrame,
    row_length: int = 2048,
    rank_file: str | None = None,
    pack_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`) and pack them into rows of `row_length` token ids.

    `rank_file` is a byte-level BPE vocabulary in tiktoken format, read only on the driver. Each pack contains about
    `pack_bytes` of text. The result does not depend on how the input is partitioned.

    Returns one row per training sequence, keyed by `pack` and `sequence`. `input_ids` and `position_ids` contain
    `row_length` values of NumPy dtype `id_type`. Positions reset at each segment, and everything after `token_count`
    is padding (the end-of-document id at position 0). `cu_seqlens` contains the cumulative segment lengths.
    `doc_ids` and `doc_offsets` give each segment's source document and its token offset in that document.

    Null and empty texts encode to a single end-of-document id. Long texts are split at multiples of `row_length`
    without truncation. Ties between segments of equal length are broken by document hash. Duplicate rows are
    preserved, and a document that occurs twice does not share a row with its copy. Rows with a null `doc_id` are
    kept. Empty input produces empty output. Other columns are ignored.
    """
    if not 0 < row_length <= 1 << 16:
        raise ValueError("row_length must be from 1 to 65,536")
    rank_data = Path(rank_file or default_rank_file()).read_bytes()
    schema = ddl_to_arrow_schema(OUTPUT_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(rank_data)
        row_counts = defaultdict(int)
        for pack, segments in _group_segments(
            _segment_documents(batches, tokenizer, row_length), pack_bytes
        ):
            layout = best_fit_decreasing(
                [len(segment.tokens) for segment in segments], row_length
            )
            rows = [
                {
                    "pack": pack,
                    "sequence": seq_id,
                    **_build_packed_row(
                        (segments[i] for i in row), tokenizer, row_length
                    ),
                }
                for seq_id, row in enumerate(layout, row_counts[pack])
            ]
            row_counts[pack] += len(rows)
            yield pa.RecordBatch.from_pylist(rows, schema)
            # Python workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
            pa.default_memory_pool().release_unused()

    assigned = _assign_packs(select_id_and_text(documents), pack_bytes)
    return (
        assigned.repartition("pack")
        .sortWithinPartitions("pack", "draw")
        .mapInArrow(pack_partition, OUTPUT_SCHEMA)
    )


def vocabulary_digest(rank_file: str | None = None) -> str:
    return hashlib.sha256(
        Path(rank_file or default_rank_file()).read_bytes()
    ).hexdigest()


def write_packed(
    documents: DataFrame,
    path: str,
    row_length: int = 2048,
    rank_file: str | None = None,
    version: object = None,
) -> DataFrame:
    """Pack `documents` with `pack_tokens`, write the result to a new or empty Parquet folder, and read it back.

    Existing output is reused if it was written from the same documents and parameters; any other content raises
    `OutputConflictError`. This check costs an extra scan of the documents unless `version` identifies their contents.
    """
    inputs = (
        version or compute_content_digest(select_id_and_text(documents)),
        row_length,
        vocabulary_digest(rank_file),
    )
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    folder = Folder(documents.sparkSession, path)
    return write_once(
        folder,
        fingerprint,
        lambda: pack_tokens(documents, row_length, rank_file),
        compression="zstd",
    )


def as_matrix(table: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode `input_ids` or `position_ids` of a non-empty packed table into a matrix with one row per sequence."""
    return np.frombuffer(
        b"".join(table[column].to_pylist()), table["id_type"][0].as_py()
    ).reshape(table.num_rows, -1)
