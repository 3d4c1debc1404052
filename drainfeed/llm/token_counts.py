"""Exact token counts for texts of any length, using overlap resynchronisation.

Long texts are split into chunks and distributed across tasks. An encoding that starts at a split point may differ
from the full-text encoding at first, but soon converges with it. Each chunk is therefore encoded with offsets and
an overlap into the next chunk. The overlap is also encoded on its own, as the start of the next chunk, and the two
encodings are spliced at a stable common boundary, after which they are identical to the end of the text. A chunk's
`share` is the difference in token count up to that boundary, and the shares sum to the text's total count.

A boundary is stable if no token merge can cross it and whole words separate it from the end of the overlap, so
later text cannot move it. If an overlap has no stable boundary (e.g. inside a very long word), adjacent failed
chunks are merged and retried with a wider overlap. An overlap that reaches the end of the text needs no boundary.
"""

import math
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drainfeed.llm.batches import map_batches, get_text_bytes
from drainfeed.llm.encoders import ENCODERS_BY_EXTENSION, Encoder, Tokens
from drainfeed.llm.frames import select_id_and_text, task_count
from drainfeed.operators.keyed import union_all
from drainfeed.sources.folders import frees_scratch, materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# A split can change the tokens of the word it falls in and, via a combining mark or a lookahead, the previous word.
_UNSTABLE_TAIL_WORDS = 2

_OVERLAP_GROWTH_FACTOR = 16

_TEXT_KEY = ["text_id", "doc_id", "n_bytes"]


def _find_stable_boundaries(
    tokens: Tokens, min_offset: int, max_offset: int
) -> np.ndarray:
    """Return the indices of word-initial tokens between two character offsets, excluding the unstable tail."""
    stable_indices = np.flatnonzero(tokens.is_boundary & (tokens.starts <= max_offset))[
        :-_UNSTABLE_TAIL_WORDS
    ]
    return stable_indices[tokens.starts[stable_indices] >= min_offset]


def count_chunk_tokens(
    encoder: Encoder, text: str, split_at: int, is_whole: bool
) -> int | None:
    """Return the text's token count minus that of its suffix from `split_at`, or None if more text is needed.

    Unless `is_whole` is set, `text` is only a prefix, and the two encodings must match between two stable boundaries.
    """
    left, right = encoder.tokens(text), encoder.tokens(text[split_at:])
    if is_whole:
        return len(left.ids) - len(right.ids)
    right = right._replace(starts=right.starts + split_at)
    left_bounds, right_bounds = (
        _find_stable_boundaries(
            tokens, split_at + encoder.reach, len(text) - encoder.reach
        )
        for tokens in (left, right)
    )
    _, left_matches, right_matches = np.intersect1d(
        left.starts[left_bounds], right.starts[right_bounds], return_indices=True
    )
    common_bounds = list(
        zip(left_bounds[left_matches].tolist(), right_bounds[right_matches].tolist())
    )
    for (left_start, right_start), (left_end, right_end) in zip(
        common_bounds, common_bounds[1:]
    ):
        if np.array_equal(
            left.ids[left_start:left_end], right.ids[right_start:right_end]
        ):
            return left_end - right_end
    return None


def _broadcast_encoder(spark: SparkSession, path: Path) -> Callable[[], Encoder]:
    if path.suffix not in ENCODERS_BY_EXTENSION:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(ENCODERS_BY_EXTENSION)}, unlike {path}"
        )
    # Workers cache broadcast values across tasks, so the encoder and its word cache are reused.
    build_encoder = ENCODERS_BY_EXTENSION[path.suffix]
    broadcast = spark.sparkContext.broadcast({"file": path.read_bytes()})
    return lambda: broadcast.value.get("encoder") or broadcast.value.setdefault(
        "encoder", build_encoder(broadcast.value["file"])
    )


def _count_or_split(
    texts: DataFrame, get_encoder: Callable[[], Encoder], chunk: int, overlap: int
) -> DataFrame:
    """Compute `n_tokens` for texts that fit in one chunk, and split longer texts into one row per overlapping `piece`."""

    def process_batch(batch: pa.RecordBatch) -> list:
        text_bytes, piece_rows = get_text_bytes(batch), []
        byte_lengths = pc.binary_length(text_bytes).to_numpy()
        for idx in np.flatnonzero(byte_lengths > chunk).tolist():
            if len(text := text_bytes[idx].as_py().decode("utf-8", "replace")) > chunk:
                for start in range(0, len(text), chunk):
                    piece_rows.append(
                        (
                            idx,
                            None,
                            len(text),
                            start // chunk,
                            text[start : start + chunk + overlap],
                        )
                    )
        short_indices = np.setdiff1d(
            np.arange(len(batch)), [idx for idx, *_ in piece_rows]
        )
        counts = get_encoder().counts(batch["text"].take(short_indices).fill_null(""))
        count_rows = [
            (idx, count, None, None, None)
            for idx, count in zip(short_indices.tolist(), counts.tolist())
        ]
        row_indices, *values = map(list, zip(*count_rows, *piece_rows))
        return [
            batch["text_id"].take(row_indices),
            batch["doc_id"].take(row_indices),
            byte_lengths[row_indices],
            *values,
        ]

    schema = "text_id long, doc_id long, n_bytes long, n_tokens long, characters long, piece long, text string"
    return map_batches(
        texts.withColumn("text_id", F.monotonically_increasing_id()),
        process_batch,
        schema,
    )


def _compute_chunk_counts(
    chunks: DataFrame, get_encoder: Callable[[], Encoder], chunk: int, overlap: int
) -> DataFrame:
    """Compute the token `share` of each chunk (pieces `first` to `last`), or null if splicing fails."""

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = []
        for row in batch.to_pylist():
            start = row["first"] * chunk
            split_at = (row["last"] + 1 - row["first"]) * chunk
            text = row["text"][: split_at + overlap]
            counts.append(
                count_chunk_tokens(
                    get_encoder(),
                    text,
                    split_at,
                    is_whole=start + len(text) == row["characters"],
                )
            )
        return [*[batch[name] for name in (*_TEXT_KEY, "first", "last")], counts]

    return map_batches(
        chunks,
        count_batch,
        "text_id long, doc_id long, n_bytes long, first long, last long, share long",
    )


def _repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition across all tasks. AQE sizes partitions by bytes and would give this CPU-heavy work to too few."""
    return chunks.repartition(task_count(chunks), "text_id", "first")


def _widen_failed_chunks(
    failed_chunks: DataFrame, pieces: DataFrame, chunk: int, overlap: int
) -> DataFrame:
    """Merge each run of adjacent failed chunks and append enough pieces to cover `overlap` more characters."""
    text_window = Window.partitionBy("text_id").orderBy("first")
    is_adjacent = F.lag("last").over(text_window).eqNullSafe(F.col("first") - 1)
    runs = failed_chunks.withColumn(
        "run", F.count_if(~is_adjacent).over(text_window)
    ).groupBy("text_id", "run")
    runs = runs.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    required_pieces = runs.withColumn(
        "piece",
        F.explode(F.sequence("first", F.col("last") + math.ceil(overlap / chunk))),
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("piece", F.left("text", F.lit(chunk)).alias("own")))
    )
    chunks = _repartition_chunks(
        required_pieces.join(pieces, ["text_id", "piece"])
    ).groupBy(*_TEXT_KEY, "characters", "first", "last")
    return chunks.agg(F.array_join(sorted_pieces["own"], "").alias("text"))


def default_tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@frees_scratch
def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    chunk: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Count the tokens in the full text of each row of `documents` (`doc_id`, `text`).

    `tokenizer_file` is a `tokenizers` `.json`, a SentencePiece `.model` or a `.tiktoken` rank file, as used for
    packing; it is read only on the driver. No BOS or EOS token is added, nothing is truncated or padded, and special
    token strings in the text are handled as the tokenizer library handles them. `chunk` and `overlap` are sizes in
    characters and do not affect the counts.

    Returns one row per input row: `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_chunks` (the number of chunks spliced).

    Null and empty texts have zero bytes and zero tokens. Invalid UTF-8 is tokenized as U+FFFD. A task encodes at
    most one chunk plus its overlap at a time, unless a single word is longer. Duplicate rows get equal counts, and a
    null `doc_id` is preserved. Empty input produces empty output. Other columns are ignored.
    """
    if chunk < 1 or overlap < 1:
        raise ValueError("chunk and overlap must be at least 1")
    get_encoder = _broadcast_encoder(
        documents.sparkSession, Path(tokenizer_file or default_tokenizer_file())
    )
    scanned = materialize(
        _count_or_split(select_id_and_text(documents), get_encoder, chunk, overlap)
    )
    pieces = scanned.filter("piece IS NOT NULL").drop("n_tokens")
    chunks = _repartition_chunks(
        pieces.selectExpr("*", "piece AS first", "piece AS last")
    )
    resolved_counts = []
    while True:
        chunk_counts = materialize(
            _compute_chunk_counts(chunks, get_encoder, chunk, overlap)
        )
        resolved_counts.append(chunk_counts.filter("share IS NOT NULL"))
        if (failed_chunks := chunk_counts.filter("share IS NULL")).isEmpty():
            break
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunks = _widen_failed_chunks(failed_chunks, pieces, chunk, overlap)
    long_text_counts = (
        union_all(resolved_counts)
        .groupBy(_TEXT_KEY)
        .agg(F.sum("share").alias("n_tokens"), F.count("*").alias("n_chunks"))
    )
    short_text_counts = scanned.filter("piece IS NULL").selectExpr(
        *_TEXT_KEY, "n_tokens", "1L AS n_chunks"
    )
    return short_text_counts.unionByName(long_text_counts).drop("text_id")
