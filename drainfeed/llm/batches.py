"""Vectorized text processing on Arrow batches within a task, avoiding one Python object per word."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time. Documents are never split, so a batch may exceed this by one document.
BATCH_BYTES = 1 << 21

# Newlines of padding between texts, so that looking this far ahead or behind never reaches another text.
MARGIN = 4

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `weights` into consecutive slices, each summing to less than `limit` excluding its last element."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def get_text_bytes(batch: pa.RecordBatch) -> pa.Array:
    """Return the `text` column as UTF-8 bytes, replacing nulls with empty values."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"")


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], output_ddl: str
) -> DataFrame:
    """Apply `batch_fn` to Arrow batches of `df`, bounded by the size of their `text` column.

    `batch_fn` returns one array per column in `output_ddl`, or an empty sequence to emit no rows.
    """
    schema = ddl_to_arrow_schema(output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if columns := batch_fn(batch):
                yield pa.record_batch(
                    [pa.array(v, dtype) for v, dtype in zip(columns, schema.types)],
                    schema=schema,
                )

    return df.mapInArrow(process_partition, output_ddl)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash for each span of `symbols`."""
    size = len(symbols)
    powers = np.cumprod(np.full(size, _HASH_MULTIPLIER, np.uint64))
    prefix_hashes = np.zeros(size + 1, np.uint64)
    np.cumsum(symbols * powers, out=prefix_hashes[1:])
    aligned_hashes = (prefix_hashes[ends] - prefix_hashes[starts]) * powers[
        size - 1 - starts
    ]
    return splitmix64(aligned_hashes * np.uint64(pow(_HASH_MULTIPLIER, -size, 1 << 64)))


def hash_ngrams(
    words: np.ndarray, text_indices: np.ndarray, n: int, skip: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram of `words` that lies within a single text.

    `skip` words are skipped before the last word of each n-gram. The gap does not affect the hash.
    """
    offsets = [*range(n - 1), n - 1 + skip]
    num_windows = max(0, len(words) - offsets[-1])
    hashes = words[:num_windows]
    for offset in offsets[1:]:
        hashes = splitmix64(hashes) ^ words[offset : offset + num_windows]
    starts = np.flatnonzero(text_indices[:num_windows] == text_indices[offsets[-1] :])
    return starts, hashes[starts]


class Texts:
    """A batch of texts concatenated into one code point array, with `MARGIN` newlines around each text."""

    def __init__(self, strings: Sequence[str]):
        self.strings = strings
        self.codes = np.frombuffer(
            ("\n" * MARGIN).join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.ends = np.cumsum(self.lengths + MARGIN)
        self.starts = self.ends - self.lengths
        self._characters = [
            *range(128),
            *np.unique(self.codes[self.codes > 127]).tolist(),
        ]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Texts":
        return cls(
            [
                text.decode("utf-8", "replace")
                for text in get_text_bytes(batch).to_pylist()
            ]
        )

    def mapped(self, char_fn: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through a lookup table, calling `char_fn` once per distinct character."""
        lookup_table = np.zeros(self._characters[-1] + 1, dtype)
        lookup_table[self._characters] = [
            char_fn(chr(code)) for code in self._characters
        ]
        return lookup_table.take(self.codes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing or last preceding each position. `positions` must be ascending."""
        counts = np.diff(
            np.searchsorted(positions, self.starts[1:]),
            prepend=0,
            append=len(positions),
        )
        return np.repeat(np.arange(len(counts)), counts)

    def totals(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries of `text_indices` per text, or sum their `weights` if given."""
        return np.bincount(text_indices, weights, len(self.strings))


def find_token_spans(
    word_mask: np.ndarray, single_char_mask: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets. A token is a run in `word_mask` or one character in `single_char_mask`."""
    padded = np.pad(word_mask, 1)
    return (
        np.flatnonzero(word_mask & ~padded[:-2] | single_char_mask),
        np.flatnonzero(word_mask & ~padded[2:] | single_char_mask) + 1,
    )


def lower_code(character: str) -> int:
    return ord(character.lower()[0])
