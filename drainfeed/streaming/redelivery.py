"""Exact deduplication of a stream by a numeric id, with one bitmap of state per id range.

Rows can arrive arbitrarily late, so state can never be evicted. Ids are sequential, though, so ranges are dense: a full
range is one state row of a few dozen bytes, whereas Spark's built-in deduplication would keep one row per id.
"""

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of low bits that give an id's offset within its range. The checkpointed state depends on this value.
RANGE_BITS = 14


class _BitmapDeduplicator(StatefulProcessor):
    """Emits the rows of one id range whose offset (`place`) is not yet set in the range's compressed bitmap."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._bitmap = handle.getValueState("seen", "bitmap binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        state, is_changed = self._bitmap.get(), False
        packed = zlib.decompress(state[0]) if state else bytes(1 << RANGE_BITS - 3)
        seen = np.unpackbits(np.frombuffer(packed, np.uint8))
        for chunk in rows:
            offsets, first_indices = np.unique(
                chunk["place"].to_numpy(), return_index=True
            )
            new_indices = first_indices[seen[offsets] == 0]
            seen[offsets] = 1
            if len(new_indices):
                is_changed = True
                yield chunk.iloc[new_indices]
        if is_changed:
            self._bitmap.update((zlib.compress(np.packbits(seen).tobytes()),))

    def close(self) -> None:
        pass


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate the stream by `id_col`, a non-null bigint column. State is kept in RocksDB.

    Stateful operators have no map-side combine, so a heavily redelivered row would overload one task. Duplicates
    within each Arrow batch are therefore dropped before the shuffle. Values are serialized as binary strings, because
    pandas loses precision on large integers in columns with nulls and its timestamps span only a few centuries.
    """

    def drop_batch_duplicates(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield batch.take(
                np.unique(batch.column(id_col).to_numpy(), return_index=True)[1]
            )

    encoded_df = stream.mapInArrow(drop_batch_duplicates, stream.schema).select(
        F.shiftright(id_col, RANGE_BITS).alias("range"),
        F.col(id_col).bitwiseAND((1 << RANGE_BITS) - 1).alias("place"),
        *[
            F.col(name).cast("string").cast("binary").alias(f"value_{i}")
            for i, name in enumerate(stream.columns)
        ],
    )
    deduplicated_df = encoded_df.groupBy("range").transformWithStateInPandas(
        _BitmapDeduplicator(), encoded_df.schema, "Append", "None"
    )
    return deduplicated_df.select(
        *[
            F.col(f"value_{i}").cast("string").cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(stream.dtypes)
        ]
    )
