"""Precomputed lookup tables, partitioned so that each micro-batch reads only the partitions it needs."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.sources.folders import PARQUET_CODEC, Folder

# Each slice covers IDS_PER_SLICE consecutive IDs, or more if the table would otherwise exceed MAX_SLICES.
IDS_PER_SLICE, MAX_SLICES = 4096, 1 << 14


class PartitionedLookupTable:
    """A lookup table with a unique numeric `key`, partitioned into slices of consecutive IDs.

    Lookups join on the slice, so dynamic partition pruning scans at most one slice per ID. It usually scans far
    fewer, because a day's field work references recent tasks and neighbouring facilities.
    """

    def __init__(
        self, folder: Folder, key: str, df: DataFrame, row_count: Callable[[], int]
    ):
        """Write `df` to `folder` unless a previous run already did. `row_count()` estimates its number of rows."""
        self._key = key
        (layout,) = folder.names() or [self._layout_for(row_count())]
        self._width, self._slices = map(int, layout.split("x"))
        partitioned_df = df.withColumn("slice", self._slice()).hint(
            "rebalance", "slice"
        )
        (folder / layout).publish(
            partitioned_df, partition_by=["slice"], compression=PARQUET_CODEC
        )
        self._rows = folder.spark.read.schema(partitioned_df.schema).parquet(
            (folder / layout).path
        )

    @staticmethod
    def _layout_for(num_rows: int) -> str:
        width = max(IDS_PER_SLICE, math.ceil(num_rows / MAX_SLICES))
        # An odd slice count avoids skew when IDs increase in steps of a large power of two.
        return f"{width}x{math.ceil(num_rows / width) | 1}"

    def _slice(self) -> Column:
        return F.expr(f"int(pmod({self._key} div {self._width}, {self._slices}))")

    def around(self, ids_df: DataFrame) -> DataFrame:
        """Return all rows in the slices that the single-column `ids_df` maps to. Only slice numbers are broadcast."""
        slices_df = (
            ids_df.toDF(self._key).select(self._slice().alias("slice")).distinct()
        )
        # Dynamic partition pruning requires a filter on this side of the join. This one drops null IDs.
        return self._rows.join(
            F.broadcast(slices_df.filter("slice >= 0")), "slice", "left_semi"
        ).drop("slice")

    def exactly(self, ids_df: DataFrame) -> DataFrame:
        return self.around(ids_df).join(
            ids_df.toDF(self._key).distinct(), self._key, "left_semi"
        )
