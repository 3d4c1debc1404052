"""Keyed tables with bucketed snapshots, including the feed table, which is also partitioned."""

import copy
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.identifiers import (
    unpacked_uuid,
    pack_uuid_columns,
    unpack_uuid_columns,
)
from drainfeed.functions.text import normalize_text
from drainfeed.operators.id_sets import approx_anti_join
from drainfeed.operators.keyed import union_all
from drainfeed.session import task_count
from drainfeed.sources.folders import PARQUET_CODEC, BucketSpec, Folder
from drainfeed.sources.keyed_table import SNAPSHOT, KeyedTable, Version
from drainfeed.sources.schemas import FEED_SCHEMA, FEED_UUID_COLUMNS, to_ddl
from drainfeed.sources.tables import create_empty_df

# Above this many keys per bucket, almost every bucket has a match, so bucket pruning no longer helps.
_LISTED_KEYS_PER_BUCKET = 2

# Each bucket is sorted by a single task, so it must fit in that task's memory to avoid spilling.
ROWS_PER_BUCKET = 400_000


def repartition_packed(df: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Like `BucketSpec.deal`, but for feed rows with packed UUIDs, which are unpacked after the shuffle."""
    return unpack_uuid_columns(
        df.repartition(buckets.count, *map(unpacked_uuid, buckets.key)),
        *FEED_UUID_COLUMNS,
    )


class BucketedTable(KeyedTable):
    """A table bucketed by its key, so joins shuffle only the other side and the changes since the last snapshot.

    A snapshot has one bucket per shuffle partition, and never fewer than the previous snapshot. Raising
    `spark.sql.shuffle.partitions` for a table that has grown therefore rebuckets it once, at its next snapshot.
    """

    _min_buckets = 1
    _sort_by: Sequence[str] = ()

    def with_buckets(self, min_buckets: int) -> "BucketedTable":
        """Return a copy of this table whose next snapshot has at least `min_buckets` buckets."""
        table = copy.copy(self)
        table._min_buckets = min_buckets
        return table

    def sized_for(self, df: DataFrame) -> "BucketedTable":
        """Return a copy of this table with enough buckets for `df` or its own base rows, whichever is larger.

        If more buckets are needed, the count is at least doubled, because any change shuffles the whole table.
        """
        required = math.ceil(
            max(df.count(), self._base(None).count()) / ROWS_PER_BUCKET
        )
        current = self._buckets()
        return self.with_buckets(
            max(required, 2 * current.count)
            if current and required > current.count
            else required
        )

    def with_stored(
        self,
        df: DataFrame,
        columns: Sequence[str],
        before: str | None = None,
        keys: DataFrame | None = None,
        name: str = "stored",
    ) -> DataFrame:
        """Left-join `df` to `read(before)`, adding the stored `columns` as the struct `name` (null if unmatched).

        `keys` is a cheap-to-compute source of the keys in `df`. If there are few, only their buckets are scanned.
        """
        base_df, layers = self._base(before), self._layers(
            self._versions_before(before)
        )
        if buckets := self._buckets(before):
            # Match the table's bucketing; otherwise Spark might shuffle the table to match the input.
            df = buckets.deal(df)
            max_keys = _LISTED_KEYS_PER_BUCKET * buckets.count
            if (
                keys is not None
                and len(key_rows := keys.select(self.key).take(max_keys + 1))
                <= max_keys
            ):
                key_filter = F.col(*self.key).isin([key for (key,) in key_rows])
                base_df, layers = base_df.filter(key_filter), [
                    layer.filter(key_filter) for layer in layers
                ]
        else:
            base_df = self._deal(base_df.select(*self.key, *columns))
        joined_df = df.join(
            base_df.select(*self.key, F.struct(*columns).alias(name)), self.key, "left"
        )
        if not layers:
            return joined_df
        changes_df = self._newest(
            [
                layer.select(*self.key, F.struct(*columns).alias("_changed"))
                for layer in layers
            ]
        )
        return (
            joined_df.join(changes_df, self.key, "left")
            .withColumn(name, F.coalesce("_changed", name))
            .drop("_changed")
        )

    def replace(self, df: DataFrame, label: str) -> None:
        super().replace(self._deal(df), label)

    def merge(
        self,
        df: DataFrame,
        keys: DataFrame,
        label: str,
        updated_keys: DataFrame | None = None,
    ) -> None:
        """Like `upsert`, but write a full snapshot. `keys` is a cheap-to-compute source of the keys in `df`.

        `updated_keys` is the subset of `keys` known to exist. If the table needs rebucketing, it is used to filter
        out superseded rows before the shuffle.
        """
        buckets = self.next_buckets()
        layers = self._layers(self._versions_before(label))
        replaced_keys = union_all(part.select(self.key) for part in [keys, *layers])
        base_df = self._base(label)
        if buckets != self._buckets(label):
            base_df = self._deal(
                base_df
                if updated_keys is None
                else approx_anti_join(base_df, updated_keys.select(self.key))
            )
        parts = [
            base_df.join(buckets.deal(replaced_keys), self.key, "left_anti"),
            buckets.deal(df.selectExpr(*self.schema)),
        ]
        if layers:
            parts.append(
                self._deal(self._newest(layers).join(keys, self.key, "left_anti"))
            )
        super().replace(union_all(parts), label)

    def _deal(self, df: DataFrame) -> DataFrame:
        return self.next_buckets().deal(df)

    def _base(self, before: str | None) -> DataFrame:
        if not (buckets := self._buckets(before)):
            return super()._base(before)
        return self._folder_of(self.snapshot(before)).read_bucketed(
            to_ddl(self.schema), buckets
        )

    def _buckets(self, before: str | None = None) -> BucketSpec | None:
        snapshot = self.snapshot(before)
        num_buckets = snapshot and self._folder_of(snapshot).bucket_count()
        return BucketSpec(self.key, num_buckets) if num_buckets else None

    def next_buckets(self) -> BucketSpec:
        """Return the bucket spec for the next snapshot."""
        current = self._buckets()
        return BucketSpec(
            self.key,
            max(
                task_count(self.folder.spark),
                self._min_buckets,
                current.count if current else 0,
            ),
        )

    def _partitions(self) -> dict[str, Column]:
        return {}

    def _publish_snapshot(self, folder: Folder, df: DataFrame) -> None:
        buckets = self.next_buckets()
        partitions = self._partitions()
        df = df.withColumns(partitions)
        folder.publish(
            df,
            partition_by=list(partitions),
            buckets=buckets,
            sort_by=self._sort_by,
            compression=PARQUET_CODEC,
        )


class FullyBucketedTable(BucketedTable):
    """A table whose change layers are also bucketed, for workloads that run a lookup after every write."""

    def _publish_changes(self, folder: Folder, df: DataFrame) -> None:
        buckets = self._buckets() or self.next_buckets()
        folder.publish(buckets.deal(df), buckets=buckets, compression=PARQUET_CODEC)

    def _rows(self, version: Version) -> DataFrame:
        folder = self._folder_of(version)
        num_buckets = folder.bucket_count()
        return (
            folder.read_bucketed(to_ddl(self.schema), BucketSpec(self.key, num_buckets))
            if num_buckets
            else super()._rows(version)
        )


class FeedTable(BucketedTable):
    """The feed table, laid out so that senders can read NEW rows without scanning files of delivered rows.

    Snapshots are partitioned by normalized `status`: NEW, SENT or OTHER. A sender's own write contains only
    delivered rows, so it saves the pending rows to `backlogs` as the starting point for the next run.
    """

    # Rows of the same task share text values, which compress well when the rows are adjacent.
    _sort_by = ("workorder", "project_sid")

    def __init__(
        self,
        folder: Folder,
        backlogs: Folder,
        start: Callable[[], DataFrame] | None,
        start_fingerprint: Callable[[], str | None],
    ):
        """Until the first snapshot, a backlog is valid only while `start_fingerprint()` is unchanged and not None."""
        super().__init__(folder, ["inspectionid"], FEED_SCHEMA, start)
        self._backlogs = backlogs
        self._start_fingerprint = start_fingerprint

    def waiting(self, before: str | None = None) -> DataFrame:
        """Return the NEW rows of `read` by applying subsequent changes to the latest backlog or snapshot."""
        versions = self._versions_before(before)
        backlog_names = set(self._backlogs.names())
        base_id = backlog_names and self._basis(before)
        for i, version in reversed(list(enumerate(versions))):
            if version.content == SNAPSHOT:
                pending_df = self._waiting_in(version)
            elif f"{version.label}.{base_id}" in backlog_names:
                pending_df = (self._backlogs / f"{version.label}.{base_id}").read(
                    to_ddl(FEED_SCHEMA)
                )
            else:
                continue
            return self._overlaid(pending_df, versions[i + 1 :]).filter(
                _status_partition() == "NEW"
            )
        return self.read(before).filter(_status_partition() == "NEW")

    def note_waiting(self, df: DataFrame, label: str) -> None:
        """Save `df` as the complete backlog of NEW rows remaining after the write `label`."""
        if base_id := self._basis(label):
            (self._backlogs / f"{label}.{base_id}").publish(
                df.selectExpr(*FEED_SCHEMA), compression=PARQUET_CODEC
            )

    def _waiting_in(self, snapshot: Version) -> DataFrame:
        folder = self._folder_of(snapshot)
        if not (num_buckets := folder.bucket_count()):
            return folder.read(to_ddl(FEED_SCHEMA))
        partition = folder / "status=NEW"
        return (
            partition.read_bucketed(
                to_ddl(FEED_SCHEMA), BucketSpec(self.key, num_buckets)
            )
            if partition.exists()
            else create_empty_df(folder.spark, FEED_SCHEMA)
        )

    def _deal(self, df: DataFrame) -> DataFrame:
        return repartition_packed(
            pack_uuid_columns(df, *FEED_UUID_COLUMNS), self.next_buckets()
        )

    def _basis(self, before: str | None) -> str | None:
        return SNAPSHOT if self.snapshot(before) else self._start_fingerprint()

    def _partitions(self) -> dict[str, Column]:
        return {"status": _status_partition()}


def _status_partition() -> Column:
    status = normalize_text("feed_status")
    return F.when(status.isin("NEW", "SENT"), status).otherwise("OTHER")
