"""Upserts on plain Parquet."""

from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.operators.id_sets import bitmap_anti_join
from drainfeed.operators.keyed import first_per_key, union_all
from drainfeed.sources.folders import PARQUET_CODEC, Folder
from drainfeed.sources.schemas import Schema, to_ddl
from drainfeed.sources.tables import create_empty_df

SNAPSHOT = "snapshot"
CHANGES = "changes"
COMPACTED = "folded"

# Maximum number of change layers merged on read. At the limit, the next write compacts the newest layers into one.
MAX_LAYERS = 16


class Version(NamedTuple):
    number: str
    content: str
    label: str

    def span(self) -> range:
        """Return the range of write numbers this version covers. Compacted versions are numbered `last-first`."""
        last, _, first = self.number.partition("-")
        return range(int(first or last), int(last) + 1)


class KeyedTable:
    """A merge-on-read table with a unique key, stored as its initial rows plus numbered Parquet folders.

    Each folder holds a full snapshot, the changes from one write, or the compacted changes from
    several writes. The cost of a status update therefore depends on the rows changed, not on the
    table size. Folders are published atomically and are immutable. Each write has a label, and a
    write with an existing label is a no-op, which makes retries idempotent.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: Schema,
        start: Callable[[], DataFrame] | None = None,
    ):
        """`start` returns the initial rows (empty by default). It is not called once a snapshot exists."""
        self.folder = folder
        self.key = list(key)
        self.schema = schema
        self._start = start or (lambda: create_empty_df(folder.spark, schema))

    def versions(self) -> list[Version]:
        return [Version(*name.split(".", 2)) for name in self.folder.names()]

    def snapshot(self, before: str | None = None) -> Version | None:
        """Return the snapshot that `read` uses as its base, if any."""
        return next(
            (
                version
                for version in self._versions_before(before)[::-1]
                if version.content == SNAPSHOT
            ),
            None,
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, or the rows as of just before the first write whose label starts with `before`."""
        return self._overlaid(self._base(before), self._versions_before(before))

    def read_in_place(self, cache_folder: Folder) -> DataFrame:
        """Read the current rows, optimized for wide change layers whose keys rarely overlap.

        Only the keys are ranked. Each layer's superseded keys are written once to `cache_folder`, and the layer is
        shuffled only if they are too large to broadcast.
        """
        versions = self.versions()
        if len(layers := self._layers(versions)) < 2:
            return self.read()
        keys_df = union_all(
            layer.select(*self.key, F.lit(i).alias("layer"))
            for i, layer in enumerate(layers)
        )
        ranked_df = keys_df.withColumn(
            "_newest", F.max("layer").over(Window.partitionBy(*self.key))
        )
        stale_folder = cache_folder / ".".join(versions[-1])
        stale_keys_df = ranked_df.filter("layer < _newest").drop("_newest")
        stale_folder.publish(
            stale_keys_df, partition_by=["layer"], compression=PARQUET_CODEC
        )
        for name in stale_folder.names():
            i = int(name.removeprefix("layer="))
            layers[i] = layers[i].join(
                (stale_folder / name).read(keys_df.drop("layer").schema),
                self.key,
                "left_anti",
            )
        return union_all(
            [bitmap_anti_join(self._base(None), keys_df.drop("layer")), *layers]
        )

    def keys_written(self, where: Callable[[str], bool]) -> DataFrame:
        """Return the keys, including duplicates, from all versions whose label satisfies `where`."""
        names = [
            ".".join(version) for version in self.versions() if where(version.label)
        ]
        return self.folder.read(to_ddl(self.schema), names).select(self.key)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert `df`, which must be unique by key, replacing any existing rows with the same keys.

        Compaction stops at a layer covering more writes than all newer ones combined, so old rows are rarely rewritten.
        """
        df = df.selectExpr(*self.schema)
        layers = _get_active_versions(self.versions())
        if len(layers) < MAX_LAYERS:
            self._write(df, CHANGES, label)
            return
        to_compact = [layers.pop()]
        while layers and len(layers[-1].span()) <= 1 + sum(
            len(layer.span()) for layer in to_compact
        ):
            to_compact.insert(0, layers.pop())
        self._write(
            self._newest([*map(self._rows, to_compact), df]),
            COMPACTED,
            label,
            f"-{to_compact[0].span().start}",
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents with `df`, as a single snapshot folder that any Parquet reader can open."""
        self._write(df.selectExpr(*self.schema), SNAPSHOT, label)

    def _versions_before(self, label: str | None) -> list[Version]:
        return list(
            takewhile(
                lambda version: not (label and version.label.startswith(label)),
                self.versions(),
            )
        )

    def _write(
        self, df: DataFrame, content: str, label: str, span_suffix: str = ""
    ) -> None:
        versions = self.versions()
        if all(version.label != label for version in versions):
            number = versions[-1].span().stop if versions else 1
            folder = self.folder / f"{number:09d}{span_suffix}.{content}.{label}"
            if content == SNAPSHOT:
                self._publish_snapshot(folder, df)
            else:
                self._publish_changes(folder, df)

    def _publish_changes(self, folder: Folder, df: DataFrame) -> None:
        folder.publish(df, compression=PARQUET_CODEC)

    def _publish_snapshot(self, folder: Folder, df: DataFrame) -> None:
        folder.publish(df, compression=PARQUET_CODEC)

    def _folder_of(self, version: Version) -> Folder:
        return self.folder / ".".join(version)

    def _rows(self, version: Version) -> DataFrame:
        return self._folder_of(version).read(to_ddl(self.schema))

    def _base(self, before: str | None) -> DataFrame:
        snapshot = self.snapshot(before)
        return self._rows(snapshot) if snapshot else self._start()

    def _layers(self, versions: list[Version]) -> list[DataFrame]:
        return [self._rows(version) for version in _get_active_versions(versions)]

    def _overlaid(self, base_df: DataFrame, versions: list[Version]) -> DataFrame:
        if not (layers := self._layers(versions)):
            return base_df
        changed_keys = union_all(layers).select(self.key)
        return base_df.join(changed_keys, self.key, "left_anti").unionByName(
            self._newest(layers)
        )

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        combined_df = union_all(
            layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)
        )
        return first_per_key(combined_df, self.key, [F.desc("_layer")]).drop("_layer")


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the versions since the last snapshot that have not been superseded by compaction, oldest first."""
    layers: list[Version] = []
    for version in versions:
        retained = [
            layer for layer in layers if layer.span().stop <= version.span().start
        ]
        layers = [] if version.content == SNAPSHOT else [*retained, version]
    return layers
