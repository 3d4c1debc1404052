"""Idempotent Parquet writes. A fingerprint marker ensures that a resumed job reuses only its own output."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from drainfeed.sources.folders import Folder, scratch_scope


class OutputConflictError(RuntimeError):
    """The output folder contains data that is incomplete or was written from different input or parameters."""


def write_once(
    folder: Folder,
    fingerprint: str,
    compute: Callable[[], DataFrame],
    **options: object,
) -> DataFrame:
    """Write the result of `compute` to a new or empty `folder` as Parquet, and read it back.

    The write is skipped if the folder already contains completed output with the same `fingerprint`. Any other
    content raises `OutputConflictError` and is left untouched.
    """
    marker = folder / f"_made-from-{fingerprint}"
    if not marker.exists():
        if folder.names(hidden=True):
            raise OutputConflictError(
                f"{folder.path} holds other or unfinished output; choose a new or empty folder"
            )
        with scratch_scope():
            if folder.exists():
                compute().write.options(**options).parquet(folder.path, mode="append")
                marker.create()
            else:
                folder.publish(compute(), marker=f"_made-from-{fingerprint}", **options)
    return folder.spark.read.parquet(folder.path)
