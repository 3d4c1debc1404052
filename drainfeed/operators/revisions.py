"""Three-way merge that syncs the stored staging table (the target) with an externally edited source.

Statuses are never written back, so source and target rows always differ after a send and cannot be compared
directly. The source is compared with its previous snapshot instead. If a row is unchanged, the target row is kept,
including any status set by the jobs. If anything changed, even just the status, the source row overwrites it in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainfeed.operators.delivery import has_status, with_project_sid
from drainfeed.operators.keyed import first_per_key

# Synthetic staging rows for missing tasks get ids starting at this value, which the source's id sequence never reaches.
FIRST_SYNTHETIC_STAGING_ID = 1 << 60


def detect_source_edits(source: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the `source` rows that differ from `snapshot`, with `edit` (ADDED or CHANGED) and `edited_columns`.

    Values are compared using exact, null-safe equality.
    """
    value_columns = source.drop("staging_id").columns
    changed_columns_sql = ", ".join(
        f"if({name} <=> earlier.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        source.join(
            snapshot.select("staging_id", F.struct(*value_columns).alias("earlier")),
            "staging_id",
            "left",
        )
        .selectExpr(
            *source.columns,
            "if(earlier IS NULL, 'ADDED', 'CHANGED') AS edit",
            f"concat_ws(',', {changed_columns_sql}) AS edited_columns",
        )
        .filter("edit = 'ADDED' OR edited_columns <> ''")
    )


def build_replacement_rows(
    edits: DataFrame, target: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Build the rows to upsert into `target`: the `edits` plus updated synthetic rows for their projects.

    A synthetic row's higher id gives it precedence over source rows, so it inherits the values of the project's
    edited row with the highest id. It also inherits the status unless that is SENT, which does not imply that the
    synthetic row's own UUID format was sent.
    """
    has_synthetic_id = F.col("staging_id") >= FIRST_SYNTHETIC_STAGING_ID
    source_ids = (
        snapshot.select("staging_id")
        .union(edits.select("staging_id"))
        .filter(has_synthetic_id)
    )
    synthetic_rows = with_project_sid(
        target.filter(has_synthetic_id).join(source_ids, "staging_id", "left_anti")
    )
    latest_edits = first_per_key(
        with_project_sid(edits), ["project_sid"], [F.desc("staging_id")]
    )
    updated_synthetic_rows = (
        synthetic_rows.selectExpr(
            "project_sid", "staging_id", "task_uuid", "feed_status AS own_status"
        )
        .join(latest_edits.drop("staging_id", "task_uuid"), "project_sid")
        .withColumn(
            "feed_status",
            F.when(has_status("SENT"), F.col("own_status")).otherwise(
                F.col("feed_status")
            ),
        )
    )
    return edits.select(target.columns).unionByName(
        updated_synthetic_rows.select(target.columns)
    )


def merge_staging_edits(
    source: DataFrame, target: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Upsert the edits from `source` into `target`. Rows deleted from the source are retained."""
    upserts = build_replacement_rows(
        detect_source_edits(source, snapshot), target, snapshot
    )
    return target.join(upserts, "staging_id", "left_anti").unionByName(upserts)
