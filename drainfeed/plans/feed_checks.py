"""Read-only feed checks: data quality, reconciliation with the sources, and merge previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions import assets, identifiers
from drainfeed.functions.text import empty_to_null, trim_whitespace
from drainfeed.functions.times import month_label
from drainfeed.operators import legacy
from drainfeed.operators.delivery import has_status
from drainfeed.operators.facilities import build_facility_references
from drainfeed.operators.feed import (
    REFERENCE_WIDTH,
    REFERENCE_FIELDS,
    FeedSource,
    oversized_columns,
)
from drainfeed.operators.inspections import (
    VIEW_WIDTHS,
    join_history,
    build_task_profiles,
    format_view_text,
    with_inspection_id,
)
from drainfeed.operators.keyed import join_aggregate, select_truncated
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.schemas import CONTEXT_TABLES, FEED_SCHEMA, FEED_BYTE_LIMITS
from drainfeed.sources.tables import Source, Tables


def feed_duplicate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find inspections that are duplicated in the feed under different formats of the same id."""
    feed_df = Tables(spark, source)["inspection_feed"].select(
        "inspectionid",
        identifiers.match_key("inspectionid").alias("match_key"),
        identifiers.match_key("project_sid").alias("project_key"),
        has_status("SENT").alias("sent"),
    )
    duplicate_keys_df = feed_df.groupBy("match_key").count().filter("count > 1")
    return (
        join_aggregate(feed_df, duplicate_keys_df, ["match_key"], "left_semi")
        .groupBy("match_key")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                "array_join(sort_array(collect_list(inspectionid)), ',') AS spellings"
            ),
            F.count_distinct("project_key").alias("project_count"),
            F.count_if("sent").alias("sent_rows"),
        )
    )


def task_uuid_match_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count each staged task's feed rows under the four uuid matching rules, to show where pipeline steps disagree.

    `exact_rows` only strips hyphens from the feed's uuid. `caseless_rows` uses the rule for flagging tasks,
    `normalized_rows` the rule for inspection eligibility, and `decoded_rows` the rule for sending inspections.
    """
    tables = Tables(spark, source)
    # Map each rule to its (staging join key, feed join key).
    rules = {
        "exact_rows": (
            empty_to_null("task_uuid"),
            identifiers.remove_hyphens("project_sid"),
        ),
        "caseless_rows": (
            F.upper("task_uuid"),
            identifiers.to_bare_uuid("project_sid"),
        ),
        "normalized_rows": (
            identifiers.match_key("task_uuid"),
            identifiers.match_key("project_sid"),
        ),
        "decoded_rows": (
            identifiers.decode_staged_uuid("task_uuid"),
            trim_whitespace("project_sid"),
        ),
    }
    project_counts_df = tables["inspection_feed"].groupBy("project_sid").count()
    staging_df = tables["task_staging"].select("staging_id", "task_uuid")
    for rule, (staging_key, feed_key) in rules.items():
        match_counts_df = project_counts_df.groupBy(feed_key.alias("key")).agg(
            F.sum("count").alias(rule)
        )
        staging_df = join_aggregate(
            staging_df.withColumn("key", staging_key), match_counts_df, ["key"]
        )
    return staging_df.fillna(0, list(rules)).select(
        "staging_id",
        *rules,
        (F.least(*rules) == F.greatest(*rules)).alias("rules_agree"),
    )


def feed_byte_overflow(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find values that still exceed their column's byte limit after truncation by character count."""
    feed_source = FeedSource(Tables(spark, source), settings)
    stack_args = ", ".join(
        f"'{name}', {limit}, octet_length({name}), length({name})"
        for name, limit in FEED_BYTE_LIMITS.items()
    )
    return (
        feed_source.rows(feed_source.winners())
        .filter(oversized_columns() != "")
        .selectExpr(
            "inspectionid",
            f"stack({len(FEED_BYTE_LIMITS)}, {stack_args}) AS (column_name, byte_limit, byte_count, char_count)",
        )
        .filter("byte_count > byte_limit")
    )


def branch_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find (project, inspection id) pairs that appear in the view under more than one inspection type."""
    tables = Tables(spark, source)
    history_df = with_inspection_id(tables["work_history"])
    tasks_df = tables["work_tasks"].select(
        F.col("workordertaskoi").alias("wotask_oi"),
        identifiers.canonical_uuid("task_uuid").alias("project_sid"),
    )
    kinds = sorted(assets.INSPECTION_KINDS)
    kind_bitmask = sum(
        F.when(assets.has_inspection_kind(kind), 1 << bit).otherwise(0)
        for bit, kind in enumerate(kinds)
    )
    facilities_df = (
        tables["facilities"]
        .select("facilityoi", kind_bitmask.alias("kind_bits"))
        .filter("kind_bits > 0")
    )
    kind_names_sql = ", ".join(
        f"if(getbit(kind_bits, {bit}) = 1, '{kind}', NULL)"
        for bit, kind in enumerate(kinds)
    )
    return (
        join_history(
            history_df, tasks_df.filter("project_sid IS NOT NULL"), facilities_df
        )
        .groupBy("project_sid", "inspectionid")
        .agg(
            F.expr("bit_or(kind_bits) AS kind_bits"),
            F.expr("count(DISTINCT workhistoryoi) AS record_count"),
            F.expr("any(bit_count(kind_bits) > 1) AS same_record"),
        )
        .filter("bit_count(kind_bits) > 1")
        .selectExpr(
            "project_sid",
            "inspectionid",
            f"concat_ws(',', {kind_names_sql}) AS kinds",
            "record_count",
            "same_record",
        )
    )


def truncation_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find work-order numbers and references in the view that collide when truncated to the feed's 15 characters."""
    tables = Tables(spark, source).open_together(*CONTEXT_TABLES)
    columns = ["work_orders_number", *REFERENCE_FIELDS]
    records_df = join_history(
        tables["work_history"],
        build_task_profiles(tables),
        build_facility_references(tables),
    )
    return (
        select_truncated(records_df, ["workhistoryoi", *columns], VIEW_WIDTHS)
        .unpivot("workhistoryoi", columns, "column_name", "value")
        .filter(F.length("value") >= REFERENCE_WIDTH)
        .groupBy(
            "column_name", F.substring("value", 1, REFERENCE_WIDTH).alias("cut_value")
        )
        .agg(
            F.count_distinct("value").alias("value_count"),
            F.min("value").alias("first_full_value"),
            F.max("value").alias("last_full_value"),
            F.count_distinct("workhistoryoi").alias("history_rows"),
        )
        .filter("value_count > 1")
    )


def history_feed_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per month, the history records that reach the feed and those dropped at each stage.

    The stages are, in order: NO_TASK, NO_FACILITY, NO_KIND, NO_WORK_ORDER, OTHER_SITE, NO_UUID, SUPERSEDED by a
    later record with the same uuid, and FED. Uuids are compared after truncation to the view's column widths.
    """
    tables = Tables(spark, source)
    facilities_df = tables["facilities"].select(
        "facilityoi", assets.first_matching_kind().alias("kind")
    )
    task_uuid, record_uuid = (
        identifiers.to_bare_uuid(format_view_text(name))
        for name in ("work_order_task_uuid", "dr_uuid")
    )
    tasks_df = build_task_profiles(tables).select(
        "wotask_oi", "workordersoi", "site_oi", task_uuid.isNull().alias("no_uuid")
    )
    drop_stage = (
        F.when(F.isnull("no_uuid"), "NO_TASK")
        .when(F.isnull("facilityoi"), "NO_FACILITY")
        .when(F.isnull("kind"), "NO_KIND")
        .when(F.isnull("workordersoi"), "NO_WORK_ORDER")
        .when(~F.col("site_oi").eqNullSafe(settings.site), "OTHER_SITE")
        .when(F.col("no_uuid") | F.isnull("uuid"), "NO_UUID")
    )
    records_df = (
        tables["work_history"]
        .distinct()
        .withColumns(
            {"uuid": record_uuid, "created_month": month_label("createdate_dttm")}
        )
        .join(facilities_df, F.expr("facility_oi = facilityoi"), "left")
        .join(tasks_df, "wotask_oi", "left")
        .withColumn("stage", drop_stage.otherwise("SUPERSEDED"))
    )
    # Records that pass every check start as SUPERSEDED; the latest one per uuid is then reclassified as FED.
    # Pre-aggregating by month leaves at most one row per month for any uuid, however skewed the data is.
    monthly_df = records_df.groupBy(
        F.expr("if(stage = 'SUPERSEDED', uuid, NULL) AS uuid"), "stage", "created_month"
    ).agg(
        F.count("*").alias("records"),
        F.max(F.struct("lastupdate_dttm", "workhistoryoi")).alias("latest"),
    )
    return (
        monthly_df.selectExpr(
            "*",
            "int(uuid IS NOT NULL AND latest = max(latest) OVER (PARTITION BY uuid, stage)) AS fed",
        )
        .selectExpr(
            "created_month",
            "stack(2, stage, records - fed, 'FED', bigint(fed)) AS (stage, records)",
        )
        .filter("records > 0")
        .groupBy("created_month", "stage")
        .agg(F.sum("records").alias("record_count"))
    )


def feed_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the feed with the sources, returning missing, orphaned, mismatched and outdated inspections.

    `finding` is MISSING if only the sources have the id, and ORPHAN if only the feed does. Otherwise it names the first
    mismatch: PROJECT, KIND, FACILITY, or OUTDATED for the update time. An upsert cannot fix PROJECT or KIND.
    """
    tables = Tables(spark, source)
    expected_df = FeedSource(tables, settings).winners().alias("source")
    feed_df = tables["inspection_feed"].alias("feed")
    finding_sql = """
        CASE WHEN feed.inspectionid IS NULL THEN 'MISSING'
             WHEN source.inspectionid IS NULL THEN 'ORPHAN'
             WHEN source.project_sid IS DISTINCT FROM feed.project_sid THEN 'PROJECT'
             WHEN source.inspection_type IS DISTINCT FROM feed.inspection_type THEN 'KIND'
             WHEN source.facilityoi IS DISTINCT FROM feed.facilityoi THEN 'FACILITY'
             WHEN source.lastupdate_dttm IS DISTINCT FROM feed.lastupdate_dttm THEN 'OUTDATED'
        END AS finding"""
    return (
        expected_df.join(
            feed_df, F.expr("source.inspectionid = feed.inspectionid"), "full"
        )
        .selectExpr(
            "coalesce(source.inspectionid, feed.inspectionid) AS inspectionid",
            finding_sql,
            "source.project_sid AS source_project_sid",
            "feed.project_sid AS feed_project_sid",
            "source.inspection_type AS source_type",
            "feed.inspection_type AS feed_type",
            "feed.feed_status",
        )
        .filter("finding IS NOT NULL")
    )


def feed_change_log(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview `feed_upsert`: report the columns it would change in each row, and the rows it would resend."""
    tables = Tables(spark, source)
    join_keys = ["inspectionid", "project_sid"]
    compare_columns = sorted(
        set(FEED_SCHEMA) - {*join_keys, "inspection_type", "feed_status"}
    )
    changed_sql = ", ".join(
        f"if(new.{name} <=> old.{name}, NULL, '{name}')" for name in compare_columns
    )
    nulled_count_sql = " + ".join(
        f"int(new.{name} IS NULL AND old.{name} IS NOT NULL)"
        for name in compare_columns
    )
    feed_df = tables["inspection_feed"].withColumn("sent", has_status("SENT"))
    feed_source = FeedSource(tables, settings)
    return (
        feed_source.rows(feed_source.winners().join(feed_df, join_keys, "left_semi"))
        .alias("new")
        .join(feed_df.alias("old"), join_keys)
        .selectExpr(
            *join_keys,
            f"concat_ws(',', {changed_sql}) AS changed_columns",
            f"{nulled_count_sql} AS erased_count",
            "sent IS TRUE AS resent",
        )
    )


def legacy_rule_differences(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the inspections on which the legacy and current loads agree or differ, per facility type and column."""
    tables = Tables(spark, source)
    columns = [*legacy.REFERENCE_COLUMNS, *legacy.CODE_COLUMNS]
    # These columns depend only on the facility, so compare each facility once and weight it by its inspection count.
    feed_source = FeedSource(tables, settings)
    current_df = feed_source.facilities.join(
        feed_source.winners().groupBy("facilityoi").count(), "facilityoi"
    )
    stack_args = ", ".join(f"'{name}', new.{name}, old.{name}" for name in columns)
    outcome_conditions = {
        "same_rows": "new <=> old",
        "current_only_rows": "new IS NOT NULL AND old IS NULL",
        "legacy_only_rows": "new IS NULL AND old IS NOT NULL",
        "different_rows": "new <> old",
    }
    return (
        current_df.alias("new")
        .join(legacy.build_facility_columns(tables).alias("old"), "facilityoi")
        .selectExpr(
            "facility_type",
            "count",
            f"stack({len(columns)}, {stack_args}) AS (column_name, new, old)",
        )
        .groupBy("facility_type", "column_name")
        .agg(
            *[
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in outcome_conditions.items()
            ]
        )
    )
