"""Row-level reports showing the results of cleaning descriptions, UUIDs and dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions import identifiers, markup
from drainfeed.functions.times import iso_offset_date_time
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.tables import Source, Tables


def clean_text_decode_first(spark: SparkSession, source: Source) -> DataFrame:
    """Strip tags and head, style and script blocks from task descriptions, with and without decoding double escapes."""
    return (
        Tables(spark, source)
        .on_all_cores("work_tasks")
        .select(
            "workordertaskoi",
            markup.clean_decode_first("longdescript").alias("clean_text"),
            markup.clean_thoroughly("longdescript").alias("unescaped_text"),
        )
    )


def clean_text_tags_first(spark: SparkSession, source: Source) -> DataFrame:
    """Clean task descriptions as the inspection view does, replacing each tag with a space."""
    tasks = Tables(spark, source).on_all_cores("work_tasks")
    return tasks.select(
        "workordertaskoi", markup.clean_tags_first("longdescript").alias("clean_text")
    )


def clean_text_escaped(spark: SparkSession, source: Source) -> DataFrame:
    """Strip entity-escaped markup from task descriptions, preserving unescaped tags."""
    tasks = Tables(spark, source).on_all_cores("work_tasks")
    return tasks.select(
        "workordertaskoi", markup.clean_escaped("longdescript").alias("clean_text")
    )


def clean_text_stored_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the text the feed stores after each view's cleaning with the result of a single thorough pass."""
    variants = (
        Tables(spark, source)
        .on_all_cores("work_tasks")
        .select(
            "workordertaskoi",
            markup.clean_decode_first(markup.clean_tags_first("longdescript")).alias(
                "via_tags_first"
            ),
            markup.clean_decode_first(markup.clean_escaped("longdescript")).alias(
                "via_escaped"
            ),
            markup.clean_thoroughly("longdescript").alias("direct_text"),
        )
    )
    return variants.selectExpr(
        "*",
        "via_tags_first IS DISTINCT FROM direct_text AS tags_first_differs",
        "via_escaped IS DISTINCT FROM direct_text AS escaped_differs",
    )


def history_uuid_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each history record's UUID in canonical form, as a match key and, if well formed, as 16 bytes."""
    records = (
        Tables(spark, source)["work_history"]
        .select("workhistoryoi", "dr_uuid")
        .distinct()
    )
    return records.select(
        "workhistoryoi",
        identifiers.canonical_uuid("dr_uuid").alias("canonical_uuid"),
        identifiers.match_key("dr_uuid").alias("match_key"),
        identifiers.is_well_formed_uuid("dr_uuid").alias("well_formed"),
        identifiers.uuid_bytes("dr_uuid").alias("raw_uuid"),
    )


def staged_uuid_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Classify the format of each staged task's UUID and decode it to the project ID used for delivery."""
    return Tables(spark, source)["task_staging"].select(
        "staging_id",
        identifiers.classify_staged_uuid("task_uuid").alias("uuid_form"),
        identifiers.decode_staged_uuid("task_uuid").alias("project_sid"),
    )


def planned_dates_iso(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format staged tasks' planned dates as ISO offset date-times, defaulting to the run time if unparseable."""
    parsed = Tables(spark, source)["task_staging"].select(
        "staging_id",
        iso_offset_date_time("plndstrtdate_dttm").alias("started"),
        iso_offset_date_time("plndcompdate_dttm").alias("due"),
    )
    return parsed.select(
        "staging_id",
        F.coalesce("started", F.lit(settings.run_time)).alias("date_started"),
        F.coalesce("due", F.lit(settings.run_time)).alias("date_due"),
        F.isnull("started").alias("started_defaulted"),
        F.isnull("due").alias("due_defaulted"),
    )
