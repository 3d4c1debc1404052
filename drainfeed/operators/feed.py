"""Build feed rows from field-work history and plan their merge into the feed and the staged tasks.

Deduplication and merge planning use only a few narrow columns. The description and the facility
attributes are joined last, so wide rows are never sorted or materialized in intermediate steps.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.assets import INSPECTION_KINDS
from drainfeed.functions.identifiers import (
    to_bare_uuid,
    canonical_uuid,
    pack_uuid,
    unpacked_uuid,
    pack_uuid_columns,
)
from drainfeed.functions.markup import VIEW_CLEANERS, clean_decode_first
from drainfeed.functions.text import truncate
from drainfeed.operators.facilities import (
    RECORD_KEY,
    get_detail_keys,
    build_detail_records,
    with_primary_inspection_type,
    with_references,
)
from drainfeed.operators.id_sets import approx_semi_join, with_membership
from drainfeed.operators.inspections import (
    VIEW_WIDTHS,
    join_history,
    build_task_profiles,
    format_view_text,
    with_inspection_id,
)
from drainfeed.operators.keyed import join_aggregate, first_per_key, select_truncated
from drainfeed.session import task_count
from drainfeed.settings import Settings
from drainfeed.sources.bucketed import repartition_packed
from drainfeed.sources.folders import BucketSpec
from drainfeed.sources.ranges import prune_lookup_tables
from drainfeed.sources.schemas import (
    CONTEXT_TABLES,
    DETAIL_TABLES,
    FEED_SCHEMA,
    FEED_BYTE_LIMITS,
    FEED_UUID_COLUMNS,
)
from drainfeed.sources.tables import Tables

REFERENCE_WIDTH = 15
REFERENCE_FIELDS = (
    "pipe_segment_reference",
    "lateral_segment_reference",
    "manhole_number",
    "upstream_mh",
    "downstream_mh",
)

_LATEST_RECORD_COLUMNS = (
    "inspectionid",
    "project_sid",
    "inspection_type",
    "facilityoi",
    "createdate_dttm",
    "lastupdate_dttm",
    "workhistoryoi",
    "wotask_oi",
)

# An inspection is treated as a hot key once it has about 10,000 records.
_SKEW_SAMPLE_FRACTION = 0.001
_HOT_ID_MIN_SAMPLE_COUNT = 10
_MAX_HOT_IDS = 1000


def _get_site_tasks(tables: Tables, site: int | None) -> DataFrame:
    """Return the tasks of `site` that have a UUID, with their feed columns and raw description.

    If `site` is None, all sites are included and work order UUIDs are canonicalized.
    """
    tasks = build_task_profiles(tables)
    order_uuid = format_view_text("work_order_uuid")
    if site is None:
        order_uuid = canonical_uuid(order_uuid)
    else:
        tasks = tasks.filter(F.col("site_oi") == site)
    return tasks.select(
        "wotask_oi",
        canonical_uuid(format_view_text("work_order_task_uuid")).alias("project_sid"),
        order_uuid.alias("work_order_uuid"),
        truncate("work_orders_number", FEED_BYTE_LIMITS["workorder"]).alias(
            "workorder"
        ),
        format_view_text("work_order_task_title").alias("project"),
        truncate("asset_number", FEED_BYTE_LIMITS["po_number"]).alias("po_number"),
        "longdescript",
    ).filter("project_sid IS NOT NULL")


def _build_feed_facilities(facility_types: DataFrame, details: DataFrame) -> DataFrame:
    """Build the facility feed columns for each row of `facility_types` from the coded `details`.

    Detail records are deduplicated by keeping the smallest, comparing columns in alphabetical order.
    This happens before any join, so duplicate records and ambiguous codes never cause fan-out.
    """
    details = details.fillna({"cover_shape": "Z"})
    attributes = sorted(set(details.columns) & set(FEED_SCHEMA))
    deduplicated = first_per_key(
        select_truncated(details, details.columns, VIEW_WIDTHS),
        RECORD_KEY,
        [F.asc_nulls_last(name) for name in attributes],
    )
    enriched = with_references(
        join_aggregate(facility_types, deduplicated, RECORD_KEY)
    ).fillna({"cover_shape": "Z"})
    widths = VIEW_WIDTHS | dict.fromkeys(REFERENCE_FIELDS, REFERENCE_WIDTH)
    return select_truncated(
        enriched, [name for name in enriched.columns if name in FEED_SCHEMA], widths
    )


def with_feed_inspection_id(history: DataFrame) -> DataFrame:
    """Keep the history rows that have a UUID and add the `inspectionid` used in the feed."""
    return with_inspection_id(history, format_view_text("dr_uuid"))


def get_latest_records(records: DataFrame) -> DataFrame:
    return first_per_key(
        records,
        ["inspectionid"],
        [F.desc_nulls_last("lastupdate_dttm"), F.desc("workhistoryoi")],
    )


def get_latest_matched_records(
    history: DataFrame, tasks: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return each inspection's latest history record that matches both `tasks` and `facilities`."""
    return get_latest_records(
        join_history(with_feed_inspection_id(history), tasks, facilities).select(
            *_LATEST_RECORD_COLUMNS
        )
    )


def filter_candidate_records(
    history: DataFrame, tasks: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Keep the records that match `facilities` and probably match `tasks`, using bitmaps to avoid shuffling `history`."""
    type_conditions = {
        kind: F.col("inspection_type") == kind for kind in INSPECTION_KINDS
    }
    prefiltered = approx_semi_join(
        with_feed_inspection_id(history), ["wotask_oi"], tasks.select("wotask_oi")
    )
    return (
        with_membership(
            prefiltered, "facility_oi", facilities, "facilityoi", **type_conditions
        )
        .withColumn(
            "inspection_type",
            F.coalesce(*[F.when(F.col(kind), kind) for kind in INSPECTION_KINDS]),
        )
        .filter("inspection_type IS NOT NULL")
    )


def _detect_hot_ids(history: DataFrame) -> list[bytes]:
    """Sample `history` for packed IDs frequent enough to skew a bucket. The estimate only affects performance."""
    sample = with_feed_inspection_id(
        history.select("dr_uuid").sample(_SKEW_SAMPLE_FRACTION, seed=0)
    )
    counts = pack_uuid_columns(sample, "inspectionid").groupBy("inspectionid").count()
    hot_id_counts = counts.filter(F.col("count") >= _HOT_ID_MIN_SAMPLE_COUNT).orderBy(
        F.desc("count")
    )
    return [row.inspectionid for row in hot_id_counts.take(_MAX_HOT_IDS)]


def winners_to_merge(
    history: DataFrame,
    tasks: DataFrame,
    facilities: DataFrame,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Return each inspection's latest matched record, in `buckets` (by default, one per shuffle partition).

    Requires scratch space. Only candidate records are shuffled, with packed UUIDs: first by task, then by bucket
    for ranking. Hot IDs are deduplicated beforehand, so each sends only one record to its bucket.
    """
    buckets = buckets or BucketSpec(["inspectionid"], task_count(history.sparkSession))
    candidates = (
        pack_uuid_columns(
            filter_candidate_records(history, tasks, facilities), "inspectionid"
        )
        .join(
            tasks.select("wotask_oi", pack_uuid("project_sid").alias("project_sid")),
            "wotask_oi",
        )
        .withColumnRenamed("facility_oi", "facilityoi")
        .select(*_LATEST_RECORD_COLUMNS)
    )
    if hot_ids := _detect_hot_ids(history):
        is_hot = F.col("inspectionid").isin(hot_ids)
        candidates = candidates.filter(~is_hot).unionByName(
            get_latest_records(candidates.filter(is_hot))
        )
    return get_latest_records(repartition_packed(candidates, buckets))


def _join_task_columns(records: DataFrame, tasks: DataFrame) -> DataFrame:
    """Drop `project_sid` from `tasks` if `records` has it. Records selected with these same `tasks` may omit it."""
    return tasks.drop("project_sid") if "project_sid" in records.columns else tasks


def build_feed_rows(
    records: DataFrame, tasks: DataFrame, facilities: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich the latest matched `records` to the feed's 44 columns, followed by their own `extra_columns`."""
    return (
        records.withColumn("inspectionid", pack_uuid("inspectionid"))
        .join(facilities.drop("inspection_type"), "facilityoi", "left")
        .join(_join_task_columns(records, tasks), "wotask_oi", "left")
        .withColumns(
            {"inspectionid": unpacked_uuid("inspectionid"), "feed_status": F.lit("NEW")}
        )
        .selectExpr(*FEED_SCHEMA, *extra_columns)
    )


def bucketed_feed_rows(
    records: DataFrame, tasks: DataFrame, facilities: DataFrame, buckets: BucketSpec
) -> DataFrame:
    """Build feed rows for `records` stored in `buckets`, preserving their bucketing.

    Only their IDs are shuffled for the lookups. Facility and task columns are repartitioned straight into the
    buckets, so no column is shuffled twice on its way into the feed.
    """
    enriched = records
    ids = pack_uuid_columns(records, "inspectionid")
    for join_key, lookup in ("facilityoi", facilities.drop("inspection_type")), (
        "wotask_oi",
        _join_task_columns(records, tasks),
    ):
        attributes = (
            ids.select("inspectionid", join_key)
            .join(pack_uuid_columns(lookup, *FEED_UUID_COLUMNS), join_key, "left")
            .drop(join_key)
        )
        enriched = enriched.join(
            repartition_packed(attributes, buckets), "inspectionid", "left"
        )
    return enriched.withColumn("feed_status", F.lit("NEW")).selectExpr(*FEED_SCHEMA)


class FeedSource:
    """Derives the expected feed contents from the source tables, for the site in `settings` or for all sites.

    Attributes:
        tasks: the task feed columns and raw description, keyed by `wotask_oi`.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings,
        all_sites: bool = False,
        whole_history: bool = True,
    ):
        """If `whole_history` is False, the history table is not opened and the caller supplies the history rows."""
        context_tables = [
            name for name in CONTEXT_TABLES if whole_history or name != "work_history"
        ]
        self._tables = tables.open_together(
            *context_tables, *DETAIL_TABLES, "code_maps"
        )
        self._settings = settings
        self._all_sites = all_sites
        self._kinds = with_primary_inspection_type(
            tables["facilities"], settings.kind_priority
        )
        self._site = None if all_sites else settings.site
        self.tasks = _get_site_tasks(tables, self._site)

    def around(self, history: DataFrame) -> "FeedSource":
        """Return a source with tasks, work orders and facilities pruned to the key ranges that `history` references."""
        lookup_keys = {
            "work_tasks": history.select("wotask_oi"),
            "facilities": history.select("facility_oi"),
        }
        tables = prune_lookup_tables(self._tables, lookup_keys)
        tasks = tables["work_tasks"].join(
            lookup_keys["work_tasks"].distinct(),
            F.expr("workordertaskoi = wotask_oi"),
            "semi",
        )
        tables = prune_lookup_tables(
            tables, {"work_orders": tasks.select("workorder_oi")}
        )
        return FeedSource(tables, self._settings, self._all_sites, whole_history=False)

    def cleaned(self, tasks: DataFrame) -> DataFrame:
        """Convert the descriptions of the given `tasks` to plain text."""
        description = clean_decode_first(
            VIEW_CLEANERS[self._settings.view_cleaner]("longdescript")
        )
        tasks = self._tables.on_all_cores("work_tasks", tasks)
        return tasks.withColumn("additional_information", description).drop(
            "longdescript"
        )

    @cached_property
    def facilities(self) -> DataFrame:
        """The facility feed columns, keyed by `facilityoi`."""
        return _build_feed_facilities(
            self._kinds, build_detail_records(self._tables, INSPECTION_KINDS)
        )

    def described_facilities(self, records: DataFrame | None = None) -> DataFrame:
        """Return `facilities`, or only those referenced by `records`, prefiltering detail records before the shuffles."""
        facility_types = self._kinds if records is None else self._kinds_of(records)
        details = approx_semi_join(
            build_detail_records(self._tables, INSPECTION_KINDS),
            RECORD_KEY,
            facility_types.select(RECORD_KEY),
        )
        return _build_feed_facilities(facility_types, details)

    def _kinds_of(self, records: DataFrame) -> DataFrame:
        facility_types = with_membership(
            self._kinds, "facilityoi", records, "facilityoi", is_named=F.lit(True)
        )
        return facility_types.filter("is_named").drop("is_named")

    def winners(self, history: DataFrame | None = None) -> DataFrame:
        """Return each inspection's latest matched record in `history`, which defaults to the full table."""
        return get_latest_matched_records(
            self._tables["work_history"] if history is None else history,
            self.tasks,
            self._kinds,
        )

    def candidates(self, history: DataFrame) -> DataFrame:
        """Apply `filter_candidate_records` to `history` with this source's tasks and facilities."""
        return filter_candidate_records(history, self.tasks, self._kinds)

    def winners_to_merge(
        self, history: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Return each inspection's latest matched record in `history`, bucketed for the merge."""
        return winners_to_merge(history, self.tasks, self._kinds, buckets)

    def rows(self, records: DataFrame, *extra_columns: str) -> DataFrame:
        """Build feed rows for `records` that cover much of the history."""
        return build_feed_rows(
            records, self.cleaned(self.tasks), self.facilities, *extra_columns
        )

    def bucketed_rows(self, records: DataFrame, buckets: BucketSpec) -> DataFrame:
        """The `bucketed_feed_rows` of stored `records` that cover much of the history."""
        return bucketed_feed_rows(
            records,
            self.cleaned(self.tasks),
            self.described_facilities(records),
            buckets,
        )

    def rows_of_few(self, records: DataFrame) -> DataFrame:
        """Build feed rows for a small batch of materialized `records`, skipping unrelated facilities and most unrelated tasks.

        Reads of descriptions and detail records are pruned to the key ranges that the records reference.
        """
        pruned_source = self.around(
            records.withColumnRenamed("facilityoi", "facility_oi")
        )
        candidate_tasks = approx_semi_join(
            pruned_source._tables["work_tasks"],
            ["workordertaskoi"],
            records.select("wotask_oi"),
        )
        tasks = _get_site_tasks(
            pruned_source._tables.with_table("work_tasks", candidate_tasks), self._site
        )
        facility_types = pruned_source._kinds_of(records)
        details = build_detail_records(
            prune_lookup_tables(self._tables, get_detail_keys(facility_types)),
            INSPECTION_KINDS,
        )
        details = approx_semi_join(
            details, RECORD_KEY, facility_types.select(RECORD_KEY)
        )
        return build_feed_rows(
            records,
            self.cleaned(tasks),
            _build_feed_facilities(facility_types, details),
        )

    def early(self, history: DataFrame) -> DataFrame:
        """Return the early-arriving records in `history`; see `early_records`."""
        return early_records(history, self._tables)


def early_records(history: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct history rows whose task, task's work order or facility has not arrived yet."""
    with_keys = history.dropna(subset=["wotask_oi", "facility_oi", "dr_uuid"])
    flagged = with_membership(
        with_keys,
        "wotask_oi",
        build_task_profiles(tables),
        "wotask_oi",
        ordered=F.isnotnull("workordersoi"),
    )
    flagged = with_membership(
        flagged,
        "facility_oi",
        tables["facilities"],
        "facilityoi",
        has_facility=F.lit(True),
    )
    return (
        flagged.filter("NOT (ordered AND has_facility)")
        .select(history.columns)
        .distinct()
    )


def find_unmerged_records(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the history rows to merge, each with a `reason`: ABSENT from the feed, or NEWER than `feed_updated`."""
    existing = feed.selectExpr(
        "inspectionid", "lastupdate_dttm AS feed_updated", "true AS is_stored"
    )
    reason = F.expr("""
        CASE WHEN is_stored IS NULL THEN 'ABSENT'
             WHEN coalesce(lastupdate_dttm > feed_updated, lastupdate_dttm IS NOT NULL) THEN 'NEWER'
        END""")
    return (
        with_inspection_id(history)
        .join(existing, "inspectionid", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("is_stored")
    )


def filter_new_or_updated(latest_records: DataFrame) -> DataFrame:
    """Keep the records that have no `stored` feed row or that supersede its source record.

    The feed stores a record's update time but not its ID, so ties are broken against the ID of the last merged
    record (`absorbed`). On a tie, an externally loaded row is replaced if its facility or creation time
    differs under null-safe comparison.
    """
    is_new_or_updated = """
        CASE WHEN stored IS NULL THEN true
             WHEN stored.lastupdate_dttm IS DISTINCT FROM lastupdate_dttm
                 THEN stored.lastupdate_dttm IS NULL OR stored.lastupdate_dttm < lastupdate_dttm
             WHEN absorbed IS NOT NULL AND absorbed.lastupdate_dttm <=> lastupdate_dttm
                 THEN absorbed.workhistoryoi < workhistoryoi
             ELSE NOT (stored.facilityoi <=> facilityoi AND stored.createdate_dttm <=> createdate_dttm)
        END"""
    return latest_records.filter(is_new_or_updated).drop("absorbed")


def select_merge_columns(feed: DataFrame) -> DataFrame:
    """Select the three feed columns that determine how a change is merged."""
    return feed.selectExpr(
        "inspectionid",
        "project_sid AS stored_project_sid",
        "inspection_type AS stored_type",
        "true AS is_stored",
    )


def with_merge_action(changes: DataFrame) -> DataFrame:
    """Add `merge_action` (INSERTED, UPDATED or CONFLICT) to `changes` already left-joined to `select_merge_columns`.

    An updated row keeps the stored `inspection_type`. A conflict is an ID that exists in the feed under another project.
    """
    action = F.expr("""
        CASE WHEN is_stored IS NULL THEN 'INSERTED'
             WHEN stored_project_sid = project_sid THEN 'UPDATED'
             ELSE 'CONFLICT'
        END""")
    inspection_type = F.expr(
        "if(merge_action = 'UPDATED', stored_type, inspection_type)"
    )
    return changes.withColumn("merge_action", action).withColumn(
        "inspection_type", inspection_type
    )


def plan_merge(changes: DataFrame) -> DataFrame:
    """Add `merge_action` and `stored_project_sid` to `changes` that include their `stored` feed row."""
    merge_columns = {
        "stored_project_sid": F.col("stored.project_sid"),
        "stored_type": F.col("stored.inspection_type"),
        "is_stored": F.when(F.isnotnull("stored"), True),
    }
    return with_merge_action(changes.withColumns(merge_columns)).drop(
        "stored", "stored_type", "is_stored"
    )


def filter_accepted_changes(merge_plan: DataFrame) -> DataFrame:
    return merge_plan.filter("merge_action <> 'CONFLICT'")


def get_records_to_enrich(merge_plan: DataFrame, is_resumed: bool) -> DataFrame:
    """Return accepted changes for `build_feed_rows`. Only resumed runs keep `project_sid`, as tasks may have changed."""
    accepted = filter_accepted_changes(merge_plan)
    return accepted if is_resumed else accepted.drop("project_sid")


def get_conflicting_changes(merge_plan: DataFrame) -> DataFrame:
    """Return the changes that would violate the feed's unique key, each with a `reason`."""
    reason = F.expr(
        "'inspectionid is stored under ' || coalesce('project ' || stored_project_sid, 'no project')"
    )
    return (
        merge_plan.filter("merge_action = 'CONFLICT'")
        .withColumn("reason", reason)
        .drop("merge_action")
    )


def _select_task_keys(inserted: DataFrame) -> DataFrame:
    return inserted.select(to_bare_uuid("project_sid").alias("task_key"))


def mark_tasks_updated(staging: DataFrame, inserted: DataFrame) -> DataFrame:
    """Mark staging rows UPDATED where an inspection was inserted for them, adding `old_status` and `flipped`.

    Only staged UUIDs in plain hex match: they are not trimmed, decoded or stripped of hyphens.
    """
    projects = (
        pack_uuid_columns(_select_task_keys(inserted), "task_key")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return (
        join_aggregate(
            pack_uuid_columns(
                staging.withColumn("task_key", F.upper("task_uuid")), "task_key"
            ),
            projects,
            ["task_key"],
        )
        .withColumnRenamed("feed_status", "old_status")
        .selectExpr(
            "* EXCEPT (task_key, hit)",
            "if(hit, 'UPDATED', old_status) AS feed_status",
            "hit IS NOT NULL AND old_status IS DISTINCT FROM 'UPDATED' AS flipped",
        )
    )


def get_newly_updated_tasks(staging: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return the rows whose status `mark_tasks_updated` changes, prefiltering `staging` to minimize the shuffle."""
    prefiltered = approx_semi_join(
        staging, [F.upper("task_uuid")], _select_task_keys(inserted)
    )
    return mark_tasks_updated(prefiltered, inserted).filter("flipped")


def oversized_columns() -> Column:
    """Return the comma-separated names of a feed row's columns that exceed their byte limit; empty if none do."""
    checks = [
        f"if(octet_length({name}) > {limit}, '{name}', NULL)"
        for name, limit in FEED_BYTE_LIMITS.items()
    ]
    return F.expr(f"concat_ws(',', {', '.join(checks)})")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )
