"""JSON payloads for the receiver: archive documents and typed service requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.text import (
    base64_text,
    empty_to_null,
    normalize_space,
    null_to_empty,
    plain_decimal,
    trim_whitespace,
    remove_quotes_and_backslashes,
)
from drainfeed.functions.times import iso_offset_date_time
from drainfeed.settings import Settings

# Header fields of an inspection document, in order, as named by the receiver.
DOCUMENT_FIELDS = """
    InspectionID Inspection_Type Pip_Type Surveyed_By Certificate_Number Material WorkOrder PO_Number
    Project Additional_Info Inspection_Status Upstream_MH Downstream_MH Pipe_Segment_Reference
    Lateral_Segment_Reference Access_Point Manhole_Number Pipe_Use Cover_Shape Facility_ID Shape
    Access_Type MH_Use Wall_Material Bench_Material Channel_Material Wall_BySize Wall_Depth Elevation
    Frame_Material Height Up_Elevation Up_Grade_To_Invert Down_Elevation Down_Grade_To_Invert Street City
    Total_Length Year_Constructed Size Drainage_Area Feed_Status
""".split()

# Request header fields for each inspection type.
REQUEST_FIELDS = {
    "LACP": """
        InspectionID WorkOrder PO_Number Project Additional_Info Lateral_Segment_Reference Total_Length
        Size Pipe_Use Material Street City Drainage_Area
    """.split(),
    "MACP": """
        InspectionID Inspection_Type Pip_Type Upstream_MH Downstream_MH Pipe_Segment_Reference
        Lateral_Segment_Reference Manhole_Number Pipe_Use Cover_Shape Additional_Info Facility_Type
        Facility_ID FacilityOI Shape Access_Type MH_Use Material Wall_Material Bench_Material
        Channel_Material Wall_BySize Wall_Depth Elevation Height Up_Elevation Up_Grade_To_Invert
        Down_Elevation Down_Grade_To_Invert Street City Total_Length Year_Constructed Size Drainage_Area
        Feed_Status WorkOrder Project PO_Number
    """.split(),
    "PACP": """
        InspectionID WorkOrder Project PO_Number Additional_Info Pipe_Segment_Reference Total_Length
        Year_Constructed Pipe_Use Material Upstream_MH Downstream_MH Shape Drainage_Area Street City
        Height Up_Elevation Up_Grade_To_Invert Down_Elevation Down_Grade_To_Invert
    """.split(),
}

# Feed columns that describe the facility and should be populated in requests of each inspection type.
DESCRIPTIVE_FIELDS = {
    "MACP": "street manhole_number access_type mh_use wall_material wall_depth".split(),
    "PACP": """
        street pipe_segment_reference upstream_mh downstream_mh material pipe_use height total_length
        year_constructed
    """.split(),
    "LACP": "street lateral_segment_reference material pipe_use pipe_size total_length".split(),
}

ARCHIVE_SCHEMA = (
    "inspectionid string, project_sid string, file_name string, document string"
)
_DOCUMENT_SCHEMA = f"items array<struct<project_sid string, header struct<{', '.join(f'{name} string' for name in DOCUMENT_FIELDS)}>>>"


def _field_to_column(field: str) -> str:
    return "pipe_size" if field == "Size" else field.lower()


def with_base64(documents: DataFrame) -> DataFrame:
    return documents.withColumn("document_base64", base64_text("document"))


def _with_project_fields(projects: DataFrame, settings: Settings) -> DataFrame:
    run_time = F.lit(settings.run_time)
    return projects.withColumns(
        {
            "account_sid": F.lit(settings.account_sid),
            "name": null_to_empty("wotasktitle"),
            "status": F.lit("active"),
            "goal_state": F.lit("autocode_complete"),
            "date_started": F.coalesce(
                iso_offset_date_time("plndstrtdate_dttm"), run_time
            ),
            "date_due": F.coalesce(iso_offset_date_time("plndcompdate_dttm"), run_time),
        }
    ).withColumn("estimated_completion_date", F.col("date_due"))


def _build_project_json(settings: Settings) -> Column:
    specs = {
        "pacp": settings.pacp_spec_sid,
        "lacp": settings.lacp_spec_sid,
        "macp": settings.macp_spec_sid,
    }
    project = F.struct(
        F.col("project_sid").alias("sid"),
        F.struct(F.col("account_sid").alias("sid")).alias("account"),
        "name",
        "status",
        "goal_state",
        F.lit(settings.project_notes).alias("notes"),
        *[
            F.struct(F.lit(sid).alias("sid")).alias(f"{spec_type}_project_spec")
            for spec_type, sid in specs.items()
        ],
        F.lit(False).alias("run_autocode_on_upload"),
        "date_started",
        "estimated_completion_date",
        "date_due",
        "date_finished",
        *[
            F.lit(0).alias(f"{spec_type}_expected_{metric}")
            for spec_type in specs
            for metric in ("inspection_count", "linear_feet")
        ],
    )
    return F.to_json(project, {"ignoreNullFields": "false"})


def project_documents(projects: DataFrame, settings: Settings) -> DataFrame:
    """Build each project's archive document and its base64 encoding, leaving `date_finished` null."""
    return (
        _with_project_fields(projects, settings)
        .withColumn("date_finished", F.lit(None).cast("string"))
        .select(
            "project_sid", "staging_id", _build_project_json(settings).alias("document")
        )
        .transform(with_base64)
    )


def project_requests(projects: DataFrame, settings: Settings) -> DataFrame:
    """Build each project's create-project request. The service requires `date_finished`, so the due date is used."""
    return (
        _with_project_fields(projects, settings)
        .withColumn("date_finished", F.col("date_due"))
        .select(
            "project_sid",
            "account_sid",
            "name",
            "status",
            "goal_state",
            "date_started",
            "estimated_completion_date",
            "date_due",
            "date_finished",
            _build_project_json(settings).alias("request"),
        )
    )


def _build_inspection_json(fields: list[str]) -> Column:
    """Serialize an inspection header in its JSON envelope, omitting null fields."""
    header = ", ".join(f"{_field_to_column(field)} AS {field}" for field in fields)
    envelope = F.expr(
        f"struct(array(struct(project_sid, struct({header}) AS header)) AS items)"
    )
    return F.to_json(envelope, {"ignoreNullFields": "true"})


def _clean_document_text(column: str, dtype: str | None) -> Column:
    if dtype is None:
        return F.lit("")
    if dtype == "double":
        return null_to_empty(plain_decimal(F.col(column)))
    if dtype != "string":
        return null_to_empty(F.col(column).cast("string"))
    return normalize_space(
        remove_quotes_and_backslashes(column) if column == "additional_info" else column
    )


def inspection_documents(inspections: DataFrame) -> DataFrame:
    """Build each inspection's archive document, with every field present as a normalized string."""
    dtypes = dict(inspections.dtypes)
    columns = ["project_sid", *map(_field_to_column, DOCUMENT_FIELDS)]
    cleaned = inspections.select(
        F.col("inspectionid").alias("stored_id"),
        *[
            _clean_document_text(column, dtypes.get(column)).alias(column)
            for column in columns
        ],
    )
    return cleaned.select(
        F.col("stored_id").alias("inspectionid"),
        "project_sid",
        F.expr(
            "concat('inspect_', project_sid, '_', inspectionid, '.json') AS file_name"
        ),
        _build_inspection_json(DOCUMENT_FIELDS).alias("document"),
    )


def build_archive_rows(
    inspections: DataFrame, partitioned_by_project: bool = False
) -> DataFrame:
    """Build documents in `ARCHIVE_SCHEMA`, clustered by project so that a project lookup scans few files.

    Rebalancing splits a skewed project across many files. Unlike a global sort, it does not compute its input twice.
    The shuffle is skipped if the input is already `partitioned_by_project`.
    """
    partitioned = (
        inspections
        if partitioned_by_project
        else inspections.hint("rebalance", "project_sid")
    )
    return inspection_documents(
        partitioned.sortWithinPartitions("project_sid", "inspectionid")
    )


def _select_request_fields(inspections: DataFrame) -> DataFrame:
    select_exprs = [
        f"nullif({name}, '') AS {name}" if dtype == "string" else name
        for name, dtype in inspections.dtypes
    ]
    return inspections.withColumn(
        "kind", trim_whitespace("inspection_type")
    ).selectExpr("kind", *select_exprs)


def inspection_requests(inspections: DataFrame, inspection_type: str) -> DataFrame:
    """Return inspections of one type with their request JSON, request fields and count of populated fields."""
    fields = REQUEST_FIELDS[inspection_type]
    columns = [_field_to_column(field) for field in fields]
    field_count = F.expr(" + ".join(f"int({column} IS NOT NULL)" for column in columns))
    return (
        _select_request_fields(inspections)
        .filter(F.col("kind") == inspection_type)
        .select(
            *dict.fromkeys(["inspectionid", "project_sid", *columns]),
            field_count.alias("field_count"),
            _build_inspection_json(fields).alias("request"),
        )
    )


def build_routed_requests(inspections: DataFrame) -> DataFrame:
    """Return `kind` and `request` for every inspection of a known type, in a single pass."""
    inspection_type = F.col("kind")
    request = F.coalesce(
        *[
            F.when(inspection_type == name, _build_inspection_json(fields))
            for name, fields in REQUEST_FIELDS.items()
        ]
    )
    return (
        _select_request_fields(inspections)
        .filter(inspection_type.isin(*REQUEST_FIELDS))
        .select("kind", request.alias("request"))
    )


def parse_documents(archive: DataFrame) -> DataFrame:
    """Parse archived documents into typed rows. `unreadable` holds the raw text of malformed documents."""
    parsed = F.from_json(
        "document",
        f"{_DOCUMENT_SCHEMA}, broken string",
        {"columnNameOfCorruptRecord": "broken"},
    )
    items = archive.withColumn("parsed", parsed).selectExpr(
        "file_name",
        "document",
        "if(parsed.broken IS NULL, get(parsed.items, 0), NULL) AS item",
    )
    populated_count_sql = " + ".join(
        f"if(item.header.{field} <> '', 1, 0)" for field in DOCUMENT_FIELDS
    )
    string_fields = (
        "InspectionID",
        "Inspection_Type",
        "Project",
        "Additional_Info",
        "Street",
    )
    return items.select(
        "file_name",
        empty_to_null("item.project_sid").alias("project_sid"),
        *[
            empty_to_null(f"item.header.{field}").alias(field.lower())
            for field in string_fields
        ],
        F.col("item.header.Total_Length").try_cast("double").alias("total_length"),
        F.col("item.header.Year_Constructed").try_cast("int").alias("year_constructed"),
        F.expr(populated_count_sql).alias("filled_fields"),
        F.when(F.col("item.header").isNull(), null_to_empty("document")).alias(
            "unreadable"
        ),
    )
