"""Classify facilities by inspection kind and map their IDs and codes to the receiver's format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from drainfeed.functions import ColumnOrName
from drainfeed.functions.text import empty_to_null, normalize_text

# MACP: manhole or catch basin. PACP: pipe. LACP: service lateral.
INSPECTION_KINDS = ("MACP", "PACP", "LACP")

# Values of `facilitytype`.
MANHOLE = 1
CATCH_BASIN = 2
SERVICE_CONNECTION = 4
PIPE = 8
UNKNOWN = 10

# Values of `unknfactype`: the presumed type of a facility whose type is unknown.
CATCH_BASIN_LIKE_TYPES = (2,)
MANHOLE_LIKE_TYPES = (3,)
PIPE_LIKE_TYPES = (4, 5, 6, 7, 8)
LATERAL_LIKE_TYPES = (6, 7)

_KIND_RULES = {
    "MACP": ((MANHOLE, CATCH_BASIN), MANHOLE_LIKE_TYPES + CATCH_BASIN_LIKE_TYPES),
    "PACP": ((PIPE,), PIPE_LIKE_TYPES),
    "LACP": ((SERVICE_CONNECTION,), LATERAL_LIKE_TYPES),
}

# The receiver's use codes, which identify what a structure, pipe or lateral carries.
_NON_SEWER_USE_CODES = {"WATER": "XX", "NOT APPLICABLE": "XX", "N/A": "XX", "NA": "XX"}
STRUCTURE_USE_CODES = {
    "COMBINED": "CB",
    "FOUNDATION DRAIN": "ZZ",
    "NOT APPLICABLE": "ZZ",
    "SANITARY": "SS",
    "STORM": "SW",
}
PIPE_USE_CODES = {
    "COMBINED": "CB",
    "FOUNDATION": "PN",
    "SANITARY": "SS",
    "STORM": "SW",
    **_NON_SEWER_USE_CODES,
}
LATERAL_USE_CODES = {
    "FOUNDATION": "PN",
    "SANITARY": "SS",
    "STORM": "SW",
    **_NON_SEWER_USE_CODES,
}
LEGACY_USE_CODES = {
    "COMBINED": "CB",
    "FOUNDATION DRAIN": "PN",
    "SANITARY": "SS",
    "STORM": "SW",
    **_NON_SEWER_USE_CODES,
}


def matches_facility_type(
    types: Sequence[int] = (), or_like: Sequence[int] = ()
) -> Column:
    """Check whether a `facilities` row has a type in `types`, or is unknown with a presumed type in `or_like`."""
    facility_type = F.col("facilitytype")
    return facility_type.isin(*types) | (
        (facility_type == UNKNOWN) & F.col("unknfactype").isin(*or_like)
    )


def is_catch_basin() -> Column:
    return matches_facility_type([CATCH_BASIN], or_like=CATCH_BASIN_LIKE_TYPES)


def has_inspection_kind(kind: str) -> Column:
    """Check whether inspection `kind` applies to a facility. Presumed laterals match both PACP and LACP."""
    return matches_facility_type(*_KIND_RULES[kind])


def first_matching_kind(priority: Sequence[str] = INSPECTION_KINDS) -> Column:
    """Return the first inspection kind in `priority` that applies to a facility, or null if none does."""
    return F.coalesce(*[F.when(has_inspection_kind(kind), kind) for kind in priority])


def lookup_use_code(use: ColumnOrName, codes: Mapping[str, str]) -> Column:
    """Normalize a free-text `use` value and look it up in `codes`, one of the `*_USE_CODES` mappings."""
    code_map = F.str_to_map(
        F.lit(",".join(f"{value}:{code}" for value, code in codes.items()))
    )
    return F.try_element_at(code_map, normalize_text(use))


def strip_prefix(text: ColumnOrName, pattern: str) -> Column:
    """Remove one leading match of `pattern`, returning null if the result is empty."""
    return empty_to_null(F.regexp_replace(text, rf"\A(?:{pattern})", ""))


def manhole_number(facility_id: ColumnOrName) -> Column:
    """Strip the prefix from a structure ID: CB for catch basins, MH otherwise."""
    return F.when(is_catch_basin(), strip_prefix(facility_id, "CB")).otherwise(
        strip_prefix(facility_id, "MH")
    )


def pipe_reference(pipe_id: ColumnOrName) -> Column:
    """Strip a case-insensitive PIP or CBL prefix from a pipe ID."""
    return strip_prefix(pipe_id, "(?i)PIP|CBL")


def lateral_reference(connection_id: ColumnOrName) -> Column:
    """Return a connection ID up to its last hyphen, or the whole ID if it has no hyphen or only a leading one."""
    return empty_to_null(F.regexp_replace(connection_id, r"(?!\A)-[^-]*+\z", ""))


def before_last_hyphen(text: ColumnOrName) -> Column:
    """Like `lateral_reference`, but return null if the only hyphen is the first character."""
    return empty_to_null(F.regexp_replace(text, r"-[^-]*+\z", ""))


def area_label(area: ColumnOrName) -> Column:
    return F.coalesce(normalize_text(area), F.lit("UNKNOWN"))


def valid_length_or_zero(length: Column) -> Column:
    """Return `length` if it is finite and positive, otherwise 0. The sources use 0 and -1 for unknown lengths."""
    return F.when((length > 0) & (length < float("inf")), length).otherwise(0.0)
