"""Validate and convert the UUID formats used for storage, comparison, staging and delivery."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions import ColumnOrName
from drainfeed.functions.text import empty_to_null

_GROUP_LENGTHS = (8, 4, 4, 4, 12)
_UUID_BYTES = 16
_HEX = "[0-9A-Fa-f]"
_BASE64 = "[A-Za-z0-9+/]"
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))

# Staged UUID formats in match order. Order matters because hex is also valid base64.
_STAGED_FORMAT_PATTERNS = {
    "HEX": f"{_HEX}{{32}}",
    "HYPHENATED": "-".join(f"{_HEX}{{{length}}}" for length in _GROUP_LENGTHS),
    "BASE64": f"{_BASE64}{{22}}(?:==)?",
    "PASSED": f"(?:{_BASE64}{{4}})*+(?:{_BASE64}{{2}}(?:==)?|{_BASE64}{{3}}=?)?",
}

# Formats that `pack_uuid` compacts, as (hex letter range, separator), keyed by the marker that follows the 16 bytes.
_UUID_FORMATS_BY_MARKER = {
    "": ("a-f", "-"),
    "01": ("A-F", "-"),
    "02": ("a-f", ""),
    "03": ("A-F", ""),
}


def _matches_format(text: ColumnOrName, *formats: str) -> Column:
    return F.rlike(
        text,
        F.lit(rf"\A(?:{'|'.join(_STAGED_FORMAT_PATTERNS[fmt] for fmt in formats)})\z"),
    )


def _hyphenate(bare_uuid: Column) -> Column:
    groups = "".join(f"(.{{{length}}})" for length in _GROUP_LENGTHS)
    return F.regexp_replace(F.lower(bare_uuid), rf"(?s)\A{groups}\z", "$1-$2-$3-$4-$5")


def remove_hyphens(uuid: ColumnOrName) -> Column:
    return F.replace(uuid, F.lit("-"))


def canonicalize_uuid(uuid: ColumnOrName) -> Column:
    """Lowercase a UUID and remove its hyphens, then format it as 8-4-4-4-12 if 32 characters remain."""
    return _hyphenate(remove_hyphens(uuid))


def canonical_uuid(uuid: ColumnOrName) -> Column:
    """Return the canonical UUID that the feed stores as an ID, or null if the result is empty."""
    return _hyphenate(empty_to_null(remove_hyphens(uuid)))


def is_canonical_uuid(uuid: Column) -> Column:
    """Check whether `uuid` is lowercase 8-4-4-4-12 hex, the format used when sending projects."""
    return _matches_format(uuid, "HYPHENATED") & (F.lower(uuid) == uuid)


def to_bare_uuid(uuid: ColumnOrName) -> Column:
    """Uppercase a UUID and remove its hyphens, returning null if the result is empty."""
    return F.upper(empty_to_null(remove_hyphens(uuid)))


def match_key(uuid: ColumnOrName) -> Column:
    """Build an ID comparison key that ignores surrounding spaces, hyphens and case."""
    return to_bare_uuid(F.trim(uuid))


def is_well_formed_uuid(uuid: ColumnOrName) -> Column:
    """Check whether `uuid` is 32 hex digits, ignoring hyphens. Null input returns false."""
    return F.coalesce(_matches_format(remove_hyphens(uuid), "HEX"), F.lit(False))


def uuid_bytes(uuid: ColumnOrName) -> Column:
    """Convert a UUID to its 16 bytes, or null if it is malformed."""
    return F.when(is_well_formed_uuid(uuid), F.unhex(remove_hyphens(uuid)))


def pack_uuid(name: str) -> Column:
    """Encode a string column as binary to reduce shuffle size.

    UUIDs become 16 bytes plus a format marker. Any other string is prefixed with 17 zero bytes.
    """
    cases = ""
    for marker, (hex_letters, separator) in _UUID_FORMATS_BY_MARKER.items():
        pattern = separator.join(
            f"[0-9{hex_letters}]{{{length}}}" for length in _GROUP_LENGTHS
        )
        cases += rf"WHEN {name} RLIKE r'\A{pattern}\z' THEN unhex(replace({name}, '-')) || X'{marker}' "
    return F.expr(
        f"CASE {cases} ELSE X'{bytes(_UUID_BYTES + 1).hex()}' || binary({name}) END"
    )


def unpacked_uuid(name: str) -> Column:
    """Restore the exact original string from a column encoded by `pack_uuid`."""
    cases = ""
    spans = zip(accumulate(_GROUP_LENGTHS, initial=0), _GROUP_LENGTHS)
    groups = ", ".join(
        f"hex(substr({name}, {start // 2 + 1}, {length // 2}))"
        for start, length in spans
    )
    for marker, (hex_letters, separator) in _UUID_FORMATS_BY_MARKER.items():
        hex_expr = (
            f"concat_ws('{separator}', {groups})"
            if separator
            else f"hex(substr({name}, 1, {_UUID_BYTES}))"
        )
        uuid_expr = hex_expr if hex_letters.isupper() else f"lower({hex_expr})"
        cases += (
            f"WHEN substr({name}, {_UUID_BYTES + 1}, 1) = X'{marker}' THEN {uuid_expr} "
        )
    return F.expr(f"CASE {cases} ELSE string(substr({name}, {_UUID_BYTES + 2})) END")


def pack_uuid_columns(df: DataFrame, *uuid_columns: str) -> DataFrame:
    """Apply `pack_uuid` to each of `uuid_columns` that exists in `df`."""
    return df.withColumns(
        {name: pack_uuid(name) for name in uuid_columns if name in df.columns}
    )


def unpack_uuid_columns(df: DataFrame, *uuid_columns: str) -> DataFrame:
    return df.withColumns(
        {name: unpacked_uuid(name) for name in uuid_columns if name in df.columns}
    )


def _trim_staged_uuid(uuid: ColumnOrName) -> Column:
    return empty_to_null(F.btrim(uuid, F.lit(_SPACE_AND_CONTROLS)))


def classify_staged_uuid(uuid: ColumnOrName) -> Column:
    """Classify a staged UUID as MISSING, HEX, HYPHENATED, BASE64 (16 bytes), PASSED (other base64) or INVALID."""
    trimmed = _trim_staged_uuid(uuid)
    result = F.when(trimmed.isNull(), "MISSING")
    for fmt in _STAGED_FORMAT_PATTERNS:
        result = result.when(_matches_format(trimmed, fmt), fmt)
    return result.otherwise("INVALID")


def decode_staged_uuid(uuid: ColumnOrName) -> Column:
    """Decode a staged UUID to a project ID, or null if it is missing or invalid."""
    trimmed = _trim_staged_uuid(uuid)
    return (
        F.when(
            _matches_format(trimmed, "HEX", "HYPHENATED"), canonicalize_uuid(trimmed)
        )
        .when(
            _matches_format(trimmed, "BASE64"), _hyphenate(F.hex(F.unbase64(trimmed)))
        )
        .when(_matches_format(trimmed, "PASSED"), trimmed)
    )
