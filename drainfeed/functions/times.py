"""Date and time functions, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from drainfeed.functions import ColumnOrName

MICROS_PER_SECOND = 1_000_000

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_PLANNED_DATE_PATTERN = rf"(?i)\A\d{{4}}-\d\d-\d\d(?: {_TIME_PATTERN}|T{_TIME_PATTERN}(?:{_UTC_OFFSET_PATTERN})?)?\z"


def iso_offset_date_time(text: ColumnOrName) -> Column:
    """Format a date with optional time and offset as a full ISO offset date-time, or null if it is invalid.

    Uses string operations because casting to a timestamp would lose both the offset and nanosecond precision.
    """
    date_part = F.substring(text, 1, 10)
    time_part = F.regexp_extract(text, r"\A.{11}([\d:]+)", 1)
    padded_time = F.when(time_part == "", "00:00:00").otherwise(
        F.rpad(time_part, 8, ":00")
    )
    fraction = F.regexp_extract(text, r"\.\d*[1-9]", 0)
    offset = F.coalesce(
        F.regexp_substr(text, F.lit(r"[+-](?!00:00)\d\d:\d\d\z")), F.lit("Z")
    )
    is_valid = (
        F.rlike(text, F.lit(_PLANNED_DATE_PATTERN))
        & date_part.try_cast("date").isNotNull()
    )
    return F.when(
        is_valid, F.concat(date_part, F.lit("T"), padded_time, fraction, offset)
    )


def gmt_to_local(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a GMT timestamp to local time in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp)


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM, or `unknown` if it is null."""
    return F.coalesce(
        F.substring(F.to_date(timestamp).cast("string"), 1, 7), F.lit("unknown")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two TIMESTAMP_NTZ values."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds between two TIMESTAMP_NTZ values, rounded down."""
    return floor_div(micros_between(start, end), 1000)
