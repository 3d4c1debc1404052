"""String trimming, normalization and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from drainfeed.functions import ColumnOrName

# Enough optional decimal places to format the smallest double without scientific notation.
_ALL_DECIMAL_PLACES = "0." + "#" * 340


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def truncate(text: ColumnOrName, length: int) -> Column:
    """Return the first `length` code points."""
    return F.substring(text, 1, length)


def concat_with_separator(
    first: ColumnOrName, separator: str, second: ColumnOrName
) -> Column:
    """Concatenate two values, keeping the separator even if either is null."""
    return F.concat_ws("", first, F.lit(separator), second)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase free text for comparison, returning null if it is blank."""
    return F.upper(empty_to_null(F.trim(text)))


def _whitespace_run_pattern(whitespace_class: str) -> str:
    """Build a regex for whitespace runs, skipping single spaces, which are most common and need no replacement."""
    return f"{whitespace_class}(?:{whitespace_class}++|(?<! ))"


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to one space and trim the result."""
    return F.trim(F.regexp_replace(text, _whitespace_run_pattern(r"\s"), " "))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim space, tab, CR and LF, the characters that the receiver treats as whitespace."""
    return F.btrim(text, F.lit(" \t\r\n"))


def normalize_space(text: ColumnOrName) -> Column:
    """Collapse each run of space, tab, CR and LF to one space and trim the result. Null becomes an empty string."""
    return null_to_empty(
        F.trim(F.regexp_replace(text, _whitespace_run_pattern(r"[ \t\r\n]"), " "))
    )


def remove_quotes_and_backslashes(text: ColumnOrName) -> Column:
    return F.replace(F.replace(text, F.lit("\\")), F.lit('"'))


def base64_text(text: ColumnOrName) -> Column:
    """Encode UTF-8 text as padded standard base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(F.encode(text, "UTF-8")), F.lit("\r\n"))


def plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation or trailing zeros, e.g. 200, 0.5, 0.00001."""
    number_str = (number + 0.0).cast("string")
    return (
        F.when(
            number_str.contains("E"),
            F.call_function("format_number", number, F.lit(_ALL_DECIMAL_PLACES)),
        )
        .when(number_str.endswith(".0"), F.substring_index(number_str, ".", 1))
        .otherwise(number_str)
    )
