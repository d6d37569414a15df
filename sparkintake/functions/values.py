"""Parse numbers and dates in Brazilian formats. Unparseable cells return null.

Each cast is guarded by a regex. The regex defines the accepted format independently of the session's ANSI and parser
settings, and avoids the cost of Spark throwing and catching an exception for every invalid cell.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"

# Matches numbers that are guaranteed to parse as both an integer and a decimal.
SIMPLE_NUMBER_PATTERN = r"^[0-9][0-9.]{0,8}+(?:,[0-9]*+)?+\z"

_PADDING = r"[\x00-\x20]*+"
_MANTISSA = r"[+-]?(?:[0-9]++(?:,[0-9]*+)?|,[0-9]++)"
_SMALL_INTEGER = r"^[0-9]{1,9}\z"
_INTEGER = rf"^{_PADDING}([+-]?)(?=[0-9,])0*+([0-9]{{0,10}})(?:,[0-9]*+)?{_PADDING}\z"
_PLAIN_DECIMAL = rf"^{_PADDING}{_MANTISSA}{_PADDING}\z"
_SCIENTIFIC_DECIMAL = rf"^{_PADDING}{_MANTISSA}[eE][+-]?[0-9]++{_PADDING}\z"
_THOUSANDS = rf"^{_PADDING}[+-]?[0-9]{{1,3}}(?:\.[0-9]{{3}})++(?:,[^.]*+|{_PADDING})\z"

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_DATE = rf"^{_DAY}/{_MONTH}/[0-9]{{1,5}}\z"
_TIMESTAMP = (
    rf"^[0-9]{{4}}-{_MONTH}-{_DAY} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _strip_dots(cell: Column) -> Column:
    return F.replace(cell, F.lit("."))


def integer_value(cell: Column) -> Column:
    """Parse a cell as a 32-bit integer, ignoring dots in any position and truncating the fractional part."""
    stripped = _strip_dots(cell)
    integer_part = F.regexp_replace(stripped, _INTEGER, r"$1\0$2")
    return (
        F.when(cell.rlike(_SMALL_INTEGER), cell)
        .when(stripped.rlike(_INTEGER), integer_part)
        .try_cast("int")
    )


def decimal_value(cell: Column) -> Column:
    """Parse a cell as a decimal with scale 2, ignoring dots in any position and rounding half away from zero."""
    stripped = _strip_dots(cell)
    number = F.replace(stripped, F.lit(","), F.lit("."))
    # Rescaling a value like 1e-999999999 would take hours in the decimal cast, so replace tiny values with zero first.
    scientific = F.when(F.abs(number.try_cast("double")) < 0.001, "0").otherwise(number)
    return (
        F.when(stripped.rlike(_PLAIN_DECIMAL), number)
        .when(stripped.rlike(_SCIENTIFIC_DECIMAL), scientific)
        .try_cast(AMOUNT_TYPE)
    )


def date_value(cell: Column) -> Column:
    """Parse a day/month/year cell as a date. Two-digit years are not expanded, so 24 is not 2024."""
    iso_date = F.concat_ws(
        "-",
        F.lpad(F.substring(cell, 7, 5), 5, "0"),
        F.substring(cell, 4, 2),
        F.substring(cell, 1, 2),
    )
    return F.when(cell.rlike(_DATE), iso_date).try_cast("date")


def timestamp_value(cell: Column) -> Column:
    """The wall-clock time in a cell written exactly ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(cell.rlike(_TIMESTAMP), cell).try_cast("timestamp_ntz")


def timestamp_day(cell: Column) -> Column:
    """Return the date part of ``timestamp_value`` without casting the full timestamp."""
    return F.when(cell.rlike(_TIMESTAMP), F.substring(cell, 1, 10)).try_cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp or ISO string to ``timestamp_ntz`` without fractional seconds, or null if it is invalid."""
    parsed = timestamp.try_cast("timestamp_ntz")
    return F.substring_index(parsed.cast("string"), ".", 1).try_cast("timestamp_ntz")


def has_misplaced_dot(cell: Column) -> Column:
    """Check whether a number contains a dot that is not a valid thousands separator, as in ``12.50``."""
    return cell.contains(".") & ~cell.rlike(_THOUSANDS)


def decimal_places(cell: Column) -> Column:
    """Return the number of decimal places needed to represent a value exactly, which is 0 or less for integers."""
    stripped = _strip_dots(cell)
    fraction = F.regexp_extract(stripped, ",([0-9]*)", 1)
    digits = F.replace(F.regexp_extract(stripped, "[0-9,]+", 0), F.lit(","))
    significant_digits = F.rtrim(digits, F.lit("0"))
    exponent = F.coalesce(
        F.regexp_substr(stripped, F.lit("(?<=[eE])[+-]?[0-9]+")).try_cast("double"),
        F.lit(0),
    )
    trailing_zeros = F.length(digits) - F.length(significant_digits)
    return F.when(significant_digits == "", 0).otherwise(
        F.length(fraction) - trailing_zeros - exponent
    )
