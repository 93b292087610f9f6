"""Date and TIMESTAMP_NTZ expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    lit,
    regexp_replace,
    rpad,
    substring,
    timestamp_add,
    when,
)

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Date formats used in the drug registry: 5/3/2024, and 03/2027, 032027 or 32027.
_DAY_MONTH_YEAR_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_MONTH_YEAR_PATTERN = r"\A(\d{1,2})/?(?!0000)(\d{4})\z"


def month_label(day: date) -> str:
    """Format a Python date as yyyy-MM, which sorts chronologically."""
    return day.isoformat()[:7]


def month_of(day: Column | str) -> Column:
    """Format a date column as yyyy-MM, aliased to `month`."""
    return date_format(day, "yyyy-MM").alias("month")


def to_micros(moment: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    seconds = (moment - expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ; the inverse of `to_micros`."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def millisecond_text(moment: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss.SSS', truncating to milliseconds."""
    text = moment.cast("string")
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 3), 3, "0")
    )


def registry_date(text: Column) -> Column:
    """Parse a registry date. A missing day defaults to the 1st; invalid dates become null."""
    iso_text = when(
        text.rlike(_DAY_MONTH_YEAR_PATTERN),
        regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1"),
    ).when(
        text.rlike(_MONTH_YEAR_PATTERN),
        regexp_replace(text, _MONTH_YEAR_PATTERN, "$2-$1-1"),
    )
    return iso_text.try_cast("date")
