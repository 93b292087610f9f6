"""Sets of days within a month, stored as integer bitmasks with the first of the month as bit 0.

A set consists of a `month_start` and a `days` bitmask. Each day has its own bit, so distinct days
can be combined by addition and removed by subtraction. A minimum or a distinct count could not be
updated this way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    date_add,
    expr,
    getbit,
    length,
    lit,
    posexplode,
    trunc,
)

_MAX_DAYS_IN_MONTH = 31


def as_day_sets(df: DataFrame) -> DataFrame:
    """Add `month_start` and a `days` bitmask containing only the row's `day`."""
    bit = expr("shiftleft(1L, dayofmonth(day) - 1)")
    return df.withColumns({"month_start": trunc("day", "month"), "days": bit})


def earliest_day() -> Column:
    """Return the earliest day in a non-empty set."""
    lowest_bit = col("days").bitwiseAND(-col("days"))
    return date_add("month_start", bit_count(lowest_bit - 1))


def latest_day() -> Column:
    """Return the latest day in a non-empty set."""
    return date_add("month_start", length(F.bin("days")) - 1)


def count_per_day(
    day_sets: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the sets containing each `day` per group, without exploding the individual sets."""
    counts = array(
        *(F.sum(getbit("days", lit(bit))) for bit in range(_MAX_DAYS_IN_MONTH))
    )
    return (
        day_sets.groupBy("month_start", *keys)
        .agg(counts.alias("counts"))
        .select("month_start", *keys, posexplode("counts").alias("bit", output_col))
        .filter(col(output_col) > 0)
        .select(date_add("month_start", "bit").alias("day"), *keys, output_col)
    )
