"""Monthly time series metrics. Each series has one row per month, so it stays small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, max_by, min_by, when

from rxmart.functions.dates import month_of
from rxmart.functions.numbers import nearest_quotient, total


def sum_by_month(
    daily: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum `value_col` by key and by the month of `day`. Months with no rows are omitted."""
    return daily.groupBy(*keys, month_of("day")).agg(total(value_col))


def running_total(
    series: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `running_total`, the cumulative sum of each series through the row's month."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.withColumn("running_total", F.sum(value_col).over(cumulative_window))


def mark_latest(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `is_latest`, true for the last month of each series."""
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    return series.withColumn("is_latest", next_month.isNull())


def closed_month_trend(
    series: DataFrame, value_col: str, open_month: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the average monthly change from the first to the last month before `open_month`.

    The open month is excluded because its incomplete data would look like a decline.
    """
    closed_month = when(col("month") < open_month, col("month"))
    num_months = count(closed_month)
    first = min_by(value_col, closed_month)
    last = max_by(value_col, closed_month)
    return series.groupBy(*keys).agg(
        num_months.alias("closed_months"),
        first.alias(f"first_{value_col}"),
        last.alias(f"last_{value_col}"),
        nearest_quotient(last - first, num_months - 1).alias("monthly_growth"),
        (count_if(col("month") == open_month) > 0).alias("has_partial_month"),
    )
