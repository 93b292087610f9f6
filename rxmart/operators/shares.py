"""Percentage shares of an aggregated distribution with one row per slice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number, when

from rxmart.functions.numbers import zero_if_null, percent
from rxmart.markers import OTHERS

MIN_SLICE_PCT = 2


def share_of_total(
    slices: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Add `pct`, each slice's percentage of its group's total in the input, or 0 if that is 0."""
    group_total = F.sum(value_col).over(Window.partitionBy(*keys))
    return slices.withColumn(
        "pct", zero_if_null(percent(col(value_col), group_total, decimals))
    )


def group_small_slices(
    slices: DataFrame,
    label_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    min_pct: int = MIN_SLICE_PCT,
) -> DataFrame:
    """Build donut chart data per group: largest slices first, small ones merged into `OTHERS` last.

    Adds `position`, `pct`, the cumulative `start_pct` and `end_pct`, the group's `total` and its
    number of `slices` before merging.
    """
    group_window = Window.partitionBy(*keys)
    value = col(value_col)
    group_total = col("total")
    with_group_stats = slices.withColumns(
        {
            "total": F.sum(value_col).over(group_window),
            "slices": count("*").over(group_window),
        }
    )
    is_small = value * 100 < group_total * min_pct
    merged = with_group_stats.groupBy(
        *keys,
        "total",
        "slices",
        is_small.alias("_small"),
        when(is_small, OTHERS).otherwise(col(label_col)).alias(label_col),
    ).agg(F.sum(value_col).alias(value_col))

    ordered_window = group_window.orderBy(
        "_small", desc(value_col), asc_nulls_last(label_col)
    )
    running_sum = F.sum(value_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return merged.select(
        *keys,
        row_number().over(ordered_window).alias("position"),
        label_col,
        value_col,
        percent(value, group_total).alias("pct"),
        percent(running_sum - value, group_total).alias("start_pct"),
        percent(running_sum, group_total).alias("end_pct"),
        "total",
        "slices",
    )
