"""Build and filter tables that contain both total rows and detail rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, grouping, lit, when


class Level(Enum):
    """Sentinel filter value that selects all aggregation levels."""

    EACH = "each"


EACH = Level.EACH


def with_totals(
    df: DataFrame,
    keys: Sequence[str],
    total_labels: Mapping[str, object],
    *measures: Column,
) -> DataFrame:
    """Aggregate by `keys` plus every combination of the `total_labels` columns, in one pass.

    `total_labels` maps a column to the label of its total row. Totals are computed from the input,
    so distinct counts stay exact. Rows that already have the label count only toward the total.
    """
    grouping_sets = [
        [*keys, *dimensions]
        for size in range(len(total_labels) + 1)
        for dimensions in combinations(total_labels, size)
    ]
    flag_cols = {name: f"_total_{name}" for name in total_labels}
    grouped = df.groupingSets(grouping_sets, *keys, *total_labels).agg(
        *measures,
        *[(grouping(name) == 1).alias(flag) for name, flag in flag_cols.items()],
    )
    for name, label in total_labels.items():
        is_total = col(flag_cols[name])
        value = col(name)
        grouped = grouped.filter(is_total | ~value.eqNullSafe(label)).withColumn(
            name, when(is_total, lit(label)).otherwise(value)
        )
    return grouped.drop(*flag_cols.values())


def with_partition_local_totals(
    df: DataFrame,
    keys: Sequence[str],
    total_labels: Mapping[str, object],
    *measures: Column,
) -> DataFrame:
    """Like `with_totals`, for high-cardinality `keys` with a bounded number of rows per key.

    Partial aggregation barely reduces such data, so rows are exploded per level after the shuffle.
    """
    df = df.repartition(*keys)
    for name, label in total_labels.items():
        value, total = col(name), lit(label)
        levels = when(value.eqNullSafe(total), array(total)).otherwise(
            array(value, total)
        )
        df = df.withColumn(name, explode(levels))
    return df.groupBy(*keys, *total_labels).agg(*measures)


def select_level(
    df: DataFrame, column: str, value: object, total_label: object
) -> DataFrame:
    """Filter a table with totals by `value`. `None` selects the total rows; `EACH` keeps all rows."""
    if value is EACH:
        return df
    return df.filter(col(column) == (total_label if value is None else value))
