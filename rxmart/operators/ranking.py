"""Top-k and min/max-row operators that avoid shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, pmod, struct, xxhash64

Order = Sequence[Column | str]

_NUM_SALTS = 256


def with_row_number(
    df: DataFrame, order_by: Order, keys: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Prepend a 1-based row number. For small groups only: each is sorted in a single task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.select(row_number.alias(name), "*")


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task emits only its local top `k`."""
    return with_row_number(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position` in the group.

    For `k` up to `windowGroupLimitThreshold`, Spark limits each group per task before the
    shuffle. For larger `k`, taking the top `k` of each salted subgroup first has the same effect.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), _NUM_SALTS))
        df = _filter_top_k(salted, [*keys, "_salt"], order_by, k).drop(
            "_salt", "position"
        )
    return _filter_top_k(df, keys, order_by, k)


def _filter_top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    return with_row_number(df, order_by, keys).filter(col("position") <= k)


def min_row_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each group's row with the smallest `order_by` values. Negate a number to reverse it."""
    return _select_row_per_group(min_by, df, keys, order_by)


def max_row_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each group's row with the largest `order_by` values."""
    return _select_row_per_group(max_by, df, keys, order_by)


def _select_row_per_group(
    agg_func, df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )
