"""Views of reserved prescription numbers: availability, usage, and issuers without a pool.

A pool is one doctor's numbers for one document type. Pools have no history, so the period filter
applies only to the issued documents they are compared with. The state filter uses the doctor's
registration state for pools and the unit's state for issued documents.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit

from rxmart import tables
from rxmart.functions.numbers import zero_if_null, percent, total
from rxmart.mart import Mart
from rxmart.operators.merge import sum_by_key
from rxmart.operators.ranking import top_k
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.views.audit import read_doctor_type_counts
from rxmart.views.labels import with_type_name

# Codes of the document types that require a reserved number.
NUMBERED_TYPES = (5, 6, 18, 19, 20, 22)

_POOL_KEY = ["doctor_id", "type_code"]
_ISSUING_COLUMNS = ["documents", "issuers", "uncovered"]


def _read_pools(mart: Mart, state: str | None) -> DataFrame:
    pools = mart.rows(
        tables.NUMBER_POOL, *_POOL_KEY, "available", "used", scope=Scope(state=state)
    )
    return with_type_name(pools, mart)


def _used_percent(decimals: int) -> Column:
    used = col("used")
    return zero_if_null(percent(used, col("available") + used, decimals))


def by_type(mart: Mart, state: str | None = None) -> DataFrame:
    """Aggregate pool holders, availability and usage by document type."""
    has_stock = col("available") > 0
    has_used = col("used") > 0
    return (
        _read_pools(mart, state)
        .groupBy("type_code", "type_name")
        .agg(
            count("*").alias("holders"),
            count_if(has_stock).alias("with_stock"),
            count_if(~has_stock).alias("without_stock"),
            count_if(~has_used).alias("never_used"),
            count_if(has_used).alias("has_used"),
            total("available"),
            total("used"),
        )
        .withColumn("use_pct", _used_percent(2))
    )


def issuing_by_type(
    mart: Mart, scope: Scope = FULL_SCOPE, types: Collection[int] = NUMBERED_TYPES
) -> DataFrame:
    """Count documents, issuers and issuers without a pool (`uncovered`) per numbered type.

    A doctor with a pool counts as covered even if it is exhausted, in any registration state.
    """
    counts_df = read_doctor_type_counts(mart, scope.any_type(), *_POOL_KEY, "documents")
    issuers = sum_by_key(
        counts_df.filter(col("type_code").isin(list(types))), _POOL_KEY
    )
    holders = mart.rows(tables.NUMBER_POOL, *_POOL_KEY).withColumn("covered", lit(True))
    return (
        issuers.join(holders, _POOL_KEY, "left")
        .groupBy("type_code")
        .agg(
            total("documents"),
            count("*").alias("issuers"),
            count_if(isnull("covered")).alias("uncovered"),
        )
    )


def _join_pools_with_issuing(
    mart: Mart, scope: Scope, types: Collection[int]
) -> DataFrame:
    issuing = issuing_by_type(mart, scope, types)
    return (
        by_type(mart, scope.state)
        .join(issuing, "type_code", "left")
        .fillna(0, _ISSUING_COLUMNS)
    )


def coverage(
    mart: Mart, scope: Scope = FULL_SCOPE, types: Collection[int] = NUMBERED_TYPES
) -> DataFrame:
    """Return the adoption of reserved numbers for each document type that has pools.

    `adoption_pct` divides all-time usage by the period's document count, so it can exceed 100.
    """
    adoption_pct = percent(col("used"), col("documents"), 1).alias("adoption_pct")
    joined_df = _join_pools_with_issuing(mart, scope, types)
    return joined_df.select(
        "type_code", "type_name", "used", *_ISSUING_COLUMNS, adoption_pct
    )


def kpis(
    mart: Mart, scope: Scope = FULL_SCOPE, types: Collection[int] = NUMBERED_TYPES
) -> DataFrame:
    """Return a single row of KPIs. Counts are of (doctor, type) pairs, not distinct doctors."""
    count_cols = ("holders", "never_used", "uncovered")
    totals = _join_pools_with_issuing(mart, scope, types).agg(
        *map(total, ("available", "used", *count_cols))
    )
    pool_size = (col("available") + col("used")).alias("pool_size")
    return totals.select(
        pool_size, "used", _used_percent(2).alias("use_pct"), *count_cols
    )


def _get_top_pools(pools: DataFrame, mart: Mart, measure: str, limit: int) -> DataFrame:
    doctor_cols = ("doctor_id", "name", "license_no", "license_state")
    joined_df = pools.join(mart.rows(tables.DIM_DOCTOR, *doctor_cols), "doctor_id")
    output_df = joined_df.select(
        *doctor_cols, "type_code", "type_name", "available", "used"
    )
    return top_k(output_df, [desc(measure), *_POOL_KEY], limit)


def largest_pools(mart: Mart, state: str | None = None, limit: int = 15) -> DataFrame:
    """Return the pools with the most available numbers."""
    return _get_top_pools(_read_pools(mart, state), mart, "available", limit)


def largest_consumers(
    mart: Mart, state: str | None = None, limit: int = 15
) -> DataFrame:
    """Return the pools with the most used numbers, with the percentage of each pool consumed."""
    used_pools = _read_pools(mart, state).filter(col("used") > 0)
    return _get_top_pools(used_pools, mart, "used", limit).withColumn(
        "consumed_pct", _used_percent(1)
    )
