"""The documents view: volumes by month, type, state, specialty, app version and platform."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from rxmart import tables
from rxmart.functions.numbers import zero_if_null, percent, total
from rxmart.markers import NOT_INFORMED
from rxmart.mart import Mart
from rxmart.operators.merge import sum_by_key
from rxmart.operators.ranking import with_row_number, top_k
from rxmart.operators.series import mark_latest, running_total, sum_by_month
from rxmart.operators.shares import group_small_slices, share_of_total
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.views.labels import sum_documents_by_type_name

# Supported platforms, mapped to their column names in the monthly matrix.
PLATFORMS = {
    "WEB": "web",
    "WEB-MOBILE": "web_mobile",
    "IOS": "ios",
    "ANDROID": "android",
}

_COUNT_COLUMNS = ("documents", "signed", "cancelled")


def kpis(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return a single row of KPIs, all zero if no documents are in scope."""
    daily_df = mart.rows(tables.DOCUMENTS_DAILY, *_COUNT_COLUMNS, scope=scope)
    return _select_kpis(daily_df.agg(*map(total, _COUNT_COLUMNS)))


def kpis_by_scope(mart: Mart, scopes: Mapping[str, Scope]) -> DataFrame:
    """Compute one row of KPIs per named scope in a single scan."""
    filter_cols = sorted(set().union(*(scope.columns for scope in scopes.values())))
    conditions = {name: scope.condition() for name, scope in scopes.items()}
    daily_df = mart.rows(tables.DOCUMENTS_DAILY, *filter_cols, *_COUNT_COLUMNS)
    agg_exprs = [
        struct(
            lit(name).alias("scope"),
            *[
                zero_if_null(F.sum(when(condition, col(column)))).alias(column)
                for column in _COUNT_COLUMNS
            ],
        )
        for name, condition in conditions.items()
    ]
    totals_df = daily_df.filter(reduce(or_, conditions.values())).agg(
        array(*agg_exprs).alias("scopes")
    )
    return _select_kpis(totals_df.select(inline("scopes")), "scope")


def _select_kpis(totals_df: DataFrame, *keys: str) -> DataFrame:
    issued = col("documents")
    signed = col("signed")
    return totals_df.select(
        *keys,
        issued.alias("issued"),
        signed,
        (issued - signed).alias("unsigned"),
        "cancelled",
        zero_if_null(percent(signed, issued, 1)).alias("pct_signed"),
    )


def by_month(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Count documents per month with a running total; the latest row holds the period total."""
    daily_df = mart.rows(tables.DOCUMENTS_DAILY, "day", "documents", scope=scope)
    return mark_latest(running_total(sum_by_month(daily_df, "documents"), "documents"))


def by_type(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return the distribution by type name, ignoring the type filter as it would leave one slice."""
    daily_df = mart.rows(
        tables.DOCUMENTS_DAILY, "type_code", "documents", scope=scope.any_type()
    )
    by_type_df = sum_documents_by_type_name(daily_df, mart)
    return group_small_slices(by_type_df, "type_name", "documents").drop(
        "total", "slices"
    )


def by_state(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Count documents by the issuing unit's state, including the unknown state."""
    daily_df = mart.rows(tables.DOCUMENTS_DAILY, "state", "documents", scope=scope)
    return _rank_with_shares(daily_df, "state")


def by_version(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Count documents per reported app version to show which old versions are still in use."""
    daily_df = mart.rows(tables.VERSION_DAILY, "app_version", "documents", scope=scope)
    return _rank_with_shares(
        daily_df.filter(col("app_version") != NOT_INFORMED), "app_version"
    )


def _rank_with_shares(df: DataFrame, group_col: str) -> DataFrame:
    shares_df = share_of_total(sum_by_key(df, [group_col]), "documents", decimals=1)
    return with_row_number(shares_df, [desc("documents"), group_col])


def top_specialties(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: int = 10
) -> DataFrame:
    """Return the top raw specialty names by document count. Shares cover only the returned rows."""
    use_snapshot = mart.answers_from(tables.SNAP_SPECIALTY, scope)
    table = tables.SNAP_SPECIALTY if use_snapshot else tables.SPECIALTY_DAILY
    counts_df = mart.rows(table, "specialty_id", "documents", scope=scope)
    specialties_df = mart.rows(tables.DIM_SPECIALTY, "specialty_id", "specialty")
    by_specialty_df = (
        sum_by_key(counts_df, ["specialty_id"])
        .join(specialties_df, "specialty_id")
        .groupBy("specialty")
        .agg(total("documents"))
    )
    top_df = top_k(
        by_specialty_df, [desc("documents"), asc_nulls_last("specialty")], limit
    )
    return share_of_total(top_df, "documents", decimals=1)


def platform_by_month(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Count documents per month and reported platform, including unrecognised platforms."""
    daily_df = mart.rows(
        tables.PLATFORM_DAILY, "day", "platform", "documents", scope=scope
    )
    monthly_df = sum_by_month(
        daily_df.filter(col("platform") != NOT_INFORMED), "documents", ["platform"]
    )
    return monthly_df.select("month", "platform", "documents")


def platform_matrix(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Pivot monthly counts to one column per known platform; cells with no documents are null."""
    pivot_exprs = [
        F.sum(when(col("platform") == platform, col("documents"))).alias(column)
        for platform, column in PLATFORMS.items()
    ]
    return platform_by_month(mart, scope).groupBy("month").agg(*pivot_exprs)


def platform_share(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return each known platform's share of the documents created on known platforms."""
    daily_df = mart.rows(tables.PLATFORM_DAILY, "platform", "documents", scope=scope)
    known_platforms_df = daily_df.filter(col("platform").isin(*PLATFORMS))
    return share_of_total(sum_by_key(known_platforms_df, ["platform"]), "documents")
