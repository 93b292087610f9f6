"""Audit drill-downs on institutions. Patient ids are never returned.

Without a `key`, each view returns results for all institutions. An institution is always reported
in full, so only the scope's period filter applies.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.functions.numbers import isin_with_pushdown
from rxmart.functions.text import is_yes, unit_label
from rxmart.markers import FACILITY_PREFIX, UNIT_PREFIX
from rxmart.mart import Mart
from rxmart.operators.merge import union_by_name, sum_by_key
from rxmart.operators.ranking import max_row_per_group, top_k_per_group
from rxmart.operators.shares import group_small_slices
from rxmart.plans.institutions import (
    INSTITUTION_KEY,
    attendance,
    summarise_institutions,
    get_unit_details,
    with_institution,
)
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.views.labels import sum_documents_by_type_name, create_constant_row

MAX_LISTED_UNITS = 50
_MAX_PUSHDOWN_UNITS = 200


class UnitFilter(NamedTuple):
    """The filter column and value that select an institution's units."""

    column: str
    value: int | str


def parse_institution_key(key: str) -> UnitFilter:
    """Parse 'UNIDADE:<n>' as a unit id filter, and 'CNES:<code>' or digits as a facility filter."""
    if (unit_match := re.fullmatch(f"{UNIT_PREFIX}([0-9]+)", key)) and int(
        unit_match[1]
    ) < 2**63:
        return UnitFilter("unit_id", int(unit_match[1]))
    if key.startswith(FACILITY_PREFIX) or re.fullmatch("[0-9]+", key):
        return UnitFilter("facility_code", key.removeprefix(FACILITY_PREFIX))
    raise ValueError(
        f"an institution key is {UNIT_PREFIX}<n>, {FACILITY_PREFIX}<code> or digits, not {key!r}"
    )


def _filter_by_institution(df: DataFrame, key: str | None) -> DataFrame:
    if key is None:
        return df
    column, value = parse_institution_key(key)
    return df.filter(col(column) == value).withColumn(INSTITUTION_KEY, lit(key))


def _filter_by_member_units(df: DataFrame, mart: Mart, key: str) -> DataFrame:
    """Filter on a facility's unit ids so that predicate pushdown can skip row groups.

    A facility with many units spans most row groups anyway, so its filtering is left to the join.
    """
    column, value = parse_institution_key(key)
    if column == "unit_id":
        return df
    units_df = (
        mart.table(tables.DIM_UNIT).filter(col(column) == value).select("unit_id")
    )
    unit_ids = [
        unit_id
        for (unit_id,) in units_df.orderBy("unit_id").take(_MAX_PUSHDOWN_UNITS + 1)
    ]
    return (
        df
        if len(unit_ids) > _MAX_PUSHDOWN_UNITS
        else df.filter(isin_with_pushdown(col("unit_id"), unit_ids))
    )


def _read_attendance(
    mart: Mart, key: str | None, scope: Scope, *columns: str
) -> DataFrame:
    df = attendance(mart, scope.period_only(), *columns)
    if key is not None and mart.holds(tables.UNIT_PATIENT_DAILY):
        df = _filter_by_member_units(df, mart, key)
    return _filter_by_institution(df, key)


def summary(mart: Mart, key: str | None = None, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return each institution's name, state, unit count and distinct patient count.

    A requested key with no documents gets zero counts. If none of an institution's units has a
    name, the name falls back to the label of the unit with the most patients.
    """
    counts_df = (
        _read_attendance(mart, key, scope)
        .groupingSets(
            [[INSTITUTION_KEY, "unit_id"], [INSTITUTION_KEY]],
            INSTITUTION_KEY,
            "unit_id",
        )
        .agg(count_distinct("patient_id").alias("patients"))
    )
    sort_key = when(isnotnull("unit_id"), struct(-col("patients"), "unit_id"))
    summary_df = (
        summarise_institutions(
            counts_df,
            mart,
            unit_label(min_by("unit_id", sort_key)).alias("busiest_unit"),
        )
        .withColumn("name", coalesce("name", "busiest_unit"))
        .drop("busiest_unit")
    )
    if key is None:
        return summary_df
    column, value = parse_institution_key(key)
    facility_fields = {column: value} if column == "facility_code" else {}
    placeholder_df = create_constant_row(
        mart, institution_key=key, name=key, units=0, patients=0, **facility_fields
    )
    return max_row_per_group(
        union_by_name([summary_df, placeholder_df]), [INSTITUTION_KEY], ["units"]
    )


def patients_by_month(
    mart: Mart, key: str | None = None, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count distinct patients per month, deduplicated across the institution's units."""
    return (
        _read_attendance(mart, key, scope, "day")
        .groupBy(INSTITUTION_KEY, month_of("day"))
        .agg(count_distinct("patient_id").alias("patients"))
    )


def units(
    mart: Mart,
    key: str | None = None,
    scope: Scope = FULL_SCOPE,
    limit: int = MAX_LISTED_UNITS,
) -> DataFrame:
    """Return each institution's top units by distinct patient count."""
    by_unit_df = (
        _read_attendance(mart, key, scope)
        .groupBy(INSTITUTION_KEY, "unit_id")
        .agg(count_distinct("patient_id").alias("patients"))
    )
    top_df = top_k_per_group(
        by_unit_df, [INSTITUTION_KEY], [desc("patients"), "unit_id"], limit
    )
    return top_df.join(get_unit_details(mart), "unit_id", "left").select(
        INSTITUTION_KEY,
        "position",
        "unit_id",
        coalesce("unit_name", unit_label(col("unit_id"))).alias("unit_name"),
        "facility_code",
        "state",
        "patients",
    )


def type_mix(
    mart: Mart, key: str | None = None, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count signed documents (with or without a patient) by type name, grouping small slices."""
    emissions_df = mart.rows(
        tables.EMISSIONS, "unit_id", "type_code", "signed", scope=scope.period_only()
    )
    signed_df = (
        emissions_df.filter(is_yes("signed"))
        .drop("signed")
        .withColumn("documents", lit(1))
    )
    if key is None:
        # For all institutions, pre-aggregate before the join; for one, the join filters the rows.
        signed_df = sum_by_key(signed_df, ["unit_id", "type_code"])
    elif mart.holds(tables.EMISSIONS):
        signed_df = _filter_by_member_units(signed_df, mart, key)
    institution_docs_df = _filter_by_institution(with_institution(signed_df, mart), key)
    by_type_df = sum_documents_by_type_name(institution_docs_df, mart, INSTITUTION_KEY)
    return (
        group_small_slices(by_type_df, "type_name", "documents", [INSTITUTION_KEY])
        .drop("start_pct", "end_pct", "slices")
        .withColumnRenamed("total", "total_documents")
    )
