"""Patient bitmaps for exact distinct counts over any grouping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.mart import Mart
from rxmart.operators.bitmaps import WORD_KEYS, encode_mapped_ids, encode_raw_ids
from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.merge import union_by_name
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.storage import Table

# Partial months at either end of a period require a lookup of patient bit positions, which costs
# about as much as aggregating a year and a half of the daily fact.
MIN_RAGGED_DAYS = 540


def should_use_bitmaps(mart: Mart, fact: Table, scope: Scope) -> bool:
    """Return whether a patient fact's monthly bitmaps are current and worth using for the period."""
    is_long_period = (
        None in (scope.start, scope.end)
        or (scope.end - scope.start).days >= MIN_RAGGED_DAYS
    )
    return (is_long_period or scope == scope.whole_months()) and mart.holds(
        tables.PATIENT_SETS[fact]
    )


def get_patient_bitmaps(
    mart: Mart,
    fact: Table,
    *keys: str,
    scope: Scope = FULL_SCOPE,
    only: Column | None = None,
) -> DataFrame:
    """Return the patients in scope as bitmap words, by `keys` of the fact or by `month`.

    Where worthwhile, full months come from the stored bitmaps, so the daily fact is read only for
    partial months at either end. `only` is an optional filter on the doctor or unit.
    """

    def apply_filter(df: DataFrame) -> DataFrame:
        return df if only is None else df.filter(only)

    def read_daily_fact(period: Scope) -> DataFrame:
        fact_keys = ["day" if key == "month" else key for key in keys]
        df = apply_filter(mart.rows(fact, *fact_keys, "patient_id", scope=period))
        return df.select(
            [month_of(name) if name == "day" else name for name in df.columns]
        )

    if not should_use_bitmaps(mart, fact, scope):
        return encode_raw_ids(read_daily_fact(scope), "patient_id")
    full_months, partial_months = scope.split_months()
    monthly_bitmaps = apply_filter(
        mart.rows(
            tables.PATIENT_SETS[fact], *keys, *WORD_KEYS, "bits", scope=full_months
        )
    )
    if not partial_months:
        return monthly_bitmaps
    partial_month_rows = union_by_name(map(read_daily_fact, partial_months))
    bit_positions = narrow_to_batch(
        mart.table(tables.PATIENT_BIT_POSITIONS), partial_month_rows, "patient_id"
    )
    return monthly_bitmaps.unionByName(
        encode_mapped_ids(partial_month_rows, bit_positions)
    )
