"""Compare issuing activity per doctor and unit with the registered doctor-unit links.

Each row is a doctor-unit pair with an active link or a signed document in the period. An active
link without documents is idle, and documents issued under an inactive link should be reviewed.
Only the scope's period filter applies, and no patient ids are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from rxmart import tables
from rxmart.functions.numbers import zero_if_null, percent, total
from rxmart.functions.text import is_yes, known_state
from rxmart.mart import Mart
from rxmart.operators.lookups import narrow_to_batch, skew_join
from rxmart.operators.merge import union_by_name
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.storage.scratch import materialize

REQUIRED_TABLES = (tables.DIM_UNIT, tables.DOCTOR_UNITS, tables.EMISSIONS)

_PAIR_KEY = ("doctor_id", "unit_id")
_SHARE_COLUMNS = {"doctor_id": "pct_of_doctor", "unit_id": "pct_of_unit"}
_OUTPUT_COLUMNS = (
    *_PAIR_KEY,
    "state",
    "active",
    "documents",
    "days",
    "first_day",
    "last_day",
)


def get_doctor_unit_pairs(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return every pair with its percentage of the doctor's and of the unit's documents."""
    return _enrich_pairs(
        aggregate_pair_activity(mart, scope, lit(True)), mart, *_PAIR_KEY
    )


def units_of_doctor(mart: Mart, doctor_id: int, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return one doctor's pairs with `pct_of_doctor`, skipping row groups without that doctor."""
    return _enrich_pairs(
        aggregate_pair_activity(mart, scope, col("doctor_id") == doctor_id),
        mart,
        "doctor_id",
    )


def get_unit_doctors(mart: Mart, unit_id: int, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return one unit's pairs with `pct_of_unit`, skipping row groups without that unit."""
    return _enrich_pairs(
        aggregate_pair_activity(mart, scope, col("unit_id") == unit_id), mart, "unit_id"
    )


def aggregate_pair_activity(mart: Mart, scope: Scope, predicate: Column) -> DataFrame:
    """Aggregate the active flag, documents and days per matching pair, scanning documents once."""
    emissions = mart.rows(
        tables.EMISSIONS, *_PAIR_KEY, "day", "signed", scope=scope.period_only()
    )
    by_day = emissions.filter(predicate & is_yes("signed")).groupBy(*_PAIR_KEY, "day")
    links = mart.rows(tables.DOCTOR_UNITS, *_PAIR_KEY, "active").filter(
        predicate & is_yes("active")
    )
    by_pair = union_by_name([by_day.agg(count("*").alias("documents")), links]).groupBy(
        *_PAIR_KEY
    )
    return by_pair.agg(
        bool_or(is_yes("active")).alias("active"),
        total("documents"),
        count("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def _enrich_pairs(pairs: DataFrame, mart: Mart, *group_keys: str) -> DataFrame:
    """Add the unit's state and each pair's share of the documents for each group key.

    Totals use salted joins because a window would put all of a large hospital's rows in one task.
    """
    df = pairs = materialize(pairs, "pairs")
    for key in group_keys:
        totals = pairs.groupBy(key).agg(F.sum("documents").alias("whole"))
        share = zero_if_null(percent(col("documents"), col("whole")))
        df = skew_join(df, totals).withColumn(_SHARE_COLUMNS[key], share).drop("whole")
    units = narrow_to_batch(
        mart.rows(tables.DIM_UNIT, "unit_id", "unit_state"), pairs, "unit_id"
    )
    enriched_df = skew_join(df, units, how="left").withColumn(
        "state", known_state("unit_state")
    )
    return enriched_df.select(
        *_OUTPUT_COLUMNS, *(_SHARE_COLUMNS[key] for key in group_keys)
    )
