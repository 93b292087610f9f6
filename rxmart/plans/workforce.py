"""Person-level facts about doctors. A person with several registrations is counted once.

Totals across all states are recomputed rather than summed. They use the label that means
"unknown state" elsewhere, so activity in an unknown state appears only in the total.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.markers import WORKFORCE_TOTAL
from rxmart.mart import Mart
from rxmart.operators.day_sets import count_per_day, earliest_day, latest_day
from rxmart.operators.merge import union_by_name, sum_by_key
from rxmart.operators.totals import with_totals
from rxmart.plans.inputs import PlanInputs
from rxmart.scope import Scope

_STATE_TOTAL_LABELS = {"state": WORKFORCE_TOTAL}


def with_person(df: DataFrame, mart: Mart) -> DataFrame:
    """Add the nullable `person_id`, dropping doctors missing from the doctor dimension."""
    return df.join(mart.rows(tables.DIM_DOCTOR, "doctor_id", "person_id"), "doctor_id")


def _get_signed_up_persons(inputs: PlanInputs) -> DataFrame:
    return inputs.source.table("persons").filter(isnotnull("accepted_on"))


def census(inputs: PlanInputs) -> DataFrame:
    """Count registrations and signed-up persons (by tax id) per state, always with a total row."""
    registrations = inputs.source.table("doctors").join(
        _get_signed_up_persons(inputs), "person_id", "left"
    )
    state_counts = with_totals(
        registrations,
        [],
        _STATE_TOTAL_LABELS,
        count("*").alias("registrations"),
        count_distinct("tax_id").alias("signed_up"),
    )
    empty_total = inputs.spark.range(1).select(lit(WORKFORCE_TOTAL).alias("state"))
    return sum_by_key(union_by_name([state_counts, empty_total]), ["state"])


def count_signups(inputs: PlanInputs) -> DataFrame:
    """Count persons who accepted the terms, per day and registration state."""
    signed_up_doctors = inputs.source.table("doctors").join(
        _get_signed_up_persons(inputs), "person_id"
    )
    return with_totals(
        signed_up_doctors.withColumnRenamed("accepted_on", "day"),
        ["day"],
        _STATE_TOTAL_LABELS,
        count_distinct("person_id").alias("new_doctors"),
    )


def with_issuers(df: DataFrame, mart: Mart) -> DataFrame:
    """Left join the number of issuing doctors on day and state; no rows are added.

    States are matched by label, so a total row gets only the issuers of the unknown state.
    """
    if mart.holds(tables.ISSUING_DAYS):
        issuer_counts = count_per_day(
            mart.table(tables.ISSUING_DAYS), ["state"], "issuers"
        )
    else:
        doctor_daily = mart.rows(tables.DOCTOR_DAILY, "day", "state", "doctor_id")
        issuer_counts = doctor_daily.groupBy("day", "state").agg(
            count_distinct("doctor_id").alias("issuers")
        )
    return df.join(issuer_counts, ["day", "state"], "left").fillna(0, ["issuers"])


def signups_daily(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Count sign-ups per day. Documents are read only if the `issuers` column is requested."""
    signups = scope.apply(count_signups(inputs))
    return with_issuers(signups, inputs) if "issuers" in columns else signups


def issuers_monthly(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Count distinct persons who issued documents, per month and unit state."""
    keys = "state", "doctor_id"
    if inputs.answers_from(tables.ISSUING_DAYS, scope):
        doctor_monthly = inputs.table(tables.ISSUING_DAYS).select(
            month_of("month_start"), *keys
        )
    else:
        doctor_daily = inputs.rows(
            tables.DOCTOR_DAILY, "day", *keys, scope=scope.period_only()
        )
        doctor_monthly = doctor_daily.select(month_of("day"), *keys).distinct()
    person_count = count_distinct("person_id").alias("persons")
    return scope.apply(
        with_totals(
            with_person(doctor_monthly, inputs),
            ["month"],
            _STATE_TOTAL_LABELS,
            person_count,
        )
    )


def activity_spans(inputs: PlanInputs) -> DataFrame:
    """Return each person's first and last issuing day, per unit state."""
    return get_issuing_spans(inputs).filter(isnotnull("person_id"))


def get_issuing_spans(mart: Mart) -> DataFrame:
    """Return the activity spans, grouping doctors without a person under a null `person_id`."""
    person_lookup = mart.rows(tables.DIM_DOCTOR, "doctor_id", "person_id")
    keys = "state", "doctor_id"
    if mart.holds(tables.ISSUING_DAYS):
        activity = mart.table(tables.ISSUING_DAYS)
        first_day = earliest_day()
        last_day = latest_day()
    else:
        activity = mart.rows(tables.DOCTOR_DAILY, "day", *keys)
        first_day = "day"
        last_day = "day"
    doctor_spans = activity.groupBy(*keys).agg(
        F.min(first_day).alias("first_day"), F.max(last_day).alias("last_day")
    )
    return with_totals(
        doctor_spans.join(person_lookup, "doctor_id", "left"),
        ["person_id"],
        _STATE_TOTAL_LABELS,
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
