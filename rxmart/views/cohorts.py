"""Monthly sign-up cohort analysis: prescriber activation, retention, churn and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.functions.numbers import percent
from rxmart.operators.merge import union_by_name
from rxmart.plans.inputs import PlanInputs
from rxmart.plans.workforce import with_person
from rxmart.storage.scratch import materialize

_ACTIVE_EVENTS = ("first_time", "retained", "returned")


def build_prescriber_cohorts(inputs: PlanInputs) -> DataFrame:
    """Count active members (in total and by event) and lapsed members per `cohort` and `month`.

    A cohort consists of the registered persons who accepted the terms in the same month; activity
    is combined across a person's registrations. An active member is `first_time`, `retained` from
    the previous month, or `returned` after a gap. A member counts as `lapsed` in the first month
    without a document, up to the latest month in the data. A cohort's sign-up month is included
    even if it has no activity.
    """
    members_df = materialize(_get_cohort_members(inputs), "cohort-members")
    sizes_df = members_df.groupBy("cohort").agg(count("*").alias("cohort_size"))
    signup_months_df = sizes_df.select("cohort", col("cohort").alias("month"))
    event = col("event")
    event_types = (*_ACTIVE_EVENTS, "lapsed")
    return (
        union_by_name(
            [
                _build_monthly_events(inputs).join(members_df, "person_id"),
                signup_months_df,
            ]
        )
        .groupBy("cohort", "month")
        .agg(
            count_if(event.isin(*_ACTIVE_EVENTS)).alias("active"),
            *(count_if(event == name).alias(name) for name in event_types),
        )
        .join(sizes_df, "cohort")
        .select(
            month_of("cohort").alias("cohort"),
            month_of("month"),
            months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "active",
            *event_types,
            percent(col("active"), col("cohort_size")).alias("active_pct"),
        )
    )


def _get_cohort_members(inputs: PlanInputs) -> DataFrame:
    persons_df = inputs.source.table("persons").filter(isnotnull("accepted_on"))
    registered_df = inputs.source.table("doctors").select("person_id").distinct()
    cohort = trunc("accepted_on", "month").alias("cohort")
    return persons_df.join(registered_df, "person_id").select("person_id", cohort)


def _build_monthly_events(inputs: PlanInputs) -> DataFrame:
    """Derive each person's monthly `event`, windowing over one row per person and active month."""
    daily_df = inputs.rows(tables.DOCTOR_DAILY, "doctor_id", "day")
    doctor_months_df = daily_df.select(
        "doctor_id", trunc("day", "month").alias("month")
    ).distinct()
    doctor_months_df = materialize(doctor_months_df, "doctor-months")
    (latest_month,) = doctor_months_df.agg(F.max("month")).first()
    person_months_df = (
        with_person(doctor_months_df, inputs).select("person_id", "month").distinct()
    )

    month = col("month")
    window = Window.partitionBy("person_id").orderBy("month")
    prev_active_month = col("before")
    next_month = add_months(month, 1)
    active_event = (
        when(isnull(prev_active_month), "first_time")
        .when(prev_active_month == add_months(month, -1), "retained")
        .otherwise("returned")
    )
    lapses_next_month = ~col("after").eqNullSafe(next_month) & (
        month < lit(latest_month)
    )
    events = array(
        struct(month, active_event.alias("event")),
        when(
            lapses_next_month,
            struct(next_month.alias("month"), lit("lapsed").alias("event")),
        ),
    )
    return person_months_df.withColumns(
        {"before": lag(month).over(window), "after": lead(month).over(window)}
    ).select("person_id", inline(array_compact(events)))
