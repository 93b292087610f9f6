"""The doctors view: sign-ups, issuing activity and inactivity.

For functions that take `state`, `None` selects the total across all states and `EACH` returns
every state along with the total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    inline,
    lit,
    struct,
    when,
)

from rxmart import tables
from rxmart.functions.dates import month_label
from rxmart.functions.numbers import nearest_quotient, zero_if_null
from rxmart.markers import ALL_STATES, UNKNOWN_STATE, WORKFORCE_TOTAL
from rxmart.mart import Mart
from rxmart.operators.merge import union_by_name, sum_by_key
from rxmart.operators.ranking import with_row_number, top_k
from rxmart.operators.series import closed_month_trend, running_total, sum_by_month
from rxmart.operators.shares import share_of_total
from rxmart.operators.totals import EACH, Level, select_level
from rxmart.plans.snapshots import count_by_specialty_entry, workforce_measures
from rxmart.plans.workforce import get_issuing_spans, with_person
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.views.labels import create_constant_row

ACTIVE_DAYS = 30

# (label, min idle days, max idle days) for each inactivity band; the last band is open-ended.
INACTIVITY_BANDS = (
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    ("91-120", 91, 120),
    ("120+", 121, None),
)

State = str | Level | None


def _filter_by_state(df: DataFrame, state: State) -> DataFrame:
    return select_level(df, "state", state, WORKFORCE_TOTAL)


def _build_placeholder_row(mart: Mart, state: State) -> DataFrame:
    return create_constant_row(
        mart, state=WORKFORCE_TOTAL if state in (None, EACH) else state
    )


def _count_persons_by_idle_days(mart: Mart, state: State) -> DataFrame:
    """Count `persons` by `idle_days`, the number of days since their last document.

    Days are measured from the latest day in the mart rather than today, so that a delayed
    refresh does not make everyone appear inactive.
    """
    if mart.holds(tables.ACTIVITY_SPANS):
        spans_df = mart.table(tables.ACTIVITY_SPANS)
        latest_day = mart.latest_day(tables.DOCTOR_DAILY)
    else:
        # Compute both in one scan of the documents. The window input is one row per state and day.
        spans_df = get_issuing_spans(mart)
        latest_day = F.max("last_day").over(Window.partitionBy())
    counts_df = spans_df.groupBy("state", "last_day").agg(
        count("person_id").alias("persons")
    )
    idle_df = counts_df.select(
        "state", "persons", datediff(latest_day, "last_day").alias("idle_days")
    )
    return _filter_by_state(idle_df.filter(col("persons") > 0), state)


def kpis(mart: Mart, state: State = None) -> DataFrame:
    """Count registrations, signed-up persons and recently active persons, defaulting to zero."""
    states_df = _build_placeholder_row(mart, state)
    if state is EACH:
        states_df = states_df.unionByName(mart.rows(tables.DIM_STATE, "state"))
    active_persons = when(col("idle_days") <= ACTIVE_DAYS, col("persons")).alias(
        "active_30_days"
    )
    metric_dfs = [
        states_df.withColumn("listed", lit(1)),
        _filter_by_state(mart.table(tables.DOCTOR_CENSUS), state),
        _count_persons_by_idle_days(mart, state).select("state", active_persons),
    ]
    return (
        sum_by_key(union_by_name(metric_dfs), ["state"])
        .filter(col("listed") > 0)
        .drop("listed")
    )


def new_doctors_by_month(mart: Mart, state: State = None) -> DataFrame:
    """Count sign-ups per month over the full history, with a running total."""
    daily_df = _filter_by_state(
        mart.rows(tables.SIGNUPS_DAILY, "state", "day", "new_doctors"), state
    )
    return running_total(
        sum_by_month(daily_df, "new_doctors", ["state"]), "new_doctors", ["state"]
    )


def inactivity_bands(mart: Mart, state: State = None) -> DataFrame:
    """Count persons in each of the four inactivity bands, including empty bands."""

    def count_persons(min_days: int, max_days: int | None) -> Column:
        idle_days = col("idle_days")
        in_band = (
            idle_days.between(min_days, max_days) if max_days else idle_days >= min_days
        )
        return zero_if_null(F.sum(when(in_band, col("persons"))))

    bands = [
        struct(
            lit(label).alias("band"),
            lit(band_no).alias("band_no"),
            count_persons(min_days, max_days).alias("persons"),
        )
        for band_no, (label, min_days, max_days) in enumerate(INACTIVITY_BANDS, start=1)
    ]
    counts_df = (
        union_by_name(
            [
                _count_persons_by_idle_days(mart, state),
                _build_placeholder_row(mart, state),
            ]
        )
        .groupBy("state")
        .agg(array(*bands).alias("bands"))
        .select("state", inline("bands"))
    )
    return share_of_total(counts_df, "persons", ["state"], decimals=1)


def issuers_by_state(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Count issuing persons per state, ranked by count and by rate per 100,000 inhabitants.

    The state filter is ignored because this view compares states.
    """
    if mart.answers_from(tables.ACTIVITY_SPANS, scope) and mart.holds(
        tables.ISSUERS_MONTHLY
    ):
        # The monthly fact adds the states whose only issuers are doctors with no linked person.
        spans_df = mart.rows(tables.ACTIVITY_SPANS, "state", "person_id")
        issuers_df = union_by_name(
            [spans_df, mart.rows(tables.ISSUERS_MONTHLY, "state")]
        )
    else:
        daily_df = mart.rows(
            tables.DOCTOR_DAILY, "state", "doctor_id", scope=scope.period_only()
        )
        issuers_df = with_person(daily_df.distinct(), mart)
    by_state_df = (
        issuers_df.filter(col("state") != UNKNOWN_STATE)
        .groupBy("state")
        .agg(count_distinct("person_id").alias("persons"))
        .join(mart.rows(tables.DIM_STATE, "state", "population"), "state", "left")
    )
    population = col("population")
    density = zero_if_null(col("persons") * 100_000 / when(population > 0, population))
    metrics_df = share_of_total(by_state_df, "persons", decimals=1).withColumn(
        "per_100k", density
    )
    ranked_df = with_row_number(
        metrics_df, [desc("persons"), "state"], name="volume_position"
    )
    ranked_df = with_row_number(
        ranked_df, [desc("per_100k"), "state"], name="density_position"
    )
    return ranked_df.select(*metrics_df.columns, "volume_position", "density_position")


def issuers_by_month(
    mart: Mart, period: Scope = FULL_SCOPE, state: State = None
) -> DataFrame:
    """Return the number of issuing persons in each of the period's whole months."""
    table = tables.ISSUERS_MONTHLY
    monthly_df = mart.rows(
        table, "state", "month", "persons", scope=period.period_only()
    )
    return _filter_by_state(monthly_df, state or period.state)


def issuer_trend(
    mart: Mart,
    period: Scope = FULL_SCOPE,
    state: State = None,
    today: date | None = None,
) -> DataFrame:
    """Compute average monthly growth in issuing persons, excluding the period's final month."""
    open_month = month_label(period.end or today or date.today())
    monthly_df = issuers_by_month(mart, period, state)
    return closed_month_trend(monthly_df, "persons", open_month, ["state"])


def specialty_workforce(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: int = 15
) -> DataFrame:
    """Return the top specialties by number of issuing persons, with documents per person."""
    if mart.answers_from(tables.SNAP_SPECIALTY_WORKFORCE, scope):
        snapshot_df = mart.table(tables.SNAP_SPECIALTY_WORKFORCE)
        by_specialty_df = select_level(
            snapshot_df, "state", scope.state, ALL_STATES
        ).drop("state")
    else:
        by_specialty_df = (
            count_by_specialty_entry(mart, scope)
            .groupBy("specialty")
            .agg(*workforce_measures())
        )
    return top_k(by_specialty_df, [desc("persons"), "specialty"], limit).withColumn(
        "documents_per_person", nearest_quotient(col("documents"), col("persons"))
    )
