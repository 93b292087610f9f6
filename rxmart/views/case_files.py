"""Case files for the four audit rankings, with drill-down evidence for each ranked subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.functions.text import is_yes
from rxmart.mart import PublishedMart
from rxmart.operators.lookups import join_chain, narrow_to_batch
from rxmart.operators.merge import union_by_name
from rxmart.plans.institutions import INSTITUTION_KEY, with_institution_key
from rxmart.scope import FULL_SCOPE, Periods, Scope
from rxmart.storage.scratch import materialize
from rxmart.views import audit
from rxmart.views.labels import sum_documents_by_type_name

REQUIRED_TABLES = (
    tables.DIM_DOCTOR,
    tables.DIM_TYPE,
    tables.DIM_UNIT,
    tables.DOCTOR_PATIENT_DAILY,
    tables.DOCTOR_TYPE_DAILY,
    tables.DOCTOR_UNITS,
    tables.EMISSIONS,
    tables.UNIT_PATIENT_DAILY,
)

# Ranking name -> (ranking function, subject column, measure column).
_RANKINGS = {
    "documents": (audit.rank_by_documents, "doctor_id", "documents"),
    "patients": (audit.rank_by_patients, "doctor_id", "patients"),
    "peak_day": (audit.rank_by_peak_day, "doctor_id", "documents"),
    "institution": (audit.rank_institutions, INSTITUTION_KEY, "patients"),
}
_CASE_KEY = ("ranking", "position")


def build_case_files(
    mart: PublishedMart, scope: Scope = FULL_SCOPE, limit: audit.Limit = None
) -> DataFrame:
    """Return one row per ranked subject, `section` and `label` for the scope's period.

    The 'month' section holds the ranked measure by month. The 'type' section holds document counts
    by type name, limited to signed documents for an institution and to that day's signed documents
    for a peak day. Subjects are joined on their stored key, so any facility code matches its
    evidence. No patient id is returned.
    """
    period = scope.period_only()
    cases_df = materialize(
        union_by_name(
            _get_ranked_subjects(mart, ranking, period, limit) for ranking in _RANKINGS
        ),
        "cases",
    )
    evidence_df = union_by_name(
        [
            *_build_doctor_sections(mart, cases_df, period),
            *_build_institution_sections(mart, cases_df, period),
        ]
    )
    return cases_df.select(*_CASE_KEY, "subject", "day", "ranked_value").join(
        evidence_df, list(_CASE_KEY)
    )


def _get_ranked_subjects(
    mart: PublishedMart, ranking: str, period: Scope, limit: audit.Limit
) -> DataFrame:
    rank_fn, subject_col, measure_col = _RANKINGS[ranking]
    ranked_df = rank_fn(mart, period, limit)
    return ranked_df.select(
        lit(ranking).alias("ranking"),
        col(subject_col).cast("string").alias("subject"),
        col(measure_col).alias("ranked_value"),
        *(
            column
            for column in ("position", subject_col, "day")
            if column in ranked_df.columns
        ),
    )


def _listed(df: DataFrame, cases_df: DataFrame, ranking: str, *keys: str) -> DataFrame:
    """Broadcast join `df` to one ranking's subjects, which number at most `audit.MAX_LIMIT`."""
    subjects_df = cases_df.filter(col("ranking") == ranking).select(*keys, *_CASE_KEY)
    return df.join(broadcast(subjects_df), list(keys))


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    measure = (
        F.sum("documents")
        if "documents" in df.columns
        else count_distinct("patient_id")
    )
    monthly_df = df.groupBy(*_CASE_KEY, month_of("day")).agg(measure.alias("total"))
    return monthly_df.selectExpr(
        *_CASE_KEY, "'month' AS section", "month AS label", "total"
    )


def _aggregate_by_type(df: DataFrame, mart: PublishedMart) -> DataFrame:
    by_type_df = sum_documents_by_type_name(df, mart, *_CASE_KEY)
    return by_type_df.selectExpr(
        *_CASE_KEY, "'type' AS section", "type_name AS label", "documents AS total"
    )


def _count_signed_documents(emissions_df: DataFrame, *keys: str) -> DataFrame:
    signed_df = emissions_df.filter(is_yes("signed"))
    return signed_df.groupBy("type_code", *keys).agg(count("*").alias("documents"))


def _build_doctor_sections(
    mart: PublishedMart, cases_df: DataFrame, period: Scope
) -> list[DataFrame]:
    documents_df, patients_df = (
        _listed(
            mart.rows(fact, *fact.columns, scope=period), cases_df, ranking, "doctor_id"
        )
        for ranking, fact in (
            ("documents", tables.DOCTOR_TYPE_DAILY),
            ("patients", tables.DOCTOR_PATIENT_DAILY),
        )
    )
    peak_days = Periods.of_days(
        day for (day,) in cases_df.select("day").dropna().collect()
    )
    peak_emissions_df = _listed(
        mart.during(tables.EMISSIONS, peak_days),
        cases_df,
        "peak_day",
        "doctor_id",
        "day",
    )
    peak_types_df = _aggregate_by_type(
        _count_signed_documents(peak_emissions_df, *_CASE_KEY), mart
    )
    return [
        _aggregate_by_month(documents_df),
        _aggregate_by_type(documents_df, mart),
        _aggregate_by_month(patients_df),
        peak_types_df,
    ]


def _build_institution_sections(
    mart: PublishedMart, cases_df: DataFrame, period: Scope
) -> list[DataFrame]:
    units_df = _listed(
        with_institution_key(mart.table(tables.DIM_UNIT)),
        cases_df,
        "institution",
        INSTITUTION_KEY,
    )
    units_df = units_df.select("unit_id", *_CASE_KEY)
    patients_df = mart.rows(
        tables.UNIT_PATIENT_DAILY, "patient_id", "unit_id", "day", scope=period
    )
    emissions_df = mart.rows(
        tables.EMISSIONS, "unit_id", "type_code", "signed", scope=period
    )
    return [
        _aggregate_by_month(
            join_chain(
                [narrow_to_batch(patients_df, units_df, "unit_id"), units_df],
                {},
                "inner",
            )
        ),
        _aggregate_by_type(
            _count_signed_documents(emissions_df, "unit_id").join(units_df, "unit_id"),
            mart,
        ),
    ]
