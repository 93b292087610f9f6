"""Measure how much distinct patient counts are inflated by duplicate patient ids.

Each doctor registers patients separately, so one person can have several patient ids. Tax ids,
where available, are used to deduplicate them. Tax ids serve only as a grouping key and are
never stored or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from rxmart.functions.numbers import zero_if_null, percent
from rxmart.functions.text import null_if_empty
from rxmart.markers import ALL_STATES
from rxmart.operators.merge import union_by_name
from rxmart.operators.totals import with_totals
from rxmart.plans import LiveMart
from rxmart.plans.documents import DOCUMENTS
from rxmart.views.labels import create_constant_row


def summarize_patient_identity(live: LiveMart) -> DataFrame:
    """Count distinct patient ids and deduplicated people, per state and across all states.

    `people_at_most` counts each id without a tax id as a separate person. `shared_people` counts
    people with documents from two or more doctors, detected by comparing min and max doctor id.
    """
    visits = live.rows(DOCUMENTS, "state", "patient_id", "doctor_id").dropna(
        subset=["patient_id"]
    )
    doctor_id_bounds = F.min("doctor_id").alias("least"), F.max("doctor_id").alias(
        "greatest"
    )
    tax_ids = live.source.table("persons").select(
        col("person_id").alias("patient_id"), null_if_empty("tax_id").alias("tax_id")
    )
    people = (
        with_totals(visits, ["patient_id"], {"state": ALL_STATES}, *doctor_id_bounds)
        .join(tax_ids.dropna(), "patient_id", "left")
        .groupBy("state", "tax_id")
        .agg(
            count("*").alias("ids"),
            (F.min("least") < F.max("greatest")).alias("shared"),
        )
    )
    has_tax_id = isnotnull("tax_id")
    id_count = zero_if_null(F.sum("ids"))
    identified_count = zero_if_null(F.sum(when(has_tax_id, col("ids"))))
    return (
        union_by_name([people, create_constant_row(live, state=ALL_STATES)])
        .groupBy("state")
        .agg(
            id_count.alias("patient_ids"),
            identified_count.alias("identified_ids"),
            count("tax_id").alias("identified_people"),
            (count("tax_id") + id_count - identified_count).alias("people_at_most"),
            count_if(has_tax_id & col("shared")).alias("shared_people"),
            zero_if_null(percent(identified_count, id_count)).alias("coverage_pct"),
        )
    )
