"""The six dimension tables. Values are copied unchanged; sensitive columns are excluded."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, month, when, year

from rxmart.functions.dates import month_of
from rxmart.plans.inputs import PlanInputs
from rxmart.scope import Scope

CALENDAR_START = date(2021, 11, 1)


def dates(inputs: PlanInputs) -> DataFrame:
    """Return one row per day from the calendar start (default: service launch) through today."""
    start = inputs.calendar_start
    offsets = inputs.spark.range((inputs.today - start).days + 1)
    days = offsets.select(date_add(lit(start), col("id").cast("int")).alias("day"))
    return days.select(
        "day",
        year("day").alias("year"),
        month("day").alias("month_no"),
        month_of("day"),
    )


def states(inputs: PlanInputs) -> DataFrame:
    return inputs.source.code_list("state").withColumnsRenamed(
        {"code": "state", "label": "name"}
    )


def types(inputs: PlanInputs) -> DataFrame:
    """Return document types, including inactive ones. Only plain integer codes match documents."""
    numeric_code = col("code").try_cast("int")
    return inputs.source.code_list("type").withColumns(
        {
            "type_code": when(numeric_code.cast("string") == col("code"), numeric_code),
            "type_name": col("label"),
        }
    )


def specialties(inputs: PlanInputs) -> DataFrame:
    """Return all doctor specialty entries, including inactive ones."""
    return inputs.source.table("doctor_specialties")


def doctors(inputs: PlanInputs, columns: Collection[str], scope: Scope) -> DataFrame:
    """Return one row per registration, joining the much larger persons table only for `name`."""
    df = inputs.source.table("doctors").withColumnRenamed("state", "license_state")
    if "name" in columns:
        df = df.join(_names(inputs), "person_id", "left")
    return df


def units(inputs: PlanInputs, columns: Collection[str], scope: Scope) -> DataFrame:
    """Return one row per care unit. Its name comes from the person record with the same id."""
    df = inputs.source.table("care_units").withColumnRenamed("state", "unit_state")
    if "unit_name" in columns:
        df = df.join(_names(inputs).toDF("unit_id", "unit_name"), "unit_id", "left")
    return df


def _names(inputs: PlanInputs) -> DataFrame:
    return inputs.source.table("persons").select("person_id", "name")
