"""Operational views for the dashboard: dimension members, filter options, logins and load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, isnotnull, lit, when

from rxmart import tables
from rxmart.mart import Mart
from rxmart.operators.merge import union_by_name
from rxmart.operators.ranking import with_row_number, top_k

LOG_ENTRY_LIMIT = 500

# For each dimension, maps the output columns of `list_dimension_members` to its source columns.
_MEMBER_COLUMNS = {
    tables.DIM_DATE: {"name": "month"},
    tables.DIM_STATE: {"name": "name", "population": "population"},
    tables.DIM_TYPE: {"name": "type_name"},
    tables.DIM_DOCTOR: {
        "name": "name",
        "state": "license_state",
        "reference_no": "license_no",
        "parent_id": "person_id",
    },
    tables.DIM_SPECIALTY: {
        "name": "specialty",
        "reference_no": "certificate_no",
        "parent_id": "doctor_id",
    },
    tables.DIM_UNIT: {
        "name": "unit_name",
        "state": "unit_state",
        "reference_no": "facility_code",
    },
}


def list_dimension_members(mart: Mart) -> DataFrame:
    """Return the members of all dimensions in a common schema, for search and load validation."""
    members = union_by_name(
        mart.table(table).select(
            lit(table.name.removeprefix("dim_")).alias("dimension"),
            col(*table.keys).cast("string").alias("member_key"),
            *[
                col(source_col).alias(output_col)
                for output_col, source_col in column_map.items()
            ],
        )
        for table, column_map in _MEMBER_COLUMNS.items()
    )
    return members.select(
        "dimension",
        "member_key",
        "name",
        "state",
        "reference_no",
        "parent_id",
        "population",
    )


def list_filter_options(mart: Mart) -> DataFrame:
    """Return states ranked by code and document types ranked by name, including inactive ones."""
    options_by_kind = {
        "state": mart.rows(tables.DIM_STATE, "state", "name"),
        "type": mart.rows(tables.DIM_TYPE, "code", "type_name"),
    }
    options = union_by_name(
        df.toDF("code", "label").withColumn("kind", lit(kind))
        for kind, df in options_by_kind.items()
    )
    type_name = when(col("kind") == "type", col("label"))
    ranked_df = with_row_number(options, [asc_nulls_last(type_name), "code"], ["kind"])
    return ranked_df.select("kind", "position", "code", "label")


def _get_latest_entries(log_df: DataFrame, order_col: str, limit: int) -> DataFrame:
    """Return the latest entries, breaking ties on the other columns for a deterministic result."""
    tie_breakers = [
        asc_nulls_last(name) for name in log_df.columns if name != order_col
    ]
    return top_k(log_df, [desc(order_col), *tie_breakers], limit)


def recent_logins(logins: DataFrame, limit: int = LOG_ENTRY_LIMIT) -> DataFrame:
    """Return the latest access log entries. Expects `login_id` first and a `logged_at` column."""
    return _get_latest_entries(
        logins.filter(isnotnull("logged_at")), "logged_at", limit
    )


def recent_loads(runs: DataFrame, limit: int = LOG_ENTRY_LIMIT) -> DataFrame:
    """Return the latest load runs with their duration, which is null for unfinished runs.

    Use a limit of 1 to get the mart's current status.
    """
    elapsed = (col("finished_at") - col("started_at")).cast("decimal(20,6)")
    seconds = when(elapsed < 0, 0).otherwise(F.round(elapsed)).cast("long")
    return _get_latest_entries(runs, "load_id", limit).withColumn(
        "duration_seconds", seconds
    )
