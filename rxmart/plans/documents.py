"""Cleaned documents enriched with doctor, unit, state and patient: the base table of most facts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim

from rxmart import tables
from rxmart.functions.text import (
    fill_missing_flag,
    known_state,
    null_if_empty,
    fill_not_informed,
)
from rxmart.markers import UNKNOWN_STATE
from rxmart.operators.lookups import fits_broadcast, join_chain, narrow_to_batch
from rxmart.plans.inputs import PlanInputs
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.sources import Source
from rxmart.storage import Table

# Never published, because it links documents to patients. `unit_id` comes from `unit_links`;
# `known_unit_id` is the same id, but null unless the unit exists in `care_units`.
DOCUMENTS = Table(
    "documents",
    "document_id bigint, day date, issued_at timestamp_ntz, type_code int, signed string, "
    "cancelled string, platform string, app_version string, qr_code string, patient_id bigint, "
    "doctor_id bigint, unit_id bigint, known_unit_id bigint, facility_code string, state string, "
    "documents bigint",
    ("document_id",),
)

_UNIT_COLUMNS = {"state", "known_unit_id", "facility_code"}
_LINK_COLUMNS = _UNIT_COLUMNS | {"doctor_id", "unit_id", "person_id"}
_VISIT_COLUMNS = _LINK_COLUMNS | {"patient_id"}

# These are unique per row, so they account for most of the documents' shuffle size.
_HIGH_CARDINALITY_COLUMNS = {"document_id", "issued_at", "qr_code"}

# Columns that only a few downstream tables need, mapped to those tables.
_CONSUMERS_BY_COLUMN = {
    "document_id": {
        tables.EMISSIONS,
        tables.MEDICATION_MONTHLY,
        tables.SNAP_MEDICATION_TOP,
    },
    "issued_at": {tables.EMISSIONS},
    "qr_code": {tables.EMISSIONS},
    "platform": {tables.PLATFORM_DAILY},
    "app_version": {tables.VERSION_DAILY},
    "known_unit_id": {tables.UNIT_PATIENT_DAILY, tables.SNAP_INSTITUTIONS},
    "facility_code": {tables.SNAP_INSTITUTIONS},
}

_CLEANING_EXPRS = {
    "day": lambda: col("issued_at").cast("date"),
    "signed": lambda: fill_missing_flag("signed"),
    "cancelled": lambda: fill_missing_flag("cancelled"),
    "platform": lambda: fill_not_informed("platform"),
    "app_version": lambda: fill_not_informed(trim("app_version")),
    "qr_code": lambda: null_if_empty("qr_code"),
    "state": lambda: known_state("state"),
    "documents": lambda: lit(1).cast("long"),
}


def get_required_columns(consumers: Collection[Table]) -> list[str]:
    """Return the document columns that must be materialised to build the given tables."""
    unused_columns = {
        name
        for name, column_consumers in _CONSUMERS_BY_COLUMN.items()
        if column_consumers.isdisjoint(consumers)
    }
    return [name for name in DOCUMENTS.columns if name not in unused_columns]


def documents(inputs: PlanInputs, columns: Collection[str], scope: Scope) -> DataFrame:
    """Join documents to visits, links and units, skipping joins that no column or filter needs.

    Every join is a many-to-one outer join, so each document appears exactly once. Spark cannot
    infer that and would not eliminate an unused join itself. Only required columns are cleaned.
    In addition to the table's columns, the doctor's `person_id` can be requested. Bucketed
    documents are joined to their visits without a shuffle.
    """
    source, hot_keys = inputs.source, inputs.hot_keys
    required_columns = {*columns, *scope.columns}
    chain = [source.table("issued_documents")]
    visit_columns = ("visit_id", "link_id", *required_columns & {"patient_id"})
    bucketed_documents = (
        source.bucketed("issued_documents")
        if required_columns & _VISIT_COLUMNS
        else None
    )
    if bucketed_documents:
        visits = source.bucketed("visits") or source.table("visits")
        chain = [bucketed_documents.join(visits.select(*visit_columns))]
    elif required_columns & _VISIT_COLUMNS:
        visits = source.table("visits").select(*visit_columns)
        if scope.state not in (None, UNKNOWN_STATE) and not fits_broadcast(visits):
            # Drop other states' visits before the shuffle. The cached hot keys no longer apply.
            visits = narrow_to_batch(
                visits, _get_links_in_state(source, scope.state), "link_id"
            )
            hot_keys = {}
        chain.append(visits)
    if required_columns & _LINK_COLUMNS:
        chain.append(
            source.table("unit_links").select("link_id", "doctor_id", "unit_id")
        )
    # Join doctors, and units too large to broadcast, to the much smaller links table first. This
    # avoids shuffling the documents on a skewed doctor or unit key.
    if "person_id" in required_columns:
        doctors = source.table("doctors").select("doctor_id", "person_id")
        chain.append(join_chain([chain.pop(), doctors], inputs.hot_keys))
    if required_columns & _UNIT_COLUMNS:
        known_unit_id = col("unit_id").alias("known_unit_id")
        facility_columns = required_columns & {"facility_code"}
        units = source.table("care_units").select(
            "unit_id", "state", known_unit_id, *facility_columns
        )
        if not fits_broadcast(units):
            units = join_chain([chain.pop(), units], inputs.hot_keys)
        chain.append(units)
    if (
        _HIGH_CARDINALITY_COLUMNS <= required_columns
        and scope == FULL_SCOPE
        and len(chain) > 2
        and not bucketed_documents
    ):
        # Full document rows are much wider than visits, so join visits to links first.
        if not (fits_broadcast(chain[0]) or fits_broadcast(chain[2])):
            chain[1:] = [join_chain(chain[1:], hot_keys)]
    cleaned_columns = {
        name: build_expr()
        for name, build_expr in _CLEANING_EXPRS.items()
        if name in required_columns
    }
    if "day" in required_columns and "issued_at" not in required_columns:
        # Derive the day before shuffling: dates repeat and compress better than timestamps.
        chain[0] = chain[0].withColumn("day", cleaned_columns.pop("day"))
    return scope.apply(join_chain(chain, hot_keys).withColumns(cleaned_columns))


def _get_links_in_state(source: Source, state: str) -> DataFrame:
    units = source.table("care_units").filter(col("state") == state)
    return source.table("unit_links").join(units, "unit_id", "left_semi")
