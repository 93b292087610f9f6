"""SQL queries for the all-time tables with visit corrections applied."""

from rxmart.reports import loads_sql

_WITH_CORRECTED_VISITS = """
WITH visits AS (
    SELECT * FROM visit_corrections
    UNION ALL BY NAME
    SELECT * FROM main.visits ANTI JOIN visit_corrections USING (visit_id)
)"""

UPDATED_DOCTOR_TYPE_TOTALS = (
    f"{_WITH_CORRECTED_VISITS} FROM ({loads_sql.SNAP_DOCTOR_TYPE})"
)
UPDATED_SPECIALTY_WORKFORCE = (
    f"{_WITH_CORRECTED_VISITS} FROM ({loads_sql.SNAP_SPECIALTY_WORKFORCE})"
)
UPDATED_MEDICATION_TOP = (
    f"{_WITH_CORRECTED_VISITS} FROM ({loads_sql.SNAP_MEDICATION_TOP})"
)
UPDATED_ACTIVITY_SPANS = f"{_WITH_CORRECTED_VISITS} FROM ({loads_sql.ACTIVITY_SPANS})"
