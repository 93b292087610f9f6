"""Reference SQL for the data quality checks."""

from rxmart.reports.common_sql import WITH
from rxmart.reports.loads_sql import EMISSION_COLUMNS

_FACT_AGGREGATES = """count(*) AS documents, count(DISTINCT (day, d.state, type_code)) AS fact_rows,
       min(day) AS first_day, max(day) AS last_day"""

DAILY_FACT_SUMMARY = f"""{WITH}
SELECT 0 AS position, '**' AS state, {_FACT_AGGREGATES} FROM docs d
UNION ALL
SELECT row_number() OVER (ORDER BY count(*) DESC, state)::INT AS position, state, {_FACT_AGGREGATES}
FROM docs d GROUP BY state QUALIFY position <= 5
"""

TABLE_STATUS = f"""{WITH}, signup_rows AS (
    SELECT count(DISTINCT (accepted_on, license_state)) + count(DISTINCT accepted_on) AS n
    FROM named_doctors WHERE accepted_on IS NOT NULL
)
SELECT 'dim_date' AS table_name, DATE '2025-08-24' - DATE '2021-11-01' + 1 AS row_count,
       NULL::BIGINT AS control_total
UNION ALL SELECT 'dim_state', count(*), NULL FROM lookups WHERE kind = 'state'
UNION ALL SELECT 'dim_type', count(*), NULL FROM lookups WHERE kind = 'type'
UNION ALL SELECT 'dim_doctor', count(*), NULL FROM doctors
UNION ALL SELECT 'dim_specialty', count(*), NULL FROM doctor_specialties
UNION ALL SELECT 'dim_unit', count(*), NULL FROM care_units
UNION ALL SELECT 'documents_daily', count(DISTINCT (day, state, type_code)), count(*) FROM docs
UNION ALL SELECT 'doctor_daily', count(DISTINCT (day, state, doctor_id)), NULL FROM linked
UNION ALL SELECT 'specialty_daily', count(DISTINCT (day, state, specialty_id)), NULL FROM attributed
UNION ALL SELECT 'signups_daily', n, n FROM signup_rows
UNION ALL SELECT 'doctor_census', count(DISTINCT state) + 1, NULL FROM doctors
"""

RECONCILED_DOCUMENTS = f"""{WITH}
SELECT count(*) AS source_documents, count(*) AS fact_documents, 0::BIGINT AS difference,
       count(*) FILTER (has_unit) AS documents_with_unit
FROM docs
"""

EMISSION_DRIFT = f"""{WITH}, held AS (
    SELECT {EMISSION_COLUMNS} FROM linked
), due AS (
    SELECT {EMISSION_COLUMNS} FROM current_docs WHERE doctor_id IS NOT NULL
), findings AS (
    SELECT document_id, 'due' AS finding FROM due
    UNION ALL SELECT document_id, 'missing' FROM due ANTI JOIN held USING (document_id)
    UNION ALL SELECT document_id, 'leftover' FROM held ANTI JOIN due USING (document_id)
    UNION ALL SELECT document_id, 'outdated'
    FROM (SELECT * FROM due EXCEPT SELECT * FROM held) SEMI JOIN held USING (document_id)
)
SELECT ceil(document_id / 2000000)::BIGINT AS batch_no,
       count(*) FILTER (finding = 'due') AS documents,
       count(*) FILTER (finding = 'missing') AS missing,
       count(*) FILTER (finding = 'outdated') AS outdated,
       count(*) FILTER (finding = 'leftover') AS leftover
FROM findings GROUP BY batch_no
"""

SPECIALTY_ATTRIBUTION = f"""{WITH}
SELECT 'documents' AS measure, count(*) AS total FROM docs
UNION ALL SELECT 'specialty_documents', count(*) FROM attributed
UNION ALL SELECT 'difference', count(*) - (SELECT count(*) FROM docs) FROM attributed
UNION ALL
SELECT 'visits_with_' || coalesce(list_count(specialty_ids), 0), count(*) FROM visits GROUP BY ALL
"""


def _unique_check_sql(table: str, *columns: str) -> str:
    not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    column_names = ",".join(columns)
    return f"""
SELECT '{table}' AS table_name, 'unique' AS rule, '{column_names}' AS column_names,
       count(*) - count(DISTINCT ({column_names})) AS violations
FROM {table} WHERE {not_null_condition}"""


def _not_null_check_sql(table: str, column: str) -> str:
    return f"SELECT '{table}', 'required', '{column}', count(*) FROM {table} WHERE {column} IS NULL"


def _domain_check_sql(table: str, column: str, allowed: str = "'S', 'N'") -> str:
    return f"""
SELECT '{table}', 'domain', '{column}', count(*) FROM {table} WHERE {column} NOT IN ({allowed})"""


SOURCE_VIOLATIONS = " UNION ALL ".join(
    [
        _unique_check_sql("issued_documents", "document_id"),
        _unique_check_sql("issued_documents", "qr_code"),
        _not_null_check_sql("issued_documents", "visit_id"),
        _domain_check_sql("issued_documents", "signed"),
        _domain_check_sql("issued_documents", "cancelled"),
        _unique_check_sql("document_changes", "change_id"),
        _domain_check_sql("document_changes", "signed"),
        _unique_check_sql("unit_links", "doctor_id", "unit_id"),
        _domain_check_sql("unit_links", "active"),
        _unique_check_sql("doctors", "license_no", "state"),
        _not_null_check_sql("doctors", "person_id"),
        _not_null_check_sql("reserved_numbers", "doctor_id"),
        _domain_check_sql("reserved_numbers", "status", "'D', 'U'"),
    ]
)

ROW_VIOLATIONS = f"SELECT * FROM ({SOURCE_VIOLATIONS}) WHERE rule <> 'unique'"

# Columns to profile per table; `a>b` marks column a as a foreign key to table b.
_PROFILED_COLUMNS_BY_TABLE = {
    "issued_documents": (
        "document_id visit_id>visits type_code issued_at signed cancelled platform app_version "
        "qr_code"
    ),
    "visits": "visit_id link_id>unit_links patient_id>persons visited_on",
    "prescription_lines": "line_id document_id>issued_documents medication",
    "unit_links": "link_id doctor_id>doctors unit_id>care_units active linked_on",
    "doctors": "doctor_id person_id>persons license_no state status kind",
    "care_units": "unit_id>persons state facility_code",
    "persons": "person_id name tax_id accepted_on",
    "doctor_specialties": "specialty_id doctor_id>doctors specialty certificate_no active",
    "reserved_numbers": "doctor_id>doctors type_code status",
}
_COLUMNS = [
    (table, *spec.split(">"))
    for table, specs in _PROFILED_COLUMNS_BY_TABLE.items()
    for spec in specs.split()
]
_CODE_COLUMNS = (
    "type_code signed cancelled platform app_version state status kind active".split()
)


def _value_counts_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value,
           count(*) AS row_count
    FROM {table} GROUP BY {column}"""


def _column_profile_sql(
    table: str, column: str, referenced_table: str | None = None
) -> str:
    non_null_counts = f"({_value_counts_sql(table, column)}) WHERE value IS NOT NULL"
    top_value_expr = (
        f"(SELECT value FROM {non_null_counts} ORDER BY row_count DESC, value LIMIT 1)"
    )
    date_expr = column if column.endswith(("_at", "_on")) else "NULL"
    orphans_expr = (
        f"count({column}) FILTER ({column} NOT IN (SELECT #1 FROM {referenced_table}))"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS nulls, count(*) FILTER ({column}::VARCHAR = '') AS empties,
       count(DISTINCT {column}) AS distinct_values,
       (SELECT coalesce(max(row_count), 0) FROM {non_null_counts}) AS top_rows,
       {top_value_expr if column in _CODE_COLUMNS else "NULL::VARCHAR"} AS top_value,
       min({date_expr}::DATE) AS first_day, max({date_expr}::DATE) AS last_day,
       {orphans_expr if referenced_table else "NULL::BIGINT"} AS orphans
FROM {table}"""


SOURCE_PROFILE = " UNION ALL ".join(_column_profile_sql(*spec) for spec in _COLUMNS)

SOURCE_CODES = " UNION ALL ".join(
    _value_counts_sql(*spec) for spec in _COLUMNS if spec[1] in _CODE_COLUMNS
)
