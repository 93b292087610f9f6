"""Reference SQL for the impact of corrections and the expected mart contents afterwards."""

from rxmart.reports import loads_sql


def _upsert_cte(table: str, key: str, batch: str) -> str:
    return f"""{table} AS (
    SELECT * FROM ({batch})
    UNION ALL BY NAME
    SELECT * FROM main.{table} ANTI JOIN ({batch}) USING ({key})
)"""


def _latest_records_sql(
    feed_table: str, key: str, value_cols: str, order_by: str
) -> str:
    return f"""SELECT {key}, {value_cols} FROM {feed_table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by} DESC) = 1"""


def _register_upsert_cte(table: str, key: str, value_cols: str) -> str:
    return _upsert_cte(
        table,
        key,
        _latest_records_sql("register_corrections", key, value_cols, "correction_id"),
    )


_DOCUMENT_COLUMNS = (
    "visit_id, type_code, issued_at, signed, cancelled, platform, app_version, qr_code"
)
_LATEST_CHANGES = _latest_records_sql(
    "document_changes", "document_id", _DOCUMENT_COLUMNS, "change_id"
)
_SPECIALTY_ENTRY_COLUMNS = "doctor_id, specialty, certificate_no, active"

# These CTEs shadow the source tables with corrected rows; `main.<name>` reads the original export.
_WITH_CORRECTED = f"""
WITH {_upsert_cte("issued_documents", "document_id", _LATEST_CHANGES)},
{_upsert_cte("visits", "visit_id", "FROM visit_corrections")},
{_upsert_cte("unit_links", "link_id", "FROM link_corrections")},
{_upsert_cte("prescription_lines", "line_id", "FROM line_corrections")},
{_register_upsert_cte("care_units", "unit_id", "state, facility_code")},
{_register_upsert_cte("doctor_specialties", "specialty_id", _SPECIALTY_ENTRY_COLUMNS)}"""


def _changed_rows_sql(table: str, output_cols: str, compare_cols: str) -> str:
    old = f"SELECT {compare_cols} FROM main.{table}"
    new = f"SELECT {compare_cols} FROM {table}"
    return (
        f"SELECT {output_cols} FROM (({old} EXCEPT {new}) UNION ({new} EXCEPT {old}))"
    )


def _affected_documents_sql(table: str, key: str, value_cols: str) -> str:
    return f"""
SELECT month, '{table}' AS input, count(*) AS documents FROM chains
WHERE {key} IN ({_changed_rows_sql(table, key, f"{key}, {value_cols}")}) GROUP BY month"""


_MONTH_EXPR = "strftime(issued_at, '%Y-%m') AS month"

CORRECTED_MONTHS = f"""{_WITH_CORRECTED}, chains AS (
    SELECT {_MONTH_EXPR}, document_id, d.visit_id, v.link_id, doctor_id, unit_id
    FROM issued_documents d
    LEFT JOIN visits v ON v.visit_id = d.visit_id
    LEFT JOIN unit_links l ON l.link_id = v.link_id
)
{_affected_documents_sql("visits", "visit_id", "link_id, patient_id")}
UNION ALL {_affected_documents_sql("unit_links", "link_id", "doctor_id, unit_id")}
UNION ALL {_affected_documents_sql("care_units", "unit_id", "state")}
UNION ALL {_affected_documents_sql("doctor_specialties", "doctor_id", "specialty_id, active")}
UNION ALL {_affected_documents_sql("prescription_lines", "document_id", "line_id, medication")}
UNION ALL
SELECT DISTINCT month, 'issued_documents', NULL::BIGINT
FROM ({_changed_rows_sql("issued_documents", _MONTH_EXPR, f"document_id, {_DOCUMENT_COLUMNS}")})
"""

CORRECTED_SPECIALTY_DAILY = f"{_WITH_CORRECTED} FROM ({loads_sql.SPECIALTY_DAILY})"
CORRECTED_MEDICATION_MONTHLY = (
    f"{_WITH_CORRECTED} FROM ({loads_sql.MEDICATION_MONTHLY})"
)
CORRECTED_DOCTOR_PATIENTS = f"{_WITH_CORRECTED} FROM ({loads_sql.SNAP_DOCTOR_PATIENTS})"
CORRECTED_CONTROL_TOTALS = (
    f"{_WITH_CORRECTED} FROM ({loads_sql.MONTHLY_CONTROL_TOTALS})"
)


def _impact_sql(fact_table: str, fact_sql: str, keys: str, count_col: str) -> str:
    month_expr = "month" if keys.startswith("month") else "strftime(day, '%Y-%m')"
    return f"""
SELECT '{fact_table}' AS fact, {month_expr} AS month, count(*) AS changed_keys,
    sum(greatest(change, 0))::BIGINT AS added, sum(greatest(-change, 0))::BIGINT AS removed
FROM (
    SELECT {keys}, sum(amount) AS change FROM (
        SELECT {keys}, {count_col} AS amount FROM ({_WITH_CORRECTED} FROM ({fact_sql}))
        UNION ALL
        SELECT {keys}, -{count_col} FROM ({fact_sql})
    ) GROUP BY ALL
)
WHERE change != 0 GROUP BY 2
"""


_MEDICATION_KEYS = "month, state, type_code, medication"
_IMPACT_QUERIES = (
    _impact_sql(
        "documents_daily",
        loads_sql.DOCUMENTS_DAILY,
        "day, state, type_code",
        "documents",
    ),
    _impact_sql(
        "specialty_daily",
        loads_sql.SPECIALTY_DAILY,
        "day, state, specialty_id",
        "documents",
    ),
    _impact_sql(
        "medication_monthly", loads_sql.MEDICATION_MONTHLY, _MEDICATION_KEYS, "items"
    ),
)
CORRECTION_IMPACT = "UNION ALL".join(_IMPACT_QUERIES)
