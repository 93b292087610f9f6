"""SQL queries for the audit drill-downs."""

from rxmart.reports.common_sql import (
    LAST_120_DAYS,
    LAST_YEAR,
    WITH,
    type_distribution_sql,
)

_WITH_SIGNED = f"{WITH}, signed_docs AS (SELECT * FROM linked WHERE signed = 'S')"

DOCTOR_PROFILES = f"""{WITH}
SELECT doctor_id, name, license_no, license_state, status, kind,
       coalesce(list(specialty ORDER BY specialty) FILTER (specialty IS NOT NULL), [])
           AS specialties
FROM named_doctors LEFT JOIN doctor_specialties USING (doctor_id) GROUP BY ALL
"""

DOCTOR_TYPE_MIX = f"""{WITH}
SELECT owner AS doctor_id, position, type_name, documents, pct, total_documents, type_names
FROM ({type_distribution_sql("linked", "doctor_id")})
"""

DOCTOR_DOCUMENTS_BY_MONTH = f"""{WITH}
SELECT doctor_id, month, count(*) AS documents,
       sum(count(*)) OVER (PARTITION BY doctor_id ORDER BY month)::BIGINT AS running_total
FROM linked GROUP BY doctor_id, month
"""

DOCTOR_PATIENTS_BY_MONTH = f"""{WITH}
SELECT doctor_id, month, count(DISTINCT patient_id) AS patients,
       (SELECT count(DISTINCT patient_id) FROM linked a WHERE a.doctor_id = l.doctor_id)
           AS total_patients
FROM linked l WHERE patient_id IS NOT NULL GROUP BY doctor_id, month
"""

DOCTOR_DAY_SUMMARY = f"""{WITH}
SELECT doctor_id, day, count(*) FILTER (signed = 'S') AS documents,
       count(DISTINCT patient_id) AS patients
FROM linked GROUP BY ALL
"""

DOCTOR_DAY_TYPE_MIX = f"""{_WITH_SIGNED}
SELECT doctor_id, day, row_number() OVER (
           PARTITION BY doctor_id, day ORDER BY count(*) DESC, type_name NULLS LAST
       )::INT AS position, type_name, count(*) AS documents
FROM signed_docs JOIN types USING (type_code) GROUP BY doctor_id, day, type_name
"""

PEAK_DAY_DOCUMENTS = f"""{_WITH_SIGNED}, peaks AS (
    SELECT doctor_id, day FROM signed_docs GROUP BY doctor_id, day
    QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY count(*) DESC, day) = 1
)
SELECT doctor_id,
       row_number() OVER (PARTITION BY doctor_id ORDER BY issued_at, document_id)::INT AS position,
       qr_code, strftime(issued_at, '%Y-%m-%d %H:%M:%S.%f')[:23] AS issued_text, type_name,
       coalesce(unit_name, 'UNIDADE:' || unit_id) AS unit_name, facility_code, state, signed,
       cancelled
FROM signed_docs JOIN peaks USING (doctor_id, day) JOIN types USING (type_code)
QUALIFY position <= 1000
"""

_WITH_MEMBERS = f"""{WITH}, recent AS (SELECT * FROM attended WHERE {LAST_YEAR}), busiest AS (
    SELECT institution_key, 'UNIDADE:' || unit_id AS label FROM recent
    GROUP BY institution_key, unit_id
    QUALIFY row_number() OVER (
        PARTITION BY institution_key ORDER BY count(DISTINCT patient_id) DESC, unit_id
    ) = 1
)"""

INSTITUTION_SUMMARY = f"""{_WITH_MEMBERS}
SELECT institution_key, coalesce(max(unit_name), max(label)) AS name,
       max(facility_code) AS facility_code, max(state) AS state,
       count(DISTINCT unit_id) AS units, count(DISTINCT patient_id) AS patients
FROM recent JOIN busiest USING (institution_key) GROUP BY institution_key
"""

INSTITUTION_PATIENTS_BY_MONTH = f"""{WITH}
SELECT institution_key, month, count(DISTINCT patient_id) AS patients FROM attended GROUP BY ALL
"""

INSTITUTION_UNITS = f"""{WITH}
SELECT institution_key, row_number() OVER (
           PARTITION BY institution_key ORDER BY count(DISTINCT patient_id) DESC, unit_id
       )::INT AS position,
       unit_id, coalesce(a.unit_name, 'UNIDADE:' || unit_id) AS unit_name, facility_code, state,
       count(DISTINCT patient_id) AS patients
FROM attended a GROUP BY institution_key, unit_id, a.unit_name, facility_code, state
QUALIFY position <= 50
"""

INSTITUTION_TYPE_MIX = f"""{_WITH_SIGNED}
SELECT owner AS institution_key, position, type_name, documents, pct, total_documents
FROM ({type_distribution_sql("signed_docs", "institution_key")})
"""

DOCTOR_UNIT_ACTIVITY = f"""{_WITH_SIGNED}, worked AS (
    SELECT doctor_id, unit_id, coalesce(units.state, '--') AS state,
           coalesce(first_links.active = 'S', false) AS active, count(day) AS documents,
           count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
    FROM first_links LEFT JOIN units USING (unit_id)
    LEFT JOIN (FROM signed_docs WHERE {LAST_120_DAYS}) USING (doctor_id, unit_id)
    GROUP BY ALL
)
SELECT *,
       100 * documents / greatest(sum(documents) OVER (PARTITION BY doctor_id), 1) AS pct_of_doctor,
       100 * documents / greatest(sum(documents) OVER (PARTITION BY unit_id), 1) AS pct_of_unit
FROM worked WHERE active OR documents > 0
"""
