"""SQL queries for the data that each load publishes."""

from rxmart.reports.common_sql import WITH, daily_counts_sql, institutions

MONTHLY_CONTROL_TOTALS = f"""{WITH}
SELECT month, count(*) AS documents, count(*) FILTER (d.signed = 'S') AS signed,
       count(*) AS platform_documents, count(*) AS version_documents,
       count(doctor_id) AS doctor_documents, count(doctor_id) AS emissions,
       (SELECT count(*) FROM attributed a WHERE a.month = d.month) AS specialty_documents,
       count(DISTINCT (day, state, doctor_id, patient_id))
           FILTER (doctor_id IS NOT NULL AND patient_id IS NOT NULL) AS doctor_patient_rows,
       (SELECT count(*) FROM prescribed p WHERE p.month = d.month) AS items
FROM docs d GROUP BY month
"""

SEEDED_LOOKUPS = """
SELECT replace(kind, 'new_', '') AS lookup, code, label, if(kind = lookup, 1, 2) AS batch_no
FROM lookups
WHERE kind IN ('synonym', 'category', 'new_synonym', 'new_category') AND label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup, code ORDER BY batch_no) = 1
"""

DIMENSION_MEMBERS = f"""{WITH}
SELECT 'date' AS dimension, strftime(day, '%Y-%m-%d') AS member_key, strftime(day, '%Y-%m') AS name,
       NULL::VARCHAR AS state, NULL::VARCHAR AS reference_no, NULL::BIGINT AS parent_id,
       NULL::BIGINT AS population
FROM generate_series(DATE '2021-11-01', DATE '2025-08-24', INTERVAL 1 DAY) AS days(day)
UNION ALL
SELECT kind, code, label, NULL, NULL, NULL, if(kind = 'state', population, NULL)
FROM lookups WHERE kind IN ('state', 'type')
UNION ALL
SELECT 'doctor', doctor_id::VARCHAR, name, license_state, license_no, person_id, NULL
FROM named_doctors
UNION ALL
SELECT 'specialty', specialty_id::VARCHAR, specialty, NULL, certificate_no, doctor_id, NULL
FROM doctor_specialties
UNION ALL
SELECT 'unit', unit_id::VARCHAR, name, state, facility_code, NULL, NULL
FROM care_units LEFT JOIN persons ON person_id = unit_id
"""


def _parse_registry_date_sql(expr: str) -> str:
    return rf"""CASE
        WHEN {expr} LIKE '%0000' THEN NULL
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d')
            THEN try_strptime({expr}, '%d/%m/%Y')
        WHEN regexp_full_match({expr}, '\d\d?/?\d\d\d\d')
            THEN try_strptime(rtrim({expr}[:-5], '/') || '/' || {expr}[-4:], '%m/%Y')
    END::DATE"""


DRUG_REGISTRY = rf"""{WITH}, stripped AS (
    SELECT list_transform(range(1, 12), lambda i: regexp_replace(
        coalesce(fields[i], ''), '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g'
    )) AS f
    FROM registry_fields
)
SELECT f[1] AS product_type, f[2] AS product_name, {_parse_registry_date_sql("f[3]")} AS process_ended_on,
       f[4] AS regulatory_class, f[5] AS registration_no, {_parse_registry_date_sql("f[6]")} AS expires_on,
       f[7] AS process_no, f[8] AS therapeutic_class, f[9] AS holder, f[10] AS status,
       f[11] AS ingredient
FROM stripped
"""

EMISSION_COLUMNS = "document_id, day, issued_at, doctor_id, state, type_code, unit_id, signed, cancelled, qr_code"

EMISSIONS = f"{WITH} SELECT {EMISSION_COLUMNS} FROM linked"

NUMBER_POOL = f"{WITH} SELECT * FROM pools"

DOCUMENTS_DAILY = f"{WITH} {daily_counts_sql('docs')}"

PLATFORM_DAILY = (
    f"{WITH} SELECT day, state, platform, count(*) AS documents FROM docs GROUP BY ALL"
)

VERSION_DAILY = f"""{WITH}
SELECT day, state, app_version, count(*) AS documents FROM docs GROUP BY ALL
"""

SPECIALTY_DAILY = f"""{WITH}
SELECT day, state, specialty_id, count(*) AS documents FROM attributed GROUP BY ALL
"""

DOCTOR_DAILY = f"""{WITH}
SELECT day, state, doctor_id, count(*) AS documents FROM linked GROUP BY ALL
"""

DOCTOR_TYPE_DAILY = f"""{WITH}
SELECT day, state, doctor_id, type_code, count(*) AS documents FROM linked GROUP BY ALL
"""

DOCTOR_PATIENT_DAILY = f"""{WITH}
SELECT DISTINCT day, state, doctor_id, patient_id FROM linked WHERE patient_id IS NOT NULL
"""

UNIT_PATIENT_DAILY = (
    f"{WITH} SELECT DISTINCT day, state, unit_id, patient_id FROM attended"
)

MEDICATION_MONTHLY = f"""{WITH}
SELECT month, state, type_code, medication, count(*) AS items FROM prescribed GROUP BY ALL
"""

DOCTOR_UNITS = f"""{WITH}
SELECT doctor_id, unit_id, coalesce(nullif(active, ''), 'N') AS active, linked_on FROM first_links
"""

PEAK_DAYS = f"""{WITH}
SELECT doctor_id, state, day, count(*) FILTER (signed = 'S') AS documents,
       count(DISTINCT patient_id) AS patients
FROM linked GROUP BY doctor_id, state, day HAVING documents > 0
QUALIFY row_number() OVER (PARTITION BY doctor_id, state ORDER BY documents DESC, day) = 1
"""

DOCTOR_CENSUS = f"""{WITH}
SELECT coalesce(license_state, '--') AS state, count(*) AS registrations,
       count(DISTINCT tax_id) FILTER (accepted_on IS NOT NULL) AS signed_up
FROM named_doctors GROUP BY ROLLUP (license_state)
"""

SIGNUPS_DAILY = f"""{WITH}, signups AS (
    SELECT accepted_on AS day, coalesce(license_state, '--') AS state,
           count(DISTINCT person_id) AS new_doctors
    FROM named_doctors WHERE accepted_on IS NOT NULL GROUP BY accepted_on, ROLLUP (license_state)
)
SELECT day, state, new_doctors, count(DISTINCT doctor_id) AS issuers
FROM signups LEFT JOIN linked USING (day, state) GROUP BY ALL
"""

ISSUERS_MONTHLY = f"""{WITH}
SELECT month, state, count(DISTINCT person_id) AS persons
FROM registered WHERE state <> '--' GROUP BY ALL
UNION ALL
SELECT month, '--', count(DISTINCT person_id) FROM registered GROUP BY month
"""

ACTIVITY_SPANS = f"""{WITH}
SELECT state, person_id, min(day) AS first_day, max(day) AS last_day
FROM registered WHERE state <> '--' AND person_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT '--', person_id, min(day), max(day)
FROM registered WHERE person_id IS NOT NULL GROUP BY person_id
"""

SNAP_DOCTOR_TYPE = f"""{WITH}
SELECT doctor_id, state, type_code, count(*) AS documents FROM linked GROUP BY ALL
"""

SNAP_DOCTOR_PATIENTS = f"""{WITH}
SELECT doctor_id, coalesce(l.state, '**') AS state, count(DISTINCT patient_id) AS patients
FROM linked l WHERE patient_id IS NOT NULL GROUP BY doctor_id, ROLLUP (l.state)
"""

SNAP_INSTITUTIONS = f"{WITH} {institutions('true')}"

SNAP_SPECIALTY = f"""{WITH}
SELECT state, specialty_id, count(*) AS documents FROM attributed GROUP BY ALL
"""

SNAP_SPECIALTY_WORKFORCE = f"""{WITH}
SELECT coalesce(a.state, '**') AS state, specialty_name AS specialty,
       count(DISTINCT person_id) AS persons, count(*) AS documents
FROM attributed a JOIN named_doctors USING (doctor_id) GROUP BY specialty_name, ROLLUP (a.state)
"""

SNAP_MEDICATION_TOP = f"""{WITH}
SELECT state, type_code, position, medication, items FROM text_ranking WHERE position <= 100
"""
