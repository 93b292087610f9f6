"""SQL queries for the triage reports that have exact results."""

from rxmart.reports.common_sql import WITH

_WITH_TIMELINE = f"""{WITH}, timeline AS (
    SELECT person_id, issued_at, document_id, patient_id
    FROM registered WHERE person_id IS NOT NULL AND cancelled <> 'S'
)"""

ISSUING_BURSTS = f"""{_WITH_TIMELINE}, gaps AS (
    SELECT *, issued_at - lag(issued_at) OVER (
        PARTITION BY person_id ORDER BY issued_at, document_id
    ) AS gap
    FROM timeline
), runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 SECOND) OVER (
        PARTITION BY person_id ORDER BY issued_at, document_id
    ) AS run
    FROM gaps
)
SELECT person_id, min(issued_at) AS started_at, max(issued_at) AS ended_at,
       count(*) AS documents, count(DISTINCT patient_id) AS patients
FROM runs GROUP BY person_id, run HAVING count(*) >= 10
"""

PEAK_ISSUING_RATE = f"""{_WITH_TIMELINE}, windows AS (
    SELECT person_id, issued_at,
           count(*) OVER (
               PARTITION BY person_id ORDER BY epoch_us(issued_at)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
           ) AS documents,
           count(DISTINCT patient_id) OVER (
               PARTITION BY person_id ORDER BY epoch_us(issued_at)
               RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW
           ) AS patients
    FROM timeline
)
SELECT person_id, max(documents) AS peak_documents,
       first(issued_at ORDER BY documents DESC, issued_at) AS peak_at,
       max(patients) AS peak_patients
FROM windows GROUP BY person_id
"""

DAILY_VOLUME_FLAGS = f"""{WITH}, volumes AS (
    SELECT day, doctor_id, count(*) AS documents,
           sum(count(*)) OVER (PARTITION BY day) AS day_total,
           count(*) OVER (PARTITION BY day) AS issuers
    FROM linked GROUP BY day, doctor_id
)
SELECT day, doctor_id, documents, day_total / issuers AS expected,
       documents * issuers / day_total AS ratio,
       CASE WHEN documents * issuers >= 5 * day_total THEN 5
            WHEN documents * issuers >= 3 * day_total THEN 3 ELSE 2 END AS severity
FROM volumes WHERE documents * issuers >= 2 * day_total
"""

CARE_NETWORKS = f"""{WITH}, reached(doctor_id, network_id) AS (
    SELECT doctor_id, doctor_id FROM active_links
    UNION
    SELECT theirs.doctor_id, network_id
    FROM reached JOIN active_links own USING (doctor_id)
    JOIN active_links theirs ON theirs.institution = own.institution
    WHERE network_id < theirs.doctor_id
), members AS (
    SELECT doctor_id, min(network_id) AS network_id FROM reached GROUP BY doctor_id
), sizes AS (
    SELECT network_id, count(DISTINCT doctor_id) AS doctors,
           count(DISTINCT institution) AS institutions
    FROM members JOIN active_links USING (doctor_id) GROUP BY network_id
)
SELECT * FROM members JOIN sizes USING (network_id)
"""

PATIENT_IDENTITY = f"""{WITH}, seen AS (
    SELECT unnest([state, '**']) AS state, patient_id, doctor_id, nullif(tax_id, '') AS tax_id
    FROM docs LEFT JOIN persons ON person_id = patient_id WHERE patient_id IS NOT NULL
    UNION ALL SELECT '**', NULL, NULL, NULL
), shared AS (
    SELECT state, tax_id, count(DISTINCT doctor_id) AS doctors FROM seen GROUP BY state, tax_id
)
SELECT state, count(DISTINCT patient_id) AS patient_ids,
       count(DISTINCT patient_id) FILTER (tax_id IS NOT NULL) AS identified_ids,
       count(DISTINCT tax_id) AS identified_people,
       identified_people + patient_ids - identified_ids AS people_at_most,
       count(DISTINCT tax_id) FILTER (doctors > 1) AS shared_people,
       coalesce(100 * identified_ids / nullif(patient_ids, 0), 0) AS coverage_pct
FROM seen LEFT JOIN shared USING (state, tax_id) GROUP BY state
"""
