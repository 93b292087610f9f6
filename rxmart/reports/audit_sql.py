"""Reference SQL for the audit rankings."""

from rxmart.reports.common_sql import LAST_120_DAYS, WITH, institutions


def _doctor_ranking_sql(scores_sql: str, order_by: str) -> str:
    return f"""{WITH}, scores AS ({scores_sql})
SELECT row_number() OVER (ORDER BY {order_by}, doctor_id)::INT AS position,
       doctor_id, license_no, license_state, name, scores.* EXCLUDE (doctor_id)
FROM scores JOIN named_doctors USING (doctor_id) QUALIFY position <= 20
"""


def _rank_by_documents_sql(condition: str) -> str:
    scores_sql = f"SELECT doctor_id, count(*) AS documents FROM linked WHERE {condition} GROUP BY ALL"
    return _doctor_ranking_sql(scores_sql, "documents DESC")


def _rank_by_patients_sql(condition: str) -> str:
    scores_sql = f"""
    SELECT doctor_id, count(DISTINCT patient_id) AS patients
    FROM linked WHERE {condition} AND patient_id IS NOT NULL GROUP BY ALL"""
    return _doctor_ranking_sql(scores_sql, "patients DESC")


def _rank_by_peak_day_sql(condition: str, grain: str) -> str:
    scores_sql = f"""
    SELECT doctor_id, day, count(*) FILTER (signed = 'S') AS documents,
           count(DISTINCT patient_id) AS patients
    FROM linked WHERE {condition} GROUP BY doctor_id, {grain} HAVING documents > 0
    QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY documents DESC, {grain}) = 1"""
    return _doctor_ranking_sql(scores_sql, "documents DESC, patients DESC")


def _institution_ranking_sql(condition: str) -> str:
    return f"""{WITH}
SELECT row_number() OVER (ORDER BY patients DESC, institution_key)::INT AS position,
       * REPLACE (coalesce(name, institution_key) AS name)
FROM ({institutions(condition)}) WHERE state = 'XA' QUALIFY position <= 20
"""


RANK_BY_DOCUMENTS = _rank_by_documents_sql(f"{LAST_120_DAYS} AND type_code = 6")
RANK_BY_DOCUMENTS_ALL_TIME = _rank_by_documents_sql("true")
RANK_BY_PATIENTS = _rank_by_patients_sql(LAST_120_DAYS)
RANK_BY_PATIENTS_ALL_TIME = _rank_by_patients_sql("true")
RANK_BY_PATIENTS_OF_MONTHS = _rank_by_patients_sql(
    "month BETWEEN '2024-08' AND '2025-08'"
)
RANK_BY_PEAK_DAY = _rank_by_peak_day_sql(LAST_120_DAYS, "day")
RANK_BY_PEAK_DAY_ALL_TIME = _rank_by_peak_day_sql("true", "day, state")
RANK_INSTITUTIONS = _institution_ranking_sql(f"{LAST_120_DAYS} AND a.state = 'XA'")
RANK_INSTITUTIONS_ALL_TIME = _institution_ranking_sql("true")

CASE_FILES = f"""{WITH}, recent AS (
    SELECT * FROM docs WHERE {LAST_120_DAYS}
), by_doctor AS (
    SELECT recent.* FROM recent JOIN doctors USING (doctor_id)
), peaks AS (
    SELECT doctor_id, day, count(*) FILTER (signed = 'S') AS n, count(DISTINCT patient_id) AS seen
    FROM by_doctor GROUP BY doctor_id, day
    QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY n DESC, day) = 1
), filed(ranking, subject, doctor_id, peak, tie_break, month, type_code, patient_id) AS (
    SELECT ranking, doctor_id::VARCHAR, doctor_id, NULL, 0, month, type_code, patient_id
    FROM by_doctor, (VALUES ('documents'), ('patients')) AS rankings(ranking)
    UNION ALL
    SELECT 'peak_day', doctor_id::VARCHAR, doctor_id, day, seen, month, type_code, patient_id
    FROM by_doctor JOIN peaks USING (doctor_id, day) WHERE signed = 'S'
    UNION ALL
    SELECT 'institution', institution_key, NULL, NULL, 0, month, type_code, patient_id
    FROM recent WHERE signed = 'S' AND has_unit
), measured AS (
    SELECT ranking, subject, doctor_id, peak, tie_break, month,
           if(ranking IN ('documents', 'peak_day'), count(*), count(DISTINCT patient_id)) AS total
    FROM filed GROUP BY ranking, subject, doctor_id, peak, tie_break, ROLLUP (month)
), cases AS (
    SELECT ranking, row_number() OVER (
               PARTITION BY ranking ORDER BY total DESC, tie_break DESC, doctor_id, subject
           )::INT AS position,
           subject, peak AS day, total AS ranked_value
    FROM measured WHERE month IS NULL AND total > 0 QUALIFY position <= 20
), evidence(ranking, subject, section, label, total) AS (
    SELECT ranking, subject, 'month', month, total FROM measured
    WHERE ranking <> 'peak_day' AND month IS NOT NULL AND total > 0
    UNION ALL
    SELECT ranking, subject, 'type', type_name, count(*) FROM filed JOIN types USING (type_code)
    WHERE ranking <> 'patients' GROUP BY ranking, subject, type_name
)
SELECT * FROM cases JOIN evidence USING (ranking, subject)
"""
