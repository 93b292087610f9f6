"""SQL queries that reproduce the patient counts without using the monthly patient sets."""

from rxmart.reports.common_sql import LAST_TWO_YEARS, WITH, institutions

PATIENT_GROWTH = f"""{WITH}, seen AS (
    SELECT DISTINCT doctor_id, patient_id, month,
           min(month) OVER (PARTITION BY doctor_id, patient_id) AS first_month
    FROM linked WHERE patient_id IS NOT NULL
)
SELECT doctor_id, month, count(*) AS patients,
       count(*) FILTER (month = first_month) AS new_patients,
       sum(new_patients) OVER (PARTITION BY doctor_id ORDER BY month)::BIGINT AS patients_so_far
FROM seen GROUP BY doctor_id, month
"""

INSTITUTIONS_OF_TWO_YEARS = f"{WITH} {institutions(LAST_TWO_YEARS)}"
