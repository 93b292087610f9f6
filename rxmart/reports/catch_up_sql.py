"""Reference SQL for the expected table contents after the change feed is applied."""

from rxmart.reports.common_sql import WITH, daily_counts_sql
from rxmart.reports.loads_sql import EMISSION_COLUMNS

EXTRACT_MANIFEST = """
SELECT (document_id - 1) // 2000000 + 1 AS batch_no, (batch_no - 1) * 2000000 + 1 AS range_start,
       least(batch_no * 2000000, (SELECT max(document_id) FROM issued_documents)) AS range_end,
       count(*) AS documents, min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at
FROM issued_documents WHERE document_id >= 1 GROUP BY batch_no
"""

EVEN_RANGES = """
SELECT ((place - 1) // ((total + 15) // 16) + 1)::INT AS range_no,
       min(document_id) AS first_id, max(document_id) AS last_id, count(*) AS documents,
       min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at
FROM (
    SELECT *, row_number() OVER (ORDER BY document_id) AS place, count(*) OVER () AS total
    FROM issued_documents WHERE document_id >= 1
)
GROUP BY range_no
"""

EMISSIONS_AFTER_RELOAD = f"""{WITH}, reread AS (
    SELECT {EMISSION_COLUMNS} FROM current_docs
    WHERE doctor_id IS NOT NULL AND document_id >= (
        SELECT greatest(1, (max(document_id) // 2000000 - 2) * 2000000) FROM linked
    )
)
SELECT * FROM reread
UNION ALL
SELECT {EMISSION_COLUMNS} FROM linked ANTI JOIN reread USING (document_id)
"""

CURRENT_CONTROL_TOTALS = f"""{WITH}
SELECT month, count(*) AS documents, count(*) FILTER (d.signed = 'S') AS signed,
       count(*) AS platform_documents, count(*) AS version_documents,
       count(doctor_id) AS doctor_documents, count(doctor_id) AS emissions,
       (SELECT count(*) FROM current_docs c JOIN doctor_specialties USING (doctor_id)
        WHERE active = 'S' AND c.month = d.month) AS specialty_documents,
       count(DISTINCT (day, state, doctor_id, patient_id))
           FILTER (doctor_id IS NOT NULL AND patient_id IS NOT NULL) AS doctor_patient_rows,
       (SELECT count(*) FROM current_docs c JOIN prescription_lines USING (document_id)
        WHERE c.month = d.month) AS items
FROM current_docs d GROUP BY month
"""

UPSERTED_DOCUMENTS = f"""{WITH}
SELECT c.*, report_text FROM current_versions c LEFT JOIN issued_documents USING (document_id)
"""

FIRST_SEEN_DOCUMENTS = """
SELECT * EXCLUDE (report_text), false AS appended FROM issued_documents
UNION ALL
SELECT * EXCLUDE (change_id, changed_at), true
FROM document_changes ANTI JOIN issued_documents USING (document_id)
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY change_id) = 1
"""

MERGED_DAILY_COUNTS = f"""{WITH}, earlier AS ({daily_counts_sql("docs")}
), recounted AS ({daily_counts_sql("current_docs")}
)
SELECT *, false AS stale FROM recounted
UNION ALL
SELECT *, true FROM earlier ANTI JOIN recounted USING (day, state, type_code)
"""
