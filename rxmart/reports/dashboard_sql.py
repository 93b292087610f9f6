"""Reference SQL for the dashboard's filter options and overview page."""

from rxmart.reports.common_sql import WITH
from rxmart.reports.doctors_sql import DOCTOR_KPIS

FILTER_OPTIONS = """
SELECT kind, row_number() OVER (ORDER BY code)::INT AS position, code, label
FROM lookups WHERE kind = 'state'
UNION ALL
SELECT kind, row_number() OVER (ORDER BY label NULLS LAST, code)::INT, code, label
FROM lookups WHERE kind = 'type'
"""

OVERVIEW = f"""{WITH}
SELECT 'doctors' AS panel, unnest([1, 2, 3]) AS position,
       unnest(['registrations', 'signed_up', 'active_30_days']) AS label,
       unnest([registrations, signed_up, active_30_days]) AS figure
FROM ({DOCTOR_KPIS}) WHERE state = '--'
UNION ALL
SELECT 'specialties',
       row_number() OVER (ORDER BY count(*) DESC, specialty NULLS LAST)::INT AS place,
       specialty, count(*)
FROM attributed GROUP BY specialty QUALIFY place <= 10
UNION ALL
SELECT 'versions', row_number() OVER (ORDER BY count(*) DESC, app_version)::INT,
       app_version, count(*)
FROM docs WHERE app_version <> 'NAO_INFORMADO' GROUP BY app_version
UNION ALL
SELECT 'medications', position, medication, items
FROM text_ranking WHERE state = '**' AND type_code = 0 AND position <= 15
"""
