"""SQL queries for the document and medication reports."""

from rxmart.reports.common_sql import (
    LAST_90_DAYS,
    LAST_YEAR,
    WITH,
    type_distribution_sql,
    percent_sql,
)

_SHARE_EXPR = percent_sql("documents", "sum(documents) OVER ()", 1)

DOCUMENT_KPIS = f"""{WITH}, scoped AS (
    SELECT 'all_time' AS scope, * FROM docs
    UNION ALL
    SELECT 'last_30_days', * FROM docs WHERE day BETWEEN DATE '2025-07-25' AND DATE '2025-08-24'
    UNION ALL
    SELECT 'year_xa_6', * FROM docs WHERE {LAST_YEAR} AND state = 'XA' AND type_code = 6
    UNION ALL
    SELECT 'state_zz', * FROM docs WHERE state = 'ZZ'
), counted AS (
    SELECT scope, count(document_id) AS issued, count(*) FILTER (d.signed = 'S') AS signed,
           count(*) FILTER (d.signed <> 'S') AS unsigned,
           count(*) FILTER (d.cancelled = 'S') AS cancelled
    FROM (VALUES ('all_time'), ('last_30_days'), ('year_xa_6'), ('state_zz')) AS scopes(scope)
    LEFT JOIN scoped d USING (scope) GROUP BY scope
)
SELECT *, coalesce({percent_sql("signed", "issued", 1)}, 0) AS pct_signed FROM counted
"""

DOCUMENTS_BY_MONTH = f"""{WITH}
SELECT month, count(*) AS documents, sum(count(*)) OVER (ORDER BY month)::BIGINT AS running_total,
       month = max(month) OVER () AS is_latest
FROM docs WHERE {LAST_YEAR} GROUP BY month
"""

DOCUMENTS_BY_TYPE = f"""{WITH}
SELECT position, type_name, documents, pct,
       100 * (sum(documents) OVER (ORDER BY position) - documents) / total_documents AS start_pct,
       100 * sum(documents) OVER (ORDER BY position) / total_documents AS end_pct
FROM ({type_distribution_sql("docs", "'all'")})
"""

DOCUMENTS_BY_STATE = f"""{WITH}
SELECT row_number() OVER (ORDER BY documents DESC, state)::INT AS position, *, {_SHARE_EXPR} AS pct
FROM (SELECT state, count(*) AS documents FROM docs WHERE {LAST_YEAR} GROUP BY state)
"""

DOCUMENTS_BY_VERSION = f"""{WITH}
SELECT row_number() OVER (ORDER BY documents DESC, app_version)::INT AS position, *, {_SHARE_EXPR} AS pct
FROM (
    SELECT app_version, count(*) AS documents FROM docs
    WHERE {LAST_90_DAYS} AND state = 'XA' AND app_version <> 'NAO_INFORMADO' GROUP BY app_version
)
"""

TOP_SPECIALTIES = f"""{WITH}
SELECT *, {_SHARE_EXPR} AS pct FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, specialty NULLS LAST)::INT AS position,
           specialty, count(*) AS documents
    FROM attributed WHERE {LAST_YEAR} GROUP BY specialty QUALIFY position <= 10
)
"""

PLATFORM_BY_MONTH = f"""{WITH}
SELECT month, platform, count(*) AS documents
FROM docs WHERE platform <> 'NAO_INFORMADO' GROUP BY ALL
"""

PLATFORM_MATRIX = f"""{WITH}
SELECT month, nullif(count(*) FILTER (platform = 'WEB'), 0) AS web,
       nullif(count(*) FILTER (platform = 'WEB-MOBILE'), 0) AS web_mobile,
       nullif(count(*) FILTER (platform = 'IOS'), 0) AS ios,
       nullif(count(*) FILTER (platform = 'ANDROID'), 0) AS android
FROM docs WHERE platform <> 'NAO_INFORMADO' GROUP BY month
"""

PLATFORM_SHARE = f"""{WITH}
SELECT platform, count(*) AS documents, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM docs WHERE {LAST_YEAR} AND platform IN ('WEB', 'WEB-MOBILE', 'IOS', 'ANDROID')
GROUP BY platform
"""

TOP_MEDICATIONS = f"""{WITH}
SELECT row_number() OVER (ORDER BY count(*) DESC, medication)::INT AS position,
       medication, category, count(*) AS items
FROM prescribed WHERE month BETWEEN '2025-05' AND '2025-08'
GROUP BY medication, category QUALIFY position <= 15
"""

TOP_INGREDIENTS = f"""{WITH}
SELECT row_number() OVER (ORDER BY count(*) DESC, ingredient)::INT AS position,
       ingredient, category, count(*) AS items
FROM prescribed WHERE month BETWEEN '2025-05' AND '2025-08'
GROUP BY ingredient, category QUALIFY position <= 15
"""

TOP_MEDICATIONS_ALL_TIME = f"""{WITH}
SELECT state, type_code, position, medication, category, items
FROM text_ranking WHERE position <= 15
"""

TOP_INGREDIENTS_ALL_TIME = f"""{WITH}, regrouped AS (
    SELECT state, type_code, ingredient, category, sum(items)::BIGINT AS items
    FROM text_ranking WHERE position <= 100 GROUP BY ALL
)
SELECT state, type_code, row_number() OVER (
           PARTITION BY state, type_code ORDER BY items DESC, ingredient
       )::INT AS position, ingredient, category, items
FROM regrouped QUALIFY position <= 15
"""
