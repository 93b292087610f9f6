"""SQL queries for the reserved number reports."""

from rxmart.reports.common_sql import LAST_YEAR, WITH, percent_sql

_WITH_POOLS = f"""{WITH}, typed_pools AS (
    SELECT * FROM pools JOIN types USING (type_code)
), numbered AS (
    SELECT l.*, p.doctor_id IS NULL AS is_uncovered
    FROM linked l LEFT JOIN pools p ON p.doctor_id = l.doctor_id AND p.type_code = l.type_code
    WHERE l.type_code IN (5, 6, 18, 19, 20, 22)
)"""

POOL_BY_TYPE = f"""{_WITH_POOLS}
SELECT type_code, type_name, count(*) AS holders,
       count(*) FILTER (p.available > 0) AS with_stock,
       count(*) FILTER (p.available = 0) AS without_stock,
       count(*) FILTER (p.used = 0) AS never_used, count(*) FILTER (p.used > 0) AS has_used,
       sum(p.available)::BIGINT AS available, sum(p.used)::BIGINT AS used,
       coalesce({percent_sql("sum(p.used)", "sum(p.available + p.used)", 2)}, 0) AS use_pct
FROM typed_pools p GROUP BY type_code, type_name
"""

POOL_COVERAGE = f"""{_WITH_POOLS}, compared AS (
    SELECT type_code, type_name, used, count(document_id) AS documents,
           count(DISTINCT doctor_id) AS issuers,
           count(DISTINCT doctor_id) FILTER (is_uncovered) AS uncovered
    FROM (
        SELECT type_code, type_name, sum(used)::BIGINT AS used
        FROM typed_pools WHERE state = 'XA' GROUP BY ALL
    )
    LEFT JOIN (SELECT * FROM numbered WHERE {LAST_YEAR} AND state = 'XA') USING (type_code)
    GROUP BY ALL
)
SELECT *, {percent_sql("used", "documents", 1)} AS adoption_pct FROM compared
"""

POOL_KPIS = f"""{_WITH_POOLS}
SELECT coalesce(sum(available + p.used), 0)::BIGINT AS pool_size,
       coalesce(sum(p.used), 0)::BIGINT AS used,
       coalesce({percent_sql("sum(p.used)", "sum(available + p.used)", 2)}, 0) AS use_pct,
       count(*) AS holders, count(*) FILTER (p.used = 0) AS never_used,
       (SELECT count(DISTINCT (doctor_id, type_code)) FROM numbered
        WHERE is_uncovered AND type_code IN (SELECT type_code FROM typed_pools)) AS uncovered
FROM typed_pools p
"""

LARGEST_POOLS = f"""{_WITH_POOLS}
SELECT row_number() OVER (ORDER BY available DESC, doctor_id, type_code)::INT AS position,
       doctor_id, name, license_no, license_state, type_code, type_name, available, used
FROM typed_pools JOIN named_doctors USING (doctor_id) QUALIFY position <= 15
"""

LARGEST_CONSUMERS = f"""{_WITH_POOLS}
SELECT row_number() OVER (ORDER BY used DESC, doctor_id, type_code)::INT AS position,
       doctor_id, name, license_no, license_state, type_code, type_name, available, used,
       {percent_sql("used", "available + used", 1)} AS consumed_pct
FROM typed_pools JOIN named_doctors USING (doctor_id) WHERE used > 0 QUALIFY position <= 15
"""
