"""Reference SQL for the medication lookup checks."""

from rxmart.reports.common_sql import WITH, normalise_medication_sql

CATEGORY_COVERAGE = f"""{WITH}
SELECT category, count(*) AS items, count(*) FILTER (mapped) AS mapped_items,
       count(DISTINCT medication) AS texts, count(DISTINCT ingredient) AS ingredients,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM lines GROUP BY category
"""

MEDICATIONS_AGAINST_REGISTRY = f"""{WITH}, products AS (
    SELECT {normalise_medication_sql("fields[2]")} AS medication, {normalise_medication_sql("fields[11]")} AS declared
    FROM registry_fields
), texts AS (
    SELECT medication, ingredient, count(*) AS items
    FROM lines WHERE medication <> 'NAO_INFORMADO' GROUP BY ALL
)
SELECT medication, items, count(*) AS registry_records, ingredient,
       bool_or(contains(declared, ingredient)) AS confirmed
FROM texts JOIN products USING (medication) GROUP BY ALL
"""

SYNONYM_CHAINS = f"""{WITH}, walks(code, place, visited) AS (
    SELECT code, code, [code] FROM synonyms
    UNION ALL
    SELECT w.code, s.label, list_append(visited, s.label)
    FROM walks w JOIN synonyms s ON s.code = w.place WHERE NOT list_contains(visited, s.label)
), ends AS (
    SELECT code, place AS final_ingredient, (len(visited) - 1)::INT AS hops
    FROM walks WHERE place NOT IN (SELECT code FROM synonyms WHERE label <> code)
)
SELECT code, label, final_ingredient, hops, hops IS NULL AS reaches_cycle,
       (SELECT count(*) FROM lines WHERE medication = code) AS items
FROM synonyms LEFT JOIN ends USING (code)
"""
