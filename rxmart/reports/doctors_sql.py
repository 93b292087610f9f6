"""SQL queries for the doctor reports."""

from rxmart.reports.common_sql import LAST_YEAR, WITH, percent_sql

_WITH_ACTIVITY = f"""{WITH}, activity AS (
    SELECT state, month, day, person_id FROM registered WHERE state <> '--'
    UNION ALL
    SELECT '--', month, day, person_id FROM registered
), idle AS (
    SELECT state, (SELECT max(day) FROM linked) - max(day) AS days
    FROM activity WHERE person_id IS NOT NULL GROUP BY state, person_id
), series AS (
    SELECT state, month, count(DISTINCT person_id) AS persons
    FROM activity WHERE month BETWEEN '2024-08' AND '2025-08' GROUP BY ALL
)"""

DOCTOR_KPIS = f"""{_WITH_ACTIVITY}
SELECT s.state, count(doctor_id) AS registrations,
       count(DISTINCT tax_id) FILTER (accepted_on IS NOT NULL) AS signed_up,
       (SELECT count(*) FROM idle WHERE idle.state = s.state AND days <= 30) AS active_30_days
FROM (SELECT code AS state FROM lookups WHERE kind = 'state' UNION ALL SELECT '--') s
LEFT JOIN named_doctors ON s.state IN (license_state, '--')
GROUP BY s.state
"""

NEW_DOCTORS_BY_MONTH = f"""{WITH}
SELECT *, sum(new_doctors) OVER (PARTITION BY state ORDER BY month)::BIGINT AS running_total
FROM (
    SELECT coalesce(license_state, '--') AS state, strftime(accepted_on, '%Y-%m') AS month,
           count(DISTINCT person_id) AS new_doctors
    FROM named_doctors WHERE accepted_on IS NOT NULL GROUP BY month, ROLLUP (license_state)
)
"""

INACTIVITY_BANDS = f"""{_WITH_ACTIVITY}, bands AS (
    SELECT state, unnest(['31-60', '61-90', '91-120', '120+']) AS band,
           unnest([1, 2, 3, 4]) AS band_no
    FROM (SELECT state FROM idle UNION SELECT '--')
), counted AS (
    SELECT b.state, band, band_no, count(days) AS persons
    FROM bands b LEFT JOIN idle i ON i.state = b.state AND least((days - 1) // 30, 4) = band_no
    GROUP BY ALL
)
SELECT *, coalesce({percent_sql("persons", "sum(persons) OVER (PARTITION BY state)", 1)}, 0) AS pct
FROM counted
"""

ISSUERS_BY_STATE = f"""{WITH}, counted AS (
    SELECT state, count(DISTINCT person_id) AS persons
    FROM registered WHERE {LAST_YEAR} AND state <> '--' GROUP BY state
)
SELECT state, persons, population,
       coalesce({percent_sql("persons", "sum(persons) OVER ()", 1)}, 0) AS pct,
       if(population > 0, 100000 * persons / population, 0) AS per_100k,
       row_number() OVER (ORDER BY persons DESC, state)::INT AS volume_position,
       row_number() OVER (ORDER BY per_100k DESC, state)::INT AS density_position
FROM counted LEFT JOIN lookups ON kind = 'state' AND code = state
"""

ISSUERS_BY_MONTH = f"{_WITH_ACTIVITY} SELECT * FROM series"

ISSUER_TREND = f"""{_WITH_ACTIVITY}
SELECT state, count(*) FILTER (month < '2025-08') AS closed_months,
       arg_min(persons, month) FILTER (month < '2025-08') AS first_persons,
       arg_max(persons, month) FILTER (month < '2025-08') AS last_persons,
       CASE WHEN closed_months > 1
           THEN floor((last_persons - first_persons) / (closed_months - 1) + 0.5)::BIGINT
       END AS monthly_growth,
       bool_or(month = '2025-08') AS has_partial_month
FROM series GROUP BY state
"""

SPECIALTY_WORKFORCE = f"""{WITH}, counted AS (
    SELECT specialty_name AS specialty, count(DISTINCT person_id) AS persons, count(*) AS documents
    FROM attributed JOIN named_doctors USING (doctor_id) WHERE {LAST_YEAR} GROUP BY specialty_name
)
SELECT row_number() OVER (ORDER BY persons DESC, specialty)::INT AS position, *,
       floor(documents / nullif(persons, 0) + 0.5)::BIGINT AS documents_per_person
FROM counted QUALIFY position <= 15
"""

PRESCRIBER_COHORTS = f"""{WITH}, members AS (
    SELECT DISTINCT person_id, date_trunc('month', accepted_on)::DATE AS joined
    FROM named_doctors WHERE accepted_on IS NOT NULL
), issuing AS (
    SELECT DISTINCT person_id, joined, date_trunc('month', day)::DATE AS period,
           min(period) OVER (PARTITION BY person_id) AS first_period
    FROM registered JOIN members USING (person_id)
), month_after AS (
    SELECT person_id, joined, (period + INTERVAL 1 MONTH)::DATE AS period, true AS was_active
    FROM issuing WHERE period < (SELECT date_trunc('month', max(day)) FROM linked)
), states AS (
    SELECT * FROM issuing FULL JOIN month_after USING (person_id, joined, period)
    UNION ALL BY NAME
    SELECT joined, joined AS period FROM members
)
SELECT strftime(joined, '%Y-%m') AS cohort, strftime(period, '%Y-%m') AS month,
       date_diff('month', joined, period)::INT AS months_since,
       (SELECT count(*) FROM members m WHERE m.joined = s.joined) AS cohort_size,
       count(first_period) AS active, count(*) FILTER (period = first_period) AS first_time,
       count(first_period) FILTER (was_active) AS retained,
       count(*) FILTER (period > first_period AND was_active IS NULL) AS returned,
       count(was_active) FILTER (first_period IS NULL) AS lapsed,
       100 * active / (SELECT count(*) FROM members m WHERE m.joined = s.joined) AS active_pct
FROM states s GROUP BY joined, period
"""
