"""Shared CTEs and SQL fragments for the reports' reference queries.

The queries use the DuckDB dialect and expect each source table as a view with the same name.
They compute every result directly from the source tables, independently of the Spark plans.
"""


def normalise_medication_sql(column: str) -> str:
    collapsed = rf"regexp_replace({column}, '[ \t\n\x0B\f\r]+', ' ', 'g')"
    return f"substring(coalesce(nullif(upper(trim({collapsed}, ' ')), ''), 'NAO_INFORMADO'), 1, 255)"


def percent_sql(part: str, total: str, decimals: int) -> str:
    """Build SQL for a percentage rounded half up, or null when `total` is 0."""
    scale = 10**decimals
    return f"((({part}) * {200 * scale} + ({total})) // (2 * nullif({total}, 0)))::DOUBLE / {scale}"


def placed(documents_table: str) -> str:
    """Build SQL that enriches documents with their day, doctor, patient, unit and state."""
    return f"""
    SELECT d.document_id, d.issued_at, d.issued_at::DATE AS day,
           strftime(d.issued_at, '%Y-%m') AS month, d.type_code,
           coalesce(nullif(d.signed, ''), 'N') AS signed,
           coalesce(nullif(d.cancelled, ''), 'N') AS cancelled,
           coalesce(nullif(d.platform, ''), 'NAO_INFORMADO') AS platform,
           coalesce(nullif(trim(d.app_version, ' '), ''), 'NAO_INFORMADO') AS app_version,
           nullif(d.qr_code, '') AS qr_code, v.patient_id, l.doctor_id, l.unit_id,
           u.unit_id IS NOT NULL AS has_unit, coalesce(u.state, '--') AS state,
           u.unit_name, u.facility_code,
           coalesce(u.facility_code, 'UNIDADE:' || l.unit_id) AS institution_key
    FROM {documents_table} d
    LEFT JOIN visits v ON v.visit_id = d.visit_id
    LEFT JOIN unit_links l ON l.link_id = v.link_id
    LEFT JOIN units u ON u.unit_id = l.unit_id"""


def daily_counts_sql(
    documents_table: str, period: str = "day", by_type: bool = True
) -> str:
    group_keys = f"{period}, state, type_code" if by_type else f"{period}, state"
    return f"""
    SELECT {group_keys}, count(*) AS documents,
           count(*) FILTER (d.signed = 'S') AS signed,
           count(*) FILTER (d.cancelled = 'S') AS cancelled
    FROM {documents_table} d GROUP BY {group_keys}"""


def institutions(condition: str) -> str:
    return f"""
    SELECT institution_key, max(unit_name) AS name, max(facility_code) AS facility_code,
           max(state) AS state, count(DISTINCT unit_id) AS units,
           (SELECT count(DISTINCT doctor_id) FROM active_links k
            WHERE k.institution_key = a.institution_key) AS doctors,
           count(DISTINCT patient_id) AS patients
    FROM attended a WHERE {condition} GROUP BY institution_key"""


def type_distribution_sql(documents_table: str, key: str) -> str:
    """Build SQL counting documents by type name per `key`; types under 2% share the last row."""
    return f"""
    WITH slices AS (
        SELECT {key} AS owner, type_name, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY owner)::BIGINT AS total_documents,
               count(*) OVER (PARTITION BY owner) AS type_names
        FROM {documents_table} JOIN types USING (type_code) GROUP BY owner, type_name
    ), ring AS (
        SELECT owner, 0 AS part, type_name, n AS documents, total_documents, type_names
        FROM slices WHERE n * 50 >= total_documents
        UNION ALL
        SELECT owner, 1, 'Outros', sum(n)::BIGINT, max(total_documents), max(type_names)
        FROM slices WHERE n * 50 < total_documents GROUP BY owner
    )
    SELECT *, 100 * documents / total_documents AS pct,
           row_number() OVER (
               PARTITION BY owner ORDER BY part, documents DESC, type_name NULLS LAST
           )::INT AS position
    FROM ring"""


LAST_90_DAYS = "day BETWEEN DATE '2025-05-26' AND DATE '2025-08-24'"
LAST_120_DAYS = "day BETWEEN DATE '2025-04-26' AND DATE '2025-08-24'"
LAST_YEAR = "day BETWEEN DATE '2024-08-24' AND DATE '2025-08-24'"
LAST_TWO_YEARS = "day BETWEEN DATE '2023-08-24' AND DATE '2025-08-24'"

WITH = f"""
WITH RECURSIVE units AS (
    SELECT unit_id, coalesce(nullif(c.state, 'BR'), '--') AS state,
           nullif(c.facility_code, '') AS facility_code, nullif(p.name, '') AS unit_name
    FROM care_units c LEFT JOIN persons p ON p.person_id = c.unit_id
), newest_changes AS (
    SELECT * EXCLUDE (change_id, changed_at) FROM document_changes
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY change_id DESC) = 1
), current_versions AS (
    SELECT * FROM newest_changes
    UNION ALL
    SELECT * EXCLUDE (report_text)
    FROM issued_documents ANTI JOIN newest_changes USING (document_id)
), docs AS ({placed("issued_documents")}
), current_docs AS ({placed("current_versions")}
), linked AS (
    SELECT * FROM docs WHERE doctor_id IS NOT NULL
), registered AS (
    SELECT linked.*, person_id FROM linked JOIN doctors USING (doctor_id)
), attended AS (
    SELECT * FROM docs WHERE signed = 'S' AND has_unit AND patient_id IS NOT NULL
), attributed AS (
    SELECT linked.*, specialty_id, specialty,
           coalesce(nullif(trim(specialty, ' '), ''), 'NAO_INFORMADO') AS specialty_name
    FROM linked JOIN doctor_specialties USING (doctor_id) WHERE active = 'S'
), first_links AS (
    SELECT * FROM unit_links
    QUALIFY row_number() OVER (PARTITION BY doctor_id, unit_id ORDER BY link_id) = 1
), active_links AS (
    SELECT doctor_id, coalesce(facility_code, 'UNIDADE:' || unit_id) AS institution_key,
           coalesce('code ' || facility_code, 'unit ' || unit_id) AS institution
    FROM first_links LEFT JOIN units USING (unit_id) WHERE active = 'S'
), named_doctors AS (
    SELECT doctor_id, person_id, name, license_no, state AS license_state, status, kind,
           tax_id, accepted_on
    FROM doctors LEFT JOIN persons USING (person_id)
), types AS (
    SELECT try_cast(code AS INT) AS type_code, label AS type_name FROM lookups
    WHERE kind = 'type' AND try_cast(code AS INT)::VARCHAR = code
), pools AS (
    SELECT doctor_id, type_code, state, count(*) FILTER (n.status = 'D') AS available,
           count(*) FILTER (n.status = 'U') AS used
    FROM reserved_numbers n JOIN doctors USING (doctor_id) GROUP BY ALL
), synonyms AS (
    SELECT code, label FROM lookups WHERE kind = 'synonym' AND label IS NOT NULL
), lines AS (
    SELECT document_id, t.medication, s.label IS NOT NULL AS mapped,
           coalesce(s.label, t.medication) AS ingredient, coalesce(c.label, '') AS category
    FROM (
        SELECT document_id, {normalise_medication_sql("p.medication")} AS medication
        FROM prescription_lines p
    ) t
    LEFT JOIN synonyms s ON s.code = t.medication
    LEFT JOIN lookups c ON c.kind = 'category' AND c.code = coalesce(s.label, t.medication)
), prescribed AS (
    SELECT lines.*, month, state, type_code FROM lines JOIN docs USING (document_id)
), text_ranking AS (
    SELECT state, type_code, row_number() OVER (
               PARTITION BY state, type_code ORDER BY count(*) DESC, medication
           )::INT AS position,
           medication, ingredient, category, count(*) AS items
    FROM (
        SELECT * FROM prescribed WHERE type_code <> 0
        UNION ALL SELECT * REPLACE (0 AS type_code) FROM prescribed
        UNION ALL SELECT * REPLACE ('**' AS state) FROM prescribed WHERE type_code <> 0
        UNION ALL SELECT * REPLACE ('**' AS state, 0 AS type_code) FROM prescribed
    )
    GROUP BY state, type_code, medication, ingredient, category
), registry_fields AS (
    SELECT list_transform(
        regexp_extract_all(record || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM (
        SELECT coalesce(array_to_string(list_transform(
            regexp_extract_all(hex(raw_record), '..'), lambda byte: chr(('0x' || byte)::INT)
        ), ''), '') AS record
        FROM drug_registry_records
    )
)"""
