"""Explicit schemas for the operational tables. Schemas are never inferred from the data."""

from rxmart.markers import STATUS_AVAILABLE, NO, STATUS_USED, FLAG_YES

DOCUMENT_FIELDS = (
    "document_id bigint, visit_id bigint, type_code int, issued_at timestamp_ntz, "
    "signed string, cancelled string, platform string, app_version string, qr_code string"
)

SCHEMAS = {
    "issued_documents": f"{DOCUMENT_FIELDS}, report_text string",
    "document_changes": f"change_id bigint, changed_at timestamp_ntz, {DOCUMENT_FIELDS}",
    "visits": (
        "visit_id bigint, link_id bigint, patient_id bigint, visited_on date, "
        "specialty_ids array<bigint>"
    ),
    "prescription_lines": "line_id bigint, document_id bigint, medication string",
    "unit_links": "link_id bigint, doctor_id bigint, unit_id bigint, active string, linked_on date",
    "doctors": (
        "doctor_id bigint, person_id bigint, license_no string, state string, status string, "
        "kind string"
    ),
    "care_units": "unit_id bigint, state string, facility_code string",
    "persons": "person_id bigint, name string, tax_id string, accepted_on date",
    "doctor_specialties": (
        "specialty_id bigint, doctor_id bigint, specialty string, certificate_no string, "
        "active string"
    ),
    "reserved_numbers": "doctor_id bigint, type_code int, status string",
    "drug_registry_records": "record_id bigint, raw_record binary",
    "lookups": (
        "kind string, code string, label string, region string, population bigint, active string"
    ),
}

# Rows corrected or added since the export. Units and specialties share one feed.
CORRECTION_FEEDS = {
    "visit_corrections": SCHEMAS["visits"],
    "link_corrections": SCHEMAS["unit_links"],
    "register_corrections": (
        f"correction_id bigint, {SCHEMAS['care_units']}, {SCHEMAS['doctor_specialties']}"
    ),
    "line_corrections": SCHEMAS["prescription_lines"],
}
SCHEMAS |= CORRECTION_FEEDS

# The numeric column used for range-partitioned reads of each large table.
ID_COLUMNS = {
    "issued_documents": "document_id",
    "document_changes": "change_id",
    "visits": "visit_id",
    "prescription_lines": "line_id",
    "unit_links": "link_id",
    "doctors": "doctor_id",
    "care_units": "unit_id",
    "persons": "person_id",
    "doctor_specialties": "specialty_id",
    "reserved_numbers": "doctor_id",
    "drug_registry_records": "record_id",
}

_FLAG_VALUES = (FLAG_YES, NO)

# Constraints that the issuing service is expected to enforce on its tables.
SOURCE_RULES = {
    "issued_documents": {
        "unique": [["document_id"], ["qr_code"]],
        "required": ["visit_id"],
        "domains": {"signed": _FLAG_VALUES, "cancelled": _FLAG_VALUES},
    },
    "document_changes": {
        "unique": [["change_id"]],
        "domains": {"signed": _FLAG_VALUES},
    },
    "unit_links": {
        "unique": [["doctor_id", "unit_id"]],
        "domains": {"active": _FLAG_VALUES},
    },
    "doctors": {"unique": [["license_no", "state"]], "required": ["person_id"]},
    "reserved_numbers": {
        "required": ["doctor_id"],
        "domains": {"status": (STATUS_AVAILABLE, STATUS_USED)},
    },
}
