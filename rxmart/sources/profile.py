"""Data profile of the operational tables, for review before the initial load."""

from __future__ import annotations

from rxmart.operators.profile import ProfileSpec
from rxmart.sources.source import Source

FOREIGN_KEYS = {
    ("issued_documents", "visit_id"): "visits",
    ("visits", "link_id"): "unit_links",
    ("visits", "patient_id"): "persons",
    ("prescription_lines", "document_id"): "issued_documents",
    ("unit_links", "doctor_id"): "doctors",
    ("unit_links", "unit_id"): "care_units",
    ("doctors", "person_id"): "persons",
    ("care_units", "unit_id"): "persons",
    ("doctor_specialties", "doctor_id"): "doctors",
    ("reserved_numbers", "doctor_id"): "doctors",
}

EXCLUDED_COLUMNS = ("report_text", "specialty_ids")

# Codes and flags, which contain no personally identifiable information.
DISPLAYABLE_COLUMNS = (
    *("type_code", "signed", "cancelled", "platform", "app_version"),
    *("state", "status", "kind", "active"),
)


def build_source_profile(source: Source) -> ProfileSpec:
    """Build a profile spec that reads no clinical text and shows no name, tax id or patient id."""
    names = dict.fromkeys([*(name for name, _ in FOREIGN_KEYS), *FOREIGN_KEYS.values()])
    return ProfileSpec(
        {name: source.table(name) for name in names},
        FOREIGN_KEYS,
        EXCLUDED_COLUMNS,
        DISPLAYABLE_COLUMNS,
    )
