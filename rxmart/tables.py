"""Mart table definitions: six dimensions, seventeen facts, seven snapshots, lookups and logs.

No table stores tax ids or report text. In document facts, `state` is the issuing unit's state;
in the census, sign-up and number pool tables it is the state of registration.
"""

from rxmart.markers import NO, FLAG_YES
from rxmart.storage.arrangement import (
    ZOrderLayout,
    IndexedLayout,
    RankedLayout,
    SortedLayout,
    AggregatedLayout,
)
from rxmart.storage.figures import QualityRules
from rxmart.storage.layout import ByCalendar, ByIdRange, Table

# Facts keyed by doctor, patient or text grow with the source and are partitioned by month. Facts
# keyed by state and code stay small regardless of document volume, so they are partitioned by year
# to avoid the small files problem.
BY_MONTH = ByCalendar("day", "month")
BY_YEAR = ByCalendar("day", "year")
BY_DOCUMENT_ID = ByIdRange("document_id", 20_000_000)
BY_DOCTOR_ID = ByIdRange("doctor_id", 1_000_000)

DIM_DATE = Table("dim_date", "day date, year int, month_no int, month string", ("day",))
DIM_STATE = Table(
    "dim_state",
    "state string, name string, region string, population bigint",
    ("state",),
)
DIM_TYPE = Table(
    "dim_type", "code string, type_code int, type_name string, active string", ("code",)
)
DIM_DOCTOR = Table(
    "dim_doctor",
    "doctor_id bigint, person_id bigint, name string, license_no string, license_state string, "
    "status string, kind string",
    ("doctor_id",),
    arrangement=IndexedLayout("doctor_id"),
    rules=QualityRules(required=("license_state",)),
)
DIM_SPECIALTY = Table(
    "dim_specialty",
    "specialty_id bigint, doctor_id bigint, specialty string, certificate_no string",
    ("specialty_id",),
)
DIM_UNIT = Table(
    "dim_unit",
    "unit_id bigint, unit_name string, unit_state string, facility_code string",
    ("unit_id",),
)

DOCUMENTS_DAILY = Table(
    "documents_daily",
    "day date, state string, type_code int, documents bigint, signed bigint, cancelled bigint",
    ("day", "state", "type_code"),
    BY_YEAR,
    rules=QualityRules(control_total="sum(documents)"),
)
PLATFORM_DAILY = Table(
    "platform_daily",
    "day date, state string, platform string, documents bigint",
    ("day", "state", "platform"),
    BY_YEAR,
)
VERSION_DAILY = Table(
    "version_daily",
    "day date, state string, app_version string, documents bigint",
    ("day", "state", "app_version"),
    BY_YEAR,
)
SPECIALTY_DAILY = Table(
    "specialty_daily",
    "day date, state string, specialty_id bigint, documents bigint",
    ("day", "state", "specialty_id"),
    BY_MONTH,
)
DOCTOR_DAILY = Table(
    "doctor_daily",
    "day date, state string, doctor_id bigint, documents bigint",
    ("day", "state", "doctor_id"),
    BY_MONTH,
)
DOCTOR_TYPE_DAILY = Table(
    "doctor_type_daily",
    "day date, state string, doctor_id bigint, type_code int, documents bigint",
    ("day", "state", "doctor_id", "type_code"),
    BY_MONTH,
    SortedLayout(("doctor_id", "day")),
)
DOCTOR_PATIENT_DAILY = Table(
    "doctor_patient_daily",
    "day date, state string, doctor_id bigint, patient_id bigint",
    ("day", "state", "doctor_id", "patient_id"),
    BY_MONTH,
    SortedLayout(("doctor_id", "patient_id")),
)
UNIT_PATIENT_DAILY = Table(
    "unit_patient_daily",
    "day date, state string, unit_id bigint, patient_id bigint",
    ("day", "state", "unit_id", "patient_id"),
    BY_MONTH,
    SortedLayout(("unit_id", "patient_id")),
)
DOCTOR_UNITS = Table(
    "doctor_units",
    "doctor_id bigint, unit_id bigint, active string, linked_on date",
    ("doctor_id", "unit_id"),
    rules=QualityRules(domains={"active": (FLAG_YES, NO)}),
)
MEDICATION_MONTHLY = Table(
    "medication_monthly",
    "month string, state string, type_code int, medication string, items bigint",
    ("month", "state", "type_code", "medication"),
    ByCalendar("month", "month"),
)
EMISSIONS = Table(
    "emissions",
    "document_id bigint, day date, issued_at timestamp_ntz, doctor_id bigint, state string, "
    "type_code int, unit_id bigint, signed string, cancelled string, qr_code string",
    ("document_id",),
    BY_DOCUMENT_ID,
    ZOrderLayout("day", ("doctor_id", "unit_id")),
    QualityRules(
        ("issued_at", "type_code", "unit_id"),
        {"signed": (FLAG_YES, NO), "cancelled": (FLAG_YES, NO)},
    ),
)
DOCTOR_CENSUS = Table(
    "doctor_census", "state string, registrations bigint, signed_up bigint", ("state",)
)
SIGNUPS_DAILY = Table(
    "signups_daily",
    "day date, state string, new_doctors bigint, issuers bigint",
    ("day", "state"),
    rules=QualityRules(control_total="count_if(new_doctors > 0)"),
)
ISSUERS_MONTHLY = Table(
    "issuers_monthly", "month string, state string, persons bigint", ("month", "state")
)
ACTIVITY_SPANS = Table(
    "activity_spans",
    "state string, person_id bigint, first_day date, last_day date",
    ("state", "person_id"),
)
MONTHLY_PEAKS = Table(
    "monthly_peaks",
    "month string, doctor_id bigint, state string, day date, documents bigint, patients bigint",
    ("month", "doctor_id", "state"),
    ByCalendar("month", "year"),
)
PEAK_DAYS = Table(
    "peak_days",
    "doctor_id bigint, state string, day date, documents bigint, patients bigint",
    ("doctor_id", "state"),
)

SNAP_DOCTOR_TYPE = Table(
    "snap_doctor_type",
    "doctor_id bigint, state string, type_code int, documents bigint",
    ("doctor_id", "state", "type_code"),
    arrangement=AggregatedLayout(),
)
SNAP_DOCTOR_PATIENTS = Table(
    "snap_doctor_patients",
    "doctor_id bigint, state string, patients bigint",
    ("state", "doctor_id"),
    arrangement=RankedLayout("doctor_id", "patients", "state"),
)
SNAP_INSTITUTIONS = Table(
    "snap_institutions",
    "institution_key string, name string, facility_code string, state string, units bigint, "
    "doctors bigint, patients bigint",
    ("institution_key",),
    arrangement=RankedLayout("institution_key", "patients", "state"),
)
SNAP_SPECIALTY = Table(
    "snap_specialty",
    "state string, specialty_id bigint, documents bigint",
    ("state", "specialty_id"),
    arrangement=AggregatedLayout(),
)
SNAP_SPECIALTY_WORKFORCE = Table(
    "snap_specialty_workforce",
    "state string, specialty string, persons bigint, documents bigint",
    ("state", "specialty"),
)
SNAP_MEDICATION_TOP = Table(
    "snap_medication_top",
    "state string, type_code int, position int, medication string, items bigint",
    ("state", "type_code", "position"),
)
NUMBER_POOL = Table(
    "number_pool",
    "doctor_id bigint, type_code int, state string, available bigint, used bigint",
    ("doctor_id", "type_code"),
    rules=QualityRules(control_total="sum(available + used)"),
)

# Monthly bitmap encodings of the two patient fact tables; see `rxmart.operators.bitmaps`.
PATIENT_BIT_POSITIONS = Table(
    "patient_seats", "patient_id bigint, home bigint, seat bigint", ("patient_id",)
)
PATIENT_SETS = {
    fact: Table(
        f"{entity}_patient_sets",
        f"{entity}_id bigint, month string, state string, home bigint, word_no bigint, bits bigint",
        (f"{entity}_id", "month", "state", "home", "word_no"),
        ByCalendar("month", "month"),
    )
    for entity, fact in (("doctor", DOCTOR_PATIENT_DAILY), ("unit", UNIT_PATIENT_DAILY))
}

# Full-history rollups, mapped to their source facts; see `rxmart.jobs.rollups`. `days` is a bitmask
# of the days of the month on which the doctor issued documents; see `rxmart.operators.day_sets`.
MEDICATION_TOTALS = Table(
    "medication_totals",
    "state string, type_code int, medication string, items bigint",
    ("state", "type_code", "medication"),
    arrangement=AggregatedLayout(),
)
ISSUING_DAYS = Table(
    "issuing_days",
    "month_start date, state string, doctor_id bigint, days bigint",
    ("month_start", "state", "doctor_id"),
    arrangement=AggregatedLayout(),
)
ROLLUPS = {
    SNAP_DOCTOR_TYPE: DOCTOR_TYPE_DAILY,
    SNAP_SPECIALTY: SPECIALTY_DAILY,
    MEDICATION_TOTALS: MEDICATION_MONTHLY,
    ISSUING_DAYS: DOCTOR_DAILY,
}

# Source checksums recorded when the facts were built; see `rxmart.jobs.fingerprints`.
SOURCE_FINGERPRINTS = Table(
    "source_fingerprints",
    "record_no bigint, input string, key bigint, checksum bigint",
    ("record_no", "input", "key"),
    ByIdRange("record_no", 1),
    rules=None,
)

# Curated lookups: medication text to ingredient, and ingredient to therapeutic category.
SYNONYMS = Table("synonyms", "code string, label string, batch_no int", ("code",))
CATEGORIES = Table("categories", "code string, label string, batch_no int", ("code",))

DRUG_REGISTRY = Table(
    "drug_registry",
    "product_type string, product_name string, process_ended_on date, regulatory_class string, "
    "registration_no string, expires_on date, process_no string, therapeutic_class string, "
    "holder string, status string, ingredient string, loaded_at timestamp",
)

LOAD_RUNS = Table(
    "load_runs",
    "load_id bigint, kind string, status string, requested_by string, started_at timestamp, "
    "finished_at timestamp, message string",
    ("load_id",),
)

# Appended to by the dashboard's authentication layer.
ACCESS_LOG = Table(
    "access_log",
    "login_id bigint, email string, ip string, success boolean, logged_at timestamp",
    ("login_id",),
)

DIMENSIONS = (DIM_DATE, DIM_STATE, DIM_TYPE, DIM_DOCTOR, DIM_SPECIALTY, DIM_UNIT)
FACTS = (
    DOCUMENTS_DAILY,
    PLATFORM_DAILY,
    VERSION_DAILY,
    SPECIALTY_DAILY,
    DOCTOR_DAILY,
    DOCTOR_TYPE_DAILY,
    DOCTOR_PATIENT_DAILY,
    UNIT_PATIENT_DAILY,
    DOCTOR_UNITS,
    MEDICATION_MONTHLY,
    EMISSIONS,
    DOCTOR_CENSUS,
    SIGNUPS_DAILY,
    ISSUERS_MONTHLY,
    ACTIVITY_SPANS,
    MONTHLY_PEAKS,
    PEAK_DAYS,
)
SNAPSHOTS = (
    SNAP_DOCTOR_TYPE,
    SNAP_DOCTOR_PATIENTS,
    SNAP_INSTITUTIONS,
    SNAP_SPECIALTY,
    SNAP_SPECIALTY_WORKFORCE,
    SNAP_MEDICATION_TOP,
    NUMBER_POOL,
)
LOOKUPS = (SYNONYMS, CATEGORIES)

# Tables a refresh builds from the source, auxiliary tables that avoid recomputation, and all tables.
REFRESHED_TABLES = (*DIMENSIONS, *LOOKUPS, *FACTS, *SNAPSHOTS)
AUXILIARY_TABLES = (
    PATIENT_BIT_POSITIONS,
    *PATIENT_SETS.values(),
    MEDICATION_TOTALS,
    ISSUING_DAYS,
    SOURCE_FINGERPRINTS,
)
ALL_TABLES = (
    *REFRESHED_TABLES,
    *AUXILIARY_TABLES,
    DRUG_REGISTRY,
    LOAD_RUNS,
    ACCESS_LOG,
)
