"""Data model for the jobs: hospital tables, their keys and input file formats."""

from chartmill.operators.keys import ForeignKey
from chartmill.sources.delimited import RecordFormat

PRIMARY_KEYS = {
    "departments": "department_id",
    "providers": "provider_id",
    "patients": "patient_id",
    "encounters": "encounter_id",
    "diseases": "disease_id",
    "medications": "medication_id",
}
HOSPITAL_TABLES = tuple(PRIMARY_KEYS)

ENCOUNTER_PATIENT_FK = ForeignKey(
    "encounters", "encounter_id", "patient_id", "patients", "patient_id"
)
FOREIGN_KEYS = (
    ENCOUNTER_PATIENT_FK,
    ForeignKey(
        "encounters", "encounter_id", "department_id", "departments", "department_id"
    ),
    ForeignKey("encounters", "encounter_id", "provider_id", "providers", "provider_id"),
    ForeignKey(
        "providers", "provider_id", "department_id", "departments", "department_id"
    ),
    ForeignKey("diseases", "disease_id", "encounter_id", "encounters", "encounter_id"),
    ForeignKey(
        "medications", "medication_id", "encounter_id", "encounters", "encounter_id"
    ),
)

ENCOUNTER_COLUMNS = {
    "encounter_id": "bigint",
    "patient_id": "bigint",
    "admit_date": "timestamp_ntz",
    "discharge_date": "timestamp_ntz",
    "department_id": "bigint",
    "provider_id": "bigint",
    "age": "int",
    "bp_systolic": "int",
    "bp_diastolic": "int",
    "temperature": "double",
    "pulse": "int",
    "height": "double",
    "weight": "double",
}
ENCOUNTER_MEASURES = (
    "age",
    "bp_systolic",
    "bp_diastolic",
    "temperature",
    "pulse",
    "height",
    "weight",
)
PLAUSIBLE_AGES = (0, 120)

# Explicit schemas for the tables that can be read as streams.
ENCOUNTERS_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in ENCOUNTER_COLUMNS.items()
)
FEED_SCHEMA = (
    "message_id bigint, batch_id bigint, op string, changed_at timestamp_ntz, arrived_at timestamp_ntz, "
    + ENCOUNTERS_SCHEMA
)
LINES_SCHEMA = "line_id bigint, file_name string, line_no int, arrived_at timestamp_ntz, line_text string"
JSON_FILES_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp_ntz, json_text string, legacy_bytes binary"

COUNTY_FORMAT = RecordFormat(
    ",",
    {
        "date": "date",
        "county": "string",
        "state": "string",
        "fips": "string",
        "cases": "int",
        "deaths": "int",
    },
)
SURVEILLANCE_FORMAT = RecordFormat(
    "\t",
    {
        "region": "string",
        "week": "string",
        "week_end_date": "date",
        "cli": "double",
        "ili": "double",
    },
    "MDY",
)

# The household survey has 46 variables, all integers except two sample weights and the income ratio.
SURVEY_COLUMNS = tuple(f"v{position:02d}" for position in range(1, 47))
SURVEY_INTEGER_MASK = tuple(
    name not in ("v40", "v41", "v46") for name in SURVEY_COLUMNS
)
SURVEY_QUESTIONS = SURVEY_COLUMNS[5:39]

# Identifier system for medical record numbers (MRNs), and the placeholder MRN for unidentified patients.
MRN_SYSTEM = "urn:example:mrn"
PLACEHOLDER_MRN = "000000000"
LEGACY_CODE_PAGE = "windows-1251"
