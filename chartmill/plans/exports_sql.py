"""DuckDB reference queries that define the expected results of the export jobs."""

from chartmill.plans.wide_sql import ROWS_BY_YEAR

EXPORTED_PATIENTS = "SELECT * FROM patients"

PATIENT_DEMOGRAPHICS = "SELECT patient_id, gender, race FROM patients"

FEMALE_PATIENTS = "SELECT * FROM patients WHERE gender = 'F'"

RECENT_ROWS_BY_YEAR = f"SELECT * FROM ({ROWS_BY_YEAR}) WHERE admit_year >= 2010"
