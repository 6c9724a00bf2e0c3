"""DuckDB reference queries that define the expected output of the subsetting jobs."""

_RECENT_CTE = "recent AS (SELECT * FROM encounters WHERE year(admit_date) >= 2010)"

RECENT_ENCOUNTERS = f"""
WITH {_RECENT_CTE}
SELECT *, patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) AS is_orphan FROM recent
"""

RECENT_PATIENTS = f"WITH {_RECENT_CTE} SELECT * FROM patients WHERE patient_id IN (SELECT patient_id FROM recent)"

CLOSED_SUBSET_KEYS = f"""
WITH {_RECENT_CTE},
used_providers AS (SELECT * FROM providers WHERE provider_id IN (SELECT provider_id FROM recent))
SELECT 'encounters' AS table_name, encounter_id AS row_key FROM recent
UNION ALL SELECT 'diseases', disease_id FROM diseases WHERE encounter_id IN (SELECT encounter_id FROM recent)
UNION ALL SELECT 'medications', medication_id FROM medications WHERE encounter_id IN (SELECT encounter_id FROM recent)
UNION ALL SELECT 'patients', patient_id FROM patients WHERE patient_id IN (SELECT patient_id FROM recent)
UNION ALL SELECT 'providers', provider_id FROM used_providers
UNION ALL SELECT 'departments', department_id FROM departments
WHERE department_id IN (SELECT department_id FROM recent UNION SELECT department_id FROM used_providers)
"""
