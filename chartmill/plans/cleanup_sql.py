"""DuckDB reference queries for the expected results of the deduplication jobs."""

from chartmill.model import ENCOUNTER_COLUMNS

DUPLICATE_PATIENTS = """
SELECT patient_id, min(patient_id) OVER (PARTITION BY mrn) AS survivor_id,
       (SELECT count(*) FROM encounters e WHERE e.patient_id = p.patient_id) AS n_encounters
FROM patients p WHERE mrn NOT IN ('', '000000000') QUALIFY patient_id <> survivor_id
"""

DUPLICATE_ENCOUNTERS = f"""
SELECT encounter_id, min(encounter_id) OVER (PARTITION BY {", ".join(list(ENCOUNTER_COLUMNS)[1:])}) AS survivor_id,
       (SELECT count(*) FROM diseases d WHERE d.encounter_id = e.encounter_id) AS n_diseases,
       (SELECT count(*) FROM medications m WHERE m.encounter_id = e.encounter_id) AS n_medications
FROM encounters e WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL QUALIFY encounter_id <> survivor_id
"""
