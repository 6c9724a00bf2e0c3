"""DuckDB reference queries that define the expected output of the wide-table jobs."""

WIDE_COLUMNS = """
p.*, e.encounter_id,
e.admit_date::DATE AS admit_date, strftime(e.admit_date, '%H:%M:%S.%f') AS admit_time, e.admit_date AS admit_ts,
e.discharge_date::DATE AS discharge_date, strftime(e.discharge_date, '%H:%M:%S.%f') AS discharge_time,
e.discharge_date AS discharge_ts,
e.* EXCLUDE (encounter_id, patient_id, admit_date, discharge_date)
"""

WIDE_ROWS = f"SELECT {WIDE_COLUMNS} FROM patients p LEFT JOIN encounters e ON e.patient_id = p.patient_id"

MATCHED_ROWS = f"SELECT * FROM ({WIDE_ROWS}) WHERE encounter_id IS NOT NULL"

ROWS_BY_YEAR = f"SELECT *, year(admit_date)::INT AS admit_year FROM ({WIDE_ROWS}) WHERE admit_date IS NOT NULL"

DAILY_PARTITIONS = f"""
SELECT strftime(admit_date, 'pat_enc_%Y_%m_%d') AS partition_name, admit_date AS from_date, admit_date + 1 AS to_date,
       count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients
FROM ({ROWS_BY_YEAR}) GROUP BY admit_date
"""

YEARLY_PARTITIONS = """
SELECT admit_year, 'pat_enc_' || admit_year AS partition_name,
       make_date(admit_year, 1, 1) AS from_date, make_date(admit_year + 1, 1, 1) AS to_date,
       'FROM (''' || from_date || ''') TO (''' || to_date || ''')' AS bounds, n_encounters
FROM (
    SELECT year(admit_date)::INT AS admit_year, count(*) AS n_encounters
    FROM encounters WHERE admit_date IS NOT NULL GROUP BY ALL
)
"""

ENCOUNTER_STAR = """
SELECT e.encounter_id, e.patient_id, e.admit_date, p.gender, p.race, d.department_name, r.provider_name,
       coalesce(x.codes, []) AS disease_codes, coalesce(m.n, 0) AS n_medications,
       m.dose::DECIMAL(19, 2) AS total_dose_mg
FROM encounters e
LEFT JOIN patients p ON p.patient_id = e.patient_id
LEFT JOIN departments d ON d.department_id = e.department_id
LEFT JOIN providers r ON r.provider_id = e.provider_id
LEFT JOIN (
    SELECT encounter_id, list_sort(list(DISTINCT disease_code)) AS codes
    FROM diseases WHERE disease_code IS NOT NULL GROUP BY ALL
) x ON x.encounter_id = e.encounter_id
LEFT JOIN (
    SELECT encounter_id, count(*) AS n, sum(dose_mg) AS dose FROM medications GROUP BY ALL
) m ON m.encounter_id = e.encounter_id
"""
