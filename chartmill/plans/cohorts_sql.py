"""DuckDB reference queries that define the expected results of the cohort jobs."""

from chartmill.plans.wide_sql import MATCHED_ROWS, ROWS_BY_YEAR, WIDE_ROWS

ADMISSIONS_2014 = f"SELECT * FROM ({MATCHED_ROWS}) WHERE year(admit_date) = 2014"

MALE_ADMISSIONS_2014 = f"{ADMISSIONS_2014} AND gender = 'M' AND age IS NOT NULL"

WINTER_ADMISSIONS = f"SELECT * FROM ({MATCHED_ROWS}) WHERE admit_date BETWEEN DATE '2013-12-01' AND DATE '2014-01-31'"

ADMISSION_RATIO_2014 = f"""
SELECT part_rows, total_rows, part_rows // nullif(total_rows, 0) AS whole_ratio,
       printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS share
FROM (
    SELECT count(*) FILTER (admit_year = 2014) AS part_rows, count(*) AS total_rows,
           (20000 * part_rows + total_rows) // nullif(2 * total_rows, 0) AS hundredths
    FROM ({ROWS_BY_YEAR})
)
"""

DATE_ROW_NUMBERS = f"""
SELECT patient_id, encounter_id, admit_date,
       row_number() OVER (ORDER BY admit_date ASC NULLS LAST, patient_id, encounter_id) AS oldest_first,
       row_number() OVER (ORDER BY admit_date DESC NULLS FIRST, patient_id, encounter_id) AS newest_first
FROM ({WIDE_ROWS})
"""

COHORT_SIZES = f"""
SELECT CASE grouping(admit_year, gender) WHEN 0 THEN 'detail' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       admit_year, gender, race, count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients,
       avg(age) FILTER (age BETWEEN 0 AND 120) AS mean_age
FROM ({ROWS_BY_YEAR}) WHERE age IS NOT NULL
GROUP BY GROUPING SETS ((admit_year, gender, race), (admit_year), ())
"""

PATIENT_SUMMARIES = """
SELECT p.patient_id, count(encounter_id) AS n_encounters, count(DISTINCT department_id) AS n_departments,
       min(admit_date) AS first_admit, max(admit_date) AS last_admit,
       last(encounter_id ORDER BY admit_date, encounter_id) FILTER (admit_date IS NOT NULL) AS last_encounter_id,
       last(weight ORDER BY admit_date, encounter_id)
           FILTER (admit_date IS NOT NULL AND NOT isnan(weight)) AS last_weight
FROM patients p LEFT JOIN encounters e ON e.patient_id = p.patient_id GROUP BY p.patient_id
"""

READMISSIONS = """
SELECT e.encounter_id, e.patient_id, n.encounter_id AS next_encounter_id, n.admit_date AS next_admit,
       coalesce(n.admit_date <= e.discharge_date + INTERVAL 30 DAY, false) AS readmitted
FROM (SELECT * FROM encounters WHERE patient_id IS NOT NULL AND discharge_date >= admit_date) e
ASOF LEFT JOIN (
    SELECT patient_id, admit_date, min(encounter_id) AS encounter_id
    FROM encounters WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL GROUP BY ALL
) n ON n.patient_id = e.patient_id AND e.discharge_date < n.admit_date
"""
