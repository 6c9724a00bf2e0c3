"""Expected results of the integrity checks, as DuckDB SQL queries."""

from chartmill.model import FOREIGN_KEYS

FEED_KEY_VIOLATIONS = """
SELECT encounter_id, if(encounter_id IS NULL, 'null_key', 'duplicate_key') AS problem, count(*) AS n_rows
FROM encounter_feed GROUP BY encounter_id HAVING count(*) > 1 OR encounter_id IS NULL
"""

ORPHANED_ENCOUNTERS = """
SELECT encounter_id, patient_id, admit_date FROM encounters
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
"""

FOREIGN_KEY_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column, '{fk.parent}' AS parent_table,
           count(*) AS n_rows, count(*) - count(used) AS n_null, count(missing) AS n_orphans,
           count(DISTINCT missing) AS n_missing_keys,
           (SELECT count(*) FROM {fk.parent}) - count(DISTINCT used) + count(DISTINCT missing) AS n_unused_parents,
           count(missing) = 0 AS holds
    FROM (
        SELECT c.{fk.column} AS used, if(p.{fk.parent_column} IS NULL, c.{fk.column}, NULL) AS missing
        FROM {fk.child} c LEFT JOIN {fk.parent} p ON p.{fk.parent_column} = c.{fk.column}
    )
    """ for fk in FOREIGN_KEYS)

QUALITY_BY_YEAR = """
SELECT year(admit_date)::INT AS admit_year, count(*) AS n_rows,
       count(*) FILTER (patient_id IS NULL) AS no_patient,
       count(*) FILTER (discharge_date IS NULL) AS no_discharge,
       count(*) FILTER (discharge_date < admit_date) AS discharged_first,
       count(*) FILTER (age IS NULL) AS no_age,
       count(*) FILTER (age < 0 OR age > 120) AS bad_age,
       count(*) FILTER (bp_systolic < bp_diastolic) AS swapped_pressure,
       count(*) FILTER (entry > 1) AS double_entries
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, admit_date, discharge_date, department_id, provider_id, age,
                     bp_systolic, bp_diastolic, temperature, pulse, height, weight
    ) AS entry
    FROM encounters
) GROUP BY 1
"""
