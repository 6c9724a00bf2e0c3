"""Expected results of the migration jobs, as DuckDB SQL queries."""

from chartmill.model import PRIMARY_KEYS

PATIENT_KEYS = "SELECT patient_id FROM patients"

ALL_PATIENTS = "SELECT * FROM patients"

FIRST_PATIENTS = """
SELECT row_number() OVER (ORDER BY patient_id) - 1 AS "index", * FROM patients QUALIFY "index" < 100000
"""

EXPECTED_RECONCILIATION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS target_rows,
           0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows, min({key}) AS min_key, max({key}) AS max_key
    FROM {table}
    """ for table, key in PRIMARY_KEYS.items())
