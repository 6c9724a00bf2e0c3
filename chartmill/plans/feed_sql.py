"""DuckDB reference queries that define the expected results of the change feed jobs."""

from chartmill.model import ENCOUNTER_COLUMNS
from chartmill.plans.wide_sql import WIDE_COLUMNS

_QUALIFY_LATEST = "QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, message_id DESC) = 1"
_LATEST_CHANGES_CTE = f"""
winners AS (SELECT * FROM encounter_feed WHERE op IN ('I', 'U', 'D') AND encounter_id IS NOT NULL {_QUALIFY_LATEST})
"""
_INSERTS_CTE = """
inserts AS (
    SELECT *, coalesce(encounter_id IN (SELECT encounter_id FROM encounters), false) AS is_stored
    FROM (SELECT DISTINCT message_id, batch_id, encounter_id FROM encounter_feed WHERE op = 'I')
)
"""
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(w.{name} IS DISTINCT FROM e.{name}, '{name}', NULL)"
    for name in sorted(ENCOUNTER_COLUMNS)
)

BATCH_VALIDATION_RESULTS = f"""
WITH {_INSERTS_CTE}
SELECT batch_id, count(*) AS n_inserts, count(*) - count(encounter_id) AS n_null_key,
       count(*) FILTER (is_stored) AS n_stored_key, count(*) FILTER (alike > 1) AS n_repeated_key,
       n_null_key + n_stored_key + n_repeated_key = 0 AS accepted
FROM (SELECT *, count(encounter_id) OVER (PARTITION BY batch_id, encounter_id) AS alike FROM inserts)
GROUP BY batch_id
"""

INSERT_OUTCOMES = f"""
WITH {_INSERTS_CTE}
SELECT message_id, encounter_id,
       CASE WHEN encounter_id IS NULL THEN 'null_key'
            WHEN is_stored THEN 'stored_key'
            WHEN row_number() OVER (PARTITION BY encounter_id ORDER BY message_id) > 1 THEN 'repeated_key'
            ELSE 'appended' END AS outcome
FROM inserts
"""

MERGE_PREVIEW = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT encounter_id, outcome, if(outcome = 'changed', differences, NULL) AS changed_columns
FROM (
    SELECT w.encounter_id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS differences,
           CASE WHEN op = 'D' THEN if(e.encounter_id IS NULL, 'absent', 'removed')
                WHEN e.encounter_id IS NULL THEN 'added'
                WHEN differences <> '' THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM winners w LEFT JOIN encounters e ON e.encounter_id = w.encounter_id
)
"""

UPDATED_ENCOUNTERS = f"""
SELECT e.* REPLACE (
           if(u.op IS NULL, e.discharge_date, u.discharge_date) AS discharge_date,
           if(u.op IS NULL, e.temperature, u.temperature) AS temperature,
           if(u.op IS NULL, e.pulse, u.pulse) AS pulse,
           if(u.op IS NULL, e.weight, u.weight) AS weight
       ),
       u.op IS NOT NULL AS matched
FROM encounters e
LEFT JOIN (SELECT * FROM encounter_feed WHERE op = 'U' {_QUALIFY_LATEST}) u ON u.encounter_id = e.encounter_id
"""

MERGED_ENCOUNTERS = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT * FROM encounters WHERE encounter_id NOT IN (SELECT encounter_id FROM winners)
UNION ALL SELECT {", ".join(ENCOUNTER_COLUMNS)} FROM winners WHERE op <> 'D'
"""

REFRESHED_ROWS_BY_YEAR = f"""
SELECT {WIDE_COLUMNS}, year(e.admit_date)::INT AS admit_year
FROM patients p JOIN ({MERGED_ENCOUNTERS}) e ON e.patient_id = p.patient_id WHERE e.admit_date IS NOT NULL
"""
