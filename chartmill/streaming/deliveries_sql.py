"""DuckDB reference queries for the expected final output of the file streaming jobs."""

from chartmill.plans.fhir_sql import DOCUMENTS
from chartmill.plans.public_health_sql import RECORDS

CURRENT_SURVEILLANCE_RECORDS = (
    f"{RECORDS} SELECT region, week, week_end_date, cli, ili FROM surveillance_current"
)

IDENTIFIER_INDEX = f"""
{DOCUMENTS}
SELECT system, value, count(DISTINCT file_id) AS n_documents,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM identifiers WHERE system IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""
