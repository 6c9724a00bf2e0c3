"""DuckDB reference queries that define the expected output of the FHIR jobs.

For duplicate JSON keys, DuckDB reads the first value while the jobs read the last. These queries are therefore
valid only for documents with no duplicates of the keys they use; Python tests cover the remaining cases.
"""


def string_at(value: str, path: str) -> str:
    """Build SQL that extracts the string at a JSON path, or null if the value has any other type."""
    return f"if(json_type({value}, '{path}') = 'VARCHAR', json_extract_string({value}, '{path}'), NULL)"


DOCUMENTS = f"""
WITH RECURSIVE fhir_documents AS MATERIALIZED (
    SELECT file_id, file_name, arrived_at, try_cast(json_text AS JSON) AS doc FROM fhir_files
    WHERE json_type(try_cast(json_text AS JSON)) = 'OBJECT'
),
identifier_elements AS (
    SELECT file_id, arrived_at, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS element
    FROM (SELECT *, json_extract(doc, '$.identifier[*]') AS elements FROM fhir_documents)
),
identifiers AS (
    SELECT *, {string_at("element", "$.system")} AS system, {string_at("element", "$.value")} AS value
    FROM identifier_elements
)
"""

SERIAL_KEYS = f"""
{DOCUMENTS}
SELECT row_number() OVER (ORDER BY load_no, file_id) AS fhir_id, *
FROM (SELECT file_id, if(arrived_at < DATE '2020-04-01', 1, 2) AS load_no FROM fhir_documents)
"""

SHREDDED_IDENTIFIERS = f"""
{DOCUMENTS}
SELECT file_id, position, json_extract(element, '$.value')::VARCHAR AS value_json,
       json_extract(element, '$.system')::VARCHAR AS system_json, value AS value_text, system AS system_text
FROM identifiers
"""
