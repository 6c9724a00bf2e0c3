"""DuckDB reference queries that define the expected output of the identity resolution jobs."""

from chartmill.plans.fhir_sql import DOCUMENTS, string_at

REGISTER_MATCHES = f"""
{DOCUMENTS},
claims AS (SELECT file_id, value FROM identifiers WHERE system = 'urn:example:mrn' AND value NOT IN ('', '000000000'))
SELECT file_id,
       CASE WHEN n_numbers = 0 THEN 'no_number' WHEN n_candidates = 0 THEN 'unmatched'
            WHEN n_candidates = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       n_candidates, if(n_candidates = 1, candidate, NULL) AS patient_id
FROM (
    SELECT file_id, count(value) AS n_numbers, count(DISTINCT patient_id) AS n_candidates, min(patient_id) AS candidate
    FROM fhir_documents LEFT JOIN claims USING (file_id) LEFT JOIN patients ON mrn = value GROUP BY file_id
)
"""

IDENTITY_CLUSTERS = f"""
{DOCUMENTS},
marks AS (
    SELECT file_id, system, value FROM identifiers WHERE system <> '' AND value NOT IN ('', '000000000')
    UNION SELECT file_id, '', {string_at("doc", "$.id")} FROM fhir_documents
),
links AS (SELECT DISTINCT a.file_id AS origin, b.file_id AS target FROM marks a JOIN marks b USING (system, value)),
reach(file_id, other) AS (
    SELECT file_id, file_id FROM fhir_documents
    UNION SELECT file_id, target FROM reach JOIN links ON origin = other
)
SELECT file_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY file_id
"""

REPLACEMENT_CHAINS = f"""
{DOCUMENTS},
resources AS (
    SELECT id, [
               substr({string_at("link", "$.other.reference")}, 9) FOR link IN json_extract(doc, '$.link[*]')
               IF {string_at("link", "$.type")} = 'replaced-by'
               AND {string_at("link", "$.other.reference")} LIKE 'Patient/%'
           ][1] AS successor
    FROM (SELECT *, {string_at("doc", "$.id")} AS id, {string_at("doc", "$.meta.versionId")} AS v FROM fhir_documents)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY if(regexp_full_match(v, '[0-9]{{1,9}}'), try_cast(v AS INT), 0) DESC, file_id DESC
    ) = 1
),
reach(origin, id) AS (
    SELECT id, id FROM resources
    UNION SELECT origin, successor FROM reach JOIN resources USING (id) WHERE successor IN (SELECT id FROM resources)
)
SELECT origin AS resource_id, coalesce(max(ending), 'cycle') AS status,
       max(id) FILTER (ending IS NOT NULL) AS final_id, if(max(ending) IS NULL, NULL, count(*) - 1)::INT AS hops
FROM reach JOIN (
    SELECT id, CASE WHEN successor IS NULL THEN 'resolved'
                    WHEN successor NOT IN (SELECT id FROM resources) THEN 'dangling' END AS ending
    FROM resources
) USING (id) GROUP BY origin
"""
