"""Expected results of the public-health jobs, as DuckDB SQL queries."""


def _fields(table: str, separator: str) -> str:
    """Build a query that splits each line into a list of fields, ``f``, which is null if the quoting is malformed."""
    field_regex = f'"(?:[^"]|"")*"|[^"{separator}]*'
    return f"""
    SELECT *, '{table}' AS source,
           CASE WHEN regexp_full_match(line_text || '{separator}', '(?:(?:{field_regex}){separator})+') THEN [
               CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
               FOR raw IN regexp_extract_all(line_text || '{separator}', '({field_regex}){separator}', 1)
           ] END AS f
    FROM {table}
    """


def _parse_integer_sql(expr: str, type_name: str = "INT") -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), try_cast({expr} AS {type_name}), NULL)"


def _number(expr: str) -> str:
    number_regex = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{number_regex}') AND isfinite({value}), {value}, NULL)"


def _date(
    expr: str,
    date_regex: str = "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    date_format: str = "%Y-%m-%d",
) -> str:
    value = f"try_strptime(trim({expr}), '{date_format}')::DATE"
    return f"if(regexp_full_match({expr}, ' *{date_regex} *') AND year({value}) > 0, {value}, NULL)"


def _clean_files_sql(table: str) -> str:
    return f"{table} WHERE file_name NOT IN (SELECT file_name FROM {table} WHERE reason IS NOT NULL)"


def _latest_records_sql(table: str, key: list[str]) -> str:
    return f"""
    SELECT * FROM {table} WHERE reason IS NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in key)}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY arrived_at DESC, line_id DESC) = 1
    """


RECORDS = f"""
WITH county_fields AS ({_fields("county_lines", ",")}),
surveillance_fields AS ({_fields("surveillance_lines", chr(9))}),
county_records AS (
    SELECT *, {_date("f[1]")} AS date, f[2] AS county, f[3] AS state, f[4] AS fips,
           {_parse_integer_sql("f[5]")} AS cases, {_parse_integer_sql("f[6]")} AS deaths,
           CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'fields'
                WHEN f[1] IS NOT NULL AND date IS NULL THEN 'date'
                WHEN f[5] IS NOT NULL AND cases IS NULL OR f[6] IS NOT NULL AND deaths IS NULL THEN 'number'
           END AS reason
    FROM county_fields WHERE line_no <> 1
),
surveillance_records AS (
    SELECT *, f[1] AS region, f[2] AS week,
           {_date("f[3]", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")} AS week_end_date,
           {_number("f[4]")} AS cli, {_number("f[5]")} AS ili,
           CASE WHEN len(f) IS DISTINCT FROM 5 THEN 'fields'
                WHEN f[3] IS NOT NULL AND week_end_date IS NULL THEN 'date'
                WHEN f[4] IS NOT NULL AND cli IS NULL OR f[5] IS NOT NULL AND ili IS NULL THEN 'number'
           END AS reason
    FROM surveillance_fields WHERE line_no <> 1
),
county_current AS ({_latest_records_sql("county_records", ["date", "state", "county"])}),
surveillance_current AS ({_latest_records_sql("surveillance_records", ["region", "week_end_date"])})
"""

CLEAN_COUNTY_RECORDS = f"{RECORDS} SELECT date, county, state, fips, cases, deaths FROM {_clean_files_sql('county_records')}"

CLEAN_SURVEILLANCE_RECORDS = f"""
{RECORDS} SELECT region, week, week_end_date, cli, ili FROM {_clean_files_sql("surveillance_records")}
"""

INFERRED_COUNTY_RECORDS = f"""
{CLEAN_COUNTY_RECORDS} AND file_name IN (
    SELECT file_name FROM county_lines WHERE line_no = 1 AND line_text = 'date,county,state,fips,cases,deaths'
)
"""

INFERRED_SURVEILLANCE_RECORDS = f"""
{RECORDS} SELECT region, week, f[3] AS week_end_date, cli, ili FROM {_clean_files_sql("surveillance_records")}
AND file_name IN (
    SELECT file_name FROM surveillance_lines WHERE line_no = 1 AND line_text = 'region\tweek\tweek_end_date\tcli\tili'
)
"""

BAD_RECORDS = f"""
{RECORDS}
SELECT source, file_name, line_no, reason, line_text
FROM (SELECT * FROM county_records UNION ALL BY NAME SELECT * FROM surveillance_records) WHERE reason IS NOT NULL
"""

TYPES_BY_FILE = f"""
{RECORDS},
cells AS (
    SELECT source, file_name, line_no, len(f) AS width, generate_subscripts(f, 1)::INT AS position, unnest(f) AS cell
    FROM (SELECT * FROM county_fields UNION ALL SELECT * FROM surveillance_fields)
)
SELECT source, file_name, position, h.cell AS column_name,
       CASE count(r.cell) WHEN 0 THEN 'string'
            WHEN count({_parse_integer_sql("r.cell", "BIGINT")}) THEN 'bigint'
            WHEN count({_number("r.cell")}) THEN 'double'
            WHEN count({_date("r.cell")}) THEN 'date' ELSE 'string' END AS inferred_type,
       count(r.cell) AS n_present, count(*) FILTER (regexp_full_match(r.cell, '0[0-9]+')) AS n_leading_zero
FROM (SELECT * FROM cells WHERE line_no = 1) h
LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1) r USING (source, file_name, width, position)
GROUP BY source, file_name, position, h.cell
"""

CURRENT_COUNTY_RECORDS = f"{RECORDS} SELECT date, county, state, fips, cases, deaths, file_name FROM county_current"

NEW_CASES = f"""
{RECORDS}
SELECT *, sum(new_cases) OVER (
           PARTITION BY state, county ORDER BY date RANGE INTERVAL 6 DAY PRECEDING
       )::BIGINT AS new_cases_7d
FROM (
    SELECT date, state, county, cases, cases::BIGINT - coalesce(lag(cases) OVER days, 0) AS new_cases,
           (date - lag(date) OVER days)::INT AS gap_days
    FROM county_current WHERE cases IS NOT NULL WINDOW days AS (PARTITION BY state, county ORDER BY date)
)
"""

WEEKLY_OVERVIEW = f"""
{RECORDS}
SELECT week_end_date, n_regions, mean_cli, mean_ili, count(cases) AS n_counties, sum(cases)::BIGINT AS total_cases
FROM (
    SELECT week_end_date, count(*) AS n_regions, avg(cli) AS mean_cli, avg(ili) AS mean_ili
    FROM surveillance_current GROUP BY ALL
) LEFT JOIN county_current ON date = week_end_date GROUP BY ALL
"""

REPORT_GAPS = f"""
{RECORDS},
reported AS (SELECT state, county, date FROM county_current WHERE cases IS NOT NULL),
missing AS (
    SELECT state, county, unnest(generate_series(since, (SELECT max(date) FROM reported), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT state, county, min(date) AS since FROM reported GROUP BY ALL)
    EXCEPT SELECT * FROM reported
)
SELECT state, county, min(date) AS first_missing, max(date) AS last_missing, count(*)::INT AS n_days,
       max(date) = (SELECT max(date) FROM reported) AS ongoing
FROM (SELECT *, date - row_number() OVER (PARTITION BY state, county ORDER BY date)::INT AS gap FROM missing)
GROUP BY state, county, gap
"""
