"""Expected results of the exact statistics, as DuckDB SQL queries."""

from chartmill.model import ENCOUNTER_COLUMNS

_TIMESTAMP_COLUMNS = ("admit_date", "discharge_date")
_NUMERIC_AND_STRING_COLUMNS = {
    "departments": (["department_id"], ["department_name", "care_level"]),
    "providers": (["provider_id", "department_id"], ["provider_name"]),
    "patients": (["patient_id"], ["gender", "race", "birth_date", "mrn", "address"]),
    "encounters": (
        [name for name in ENCOUNTER_COLUMNS if name not in _TIMESTAMP_COLUMNS],
        _TIMESTAMP_COLUMNS,
    ),
    "diseases": (["disease_id", "encounter_id"], ["disease_code", "is_primary"]),
    "medications": (["medication_id", "encounter_id", "dose_mg"], ["medication_code"]),
}


def _column_statistics_sql(table: str, column: str, is_numeric: bool) -> str:
    numeric_expr = (
        f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    string_expr = (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')"
        if column in _TIMESTAMP_COLUMNS
        else f"{column}::VARCHAR"
    )
    string_expr = "NULL::VARCHAR" if is_numeric else string_expr
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number, min({string_expr}) AS min_text, max({string_expr}) AS max_text
    FROM {table}
    """


COLUMN_STATISTICS = " UNION ALL ".join(
    _column_statistics_sql(table, column, column in numeric_columns)
    for table, (numeric_columns, string_columns) in _NUMERIC_AND_STRING_COLUMNS.items()
    for column in (*numeric_columns, *string_columns)
)
