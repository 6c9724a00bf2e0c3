"""DuckDB reference queries that define the expected output of the jobs on the decoded household survey."""

from chartmill.model import SURVEY_COLUMNS

_FRACTIONAL_COLUMNS = ("v40", "v41", "v46")


def _nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def _repair_column_sql(name: str) -> str:
    if name in _FRACTIONAL_COLUMNS:
        return f"if(NOT isnan({name}) AND {name} > 5.397605346934028e-78, {name}, 0)"
    return f"nullif(try_cast(trunc({name}) AS BIGINT), -987987987)"


def _target_type(name: str) -> str:
    return "double" if name in _FRACTIONAL_COLUMNS else "bigint"


_REPAIRED_COLUMNS = ", ".join(
    f"{_repair_column_sql(name)} AS {name}" for name in SURVEY_COLUMNS
)
_RESTORED_COLUMNS = ", ".join(
    f"{_nan_to_null(f'nullif(s.{name}, -987987987)')} AS {name}"
    for name in SURVEY_COLUMNS
)
_CELL_ARRAY = f"[{', '.join(f's.{name}' for name in SURVEY_COLUMNS)}]"

REPAIRED_FRAME = f"SELECT row_id, {_REPAIRED_COLUMNS} FROM survey_frame"

RESTORED_FRAME = f"""
SELECT row_id, {_RESTORED_COLUMNS},
       len([1 FOR cell IN {_CELL_ARRAY} IF cell IS NULL OR isnan(cell)])::INT AS n_filled,
       len([1 FOR cell IN {_CELL_ARRAY} IF cell IS NULL OR isnan(cell) OR cell = -987987987])::INT AS n_restored
FROM survey_frame s
"""

COLUMNS_BEFORE_AND_AFTER = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, count(*) AS n_rows,
           'double' AS type_before, count({_nan_to_null(name)}) AS present_before,
           '{_target_type(name)}' AS type_after, count({_repair_column_sql(name)}) AS present_after
    FROM survey_frame
    """ for position, name in enumerate(SURVEY_COLUMNS, 1))

REPAIR_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{_target_type(name)}' AS target_type,
           count(*) FILTER (class = 1) AS n_missing, count(*) FILTER (class = 2) AS n_sentinel,
           count(*) FILTER (class = 3) AS n_artifact, count(*) FILTER (class = 4) AS n_damaged,
           count(*) FILTER (class = 5) AS n_kept
    FROM (
        SELECT CASE WHEN cell IS NULL OR isnan(cell) THEN 1 WHEN cell = -987987987 THEN 2
                    WHEN cell > 0 AND cell <= 5.397605346934028e-78 THEN 3
                    WHEN if({name in _FRACTIONAL_COLUMNS}, cell < 0, cell <> trunc(cell) OR try_cast(cell AS BIGINT) IS NULL)
                    THEN 4 ELSE 5 END AS class
        FROM (SELECT {name} AS cell FROM survey_frame)
    )
    """ for name in SURVEY_COLUMNS)
