"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from chartmill import model

SCHEMAS = {
    "patients": "patient_id bigint, gender string, race string, birth_date date, mrn string, address string",
    "encounters": model.ENCOUNTERS_SCHEMA,
    "departments": "department_id bigint, department_name string, care_level string",
    "providers": "provider_id bigint, provider_name string, department_id bigint",
    "diseases": "disease_id bigint, encounter_id bigint, disease_code string, is_primary boolean",
    "medications": "medication_id bigint, encounter_id bigint, medication_code string, dose_mg decimal(9,2)",
    "encounter_feed": model.FEED_SCHEMA,
    "county_lines": model.LINES_SCHEMA,
    "surveillance_lines": model.LINES_SCHEMA,
    "survey_files": "file_id bigint, file_name string, file_bytes binary",
    "survey_frame": ", ".join(
        ["row_id bigint", *(f"{name} double" for name in model.SURVEY_COLUMNS)]
    ),
    "fhir_files": model.JSON_FILES_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(9,2)": pa.decimal128(9, 2),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, padding short tuples with nulls."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: dict) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB and return its column names and rows."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        if table_name in sql:
            connection.sql(
                f"CREATE TABLE {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def as_multiset(rows) -> Counter:
    """Return rows as a multiset for order-independent comparison, treating NaNs as equal."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def with_row_counter(df: DataFrame, row_counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing the accumulator each time a row is evaluated."""
    count_row_udf = udf(
        lambda _: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(count_row_udf(df.columns[0]))


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
