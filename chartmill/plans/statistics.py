"""Exact and approximate table statistics for one or more schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs import job
from chartmill.model import ENCOUNTER_MEASURES, HOSPITAL_TABLES
from chartmill.operators import profiling, sketches
from chartmill.operators.frames import quoted, union_with_label
from chartmill.sources.landing import read_table, read_tables
from chartmill.warehouse import WorkSchema

# Pseudo-schema name that refers to the tables at the input location.
SOURCE = "source"
JOIN_AND_FILTER_COLUMNS = ("patient_id", "department_id", "provider_id", "age")


def read_schemas(
    spark: SparkSession, data_dir: str, schemas: Sequence[str], tables: Sequence[str]
) -> dict[str, dict[str, DataFrame]]:
    """Read the tables from each schema (the input location for ``SOURCE``), skipping missing catalog tables."""

    def read_catalog_tables(schema: str) -> dict[str, DataFrame]:
        qualified_names = {
            table: f"{quoted(schema)}.{quoted(table)}" for table in tables
        }
        return {
            table: spark.table(name)
            for table, name in qualified_names.items()
            if spark.catalog.tableExists(name)
        }

    return {
        schema: (
            read_tables(spark, data_dir, tables)
            if schema == SOURCE
            else read_catalog_tables(schema)
        )
        for schema in schemas
    }


@job
def analyze_tables(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    schemas: Sequence[str] = (SOURCE,),
    tables: Sequence[str] = HOSPITAL_TABLES,
    inform_planner: bool = False,
) -> DataFrame:
    """Store exact column statistics for every table. The result has ``schema_name`` only for multiple schemas.

    With ``inform_planner``, also run ``ANALYZE TABLE`` on catalog tables to refresh Spark's optimizer statistics.
    """
    work = work or WorkSchema.temporary(spark)
    stats_by_schema = {}
    for schema, schema_tables in read_schemas(spark, data_dir, schemas, tables).items():
        if inform_planner and schema != SOURCE:
            for name in schema_tables:
                spark.sql(
                    f"ANALYZE TABLE {quoted(schema)}.{quoted(name)} COMPUTE STATISTICS FOR ALL COLUMNS"
                )
        if schema_tables:
            stats_by_table = {
                name: profiling.column_statistics(df)
                for name, df in schema_tables.items()
            }
            stats_by_schema[schema] = union_with_label(stats_by_table, "table_name")
    stats = (
        work.table("column_statistics")
        .replace(union_with_label(stats_by_schema, "schema_name"))
        .read()
    )
    return stats if len(schemas) > 1 else stats.drop("schema_name")


@job
def count_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    schemas: Sequence[str] = (SOURCE,),
    tables: Sequence[str] = HOSPITAL_TABLES,
) -> DataFrame:
    """Count the rows of each table in each schema, with one row per table and schema."""
    return profiling.profile_columns(read_schemas(spark, data_dir, schemas, tables))


@job
def compare_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    schemas: Sequence[str] = (SOURCE,),
    tables: Sequence[str] = HOSPITAL_TABLES,
) -> DataFrame:
    """Cross-tabulate row counts, with one row per table and one column per schema."""
    return profiling.count_matrix(read_schemas(spark, data_dir, schemas, tables))


@job
def approx_distinct_counts(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = HOSPITAL_TABLES
) -> DataFrame:
    """Estimate the distinct count of every column without shuffling the values."""
    estimates = {
        name: sketches.estimate_distinct_counts(df)
        for name, df in read_tables(spark, data_dir, tables).items()
    }
    return union_with_label(estimates, "table_name")


@job
def approx_histogram_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ENCOUNTER_MEASURES,
    buckets: int = 100,
) -> DataFrame:
    """Estimate equal-depth histogram bounds for the encounter measures."""
    return sketches.estimate_histogram_bounds(
        read_table(spark, data_dir, "encounters"), columns, buckets
    )


@job
def approx_common_values(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = JOIN_AND_FILTER_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find the most frequent values of the encounters' join and filter columns, to detect skew.

    Every value with a relative frequency of at least ``min_share`` is included; values below half of that never are.
    """
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "encounters"), columns, min_share, "bigint"
    )
