"""CSV and TSV export jobs. Each job reads its output files back and returns the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs import job
from chartmill.plans.subsetting import FIRST_RECENT_YEAR, filter_admitted_since
from chartmill.plans.wide import BY_YEAR, build_wide_rows
from chartmill.scratch import create_scratch_folder
from chartmill.sources.exports import read_delimited, replacing_export, write_delimited
from chartmill.sources.landing import read_table, read_tables


def export(
    df: DataFrame, folder: str | None, separator: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to ``folder`` (temporary by default), overwriting any existing export, and read it back."""
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark, "export").path
    with replacing_export(spark, folder) as staging_dir:
        write_delimited(df, staging_dir, separator, partition_by)
    return read_delimited(spark, folder, df.schema, separator)


@job
def export_patients_csv(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export the full patient table as CSV.

    Nulls, empty strings, leading and trailing spaces, and line breaks are preserved.
    """
    return export(read_table(spark, data_dir, "patients"), folder, ",")


@job
def export_patients_tsv(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export the full patient table as TSV, with CSV quoting."""
    return export(read_table(spark, data_dir, "patients"), folder, "\t")


@job
def export_patient_columns_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    columns: Sequence[str] = ("patient_id", "gender", "race"),
) -> DataFrame:
    """Export the selected patient columns as CSV, in the given order."""
    return export(read_table(spark, data_dir, "patients").select(*columns), folder, ",")


@job
def export_female_patients_tsv(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    condition: str = "gender = 'F'",
) -> DataFrame:
    """Export the patients matching a SQL condition as TSV."""
    return export(
        read_table(spark, data_dir, "patients").filter(condition), folder, "\t"
    )


@job
def wide_table_csv_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    since: int = FIRST_RECENT_YEAR,
) -> DataFrame:
    """Export the wide rows admitted in or after the year ``since`` as CSV, partitioned by admission year."""
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    df = build_wide_rows(patients, filter_admitted_since(encounters, since)).withColumn(
        BY_YEAR.column, BY_YEAR.value()
    )
    return export(df, folder, ",", partition_by=BY_YEAR.column)
