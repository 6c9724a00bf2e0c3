"""Load CSV or TSV files into a table with explicit column types, and dump and restore a database schema as CSV."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import StructType

from chartmill.jobs import job
from chartmill.scratch import materialized, create_scratch_folder
from chartmill.session import run_concurrently
from chartmill.sources.delimited import (
    RecordFormat,
    has_unbalanced_quotes,
    join_quoted_lines,
    parse_records,
    summarize_bad_files,
    exclude_files,
)
from chartmill.sources.exports import replacing_export, write_delimited
from chartmill.sources.files import read_lines
from chartmill.sources.landing import read_table
from chartmill.warehouse import Layout, WorkSchema

DUMPED_TABLES = (
    "patients",
    "encounters",
    "departments",
    "providers",
    "diseases",
    "medications",
)


@job
def load_delimited_folder(
    spark: SparkSession,
    folder: str,
    work: WorkSchema | None = None,
    *,
    columns: str,
    table: str = "loaded",
    separator: str = ",",
    primary_key: Sequence[str] = (),
    date_style: str = "ISO",
) -> DataFrame:
    """Overwrite a table from a folder of delimited files with headers, mapping fields to ``columns`` by position.

    ``columns`` is a DDL string such as ``id bigint, dose decimal(9,2)``. Quoted fields may contain separators,
    doubled quotes and line breaks. Every field is validated: a file with any invalid record is rejected entirely,
    and its first invalid record is reported in ``<table>_rejected_files``.
    """
    work = work or WorkSchema.temporary(spark)
    schema = StructType.fromDDL(columns)
    field_types = {
        f"field_{position}": field.dataType.simpleString()
        for position, field in enumerate(schema)
    }
    raw_lines = read_lines(
        spark, folder, line_end="\n", flags={"odd_quotes": has_unbalanced_quotes()}
    )
    logical_lines = join_quoted_lines(raw_lines, "odd_quotes")
    parsed_df = parse_records(
        logical_lines,
        RecordFormat(separator, field_types, date_style, finite_only=False),
    )
    with materialized(
        parsed_df.withColumn("line_text", when(isnotnull("reason"), col("line_text")))
    ) as records:
        rejected_files = work.report(
            f"{table}_rejected_files", summarize_bad_files(records)
        ).read()
        valid_df = (
            exclude_files(records, rejected_files)
            .select(*field_types)
            .toDF(*schema.names)
        )
        return work.table(table).replace(valid_df, Layout(primary_key)).read()


@job
def schema_dump_and_restore(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    folder: str | None = None,
    tables: Sequence[str] = DUMPED_TABLES,
) -> DataFrame:
    """Dump each table as CSV to its own folder, then restore it with its first column as the primary key.

    Overwrites any existing dump. Returns the union of all restored rows, tagged with ``table_name`` and
    ``row_key``. Columns missing from a table are filled with null.
    """
    work, folder = (
        work or WorkSchema.temporary(spark),
        folder or create_scratch_folder(spark, "dump").path,
    )

    def dump_and_restore(name: str) -> DataFrame:
        source_df = read_table(spark, data_dir, name)
        path = f"{folder}/{name}"
        with replacing_export(spark, path) as staging_dir:
            write_delimited(source_df, staging_dir)
        key = source_df.columns[0]
        df = load_delimited_folder(
            spark,
            path,
            work,
            columns=source_df.schema.toDDL(),
            table=name,
            primary_key=[key],
        )
        return df.select(lit(name).alias("table_name"), col(key).alias("row_key"), "*")

    restored_dfs = run_concurrently(
        spark, [partial(dump_and_restore, name) for name in tables]
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), restored_dfs
    )
