"""Read job inputs from the landing zone.

Each table is stored as ``<name>.parquet``, either a file or a folder. Raw file deliveries can be stored
as such a table or as a folder ``<name>`` of the original files; both are read through the same API.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8, when

from chartmill.filesystem import exists
from chartmill.session import run_concurrently
from chartmill.sources.files import fingerprint, read_lines, read_whole_files


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def find_raw_folder(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the raw file folder if it exists and the Parquet table does not, otherwise None."""
    folder = f"{data_dir}/{name}"
    return (
        folder
        if not exists(spark, table_path(data_dir, name)) and exists(spark, folder)
        else None
    )


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[str]:
    """Return a fingerprint of each named input for change detection."""
    return [
        fingerprint(
            spark, find_raw_folder(spark, data_dir, name) or table_path(data_dir, name)
        )
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read input tables concurrently and return them keyed by name."""
    tables = run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )
    return dict(zip(names, tables, strict=True))


def read_delivered_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read delimited files as ``line_id``, ``file_name``, ``line_no``, ``arrived_at`` and ``line_text``."""
    folder = find_raw_folder(spark, data_dir, name)
    return read_lines(spark, folder) if folder else read_table(spark, data_dir, name)


def read_delivered_json(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read JSON files as ``file_id``, ``file_name``, ``arrived_at`` and ``json_text`` (``legacy_bytes`` if not UTF-8).

    Both content columns are null for files that Spark cannot read.
    """
    if not (folder := find_raw_folder(spark, data_dir, name)):
        return read_table(spark, data_dir, name)
    text = try_validate_utf8(col("file_bytes").cast("string"))
    columns = {
        "json_text": text,
        "legacy_bytes": when(text.isNull(), col("file_bytes")),
    }
    return read_whole_files(spark, folder).withColumns(columns).drop("file_bytes")
