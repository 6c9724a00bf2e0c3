"""Lossless CSV and TSV exports for downstream systems, staged so a folder holds one complete export at a time."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from chartmill import filesystem
from chartmill.filesystem import NewFolder, generate_unique_name
from chartmill.operators.frames import quoted

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
# Quoted line breaks make a file unsplittable, so the file size bounds how much a single task reads.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", partition_by: str | None = None
) -> None:
    """Write delimited files with a header row to a new folder.

    Quotes are escaped by doubling, nulls are written as empty fields and empty strings as ``""``.
    A null in a single-column file fails the write because it would produce a blank line, which readers skip.
    """
    data_columns = [name for name in df.columns if name != partition_by]
    if len(data_columns) == 1:
        null_error = raise_error(
            "a null cannot be exported as the only field of its line"
        )
        df = df.withColumn(
            data_columns[0], coalesce(quoted(data_columns[0]), null_error)
        )
    writer = df.write.options(
        **_DIALECT, sep=separator, emptyValue='""', maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.save(path, format="csv", partitionBy=partition_by)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    date_format: str | None = None,
) -> DataFrame:
    """Read files in the format written by :func:`write_delimited`, failing on values that do not match the schema."""
    # Spark converts empty fields to nullValue, then nullValue to null. The default nullValue is the empty
    # string, which would also turn a quoted "" into null, so use a unique sentinel that appears in no file.
    options = {
        **_DIALECT,
        "sep": separator,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": generate_unique_name(),
    }
    return (
        spark.read.schema(schema).options(**options).csv(path, dateFormat=date_format)
    )


def _list_file_names(spark: SparkSession, folder: str) -> set[str]:
    return {
        entry.path.removeprefix(f"{folder}/")
        for entry in filesystem.list_files_recursive(spark, folder)
    }


def _check_existing_export(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains files. Raises ``FileExistsError`` if any are missing from its manifest."""
    existing_files = _list_file_names(spark, folder)
    manifest_files = (
        json.loads(filesystem.read_text(spark, f"{folder}/{MANIFEST}"))
        if MANIFEST in existing_files
        else []
    )
    if unexpected_files := existing_files - {MANIFEST, *manifest_files}:
        raise FileExistsError(
            f"{folder} holds files that are not from an export, such as {min(unexpected_files)}"
        )
    return bool(existing_files)


@contextmanager
def replacing_export(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path whose files replace the folder's previous export when the context exits successfully.

    The staging path is a sibling of the folder, so an in-progress or failed write leaves the previous export intact.
    The previous export is kept as a backup in the sibling folder ``_<name>.replaced-<id>``. Raises
    ``FileExistsError`` if the folder contains files that are not part of an export.
    """
    folder = filesystem.qualify_path(spark, folder)
    parent, _, name = folder.rpartition("/")
    _check_existing_export(spark, folder)
    staging = NewFolder(spark, parent, f"_{name}.draft")
    try:
        yield staging.path
        filesystem.write_text_atomic(
            spark,
            f"{staging.path}/{MANIFEST}",
            json.dumps(sorted(_list_file_names(spark, staging.path))),
        )
        if _check_existing_export(spark, folder):
            backup_path = f"{parent}/_{name}.replaced-{generate_unique_name()}"
            filesystem.move(spark, folder, backup_path)
            try:
                filesystem.move(spark, staging.path, folder)
            except BaseException:
                filesystem.move(spark, backup_path, folder)
                raise
            log.info("the earlier export is kept in %s", backup_path)
        elif filesystem.exists(spark, folder):
            # Move the manifest first so that a rerun recognizes the files, and the _SUCCESS marker last.
            children = filesystem.list_child_names(spark, staging.path)
            for child in sorted(
                children, key=lambda child: (child != MANIFEST, child == "_SUCCESS")
            ):
                filesystem.move(spark, f"{staging.path}/{child}", f"{folder}/{child}")
        else:
            filesystem.move(spark, staging.path, folder)
    finally:
        staging.remove()
