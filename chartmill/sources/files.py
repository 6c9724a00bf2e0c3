"""Read folders of raw files as DataFrames, with one row per line or one row per file."""

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftleft,
    substr,
    timestamp_add,
    unix_millis,
    url_decode,
    xxhash64,
)

from chartmill.filesystem import (
    FileEntry,
    count_files,
    list_files_recursive,
    list_hidden_files,
    qualify_path,
)
from chartmill.functions.text import decode
from chartmill.operators.joins import join_parent
from chartmill.operators.ordering import with_position
from chartmill.scratch import materialize

_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"
# Success markers, manifests and checksums written alongside the data files.
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|_manifest\.json|\.[^/]*\.crc)\Z")
# Sentinel ``line_no`` of the placeholder row (null text) emitted for a file that Spark cannot read.
UNREAD = 0


def _read(
    spark: SparkSession, folder: str, file_format: str, **options: str
) -> DataFrame:
    return spark.read.format(file_format).load(
        folder, recursiveFileLookup=True, **options
    )


def _prefix_length(spark: SparkSession, folder: str) -> int:
    return (
        len(re.sub(_SCHEME_AND_HOST, "", qualify_path(spark, folder)).rstrip("/")) + 1
    )


def _relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Convert a column of file URIs to paths relative to ``folder``."""
    # url_decode uses form encoding, so escape plus signs to keep them from becoming spaces.
    path = url_decode(
        replace(regexp_replace(uri_col, _SCHEME_AND_HOST, ""), lit("+"), lit("%2B"))
    )
    return substr(path, lit(_prefix_length(spark, folder) + 1))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when any file at or under ``path`` is added, removed, renamed or rewritten."""
    file_hash = xxhash64("path", "length", "modificationTime")
    (checksum,) = _read(spark, path, "binaryFile").agg(bit_xor(file_hash)).first()
    return f"{path} {count_files(spark, path)} {checksum}"


def _skipped_files(scanned: DataFrame, folder: str) -> list[FileEntry]:
    """List the empty and hidden files that Spark's scan skips, excluding metadata files."""
    spark = scanned.sparkSession
    if not (n_skipped := count_files(spark, folder) - scanned.count()):
        return []
    skipped = list_hidden_files(spark, folder)
    if len(skipped) < n_skipped:
        input_files = spark.createDataFrame(
            pa.table({"uri": pa.array(scanned.inputFiles(), pa.string())})
        )
        scanned_paths = scanned.select(
            _relative_path(spark, folder, "_metadata.file_path")
        )
        for (name,) in (
            input_files.select(_relative_path(spark, folder, "uri"))
            .subtract(scanned_paths)
            .collect()
        ):
            skipped.update(list_files_recursive(spark, f"{folder}/{name}"))
    return sorted(
        entry for entry in skipped if not _METADATA_FILE_PATTERN.search(entry.path)
    )


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``arrived_at`` (UTC), ``n_bytes`` and ``file_bytes`` for each data file in a folder.

    The scan is recursive, and ``file_name`` is relative to the folder. Files are opened only if ``file_bytes`` is used.
    It is null for non-empty files whose names start with a dot or an underscore, which Spark cannot read.
    """
    scanned = _read(spark, folder, "binaryFile")
    files = scanned.select(
        _relative_path(spark, folder, "_metadata.file_path").alias("file_name"),
        unix_millis("_metadata.file_modification_time").alias("arrived_at"),
        col("length").alias("n_bytes"),
        col("content").alias("file_bytes"),
    )
    if skipped := _skipped_files(scanned, folder):
        start = _prefix_length(spark, folder)
        rows = [
            (re.sub(_SCHEME_AND_HOST, "", path)[start:], ts, n, None if n else b"")
            for path, n, ts in skipped
        ]
        files = files.union(
            spark.createDataFrame(rows, files.schema.toNullable()).coalesce(1)
        )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files.withColumn(
        "arrived_at", timestamp_add("MILLISECOND", "arrived_at", epoch)
    )


def _assign_file_ids(files: DataFrame) -> DataFrame:
    return with_position(
        files.select("file_name", "arrived_at", "n_bytes"), ["file_name"], "file_id"
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_id`` (1-based, ordered by name), ``file_name``, ``arrived_at`` and ``file_bytes`` for each file."""
    files = scan_files(spark, folder)
    files_with_ids = files.select("file_name", "file_bytes").join(
        _assign_file_ids(files), "file_name"
    )
    return files_with_ids.select("file_id", "file_name", "arrived_at", "file_bytes")


def read_lines(
    spark: SparkSession,
    folder: str,
    code_page: str | None = None,
    line_end: str = "",
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_no``, ``arrived_at`` and ``line_text`` for each line in a folder.

    Files are decoded as UTF-8 unless a single-byte ``code_page`` is given, and split on LF, CRLF or CR unless
    ``line_end`` is given. Large files are read in parallel blocks, so a line number is the position within the block
    plus the line counts of the file's preceding blocks. An unreadable file yields one row with ``line_no == UNREAD``.

    ``flags`` maps extra column names to predicates on ``line_text``. They are materialized with the lines, so
    filtering on a flag benefits from data skipping.
    """
    flags = dict(flags or {})
    text = decode(col("value").cast("binary"), code_page) if code_page else col("value")
    scanned = _read(
        spark, folder, "text", **({"lineSep": line_end} if line_end else {})
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        text.alias("line_text"),
    )
    lines = materialize(scanned.withColumns(flags))
    files = _assign_file_ids(scan_files(spark, folder))

    block_window = Window.partitionBy("uri").orderBy("block")
    blocks = materialize(
        lines.groupBy("uri", "block")
        .agg(count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .select(
            "uri",
            "block",
            (F.sum("n_lines").over(block_window) - col("last_row")).alias("shift"),
        )
        .withColumn("file_name", _relative_path(spark, folder, "uri"))
        .join(files, "file_name", "right")
    )
    joined = join_parent(lines, blocks, ["uri", "block"], spread_by=["row"])
    if not (
        unreadable_files := blocks.filter(isnull("uri") & (col("n_bytes") > 0))
    ).isEmpty():
        joined = joined.unionByName(unreadable_files, allowMissingColumns=True)
    line_no = coalesce(col("row") + col("shift"), lit(UNREAD)).cast("int")
    line_id = (shiftleft("file_id", 32) + line_no).alias("line_id")
    return joined.select(
        line_id,
        "file_name",
        line_no.alias("line_no"),
        "arrived_at",
        "line_text",
        *flags,
    )
