"""Write pages to WARC archives, read archives, and assemble their records into one row per capture.

All I/O uses Spark's built-in text source and sink, so any storage that Spark supports works and a retried task
leaves no partial output.
"""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha1,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.filesystem import NewFolder
from chartmill.llm.corpus import null_to_empty
from chartmill.llm.python_steps import iter_batch_rows
from chartmill.llm.warc_records import (
    BLANK_LINE,
    RECORD_SCHEMA,
    serialize_capture,
    parse_records,
)
from chartmill.operators.frames import get_latest_records
from chartmill.operators.joins import join_parent
from chartmill.scratch import Materializer, intermediates, materialize
from chartmill.session import ARROW_BATCH_BYTES, limit_arrow_batches

# Record types that hold captured content, and the companion types that describe a capture.
CAPTURED_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
RECORDS_PER_ROW = 1000
_RECORDS_PER_BATCH = 4096


def _deduplicate_payloads(
    pages: DataFrame, min_revisit_bytes: int, store: Materializer
) -> DataFrame:
    """Build the input rows for :func:`serialize_capture`. Only digests are shuffled to find duplicate payloads."""
    payload = make_valid_utf8(null_to_empty("html")).cast("binary").alias("payload")
    normalized = pages.select(
        col("page_id").cast("bigint"), make_valid_utf8("url").alias("url"), payload
    )
    # SHA-1 collisions can be crafted, so a second hash must also match.
    hashed = normalized.withColumns(
        {"sha1": sha1("payload"), "check": xxhash64("payload")}
    )
    capture_key = concat_ws(
        " ",
        null_to_empty(col("page_id").cast("string")),
        "check",
        length("payload"),
        "url",
    )
    captures = hashed.withColumn("capture", capture_key)

    original = F.min(
        struct(isnull("page_id").alias("unnumbered"), "page_id", "capture", "url")
    ).alias("original")
    groups = captures.where(length("payload") >= min_revisit_bytes).groupBy(
        "sha1", "check"
    )
    duplicates = store(
        groups.agg(original, count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    joined = join_parent(
        captures, duplicates, ["sha1", "check"], "left", spread_by=["capture"]
    )
    return joined.withColumn(
        "original", when(col("original.capture") != col("capture"), col("original"))
    )


def write_archives(
    pages: DataFrame,
    parent_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> str:
    """Archive rows of ``page_id``, ``url`` and ``html`` in a new folder under ``parent_dir`` and return its path.

    Each task writes one ``.warc.gz`` file with per-record compression. Each page produces a response with the HTML
    in UTF-8, plus a concurrent request and metadata record (with the ``page-id``). Among pages with identical
    payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as the response and the rest
    as revisits that refer to it. Null ids sort last, and the URL breaks ties.

    Null HTML is treated as empty and a null URL as ``about:blank``. Record ids are derived from the page, so
    duplicate rows produce duplicate records that form a single capture. Other columns are ignored. Empty input
    produces a folder with no records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def strip_trailing_zero(members: bytes) -> bytes:
        """Drop the final zero byte, which the text sink writes back as the row separator.

        A small gzip member always ends in a zero byte, so an empty member is appended first if needed.
        """
        return (
            members if members[-1] == 0 else members + zlib.compress(b"", wbits=31)
        )[:-1]

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                strip_trailing_zero(serialize_capture(page, date, compression_level))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"value": pa.array(rows, pa.binary())})

    limit_arrow_batches(spark)
    folder = NewFolder(spark, parent_dir, "warc")
    with intermediates(spark) as store:
        members = _deduplicate_payloads(pages, min_revisit_bytes, store).mapInArrow(
            serialize, "value binary"
        )
        members.select(col("value").cast("string")).write.text(
            folder.path, compression="none", lineSep="\0"
        )
    folder.change_suffix(".txt", ".warc.gz")
    return folder.path


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read the folder's ``.warc.gz`` and ``.warc`` files into one ``RECORD_SCHEMA`` row per record.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the bytes read, whether or not the
    payload is kept; a revisit has only its declared digest. ``problem`` is null, ``digest_mismatch``,
    ``wrong_length`` or ``not_a_record``. A corrupt gzip stream fails the job, as in any Spark source.

    Compressed files are streamed, one per task. An uncompressed file is loaded whole, so it must be under 2 GB.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file, file_rows in groupby(iter_batch_rows(batches), itemgetter(0)):
            chunks = (
                chunk for _, value in file_rows for chunk in value.split(BLANK_LINE)
            )
            for record_no, record in enumerate(parse_records(chunks, with_payloads)):
                rows.append(record | {"file": file, "record_no": record_no})
                batch_bytes += len(record.get("payload") or b"")
                if batch_bytes > ARROW_BATCH_BYTES or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def files(pattern: str, **options) -> DataFrame:
        text_df = spark.read.text(
            folder, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return text_df.select("_metadata.file_path", "value")

    limit_arrow_batches(spark)
    compressed = files("*.warc.gz", lineSep=BLANK_LINE.decode())
    combined = compressed.union(files("*.warc", wholetext=True)).withColumn(
        "value", col("value").cast("binary")
    )
    return combined.mapInArrow(parse, from_arrow_schema(RECORD_SCHEMA))


def _resolve_capture_ids(records: DataFrame, store: Materializer) -> DataFrame:
    """Map ``record_id`` to ``capture_id`` for each record that reaches a captured record via concurrent-to links."""
    directed_edges = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    captured = records.where(col("record_type").isin(*CAPTURED_TYPES))
    roots = captured.select(col("record_id").alias("other")).distinct()
    direct = join_parent(edges, roots, ["other"], "left_semi", spread_by=["record_id"])
    direct = store(direct.groupBy("record_id").agg(F.min("other").alias("capture_id")))

    unresolved = (
        records.where(col("record_type").isin(*COMPANION_TYPES))
        .select("record_id")
        .distinct()
    )
    unresolved = store(unresolved.join(direct, "record_id", "left_anti"))
    if unresolved.isEmpty():
        return direct
    resolved = direct.select("record_id").union(roots)
    pending_edges = store(
        join_parent(edges, resolved, ["record_id"], "left_anti", spread_by=["other"])
    )
    levels = [direct]
    while not levels[-1].isEmpty():
        reached = join_parent(
            pending_edges,
            levels[-1].toDF("other", "capture_id"),
            ["other"],
            spread_by=["record_id"],
        )
        nearest = reached.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        # Edges are undirected, so an already visited record must be in one of the last two BFS levels.
        levels.append(
            store(
                nearest.join(
                    reduce(DataFrame.union, levels[-2:]), "record_id", "left_anti"
                )
            )
        )
    visited = reduce(DataFrame.union, levels)
    return direct.union(visited.join(unresolved, "record_id", "left_semi"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of :func:`read_records` into one nested row per capture, even if it spans several files.

    Returns ``capture_id``, ``part``, the ``response`` (a response, revisit or resource record) and arrays of its
    ``requests`` and ``metadata`` records. These belong to a response if ``WARC-Concurrent-To`` links them to it in
    either direction, directly or through a chain of any length, which takes one pass per link. A record linked to
    several responses is assigned to the nearest, with ties broken by smallest id. A record linked to none becomes
    its own capture, with a null response.

    Records are deduplicated by id, and those without an id or of other types are dropped. ``part`` is 0 unless a
    capture has more than ``RECORDS_PER_ROW`` records; it is then split across rows, with the response in part 0.
    """
    is_eligible = (
        col("record_type").isin(*CAPTURED_TYPES, *COMPANION_TYPES)
        & col("record_id").isNotNull()
    )
    is_captured = col("record_type").isin(*CAPTURED_TYPES)
    with intermediates(records.sparkSession) as store:
        records = store(records.select(*RECORD_SCHEMA.names).where(is_eligible))
        members = _resolve_capture_ids(records, store)
        part_counts = members.groupBy("capture_id").agg(
            ceil(count("*") / RECORDS_PER_ROW).alias("n_parts")
        )
        oversized = store(part_counts.where("n_parts > 1"))

        # A captured record's id is already its capture id, so it skips the joins and its payload is shuffled only once.
        companions = get_latest_records(
            records.where(~is_captured), ["record_id"], ["file", "record_no"]
        )
        assigned = companions.join(members, "record_id", "left")
        joined = join_parent(
            assigned,
            oversized,
            ["capture_id"],
            "left",
            spread_by=["record_id"],
            keys_like=members,
        )
        all_records = joined.unionByName(
            records.where(is_captured), allowMissingColumns=True
        )
        capture_id = coalesce("capture_id", "record_id").alias("capture_id")
        part = coalesce(pmod(xxhash64("record_id"), "n_parts"), lit(0)).alias("part")
        record = struct(*RECORD_SCHEMA.names)
        captures = all_records.groupBy(capture_id, part).agg(
            F.min(when(is_captured, record)).alias("response"),
            sort_array(collect_list(when(~is_captured, record))).alias("companions"),
        )

        def filter_companions(record_type: str) -> Column:
            return F.filter(
                "companions", lambda companion: companion["record_type"] == record_type
            )

        nested_columns = {
            "requests": filter_companions("request"),
            "metadata": filter_companions("metadata"),
        }
        return materialize(captures.withColumns(nested_columns).drop("companions"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture that a revisit refers to, otherwise null."""
    refers_to = when(
        col("response.record_type") == "revisit", col("response.refers_to")
    )
    revisits = captures.withColumn("referred", refers_to).dropna(subset="referred")
    originals = captures.where("part = 0").select(
        col("capture_id").alias("referred"),
        struct("response", "metadata").alias("original"),
    )
    referenced = originals.join(
        materialize(revisits.select("referred").distinct()), "referred", "left_semi"
    )
    resolved = join_parent(
        revisits, referenced, ["referred"], "left", spread_by=["capture_id"]
    ).drop("referred")
    return resolved.unionByName(
        captures.where(refers_to.isNull()), allowMissingColumns=True
    )


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records, or null if it is absent."""
    fields = flatten(array_compact(metadata["fields"]))
    return get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]
