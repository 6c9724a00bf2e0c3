"""Jobs that load, export and shred FHIR Patient files.

The input ``fhir_files`` is a folder of JSON files, or a table with one row per file. A valid document is a
file that contains exactly one JSON object. Other files are reported in ``fhir_rejected_files``.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from chartmill.filesystem import exists
from chartmill.functions import fhir
from chartmill.functions.text import (
    decode,
    one_line_json,
    split_lines,
    unescape_from_loader,
)
from chartmill.functions.variants import (
    boolean_at,
    elements_at,
    json_at,
    json_type,
    string_at,
    value_at,
)
from chartmill.jobs import job
from chartmill.model import LEGACY_CODE_PAGE
from chartmill.operators.frames import (
    with_columns_evaluated_once,
    get_latest_records,
    split_by_date,
    union_all,
)
from chartmill.operators.joins import lookup_join
from chartmill.operators.ordering import with_position
from chartmill.operators.profiling import column_info
from chartmill.operators.shredding import ShreddedTable, path_profile, shred
from chartmill.scratch import (
    intermediates,
    materialize,
    materialized,
    create_scratch_folder,
)
from chartmill.session import run_concurrently
from chartmill.sources import documents as json_files
from chartmill.sources.documents import filter_valid_documents, parse_documents
from chartmill.sources.exports import replacing_export
from chartmill.sources.files import UNREAD, read_lines
from chartmill.sources.landing import read_delivered_json
from chartmill.warehouse import BufferedTable, Layout, WorkSchema

# Among documents with the same resource id, the last in this sort order is the current version.
VERSION_ORDER = ["version", "file_id"]
FILE_ERROR_COLUMNS = ["file_id", "file_name", "reason"]
NOT_A_DOCUMENT = "not_a_document"


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all FHIR source files."""
    return read_delivered_json(spark, data_dir, "fhir_files")


def parse_files(files: DataFrame, *, exact_numbers: bool = False) -> DataFrame:
    """Parse each file into a ``document`` column, which is null if the file is not a valid document."""
    return parse_documents(files, col("json_text"), exact_numbers=exact_numbers)


def read_documents(
    spark: SparkSession, data_dir: str, *, exact_numbers: bool = False
) -> DataFrame:
    """Read and parse the source files, keeping only valid documents."""
    return filter_valid_documents(
        parse_files(read_files(spark, data_dir), exact_numbers=exact_numbers)
    )


def _parse_failure_reason() -> Column:
    return when(isnull("json_text") & isnull("legacy_bytes"), "not_read").otherwise(
        NOT_A_DOCUMENT
    )


def _text_with_encoding_fallback(code_page: str) -> Column:
    return coalesce("json_text", decode(col("legacy_bytes"), code_page))


def with_error_reason(parsed: DataFrame, *extra_checks: Column) -> DataFrame:
    """Add a ``reason`` column with each file's first error, or null for a valid document that passes all checks."""
    parse_error = when(col("document").isNull(), _parse_failure_reason())
    return parsed.withColumn("reason", coalesce(parse_error, *extra_checks))


def get_invalid_files(validated: DataFrame) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``reason`` for the files that failed validation."""
    return validated.filter(col("reason").isNotNull()).select(*FILE_ERROR_COLUMNS)


def _identifier_error() -> Column:
    return when(
        json_type(value_at(col("document"), "$.identifier")) != "array",
        "identifier_not_an_array",
    )


def _compact_json() -> Column:
    return one_line_json(col("json_text")).alias("data")


@job
def fhir_legacy_lines_load(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    code_page: str = LEGACY_CODE_PAGE,
    folder: str | None = None,
) -> DataFrame:
    """Load files in a legacy code page into a text table, one row per physical line.

    Loads the source files that are not UTF-8 or, if ``folder`` is given, all files in that folder.
    """
    work = work or WorkSchema.temporary(spark)
    if folder:
        lines = read_lines(spark, folder, code_page)
        work.report(
            "fhir_unread_files",
            lines.filter(col("line_no") == UNREAD).select("file_name"),
        )
        lines = lines.filter(col("line_no") != UNREAD)
    else:
        legacy_files = read_files(spark, data_dir).filter(
            col("legacy_bytes").isNotNull()
        )
        decoded = with_columns_evaluated_once(
            legacy_files, {"text": decode(col("legacy_bytes"), code_page)}
        )
        lines = decoded.select(
            "file_name",
            posexplode(split_lines(col("text"))).alias("index", "line_text"),
        )
        lines = lines.withColumn("line_no", col("index") + 1)
    rows = lines.select("file_name", "line_no", col("line_text").alias("data"))
    return work.table("fhir_lines").replace(rows).read()


@job
def fhir_compact_export(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export the documents one per line, as JSON Lines in ``plain`` and escaped for a bulk loader in ``loader``.

    Every line includes its source file name. ``loader`` is built by reading back ``plain``, and the result by reading
    back ``loader``, so the round trip verifies both exports. The source is parsed once, and no document is shuffled.
    """
    work = work or WorkSchema.temporary(spark)
    folder = folder or create_scratch_folder(spark, "export").path
    files = read_files(spark, data_dir)
    compacted = filter_valid_documents(parse_files(files)).select(
        "file_id", "file_name", _compact_json()
    )
    with replacing_export(spark, folder) as staging_dir:
        json_files.write_json_lines(compacted, f"{staging_dir}/plain", "data")
        plain = json_files.read_json_lines(
            spark, f"{staging_dir}/plain", "data", compacted.drop("data").schema
        )
        plain.select(json_files.loader_line(*plain.columns)).write.text(
            f"{staging_dir}/loader"
        )

    escaped = json_files.split_loader_fields(
        spark.read.text(f"{folder}/loader"), ["file_id", "file_name", "loader_line"]
    )
    failure_reasons = files.select(
        "file_id", "file_name", _parse_failure_reason().alias("reason")
    )
    rejected = failure_reasons.join(
        escaped.select(col("file_id").cast("bigint")), "file_id", "left_anti"
    )
    work.report("fhir_rejected_files", rejected)

    file_name, compact = (
        unescape_from_loader(col(name)) for name in ("file_name", "loader_line")
    )
    parsed = parse_documents(
        escaped.withColumns({"file_name": file_name, "compact": compact}),
        col("compact"),
    )
    resource_id = fhir.resource_id(col("document")).alias("resource_id")
    return parsed.select("file_name", resource_id, "compact", "loader_line")


def _with_first_identifier(stored: DataFrame) -> DataFrame:
    """Set ``id`` and ``system``, as JSON text, from the first identifier in each row's document, avoiding a join."""
    first = value_at(col("document"), "$.identifier[0]")
    paths = {"id": "$.value", "system": "$.system"}
    updates = {
        name: when(first.isNotNull(), json_at(first, path)).otherwise(col(name))
        for name, path in paths.items()
    }
    return (
        parse_documents(stored, col("data"), exact_numbers=True)
        .withColumns(updates)
        .drop("document")
    )


@job
def fhir_load_and_update(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Load the files into ``fhir`` as compact JSON with serial keys, then extract each first identifier into columns.

    Keys start at 1 and follow file order. ``id`` and ``system`` hold JSON text, so strings keep their quotes.
    """
    work = work or WorkSchema.temporary(spark)
    validated = with_error_reason(
        parse_files(read_files(spark, data_dir)), _identifier_error()
    )
    validated = validated.withColumns(
        {"data": _compact_json(), "loaded": isnotnull("document")}
    )
    columns_by_kind = {
        "documents": ["file_id", "file_name", "data"],
        "verdicts": [*FILE_ERROR_COLUMNS, "loaded"],
    }
    # Write documents and validation results in a single pass so the source is parsed only once.
    lines = create_map(
        *(
            lit("documents"),
            when(col("loaded"), json_files.loader_line(*columns_by_kind["documents"])),
        ),
        *(lit("verdicts"), json_files.loader_line(*columns_by_kind["verdicts"])),
    )
    folder = create_scratch_folder(spark, "loader")
    validated.select(explode(lines).alias("kind", "value")).dropna().write.partitionBy(
        "kind"
    ).text(folder.path)

    def read_partition(kind: str) -> DataFrame:
        path = f"{folder.path}/kind={kind}"
        raw_lines = spark.read.text([path] if exists(spark, path) else [])
        return json_files.parse_loader_lines(
            raw_lines, validated.select(*columns_by_kind[kind]).schema
        )

    documents, statuses = map(read_partition, columns_by_kind)
    table = work.table("fhir").drop()
    table.create(
        "fhir_id bigint, file_name string, id string, system string, data string",
        Layout(["fhir_id"]),
    )
    assign_keys = partial(
        with_position,
        statuses.filter("loaded").select("file_id"),
        ["file_id"],
        "fhir_id",
    )
    keys, _ = run_concurrently(
        spark,
        [
            assign_keys,
            partial(work.report, "fhir_rejected_files", get_invalid_files(statuses)),
        ],
    )
    keyed = lookup_join(
        documents, keys, ["file_id"], spread_by=["file_id"], keys_like=keys
    )
    table.insert(keyed.drop("file_id"), by_name=True)
    folder.remove()
    return table.rewrite(_with_first_identifier).read()


@job
def load_json_lines(
    spark: SparkSession,
    folder: str,
    work: WorkSchema | None = None,
    *,
    table: str = "fhir_documents",
) -> DataFrame:
    """Overwrite a table from a folder of JSON Lines files, and return one row per input line.

    Documents are stored as VARIANT, with serial keys that start at 1, ordered by file name and line number. Lines
    that are not exactly one JSON object, including blank lines, are written unchanged to ``<table>_rejected_lines``.
    """
    work = work or WorkSchema.temporary(spark)
    lines = read_lines(spark, folder, line_end="\n").withColumn(
        "line_no", col("line_no").cast("bigint")
    )
    line_key = ["file_name", "line_no"]
    is_valid = col("is_good")
    parsed = parse_documents(lines, col("line_text"), exact_numbers=True)
    parsed = parsed.withColumn("is_good", isnotnull("document"))
    payload_columns = col("document").alias("data"), when(
        ~is_valid, col("line_text")
    ).alias("rejected_text")
    with materialized(
        parsed.select("line_id", *line_key, is_valid, *payload_columns)
    ) as validated:
        rejected = work.report(
            f"{table}_rejected_lines",
            validated.filter(~is_valid).select(*line_key, "rejected_text"),
        )
        keys = with_position(
            validated.filter(is_valid).select("line_id"), ["line_id"], "fhir_id"
        )
        keyed = lookup_join(validated, keys, ["line_id"], spread_by=["line_id"])
        stored = (
            work.table(table)
            .replace(keyed.select("fhir_id", *line_key, "data"), Layout(["fhir_id"]))
            .read()
        )
    data = col("data")
    loaded = stored.select(
        *line_key,
        "fhir_id",
        fhir.resource_id(data).alias("resource_id"),
        json_at(data).alias("data"),
    )
    return loaded.unionByName(rejected.read(), allowMissingColumns=True)


@job
def serial_keys_across_loads(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    cutoffs: Sequence[date] = (date(2020, 4, 1),),
) -> DataFrame:
    """Assign gapless serial keys to the documents, in batches split by arrival date.

    Each batch continues from the highest stored key, so existing keys never change.
    """
    work = work or WorkSchema.temporary(spark)
    table = work.table("fhir_register").drop()
    table.create("fhir_id bigint, file_id bigint, load_no int", Layout(["fhir_id"]))
    for load_no, batch in enumerate(
        split_by_date(read_files(spark, data_dir), "arrived_at", cutoffs), 1
    ):
        file_ids = materialize(
            filter_valid_documents(parse_files(batch)).select("file_id")
        )
        table.insert(
            table.with_serial_key(file_ids, ["file_id"]).withColumn(
                "load_no", lit(load_no)
            )
        )
    return table.read()


def upsert_versions(target: BufferedTable, documents: DataFrame) -> None:
    """Upsert the latest document for each ``resource_id`` if the id is new or the stored version is older.

    The comparison uses only ids and versions, and only the selected documents are written.
    """
    version_columns = ["resource_id", *VERSION_ORDER]
    sort_key = struct(*VERSION_ORDER)
    with intermediates(documents.sparkSession) as store:
        latest = store(
            get_latest_records(
                documents.select(*version_columns), ["resource_id"], VERSION_ORDER
            )
        )
        existing = target.read().select("resource_id", sort_key.alias("rival"))
        candidates = latest.join(
            existing.join(latest, "resource_id", "left_semi"), "resource_id", "left"
        )
        upsert_ids = store(
            candidates.filter(isnull("rival") | (sort_key > col("rival"))).select(
                "file_id"
            )
        )
        if not upsert_ids.isEmpty():
            upserts = lookup_join(
                documents, upsert_ids, ["file_id"], "left_semi", spread_by=["file_id"]
            )
            target.put(upserts.withColumn("deleted", lit(False)))


@job
def fhir_latest_version_upsert(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    cutoffs: Sequence[date] = (date(2020, 4, 15),),
) -> DataFrame:
    """Upsert the latest version of each resource into ``fhir_current``, in batches split by arrival date.

    Versions are compared numerically, so a late-arriving older version does not overwrite a newer one. Each batch
    writes only its upserts; the view ``fhir_current_merged`` exposes them before they are merged into the base table.
    """
    work = work or WorkSchema.temporary(spark)
    target = BufferedTable(work, "fhir_current")
    columns = ["resource_id", *VERSION_ORDER, "data"]
    resource_id = fhir.resource_id(col("document"))
    version = fhir.version(col("document"))
    validated = with_error_reason(
        parse_files(read_files(spark, data_dir)), when(resource_id.isNull(), "no_id")
    )
    resource_columns = (
        resource_id.alias("resource_id"),
        version.alias("version"),
        _compact_json(),
    )
    with materialized(
        validated.select(*FILE_ERROR_COLUMNS, "arrived_at", *resource_columns)
    ) as files:
        work.report("fhir_rejected_files", get_invalid_files(files))
        if not target.base.exists():
            target.reset(files.select(*columns).limit(0), Layout(["resource_id"]))
        for batch in split_by_date(
            files.filter(isnull("reason")), "arrived_at", cutoffs
        ):
            upsert_versions(target, batch.select(*columns))
    return target.read()


@job
def fhir_identifier_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's ``identifier`` field as JSON, distinguishing a missing field from JSON null."""
    identifier = value_at(col("document"), "$.identifier")
    return read_documents(spark, data_dir, exact_numbers=True).select(
        "file_id",
        json_at(identifier).alias("identifier"),
        json_type(identifier).alias("json_type"),
        array_size(elements_at(identifier)).alias("n_elements"),
    )


@job
def fhir_shred_identifiers(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Explode each document's identifier array, with every element's value and system as JSON and as text."""
    work = work or WorkSchema.temporary(spark)

    def extract_fields(element: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            *(
                json_at(element, f"$.{name}").alias(f"{name}_json")
                for name in ("value", "system")
            ),
            *(
                string_at(element, f"$.{name}").alias(f"{name}_text")
                for name in ("value", "system")
            ),
        )

    validated = with_error_reason(
        parse_files(read_files(spark, data_dir), exact_numbers=True),
        _identifier_error(),
    )
    elements = transform(elements_at(col("document"), "$.identifier"), extract_fields)
    extracted = materialize(
        validated.select(*FILE_ERROR_COLUMNS, elements.alias("elements"))
    )
    work.report("fhir_rejected_files", get_invalid_files(extracted))
    return extracted.select("file_id", inline("elements"))


@job
def fhir_flatten_patients(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    code_page: str = LEGACY_CODE_PAGE,
) -> DataFrame:
    """Flatten UTF-8 and legacy-encoded files into a typed demographics table.

    Uses the first official name, falling back to the first name listed. Fields of the wrong type and incomplete
    or invalid birth dates become null.
    """
    work = work or WorkSchema.temporary(spark)
    document, name = col("document"), col("name")
    validated = with_error_reason(
        parse_documents(
            read_files(spark, data_dir), _text_with_encoding_fallback(code_page)
        )
    )
    demographics = with_columns_evaluated_once(
        validated, {"name": fhir.preferred_name(document)}
    ).select(
        *FILE_ERROR_COLUMNS,
        fhir.resource_id(document).alias("resource_id"),
        string_at(document, "$.gender").alias("gender"),
        boolean_at(document, "$.active").alias("active"),
        fhir.birth_date(document).alias("birth_date"),
        string_at(name, "$.family").alias("family_name"),
        string_at(name, "$.given[0]").alias("given_name"),
    )
    with materialized(demographics) as extracted:
        work.report("fhir_rejected_files", get_invalid_files(extracted))
        patients = extracted.filter(col("reason").isNull()).drop("file_name", "reason")
        return work.table("fhir_demographics").replace(patients).read()


@job
def fhir_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the document schema: every JSON path, its types and its frequency."""
    return path_profile(read_documents(spark, data_dir), "json_text")


@job
def fhir_full_shred(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    code_page: str = LEGACY_CODE_PAGE,
) -> DataFrame:
    """Shred UTF-8 and legacy-encoded files into ``patient`` and one table per nested array; return column metadata.

    A child table's key is its parent's key plus the element's position. ``path`` is each column's source JSON path.
    """
    work = work or WorkSchema.temporary(spark)

    def write_and_describe(table: ShreddedTable) -> DataFrame:
        stored = work.table(table.name).replace(table.rows, Layout(table.key)).read()
        paths = lit([table.paths.get(name) for name in stored.columns]).cast(
            "array<string>"
        )
        return column_info(stored).select(
            lit(table.name).alias("table_name"),
            lit(table.parent).cast("string").alias("parent_table"),
            "*",
            col("column_name").isin(table.key).alias("in_key"),
            element_at(paths, col("position")).alias("path"),
        )

    files = read_files(spark, data_dir).withColumn(
        "text", _text_with_encoding_fallback(code_page)
    )
    validated = with_error_reason(
        parse_documents(files, col("text"), exact_numbers=True)
    )
    with materialized(
        validated.select(*FILE_ERROR_COLUMNS, "text", "document")
    ) as parsed:
        work.report("fhir_rejected_files", get_invalid_files(parsed))
        tables = shred(parsed.filter(isnull("reason")), "file_id", "text", "patient")
        return union_all(
            run_concurrently(
                spark, [partial(write_and_describe, table) for table in tables]
            )
        )
