"""Streaming jobs that ingest delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from chartmill.functions import fhir
from chartmill.jobs import job
from chartmill.model import JSON_FILES_SCHEMA, LINES_SCHEMA
from chartmill.plans.fhir import (
    FILE_ERROR_COLUMNS,
    parse_files,
    get_invalid_files,
    with_error_reason,
)
from chartmill.plans.public_health import REVISION_ORDER, SURVEILLANCE
from chartmill.scratch import materialized
from chartmill.session import run_concurrently
from chartmill.sources.delimited import get_bad_records
from chartmill.streaming.runner import (
    AVAILABLE_NOW,
    BatchLog,
    TriggerConfig,
    StreamCheckpoint,
    RunningTotals,
    run,
)
from chartmill.warehouse import WorkSchema


@job
def stream_surveillance_upsert(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest revision for each region and week into ``surveillance_current``.

    Bad records and records with missing keys go to ``surveillance_quarantine``. The target table stores each
    record's arrival time, so the upsert is stateless and idempotent when a batch is replayed.
    """
    work = work or WorkSchema.temporary(spark)
    target = work.table("surveillance_current")
    quarantine = BatchLog(work.table("surveillance_quarantine"))
    stream = SURVEILLANCE.keyed_records(
        pace.read(spark, data_dir, SURVEILLANCE.source, LINES_SCHEMA)
    )

    def init_tables() -> None:
        quarantine.reset(get_bad_records(stream))
        target.drop().create(
            SURVEILLANCE.revisions(stream).schema, SURVEILLANCE.keyed_layout
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target.vacuum()
        writes = [
            lambda: quarantine.put(get_bad_records(batch), batch_id),
            lambda: target.upsert(
                SURVEILLANCE.revisions(batch), REVISION_ORDER, SURVEILLANCE.keyed_layout
            ),
        ]
        run_concurrently(spark, writes)

    checkpoint = StreamCheckpoint([target, quarantine.table], init_tables)
    run(
        spark,
        {"upsert": stream.writeStream.foreachBatch(checkpoint.saving(write_batch))},
        checkpoint.folder,
        pace,
    )
    return target.read().select(*SURVEILLANCE.columns)


def _identifier_subtotals(files: DataFrame) -> DataFrame:
    identifiers = files.select("arrived_at", inline("identifiers"))
    return identifiers.groupBy("system", "value").agg(
        count("*").alias("n_documents"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
    )


@job
def stream_fhir_identifiers(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``identifier_index`` with the document count and first and last arrival time of each identifier.

    Files that are not valid documents are quarantined in ``identifier_index_set_aside``.
    """
    work = work or WorkSchema.temporary(spark)
    aggregations = {"n_documents": F.sum, "first_arrived": F.min, "last_arrived": F.max}
    index = RunningTotals(
        work.table("identifier_index"), ["system", "value"], aggregations
    )
    quarantine = BatchLog(work.table("identifier_index_set_aside"))
    parsed = with_error_reason(
        parse_files(pace.read(spark, data_dir, "fhir_files", JSON_FILES_SCHEMA))
    )
    stream = parsed.select(
        *FILE_ERROR_COLUMNS,
        "arrived_at",
        fhir.identifiers(col("document")).alias("identifiers")
    )

    def init_tables() -> None:
        quarantine.reset(get_invalid_files(stream))
        index.reset(_identifier_subtotals(stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as files:
            writes = [
                lambda: quarantine.put(get_invalid_files(files), batch_id),
                lambda: index.put(_identifier_subtotals(files), batch_id),
            ]
            run_concurrently(spark, writes)

    checkpoint = StreamCheckpoint([index.table, quarantine.table], init_tables)
    run(
        spark,
        {"index": stream.writeStream.foreachBatch(checkpoint.saving(write_batch))},
        checkpoint.folder,
        pace,
    )
    compacted = index.settle()
    checkpoint.save()
    return compacted
