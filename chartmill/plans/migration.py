"""Raw migration: copy tables into a work schema with their primary keys, and validate the results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs import job
from chartmill.model import HOSPITAL_TABLES
from chartmill.operators.changes import reconcile
from chartmill.operators.frames import union_with_label
from chartmill.operators.ordering import first_by_key
from chartmill.session import run_concurrently
from chartmill.sources.landing import fingerprint_inputs, read_table, table_path
from chartmill.warehouse import Layout, Table, WorkSchema, load_once

PATIENT_KEY = ["patient_id"]


def store_keyed(work: WorkSchema, name: str, rows: DataFrame) -> Table:
    """Overwrite a work table with ``rows``, using the first column as the primary key."""
    return work.table(name).replace(rows, Layout(rows.columns[:1]))


@job
def migrate_patient_keys(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Create a table whose only column is its primary key, then insert every patient id.

    A null or duplicate id fails the whole insert and leaves ``patient_keys`` empty.
    """
    work = work or WorkSchema.temporary(spark)
    target = (
        work.table("patient_keys")
        .drop()
        .create("patient_id bigint", Layout(PATIENT_KEY))
    )
    return target.insert(
        read_table(spark, data_dir, "patients").select("patient_id")
    ).read()


@job
def migrate_patients_from_query(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Create the patients table from a query (CTAS), then add the primary key.

    A null or duplicate id fails the job, leaving the rows written but the table without a primary key.
    """
    work = work or WorkSchema.temporary(spark)
    target = work.table("patients").replace(read_table(spark, data_dir, "patients"))
    return target.add_primary_key(PATIENT_KEY).read()


@job
def migrate_patients_by_clone(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Clone the patient table's schema and primary key, then insert the source rows.

    The clone enforces the inherited key, so inserting the same rows again is rejected.
    """
    work = work or WorkSchema.temporary(spark)
    source = work.table("source_patients").attach(
        table_path(data_dir, "patients"), PATIENT_KEY
    )
    return (
        work.table("patients").drop().create_like(source).insert(source.read()).read()
    )


@job
def migrate_schema(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    tables: Sequence[str] = HOSPITAL_TABLES,
) -> DataFrame:
    """Copy tables, each keyed by its first column, and reconcile every copy with its source.

    A table migrated by a previous run is not copied again, unless its source has changed.
    """
    work = work or WorkSchema.temporary(spark)

    def migrate_table(name: str) -> DataFrame:
        fingerprint = fingerprint_inputs(spark, data_dir, [name])
        source = read_table(spark, data_dir, name)
        target = load_once(
            work.table(name), fingerprint, partial(store_keyed, work, name, source)
        )
        return reconcile(source, target.read(), source.columns[0])

    reconciliations = run_concurrently(
        spark, [partial(migrate_table, name) for name in tables]
    )
    return union_with_label(
        dict(zip(tables, reconciliations, strict=True)), "table_name"
    )


@job
def schema_migration_with_restart(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    stop_after: int = 3,
) -> DataFrame:
    """Migrate the whole schema in two runs; the second resumes from the progress saved by the first."""
    work = work or WorkSchema.temporary(spark)
    migrate_schema(spark, data_dir, work, tables=HOSPITAL_TABLES[:stop_after])
    return migrate_schema(spark, data_dir, work)


@job
def preview_patients(
    spark: SparkSession, data_dir: str, *, table: str = "patients", n_rows: int = 5
) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows of a table without a full scan."""
    return read_table(spark, data_dir, table).limit(n_rows)


@job
def first_patients_by_key(
    spark: SparkSession, data_dir: str, *, limit: int = 100_000
) -> DataFrame:
    """Return the first ``limit`` patients in key order, with a zero-based index."""
    return first_by_key(read_table(spark, data_dir, "patients"), "patient_id", limit)
