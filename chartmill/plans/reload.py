"""Entry point for a resumable full load of all sources into a work schema."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chartmill.jobs import job
from chartmill.operators.frames import union_with_label
from chartmill.operators.joins import parents_with_children
from chartmill.plans.fhir import fhir_load_and_update
from chartmill.plans.household_survey import survey_xport_repair_load
from chartmill.plans.migration import (
    PATIENT_KEY,
    migrate_patients_from_query,
    store_keyed,
)
from chartmill.plans.public_health import county_csv_load, surveillance_tsv_load
from chartmill.plans.subsetting import FIRST_RECENT_YEAR, filter_admitted_since
from chartmill.plans.wide import wide_table_build
from chartmill.session import run_concurrently
from chartmill.sources.landing import fingerprint_inputs, read_table
from chartmill.warehouse import WorkSchema, load_once


def _load_recent_encounters(
    spark: SparkSession, data_dir: str, work: WorkSchema
) -> None:
    recent_encounters = filter_admitted_since(
        read_table(spark, data_dir, "encounters"), FIRST_RECENT_YEAR
    )
    store_keyed(work, "recent_encounters", recent_encounters)


def _load_recent_patients(spark: SparkSession, data_dir: str, work: WorkSchema) -> None:
    patients = read_table(spark, data_dir, "patients")
    recent_encounters = work.table("recent_encounters").read()
    store_keyed(
        work,
        "recent_patients",
        parents_with_children(patients, recent_encounters, PATIENT_KEY),
    )


# Each stage maps target tables to their load job and input dependencies. Loads within a stage run
# concurrently, and may read tables written by earlier stages.
STAGES = (
    {
        "patients": (migrate_patients_from_query, ["patients"]),
        "recent_encounters": (_load_recent_encounters, ["encounters"]),
        "wide": (wide_table_build, ["patients", "encounters"]),
        "county": (county_csv_load, ["county_lines"]),
        "surveillance": (surveillance_tsv_load, ["surveillance_lines"]),
        "survey": (survey_xport_repair_load, ["survey_files"]),
        "fhir": (fhir_load_and_update, ["fhir_files"]),
    },
    {"recent_patients": (_load_recent_patients, ["patients", "encounters"])},
)
TARGETS = tuple(target for stage in STAGES for target in stage)


@job
def full_reload(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Run all migrations and file loads, and return the row count of each target table.

    A load completed by a previous run is skipped, unless its inputs have changed. Rejected files
    are listed in the ``*_rejected_files`` tables. Call ``work.drop()`` to remove the schema.
    """
    work = work or WorkSchema.temporary(spark)

    def load_target(name: str, load_fn: Callable, inputs: Sequence[str]) -> None:
        load_once(
            work.table(name),
            fingerprint_inputs(spark, data_dir, inputs),
            partial(load_fn, spark, data_dir, work),
        )

    for stage in STAGES:
        run_concurrently(
            spark,
            [
                partial(load_target, name, *stage[name])
                for name in stage
                if name in targets
            ],
        )
    return union_with_label(
        {
            name: work.table(name).read().agg(count("*").alias("n_rows"))
            for name in targets
        },
        "target",
    )


@job
def full_reload_with_restart(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    stop_after: int = 2
) -> DataFrame:
    """Perform the full reload in two runs; the second resumes from the progress saved by the first."""
    work = work or WorkSchema.temporary(spark)
    full_reload(spark, data_dir, work, targets=TARGETS[:stop_after])
    return full_reload(spark, data_dir, work)
