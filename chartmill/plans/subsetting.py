"""Referentially consistent subsets of the hospital schema."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from chartmill.functions.dates import DateRange
from chartmill.jobs import job
from chartmill.model import (
    ENCOUNTER_PATIENT_FK,
    FOREIGN_KEYS,
    HOSPITAL_TABLES,
    PRIMARY_KEYS,
)
from chartmill.operators.frames import union_with_label
from chartmill.operators.joins import join_parent, parents_with_children
from chartmill.operators.keys import ForeignKey, count_by_key
from chartmill.operators.subsets import build_referential_subset, sample_tier
from chartmill.plans.migration import PATIENT_KEY, store_keyed
from chartmill.session import run_concurrently
from chartmill.sources.landing import read_table, read_tables
from chartmill.warehouse import ConstraintViolation, WorkSchema

log = logging.getLogger(__name__)

FIRST_RECENT_YEAR = 2010


def filter_admitted_since(encounters: DataFrame, year: int) -> DataFrame:
    """Return the encounters admitted in or after the given year."""
    return encounters.filter(DateRange.since_year(year).covers("admit_date"))


def _store_recent(
    work: WorkSchema, data_dir: str, table_names: Sequence[str], since: int
) -> dict[str, DataFrame]:
    """Write the subset to ``recent_<name>`` tables and add each foreign key constraint that it satisfies."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return store_keyed(work, f"recent_{name}", df).read()

    def try_add_foreign_key(fk: ForeignKey) -> None:
        try:
            work.table(f"recent_{fk.child}").add_foreign_key(
                [fk.column], work.table(f"recent_{fk.parent}")
            )
        except ConstraintViolation as violation:
            log.warning("not declared: %s", violation)

    is_recent = DateRange.since_year(since).covers("admit_date")
    subset = build_referential_subset(
        read_tables(work.spark, data_dir, table_names),
        FOREIGN_KEYS,
        "encounters",
        is_recent,
        write_table,
    )
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.child in subset and fk.parent in subset
    ]
    run_concurrently(
        work.spark, [partial(try_add_foreign_key, fk) for fk in foreign_keys]
    )
    return subset


@job
def recent_encounters_subset(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    since: int = FIRST_RECENT_YEAR,
) -> DataFrame:
    """Write the recent encounters and their patients, and return the encounters with orphans flagged.

    An orphan references a patient missing from the patients table. Orphans are still written, but the foreign key
    constraint is then skipped. Encounters with a null admission date are excluded.
    """
    subset = _store_recent(
        work or WorkSchema.temporary(spark), data_dir, ["encounters", "patients"], since
    )
    encounters = subset["encounters"]
    patient_keys = subset["patients"].select("patient_id", lit(True).alias("listed"))
    is_orphan = col("patient_id").isNotNull() & col("listed").isNull()
    joined = join_parent(
        encounters, patient_keys, PATIENT_KEY, "left", spread_by=["encounter_id"]
    )
    return joined.select(*encounters.columns, is_orphan.alias("is_orphan"))


@job
def recent_patients_subset(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    since: int = FIRST_RECENT_YEAR,
) -> DataFrame:
    """Write only the patients who have a recent encounter."""
    work = work or WorkSchema.temporary(spark)
    recent_encounters = filter_admitted_since(
        read_table(spark, data_dir, "encounters"), since
    )
    patients = parents_with_children(
        read_table(spark, data_dir, "patients"), recent_encounters, PATIENT_KEY
    )
    return store_keyed(work, "recent_patients", patients).read()


@job
def schema_subset_all_tables(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    since: int = FIRST_RECENT_YEAR,
) -> DataFrame:
    """Write the recent encounters with their child and parent rows, and return the primary keys written.

    Diseases and medications are filtered to the selected encounters. Patients, providers and departments are
    included if a selected row references them, so the subset can be used in place of the full schema.
    """
    subset = _store_recent(
        work or WorkSchema.temporary(spark), data_dir, HOSPITAL_TABLES, since
    )
    keys_by_table = {
        name: df.select(col(PRIMARY_KEYS[name]).alias("row_key"))
        for name, df in subset.items()
    }
    return union_with_label(keys_by_table, "table_name")


@job
def sample_schema_tiers(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    seed: int = 0,
    tiers: Sequence[int] = (10, 100, 1000),
) -> DataFrame:
    """Write nested one-in-k samples of patients with all their encounters, and return each patient's tier.

    The tier is the largest k whose sample contains the patient, or 1 if none does. The samples serve as small
    test schemas.
    """
    work = work or WorkSchema.temporary(spark)
    patients, encounters = (
        read_table(spark, data_dir, name) for name in ("patients", "encounters")
    )
    tier = sample_tier("patient_id", tiers, seed)

    # Sampling depends only on the key, so encounters can be filtered before the single join that drops
    # orphans, and each smaller sample is just a filter on the previously written one.
    is_sampled = tier >= min(tiers)
    sampled_encounters = ENCOUNTER_PATIENT_FK.resolved(
        encounters.filter(is_sampled), patients.filter(is_sampled)
    )
    sample = {"patients": patients, "encounters": sampled_encounters}
    for k in sorted(tiers):
        writes = [
            partial(
                store_keyed, work, f"{name}_one_in_{k}", sample[name].filter(tier >= k)
            )
            for name in sample
        ]
        sample = {
            name: table.read()
            for name, table in zip(sample, run_concurrently(spark, writes), strict=True)
        }

    with_counts = patients.join(
        count_by_key(encounters, PATIENT_KEY), PATIENT_KEY, "left"
    )
    return with_counts.select(
        "patient_id",
        tier.alias("tier"),
        coalesce("n_rows", lit(0)).alias("n_encounters"),
    )
