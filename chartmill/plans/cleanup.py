"""Migrations that deduplicate records while preserving referential integrity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartmill.jobs import job
from chartmill.model import FOREIGN_KEYS, PLACEHOLDER_MRN, PRIMARY_KEYS
from chartmill.operators.duplicates import find_duplicates, remap_foreign_key
from chartmill.operators.keys import count_by_key
from chartmill.plans.migration import store_keyed
from chartmill.session import run_concurrently
from chartmill.sources.landing import read_table
from chartmill.warehouse import WorkSchema


def _store_deduplicated(
    work: WorkSchema, data_dir: str, name: str, survivor_map_df: DataFrame
) -> DataFrame:
    """Write the deduplicated table and its child tables with remapped foreign keys, each as ``<table>_folded_<name>``.

    Returns one row per duplicate, with its survivor ID and the number of remapped rows in each child table.
    """
    key = PRIMARY_KEYS[name]
    summary_df = duplicates_df = work.report(
        f"duplicate_{name}", survivor_map_df
    ).read()
    output_tables = {
        name: read_table(work.spark, data_dir, name).join(
            duplicates_df, key, "left_anti"
        )
    }
    for fk in (fk for fk in FOREIGN_KEYS if fk.parent == name):
        child_df = read_table(work.spark, data_dir, fk.child)
        output_tables[fk.child] = remap_foreign_key(
            child_df, duplicates_df, fk.column, fk.child_key
        )
        child_counts_df = count_by_key(child_df, [fk.column]).toDF(key, f"n_{fk.child}")
        summary_df = summary_df.join(child_counts_df, key, "left").fillna(
            {f"n_{fk.child}": 0}
        )
    writes = [
        partial(store_keyed, work, f"{table}_folded_{name}", df)
        for table, df in output_tables.items()
    ]
    run_concurrently(work.spark, writes)
    return summary_df.withColumnRenamed("survivor", "survivor_id")


@job
def fold_duplicate_patients(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Deduplicate patients by medical record number (MRN), keeping the first record and remapping encounters to it."""
    valid_mrn_df = read_table(spark, data_dir, "patients").filter(
        ~col("mrn").isin("", PLACEHOLDER_MRN)
    )
    duplicates_df = find_duplicates(valid_mrn_df, "patient_id", ["mrn"])
    return _store_deduplicated(
        work or WorkSchema.temporary(spark), data_dir, "patients", duplicates_df
    )


@job
def fold_duplicate_encounters(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Deduplicate encounters, keeping the first record and remapping diseases and medications to it.

    Duplicates must match on every column except ``encounter_id`` and have a non-null patient and admission time.
    """
    encounters_df = read_table(spark, data_dir, "encounters").dropna(
        subset=["patient_id", "admit_date"]
    )
    duplicates_df = find_duplicates(
        encounters_df, "encounter_id", encounters_df.drop("encounter_id").columns
    )
    return _store_deduplicated(
        work or WorkSchema.temporary(spark), data_dir, "encounters", duplicates_df
    )
