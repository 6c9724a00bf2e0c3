"""Pre-migration checks for key constraints and data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from chartmill.jobs import job
from chartmill.model import (
    ENCOUNTER_PATIENT_FK,
    FOREIGN_KEYS,
    HOSPITAL_TABLES,
    PLAUSIBLE_AGES,
    PRIMARY_KEYS,
)
from chartmill.operators.frames import union_all
from chartmill.operators.keys import key_violations
from chartmill.operators.profiling import count_rule_matches
from chartmill.sources.landing import read_table, read_tables, table_path
from chartmill.warehouse import WorkSchema


@job
def primary_key_violations(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    table: str = "encounter_feed",
    key: Sequence[str] = ("encounter_id",),
) -> DataFrame:
    """Report values that violate a source table's proposed primary key; if there are none, add the constraint."""
    work = work or WorkSchema.temporary(spark)
    source_table = work.table(f"source_{table}").attach(table_path(data_dir, table))
    violations = work.report(
        f"{table}_key_violations", key_violations(source_table.read(), key)
    ).read()
    if violations.isEmpty():
        source_table.add_primary_key(key)
    return violations


@job
def foreign_key_orphans(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Report encounters that reference unknown patients; if there are none, add the foreign key constraint."""
    work = work or WorkSchema.temporary(spark)
    patients, encounters = (
        work.table(f"source_{name}").attach(
            table_path(data_dir, name), [PRIMARY_KEYS[name]]
        )
        for name in ("patients", "encounters")
    )
    admissions = encounters.read().select("encounter_id", "patient_id", "admit_date")
    orphans = work.report(
        "orphaned_encounters", ENCOUNTER_PATIENT_FK.orphans(admissions, patients.read())
    ).read()
    if orphans.isEmpty():
        encounters.add_foreign_key(["patient_id"], patients)
    return orphans


@job
def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key in the schema and return one summary row per key.

    A foreign key is valid if it has no orphans. Nulls and unreferenced parent rows are counted but are not violations.
    """
    tables = read_tables(spark, data_dir, HOSPITAL_TABLES)
    return union_all(
        fk.audit(tables[fk.child], tables[fk.parent]) for fk in FOREIGN_KEYS
    )


@job
def encounter_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values and duplicate encounters per admission year.

    Encounters without an admission date are grouped under a null year. Duplicates match on every column except the id.
    """
    rules = {
        "no_patient": col("patient_id").isNull(),
        "no_discharge": col("discharge_date").isNull(),
        "discharged_first": col("discharge_date") < col("admit_date"),
        "no_age": col("age").isNull(),
        "bad_age": ~col("age").between(*PLAUSIBLE_AGES),
        "swapped_pressure": col("bp_systolic") < col("bp_diastolic"),
    }
    encounters = read_table(spark, data_dir, "encounters").drop("encounter_id")
    return count_rule_matches(
        encounters,
        [year("admit_date").alias("admit_year")],
        rules,
        repeats="double_entries",
    )
