"""Primary and foreign key enforcement for the initial load of dirty tables and for subsequent writes."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)

from chartmill.functions.dates import DateRange
from chartmill.jobs import job
from chartmill.model import (
    ENCOUNTER_COLUMNS,
    ENCOUNTER_PATIENT_FK,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
)
from chartmill.operators.frames import union_all
from chartmill.operators.joins import join_parent, parents_with_children
from chartmill.operators.keys import ForeignKey, classify_inserts
from chartmill.plans.migration import PATIENT_KEY, store_keyed
from chartmill.plans.subsetting import FIRST_RECENT_YEAR
from chartmill.scratch import materialize, materialized
from chartmill.session import run_concurrently
from chartmill.sources.landing import read_tables
from chartmill.warehouse import ConstraintViolation, Layout, Table, WorkSchema

_VIOLATIONS_TYPE = (
    "array<struct<column_name: string, parent_key: bigint, reason: string>>"
)


def _with_fk_violations(
    work: WorkSchema,
    sources: Mapping[str, DataFrame],
    name: str,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Add a ``_faults`` array to the source rows, with one entry per reference to a parent row that was not loaded.

    Violations are computed on the distinct foreign key values, so the rows are joined only to the few invalid keys.
    """
    df, violation_cols = sources[name], []
    for i, fk in enumerate(foreign_keys):
        referenced_keys = sources[name].select(fk.column).dropna().distinct()
        missing_keys = referenced_keys.join(
            fk.parent_keys(work.table(fk.parent).read()), fk.column, "left_anti"
        )
        source_keys = fk.parent_keys(sources[fk.parent]).withColumn("_known", lit(True))
        reason = when(col("_known"), "quarantined_parent").otherwise("unknown_parent")
        violation = struct(lit(fk.column), col(fk.column).alias("key"), reason).alias(
            f"_fault_{i}"
        )
        violations = materialize(
            missing_keys.join(source_keys, fk.column, "left").select(
                fk.column, violation
            )
        )
        df = join_parent(
            df,
            violations,
            [fk.column],
            "left",
            spread_by=[fk.child_key],
            keys_like=sources[name],
        )
        violation_cols.append(f"_fault_{i}")
    return df.withColumn(
        "_faults", array_compact(array(*violation_cols).cast(_VIOLATIONS_TYPE))
    ).drop(*violation_cols)


def load_with_constraints(
    work: WorkSchema,
    sources: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Load the source tables with their primary ``keys`` and declare all ``foreign_keys``, which must be acyclic.

    Parent tables are loaded first. A row that references a missing parent is written in full, with its ``faults``,
    to ``<name>_quarantine``. Returns ``table_name``, ``row_key``, ``column_name``, ``parent_key`` and ``reason``
    for each foreign key violation.
    """

    def load_table(name: str) -> DataFrame:
        table_fks = [fk for fk in foreign_keys if fk.child == name]
        checked_df = _with_fk_violations(work, sources, name, table_fks)
        is_valid = size("_faults") == 0
        table = work.table(name).replace(
            checked_df.filter(is_valid).drop("_faults"), Layout([keys[name]])
        )
        for fk in table_fks:
            table.add_foreign_key([fk.column], work.table(fk.parent))
        orphans = checked_df.filter(~is_valid).withColumnRenamed("_faults", "faults")
        if table_fks:
            orphans = work.report(f"{name}_quarantine", orphans).read()
        return orphans.select(
            lit(name).alias("table_name"),
            col(keys[name]).alias("row_key"),
            inline("faults"),
        )

    sorter = TopologicalSorter(
        {
            name: {fk.parent for fk in foreign_keys if fk.child == name}
            for name in sources
        }
    )
    sorter.prepare()
    reports = []
    while ready_tables := sorter.get_ready():
        reports += run_concurrently(
            work.spark, [partial(load_table, name) for name in ready_tables]
        )
        sorter.done(*ready_tables)
    return union_all(reports)


@job
def schema_load_under_foreign_keys(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Migrate the hospital schema with all foreign keys declared and enforced, and return the violations.

    Orphan rows are quarantined with reason ``unknown_parent``, and all rows that depend on them with reason
    ``quarantined_parent``. Null foreign keys are allowed.
    """
    sources = read_tables(spark, data_dir, list(PRIMARY_KEYS))
    return load_with_constraints(
        work or WorkSchema.temporary(spark), sources, PRIMARY_KEYS, FOREIGN_KEYS
    )


@job
def writes_under_declared_keys(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    since: int = FIRST_RECENT_YEAR,
) -> DataFrame:
    """Run six writes on the patient and encounter tables, rejecting in full any that would violate a key constraint.

    In order: insert the orphaned encounters, insert the feed's new encounters, overwrite the encounter IDs with the
    patient IDs, purge patients without a recent encounter, purge non-recent encounters, and retry the patient purge.
    Returns one row per write with its target row count, violation counts and the resulting table row counts.
    """
    work = work or WorkSchema.temporary(spark)
    sources = read_tables(spark, data_dir, ["patients", "encounters", "encounter_feed"])
    patients = store_keyed(work, "patients", sources["patients"])
    encounters = store_keyed(
        work,
        "encounters",
        ENCOUNTER_PATIENT_FK.passing(sources["encounters"], patients.read()),
    )
    encounters.add_foreign_key(PATIENT_KEY, patients)
    outcomes, row_counts = [], {}

    def try_write(write_fn: Callable[[], object]) -> tuple[int, int]:
        try:
            write_fn()
            violations = 0, 0
        except ConstraintViolation as exc:
            violations = exc.n_key_violations, exc.n_orphans
        row_counts.update(
            {table: table.read().count() for table in (patients, encounters)}
        )
        return violations

    def record_outcome(n_rows: int, violations: tuple[int, int]) -> None:
        outcomes.append(
            (
                len(outcomes) + 1,
                n_rows,
                *violations,
                not any(violations),
                *row_counts.values(),
            )
        )

    def insert_encounters(df: DataFrame) -> None:
        with materialized(df) as batch_df:
            record_outcome(
                batch_df.count(), try_write(partial(encounters.insert, batch_df))
            )

    def purge_rows(table: Table, retain_fn: Callable[[DataFrame], DataFrame]) -> None:
        n_before = row_counts[table]
        violations = try_write(partial(table.rewrite, retain_fn))
        n_retained = (
            retain_fn(table.read()).count() if any(violations) else row_counts[table]
        )
        record_outcome(n_before - n_retained, violations)

    def filter_recent(df: DataFrame) -> DataFrame:
        return df.filter(DateRange.since_year(since).covers("admit_date"))

    insert_encounters(
        ENCOUNTER_PATIENT_FK.orphans(sources["encounters"], patients.read())
    )
    inserts = (
        sources["encounter_feed"]
        .filter(col("op") == "I")
        .dropDuplicates(["message_id"])
    )
    staged_df = materialize(inserts.select("message_id", *ENCOUNTER_COLUMNS))
    new_df = classify_inserts(
        staged_df, encounters.read(), ["encounter_id"], "message_id"
    ).filter("outcome = 'appended'")
    insert_encounters(
        ENCOUNTER_PATIENT_FK.passing(
            materialize(new_df.select(*ENCOUNTER_COLUMNS)), patients.read()
        )
    )
    overwrite_ids = partial(
        encounters.rewrite, lambda df: df.withColumn("encounter_id", col("patient_id"))
    )
    record_outcome(row_counts[encounters], try_write(overwrite_ids))
    # Recent encounters are never purged, so both patient purges can reuse the same IDs.
    recent_patient_ids = materialize(
        filter_recent(encounters.read()).select(*PATIENT_KEY).distinct()
    )
    filter_recent_patients = partial(
        parents_with_children, child=recent_patient_ids, on=PATIENT_KEY
    )
    purge_rows(patients, filter_recent_patients)
    purge_rows(encounters, filter_recent)
    purge_rows(patients, filter_recent_patients)

    report_cols = [
        "write_no",
        "n_rows",
        "n_key_violations",
        "n_orphans",
        "accepted",
        "n_patients",
        "n_encounters",
    ]
    report_df = spark.createDataFrame(
        pa.table(list(zip(*outcomes, strict=True)), report_cols)
    )
    return report_df.withColumn("write_no", col("write_no").cast("int"))
