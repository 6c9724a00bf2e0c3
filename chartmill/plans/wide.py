"""The denormalized patient-encounter wide table, unpartitioned or partitioned by admission date."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    date_add,
    format_string,
    lit,
    make_date,
    replace,
    sort_array,
)

from chartmill.functions.dates import split_timestamp
from chartmill.jobs import job
from chartmill.operators.joins import denormalize, join_parent
from chartmill.session import run_concurrently, scoped_settings, get_shuffle_parallelism
from chartmill.sources.landing import read_table, read_tables
from chartmill.warehouse import Layout, Partitioning, Table, WorkSchema

BY_YEAR = Partitioning.by_year("admit_date", "admit_year")
BY_DAY = Partitioning.by_day("admit_date", "admit_day")
# Including the IDs spreads skewed dates, and rows with a null date, across several tasks.
DATE_ORDER = ("admit_date", "patient_id", "encounter_id")

_SPLIT_PREFIXES = {"admit_date": "admit", "discharge_date": "discharge"}


def build_wide_rows(
    patients: DataFrame,
    encounters: DataFrame,
    *,
    keep_childless: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join patients to their encounters, splitting admission and discharge into date, time and timestamp columns."""
    joined = denormalize(
        patients,
        encounters,
        ["patient_id"],
        spread_by=["encounter_id"],
        keep_childless=keep_childless,
        keys_like=keys_like,
    )
    columns: list[Column | str] = []
    for name in joined.columns:
        columns += (
            split_timestamp(name, _SPLIT_PREFIXES[name])
            if name in _SPLIT_PREFIXES
            else [name]
        )
    return joined.select(*columns)


def wide_rows(
    spark: SparkSession, data_dir: str, *, keep_childless: bool = True
) -> DataFrame:
    """Build the wide rows from the source tables. By default, each patient without encounters gets one row."""
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    return build_wide_rows(patients, encounters, keep_childless=keep_childless)


def read_wide_sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``DATE_ORDER`` sort keys of every possible wide row without running the join."""
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    encounter_keys = encounters.withColumn(
        "admit_date", col("admit_date").cast("date")
    ).select(*DATE_ORDER)
    return encounter_keys.unionByName(
        patients.select("patient_id"), allowMissingColumns=True
    )


def filter_dated_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null admission date, which partitioning requires."""
    return rows.filter(col("admit_date").isNotNull())


def _store_dated(table: Table, rows: DataFrame, layout: Layout, data_dir: str) -> Table:
    sort_keys = (
        filter_dated_rows(read_wide_sort_keys(table.spark, data_dir))
        if layout.cluster_by
        else None
    )
    return table.replace(filter_dated_rows(rows), layout, dates_like=sort_keys)


def store_by_year(
    work: WorkSchema, data_dir: str, *, in_date_order: bool = False
) -> Table:
    """Overwrite ``wide_by_year`` with the wide rows that have an admission date, partitioned by admission year."""
    layout = Layout(
        partitioning=BY_YEAR, cluster_by=DATE_ORDER if in_date_order else ()
    )
    rows = wide_rows(work.spark, data_dir, keep_childless=False)
    return _store_dated(work.table("wide_by_year"), rows, layout, data_dir)


def _load_partitions(
    work: WorkSchema, data_dir: str, table_name: str, layout: Layout
) -> Table:
    """Write the partitioned wide table, routing rows with a null admission date to ``<table_name>_undated``."""
    rows = wide_rows(work.spark, data_dir)
    write_dated = partial(_store_dated, work.table(table_name), rows, layout, data_dir)
    write_undated = partial(
        work.table(f"{table_name}_undated").replace,
        rows.filter(col("admit_date").isNull()),
    )
    return run_concurrently(work.spark, [write_dated, write_undated])[0]


def _partition_name(period: Column) -> Column:
    return concat(
        lit("pat_enc_"), replace(period.cast("string"), lit("-"), lit("_"))
    ).alias("partition_name")


@job
def wide_table_build(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Denormalize patients and encounters and write them to one table that includes every patient.

    A patient without encounters gets one row with null encounter columns; encounters without a matching patient
    are dropped. Cohort queries can then filter one table instead of joining two.
    """
    work = work or WorkSchema.temporary(spark)
    return work.table("wide").replace(wide_rows(spark, data_dir)).read()


@job
def matched_patient_encounters(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Inner join patients and encounters, and create an empty ``wide_structure`` table with the result's schema."""
    work = work or WorkSchema.temporary(spark)
    matched = wide_rows(spark, data_dir, keep_childless=False)
    work.table("wide_structure").drop().create(matched.schema)
    return matched


@job
def yearly_partition_load(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Write the wide table partitioned by admission year, routing rows with a null date to a separate table.

    The table is created empty from the query's schema, then the populated partitions are added.
    """
    work = work or WorkSchema.temporary(spark)
    return _load_partitions(
        work, data_dir, "wide_by_year", Layout(partitioning=BY_YEAR)
    ).read(with_partition=True)


@job
def daily_partition_load(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Write the wide table partitioned by admission day, and return a partition manifest with counts.

    The rows are range-partitioned by date first; otherwise every task would write a file for every day.
    """
    work = work or WorkSchema.temporary(spark)
    table = _load_partitions(
        work,
        data_dir,
        "wide_by_day",
        Layout(partitioning=BY_DAY, cluster_by=DATE_ORDER),
    )
    day = col(BY_DAY.column)
    daily_counts = (
        table.read(with_partition=True)
        .groupBy(day)
        .agg(
            count("*").alias("n_rows"), count_distinct("patient_id").alias("n_patients")
        )
    )
    manifest = daily_counts.select(
        _partition_name(day),
        day.alias("from_date"),
        date_add(day, 1).alias("to_date"),
        "n_rows",
        "n_patients",
    )
    # Limit partition discovery parallelism, or Spark starts one task for each of the thousands of directories.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_parallelism(spark)
        )
    }
    with scoped_settings(spark, discovery_settings):
        return work.table("wide_by_day_manifest").replace(manifest).read()


@job
def year_partition_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, bounds and encounter count of each yearly partition that the encounters require.

    Each partition covers ``from_date`` (inclusive) to ``to_date`` (exclusive).
    """
    year = col(BY_YEAR.column)
    start = make_date(year, lit(1), lit(1))
    end = make_date(year + 1, lit(1), lit(1))
    yearly_counts = (
        filter_dated_rows(read_table(spark, data_dir, "encounters"))
        .groupBy(BY_YEAR.value().alias(BY_YEAR.column))
        .count()
    )
    return yearly_counts.select(
        year,
        _partition_name(year),
        start.alias("from_date"),
        end.alias("to_date"),
        format_string(
            "FROM ('%s') TO ('%s')", start.cast("string"), end.cast("string")
        ).alias("bounds"),
        col("count").alias("n_encounters"),
    )


@job
def encounter_star_table(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Denormalize the full schema and write it to a table with one row per encounter.

    Diseases and medications are aggregated per encounter before the join to avoid fan-out.
    """
    work = work or WorkSchema.temporary(spark)
    read = partial(read_table, spark, data_dir)
    diagnoses = (
        read("diseases")
        .groupBy("encounter_id")
        .agg(collect_set("disease_code").alias("codes"))
    )
    medication_totals = (
        read("medications")
        .groupBy("encounter_id")
        .agg(count("*").alias("n_given"), F.sum("dose_mg").alias("total_dose_mg"))
    )
    dimensions = {
        "department_id": read("departments").select("department_id", "department_name"),
        "provider_id": read("providers").select("provider_id", "provider_name"),
        "patient_id": read("patients").select("patient_id", "gender", "race"),
    }
    joined = encounters = read("encounters")
    for join_key, dimension in dimensions.items():
        joined = join_parent(
            joined,
            dimension,
            [join_key],
            "left",
            spread_by=["encounter_id"],
            keys_like=encounters,
        )
    joined = joined.join(diagnoses, "encounter_id", "left").join(
        medication_totals, "encounter_id", "left"
    )
    rows = joined.select(
        *(
            "encounter_id",
            "patient_id",
            "admit_date",
            "gender",
            "race",
            "department_name",
            "provider_name",
        ),
        sort_array(coalesce("codes", array())).alias("disease_codes"),
        coalesce("n_given", lit(0)).alias("n_medications"),
        "total_dose_mg",
    )
    return work.table("encounter_star").replace(rows).read()
