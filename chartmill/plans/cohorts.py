"""Cohort queries and other analytics on patients and their encounters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    make_dt_interval,
    struct,
    try_divide,
    when,
)

from chartmill.functions.dates import DateRange
from chartmill.functions.numbers import is_missing, null_outside_range
from chartmill.jobs import job
from chartmill.model import ENCOUNTER_PATIENT_FK, PLAUSIBLE_AGES
from chartmill.operators.frames import union_all
from chartmill.operators.ordering import (
    find_next_event,
    sort_rows,
    with_position,
    with_reversed_position,
)
from chartmill.operators.profiling import share
from chartmill.plans.wide import (
    DATE_ORDER,
    filter_dated_rows,
    store_by_year,
    read_wide_sort_keys,
    wide_rows,
    build_wide_rows,
)
from chartmill.sources.landing import read_table, read_tables
from chartmill.warehouse import Layout, WorkSchema

COHORT_YEAR = 2014
COHORT_DATES = DateRange.year(COHORT_YEAR)
WINTER_DATES = DateRange(date(2013, 12, 1), date(2014, 1, 31))
# Each request is a (gender, date range) pair.
COHORT_REQUESTS = (
    ("M", COHORT_DATES),
    ("F", COHORT_DATES),
    ("M", WINTER_DATES),
    ("M", DateRange(date(2012, 2, 29), date(2012, 2, 29))),
    ("F", DateRange(date(2007, 1, 1), date(2008, 6, 30))),
)


def select_gender_cohort(wide_df: DataFrame, gender: str) -> DataFrame:
    """Return the wide rows with the given gender and a non-null age, sorted by admission date descending."""
    cohort_df = wide_df.filter((col("gender") == gender) & col("age").isNotNull())
    return sort_rows(cohort_df, ["admit_date", "encounter_id"], descending=True)


@job
def cohort_males_2014(
    spark: SparkSession,
    data_dir: str,
    *,
    gender: str = "M",
    dates: DateRange = COHORT_DATES,
) -> DataFrame:
    """Query the source tables for patients with the given gender and a non-null age, admitted within ``dates``.

    Returns one wide row per encounter, latest first. Gender must match exactly.
    """
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    return select_gender_cohort(
        build_wide_rows(patients, encounters.filter(dates.covers("admit_date"))), gender
    )


@job
def cohort_from_date_ordered_table(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    gender: str = "M",
    dates: DateRange = COHORT_DATES,
) -> DataFrame:
    """Write the wide table clustered by date to enable data skipping, then query the cohort from it."""
    work = work or WorkSchema.temporary(spark)
    wide_df = wide_rows(spark, data_dir)
    layout = Layout(cluster_by=DATE_ORDER)
    table = work.table("wide").replace(
        wide_df, layout, dates_like=read_wide_sort_keys(spark, data_dir)
    )
    return select_gender_cohort(table.read_dates("admit_date", dates), gender)


@job
def cohort_from_yearly_partitions(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    gender: str = "M",
    dates: DateRange = COHORT_DATES,
) -> DataFrame:
    """Write the wide table partitioned by year and sorted by date, then query the cohort with partition pruning."""
    table = store_by_year(
        work or WorkSchema.temporary(spark), data_dir, in_date_order=True
    )
    return select_gender_cohort(table.read_dates("admit_date", dates), gender)


@job
def cluster_stored_table(
    spark: SparkSession,
    work: WorkSchema,
    *,
    table: str = "wide",
    columns: Sequence[str] = DATE_ORDER,
) -> DataFrame:
    """Cluster an existing table so that range queries on the first clustering column scan few files.

    Additional columns split skewed values. The table keeps its name, columns and keys, and is left unchanged if
    the job is interrupted.
    """
    return work.table(table).cluster(columns).read()


@job
def cohort_from_stored_table(
    spark: SparkSession,
    work: WorkSchema,
    *,
    table: str = "wide",
    gender: str = "M",
    dates: DateRange = COHORT_DATES,
) -> DataFrame:
    """Query a cohort from an existing wide table, latest admission first.

    The job is read-only and prunes partitions and row groups outside the date range.
    """
    return select_gender_cohort(
        work.table(table).read_dates("admit_date", dates), gender
    )


@job
def recluster_and_serve_cohorts(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Write the wide table once, cluster it by date, and query several cohorts, each tagged with ``request_no``."""
    work = work or WorkSchema.temporary(spark)
    work.table("wide").replace(wide_rows(spark, data_dir))
    cluster_stored_table(spark, work)
    cohorts = (
        cohort_from_stored_table(spark, work, gender=gender, dates=dates)
        for gender, dates in COHORT_REQUESTS
    )
    return union_all(
        df.select(lit(request_no).alias("request_no"), "*")
        for request_no, df in enumerate(cohorts, 1)
    )


@job
def read_date_range(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    dates: DateRange = WINTER_DATES,
) -> DataFrame:
    """Write the wide table partitioned by year and read a date range, scanning only the overlapping partitions."""
    return store_by_year(work or WorkSchema.temporary(spark), data_dir).read_dates(
        "admit_date", dates
    )


@job
def read_one_partition(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    year: int = COHORT_YEAR,
) -> DataFrame:
    """Write the wide table partitioned by year and read a single partition as a standalone table."""
    return store_by_year(work or WorkSchema.temporary(spark), data_dir).read_partitions(
        [year]
    )


@job
def partition_share_2014(
    spark: SparkSession, data_dir: str, *, year: int = COHORT_YEAR
) -> DataFrame:
    """Compute one year's share of the rows in the partitioned wide table, in a single pass over two columns.

    Counts encounters that have an admission date and a matching patient. The counts come from the source tables,
    so the wide table does not need to exist.
    """
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    admissions = filter_dated_rows(encounters).select(
        "encounter_id", "patient_id", "admit_date"
    )
    return share(
        ENCOUNTER_PATIENT_FK.resolved(admissions, patients),
        DateRange.year(year).covers("admit_date"),
    )


@job
def wide_rows_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ascending and descending row numbers to all wide rows by admission date, treating null as the latest.

    Both ``oldest_first`` and ``newest_first`` break ties by patient ID, then by encounter ID.
    """
    keys_df = wide_rows(spark, data_dir).select(
        "patient_id", "encounter_id", "admit_date"
    )
    numbered_df = with_position(
        keys_df, list(map(asc_nulls_last, DATE_ORDER)), "oldest_first"
    )
    result_df = with_reversed_position(
        numbered_df, "admit_date", "oldest_first", "newest_first"
    )
    return result_df.select(*keys_df.columns, "oldest_first", "newest_first")


@job
def cohort_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort sizes at three grouping levels: by (year, gender, race), by year, and overall.

    Encounters are pre-aggregated to one row per patient and year, which reduces skew from high-volume patients.
    Counting those rows, or each patient's first row, then gives distinct patient counts without another shuffle.
    """
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    age = null_outside_range(col("age"), *PLAUSIBLE_AGES)
    patient_years = (
        filter_dated_rows(encounters)
        .filter(col("age").isNotNull())
        .groupBy("patient_id", F.year("admit_date").alias("admit_year"))
        .agg(
            count("*").alias("visits"),
            F.sum(age).alias("age_sum"),
            count(age).alias("ages"),
        )
        .withColumn(
            "is_first",
            col("admit_year")
            == F.min("admit_year").over(Window.partitionBy("patient_id")),
        )
        .join(patients, "patient_id")
    )
    group_cols = ["admit_year", "gender", "race"]
    level = (
        when(grouping("admit_year") == 1, "all")
        .when(grouping("gender") == 1, "year")
        .otherwise("detail")
    )
    totals_df = patient_years.groupingSets(
        [group_cols, ["admit_year"], []], *group_cols
    ).agg(
        level.alias("level"),
        when(level == "all", count_if("is_first"))
        .otherwise(count("*"))
        .alias("patients"),
        *(F.sum(name).alias(name) for name in ("visits", "age_sum", "ages")),
    )
    # Grouping sets return no rows for empty input, but the grand total row must always be present.
    zero_total_df = spark.sql("SELECT 'all' AS level, 0L AS visits, 0L AS patients")
    return (
        totals_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(
            F.sum("visits").alias("n_encounters"),
            F.sum("patients").alias("n_patients"),
            try_divide(F.sum("age_sum"), F.sum("ages")).alias("mean_age"),
        )
    )


@job
def patient_encounter_summary(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Write one row per patient with encounter and department counts, first and last admission, and latest weight.

    Encounters with a null admission date are counted but never selected as the first or last encounter.
    """
    work = work or WorkSchema.temporary(spark)
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    dated_encounter = when(
        col("admit_date").isNotNull(), struct("admit_date", "encounter_id", "weight")
    )
    encounter_stats = encounters.groupBy("patient_id").agg(
        count("*").alias("n_encounters"),
        count_distinct("department_id").alias("n_departments"),
        F.min("admit_date").alias("first_admit"),
        F.max(dated_encounter).alias("last"),
        F.max(when(~is_missing(col("weight")), dated_encounter)).alias("last_weighed"),
    )
    summary_df = patients.join(encounter_stats, "patient_id", "left").select(
        "patient_id",
        *(
            coalesce(count_col, lit(0)).alias(count_col)
            for count_col in ("n_encounters", "n_departments")
        ),
        "first_admit",
        col("last.admit_date").alias("last_admit"),
        col("last.encounter_id").alias("last_encounter_id"),
        col("last_weighed.weight").alias("last_weight"),
    )
    return work.table("patient_summary").replace(summary_df).read()


@job
def readmissions_30_days(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """For each completed encounter, find the same patient's next admission after discharge.

    Overlapping stays are skipped. The next admission is returned regardless of the gap, and ``readmitted``
    indicates whether it falls within ``days`` * 24 hours of discharge.
    """
    admitted_df = read_table(spark, data_dir, "encounters").dropna(
        subset=["patient_id", "admit_date"]
    )
    discharged_df = admitted_df.filter(col("discharge_date") >= col("admit_date"))
    next_admissions = find_next_event(
        discharged_df.withColumn("at", col("discharge_date")),
        admitted_df.withColumn("at", col("admit_date")),
        key="patient_id",
        time="at",
        identity="encounter_id",
    )
    is_within_window = col("next_at") <= col("at") + make_dt_interval(lit(days))
    return next_admissions.select(
        "encounter_id",
        "patient_id",
        "next_encounter_id",
        col("next_at").alias("next_admit"),
        coalesce(is_within_window, lit(False)).alias("readmitted"),
    )
