"""Weekly public-health files: county case totals as CSV, and illness surveillance as TSV.

Each input, ``county_lines`` and ``surveillance_lines``, is a directory of files with headers or a table of raw lines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    element_at,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from chartmill.jobs import job
from chartmill.model import COUNTY_FORMAT, SURVEILLANCE_FORMAT
from chartmill.operators.frames import (
    get_latest_records,
    split_by_date,
    union_with_label,
)
from chartmill.operators.keys import has_null
from chartmill.operators.profiling import column_info
from chartmill.scratch import materialize, materialized
from chartmill.session import run_concurrently
from chartmill.sources import delimited
from chartmill.sources.delimited import (
    RecordFormat,
    get_bad_records,
    get_valid_records,
    parse_records,
)
from chartmill.sources.landing import read_delivered_lines
from chartmill.warehouse import Layout, Partitioning, Table, WorkSchema

# Deduplication order: for each key, the record that sorts last is the current revision.
REVISION_ORDER = ["arrived_at", "line_id"]


@dataclass(frozen=True)
class WeeklyDataset:
    """A weekly dataset's name, record format and key columns. The first key column must be the date."""

    name: str
    record_format: RecordFormat
    key: Sequence[str]

    @property
    def source(self) -> str:
        """The name of the input that holds the raw lines."""
        return f"{self.name}_lines"

    @property
    def columns(self) -> list[str]:
        """The column names of the record format."""
        return list(self.record_format.columns)

    @property
    def keyed_layout(self) -> Layout:
        """A layout with the primary key and monthly partitions, so a weekly load rewrites only a partition or two."""
        return Layout(self.key, Partitioning.by_month(self.key[0], "month"))

    def read_lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all raw lines of the dataset."""
        return read_delivered_lines(spark, data_dir, self.source)

    def keyed_records(self, lines: DataFrame) -> DataFrame:
        """Parse lines into records, treating a null key column as an additional rejection ``reason``."""
        reason = coalesce("reason", when(has_null(self.key), "null_key"))
        return parse_records(lines, self.record_format).withColumn("reason", reason)

    def revisions(self, records: DataFrame) -> DataFrame:
        """Return the valid records from :meth:`keyed_records`, with their file name and ``REVISION_ORDER`` columns."""
        return get_valid_records(records).select(
            *self.columns, "file_name", *REVISION_ORDER
        )

    def current(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str]
    ) -> DataFrame:
        """Return the latest valid record for each key, with only the key and the requested columns."""
        records = self.keyed_records(self.read_lines(spark, data_dir))
        revisions = self.revisions(records).select(*self.key, *REVISION_ORDER, *columns)
        return get_latest_records(revisions, self.key, REVISION_ORDER).drop(
            *REVISION_ORDER
        )


COUNTY = WeeklyDataset("county", COUNTY_FORMAT, ("date", "state", "county"))
SURVEILLANCE = WeeklyDataset(
    "surveillance", SURVEILLANCE_FORMAT, ("week_end_date", "region")
)


def load_clean_files(work: WorkSchema, data_dir: str, dataset: WeeklyDataset) -> Table:
    """Overwrite the dataset's table from files with no bad records, and list the rest in ``<name>_rejected_files``."""
    records = parse_records(
        dataset.read_lines(work.spark, data_dir), dataset.record_format
    )
    rejected_files = work.report(
        f"{dataset.name}_rejected_files", delimited.summarize_bad_files(records)
    ).read()
    return work.table(dataset.name).replace(
        delimited.exclude_files(records, rejected_files).select(*dataset.columns)
    )


def _load_with_inferred_types(
    work: WorkSchema,
    data_dir: str,
    dataset: WeeklyDataset,
    output_types: Mapping[str, str],
    overrides: Mapping[str, str],
) -> DataFrame:
    """Load valid files with the expected header into ``<name>_inferred``, and return it cast to ``output_types``.

    String output columns are stored verbatim regardless of the inferred type, since a numeric type would not
    preserve ``001`` or ``2020.10``. Inferred types are recorded as ``type_name`` in ``<name>_inferred_columns``.
    The lines are parsed twice: once to select the files and infer the types, and once to load them.
    """
    lines = dataset.read_lines(work.spark, data_dir)
    with materialized(delimited.profile_lines(lines, dataset.record_format)) as profile:
        bad_files = delimited.summarize_bad_files(profile).drop("n_bad")
        header_mismatches = delimited.find_header_mismatches(
            profile, dataset.record_format.header
        )
        skipped_files = work.report(
            f"{dataset.name}_skipped_files", bad_files.unionByName(header_mismatches)
        ).read()
        inferred_types = delimited.infer_types_from_profile(
            delimited.exclude_files(profile, skipped_files), dataset.columns
        )
    inferred_format = RecordFormat(
        dataset.record_format.separator, inferred_types or dataset.record_format.columns
    ).with_types(overrides)

    string_overrides = {
        name: "string"
        for name, type_name in output_types.items()
        if type_name == "string"
    }
    records = parse_records(
        delimited.exclude_files(lines, skipped_files),
        inferred_format.with_types(string_overrides),
    )
    stored = (
        work.table(f"{dataset.name}_inferred")
        .replace(records.select(*inferred_format.columns))
        .read()
    )
    inferred_type_col = element_at(
        lit(list(inferred_format.columns.values())), col("position")
    )
    column_metadata = column_info(stored).withColumns(
        {"stored_type": col("type_name"), "type_name": inferred_type_col}
    )
    work.table(f"{dataset.name}_inferred_columns").replace(column_metadata)
    return stored.select(
        *(col(name).cast(type_name) for name, type_name in output_types.items())
    )


@job
def county_csv_load(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Load the county CSV files with an explicit schema. A file with any invalid value is rejected.

    The target table is ``county``, and ``county_rejected_files`` lists each rejected file's first bad line.
    """
    return load_clean_files(
        work or WorkSchema.temporary(spark), data_dir, COUNTY
    ).read()


@job
def surveillance_tsv_load(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Load the surveillance TSV files, which use month-first dates. A file with any invalid value is rejected.

    The target table is ``surveillance``, and ``surveillance_rejected_files`` lists each rejected file's first bad
    line.
    """
    return load_clean_files(
        work or WorkSchema.temporary(spark), data_dir, SURVEILLANCE
    ).read()


@job
def county_csv_inferred_load(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    text_columns: Sequence[str] = ("fips",),
) -> DataFrame:
    """Load the county files into a new table with an inferred schema, keeping ``text_columns`` as strings.

    Fails if the table already exists. The inferred types are listed in ``county_inferred_columns``.
    """
    work = work or WorkSchema.temporary(spark)
    work.table("county_inferred").require_absent()
    overrides = dict.fromkeys(text_columns, "string")
    return _load_with_inferred_types(
        work, data_dir, COUNTY, COUNTY_FORMAT.columns, overrides
    )


@job
def surveillance_tsv_inferred_load(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Load the surveillance files with an inferred schema, leaving their ambiguous dates as strings.

    The inferred types are listed in ``surveillance_inferred_columns``.
    """
    work = work or WorkSchema.temporary(spark)
    output_types = {**SURVEILLANCE_FORMAT.columns, "week_end_date": "string"}
    return _load_with_inferred_types(work, data_dir, SURVEILLANCE, output_types, {})


@job
def inferred_types_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's inferred column types, and where inference would drop leading zeros."""
    types_by_source = {
        dataset.source: delimited.infer_types_by_file(
            dataset.read_lines(spark, data_dir),
            dataset.record_format.separator,
            ("bigint", "double", "date"),
        )
        for dataset in (COUNTY, SURVEILLANCE)
    }
    return union_with_label(types_by_source, "source")


@job
def delimited_quarantine(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Store the valid records of both datasets, and return the quarantine table of bad records.

    Unlike the strict loads, this keeps the valid records of a file that also has bad ones.
    """
    work = work or WorkSchema.temporary(spark)
    writes, bad_records = [], {}
    for dataset in (COUNTY, SURVEILLANCE):
        records = parse_records(
            dataset.read_lines(spark, data_dir), dataset.record_format
        )
        valid_records = get_valid_records(records).select(
            *dataset.columns, "file_name", "line_no"
        )
        writes.append(
            partial(work.table(f"{dataset.name}_records").replace, valid_records)
        )
        bad_records[dataset.source] = get_bad_records(records)
    quarantine, *_ = run_concurrently(
        spark,
        [
            partial(
                work.report,
                "delimited_quarantine",
                union_with_label(bad_records, "source"),
            ),
            *writes,
        ],
    )
    return quarantine.read()


@job
def county_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    cutoffs: Sequence[date] = (date(2020, 4, 15),),
) -> DataFrame:
    """Upsert the latest revision of each report into ``county_current``, in batches split by arrival date.

    The record that arrived last is kept, regardless of batch order. Bad records and those with a null key
    column are quarantined in ``county_set_aside``.
    """
    work = work or WorkSchema.temporary(spark)
    records = COUNTY.keyed_records(COUNTY.read_lines(spark, data_dir))
    work.report("county_set_aside", get_bad_records(records))
    table = work.table("county_current")
    for batch in split_by_date(COUNTY.revisions(records), "arrived_at", cutoffs):
        table.upsert(batch, REVISION_ORDER, COUNTY.keyed_layout)
    return table.read().drop(*REVISION_ORDER)


@job
def county_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative totals into new cases per county and day, with a seven-day rolling sum.

    Revisions are deduplicated first, so a county's window holds only one row per reported day.
    """
    totals = COUNTY.current(spark, data_dir, ["cases"]).filter(col("cases").isNotNull())
    county_window = Window.partitionBy("state", "county").orderBy(unix_date("date"))
    changes = totals.withColumns(
        {
            "new_cases": col("cases").cast("bigint")
            - lag("cases", default=0).over(county_window),
            "gap_days": datediff("date", lag("date").over(county_window)),
        }
    )
    return changes.withColumn(
        "new_cases_7d", F.sum("new_cases").over(county_window.rangeBetween(-6, 0))
    )


@job
def county_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges with no case total for each county, after its first report.

    A gap is ``ongoing`` if it extends to the latest date reported by any county.
    """
    reported = materialize(
        COUNTY.current(spark, data_dir, ["cases"])
        .filter(col("cases").isNotNull())
        .drop("cases")
    )
    (max_epoch_day,) = reported.agg(F.max(unix_date("date"))).first()
    next_report_date = lead("date").over(
        Window.partitionBy("state", "county").orderBy("date")
    )
    last_missing = coalesce(
        date_sub(next_report_date, 1), date_from_unix_date(lit(max_epoch_day))
    )
    return reported.select(
        "state",
        "county",
        date_add("date", 1).alias("first_missing"),
        last_missing.alias("last_missing"),
        datediff(last_missing, "date").alias("n_days"),
        next_report_date.isNull().alias("ongoing"),
    ).filter(col("n_days") > 0)


@job
def weekly_cases_and_surveillance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each week's mean illness rates to the county case totals on the week's end date.

    Only the latest revisions are used. The means are unweighted, and missing totals are not forward-filled.
    """
    weekly_surveillance = (
        SURVEILLANCE.current(spark, data_dir, ["cli", "ili"])
        .groupBy("week_end_date")
        .agg(
            count("*").alias("n_regions"),
            avg("cli").alias("mean_cli"),
            avg("ili").alias("mean_ili"),
        )
    )
    daily_totals = (
        COUNTY.current(spark, data_dir, ["cases"])
        .groupBy(col("date").alias("week_end_date"))
        .agg(count("cases").alias("n_counties"), F.sum("cases").alias("total_cases"))
    )
    return weekly_surveillance.join(daily_totals, "week_end_date", "left").fillna(
        {"n_counties": 0}
    )
