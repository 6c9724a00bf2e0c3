"""Household survey jobs: load SAS transport (XPORT) files and repair columns that were decoded as doubles.

The input ``survey_files`` is a folder of transport files, or a table with one row per file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from chartmill.functions.numbers import SENTINEL, ZERO_THRESHOLD, truncate_to_bigint
from chartmill.jobs import job
from chartmill.model import SURVEY_COLUMNS, SURVEY_INTEGER_MASK, SURVEY_QUESTIONS
from chartmill.operators.estimation import estimate_weighted_shares
from chartmill.operators.profiling import column_info
from chartmill.operators.repair import NumericRepair, fill_missing, restore_missing
from chartmill.sources import xport
from chartmill.sources.files import scan_files
from chartmill.sources.landing import find_raw_folder, read_table
from chartmill.warehouse import WorkSchema

_VARIABLES = [xport.Variable(name) for name in SURVEY_COLUMNS]


def _read_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = find_raw_folder(spark, data_dir, "survey_files")
    return (
        scan_files(spark, folder)
        if folder
        else read_table(spark, data_dir, "survey_files")
    )


def _read_valid_files(work: WorkSchema, data_dir: str) -> DataFrame:
    """Read valid files using the column names in their headers. Report other files in ``survey_rejected_files``."""
    observations, rejected = xport.read_transport(
        _read_survey_files(work.spark, data_dir), _VARIABLES
    )
    work.report("survey_rejected_files", rejected)
    return observations


def _rename_by_position(observations: DataFrame) -> DataFrame:
    return observations.toDF("file_name", "obs_no", *SURVEY_COLUMNS)


@job
def survey_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the transport files without decoding them, and report each file's status and size.

    The status is ``sound``, ``broken`` or ``not_xport``. Row width and observation count are null unless the
    status is ``sound``.
    """
    is_valid = col("status") == "sound"
    return xport.validate_variables(
        xport.inspect_files(_read_survey_files(spark, data_dir)), _VARIABLES
    ).select(
        "file_name",
        "status",
        "n_bytes",
        when(is_valid, col("row_bytes")).cast("int").alias("row_bytes"),
        when(is_valid, col("n_obs")).alias("n_obs"),
    )


@job
def survey_xport_load(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Load all valid transport files into a new ``survey_raw`` table. Fails if the table already exists."""
    work = work or WorkSchema.temporary(spark)
    target = work.table("survey_raw").require_absent()
    return _rename_by_position(
        target.create_as(_read_valid_files(work, data_dir)).read()
    )


@job
def survey_xport_repair_load(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    integer_mask: Sequence[bool] = SURVEY_INTEGER_MASK,
) -> DataFrame:
    """Read valid transport files, repair their types and overwrite ``survey``; write metadata to ``survey_columns``."""
    work = work or WorkSchema.temporary(spark)
    observations = _read_valid_files(work, data_dir)
    repair = NumericRepair(
        observations.drop("file_name", "obs_no").columns, integer_mask
    )
    stored = work.table("survey").replace(repair.apply(observations)).read()
    work.table("survey_columns").replace(column_info(stored))
    return _rename_by_position(stored)


@job
def survey_frame_repair(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    integer_mask: Sequence[bool] = SURVEY_INTEGER_MASK,
    threshold: float = ZERO_THRESHOLD,
    artifacts_only: bool = False,
) -> DataFrame:
    """Repair an already decoded table: cast doubles back to integers and reset near-zero artifacts to zero.

    By default, negative and missing values in fractional columns are also set to 0; ``artifacts_only`` preserves
    them. Run :func:`survey_repair_audit` first to see how many values would be affected.
    """
    work = work or WorkSchema.temporary(spark)
    repair = NumericRepair(
        SURVEY_COLUMNS, integer_mask, threshold, artifacts_only=artifacts_only
    )
    return (
        work.table("survey_frame")
        .replace(repair.apply(read_table(spark, data_dir, "survey_frame")))
        .read()
    )


@job
def survey_frame_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's type and count of non-missing values, before and after the repair."""
    return NumericRepair(SURVEY_COLUMNS, SURVEY_INTEGER_MASK).describe(
        read_table(spark, data_dir, "survey_frame")
    )


@job
def survey_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that the repair would fix and those it would corrupt."""
    return NumericRepair(SURVEY_COLUMNS, SURVEY_INTEGER_MASK).audit(
        read_table(spark, data_dir, "survey_frame")
    )


@job
def survey_fill_and_restore(
    spark: SparkSession, data_dir: str, *, sentinel: float = SENTINEL
) -> DataFrame:
    """Fill missing values with a sentinel, as for a system without nulls, then convert the sentinel back to null.

    ``n_restored`` exceeds ``n_filled`` if a row already contained the sentinel; that value is lost in the round trip.
    """
    filled = fill_missing(
        read_table(spark, data_dir, "survey_frame"), SURVEY_COLUMNS, sentinel
    )
    return restore_missing(filled, SURVEY_COLUMNS, sentinel)


@job
def survey_weighted_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    questions: Sequence[str] = SURVEY_QUESTIONS,
    weight: str = "v40",
    cluster: str = "v42",
    stratum: str = "v43",
) -> DataFrame:
    """Estimate the weighted share of each answer to each question, with design-based standard errors.

    Codes are truncated to integers, and the sentinel is treated as missing. Respondents without a cluster, a stratum
    or a finite, positive weight are excluded.
    """

    def clean_code(name: str) -> Column:
        return nullif(truncate_to_bigint(col(name)), lit(SENTINEL))

    weighted = read_table(spark, data_dir, "survey_frame").filter(
        (col(weight) > ZERO_THRESHOLD) & (col(weight) < float("inf"))
    )
    design = (
        col(weight).alias("weight"),
        clean_code(cluster).alias("cluster"),
        clean_code(stratum).alias("stratum"),
    )
    respondents = weighted.select(
        *design, *(clean_code(name).alias(name) for name in questions)
    )
    return estimate_weighted_shares(
        respondents.dropna(subset=["cluster", "stratum"]), questions
    )
