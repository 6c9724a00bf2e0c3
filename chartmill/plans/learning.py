"""Models for long-stay prediction and missing weight imputation.

Models are trained on the encounters before a cutoff year and evaluated on the later ones. Each is
persisted as tables in the work schema, and scoring loads the model from those tables only.
"""

import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    trim,
    upper,
    when,
)

from chartmill.functions.dates import DateRange
from chartmill.functions.numbers import null_outside_range
from chartmill.jobs import job
from chartmill.model import PLAUSIBLE_AGES
from chartmill.operators.frames import with_columns_evaluated_once
from chartmill.operators.joins import join_parent
from chartmill.operators.models import DECIMALS, LinearModel, linear_spline_features
from chartmill.scratch import materialize
from chartmill.sources.landing import read_tables
from chartmill.warehouse import Table, WorkSchema

log = logging.getLogger(__name__)

HOLDOUT_PERIOD = DateRange(date(2015, 1, 1))
LONG_STAY_HOURS = 72
VALID_WEIGHT_RANGE = (2.0, 400.0)
TYPICAL_WEIGHT = 70.0
# Shrink each patient's mean residual toward zero, as if this many extra observations had a residual of zero.
PATIENT_SHRINKAGE = 0.25


def _read_cleaned_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all encounters, setting implausible measurements to null and converting Fahrenheit to Celsius."""
    patients, encounters = read_tables(
        spark, data_dir, ["patients", "encounters"]
    ).values()
    demographics = patients.select(
        "patient_id", upper(trim("gender")).alias("sex"), "birth_date"
    )
    derived_age = datediff(col("admit_date").cast("date"), "birth_date") / 365.25
    temperature = col("temperature")
    measures = {
        "years": coalesce(
            null_outside_range(col("age"), *PLAUSIBLE_AGES),
            null_outside_range(floor(derived_age), *PLAUSIBLE_AGES),
        ),
        "celsius": coalesce(
            null_outside_range(temperature, 30, 45),
            null_outside_range((temperature - 32) / 1.8, 30, 45),
        ),
        "beats": null_outside_range(col("pulse"), 20, 250),
        "pressure": null_outside_range(
            greatest("bp_systolic", "bp_diastolic"), 50, 300
        ),
        "stature": null_outside_range(col("height"), 40, 250),
    }
    return with_columns_evaluated_once(
        join_parent(
            encounters, demographics, ["patient_id"], "left", spread_by=["encounter_id"]
        ),
        measures,
    )


def _filter_training_period(encounters: DataFrame, held_out: DateRange) -> DataFrame:
    return encounters.filter(~DateRange(held_out.first).covers("admit_date"))


def _join_effects(df: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    return join_parent(df, effects, [join_key], "left", spread_by=["encounter_id"])


def _is_long_stay() -> Column:
    admit_date = col("admit_date")
    discharge_date = col("discharge_date")
    return when(
        discharge_date >= admit_date,
        discharge_date > admit_date + make_dt_interval(hours=lit(LONG_STAY_HOURS)),
    )


def _stay_features() -> dict[str, Column]:
    return {
        "department_unknown": col("department_odds").isNull(),
        "department_odds": coalesce("department_odds", lit(0.0)),
        **linear_spline_features("years", col("years"), (0, 20, 65)),
        **linear_spline_features("celsius", col("celsius"), (37, 38)),
        **linear_spline_features("beats", col("beats"), (60, 100)),
    }


def train_long_stay(work: WorkSchema, train_df: DataFrame) -> None:
    """Store each department's log-odds of a long stay, and a logistic regression on those, age and vital signs."""
    log_odds = F.log((count_if("is_long") + 0.5) / (count_if(~col("is_long")) + 0.5))
    per_department = train_df.groupBy("department_id").agg(
        log_odds.alias("department_odds")
    )
    department_effects = (
        work.table("long_stay_departments").replace(per_department).read()
    )
    model = LinearModel.logistic(
        _join_effects(train_df, department_effects, "department_id"),
        _stay_features(),
        col("is_long"),
    )
    work.table("long_stay_model").replace(model.to_rows(work.spark))


def score_long_stay(work: WorkSchema, encounters: DataFrame) -> DataFrame:
    """Add ``p_long``, the probability of a long stay predicted by the stored model."""
    log_odds = LinearModel.from_rows(work.table("long_stay_model").read()).score(
        _stay_features()
    )
    with_effects = _join_effects(
        encounters, work.table("long_stay_departments").read(), "department_id"
    )
    return with_effects.withColumn("p_long", 1 / (1 + exp(-log_odds)))


def _weight_features() -> dict[str, Column]:
    return {
        "male": col("sex").eqNullSafe("M"),
        "female": col("sex").eqNullSafe("F"),
        **linear_spline_features("years", col("years"), (0, 2, 6, 12, 17, 20, 55)),
        **linear_spline_features("stature", col("stature"), (40, 150)),
        **linear_spline_features("pressure", col("pressure"), (50,)),
    }


def train_weight(work: WorkSchema, train_df: DataFrame) -> None:
    """Fit and store a linear regression of log weight, along with each patient's shrunken mean residual."""
    label = F.log("observed_weight")
    features = _weight_features()
    model = LinearModel.least_squares(
        train_df, features, label, prior=math.log(TYPICAL_WEIGHT)
    )
    patient_effect = F.round(
        F.sum(label - model.score(features)) / (count("*") + PATIENT_SHRINKAGE),
        DECIMALS,
    )
    work.table("weight_patients").replace(
        train_df.groupBy("patient_id").agg(patient_effect.alias("deviation"))
    )
    work.table("weight_model").replace(model.to_rows(work.spark))


def score_weight(work: WorkSchema, encounters: DataFrame) -> DataFrame:
    """Add ``predicted_weight`` from the stored model."""
    log_weight = LinearModel.from_rows(work.table("weight_model").read()).score(
        _weight_features()
    )
    prediction = exp(log_weight + coalesce("deviation", lit(0.0)))
    min_weight, max_weight = map(lit, VALID_WEIGHT_RANGE)
    with_effects = _join_effects(
        encounters, work.table("weight_patients").read(), "patient_id"
    )
    return with_effects.withColumn(
        "predicted_weight", least(greatest(prediction, min_weight), max_weight)
    )


def _store_evaluation(
    table: Table,
    scored: DataFrame,
    train_df: DataFrame,
    label_col: str,
    prediction_col: str,
    power: int,
) -> None:
    """Store and log the mean of ``abs(error) ** power`` for the model and for a training-mean baseline."""
    label = col(label_col).cast("double")
    (train_mean,) = train_df.agg(avg(label)).first()
    metrics = scored.agg(
        count(label).alias("n_labelled"),
        avg(F.abs(col(prediction_col) - label) ** power).alias("model_error"),
        avg(F.abs(lit(train_mean) - label) ** power).alias("baseline_error"),
    )
    log.info("%s: %s", table.name, table.replace(metrics).read().first().asDict())


@job
def learn_long_stay(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    held_out: DateRange = HOLDOUT_PERIOD
) -> DataFrame:
    """Train a classifier for stays longer than three days, and score the holdout set.

    ``long_stay_evaluation`` holds the holdout mean squared error of the model and the baseline.
    """
    work = work or WorkSchema.temporary(spark)
    encounters = _read_cleaned_encounters(spark, data_dir).withColumn(
        "is_long", _is_long_stay()
    )
    train_df = _filter_training_period(encounters, held_out).dropna(subset=["is_long"])
    train_df = materialize(
        train_df.select(
            "encounter_id", "department_id", "years", "celsius", "beats", "is_long"
        )
    )
    train_long_stay(work, train_df)
    scored = score_long_stay(work, encounters.filter(held_out.covers("admit_date")))
    scores = (
        work.table("long_stay_scores")
        .replace(scored.select("encounter_id", "is_long", "p_long"))
        .read()
    )
    _store_evaluation(
        work.table("long_stay_evaluation"),
        scores,
        train_df,
        "is_long",
        "p_long",
        power=2,
    )
    return scores


@job
def learn_missing_weight(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    held_out: DateRange = HOLDOUT_PERIOD
) -> DataFrame:
    """Impute missing and out-of-range weights with model predictions.

    ``weight_evaluation`` holds the holdout mean absolute error of the model and the baseline.
    """
    work = work or WorkSchema.temporary(spark)
    observed_weight = null_outside_range(col("weight"), *VALID_WEIGHT_RANGE)
    encounters = _read_cleaned_encounters(spark, data_dir).withColumn(
        "observed_weight", observed_weight
    )
    train_df = _filter_training_period(encounters, held_out).dropna(
        subset=["observed_weight"]
    )
    train_df = materialize(
        train_df.select(
            "patient_id", "sex", "years", "stature", "pressure", "observed_weight"
        )
    )
    train_weight(work, train_df)
    columns = ["encounter_id", "admit_date", "observed_weight", "predicted_weight"]
    scored = (
        work.table("weight_scores")
        .replace(score_weight(work, encounters).select(*columns))
        .read()
    )
    holdout_df = scored.filter(held_out.covers("admit_date"))
    _store_evaluation(
        work.table("weight_evaluation"),
        holdout_df,
        train_df,
        "observed_weight",
        "predicted_weight",
        power=1,
    )
    imputed_weight = coalesce("observed_weight", "predicted_weight").alias(
        "repaired_weight"
    )
    return scored.select(
        "encounter_id", "observed_weight", "predicted_weight", imputed_weight
    )
