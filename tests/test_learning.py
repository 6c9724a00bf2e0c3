"""Tests for model predictions: holdout accuracy, label leakage and edge-case inputs."""

from datetime import datetime, timedelta
from statistics import fmean

import pytest

from chartmill.plans.learning import learn_long_stay, learn_missing_weight
from tests.support import read_table_records, write_tables

CUTOFF = datetime(2015, 1, 1)


def is_long(row):
    admitted = row["admit_date"]
    discharged = row["discharge_date"]
    return (
        discharged - admitted > timedelta(hours=72)
        if admitted and discharged and discharged >= admitted
        else None
    )


def usable_weight(row):
    return (
        row["weight"]
        if row["weight"] is not None and 2 <= row["weight"] <= 400
        else None
    )


def is_training(row):
    return row["admit_date"] is not None and row["admit_date"] < CUTOFF


def is_held_out(row):
    return row["admit_date"] is not None and row["admit_date"] >= CUTOFF


@pytest.mark.parametrize(
    "job, report, label, power, ratio, altered",
    [
        (
            learn_long_stay,
            "long_stay_evaluation",
            is_long,
            2,
            0.75,
            {"discharge_date": datetime(2030, 1, 1)},
        ),
        (
            learn_missing_weight,
            "weight_evaluation",
            usable_weight,
            1,
            0.85,
            {"weight": 399.0},
        ),
    ],
    ids=["long_stay", "weight"],
)
def test_model_outperforms_mean_baseline_without_label_leakage(
    larger_sample, work, tmp_path, job, report, label, power, ratio, altered
):
    encounters = read_table_records(larger_sample.data_dir, "encounters")
    predictions = {row[0]: row[2] for row in larger_sample.run(job, work).collect()}
    labelled = [row for row in encounters if label(row) is not None]
    train_mean = fmean(map(label, filter(is_training, labelled)))
    held_out = list(filter(is_held_out, labelled))
    model_error = fmean(
        abs(predictions[row["encounter_id"]] - label(row)) ** power for row in held_out
    )
    baseline_error = fmean(abs(train_mean - label(row)) ** power for row in held_out)
    assert model_error <= ratio * baseline_error
    assert tuple(work.table(report).read().first()) == pytest.approx(
        (len(held_out), model_error, baseline_error)
    )

    altered_tables = {
        "patients": [
            row.values()
            for row in read_table_records(larger_sample.data_dir, "patients")
        ],
        "encounters": [
            (row if is_training(row) else row | altered).values() for row in encounters
        ],
    }
    rerun_df = job(larger_sample.spark, write_tables(tmp_path, altered_tables))
    assert {row[0]: row[2] for row in rerun_df.collect()} == pytest.approx(predictions)


@pytest.mark.parametrize("source", ["odd", "empty"])
def test_long_stay_model_scores_every_held_out_encounter(source, request):
    inputs = request.getfixturevalue(source)
    scores = sorted(inputs.run(learn_long_stay).collect())
    held_out = filter(is_held_out, read_table_records(inputs.data_dir, "encounters"))
    assert [row[:2] for row in scores] == sorted(
        (row["encounter_id"], is_long(row)) for row in held_out
    )
    assert all(0 <= row.p_long <= 1 for row in scores)


@pytest.mark.parametrize("source", ["odd", "empty"])
def test_every_encounter_has_valid_weight_after_imputation(source, request):
    inputs = request.getfixturevalue(source)
    weights = sorted(inputs.run(learn_missing_weight).collect())
    encounters = read_table_records(inputs.data_dir, "encounters")
    assert [row[:2] for row in weights] == sorted(
        (row["encounter_id"], usable_weight(row)) for row in encounters
    )
    for _, observed, predicted, imputed in weights:
        assert 2 <= predicted <= 400 and imputed == (observed or predicted)
