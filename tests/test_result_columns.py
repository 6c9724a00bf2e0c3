"""Test each job's output schema. Column names and types must not depend on the data."""

from pathlib import Path

import pytest

from chartmill.jobs import all_jobs

LINES = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
COLUMNS = dict(line.split(": ") for line in LINES if not line.startswith("#"))


@pytest.mark.parametrize(
    "job, source",
    [pytest.param(all_jobs()[name], "empty", id=name) for name in COLUMNS],
)
def test_output_schema_matches_expected(job, source, job_results):
    dtypes, _ = job_results(job, source)
    assert ", ".join(map(" ".join, dtypes)) == COLUMNS[job.__name__]
