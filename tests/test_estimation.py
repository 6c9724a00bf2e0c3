"""Check weighted shares and their standard errors against the textbook formulas."""

import math
from collections import defaultdict
from statistics import pvariance

import pytest

from chartmill.model import SURVEY_QUESTIONS
from chartmill.plans.household_survey import survey_weighted_shares
from tests.support import read_table_records


def code(value):
    is_valid = (
        value is not None and -(2**63) <= value < 2**63 and int(value) != -987987987
    )
    return int(value) if is_valid else None


def reference_estimate(strata, question, answer):
    def sum_weights(rows, predicate):
        return sum(row["v40"] for row in rows if predicate(code(row[question])))

    def compute_ratio_terms(rows):
        return sum_weights(rows, lambda response: response == answer), sum_weights(
            rows, lambda response: response is not None
        )

    cluster_totals = [
        [compute_ratio_terms(rows) for rows in clusters.values()]
        for clusters in strata.values()
    ]
    answer_weight, total_weight = (
        sum(pair[index] for pairs in cluster_totals for pair in pairs)
        for index in range(2)
    )
    residuals = [
        [(y - answer_weight / total_weight * x) / total_weight for y, x in pairs]
        for pairs in cluster_totals
        if len(pairs) > 1
    ]
    return answer_weight / total_weight, math.sqrt(
        sum(len(z) ** 2 / (len(z) - 1) * pvariance(z) for z in residuals)
    )


@pytest.mark.parametrize(
    "job, source",
    [(survey_weighted_shares, source) for source in ("sample", "odd", "empty")],
)
def test_weighted_shares_and_standard_errors_match_reference(
    job, source, job_results, request
):
    strata = defaultdict(lambda: defaultdict(list))
    counts = defaultdict(int)
    for row in read_table_records(
        request.getfixturevalue(source).data_dir, "survey_frame"
    ):
        if (
            None not in (code(row["v42"]), code(row["v43"]))
            and 5.397605346934028e-78 < (row["v40"] or 0) < math.inf
        ):
            strata[code(row["v43"])][code(row["v42"])].append(row)
            for question in SURVEY_QUESTIONS:
                counts[question, code(row[question])] += 1
    expected = {
        key: (n, *reference_estimate(strata, *key))
        for key, n in counts.items()
        if key[1] is not None
    }
    actual = {row[:2]: row[2:] for row in job_results(job, source)[1]}
    assert actual == {
        key: pytest.approx(values, rel=1e-9, abs=1e-12)
        for key, values in expected.items()
    }
