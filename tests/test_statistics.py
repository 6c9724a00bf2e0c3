"""Test counts across schemas and the error bounds of approximate statistics and samples."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from chartmill import WorkSchema
from chartmill.model import ENCOUNTER_MEASURES, HOSPITAL_TABLES
from chartmill.operators import sketches
from chartmill.operators.profiling import column_statistics
from chartmill.operators.subsets import sample_tier
from chartmill.plans import statistics, subsetting
from tests.support import as_multiset, make_df, read_table_records


def test_distinct_id_counts_are_exact_across_bitmap_boundaries(spark):
    ids = [
        *range(-130, 130),
        0,
        63,
        63,
        64,
        -1,
        -64,
        -65,
        2**63 - 1,
        -(2**63),
        2**40,
        None,
        None,
    ]
    df = make_df(
        spark, "id bigint, count bigint", [(value, None) for value in ids]
    ).repartition(3)
    assert as_multiset(column_statistics(df)) == as_multiset(
        [
            (
                "id",
                len(ids),
                2,
                len(set(ids) - {None}),
                -(2.0**63),
                2.0**63,
                None,
                None,
            ),
            ("count", len(ids), len(ids), 0, None, None, None, None),
        ]
    )


def test_counts_and_statistics_span_catalog_schemas(spark, sample, work):
    work.table("patients").replace(spark.range(3))
    job_kwargs = {
        "schemas": [statistics.SOURCE, work.name],
        "tables": ["patients", "departments"],
    }
    row_counts = [
        len(read_table_records(sample.data_dir, name)) for name in job_kwargs["tables"]
    ]
    comparison_df = sample.run(statistics.compare_row_counts, **job_kwargs)
    assert as_multiset(comparison_df) == as_multiset(
        [("patients", row_counts[0], 3), ("departments", row_counts[1], None)]
    )
    assert ("patients", work.name, 3) in sample.run(
        statistics.count_rows, **job_kwargs
    ).collect()
    column_stats = sample.run(
        statistics.analyze_tables, **job_kwargs, inform_planner=True
    ).collect()
    assert (work.name, "patients", "id", 3, 0, 3, 0, 2, None, None) in column_stats
    assert ("max", "2") in spark.sql(
        f"DESCRIBE EXTENDED {work.name}.patients id"
    ).collect()


def test_distinct_estimates_are_within_five_percent(inputs):
    tables = {
        name: read_table_records(inputs.data_dir, name) for name in HOSPITAL_TABLES
    }
    estimates = inputs.run(statistics.approx_distinct_counts).collect()
    assert len(estimates) == 33
    for table, column, n_non_null, estimate in estimates:
        value_counts = as_multiset(
            row[column] for row in tables[table] if row[column] is not None
        )
        assert (
            n_non_null == value_counts.total()
            and min(1, n_non_null) <= estimate <= n_non_null
        )
        assert abs(estimate - len(value_counts)) <= max(2, 0.05 * len(value_counts))


def test_histogram_bounds_are_input_values_within_rank_tolerance(inputs):
    encounters = read_table_records(inputs.data_dir, "encounters")
    rows = sorted(inputs.run(statistics.approx_histogram_bounds).collect())
    for column in ENCOUNTER_MEASURES:
        values = sorted(
            row[column]
            for row in encounters
            if row[column] is not None and not math.isnan(row[column])
        )
        column_rows = [row for row in rows if row.column_name == column]
        assert [(row.bound_no, row.n_values) for row in column_rows] == [
            (i, len(values)) for i in range(101) if values
        ]
        bounds = [row.bound for row in column_rows]
        tolerance = 0.005 * len(values) + 1
        assert (
            bounds == sorted(bounds)
            and bounds[:1] + bounds[-1:] == values[:1] + values[-1:]
        )
        for bound_no, bound in enumerate(bounds):
            min_rank = bisect_left(values, bound) + 1
            max_rank = bisect_right(values, bound)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= bound_no * len(values) / 100
                <= max_rank + tolerance
            )


def test_common_values_include_all_frequent_and_no_rare_values(inputs):
    encounters = read_table_records(inputs.data_dir, "encounters")
    rows = inputs.run(statistics.approx_common_values).collect()
    columns = statistics.JOIN_AND_FILTER_COLUMNS
    n_rows = len(encounters)
    counts = Counter(
        (column, row[column])
        for row in encounters
        for column in columns
        if row[column] is not None
    )
    assert {value for value, count in counts.items() if count >= 0.01 * n_rows} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert (
            row.n_rows == n_rows
            and abs(row.est_rows - counts[row[:2]]) <= 0.005 * n_rows <= counts[row[:2]]
        )


def test_merging_many_full_sketches_stays_within_error_bounds(spark):
    n_rows = 3_000_000
    common_expr = "CASE WHEN id < 30000 THEN -1 WHEN id % 97 = 0 THEN -2 WHEN id % 201 = 0 THEN -3 ELSE id END AS common"
    df = spark.range(n_rows, numPartitions=48).selectExpr("id", common_expr)
    (distinct_stats,) = sketches.estimate_distinct_counts(df.select("id")).collect()
    assert abs(distinct_stats.est_distinct - n_rows) <= 0.02 * n_rows
    bounds = sketches.estimate_histogram_bounds(df, ["id"]).collect()
    assert all(
        abs(row.bound - row.bound_no * n_rows / 100) <= 0.005 * n_rows for row in bounds
    )
    estimated_counts = {
        row.value: row.est_rows
        for row in sketches.find_frequent_values(
            df, ["common"], 0.01, "bigint"
        ).collect()
    }
    assert (
        set(estimated_counts) == {-1, -2}
        and abs(estimated_counts[-1] - 30_000) <= 0.002 * n_rows
    )


def test_sample_tables_contain_exactly_the_sampled_patients_and_their_encounters(
    inputs,
):
    work = WorkSchema.temporary(inputs.spark)
    tier_rows = inputs.run(
        subsetting.sample_schema_tiers, work, tiers=(2, 10), seed=3
    ).collect()
    patients, encounters = (
        read_table_records(inputs.data_dir, name) for name in ("patients", "encounters")
    )
    encounter_counts = Counter(row["patient_id"] for row in encounters)
    assert as_multiset(row[::2] for row in tier_rows) == as_multiset(
        (row["patient_id"], encounter_counts[row["patient_id"]]) for row in patients
    )
    for k in (2, 10):
        sampled_ids = {row.patient_id for row in tier_rows if row.tier >= k}
        for name, source_rows in {
            "patients": patients,
            "encounters": encounters,
        }.items():
            expected = [
                tuple(row.values())
                for row in source_rows
                if row["patient_id"] in sampled_ids
            ]
            assert as_multiset(work.table(f"{name}_one_in_{k}").read()) == as_multiset(
                expected
            )


def test_sample_tiers_have_expected_sizes_and_depend_on_seed(spark):
    n_keys, tiers = 200_000, (10, 100, 1000)
    keys_df = spark.range(0, 1000 * n_keys, 1000)
    tier_counts_by_seed = [
        dict(keys_df.groupBy(sample_tier("id", tiers, seed)).count().collect())
        for seed in (0, 1)
    ]
    assert tier_counts_by_seed[0] != tier_counts_by_seed[1]
    for k in tiers:
        sample_size = sum(
            count for tier, count in tier_counts_by_seed[0].items() if tier >= k
        )
        assert abs(sample_size - n_keys / k) <= 4 * math.sqrt(n_keys / k) + 2
