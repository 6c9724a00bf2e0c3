"""Tests for job behaviour beyond result values: persisted tables, restarts, row order, query plans and the CLI."""

import re
from collections.abc import Sequence
from datetime import date

import pytest

from chartmill import ConstraintViolation, Layout, Table, WorkSchema
from chartmill.cli import main, parse_option
from chartmill.functions.dates import DateRange
from chartmill.jobs import all_jobs
from chartmill.plans import (
    cleanup,
    cohorts,
    feed,
    feed_sql,
    history,
    integrity,
    migration,
    reload,
    subsetting,
    wide,
)
from chartmill.sources.landing import read_table
from chartmill.streaming.runner import TriggerConfig
from tests.odd_tables import ENCOUNTERS, PATIENTS
from tests.support import as_multiset, get_query_plan, run_sql, write_tables


@pytest.fixture
def odd_work(odd):
    return WorkSchema.temporary(odd.spark)


def test_migrated_clone_enforces_primary_key_and_can_be_rebuilt(odd, odd_work):
    migrated_df = odd.run(migration.migrate_patients_by_clone, odd_work)
    with pytest.raises(ConstraintViolation):
        odd_work.table("patients").insert(migrated_df)
    assert as_multiset(
        odd.run(migration.migrate_patients_by_clone, odd_work)
    ) == as_multiset(PATIENTS)


def test_patient_deduplication_remaps_encounters_and_preserves_other_data(
    odd, odd_work
):
    odd.run(cleanup.fold_duplicate_patients, odd_work)
    expected_df = odd.run(read_table, "encounters").replace(3, 2, "patient_id")
    assert as_multiset(
        odd_work.table("encounters_folded_patients").read()
    ) == as_multiset(expected_df)
    assert as_multiset(
        odd_work.table("patients_folded_patients").read()
    ) == as_multiset(row for row in PATIENTS if row[0] != 3)


def test_preview_returns_distinct_source_rows(odd):
    preview_rows = as_multiset(odd.run(migration.preview_patients))
    assert len(preview_rows) == 5 and preview_rows < as_multiset(PATIENTS)


def test_cohort_sorts_by_date_descending_and_pushes_down_filters(sample, capsys):
    cohort_df = sample.run(
        cohorts.cohort_males_2014,
        gender="F",
        dates=DateRange(date(2012, 6, 1), date(2013, 5, 31)),
    )
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", get_query_plan(cohort_df, capsys))
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(gender,F)",
            "LessThan(admit_date,2013-06-01",
            "IsNotNull(age)",
        )
    )
    admit_dates = [row.admit_date for row in cohort_df.collect()]
    assert admit_dates == sorted(admit_dates, reverse=True) and date(
        2012, 6, 1
    ) <= admit_dates[-1] < admit_dates[0] <= date(2013, 5, 31)


def test_date_ordered_table_files_have_non_overlapping_ranges(sample, work):
    sample.run(cohorts.cohort_from_date_ordered_table, work)
    stored_df = sample.spark.table(work.table("wide").full_name).filter(
        "admit_date IS NOT NULL"
    )
    file_order_df = stored_df.orderBy("_metadata.file_name", "_metadata.row_index")
    admit_dates = [
        admit_date for (admit_date,) in file_order_df.select("admit_date").collect()
    ]
    assert len(stored_df.inputFiles()) > 1 and admit_dates == sorted(admit_dates)


def test_undated_rows_are_written_to_separate_table(odd, odd_work):
    dated_df = odd.run(wide.yearly_partition_load, odd_work).drop("admit_year")
    undated_df = odd_work.table("wide_by_year_undated").read()
    assert undated_df.count() == 3
    assert as_multiset(dated_df) + as_multiset(undated_df) == as_multiset(
        odd.run(wide.wide_rows)
    )


def test_refresh_rewrites_only_changed_year_partitions(odd, odd_work):
    def get_data_files():
        return set(table.read().inputFiles())

    table = wide.store_by_year(odd_work, odd.data_dir)
    patients_df = odd.run(read_table, "patients")
    changes_df = feed.get_latest_changes(odd.run(read_table, "encounter_feed"))
    files_before = get_data_files()
    feed.refresh_wide_partitions(table, patients_df, changes_df)
    files_after = get_data_files()
    assert {
        re.search(r"admit_year=(\d+)", path)[1] for path in files_before & files_after
    } == {"1500", "2009", "2010", "2013"}
    assert "2011" not in table.partitions()
    feed.refresh_wide_partitions(table, patients_df, changes_df)
    assert get_data_files() == files_after
    feed.refresh_wide_partitions(
        table, patients_df, changes_df.filter("encounter_id = 9").fillna({"pulse": 61})
    )
    assert [row.pulse for row in table.read_partitions([2009]).collect()] == [61]
    assert all("admit_year=2009" in path for path in get_data_files() ^ files_after)


def test_range_partitioned_merge_limits_file_count_and_skips_unchanged_partitions(
    sample, work
):
    shuffled_df = sample.run(read_table, "encounters").repartition(8)
    table = work.table("encounters").replace(
        shuffled_df, Layout.in_key_ranges(shuffled_df, "encounter_id", 75)
    )
    files_before = set(table.read().inputFiles())
    assert len(files_before) < len(table.partitions()) + 8
    feed.merge_changes(
        table, feed.get_latest_changes(sample.run(read_table, "encounter_feed"))
    )
    assert as_multiset(table.read()) == as_multiset(
        run_sql(sample.data_dir, feed_sql.MERGED_ENCOUNTERS)[1]
    )
    assert files_before & set(table.read().inputFiles())


def test_append_routes_each_insert_to_target_or_quarantine(odd, odd_work):
    outcomes = odd.run(feed.keyed_append_with_quarantine, odd_work).collect()
    before = as_multiset(odd.run(read_table, "encounters"))
    after = as_multiset(odd_work.table("encounters").read())
    assert before < after and sorted(
        row[:2] for row in (after - before).elements()
    ) == [(500, 2), (501, 404)]
    quarantined_df = (
        odd_work.table("encounters_quarantine")
        .read()
        .select("message_id", "encounter_id", "outcome")
    )
    assert as_multiset(quarantined_df) == as_multiset(
        row for row in outcomes if row.outcome != "appended"
    )


@pytest.mark.parametrize(
    "encounters, holds",
    [(ENCOUNTERS[:18], True), (ENCOUNTERS, False)],
    ids=["intact", "orphans"],
)
def test_foreign_key_is_recorded_only_without_orphans(
    spark, work, tmp_path, encounters, holds
):
    data_dir = write_tables(tmp_path, {"patients": PATIENTS, "encounters": encounters})
    subsetting.recent_encounters_subset(spark, data_dir, work)
    assert integrity.foreign_key_orphans(spark, data_dir, work).isEmpty() == holds
    for name in ("recent_encounters", "source_encounters"):
        assert ("foreign_key.patient_id" in work.table(name).properties()) == holds


def test_composite_primary_key_is_declared_when_valid(sample, work):
    key = ("line_no", "file_name")
    assert sample.run(
        integrity.primary_key_violations, work, table="county_lines", key=key
    ).isEmpty()
    assert work.table("source_county_lines").layout().primary_key == key


def test_crashed_reload_resumes_with_empty_catalog(spark, odd, work, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", simulate_crash)
        reload.full_reload(spark, odd.data_dir, work)
    locations_before = {name: work.table(name).location() for name in reload.STAGES[0]}
    spark.sql(f"DROP SCHEMA {work.name} CASCADE")

    restarted_work = WorkSchema(spark, work.name, work.folder)
    assert dict(
        reload.full_reload_with_restart(spark, odd.data_dir, restarted_work).collect()
    ) == {
        "patients": 10,
        "recent_encounters": 43,
        "recent_patients": 8,
        "wide": 45,
        "county": 21,
        "surveillance": 7,
        "survey": 37,
        "fhir": 37,
    }
    assert [
        name
        for name, location in locations_before.items()
        if restarted_work.table(name).location() != location
    ] == ["fhir"]
    assert restarted_work.table("patients").layout().primary_key == ("patient_id",)


def test_migration_reruns_only_when_source_changes_or_files_are_missing(
    spark, work, tmp_path
):
    def migrate(schema):
        (row,) = migration.migrate_schema(
            spark, str(tmp_path), schema, tables=["patients"]
        ).collect()
        return row.target_rows, schema.table("patients").location()

    write_tables(tmp_path, {"patients": PATIENTS})
    assert migrate(work) == migrate(work)
    write_tables(tmp_path, {"patients": PATIENTS[:2]})
    assert migrate(work)[0] == 2
    work.drop()
    assert migrate(WorkSchema(spark, work.name, work.folder))[0] == 2


def test_reload_detects_modified_raw_file_with_same_size(spark, work, tmp_path):
    (tmp_path / "county_lines").mkdir()
    for cases in (10, 99):
        (tmp_path / "county_lines" / "a.csv").write_text(
            f"header\n2020-03-01,Ash,Oz,1,{cases},0\n"
        )
        reload.full_reload(spark, str(tmp_path), work, targets=["county"])
        assert work.table("county").read().first().cases == cases


def test_history_merge_is_idempotent_and_independent_of_batching(odd, odd_work):
    incremental_rows = as_multiset(
        odd.run(history.encounter_version_history, odd_work, cutoffs=[date(2016, 1, 4)])
    )
    table = odd_work.table("encounter_history")
    messages_df = odd.run(read_table, "encounter_feed")
    stored_rows = as_multiset(table.read())
    assert (
        as_multiset(history.merge_into_history(table, messages_df).read())
        == stored_rows
    )
    assert incremental_rows == as_multiset(
        odd.run(history.encounter_version_history, cutoffs=[])
    )


def test_cli_queries_cohort_from_stored_table_without_writing(sample, work, tmp_path):
    wide.store_by_year(work, sample.data_dir)
    table_args = [
        "--work-dir",
        work.folder,
        "--schema",
        work.name,
        "--option",
        "table=wide_by_year",
    ]
    main(["run", "cluster_stored_table", *table_args])
    for path in tmp_path.glob("*/wide_by_year/*/admit_year=2013/*.parquet"):
        path.write_bytes(b"damaged on purpose, so that reading it would fail")
    files_before = set(tmp_path.rglob("*"))
    main(["run", "cohort_from_stored_table", *table_args])
    cohort_df = cohorts.cohort_from_stored_table(
        sample.spark, work, table="wide_by_year"
    )
    assert cohort_df.collect() == sample.run(cohorts.cohort_males_2014).collect()
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    "text, annotation, value",
    [
        (
            "2013-12-01..2014-01-31",
            DateRange,
            DateRange(date(2013, 12, 1), date(2014, 1, 31)),
        ),
        ("2015-01-01..", DateRange, DateRange.since_year(2015)),
        ("2020-04-01,2020-05-01", Sequence[date], [date(2020, 4, 1), date(2020, 5, 1)]),
        ("true,false", Sequence[bool], [True, False]),
        ("1e-9", float, 1e-9),
        ("007", str | None, "007"),
        (
            '{"interval": "5 minutes"}',
            TriggerConfig,
            TriggerConfig(interval="5 minutes"),
        ),
    ],
)
def test_options_are_parsed_by_type_annotation(text, annotation, value):
    assert parse_option(text, annotation) == value


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    main(["describe", "readmissions_30_days"])
    assert "--option days=...  (default 30)" in capsys.readouterr().out


def test_cli_runs_job_with_options(sample, tmp_path):
    command = [
        "run",
        "read_date_range",
        "--data",
        sample.data_dir,
        "--work-dir",
        str(tmp_path),
        "--schema",
        "from_cli",
    ]
    main([*command, "--option", "dates=2012", "--output", str(tmp_path / "result")])
    assert {
        row.admit_date.year
        for row in sample.spark.read.parquet(str(tmp_path / "result")).collect()
    } == {2012}
    assert sample.spark.catalog.tableExists("from_cli.wide_by_year")
    with pytest.raises(SystemExit):
        main([*command, "--option", "colour=red"])
    for subcommand in ("unused", "drop"):
        main([subcommand, "--work-dir", str(tmp_path), "--schema", "from_cli"])
    assert not sample.spark.catalog.databaseExists("from_cli")
