"""Test each job against its reference SQL query on sample, edge-case and empty tables."""

import pytest

from chartmill.plans import (
    cleanup,
    cleanup_sql,
    cohorts,
    cohorts_sql,
    exports,
    exports_sql,
    feed,
    feed_sql,
    fhir,
    fhir_sql,
    household_survey,
    household_survey_sql,
    identity,
    identity_sql,
    integrity,
    integrity_sql,
    migration,
    migration_sql,
    public_health,
    public_health_sql,
    statistics,
    statistics_sql,
    subsetting,
    subsetting_sql,
    wide,
    wide_sql,
)
from chartmill.streaming import deliveries, deliveries_sql, encounters, encounters_sql
from tests.support import as_multiset, run_sql

EXACT_MATCH_QUERIES = {
    migration.migrate_patient_keys: migration_sql.PATIENT_KEYS,
    migration.migrate_patients_from_query: migration_sql.ALL_PATIENTS,
    migration.migrate_patients_by_clone: migration_sql.ALL_PATIENTS,
    migration.schema_migration_with_restart: migration_sql.EXPECTED_RECONCILIATION,
    migration.first_patients_by_key: migration_sql.FIRST_PATIENTS,
    cleanup.fold_duplicate_patients: cleanup_sql.DUPLICATE_PATIENTS,
    cleanup.fold_duplicate_encounters: cleanup_sql.DUPLICATE_ENCOUNTERS,
    subsetting.recent_encounters_subset: subsetting_sql.RECENT_ENCOUNTERS,
    subsetting.recent_patients_subset: subsetting_sql.RECENT_PATIENTS,
    subsetting.schema_subset_all_tables: subsetting_sql.CLOSED_SUBSET_KEYS,
    wide.wide_table_build: wide_sql.WIDE_ROWS,
    wide.matched_patient_encounters: wide_sql.MATCHED_ROWS,
    wide.yearly_partition_load: wide_sql.ROWS_BY_YEAR,
    wide.daily_partition_load: wide_sql.DAILY_PARTITIONS,
    wide.year_partition_manifest: wide_sql.YEARLY_PARTITIONS,
    wide.encounter_star_table: wide_sql.ENCOUNTER_STAR,
    cohorts.cohort_males_2014: cohorts_sql.MALE_ADMISSIONS_2014,
    cohorts.cohort_from_date_ordered_table: cohorts_sql.MALE_ADMISSIONS_2014,
    cohorts.cohort_from_yearly_partitions: cohorts_sql.MALE_ADMISSIONS_2014,
    cohorts.read_date_range: cohorts_sql.WINTER_ADMISSIONS,
    cohorts.read_one_partition: cohorts_sql.ADMISSIONS_2014,
    cohorts.partition_share_2014: cohorts_sql.ADMISSION_RATIO_2014,
    cohorts.wide_rows_in_date_order: cohorts_sql.DATE_ROW_NUMBERS,
    cohorts.cohort_counts_by_year: cohorts_sql.COHORT_SIZES,
    cohorts.patient_encounter_summary: cohorts_sql.PATIENT_SUMMARIES,
    cohorts.readmissions_30_days: cohorts_sql.READMISSIONS,
    integrity.primary_key_violations: integrity_sql.FEED_KEY_VIOLATIONS,
    integrity.foreign_key_orphans: integrity_sql.ORPHANED_ENCOUNTERS,
    integrity.foreign_key_audit: integrity_sql.FOREIGN_KEY_SUMMARIES,
    integrity.encounter_quality_report: integrity_sql.QUALITY_BY_YEAR,
    statistics.analyze_tables: statistics_sql.COLUMN_STATISTICS,
    exports.export_patients_csv: exports_sql.EXPORTED_PATIENTS,
    exports.export_patients_tsv: exports_sql.EXPORTED_PATIENTS,
    exports.export_patient_columns_csv: exports_sql.PATIENT_DEMOGRAPHICS,
    exports.export_female_patients_tsv: exports_sql.FEMALE_PATIENTS,
    exports.wide_table_csv_by_year: exports_sql.RECENT_ROWS_BY_YEAR,
    feed.append_batch_verdicts: feed_sql.BATCH_VALIDATION_RESULTS,
    feed.feed_reconciliation: feed_sql.MERGE_PREVIEW,
    feed.keyed_append_with_quarantine: feed_sql.INSERT_OUTCOMES,
    feed.update_encounters_from_feed: feed_sql.UPDATED_ENCOUNTERS,
    feed.encounter_feed_merge: feed_sql.MERGED_ENCOUNTERS,
    feed.yearly_partition_refresh: feed_sql.REFRESHED_ROWS_BY_YEAR,
    public_health.county_csv_load: public_health_sql.CLEAN_COUNTY_RECORDS,
    public_health.surveillance_tsv_load: public_health_sql.CLEAN_SURVEILLANCE_RECORDS,
    public_health.county_csv_inferred_load: public_health_sql.INFERRED_COUNTY_RECORDS,
    public_health.surveillance_tsv_inferred_load: public_health_sql.INFERRED_SURVEILLANCE_RECORDS,
    public_health.inferred_types_by_file: public_health_sql.TYPES_BY_FILE,
    public_health.delimited_quarantine: public_health_sql.BAD_RECORDS,
    public_health.county_revision_upsert: public_health_sql.CURRENT_COUNTY_RECORDS,
    public_health.county_new_cases: public_health_sql.NEW_CASES,
    public_health.county_report_gaps: public_health_sql.REPORT_GAPS,
    public_health.weekly_cases_and_surveillance: public_health_sql.WEEKLY_OVERVIEW,
    household_survey.survey_frame_repair: household_survey_sql.REPAIRED_FRAME,
    household_survey.survey_frame_info: household_survey_sql.COLUMNS_BEFORE_AND_AFTER,
    household_survey.survey_repair_audit: household_survey_sql.REPAIR_AUDIT,
    household_survey.survey_fill_and_restore: household_survey_sql.RESTORED_FRAME,
    encounters.stream_yearly_partition_load: encounters_sql.STREAMED_ROWS_BY_YEAR,
    encounters.stream_feed_merge: encounters_sql.CURRENT_ENCOUNTERS,
    encounters.stream_feed_daily_counts: encounters_sql.DAILY_MESSAGE_COUNTS,
    deliveries.stream_surveillance_upsert: deliveries_sql.CURRENT_SURVEILLANCE_RECORDS,
}
# DuckDB accepts some malformed JSON, so for edge-case documents these jobs are checked in Python instead.
WELL_FORMED_JSON_QUERIES = {
    fhir.serial_keys_across_loads: fhir_sql.SERIAL_KEYS,
    fhir.fhir_shred_identifiers: fhir_sql.SHREDDED_IDENTIFIERS,
    identity.fhir_match_patients: identity_sql.REGISTER_MATCHES,
    identity.fhir_identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    identity.fhir_replacement_chains: identity_sql.REPLACEMENT_CHAINS,
    deliveries.stream_fhir_identifiers: deliveries_sql.IDENTIFIER_INDEX,
}
CASES = [
    *(
        (job, sql, source)
        for job, sql in EXACT_MATCH_QUERIES.items()
        for source in ("sample", "odd", "empty")
    ),
    *(
        (job, sql, source)
        for job, sql in WELL_FORMED_JSON_QUERIES.items()
        for source in ("sample", "empty")
    ),
]
# The last digits of these columns depend on floating-point summation order.
MEAN_COLUMNS = ("mean_cli", "mean_ili")


def normalize_result(columns, rows):
    def normalize_value(column, value):
        return (
            round(value, 10) if column in MEAN_COLUMNS and value is not None else value
        )

    return columns, as_multiset(
        [list(map(normalize_value, columns, row)) for row in rows]
    )


@pytest.mark.parametrize(
    "job, sql, source",
    CASES,
    ids=[f"{job.__name__}-{source}" for job, _, source in CASES],
)
def test_job_matches_sql_reference(job, sql, source, job_results, request):
    expected = run_sql(request.getfixturevalue(source).data_dir, sql)
    dtypes, rows = job_results(job, source)
    assert normalize_result([name for name, _ in dtypes], rows) == normalize_result(
        *expected
    )
