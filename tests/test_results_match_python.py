"""Test jobs on edge-case data against plain Python reference implementations or hand-computed results."""

import math
from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta

import pytest

from chartmill.model import FOREIGN_KEYS, HOSPITAL_TABLES
from chartmill.plans import (
    cleanup,
    cohorts,
    constraints,
    dumps,
    exports,
    feed,
    history,
    household_survey,
    integrity,
    migration,
    public_health,
    subsetting,
    wide,
)
from tests.odd_tables import COUNTY_FILES, EDGE_CASE_TABLES, SURVEILLANCE_FILES
from tests.support import SCHEMAS, make_arrow_table, as_multiset


def load_rows(name):
    table = make_arrow_table(SCHEMAS[name], EDGE_CASE_TABLES[name])
    row_type = namedtuple(name, table.column_names)
    return [row_type(**row) for row in table.to_pylist()]


TABLES = {
    name: {row[0]: row for row in load_rows(name)}
    for name in (*HOSPITAL_TABLES, "encounter_feed", "survey_frame")
}
PATIENTS = TABLES["patients"]
ENCOUNTERS = TABLES["encounters"]
MESSAGES = sorted(
    TABLES["encounter_feed"].values(),
    key=lambda message: (message.changed_at, message.message_id),
)
VALID_MESSAGES = [
    message
    for message in MESSAGES
    if message.op in "IUD" and message.encounter_id is not None
]
MATCHED_ENCOUNTERS = [
    encounter for encounter in ENCOUNTERS.values() if encounter.patient_id in PATIENTS
]
DATED_ENCOUNTERS = [
    encounter for encounter in MATCHED_ENCOUNTERS if encounter.admit_date
]
RECENT_ENCOUNTERS = [
    encounter
    for encounter in ENCOUNTERS.values()
    if encounter.admit_date and encounter.admit_date.year >= 2010
]
SURVEY_COLUMNS = list(
    zip(*(row[1:] for row in TABLES["survey_frame"].values()), strict=True)
)
SENTINEL = -987987987
ARTIFACT = 5.397605346934028e-78

EXPECTED = {}


def register_expected(*jobs):
    def register(expected_fn):
        EXPECTED.update(dict.fromkeys(jobs, expected_fn))
        return expected_fn

    return register


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def widened(encounter):
    def split_timestamp(timestamp):
        return (
            (timestamp.date(), f"{timestamp:%H:%M:%S.%f}", timestamp)
            if timestamp
            else (None,) * 3
        )

    return (
        *PATIENTS[encounter[1]],
        encounter[0],
        *split_timestamp(encounter[2]),
        *split_timestamp(encounter[3]),
        *encounter[4:],
    )


def select_cohort(gender, start_date, end_date):
    in_range = (
        e
        for e in DATED_ENCOUNTERS
        if start_date <= e.admit_date.date().isoformat() <= end_date
    )
    return [
        widened(e)
        for e in in_range
        if PATIENTS[e.patient_id].gender == gender and e.age is not None
    ]


register_expected(migration.migrate_patients_from_query, exports.export_patients_tsv)(
    PATIENTS.values
)
register_expected(migration.migrate_patient_keys)(lambda: [(key,) for key in PATIENTS])
register_expected(migration.first_patients_by_key)(
    lambda: [(n, *PATIENTS[key]) for n, key in enumerate(sorted(PATIENTS))]
)
register_expected(exports.export_patient_columns_csv)(
    lambda: [patient[:3] for patient in PATIENTS.values()]
)
register_expected(exports.export_female_patients_tsv)(
    lambda: [PATIENTS[key] for key in (3, 8, 2**62 + 1)]
)
register_expected(subsetting.recent_patients_subset)(
    lambda: [PATIENTS[key] for key in (-9, *range(1, 8))]
)
register_expected(wide.matched_patient_encounters)(
    lambda: map(widened, MATCHED_ENCOUNTERS)
)
register_expected(cohorts.read_one_partition)(
    lambda: [widened(e) for e in DATED_ENCOUNTERS if e.admit_date.year == 2014]
)
register_expected(cohorts.cohort_from_yearly_partitions)(
    lambda: select_cohort("M", "2014-01-01", "2014-12-31")
)
register_expected(cohorts.partition_share_2014)(lambda: [(33, 42, 0, "78.57%")])


@register_expected(migration.schema_migration_with_restart)
def faithful_copies():
    return [
        (name, *[len(TABLES[name])] * 2, 0, 0, min(TABLES[name]), max(TABLES[name]))
        for name in HOSPITAL_TABLES
    ]


@register_expected(dumps.schema_dump_and_restore)
def restored_rows():
    columns = dict.fromkeys(
        column for name in dumps.DUMPED_TABLES for column in load_rows(name)[0]._fields
    )
    rows = ((name, row) for name in HOSPITAL_TABLES for row in load_rows(name))
    return [
        (name, row[0], *(getattr(row, column, None) for column in columns))
        for name, row in rows
    ]


@register_expected(subsetting.schema_subset_all_tables)
def closed_subset():
    subset_keys = {"encounters": {e.encounter_id for e in RECENT_ENCOUNTERS}}
    for name in ("diseases", "medications"):
        subset_keys[name] = {
            key
            for key, row in TABLES[name].items()
            if row.encounter_id in subset_keys["encounters"]
        }
    subset_keys["patients"] = {
        e.patient_id for e in RECENT_ENCOUNTERS
    } & PATIENTS.keys()
    subset_keys["providers"] = {e.provider_id for e in RECENT_ENCOUNTERS} & TABLES[
        "providers"
    ].keys()
    referencing_rows = [
        *RECENT_ENCOUNTERS,
        *(TABLES["providers"][key] for key in subset_keys["providers"]),
    ]
    subset_keys["departments"] = {
        row.department_id for row in referencing_rows
    } & TABLES["departments"].keys()
    return [(name, key) for name, keys in subset_keys.items() for key in keys]


@register_expected(wide.wide_table_build)
def wide_rows():
    unmatched_patient_ids = PATIENTS.keys() - {
        encounter.patient_id for encounter in MATCHED_ENCOUNTERS
    }
    return [
        *map(widened, MATCHED_ENCOUNTERS),
        *((*PATIENTS[key], *[None] * 16) for key in unmatched_patient_ids),
    ]


@register_expected(cohorts.wide_rows_in_date_order)
def date_positions():
    rows = [(row[0], row[6], row[7]) for row in wide_rows()]
    ascending, descending = (
        sorted(rows, key=lambda r, s=s: (s * (r[2] or date.max).toordinal(), r[:2]))
        for s in (1, -1)
    )
    return [(*row, ascending.index(row) + 1, descending.index(row) + 1) for row in rows]


@register_expected(cohorts.recluster_and_serve_cohorts)
def served_cohorts():
    requests = [
        ("M", "2014", "2015"),
        ("F", "2014", "2015"),
        ("M", "2013-12", "2014-02"),
    ]
    requests += [("M", "2012-02-29", "2012-02-29"), ("F", "2007", "2008-07")]
    return [
        (request_no, *row)
        for request_no, request in enumerate(requests, 1)
        for row in select_cohort(*request)
    ]


@register_expected(wide.daily_partition_load)
def daily_partitions():
    for day, rows in group_by(DATED_ENCOUNTERS, lambda e: e.admit_date.date()).items():
        name = f"pat_enc_{day}".replace("-", "_")
        yield name, day, day + timedelta(1), len(rows), len(
            {e.patient_id for e in rows}
        )


@register_expected(wide.year_partition_manifest)
def yearly_partitions():
    for year, n_rows in Counter(
        e.admit_date.year for e in ENCOUNTERS.values() if e.admit_date
    ).items():
        start = date(year, 1, 1)
        end = date(year + 1, 1, 1)
        yield year, f"pat_enc_{year}", start, end, f"FROM ('{start}') TO ('{end}')", n_rows


@register_expected(wide.encounter_star_table)
def star():
    for e in ENCOUNTERS.values():
        patient = PATIENTS.get(e.patient_id, [None] * 3)[1:3]
        names = (
            TABLES[t].get(key, [None] * 2)[1]
            for t, key in (("departments", e[4]), ("providers", e[5]))
        )
        codes = sorted(
            {row[2] for row in load_rows("diseases") if row[1] == e[0]} - {None}
        )
        doses = [row.dose_mg for row in load_rows("medications") if row[1] == e[0]]
        yield *e[:3], *patient, *names, codes, len(doses), sum(
            filter(None, doses)
        ) or None


@register_expected(cohorts.cohort_counts_by_year)
def cohort_sizes():
    grouping_sets = {
        "detail": lambda e: (e.admit_date.year, *PATIENTS[e.patient_id][1:3]),
        "year": lambda e: (e.admit_date.year, None, None),
        "all": lambda _: (None, None, None),
    }
    for level, key_fn in grouping_sets.items():
        for group_key, rows in group_by(
            (e for e in DATED_ENCOUNTERS if e.age is not None), key_fn
        ).items():
            ages = [e.age for e in rows if 0 <= e.age <= 120]
            yield level, *group_key, len(rows), len({e.patient_id for e in rows}), (
                sum(ages) / len(ages) if ages else None
            )


@register_expected(cohorts.patient_encounter_summary)
def patient_summaries():
    for patient_id in PATIENTS:
        encounters = [e for e in MATCHED_ENCOUNTERS if e.patient_id == patient_id]
        dated = sorted(
            (e for e in encounters if e.admit_date),
            key=lambda e: (e.admit_date, e.encounter_id),
        )
        admission_summary = (
            (dated[0].admit_date, dated[-1].admit_date, dated[-1].encounter_id)
            if dated
            else (None,) * 3
        )
        weights = [
            None,
            *(
                e.weight
                for e in dated
                if e.weight is not None and not math.isnan(e.weight)
            ),
        ]
        yield patient_id, len(encounters), len(
            {e.department_id for e in encounters} - {None}
        ), *admission_summary, weights[-1]


@register_expected(integrity.foreign_key_audit)
def key_audit():
    for fk in FOREIGN_KEYS:
        fk_values, parent_keys = [
            getattr(row, fk.column) for row in load_rows(fk.child)
        ], TABLES[fk.parent].keys()
        orphans = [
            key for key in fk_values if key is not None and key not in parent_keys
        ]
        counts = (
            len(fk_values),
            fk_values.count(None),
            len(orphans),
            len(set(orphans)),
            len(parent_keys - set(fk_values)),
        )
        yield fk.child, fk.column, fk.parent, *counts, not orphans


@register_expected(integrity.encounter_quality_report)
def quality():
    def is_less_than(a, b):
        return a is not None and b is not None and a < b

    for year, rows in group_by(
        ENCOUNTERS.values(), lambda e: e.admit_date and e.admit_date.year
    ).items():
        violations = [
            (
                e.patient_id is None,
                e.discharge_date is None,
                is_less_than(e.discharge_date, e.admit_date),
                e.age is None,
            )
            + (
                is_less_than(e.age, 0) or is_less_than(120, e.age),
                is_less_than(e.bp_systolic, e.bp_diastolic),
            )
            for e in rows
        ]
        yield year, len(rows), *map(sum, zip(*violations, strict=True)), len(
            rows
        ) - len(as_multiset(e[1:] for e in rows))


# Encounters 23 and 24 also match, but they have no patient or date, so they may be different visits.
register_expected(cleanup.fold_duplicate_encounters)(lambda: [(3, 2, 0, 0)])


@register_expected(constraints.schema_load_under_foreign_keys)
def failing_references():
    loaded_keys = {name: set(TABLES[name]) for name in HOSPITAL_TABLES}
    for fk in sorted(FOREIGN_KEYS, key=lambda fk: HOSPITAL_TABLES.index(fk.child)):
        for key, row in TABLES[fk.child].items():
            if (
                parent_key := getattr(row, fk.column)
            ) is not None and parent_key not in loaded_keys[fk.parent]:
                loaded_keys[fk.child].discard(key)
                reason = (
                    "quarantined_parent"
                    if parent_key in TABLES[fk.parent]
                    else "unknown_parent"
                )
                yield fk.child, key, fk.column, parent_key, reason


@register_expected(constraints.writes_under_declared_keys)
def attempted_writes():
    # Encounters 18 to 20 are orphans and 500 is new. Patients 5 to 8 and -9 have one encounter each, and
    # patient 8's is one of the six that are old or have no date.
    return [
        (1, 3, 0, 3, False, 10, 47),
        (2, 1, 0, 0, True, 10, 48),
        (3, 48, 43, 0, False, 10, 48),
        (4, 2, 0, 1, False, 10, 48),
        (5, 6, 0, 0, True, 10, 42),
        (6, 2, 0, 0, True, 8, 42),
    ]


@register_expected(feed.encounter_feed_merge)
def merged():
    return filter(
        None,
        (
            ENCOUNTERS
            | {m.encounter_id: m[5:] if m.op != "D" else None for m in VALID_MESSAGES}
        ).values(),
    )


@register_expected(feed.yearly_partition_refresh)
def refreshed():
    return [
        (*widened(row), row[2].year)
        for row in merged()
        if row[2] and row[1] in PATIENTS
    ]


@register_expected(feed.update_encounters_from_feed)
def updated():
    updates = {
        message.encounter_id: message for message in VALID_MESSAGES if message.op == "U"
    }
    for key, row in ENCOUNTERS.items():
        values = {
            name: getattr(updates.get(key, row), name) for name in feed.UPDATED_COLUMNS
        }
        yield *row._replace(**values), key in updates


@register_expected(feed.feed_reconciliation)
def merge_preview():
    for key, message in {
        message.encounter_id: message for message in VALID_MESSAGES
    }.items():
        if message.op == "D" or key not in ENCOUNTERS:
            yield key, (
                "added"
                if message.op != "D"
                else "removed" if key in ENCOUNTERS else "absent"
            ), None
        else:
            comparisons = zip(
                ENCOUNTERS[key]._fields, ENCOUNTERS[key], message[5:], strict=True
            )
            changed_columns = ",".join(
                sorted(
                    name
                    for name, old, new in comparisons
                    if as_multiset([old]) != as_multiset([new])
                )
            )
            yield key, (
                "changed" if changed_columns else "unchanged"
            ), changed_columns or None


@register_expected(feed.append_batch_verdicts)
def batch_verdicts():
    for batch_id, inserts in group_by(
        (m for m in MESSAGES if m.op == "I"), lambda m: m.batch_id
    ).items():
        keys = [message.encounter_id for message in inserts]
        n_duplicates = sum(key is not None and keys.count(key) > 1 for key in keys)
        violation_counts = (
            keys.count(None),
            sum(key in ENCOUNTERS for key in keys),
            n_duplicates,
        )
        yield batch_id, len(keys), *violation_counts, not any(violation_counts)


@register_expected(history.encounter_version_history)
def versions():
    events_by_key = defaultdict(
        list, {key: [(None, None, row)] for key, row in ENCOUNTERS.items()}
    )
    for m in VALID_MESSAGES:
        events_by_key[m.encounter_id].append(
            (m.message_id, m.changed_at, m.op != "D" and m[5:])
        )
    for key, events in events_by_key.items():
        end_times = [*(start_time for _, start_time, _ in events[1:]), None]
        version_rows = [
            (*event[:2], end_time, *event[2][1:])
            for event, end_time in zip(events, end_times, strict=True)
            if event[2]
        ]
        yield from (
            (key, version_no, *version)
            for version_no, version in enumerate(version_rows, 1)
        )


def is_missing(value):
    return value is None or math.isnan(value)


def repaired(position, value):
    if position in (40, 41, 46):
        return value if not is_missing(value) and value > ARTIFACT else 0
    return (
        None
        if is_missing(value) or not -(2**63) <= value < 2**63 or int(value) == SENTINEL
        else int(value)
    )


@register_expected(household_survey.survey_frame_repair)
def repaired_frame():
    return [
        (key, *map(repaired, range(1, 47), row[1:]))
        for key, row in TABLES["survey_frame"].items()
    ]


@register_expected(household_survey.survey_frame_info)
def frame_info():
    for position, values in enumerate(SURVEY_COLUMNS, 1):
        repaired_type = "double" if position in (40, 41, 46) else "bigint"
        column_stats = (
            sum(not is_missing(v) for v in values),
            repaired_type,
            sum(repaired(position, v) is not None for v in values),
        )
        yield f"v{position:02d}", position, len(values), "double", *column_stats


@register_expected(household_survey.survey_repair_audit)
def repair_audit():
    # Every column has the same 19 values. Five are negative, excluding the sentinel, and nine are not 64-bit integers.
    double_stats = ("double", 2, 1, 2, 5, 9)
    bigint_stats = ("bigint", 2, 1, 2, 9, 5)
    return [
        (f"v{n:02d}", *(double_stats if n in (40, 41, 46) else bigint_stats))
        for n in range(1, 47)
    ]


@register_expected(household_survey.survey_fill_and_restore)
def restored_frame():
    for key, row in TABLES["survey_frame"].items():
        values = [
            None if is_missing(value) or value == SENTINEL else value
            for value in row[1:]
        ]
        yield key, *values, sum(map(is_missing, row[1:])), values.count(None)


def march_2020_date(day):
    return date(2020, 3, 1) + timedelta(day - 1)


@register_expected(public_health.county_revision_upsert)
def current_county_records():
    edge_case_dates = date.min, date(202, 3, 1), date(1582, 10, 10), date.max
    return [
        (march_2020_date(0), "Ash", "Oz", "1", 1, 1, "early.csv"),
        (march_2020_date(1), "Ash", "Oz", None, 5, None, "revised.csv"),
        (march_2020_date(2), "Ash", "Oz", "01001", 9, None, "clean.csv"),
        (march_2020_date(7), "Ash", "Oz", "01001", 2**31 - 1, 0, "clean.csv"),
        (march_2020_date(8), "Ash", "Oz", "01001", -(2**31), 7, "clean.csv"),
        (march_2020_date(9), "Ash", "Oz", "01001", None, 1, "clean.csv"),
        (march_2020_date(14), "Ash", "Oz", "01001", 10, 1, "unclean.csv"),
        (march_2020_date(51), "Ash", "Oz", "01001", 12, 1, "clean.csv"),
        (march_2020_date(7), 'Elm, "Upper"', "Oz", "", 3, 0, "clean.csv"),
        (march_2020_date(7), "", "Øz ", None, 4, 0, "clean.csv"),
        (march_2020_date(7), "Ash ", "Oz", "1", None, 0, "revised.csv"),
        (
            march_2020_date(3),
            "Fir",
            "Oz",
            "9223372036854775808",
            1,
            1,
            "other header.csv",
        ),
        (march_2020_date(4), "Fir", "Oz", "2", 2, 2, "broken header.csv"),
        *((day, "Yew", "Oz", "1", None, 1, "odd years.csv") for day in edge_case_dates),
    ]


@register_expected(public_health.county_new_cases)
def new_cases():
    cumulative_rows = (row for row in current_county_records() if row[4] is not None)
    for (county, state), rows in group_by(
        cumulative_rows, lambda row: row[1:3]
    ).items():
        deltas, prev_day, prev_total = {}, None, 0
        for day, _, _, _, cases, *_ in rows:
            deltas[day] = cases - prev_total
            rolling_7d_sum = sum(
                delta
                for report_day, delta in deltas.items()
                if (day - report_day).days < 7
            )
            yield day, state, county, cases, deltas[day], prev_day and (
                day - prev_day
            ).days, rolling_7d_sum
            prev_day, prev_total = day, cases


@register_expected(public_health.county_report_gaps)
def report_gaps():
    gaps = [("Oz", "Ash", 3, 6), ("Oz", "Ash", 9, 13), ("Oz", "Ash", 15, 50)]
    gaps += [("Oz", 'Elm, "Upper"', 8, 51), ("Øz ", "", 8, 51), ("Oz", "Fir", 5, 51)]
    return [
        (
            *location,
            march_2020_date(start),
            march_2020_date(end),
            end - start + 1,
            end == 51,
        )
        for *location, start, end in gaps
    ]


@register_expected(public_health.surveillance_tsv_load)
def clean_surveillance_records():
    return [
        ("North", "2020-W10", march_2020_date(7), 1.5, 2),
        ('South\t "A"', "", march_2020_date(7), 0.25, -0.5),
        ("East,West", None, march_2020_date(14), None, 4),
        (None, "2020-W11", march_2020_date(14), 1, 1),
        ("North", "2020-W11", None, 1, 1),
        ("North", None, march_2020_date(7), None, 8),
        ("North", "W1", date(2021, 1, 2), 1, 1),
    ]


@register_expected(public_health.weekly_cases_and_surveillance)
def weekly_overview():
    return [
        (march_2020_date(7), 2, 0.25, 3.75, 3, 2**31 + 6),
        (march_2020_date(14), 1, None, 4, 1, 10),
        (march_2020_date(308), 1, 1, 1, 0, None),
    ]


@register_expected(public_health.delimited_quarantine)
def quarantine():
    for source, files, reasons in (
        (
            "county_lines",
            COUNTY_FILES,
            ["date", *["fields"] * 7, *["date"] * 6, *["number"] * 8],
        ),
        (
            "surveillance_lines",
            SURVEILLANCE_FILES,
            ["fields", *["date"] * 5, *["number"] * 8],
        ),
    ):
        (file_name, _), lines = list(files.items())[-1]
        yield from (
            (source, file_name, line_no, *bad_record)
            for line_no, bad_record in enumerate(
                zip(reasons, lines[2:], strict=True), 3
            )
        )


@pytest.mark.parametrize(
    "job, source", [pytest.param(job, "odd", id=job.__name__) for job in EXPECTED]
)
def test_job_matches_python_reference(job, source, job_results):
    assert as_multiset(job_results(job, source)[1]) == as_multiset(EXPECTED[job]())
