"""Tests for file exports and for ingesting directories of raw files."""

import csv
import json
import os
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from chartmill import TableExists, WorkSchema
from chartmill.plans import dumps, exports, fhir, public_health, public_health_sql
from chartmill.sources import delimited, documents
from chartmill.sources.exports import read_delimited
from chartmill.sources.files import read_lines
from tests.odd_tables import COUNTY_FILES, COUNTY_HEADER, PATIENTS, SURVEILLANCE_HEADER
from tests.support import as_multiset, make_df, get_query_plan, run_sql


def make_lines_df(spark, *files):
    rows = [
        (str(index), line_no, text)
        for index, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, "file_name string, line_no int, line_text string", rows)


def test_exported_files_are_standard_csv(odd, tmp_path):
    odd.run(exports.export_patients_csv, folder=str(tmp_path))
    rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as stream:
            header, *body = csv.reader(stream, quoting=csv.QUOTE_NOTNULL, strict=True)
        assert header == [
            "patient_id",
            "gender",
            "race",
            "birth_date",
            "mrn",
            "address",
        ]
        rows += body
    assert as_multiset(rows) == as_multiset(
        [None if value is None else str(value) for value in patient]
        for patient in PATIENTS
    )


SPECIAL_CHARACTERS = ',\t"\r\n\\ #N\0\ufeffé\x85'
EDGE_CASE_TEXTS = st.none() | st.text(SPECIAL_CHARACTERS, max_size=5)


@pytest.mark.parametrize("separator", [",", "\t"])
@settings(max_examples=6, deadline=None, database=None, phases=[Phase.generate])
@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXTS, st.none() | st.floats(), EDGE_CASE_TEXTS),
        min_size=60,
        max_size=60,
    )
)
def test_export_round_trips_arbitrary_values(spark, separator, rows):
    assert as_multiset(
        exports.export(
            make_df(spark, "a string, x double, b string", rows), None, separator
        )
    ) == as_multiset(rows)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_export_does_not_silently_drop_blank_rows(spark, separator):
    df = make_df(
        spark, "a string, b string", [(None,), (" ",), ("",), (None,), ("a",), (None,)]
    ).coalesce(1)
    for exportable_df in (df, df.select("a").dropna()):
        assert as_multiset(
            exports.export(exportable_df, None, separator)
        ) == as_multiset(exportable_df)
    with pytest.raises(Exception, match="only field of its line"):
        exports.export(df.select("a"), None, separator)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_export_round_trips_special_character_combinations(spark, separator):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    rows = list(zip(texts, reversed(texts), strict=True))
    assert as_multiset(
        exports.export(make_df(spark, "a string, b string", rows), None, separator)
    ) == as_multiset(rows)


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    def read_output_lines():
        return sorted(
            line
            for path in output_dir.rglob("*.csv")
            for line in path.read_text().splitlines()
        )

    output_dir = tmp_path / "export"
    exports.export(
        spark.range(5).selectExpr("id", "'private' AS note"), str(output_dir), ","
    )
    exports.export(spark.range(2).coalesce(1), str(output_dir), ",")
    assert read_output_lines() == ["0", "1", "id"]
    with pytest.raises(Exception, match="interrupted"):
        exports.export(
            spark.range(9).filter("if(id > 7, raise_error('interrupted'), true)"),
            str(output_dir),
            ",",
        )
    assert read_output_lines() == ["0", "1", "id"]

    (output_dir / "theirs.csv").write_text("theirs")
    with pytest.raises(FileExistsError, match="theirs.csv"):
        exports.export(spark.range(3), str(output_dir), ",")
    assert read_output_lines() == ["0", "1", "id", "theirs"]


def test_load_validates_declared_types_and_rejects_files_with_bad_records(
    spark, work, tmp_path
):
    valid_csv = '1,"a\r\n""b"",\n\nc",2020-03-08 02:30:00.000001,t,1.50,NaN\r\n2,"",,false,,-Infinity\n'
    invalid_by_reason = {
        "fields": ['3,"open,,,,\n4,x,,,,\n', '3,a"b,,,,\n4,c"d,,,,\n', "\n"],
        "date": ["3,,2020-02-30 00:00:00,,,\n"],
        "boolean": ["3,,,maybe,,\n"],
        "number": [
            "3,,,,1.234,\n",
            "3,,,,100,\n",
            "3,,,,.,\n",
            "3,,,,,1e999\n",
            "128,,,,,\n",
        ],
    }
    invalid_files = {
        f"{reason} {n}": valid_csv + text
        for reason, texts in invalid_by_reason.items()
        for n, text in enumerate(texts)
    }
    (tmp_path / "in").mkdir()
    for name, text in {
        "good": valid_csv,
        "_hidden": valid_csv,
        **invalid_files,
    }.items():
        (tmp_path / "in" / name).write_bytes(f"header\n{text}".encode())
    schema = "id tinyint, reason string, at timestamp_ntz, flag boolean, dose decimal(4,2), x double"
    assert as_multiset(
        dumps.load_delimited_folder(spark, str(tmp_path / "in"), work, columns=schema)
    ) == as_multiset(
        [
            (
                1,
                'a\r\n"b",\n\nc',
                datetime(2020, 3, 8, 2, 30, 0, 1),
                True,
                Decimal("1.5"),
                float("nan"),
            ),
            (2, "", None, False, None, float("-inf")),
        ]
    )
    rejected_df = (
        work.table("loaded_rejected_files")
        .read()
        .select("file_name", "line_no", "reason")
    )
    assert as_multiset(rejected_df) == as_multiset(
        [
            ("_hidden", 0, "not_read"),
            *((name, 7, name.split()[0]) for name in invalid_files),
        ]
    )


def test_multiline_record_detection_does_not_scan_line_text(
    spark, work, tmp_path, monkeypatch, capsys
):
    plans, materialize = [], delimited.materialize
    monkeypatch.setattr(
        delimited,
        "materialize",
        lambda df: plans.append(get_query_plan(df, capsys)) or materialize(df),
    )
    (tmp_path / "in").mkdir()
    for name, text in {
        "rows": 'id,note\n1,"a\nb"\n1,"a\nb"\n,\n2,""\n',
        "headed": "id,note\n",
        "empty": "",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    loaded_df = dumps.load_delimited_folder(
        spark, str(tmp_path / "in"), work, columns="id int, note string"
    )
    assert as_multiset(loaded_df) == as_multiset(
        [(1, "a\nb"), (1, "a\nb"), (None, None), (2, "")]
    )
    assert "line_text" not in plans[0] and "EqualTo(odd_quotes,true)" in plans[0]


def test_each_field_is_unquoted_once(spark, capsys):
    lines_df = make_lines_df(spark, ["x,n", '"1.5","2"', ",", '"",1', None])
    records_df = delimited.parse_records(
        lines_df, delimited.RecordFormat(",", {"x": "double", "n": "int"})
    )
    assert records_df.columns == [*lines_df.columns, "x", "n", "reason"]
    assert as_multiset(records_df.select("x", "n", "reason")) == as_multiset(
        [
            (1.5, 2, None),
            (None, None, None),
            (None, 1, "number"),
            (None, None, "fields"),
        ]
    )
    assert get_query_plan(records_df, capsys).count("replace(") == 2


def test_inferred_load_preserves_numeric_looking_strings(spark, work, tmp_path):
    for name, text in {
        "county_lines": f"{COUNTY_HEADER}\n2020-03-01,001,1e3,01001,1,1\n",
        "surveillance_lines": f"{SURVEILLANCE_HEADER}\n07\t2020.10\t3/7/2020\t1\t2\n",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "file").write_text(text)
    assert public_health.county_csv_inferred_load(spark, str(tmp_path), work).first()[
        1:4
    ] == ("001", "1e3", "01001")
    assert public_health.surveillance_tsv_inferred_load(
        spark, str(tmp_path), work
    ).first()[:2] == ("07", "2020.10")
    week_column = (
        work.table("surveillance_inferred_columns")
        .read()
        .filter("column_name = 'week'")
        .first()
    )
    assert (week_column.type_name, week_column.stored_type) == ("double", "string")


def test_reads_multiline_records_with_custom_date_format(spark, tmp_path):
    (tmp_path / "notes.tsv").write_text('note\tday\n"two\nlines"\t3/7/2020\n')
    df = read_delimited(spark, str(tmp_path), "note string, day date", "\t", "M/d/yyyy")
    assert df.collect() == [("two\nlines", date(2020, 3, 7))]


def test_yearly_export_is_partitioned_by_year(sample, tmp_path):
    sample.run(exports.wide_table_csv_by_year, folder=str(tmp_path), since=2014)
    assert sorted(path.name for path in tmp_path.glob("*=*")) == [
        "admit_year=2014",
        "admit_year=2015",
    ]


def test_json_lines_round_trip_with_and_without_label_columns(spark, tmp_path):
    df = make_df(
        spark,
        "label string, text string",
        [(',"document":}', '{"a":1,"document":"\\n"}'), (None, "{}")],
    )
    for name, source_df in {"labelled": df, "bare": df.select("text")}.items():
        documents.write_json_lines(source_df, str(tmp_path / name), "text")
        lines = [
            line
            for path in (tmp_path / name).glob("part-*")
            for line in path.read_text().splitlines()
        ]
        assert len(list(map(json.loads, lines))) == 2
        loaded_df = documents.read_json_lines(
            spark, str(tmp_path / name), "text", source_df.drop("text").schema
        )
        assert as_multiset(loaded_df) == as_multiset(source_df)


def test_line_numbers_are_consecutive_across_file_splits(strained, tmp_path):
    session = strained.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    files = {
        "big 100%+é": [f"При {n}" if n % 9 else "" for n in range(1, 600)],
        "a": ["x"],
        "b=1/a": ["", "y"],
    }
    (tmp_path / "b=1").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("cp1251"))
        os.utime(tmp_path / name, (1_600_000_000, 1_600_000_000))
    lines_df = (
        read_lines(session, str(tmp_path), "windows-1251")
        .orderBy("line_id")
        .drop("line_id")
    )
    modified_at = datetime(2020, 9, 13, 12, 26, 40)
    expected = [
        (name, line_no, modified_at, text)
        for name in sorted(files)
        for line_no, text in enumerate(files[name], 1)
    ]
    assert lines_df.collect() == expected


def test_csv_directory_load_matches_reference_sql(spark, odd, work, tmp_path):
    (tmp_path / "county_lines").mkdir()
    for (name, _), lines in COUNTY_FILES.items():
        (tmp_path / "county_lines" / name).write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    _, expected = run_sql(odd.data_dir, public_health_sql.CLEAN_COUNTY_RECORDS)
    for _ in range(2):
        assert as_multiset(
            public_health.county_csv_load(spark, str(tmp_path), work)
        ) == as_multiset(expected)
    (rejected,) = work.table("county_rejected_files").read().collect()
    assert rejected[:4] == ("unclean.csv", 22, 3, "date")


def test_json_directory_supports_mixed_encodings(spark, tmp_path):
    input_dir = tmp_path / "fhir_files"
    input_dir.mkdir()
    for name, encoding in {"b.json": "cp1251", "a.json": "utf-8"}.items():
        Path(input_dir, name).write_text(
            f'{{\n  "id": "При {encoding}"\n}}', encoding=encoding
        )
    patients_df = fhir.fhir_flatten_patients(spark, str(tmp_path)).select(
        "file_id", "resource_id"
    )
    assert as_multiset(patients_df) == as_multiset(
        [(1, "При utf-8"), (2, "При cp1251")]
    )


def test_types_are_inferred_from_all_values_unless_declared(spark):
    header = "code,small,large,share,day,slashed,blank"
    lines_df = make_lines_df(
        spark,
        [header, "01,1,1,1,2020-01-01,3/7/2020,"],
        [header, "02,,2147483648,1e3,,,"],
    )
    inferred_format = delimited.infer_format(lines_df, ",", {"code": "string"})
    assert list(inferred_format.columns.values()) == [
        "string",
        "int",
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    with pytest.raises(ValueError, match="one header"):
        delimited.infer_format(make_lines_df(spark, ["a,b"], ["b,a"]), ",")


def test_single_pass_profile_detects_bad_files_and_infers_types(spark):
    declared_format = delimited.RecordFormat(
        ",", {"code": "string", "amount": "double"}
    )
    valid = ["code,amount", *["1,2"] * 50, '"7",2147483648', ","]
    header_only = ["code,amount"]
    malformed = ["code,amount", "x,0.5", "1,many"]
    wrong_header = ["id,amount", "y,0.5"]
    profile_df = delimited.profile_lines(
        make_lines_df(spark, valid, header_only, malformed, wrong_header),
        declared_format,
    )
    assert profile_df.filter("file_name = '0'").count() == 2
    assert as_multiset(delimited.summarize_bad_files(profile_df)) == as_multiset(
        [("2", 1, 3, "number", "1,many")]
    )
    assert as_multiset(
        delimited.find_header_mismatches(profile_df, declared_format.header)
    ) == as_multiset([("3", 1, "header", "id,amount")])

    def infer_types_where(condition):
        return delimited.infer_types_from_profile(
            profile_df.filter(condition), list(declared_format.columns)
        )

    assert infer_types_where("file_name < '2'") == {"code": "int", "amount": "bigint"}
    assert infer_types_where("true") == {"code": "string", "amount": "double"}
    assert infer_types_where("false") == {}


def test_header_names_can_contain_dots_and_spaces(spark):
    lines_df = make_lines_df(spark, ["Week End,rate.per 100", "2020-01-04,1.5"])
    records_df = delimited.parse_records(
        lines_df, delimited.infer_format(lines_df, ",")
    )
    assert records_df.first()["rate.per 100"] == 1.5


def test_inferred_load_reports_types_and_fails_if_table_exists(odd):
    work = WorkSchema.temporary(odd.spark)
    n_rows = odd.run(public_health.county_csv_inferred_load, work).count()
    inferred_columns = (
        work.table("county_inferred_columns").read().orderBy("position").collect()
    )
    assert [row.type_name for row in inferred_columns] == [
        "date",
        "string",
        "string",
        "string",
        "int",
        "int",
    ]
    with pytest.raises(TableExists):
        odd.run(public_health.county_csv_inferred_load, work)
    assert work.table("county_inferred").read().count() == n_rows


def test_types_are_inferred_per_file(odd):
    inferred_df = odd.run(public_health.inferred_types_by_file)
    filtered_df = inferred_df.filter(
        "file_name IN ('other header.csv', 'broken header.csv') OR column_name = 'fips'"
    )
    assert {
        (row.file_name, row.position): row[3:] for row in filtered_df.collect()
    } == {
        ("other header.csv", 1): ("day", "date", 1, 0),
        ("other header.csv", 2): (None, "string", 1, 0),
        ("other header.csv", 3): ("a,b", "string", 1, 0),
        ("other header.csv", 4): ("d", "double", 1, 0),
        ("other header.csv", 5): ("e", "bigint", 1, 0),
        ("other header.csv", 6): ("f", "bigint", 1, 0),
        ("clean.csv", 4): ("fips", "string", 9, 7),
        ("revised.csv", 4): ("fips", "bigint", 1, 0),
        ("odd years.csv", 4): ("fips", "bigint", 4, 0),
        ("early.csv", 4): ("fips", "bigint", 2, 0),
        ("only header.csv", 4): ("fips", "string", 0, 0),
        ("unclean.csv", 4): ("fips", "string", 16, 1),
    }
