"""Tests for JSON documents that exceed Spark's parser limits and collections with no simple tabular schema."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.operators import shredding
from chartmill.plans import fhir
from chartmill.sources.json_fallback import parse_leniently
from tests.support import as_multiset, write_tables

OVERSIZED_NUMBER = "12345678901234567890123456789012345678901"
DEEPLY_NESTED_JSON = "[" * 1100 + '{"a":"\\u001F"}' + "]" * 1100


def write_fhir_files(data_dir, texts):
    rows = [
        (file_id, f"{file_id}.json", datetime(2020, 4, 1), text)
        for file_id, text in enumerate(texts)
    ]
    return write_tables(data_dir, {"fhir_files": rows})


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{}[]:,-.e0 \t",
                '"a"',
                '"a":',
                "1",
                "null",
                '"\\u00e9"',
                '"\n"',
                "{}",
                "[]",
            ]
        )
    )
)
def test_fallback_parser_accepts_only_valid_json_objects(tokens):
    for text in (
        "".join(tokens),
        '{"k":' + "".join(tokens) + "}",
        '{"k":[' + "".join(tokens) + "]}",
    ):
        try:
            is_object = isinstance(json.loads(text), dict)
        except ValueError:
            is_object = False
        assert (parse_leniently(text) is not None) == is_object


def test_parsing_preserves_large_strings_deep_nesting_and_long_numbers(spark, tmp_path):
    expected = {
        f'"{"x" * 21_000_000}"': ("string", None),
        DEEPLY_NESTED_JSON: ("array", 1),
        "9" * 1100: ("number", None),
        OVERSIZED_NUMBER: ("number", None),
        '[1e400,{"a":-1E-400},7]': ("array", 3),
    }
    texts = [
        *(f'{{"identifier": {value}}}' for value in expected),
        f'{{"identifier": {DEEPLY_NESTED_JSON}]}}',
    ]
    rows = fhir.fhir_identifier_field(
        spark, write_fhir_files(tmp_path, texts)
    ).collect()
    assert {row.identifier: row[2:] for row in rows} == expected and len(rows) == len(
        expected
    )


def test_parsing_caps_arrow_batch_size_unless_already_configured(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    data_dir = write_fhir_files(tmp_path, ["{}"])
    fhir.read_documents(session, data_dir)
    assert session.conf.get(config_key) == str(8 << 20)
    session.conf.set(config_key, "1234567")
    fhir.read_documents(session, data_dir)
    assert session.conf.get(config_key) == "1234567"


def test_numeric_identifiers_preserve_full_precision(spark, tmp_path):
    data_dir = write_fhir_files(
        tmp_path,
        [f'{{"identifier": [{{"value": {OVERSIZED_NUMBER}, "system": 1e400}}]}}'],
    )
    assert fhir.fhir_shred_identifiers(spark, data_dir).collect() == [
        (0, 1, OVERSIZED_NUMBER, "1e400", None, None)
    ]
    assert fhir.fhir_load_and_update(spark, data_dir).select(
        "id", "system"
    ).collect() == [(OVERSIZED_NUMBER, "1e400")]


def test_shredding_preserves_dynamic_keys_mixed_numeric_types_and_deep_nesting(
    spark, work, tmp_path, monkeypatch
):
    monkeypatch.setattr(shredding, "MAX_STEPS", 2)
    codes = {f"k{n}": n for n in range(10_001)}
    texts = [
        json.dumps({"codes": codes, "n": 9007199254740993}),
        f'{{"n": 0.5, "deep": {DEEPLY_NESTED_JSON}}}',
        "no document",
    ]
    columns_df = fhir.fhir_full_shred(
        spark, write_fhir_files(tmp_path, texts), work
    ).filter("NOT in_key")
    expected_paths = {
        "patient": "$.n",
        "patient_codes_entry": "$.codes.*",
        "patient_deep": "$.deep[]",
    }
    assert as_multiset(columns_df.select("table_name", "path")) == as_multiset(
        expected_paths.items()
    )
    assert as_multiset(work.table("patient").read()) == as_multiset(
        [(0, "9007199254740993"), (1, "0.5")]
    )
    assert as_multiset(work.table("patient_codes_entry").read()) == as_multiset(
        (0, key, str(n)) for key, n in codes.items()
    )
    assert work.table("patient_deep").read().collect() == [
        (1, 1, DEEPLY_NESTED_JSON[1:-1])
    ]
    assert work.table("fhir_rejected_files").read().count() == 1


def test_json_lines_are_stored_as_variant_with_sequential_keys(spark, work, tmp_path):
    input_dir = tmp_path / "lines"
    deeply_nested_doc = '{"a":' + "[" * 50_000 + "]" * 50_000 + "}"
    input_dir.mkdir()
    (input_dir / "b.jsonl").write_text(
        f'{{"id":"x","id":"\\u0079"}}\n\n[1] \n{deeply_nested_doc}'
    )
    (input_dir / "a.jsonl").write_bytes(b'{"id":7}\r\n{"id":7}\n{"cut":\n')
    (input_dir / "_c.jsonl").write_text("{}\n")
    assert sorted(fhir.load_json_lines(spark, str(input_dir), work).collect()) == [
        ("_c.jsonl", 0, None, None, None, None),
        ("a.jsonl", 1, 1, None, '{"id":7}', None),
        ("a.jsonl", 2, 2, None, '{"id":7}', None),
        ("a.jsonl", 3, None, None, None, '{"cut":'),
        ("b.jsonl", 1, 3, "y", '{"id":"y"}', None),
        ("b.jsonl", 2, None, None, None, ""),
        ("b.jsonl", 3, None, None, None, "[1] "),
        ("b.jsonl", 4, 4, None, deeply_nested_doc, None),
    ]
    assert dict(work.table("fhir_documents").read().dtypes)["data"] == "variant"


@pytest.mark.parametrize("job", [fhir.fhir_compact_export, fhir.fhir_flatten_patients])
def test_empty_and_hidden_files_are_reported(spark, work, tmp_path, job):
    input_dir = tmp_path / "fhir_files"
    (input_dir / "sub").mkdir(parents=True)
    for name, text in {
        "a.json": "{}",
        "_b.json": "{}",
        "c 1%.json": "",
        "sub/.d.json": "{}",
        "_SUCCESS": "",
    }.items():
        (input_dir / name).write_text(text)
    assert job(spark, str(tmp_path), work).count() == 1
    rejection_reasons = dict(
        work.table("fhir_rejected_files").read().drop("file_id").collect()
    )
    assert rejection_reasons == {
        "_b.json": "not_read",
        "sub/.d.json": "not_read",
        "c 1%.json": "not_a_document",
    }
