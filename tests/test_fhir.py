"""Check the FHIR jobs against pure-Python reference implementations built on the json module."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from chartmill import WorkSchema
from chartmill.operators.shredding import shred
from chartmill.plans import fhir, identity
from chartmill.sources.documents import parse_documents
from chartmill.streaming.deliveries import stream_fhir_identifiers
from chartmill.warehouse import BufferedTable
from tests.brute_force import compute_clusters, walk_successors
from tests.support import (
    as_multiset,
    make_df,
    get_query_plan,
    read_table_records,
    write_tables,
)

ABSENT = object()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def parse_json_object(text):
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def documents(inputs):
    files = [
        {**file, "doc": parse_json_object(file["json_text"])}
        for file in read_table_records(inputs.data_dir, "fhir_files")
    ]
    return sorted(
        (file for file in files if file["doc"] is not None),
        key=lambda file: file["file_id"],
    )


def get_at_path(value, *path):
    for segment in path:
        is_present = (
            segment in value
            if isinstance(value, dict)
            else isinstance(value, list) and segment in range(len(value))
        )
        value = value[segment] if is_present else ABSENT
    return value


def get_typed_at_path(expected_type, value, *path):
    result = get_at_path(value, *path)
    return result if isinstance(result, expected_type) else None


def as_json(value):
    return (
        None
        if value is ABSENT
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )


def identifiers(doc):
    pairs = {
        (get_typed_at_path(str, item, "system"), get_typed_at_path(str, item, "value"))
        for item in get_typed_at_path(list, doc, "identifier") or []
    }
    return {pair for pair in pairs if None not in pair}


def marks(doc):
    resource_ids = {get_typed_at_path(str, doc, "id")} - {None}
    return resource_ids | {
        (system, value)
        for system, value in identifiers(doc)
        if system and value not in ("", "000000000")
    }


def get_latest_versions(inputs):
    def parse_version(doc):
        version_id = get_typed_at_path(str, doc, "meta", "versionId") or ""
        return int(version_id) if re.fullmatch("[0-9]{1,9}", version_id) else 0

    sorted_versions = sorted(
        (parse_version(file["doc"]), file["file_id"], file["doc"])
        for file in documents(inputs)
    )
    return {
        doc["id"]: (version, file_id, doc)
        for version, file_id, doc in sorted_versions
        if isinstance(doc.get("id"), str)
    }


def test_legacy_lines(inputs):
    expected = [
        (file["file_name"], line_no, line.decode("cp1251", "replace"))
        for file in read_table_records(inputs.data_dir, "fhir_files")
        for line_no, line in enumerate((file["legacy_bytes"] or b"").splitlines(), 1)
    ]
    assert as_multiset(inputs.run(fhir.fhir_legacy_lines_load)) == as_multiset(expected)


def test_compact_export(inputs):
    work = WorkSchema.temporary(inputs.spark)
    exported = inputs.run(fhir.fhir_compact_export, work).collect()
    expected = documents(inputs)
    assert sorted(
        (row.file_name, row.resource_id, parse_json_object(row.compact))
        for row in exported
    ) == sorted(
        (file["file_name"], get_typed_at_path(str, file["doc"], "id"), file["doc"])
        for file in expected
    )
    assert all(row.loader_line == row.compact.replace("\\", "\\\\") for row in exported)
    assert not any(re.search("[\t\r\n]", row.compact) for row in exported)
    n_files = len(read_table_records(inputs.data_dir, "fhir_files"))
    assert work.table("fhir_rejected_files").read().count() == n_files - len(expected)


def test_load_and_update(inputs):
    def get_first_identifier_field(doc, field):
        return as_json(get_at_path(doc, "identifier", 0, field))

    expected = [
        (
            serial_key,
            file["file_name"],
            get_first_identifier_field(file["doc"], "value"),
            get_first_identifier_field(file["doc"], "system"),
            file["doc"],
        )
        for serial_key, file in enumerate(documents(inputs), 1)
    ]
    assert [
        (*row[:4], parse_json_object(row.data))
        for row in sorted(inputs.run(fhir.fhir_load_and_update).collect())
    ] == expected


def test_serial_keys(odd):
    loads = sorted(
        (1 + (file["arrived_at"] >= datetime(2020, 4, 1)), file["file_id"])
        for file in documents(odd)
    )
    expected = [
        (serial_key, file_id, load_no)
        for serial_key, (load_no, file_id) in enumerate(loads, 1)
    ]
    assert as_multiset(odd.run(fhir.serial_keys_across_loads)) == as_multiset(expected)


def test_upsert_keeps_latest_version(inputs):
    stored = [
        (*row[:3], parse_json_object(row.data))
        for row in sorted(inputs.run(fhir.fhir_latest_version_upsert).collect())
    ]
    assert stored == sorted(
        (resource_id, *latest)
        for resource_id, latest in get_latest_versions(inputs).items()
    )


def test_identifier_field(inputs):
    def describe_value(value):
        if value is ABSENT:
            return ABSENT, None, None
        return (
            value,
            JSON_TYPES.get(type(value), "null"),
            len(value) if isinstance(value, list) else None,
        )

    rows = sorted(inputs.run(fhir.fhir_identifier_field).collect())
    assert [
        (file_id, ABSENT if text is None else json.loads(text), *rest)
        for file_id, text, *rest in rows
    ] == [
        (file["file_id"], *describe_value(get_at_path(file["doc"], "identifier")))
        for file in documents(inputs)
    ]


def test_shred_identifiers(inputs):
    work = WorkSchema.temporary(inputs.spark)
    fields = ("value", "system")
    expected = [
        (
            file["file_id"],
            position,
            *(as_json(get_at_path(item, f)) for f in fields),
            *(get_typed_at_path(str, item, f) for f in fields),
        )
        for file in documents(inputs)
        for position, item in enumerate(
            get_typed_at_path(list, file["doc"], "identifier") or [], 1
        )
    ]
    assert as_multiset(inputs.run(fhir.fhir_shred_identifiers, work)) == as_multiset(
        expected
    )
    rejected_df = (
        work.table("fhir_rejected_files")
        .read()
        .filter("reason = 'identifier_not_an_array'")
        .select("file_id")
    )
    expected_rejected = [
        (file["file_id"],)
        for file in documents(inputs)
        if not isinstance(file["doc"].get("identifier", []), list)
    ]
    assert as_multiset(rejected_df) == as_multiset(expected_rejected)


def test_flatten_patients(inputs):
    def parse_birth_date(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
                else None
            )
        except ValueError:
            return None

    expected = []
    for file in read_table_records(inputs.data_dir, "fhir_files"):
        legacy_text = (file["legacy_bytes"] or b"").decode("cp1251", "replace")
        if (
            doc := parse_json_object(
                legacy_text if file["json_text"] is None else file["json_text"]
            )
        ) is not None:
            names = get_typed_at_path(list, doc, "name") or [None]
            name = next(
                (name for name in names if get_at_path(name, "use") == "official"),
                names[0],
            )
            base_fields = (
                get_typed_at_path(str, doc, "id"),
                get_typed_at_path(str, doc, "gender"),
                get_typed_at_path(bool, doc, "active"),
            )
            birth_date = parse_birth_date(get_typed_at_path(str, doc, "birthDate"))
            expected.append(
                (
                    file["file_id"],
                    *base_fields,
                    birth_date,
                    get_typed_at_path(str, name, "family"),
                    get_typed_at_path(str, name, "given", 0),
                )
            )
    assert as_multiset(inputs.run(fhir.fhir_flatten_patients)) == as_multiset(expected)


def walk_json(value, path="$"):
    yield path, JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")


def test_path_profile(inputs):
    typed_paths_per_doc = [list(walk_json(file["doc"])) for file in documents(inputs)]
    path_counts = Counter(
        typed_path for typed_paths in typed_paths_per_doc for typed_path in typed_paths
    )
    expected = [
        (
            *typed_path,
            count,
            sum(typed_path in typed_paths for typed_paths in typed_paths_per_doc),
        )
        for typed_path, count in path_counts.items()
    ]
    assert as_multiset(inputs.run(fhir.fhir_path_profile)) == as_multiset(expected)


@pytest.mark.parametrize("source", ["sample", "empty"])
def test_full_shred_stores_every_scalar_once(source, request):
    inputs = request.getfixturevalue(source)
    columns = inputs.run(fhir.fhir_full_shred).collect()
    files = read_table_records(inputs.data_dir, "fhir_files")
    texts = [
        file["json_text"] or (file["legacy_bytes"] or b"").decode("cp1251", "replace")
        for file in files
    ]
    json_types = [
        json_type
        for text in texts
        for _, json_type in walk_json(parse_json_object(text))
    ]
    n_scalars = sum(
        json_type in ("string", "number", "boolean") for json_type in json_types
    )
    assert sum(column.n_present for column in columns if not column.in_key) == n_scalars


def test_shred_infers_column_types_and_links_child_tables_to_parents(spark):
    texts = [
        '{"n": 1, "x": 1, "on": "2020-02-29", "mixed": true, "a.b": "dot", "a": {"b": false}, "grid": [[7, null], []]}',
        '{"n": 2, "x": 1.5, "N": "upper", "fileId": 9, "mixed": "2020-01-01", "a": 3, "grid": {"it\'s \\"?": 1}}',
    ]
    parsed_df = parse_documents(
        make_df(spark, "file_id int, text string", enumerate(texts)), col("text")
    )
    root, grid, cells = shred(parsed_df, "file_id", "text", "doc")
    assert dict(
        zip(
            root.rows.dtypes,
            zip(*sorted(root.rows.collect()), strict=True),
            strict=True,
        )
    ) == {
        ("file_id", "int"): (0, 1),
        ("file_id_2", "bigint"): (None, 9),
        ("n", "string"): (None, "upper"),
        ("n_2", "bigint"): (1, 2),
        ("x", "double"): (1.0, 1.5),
        ("on", "date"): (date(2020, 2, 29), None),
        ("mixed", "string"): ("true", "2020-01-01"),
        ("a", "bigint"): (None, 3),
        ("a_b", "boolean"): (False, None),
        ("a_b_2", "string"): ("dot", None),
        ("grid_it_s", "bigint"): (None, 1),
    }
    assert (grid.name, grid.parent, sorted(grid.rows.collect())) == (
        "doc_grid",
        "doc",
        [(0, 1), (0, 2)],
    )
    assert (cells.parent, cells.key) == ("doc_grid", ["file_id", "grid_no", "item_no"])
    assert as_multiset(cells.rows) == as_multiset([(0, 1, 1, 7), (0, 1, 2, None)])


def test_match_patients(odd):
    expected = []
    for file in documents(odd):
        mrns = {
            value
            for system, value in identifiers(file["doc"])
            if system == "urn:example:mrn"
        }
        valid_mrns = mrns - {"", "000000000"}
        matched_ids = [
            patient["patient_id"]
            for patient in read_table_records(odd.data_dir, "patients")
            if patient["mrn"] in valid_mrns
        ]
        status = (
            {0: "unmatched", 1: "matched"}.get(len(matched_ids), "ambiguous")
            if valid_mrns
            else "no_number"
        )
        expected.append(
            (
                file["file_id"],
                status,
                len(matched_ids),
                matched_ids[0] if status == "matched" else None,
            )
        )
    assert as_multiset(odd.run(identity.fhir_match_patients)) == as_multiset(expected)


def test_identity_clusters(odd):
    expected = compute_clusters(
        {file["file_id"]: marks(file["doc"]) for file in documents(odd)}
    )
    assert as_multiset(odd.run(identity.fhir_identity_clusters)) == as_multiset(
        expected
    )


def test_replacement_chains(odd):
    def get_successor_id(doc):
        links = [
            link
            for link in get_typed_at_path(list, doc, "link") or []
            if get_at_path(link, "type") == "replaced-by"
        ]
        targets = [
            get_typed_at_path(str, link, "other", "reference") or "" for link in links
        ]
        return next(
            (
                target.removeprefix("Patient/")
                for target in targets
                if target.startswith("Patient/")
            ),
            None,
        )

    expected = walk_successors(
        {
            resource_id: get_successor_id(doc)
            for resource_id, (_, _, doc) in get_latest_versions(odd).items()
        }
    )
    assert as_multiset(odd.run(identity.fhir_replacement_chains)) == as_multiset(
        expected
    )


def test_streamed_identifier_index(odd):
    arrival_times = defaultdict(list)
    for file in documents(odd):
        for identifier in identifiers(file["doc"]):
            arrival_times[identifier].append(file["arrived_at"])
    expected = [
        (*identifier, len(times), min(times), max(times))
        for identifier, times in arrival_times.items()
    ]
    assert as_multiset(odd.run(stream_fhir_identifiers)) == as_multiset(expected)


def test_compact_export_does_not_shuffle(sample, capsys):
    assert "Exchange" not in get_query_plan(
        sample.run(fhir.fhir_compact_export), capsys
    )


def test_upserting_one_document_writes_one_row(sample, work, tmp_path):
    initial_rows = sample.run(fhir.fhir_latest_version_upsert, work).collect()
    current_table = BufferedTable(work, "fhir_current").fold()
    base_files = current_table.base.read().inputFiles()
    updated_json = json.dumps(
        {"id": initial_rows[0].resource_id, "meta": {"versionId": "999"}}
    )
    write_tables(
        tmp_path,
        {"fhir_files": [(-1, "late.json", datetime(2020, 6, 1), updated_json)]},
    )
    for _ in range(2):
        upserted_df = fhir.fhir_latest_version_upsert(sample.spark, str(tmp_path), work)
        assert as_multiset(upserted_df) == as_multiset(
            [(initial_rows[0].resource_id, 999, -1, updated_json), *initial_rows[1:]]
        )
        assert (
            current_table.base.read().inputFiles(),
            current_table.changes.read().count(),
        ) == (base_files, 1)
