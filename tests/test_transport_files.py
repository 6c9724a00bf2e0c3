"""Tests comparing the SAS transport reader with an exact-arithmetic reference implementation and pandas."""

import io

import pandas as pd
import pytest

from chartmill import TableExists
from chartmill.model import SURVEY_INTEGER_MASK
from chartmill.plans import household_survey
from chartmill.sources import xport, xport_decoding
from chartmill.sources.files import scan_files
from tests.odd_tables import SURVEY_FILES
from tests.support import as_multiset, make_df, read_table_records
from tests.transport_files import read_numeric_file, build_transport_file


def parse_input_files(inputs):
    files = read_table_records(inputs.data_dir, "survey_files")
    return [
        (
            file["file_name"],
            len(file["file_bytes"]),
            *read_numeric_file(file["file_bytes"], 46),
        )
        for file in files
    ]


def get_expected_observations(inputs):
    return [
        (name, obs_no, *row)
        for name, *_, rows in parse_input_files(inputs)
        for obs_no, row in enumerate(rows, 1)
    ]


def read(spark, files):
    return xport.read_transport(
        make_df(spark, "file_name string, file_bytes binary", files.items())
    )


def test_catalog(inputs):
    expected = [
        (name, status, size, width, width and len(rows))
        for name, size, status, width, rows in parse_input_files(inputs)
    ]
    assert as_multiset(inputs.run(household_survey.survey_file_catalog)) == as_multiset(
        expected
    )


def test_load(inputs):
    assert as_multiset(inputs.run(household_survey.survey_xport_load)) == as_multiset(
        get_expected_observations(inputs)
    )


def test_repair_load(inputs):
    def repair_value(value, is_integer):
        if not is_integer:
            return value if value and value > 5.397605346934028e-78 else 0
        return (
            None
            if value is None
            or not -(2**63) <= value < 2**63
            or int(value) == -987987987
            else int(value)
        )

    expected = [
        (*row[:2], *map(repair_value, row[2:], SURVEY_INTEGER_MASK))
        for row in get_expected_observations(inputs)
    ]
    assert as_multiset(
        inputs.run(household_survey.survey_xport_repair_load)
    ) == as_multiset(expected)


def test_load_rejects_existing_table(sample, work):
    work.table("survey_raw").create("x int")
    with pytest.raises(TableExists):
        sample.run(household_survey.survey_xport_load, work)


def test_known_bit_patterns(spark):
    hex_values = [
        "0000000000000000",
        "4110000000000000",
        "C276A00000000000",
        "2E00000000000000",
    ]
    df, _ = read(
        spark,
        {
            "f": build_transport_file(
                {"X": 8}, [[bytes.fromhex(hex_value)] for hex_value in hex_values]
            )
        },
    )
    assert [row.x for row in sorted(df.collect())] == [0, 1, -118.625, None]


def test_column_names_and_text_values_match_pandas(spark):
    content = build_transport_file(
        {"SEQN": 8, "TOWN": 76, "RATIO": 4},
        [[1, "Århus", 0.5], [2, " x", None]],
        texts=("TOWN",),
    )
    expected = pd.read_sas(
        io.BytesIO(content), format="xport", encoding="latin-1"
    ).astype(object)
    df, rejected_df = read(
        spark,
        {"a": content, "b": content, "other": build_transport_file({"X": 8}, [[1]])},
    )
    assert df.columns[2:] == [name.lower() for name in expected.columns]
    assert as_multiset(df.drop("file_name", "obs_no")) == as_multiset(
        2 * expected.where(expected.notna(), None).values.tolist()
    )
    assert [row.file_name for row in rejected_df.collect()] == ["other"]


@pytest.mark.parametrize("block_bytes", [1, 1000, 10**6])
def test_results_are_independent_of_block_size(odd, tmp_path, block_bytes):
    for name, content in SURVEY_FILES.items():
        (tmp_path / name).write_bytes(content)
    df, rejected_df = xport.read_transport(
        scan_files(odd.spark, str(tmp_path)), block_bytes=block_bytes
    )
    assert as_multiset(df) == as_multiset(get_expected_observations(odd))
    invalid_files = [
        (name, status, size)
        for name, size, status, *_ in parse_input_files(odd)
        if status != "sound"
    ]
    assert as_multiset(rejected_df) == as_multiset(invalid_files)


def test_python_worker_batch_sizes_are_bounded(spark, tmp_path, monkeypatch):
    original_decode = xport_decoding.decode_blocks

    def enforce_size_limit(max_megabytes, batches):
        for batch in batches:
            if batch.nbytes > max_megabytes << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def decode_with_size_limits(batches, **options):
        return enforce_size_limit(
            3, original_decode(enforce_size_limit(10, batches), **options)
        )

    monkeypatch.setattr(xport_decoding, "decode_blocks", decode_with_size_limits)
    content = build_transport_file(
        {"N": 8, "NOTE": 192}, [[n, "x" * 192] for n in range(1, 5001)], texts=("NOTE",)
    )
    names = [f"{number}.xpt" for number in range(24)]
    for name in names:
        (tmp_path / name).write_bytes(content)
    df, _ = xport.read_transport(
        scan_files(spark.newSession(), str(tmp_path)).coalesce(1), block_bytes=1 << 20
    )
    assert as_multiset(
        df.where("n = obs_no").groupBy("file_name").count()
    ) == as_multiset((name, 5000) for name in names)
