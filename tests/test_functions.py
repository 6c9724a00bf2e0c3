"""Unit tests for column expressions against known expected values."""

from datetime import date, datetime

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from chartmill.functions import fields, numbers, text
from chartmill.functions.dates import DateRange, time_of_day
from tests.odd_tables import NAN, TINY
from tests.support import make_df


def evaluate(spark, type_name, values, expression):
    result_df = make_df(
        spark, f"position int, x {type_name}", enumerate(values)
    ).select("position", expression(col("x")))
    return [value for _, value in sorted(result_df.collect())]


def test_year_range_includes_first_and_last_timestamps(strained):
    timestamps = [
        "2013-12-31 23:59:59.999999",
        "2014-01-01",
        "2014-12-31 23:59:59.999999",
        "2015-01-01",
    ]
    in_2014 = DateRange.year(2014).covers("x")
    in_range = evaluate(
        strained,
        "timestamp_ntz",
        map(datetime.fromisoformat, timestamps),
        lambda _: in_2014,
    )
    assert in_range == [False, True, True, False]


def test_time_of_day_preserves_times_in_dst_gap(strained):
    timestamps = [datetime(2014, 3, 9, 2, 30), datetime(1, 1, 2, 0, 0, 0, 1), None]
    assert evaluate(strained, "timestamp_ntz", timestamps, time_of_day) == [
        "02:30:00.000000",
        "00:00:00.000001",
        None,
    ]


def test_percentages_round_half_up_exactly_once(spark):
    expected = {
        (1, 8): "12.50%",
        (1, 800): "0.13%",
        (0, 3): "0.00%",
        (7, 7): "100.00%",
        (0, 0): None,
    }
    expected[10**16 - 1, 8 * 10**18] = "0.12%"
    percent = numbers.format_percent(col("part"), col("total"))
    df = make_df(spark, "part bigint, total bigint", expected).withColumn(
        "text", percent
    )
    assert {
        (part, total): formatted for part, total, formatted in df.collect()
    } == expected


@pytest.mark.parametrize(
    "repair, expected",
    [
        (numbers.truncate_to_bigint, [0, -1, 2, None, None]),
        (numbers.zero_unless_above, [0, 0, 2.5, 0, 2.0**63]),
        (numbers.zero_if_tiny, [0, -1.9, 2.5, None, 2.0**63]),
    ],
)
def test_numeric_cleanup_handles_edge_cases(spark, repair, expected):
    assert (
        evaluate(spark, "double", [TINY, -1.9, 2.5, NAN, 2.0**63], repair) == expected
    )


@pytest.mark.parametrize(
    "code_page", ["windows-1251", "koi8-r", "cp437", "latin-1", "cp037"]
)
def test_decode_matches_python_for_every_byte(spark, code_page):
    content = bytes(range(256))
    decoded = evaluate(spark, "binary", [content], lambda x: text.decode(x, code_page))
    assert decoded == [content.decode(code_page, "replace")]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "shift_jis"])
def test_decode_rejects_multibyte_encodings(spark, encoding):
    with pytest.raises(ValueError, match="single-byte"):
        text.decode(col("x"), encoding)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@given(
    st.lists(
        st.none() | st.text('\\tnrN_\t\n\r"é', max_size=8), min_size=40, max_size=40
    )
)
@example([r"\N", r"\\t", r"\_", "\\\t", ""])
def test_loader_escapes_round_trip(spark, texts):
    escaped = evaluate(spark, "string", texts, text.escape_for_loader)
    assert not set("\t\n\r") & set("".join(escaped))
    assert evaluate(spark, "string", escaped, text.unescape_from_loader) == texts


@pytest.mark.parametrize("separator", [",", "\t", "|", "^"])
def test_quoted_fields_round_trip_in_long_lines(spark, separator):
    values = [None, "", f' a{separator}"b" ', '"x' * 20_000, *"z" * 5_000]
    line = separator.join(
        "" if value is None else '"' + value.replace('"', '""') + '"'
        for value in values
    )
    parsed = evaluate(
        spark,
        "string",
        [line],
        lambda x: transform(fields.split_raw_fields(x, separator), fields.field_text),
    )
    assert parsed == [values]


def test_parse_date_respects_day_month_order(spark):
    date_strings = ["3/7/2020", "13/07/2020"]
    assert evaluate(
        spark, "string", date_strings, lambda x: fields.parse_date(x, "MDY")
    ) == [date(2020, 3, 7), None]
    day_first = evaluate(
        spark, "string", date_strings, lambda x: fields.parse_date(x, "DMY")
    )
    assert day_first == [date(2020, 7, 3), date(2020, 7, 13)]


def test_fold_lowercases_and_strips_accents_and_punctuation(spark):
    assert evaluate(spark, "string", ["Ołmháx-Jørvør 2", "Ёж", " -"], text.fold) == [
        "olmhaxjorvor2",
        "ёж",
        None,
    ]
