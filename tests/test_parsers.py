"""Fuzz the strict parsers with synthetic inputs and compare them with plain Python reference implementations."""

import json
import math
import random
import re
from datetime import date

from pyspark.sql.functions import col, to_json, when

from chartmill.functions.text import one_line_json
from chartmill.sources.delimited import RecordFormat, parse_records
from chartmill.sources.documents import parse_documents
from tests.support import make_df

N_INPUTS = 30_000


def generate_fuzzed_inputs(seed_inputs, tokens):
    rng = random.Random(7)
    for _ in range(N_INPUTS):
        text = rng.choice(seed_inputs)
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *tokens])
                + text[offset + rng.randrange(3) :]
            )
        yield text


def split_line(line):
    fields, rest = [], line + ","
    while rest:
        if not (match := re.match(r'"((?:[^"]|"")*)",|([^",]*),', rest)):
            return []
        fields.append(
            match[1].replace('""', '"') if match[1] is not None else match[2] or None
        )
        rest = rest[match.end() :]
    return fields


def cast_value(text, type_name):
    if text is None or type_name == "string":
        return text
    text = text.strip(" ")
    if type_name == "date" and re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        month, day, year = map(int, text.split("/"))
        return date(year, month, day)
    if (
        type_name == "int"
        and set(text) <= set("+-0123456789")
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if (
        type_name == "double"
        and set(text) <= set("+-.eE0123456789")
        and math.isfinite(float(text))
    ):
        return float(text)
    raise ValueError(text)


def test_parse_records_matches_reference_parser(spark):
    columns = {"day": "date", "name": "string", "count": "int", "share": "double"}

    def parse_expected(line):
        if len(fields := split_line(line)) != len(columns):
            return "fields"
        values = []
        for field, type_name in zip(fields, columns.values(), strict=True):
            try:
                values.append(cast_value(field, type_name))
            except ValueError:
                return "date" if type_name == "date" else "number"
        return values

    seed_inputs = [
        '2/29/2020,"a, ""b""",2147483647,1.5e308',
        '"10/10/1582","",-007,".5"',
        " 01/31/0001 ,x,+1 , 2. ",
        ",,,",
    ]
    lines = list(generate_fuzzed_inputs(seed_inputs, '",,/-+. \t\r\0e0129dx_\\é٣😀'))
    df = make_df(spark, "line_no int, line_text string", enumerate(lines, 2))
    records = parse_records(df, RecordFormat(",", columns, "MDY")).collect()
    assert len(records) == len(lines)
    assert [
        row
        for row in records
        if (row.reason or [row[name] for name in columns])
        != parse_expected(row.line_text)
    ] == []


def test_parse_documents_matches_reference_parser(spark):
    def parse_expected(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    seed_inputs = [
        '{\r\n\t"a": [1, -0.5e3, true],\n  "b": {"a": null, "a": " \\\\n\\"\\u00e9 "}\n}\n',
        "{}",
        '{"":[{}]}',
    ]
    texts = list(
        generate_fuzzed_inputs(
            seed_inputs,
            [*"{}[]\",:\\/' \t\n\r\f\0\xa0e.-+01u#é😀", "NaN", "null", "//", "/**/"],
        )
    )
    parsed_df = parse_documents(
        make_df(spark, "text string", [(text,) for text in texts]), col("text")
    )
    rows = parsed_df.select(
        "text", when(col("document").isNotNull(), one_line_json(col("text")))
    ).collect()
    assert len(rows) == len(texts)
    assert [
        text
        for text, line in rows
        if (line and json.loads(line)) != parse_expected(text)
    ] == []


def test_duplicate_json_keys_keep_last_value_at_any_depth(spark):
    rng = random.Random(3)

    def generate_object(depth):
        size = rng.choice([0, 1, 3, 3, 5, 60 if depth == 1 else 2])
        keys = rng.choices(
            ["a", "A", "é", "\\u00e9", "", "😀", "\uffee", *range(size)], k=size
        )
        return (
            "{" + ",".join(f'"{key}":{generate_value(depth - 1)}' for key in keys) + "}"
        )

    def generate_value(depth):
        if depth and rng.random() < 0.5:
            return (
                generate_object(depth)
                if rng.random() < 0.6
                else f"[{generate_value(depth - 1)},{generate_value(depth - 1)}]"
            )
        return rng.choice(
            [
                "null",
                "true",
                "-7",
                "12345678901234567890",
                "2.5",
                '""',
                f'"{"x" * 300}"',
            ]
        )

    df = make_df(spark, "text string", [(generate_object(3),) for _ in range(3000)])
    parsed_rows = (
        parse_documents(df, col("text")).select("text", to_json("document")).collect()
    )
    assert [
        text
        for text, serialized in parsed_rows
        if json.loads(serialized) != json.loads(text)
    ] == []
