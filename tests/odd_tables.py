"""Edge-case rows for every input table. All people, places and corrupt files are synthetic test data."""

import json
from datetime import date, datetime
from decimal import Decimal

from tests.transport_files import build_transport_file

NAN = float("nan")
INF = float("inf")
TINY = 2.0**-260
at = datetime.fromisoformat

PATIENTS = [
    (1, "M", None, None, "000000000", None),
    (2, "M", "White", date(1980, 2, 29), "000000002", 'a,b "c"\td\r\ne\nf\rg\\'),
    (3, "F", "", date(1500, 1, 1), "000000002", ""),
    (4, "m", "white", date(2001, 1, 1), "4", "\\N"),
    (5, "M ", " Asian ", None, None, "NULL"),
    (6, None, "\uffee", date(1990, 1, 1), "", "  é😀 " + "x" * 40_000),
    (7, "", "😀", date(1990, 1, 1), "000000007", '"'),
    (8, "F", None, None, "8", "#\0"),
    (-9, "M", "White", None, "9", " "),
    (2**62 + 1, "F", "Black", None, "10", "no encounters"),
]

ENCOUNTERS = [
    (
        -5,
        2,
        at("2013-12-31 23:59:59.999999"),
        at("2014-01-01"),
        1,
        1,
        33,
        120,
        80,
        36.6,
        60,
        180.0,
        80.0,
    ),
    (
        1,
        2,
        at("2014-01-01"),
        at("2014-01-01"),
        1,
        1,
        33,
        70,
        110,
        98.6,
        60,
        180.0,
        81.5,
    ),
    (
        2,
        2,
        at("2014-01-31"),
        at("2014-02-07 02:30"),
        2,
        2,
        33,
        None,
        80,
        NAN,
        None,
        -0.0,
        NAN,
    ),
    (
        3,
        2,
        at("2014-01-31"),
        at("2014-02-07 02:30"),
        2,
        2,
        33,
        None,
        80,
        NAN,
        None,
        0.0,
        NAN,
    ),
    (
        4,
        2,
        at("2014-03-09 02:30"),
        at("2014-03-09 02:45:00.000001"),
        2,
        99,
        -1,
        0,
        0,
        INF,
        0,
        1e-300,
        None,
    ),
    (
        5,
        2,
        at("2014-04-08 02:45:00.000002"),
        at("2014-04-01"),
        99,
        None,
        999,
        1,
        1,
        0.1 + 0.2,
        1,
        1e300,
        -INF,
    ),
    (6, 2, at("2014-12-31 23:59:59.999999"), None, None, 3, 0),
    (7, 2, at("2015-01-01"), at("2015-01-04"), 1, 1, 120),
    (8, 2, None, at("2015-01-04"), 1, 1, 40, 120, 80, 37.0, 70, 180.0, 99.0),
    (9, 3, at("2009-12-31 23:59:59.999999"), at("2010-01-05"), 4, 4, 50),
    (10, 4, at("2010-01-01"), at("2014-11-02 01:30"), 1, 1, 9),
    (11, 4, at("2014-06-01"), None, 1, 1, 13),
    (12, 5, at("2014-06-01"), None, 1, 1, 13),
    (13, 6, at("2013-12-01"), None, 1, 1, 999),
    (14, 7, at("2013-11-30 23:59:59"), None, 1, 1, None),
    (15, 8, None),
    (16, -9, at("2014-07-01"), None, None, None, None),
    (17, None, at("2014-07-01"), at("2014-07-02"), 1, 1, 20),
    (18, 404, at("2014-07-01"), at("2014-07-02"), 1, 1, 20),
    (19, 404, at("2014-07-03"), None),
    (20, 405, None),
    (21, 3, at("2011-05-05"), at("2011-05-06"), 1, 1, 52),
    (22, 3, at("1500-03-01 12:00"), at("1582-10-10 12:00"), 1, 1, 1),
    (23,),
    (24,),
    (
        2**62 + 1,
        3,
        at("2015-06-01"),
        at("2015-06-04 00:00:00.000001"),
        2,
        2,
        56,
        130,
        85,
        39.0,
        99,
        160.0,
        60.0,
    ),
    *(
        (
            100 + n,
            1,
            at(f"2014-08-{1 + n % 5:02d}"),
            at(f"2014-08-{1 + n % 7:02d}"),
            1,
            1,
            n,
        )
        for n in range(24)
    ),
]


def _make_message(message_id, batch_id, op, change_day, arrival_day, *encounter):
    return (
        message_id,
        batch_id,
        op,
        at(f"2016-01-{change_day}"),
        at(f"2016-01-{arrival_day}"),
        *encounter,
    )


FEED = [
    _make_message(1, 1, "U", "02", "02", 1, 3, at("2012-01-01"), None, 1, 1, 33),
    _make_message(
        2,
        1,
        "U",
        "01",
        "09",
        1,
        2,
        at("2014-01-01"),
        at("2014-01-09"),
        1,
        1,
        33,
        1,
        1,
        1.0,
        1,
        1.0,
        1.0,
    ),
    _make_message(3, 1, "U", "03", "03 01:00", *ENCOUNTERS[2]),
    _make_message(4, 1, "D", "03", "03 01:00:00.000001", 21),
    _make_message(5, 2, "U", "02", "11", 21, 3, at("2011-05-05")),
    _make_message(6, 2, "D", "04", "04", 7),
    _make_message(7, 2, "I", "04", "04", 7, 2, at("2015-01-02"), None, 1, 1, 35),
    *[_make_message(8, 3, "I", "05", "05", 500, 2, at("2016-01-05"), None, 1, 1, 36)]
    * 12,
    _make_message(9, 4, "I", "06", "06", 500, 3, at("2016-01-06")),
    _make_message(10, 4, "I", "06", "06", 501, 404, at("2016-01-06")),
    _make_message(11, 4, "I", "05", "06", 501, 2, at("2016-01-06")),
    _make_message(12, 5, "I", "07", "07", None, 2),
    _make_message(13, 5, "I", "07", "07", None, 2),
    _make_message(14, 6, "I", "07", "07", 11, 4, None),
    _make_message(15, 6, "I", "07", "07", 11, 404, at("2014-06-01")),
    _make_message(16, 7, "u", "08", "08", 12, 2, at("2014-01-01")),
    _make_message(17, 7, "X", "08", "08", None),
    _make_message(18, 7, "D", "08", "08", 999),
    _make_message(19, 7, "U", "08", "08", -(2**63), 2, at("2008-01-01")),
    _make_message(20, 7, "U", "08", "08", *ENCOUNTERS[9]),
    _make_message(4, 1, "D", "03", "03 01:00:00.000001", 21),
]

COUNTY_HEADER = "date,county,state,fips,cases,deaths"
COUNTY_FILES = {
    ("clean.csv", "2020-03-09"): [
        COUNTY_HEADER,
        "2020-03-01,Ash,Oz,01001,6,1",
        "2020-03-01,Ash,Oz,01001,6,1",
        ' 2020-03-02 ,Ash,Oz,01001," +9 ",',
        "2020-03-07,Ash,Oz,01001,2147483647,-0",
        "2020-03-08,Ash,Oz,01001,-2147483648,007",
        "2020-03-09,Ash,Oz,01001,,1",
        "2020-04-20,Ash,Oz,01001,12,1",
        '2020-03-07,"Elm, ""Upper""",Oz,"",3,0',
        '2020-03-07,"",Øz ,,4,0',
        "2020-03-07,Ash ,Oz,\\N,4,0",
        ",,,,,",
    ],
    ("revised.csv", "2020-04-15"): [
        COUNTY_HEADER,
        "2020-03-01,Ash,Oz,,5,",
        "2020-03-07,Ash ,Oz,1,,0",
    ],
    ("odd years.csv", "2020-04-16"): [
        COUNTY_HEADER,
        *(
            f"{day},Yew,Oz,1,,1"
            for day in ("0001-01-01", "0202-03-01", "1582-10-10", "9999-12-31")
        ),
    ],
    ("early.csv", "2020-03-02"): [
        COUNTY_HEADER,
        "2020-03-02,Ash,Oz,1,1,1",
        "2020-02-29,Ash,Oz,1,1,1",
    ],
    ("other header.csv", "2020-03-03"): [
        'day,,"a,b",d,e,f',
        "2020-03-03,Fir,Oz,9223372036854775808,1,1",
    ],
    ("broken header.csv", "2020-03-03"): ['da"te', "2020-03-04,Fir,Oz,2,2,2"],
    ("only header.csv", "2020-03-03"): [COUNTY_HEADER],
    ("unclean.csv", "2020-05-01"): [
        COUNTY_HEADER,
        "2020-03-14,Ash,Oz,01001,10,1",
        COUNTY_HEADER,
        "",
        "2020-03-15,Ash,Oz,1,1",
        "2020-03-15,Ash,Oz,1,1,1,",
        '2020-03-15,A"sh,Oz,1,1,1',
        '2020-03-15,"Ash" ,Oz,1,1,1',
        '2020-03-15,"Ash,Oz,1,1,1',
        '2020-03-15,"A"s"h",Oz,1,1,1',
        *(
            f"{day},Ash,Oz,1,x,1"
            for day in (
                "2021-02-29",
                "2020-3-1",
                "0000-01-01",
                '""',
                " ",
                "2020-03-01T00",
            )
        ),
        *(
            f"2020-03-16,Ash,Oz,1,1,{count}"
            for count in ("2147483648", "1.0", '""', " ", "١", "1e3", "\t1", "- 1")
        ),
    ],
}

SURVEILLANCE_HEADER = "region\tweek\tweek_end_date\tcli\tili"
SURVEILLANCE_FILES = {
    ("clean.txt", "2020-03-09"): [
        SURVEILLANCE_HEADER,
        "North\t2020-W10\t3/7/2020\t1.5\t2",
        '"South\t ""A"""\t""\t 03/07/2020 \t2.5E-1\t -.5 ',
        "East,West\t\t3/14/2020\t\t4.",
        "\t2020-W11\t3/14/2020\t1\t1",
        "North\t2020-W11\t\t1\t1",
    ],
    ("revised.txt", "2020-03-20"): [
        SURVEILLANCE_HEADER,
        "North\t\t03/07/2020\t\t8",
        "North\tW1\t1/2/2021\t1\t1",
    ],
    ("unclean.txt", "2020-03-08"): [
        SURVEILLANCE_HEADER,
        "North\told\t3/7/2020\t9\t9",
        "North\tW\t3/7/2020\t1",
        *(
            f"North\tW\t{day}\t1\t1"
            for day in ("13/7/2020", "2/30/2020", "3/7/20", "2020-03-07", "003/7/2020")
        ),
        *(
            f"North\tW\t3/7/2020\t{share}\t1"
            for share in ("NaN", "Infinity", "1e999", "1d", "0x1p3", ".", "1,5", "1e")
        ),
    ],
}


def _lines(files):
    numbered_lines = [
        (file_name, line_no, at(arrived_at), text)
        for (file_name, arrived_at), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


_CELLS = [
    TINY,
    -1.9,
    2.5,
    NAN,
    None,
    0.0,
    -0.0,
    INF,
    -INF,
    2.0**63,
    -(2.0**63),
    1e19,
    -987987987.0,
    -987987987.5,
]
_CELLS += [5.397605346934028e-78, 5.4e-78, -TINY, 7.0, 2.0**63 - 1024]
SURVEY_FRAME = [
    (row, *(_CELLS[(row + column) % len(_CELLS)] for column in range(46)))
    for row in range(len(_CELLS))
]

_FULL_WIDTHS = {f"V{number:02d}": 8 for number in range(1, 47)}
_MIXED_WIDTHS = {name: 3 + index % 6 for index, name in enumerate(_FULL_WIDTHS)}
_VALUES = [
    0,
    1,
    -118.625,
    None,
    b"_",
    b"A",
    b"Z",
    0.1,
    -1.9,
    1e30,
    -987987987,
    b"\xff" * 8,
    b"A\x00\x01",
    b" " * 8,
]
_OBSERVATIONS = [
    [_VALUES[(row + column) % len(_VALUES)] for column in range(46)]
    for row in range(25)
]
_VALID_XPORT_FILE = build_transport_file(_FULL_WIDTHS, _OBSERVATIONS)
SURVEY_FILES = {
    "sound.xpt": _VALID_XPORT_FILE,
    "mixed widths+1.xpt": build_transport_file(_MIXED_WIDTHS, _OBSERVATIONS[:11]),
    "no observations.xpt": build_transport_file(_FULL_WIDTHS, []),
    "unpadded.xpt": build_transport_file(_FULL_WIDTHS, _OBSERVATIONS[:1])[:-32],
    "cut in a row.xpt": _VALID_XPORT_FILE[:-100],
    "cut in the headers.xpt": _VALID_XPORT_FILE[:1000],
    "cut in the last header.xpt": _VALID_XPORT_FILE[:7190],
    "cut early.xpt": _VALID_XPORT_FILE[:60],
    "too much padding.xpt": _VALID_XPORT_FILE + b" " * 80,
    "dirty padding.xpt": _VALID_XPORT_FILE + b" x",
    "two datasets.xpt": _VALID_XPORT_FILE + _VALID_XPORT_FILE[240:7200].ljust(368 * 20),
    "45 variables.xpt": build_transport_file(
        dict(list(_FULL_WIDTHS.items())[:45]), [[1] * 45]
    ),
    "a text variable.xpt": build_transport_file(
        _FULL_WIDTHS, [["a", *[1] * 45]], texts=("V01",)
    ),
    "bad count.xpt": _VALID_XPORT_FILE[:614] + b"00x6" + _VALID_XPORT_FILE[618:],
    "page.xpt": b"<html>not found</html>",
    "empty.xpt": b"",
}


def _mrn(value):
    return {"system": "urn:example:mrn", "value": value}


def _make_patient_json(
    resource_id, *identifiers, replaced_by=None, version=None, **fields
):
    if replaced_by is not None:
        fields["link"] = [
            {"type": "replaced-by", "other": {"reference": f"Patient/{replaced_by}"}}
        ]
    document = {
        "id": resource_id,
        "meta": {"versionId": version},
        "identifier": identifiers,
        **fields,
    }
    return json.dumps(document, indent=2)


FHIR_TEXTS = [
    _make_patient_json(
        "a",
        _mrn("000000002"),
        _mrn("000000002"),
        version="9",
        replaced_by="nobody",
        active=True,
    ),
    _make_patient_json(
        "a",
        _mrn("4"),
        _mrn("404"),
        version="10",
        replaced_by="b",
        active="true",
        birthDate="1980-02-29",
    ),
    _make_patient_json(
        "a", version=11, replaced_by="c", birthDate="1981-02-29", gender=1, active=1
    ),
    _make_patient_json(
        "b", _mrn("000000000"), version="1234567890", birthDate="1980", active=False
    ).replace("\n", "\r\n"),
    _make_patient_json(
        "b", _mrn(""), _mrn(4), version="", replaced_by="B", birthDate=" 1980-02-29"
    ),
    _make_patient_json(
        "c", _mrn("000000000"), {"system": "", "value": "x"}, replaced_by="c"
    ),
    _make_patient_json(
        "d",
        {"system": "s:1", "value": "2"},
        {"system": "", "value": "x"},
        replaced_by="e",
    ),
    _make_patient_json(
        "e", {"system": "s", "value": "1:2"}, _mrn("8"), _mrn("9"), replaced_by="d"
    ),
    _make_patient_json(
        "f", {"system": "other", "value": "4"}, _mrn("04"), replaced_by="d"
    ),
    _make_patient_json(
        "",
        None,
        "bare",
        {"value": None},
        {"system": {"b": 1}, "value": [1.5]},
        _mrn('q"\\\t\né😀'),
    ),
    _make_patient_json("control", _mrn("\x0b\\\x1f\x1f\\u001F\x7f")),
    _make_patient_json(
        7,
        _mrn("404"),
        name=[
            {"use": "usual", "family": "No"},
            {"use": "official", "given": ["Yes", "No"]},
        ],
    ),
    _make_patient_json(
        None, name=[{"family": " Ümit ", "given": "not an array"}, {"family": "No"}]
    ),
    _make_patient_json("g", name=[None, {"family": "No"}], replaced_by=""),
    _make_patient_json(
        "h",
        name={"family": "No"},
        link=[{"type": "refer", "other": {"reference": "Patient/a"}}, 1],
    ),
    _make_patient_json(
        "i",
        link=[
            {"type": "replaced-by", "other": {"reference": target}}
            for target in (5, "Group/a", "Patient/h")
        ],
    ),
    '{"id":"first","id":"last","identifier":[{"value":"1"}],"identifier":{"system":"s","value":"v"}}',
    ' \t{"ID":"upper","Identifier":[1],"x":{"identifier":[]},"a.b":1,"a":{"b":2},"":[[],[[true]]],"it\'s \\"?":{}}\r\n',
    '{"identifier":null,"n":[1e2,-0.0,1.50,123456789012345678901234567890123456789012],"s":"\\u0041\\/\\\\n"}',
    '{"identifier":"[1]","id":"\\u0061x"}',
    '{"identifier":12.5}',
    '{"identifier":false}',
    "{}",
    "{}",
    '{"deep":' + "[" * 60 + "]" * 60 + "}",
    *(
        _make_patient_json(
            f"n{n}", _mrn(f"link{n}"), _mrn(f"link{n + 1}"), replaced_by=f"n{n + 1}"
        )
        for n in range(11)
    ),
    _make_patient_json("n11"),
    *(
        "",
        " ",
        "null",
        "[{}]",
        '"{}"',
        '{"id":"cut',
        '{"id":"x"} trailing',
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
    ),
    *(
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":"raw\ttab"}',
        "\ufeff{}",
        '{"a":1} // note',
        None,
    ),
]
LEGACY_FILES = [
    '{\r\n "id": "При",\r\n\r\n\t"name": [{"family": "Ёж\\\\"}] \r\n}\r\n'.encode(
        "cp1251"
    ),
    b"\xcf\xf0\xe8\x98\rlone\n\n\n",
    b"\n",
    b"no end",
    b"",
]
_CONTENTS = [
    *((text, None) for text in FHIR_TEXTS),
    *((None, content) for content in LEGACY_FILES),
]
FHIR_FILES = [
    (
        3 * index,
        f'{index}\t"\\.json',
        at(("2020-04-15", "2020-03-31 23:59:59", "2020-04-01")[index % 3]),
        *content,
    )
    for index, content in enumerate(_CONTENTS)
]

EDGE_CASE_TABLES = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "departments": [
        (1, "Ward", "ward"),
        (2, "Ward", None),
        (3, None, "clinic"),
        (4, "Old", "ward"),
        (5, "Unused", ""),
    ],
    "providers": [
        (1, "Ada", 1),
        (2, None, 3),
        (3, "Ada", 99),
        (4, "Old", 4),
        (5, "Unused", None),
    ],
    "diseases": [
        *((n, 1, code, n == 0) for n, code in enumerate("bBb😀\uffee")),
        (6, 2),
        (7, 9, "x"),
        (8, 999),
        (9,),
    ],
    "medications": [
        *((n, 1, "r", Decimal("9999999.99")) for n in (1, 2)),
        (3, 2),
        (4, 9),
        (5, 999),
        (6,),
    ],
    "encounter_feed": FEED,
    "county_lines": _lines(COUNTY_FILES),
    "surveillance_lines": _lines(SURVEILLANCE_FILES),
    "survey_files": [
        (file_id, *entry) for file_id, entry in enumerate(SURVEY_FILES.items())
    ],
    "survey_frame": SURVEY_FRAME,
    "fhir_files": FHIR_FILES,
}
