"""Tests for WARC round trips and capture assembly, using synthetic and partly corrupted archives."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

from chartmill.llm.queries import archived_pages
from chartmill.llm.warc import (
    RECORDS_PER_ROW,
    assemble_captures,
    read_records,
    write_archives,
)
from chartmill.llm.warc_records import BLANK_LINE, parse_records
from tests.llm.support import SCHEMAS, with_clashing_columns, write_corpus
from tests.support import as_multiset, make_df, read_table_records


def record(record_type, record_id, *concurrent_ids, block=b"x", extra=""):
    links = "".join(
        f"warc-concurrent-to: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}{extra}Content-Length: {len(block)}"
    return header.encode() + BLANK_LINE + block + BLANK_LINE


EDGE_CASE_PAYLOADS = [
    "",
    "é🙂\0",
    "\r",
    "\r\n",
    "\r\n\r\n",
    "a\r\n\r\n\r\n",
    "\n\r\n\r",
    record("response", "inner").decode() * 2,
]


def test_pages_round_trip_with_digests_and_revisits(strained, sample, tmp_path):
    htmls = [page["html"] for page in read_table_records(sample.data_dir, "pages")] + [
        *EDGE_CASE_PAYLOADS,
        None,
        *["hot"] * 40,
        *EDGE_CASE_PAYLOADS,
    ]
    pages = [
        (1000 - n, [None, "http://a/b c\r\nX: y", "é"][n % 3], html)
        for n, html in enumerate(htmls)
    ]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *dedup_fields, 1, 1))
    assert as_multiset(
        archived_pages(strained, write_corpus(tmp_path, pages=pages))
    ) == as_multiset(expected)


def test_archives_are_gzipped_per_record_and_preserve_payloads(narrow, tmp_path):
    htmls = [*EDGE_CASE_PAYLOADS, "large" * 4_000_000]
    pages_df = make_df(
        narrow,
        SCHEMAS["pages"],
        [(n, f"http://h/{n}", html) for n, html in enumerate(htmls)],
    )
    archive_dir = write_archives(with_clashing_columns(pages_df), str(tmp_path))

    n_members = 0
    for file in Path(archive_dir).glob("*.warc.gz"):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            header, _, body = decompressor.decompress(data).partition(BLANK_LINE)
            if header:
                assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
                    b"Content-Length: %d" % (len(body) - 4)
                )
            data = decompressor.unused_data
            n_members = n_members + bool(header)
    assert n_members == 3 * len(htmls)

    captures_df = assemble_captures(read_records(narrow, archive_dir)).select(
        "response.target_uri", "response.payload"
    )
    assert dict(captures_df.collect()) == {
        f"http://h/{n}": html.encode() for n, html in enumerate(htmls)
    }


def test_small_payloads_null_ids_and_duplicate_rows(narrow, tmp_path):
    rows = [
        (1, "a", "xy"),
        (2, "b", "xy"),
        (None, "c", "xyz"),
        (4, "d", "xyz"),
        (4, "d", "xyz"),
    ]
    archive_dir = write_archives(
        make_df(narrow, SCHEMAS["pages"], rows), str(tmp_path), min_revisit_bytes=3
    )
    record_types_df = assemble_captures(read_records(narrow, archive_dir)).select(
        "response.target_uri", "response.record_type"
    )
    assert as_multiset(record_types_df) == as_multiset(
        [("a", "response"), ("b", "response"), ("c", "revisit"), ("d", "response")]
    )


def test_records_are_joined_in_either_direction_and_across_files(narrow, tmp_path):
    first_archive = (
        record("warcinfo", "info")
        + record("response", "r1")
        + record("request", "q2")
        + record("request", "lost")
    )
    second_archive = (
        record("request", "q1", "r1")
        + record("response", "r2", "q2")
        + record("metadata", "m2", "q2")
    )
    second_archive += (
        record("metadata", "m1", "gone", "r1", "r2")
        + record("resource", "r3")
        + record("request", "q1", "r1")
    )
    (tmp_path / "a.warc").write_bytes(first_archive)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(second_archive))
    captures_df = assemble_captures(read_records(narrow, str(tmp_path)))
    members_df = captures_df.select(
        "capture_id", "response.record_type", "requests.record_id", "metadata.record_id"
    )
    assert as_multiset(members_df) == as_multiset(
        [
            ("<r1>", "response", ["<q1>"], ["<m1>"]),
            ("<r2>", "response", ["<q2>"], ["<m2>"]),
            ("<r3>", "resource", [], []),
            ("<lost>", None, ["<lost>"], []),
        ]
    )


def test_large_capture_is_split_across_rows(narrow, tmp_path):
    n_metadata_records = 3 * RECORDS_PER_ROW
    metadata_records = b"".join(
        record("metadata", n, "r") for n in range(n_metadata_records)
    )
    (tmp_path / "a.warc").write_bytes(record("response", "r") + metadata_records)
    parts = (
        assemble_captures(read_records(narrow, str(tmp_path))).orderBy("part").collect()
    )
    assert [part.response is not None for part in parts] == [True, False, False]
    assert sum(len(part.metadata) for part in parts) == n_metadata_records


def test_parser_reports_corrupt_records_and_continues():
    archive = (
        b"junk\r\n\r\nmore junk"
        + record("resource", "a", extra=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n")
        + record("resource", "b", block=b"longer").replace(b"Length: 6", b"Length: 1")
        + record("resource", "c", extra="WARC-Target-URI: folded\r\n\tline\r\n")
        + record("resource", "d", block=b"cut off here")[:-9]
    )
    parsed_records = list(parse_records(iter(archive.split(BLANK_LINE)), True))
    problems = [row.get("problem") for row in parsed_records]
    assert problems == [
        "not_a_record",
        "digest_mismatch",
        "wrong_length",
        None,
        "wrong_length",
    ]
    assert parsed_records[3]["target_uri"] == "folded line"


def test_reference_chains_of_any_length_resolve_to_their_capture(narrow, tmp_path):
    # A reference chain between two responses, with m3 equidistant from both.
    chain = (
        record("response", "r2")
        + record("request", "q1", "r2")
        + record("metadata", "m2", "q1")
    )
    chain += (
        record("metadata", "m3", "m2", "m4")
        + record("metadata", "m4", "q5")
        + record("request", "q5", "r1")
    )
    # A branch that passes through a missing record and ends in a cycle, plus a cycle not linked to any response.
    branch = (
        record("response", "r1")
        + record("metadata", "b1", "m2", "gone")
        + record("metadata", "b2", "gone", "b3")
    )
    branch += (
        record("metadata", "b3", "b2", "b3")
        + record("metadata", "x", "y")
        + record("metadata", "y", "x")
    )
    (tmp_path / "a.warc").write_bytes(chain)
    (tmp_path / "b.warc").write_bytes(branch)
    captures_df = assemble_captures(read_records(narrow, str(tmp_path)))
    assert as_multiset(
        captures_df.select("capture_id", "requests.record_id", "metadata.record_id")
    ) == as_multiset(
        [
            ("<r1>", ["<q5>"], ["<m3>", "<m4>"]),
            ("<r2>", ["<q1>"], ["<m2>", "<b1>", "<b2>", "<b3>"]),
            ("<x>", [], ["<x>"]),
            ("<y>", [], ["<y>"]),
        ]
    )
