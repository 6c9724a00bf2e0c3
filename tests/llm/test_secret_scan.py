"""Tests for secret scanning, checked against a plain regex reference. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.llm.queries import secret_findings
from chartmill.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from chartmill.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    build_trigram_query,
    build_trigram_postings,
)
from tests.llm.support import (
    documents,
    make_numbered_documents,
    generate_text,
    write_corpus,
)
from tests.support import as_multiset, get_query_plan, read_table_records

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_findings(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def satisfies(query, text):
    part_matches = (
        part in text.lower() if isinstance(part, str) else satisfies(part, text)
        for part in query.parts
    )
    return all(part_matches) if query.needs_all else any(part_matches)


ATOMS = st.sampled_from(
    ["a", "b", "ab", "aB", "bba", "[ab]", "[^a]", ".", "é", r"\b", "(?=a)", "(?!bbb)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(
            inner, st.sampled_from(["?", "+", "{2}", "{4}", "{0,2}", "{2,}"])
        ).map("(?:{0[0]}){0[1]}".format),
    ),
    max_leaves=8,
)


@settings(max_examples=500, deadline=None, database=None)
@given(PATTERNS, st.lists(st.text("abBé", max_size=10), min_size=20, max_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(satisfies(query, text) for text in texts if re.search(pattern, text))


def test_only_patterns_without_required_trigrams_need_a_full_scan():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert satisfies(build_trigram_query("api_?key"), "APIKEY") and not satisfies(
        build_trigram_query("api_?key"), "api key"
    )
    for pattern in ("abc|x", "(abc)?", r"abc\p{L}", "abc[a-z&&[^b]]"):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_index_contains_every_trigram_and_finds_candidates(narrow, capsys):
    texts = ["ab", "Token", "ken oke tok", "tok ken", "x" * 4094 + "TOKEN", None]
    postings = build_trigram_postings(make_numbered_documents(narrow, texts))
    expected = {
        (text.lower()[i : i + 3], n)
        for n, text in enumerate(texts[:-1])
        for i in range(len(text) - 2)
    }
    assert as_multiset(postings.select("trigram", "key_id")) == as_multiset(expected)
    candidates = find_candidates(postings, [build_trigram_query("token")])
    assert sorted(row.key_id for row in candidates.collect()) == [1, 2, 4]
    assert "Python" not in get_query_plan(candidates, capsys)


def test_indexed_rules_scan_only_candidates_from_the_given_index(narrow):
    docs = make_numbered_documents(narrow, [f"token={'a' * 32}"] * 2)
    result = find_secrets(
        docs, postings=build_trigram_postings(docs.filter("doc_id = 0"))
    )
    assert dict(result.select("doc_id", "spans.kind").collect()) == {
        0: ["assign", "hex"],
        1: ["hex"],
    }


def test_findings_match_regex_reference(strained, sample, tmp_path):
    rng = random.Random(4)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "🙂",
        "İ",
    ]
    parts += ["AKIA", "A1" * 6, "0f" * 8]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [
        None,
        f"{generate_text(1, 200_000)} secret=at-the-very-end",
        "token=12345678 " * 5000,
    ]
    texts += [
        document["text"]
        for document in read_table_records(sample.data_dir, "documents")
    ]
    rows = [*enumerate(texts), *[(None, "token=12345678"), (5, "a token=87654321")] * 2]
    result = secret_findings(strained, write_corpus(tmp_path, documents=rows))
    assert as_multiset(result) == as_multiset(reference_findings(*row) for row in rows)


def test_assignment_span_starts_at_key_but_min_length_applies_to_value(
    narrow, tmp_path
):
    spans_by_text = {
        '🙂 Token = "12345678"': "assign:2:19",
        "password = 1234567": "",
        f"secret={'0f' * 16}": "assign:0:39,hex:7:39",
        "db://me:XXXXX@host": "url_password:8:13",
    }
    result = secret_findings(
        narrow, write_corpus(tmp_path, documents=list(enumerate(spans_by_text)))
    )
    assert as_multiset(result.select("doc_id", "spans")) == as_multiset(
        enumerate(spans_by_text.values())
    )


def test_detects_known_secret_formats(narrow):
    secrets = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "1" * 12,
        "stripe": "sk_live_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": ".".join(["eyJ" + "X" * 10] * 3),
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
        "url_password": "XXXXX",
    }
    text = " é ".join(
        f"db://me:{value}@host" if kind == "url_password" else value
        for kind, value in secrets.items()
    )
    (spans,) = (
        find_secrets(make_numbered_documents(narrow, [text])).select("spans").first()
    )
    assert {kind: text[start:end] for kind, start, end in spans} == secrets


def test_masking_merges_overlapping_spans_and_preserves_other_text(narrow):
    hex_secret = "0f" * 16
    expected_by_text = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        hex_secret: "#",
        f'\ufeff🙂 token = "x{hex_secret}y" é{hex_secret}\ufeff.': '\ufeff🙂 token = "#" é#\ufeff.',
        f"{hex_secret}AKIA{'X' * 16} end": "# end",
    }
    result = mask_secrets(
        documents(narrow, [(1, text) for text in expected_by_text]), mask="#"
    )
    assert as_multiset(result.select("text")) == as_multiset(
        [text] for text in expected_by_text.values()
    )


def test_accepts_rules_without_trigrams_but_rejects_empty_rule_list(narrow):
    docs = make_numbered_documents(narrow, ["pin 1234"])
    assert find_secrets(docs, [SecretRule("pin", r"\d{4}")]).first().spans == [
        ("pin", 4, 8)
    ]
    with pytest.raises(ValueError, match="rule"):
        find_secrets(docs, [])
