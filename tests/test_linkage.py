"""Tests for probabilistic record linkage against brute-force pairwise scoring. All patient data is synthetic."""

import json
import math
import random
import re
import unicodedata
from functools import cache
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from chartmill.operators import linkage
from chartmill.plans import identity
from chartmill.sources.documents import parse_documents
from tests.brute_force import compute_clusters
from tests.support import as_multiset, make_df
from tests.test_fhir import documents, marks, get_typed_at_path

HOME_ADDRESS = {"line": ["1 Elm Road"], "postalCode": "01001"}


def make_patient(family, given, birth_date, *addresses, **extra_fields):
    return {
        "name": [{"family": family, "given": [given]}],
        "birthDate": birth_date,
        "address": list(addresses),
        **extra_fields,
    }


def get_spark_matches(spark, docs):
    df = make_df(
        spark,
        "file_id bigint, text string",
        [(file_id, json.dumps(doc)) for file_id, doc in docs.items()],
    )
    return {
        row[:2]
        for row in identity.find_probable_matches(
            parse_documents(df, col("text"))
        ).collect()
    }


def folded(text):
    transliterated = (text or "").lower().replace("ł", "l").replace("ø", "o")
    return (
        "".join(filter(str.isalnum, unicodedata.normalize("NFD", transliterated)))
        or None
    )


def extract_profiles(doc):
    birth_date = (
        re.match(r"\d{4}(-\d\d){0,2}", get_typed_at_path(str, doc, "birthDate") or "")
        or [None]
    )[0]
    gender = folded(get_typed_at_path(str, doc, "gender"))
    for name, address in product(
        get_typed_at_path(list, doc, "name") or [],
        get_typed_at_path(list, doc, "address") or [None],
    ):
        for given in get_typed_at_path(list, name, "given") or []:
            yield {
                "family": folded(get_typed_at_path(str, name, "family")),
                "given": folded(given),
                "born": birth_date,
                "birth_year": birth_date and birth_date[:4],
                "gender": None if gender == "unknown" else gender,
                "street": folded(
                    "".join(get_typed_at_path(list, address, "line") or [])
                ),
                "postal_code": folded(get_typed_at_path(str, address, "postalCode")),
            }


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def is_probable_match(a, b):
    def get_deletion_variants(text):
        return (
            {text[:i] + text[i + 1 :] for i in range(len(text) + 1)} if text else set()
        )

    def matches_blocking_key(key):
        exact_match = all(a[name] and a[name] == b[name] for name in key.equal)
        return exact_match and (
            not key.nearly
            or get_deletion_variants(a[key.nearly])
            & get_deletion_variants(b[key.nearly])
        )

    def compute_match_weight(field):
        if not (x := a[field.column]) or not (y := b[field.column]):
            return 0
        similarity = max(1 - 2 * edits(x, y) / max(len(x), len(y)), 0)
        if field.column == "born":
            similarity = (x.startswith(y) or y.startswith(x)) * min(len(x), len(y)) / 10
        elif field.column in ("gender", "postal_code"):
            similarity = x == y
        agreement_weight = math.log2(field.same / field.different)
        disagreement_weight = math.log2((1 - field.same) / (1 - field.different))
        return similarity * agreement_weight + (1 - similarity) * disagreement_weight

    if (
        a["given"] != b["given"]
        and a["family"] != b["family"]
        or not any(map(matches_blocking_key, identity.MATCH_KEYS))
    ):
        return False
    weights = {
        field.column: compute_match_weight(field) for field in identity.COMPARISONS
    }
    is_plausible = min(weights["given"], weights["born"]) >= 0 and (
        weights["family"] >= 0 or weights["street"] > 0
    )
    return is_plausible and sum(weights.values()) >= identity.MIN_MATCH_WEIGHT


def get_brute_force_matches(docs):
    doc_features = [
        (key, marks(doc), list(extract_profiles(doc)))
        for key, doc in sorted(docs.items())
    ]
    return {
        (a, b)
        for (a, a_identifiers, a_profiles), (
            b,
            b_identifiers,
            b_profiles,
        ) in combinations(doc_features, 2)
        if not a_identifiers & b_identifiers
        and any(is_probable_match(x, y) for x in a_profiles for y in b_profiles)
    }


def groups(pairs):
    return as_multiset(
        compute_clusters(
            {
                key: [pair for pair in pairs if key in pair]
                for key in set().union(*pairs)
            }
        )
    )


def test_linkage_tolerates_typos_and_distinguishes_relatives_and_same_name_patients(
    spark,
):
    docs = {
        0: make_patient("Larsson", "Annika", "1980-11-30"),
        1: make_patient("Larsson", "Annika", "1980-02-03", HOME_ADDRESS, id="known"),
        2: make_patient("LÄRSSON", "Annika", "1980-02"),
        3: make_patient("Larson", "Annika", "1980-02-03"),
        4: make_patient(
            "Larsson", "Annika", "1980", {"line": ["Elsewhere"]}, HOME_ADDRESS
        ),
        5: make_patient("Okafor", "Annika", "1980-02-03", HOME_ADDRESS),
        6: make_patient("Larsson", "Anika", "1980-02-03", id="known"),
        7: make_patient("Larsson", "Annika", "1951-09-09"),
        8: make_patient("Larsson", "Bertil", "1980-02-03", HOME_ADDRESS),
        9: make_patient("Meyer", "Annika", "1980-02-03"),
        10: {
            "name": [
                {"family": "Wed", "given": ["A"]},
                {"family": "Meyer", "given": ["Eva", "Annika"]},
            ]
        },
        11: {},
        12: {},
    }
    docs[10]["birthDate"] = "1980-02-03"
    assert get_spark_matches(spark, docs) == {(1, 2), (1, 3), (1, 4), (1, 5), (9, 10)}


def test_duplicates_with_overlapping_identifiers_form_same_clusters_from_fewer_pairs(
    spark,
):
    rng = random.Random(3)

    def make_random_patient(birth_date):
        identifiers = [
            {"system": "s", "value": value}
            for value in rng.sample("abc", rng.randint(1, 2))
        ]
        return make_patient(
            rng.choice(["Larsson", "Larson"]),
            "Annika",
            birth_date,
            identifier=identifiers,
        )

    docs = dict(
        enumerate(
            make_random_patient(f"{1900 + rng.randrange(80)}-01-01") for _ in range(400)
        )
    )
    docs |= {
        n: make_patient("Doe", "John", "2000-01-01", id=str(n)) for n in range(400, 600)
    }
    actual = get_spark_matches(spark, docs)
    expected = get_brute_force_matches(docs)
    assert actual <= expected and groups(actual) == groups(expected)
    assert sum(a >= 400 for a, _ in actual) == 199


def test_tiling_large_block_preserves_all_candidate_pairs(strained, monkeypatch):
    monkeypatch.setattr(linkage, "PROFILES_PER_TILE", 10)
    records_df = strained.range(45).selectExpr(
        "id", "'same' AS name", "string(null) AS born"
    )
    pairs_df = linkage.generate_candidate_pairs(
        records_df,
        "id",
        [linkage.MatchKey([], nearly="name"), linkage.MatchKey(["born"])],
    )
    assert as_multiset(pairs_df.select("left.id", "right.id")) == as_multiset(
        (a, b) for b in range(45) for a in range(b + 1)
    )


@pytest.mark.parametrize(
    "job, source",
    [(identity.fhir_probable_matches, source) for source in ("odd", "empty")],
)
def test_documents_without_demographics_have_no_matches(job, source, job_results):
    assert not job_results(job, source)[1]


def test_linkage_without_identifiers_matches_brute_force_and_recovers_known_links(
    larger_sample,
):
    docs = {file["file_id"]: file["doc"] for file in documents(larger_sample)}
    clusters = compute_clusters({key: marks(doc) for key, doc in docs.items()})
    known_links = [(node, root) for node, root, _ in clusters if node != root]
    docs_without_ids = {
        key: {**doc, "id": None, "identifier": []} for key, doc in docs.items()
    }
    pairs = get_spark_matches(larger_sample.spark, docs_without_ids)
    assert groups(pairs) == groups(get_brute_force_matches(docs_without_ids))
    root_by_node = {node: root for node, root, _ in groups(pairs)}
    assert sum(
        root_by_node.get(node, node) == root_by_node.get(root, root)
        for node, root in known_links
    ) >= 0.85 * len(known_links)
    birth_years = [
        {docs[key]["birthDate"][:4] for key in pair if "birthDate" in docs[key]}
        for pair in pairs
    ]
    assert sum(len(years) > 1 for years in birth_years) <= 0.01 * len(pairs)
