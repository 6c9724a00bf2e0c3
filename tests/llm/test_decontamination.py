"""Tests for positional-index phrase search, checked against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from chartmill.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    measure_contamination,
)
from chartmill.llm.phrase_index import document_lengths, build_positional_postings
from chartmill.llm.queries import benchmark_contamination
from tests.llm.support import (
    SCHEMAS,
    make_numbered_documents,
    generate_text,
    words,
    write_corpus,
)
from tests.support import as_multiset, make_df, read_table_records


def split(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def extract_ngrams(text, width):
    tokens = split(text)
    return [
        tokens[start : start + width]
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    ]


def reference_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in extract_ngrams(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(tokens) - width + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(tokens), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def test_sample_contamination_matches_reference(sample):
    docs, items = (
        [tuple(row.values())[:2] for row in read_table_records(sample.data_dir, table)]
        for table in ("documents", "benchmark")
    )
    expected = list(reference_contamination(docs, items))
    assert any(row[-1] for row in expected)
    assert as_multiset(
        sample.run(benchmark_contamination).drop("n_near_items")
    ) == as_multiset(expected)


def test_edge_case_items_and_documents_match_reference(strained, tmp_path):
    item = words("item", 25)
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:20])),
        (2, "Émile Zola"),
        (2, "émile zola"),
        (3, "la " * 12),
    ]
    items += [(4, None), (5, "?!"), (None, "anonymous"), (6, "solo"), (6, "solo")]
    texts = [None, "", "...", " ".join(item[:9]), ",\n_".join(item[3:17]).upper()]
    texts += ["ÉMILE ZOLA", "Émile, ZOLA anonymous"]
    texts += [
        "la " * 9,
        "la " * 3000,
        f"{generate_text(1, 100_000)} {' '.join(item[-10:])}",
        "solo solos solo Solo",
    ]
    docs = [*enumerate(texts), *[(None, "solo"), (4, "one solo")] * 2]
    result = benchmark_contamination(
        strained, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert as_multiset(result.drop("n_near_items")) == as_multiset(
        reference_contamination(docs, items)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_proximity_search_matches_reference(narrow, slop):
    rng = random.Random(slop)
    texts = [
        " ".join(rng.choices("abcdefg", range(1, 8), k=rng.randint(0, 90)))
        for _ in range(40)
    ]
    items = list(
        enumerate(
            " ".join(rng.choices("abcdefg", k=rng.randint(1, 7))) for _ in range(12)
        )
    )

    def find_reference_matches(tokens, ngram):
        for start in range(-len(ngram) - slop, len(tokens)):
            token_by_position = dict(enumerate(tokens))
            offsets = [
                [
                    d
                    for d in range(slop + 1)
                    if token_by_position.get(start + i + d) == word
                ]
                for i, word in enumerate(ngram)
            ]
            if all(offsets) and min(map(min, offsets)) == 0:
                yield start, len(ngram), max(map(min, offsets)) == 0

    expected = [
        (doc_id, *match, item_id, item_start)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        for item_start, ngram in enumerate(extract_ngrams(item, 4))
        for match in find_reference_matches(split(text), ngram)
    ]
    matches = find_benchmark_matches(
        make_numbered_documents(narrow, texts),
        make_df(narrow, SCHEMAS["benchmark"], items),
        4,
        slop,
    )
    assert as_multiset(matches) == as_multiset(expected)


def test_edited_quotation_is_a_near_match_but_not_contaminated(narrow):
    item = words("item", 10)
    docs = make_numbered_documents(
        narrow,
        [
            " ".join(item),
            " ".join([*item[:4], "really", *item[4:]]),
            generate_text(2, 30),
            None,
        ],
    )
    benchmark = make_df(narrow, "item_id string, text string", [("q1", " ".join(item))])
    result = measure_contamination(docs, benchmark).select(
        "doc_id", "items", "near_items"
    )
    assert as_multiset(result) == as_multiset(
        [(0, ["q1"], []), (1, [], ["q1"]), (2, [], []), (3, [], [])]
    )
    assert as_multiset(drop_contaminated(docs, benchmark)) == as_multiset(
        docs.filter("doc_id > 0")
    )
    with pytest.raises(ValueError, match="window"):
        drop_contaminated(docs, benchmark, window_words=64)


def test_full_index_contains_every_word(narrow):
    postings = build_positional_postings(
        make_numbered_documents(narrow, ["a b A", None])
    )
    assert (postings.count(), postings.select("term").distinct().count()) == (5, 3)
    assert dict(document_lengths(postings).select("key_id", "n_words").collect()) == {
        0: 3,
        1: 0,
    }
