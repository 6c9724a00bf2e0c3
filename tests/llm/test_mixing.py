"""Tests for token budgets against hand-computed values and for sampling against an epoch-by-epoch reference."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, lit, shiftrightunsigned, xxhash64

from chartmill.llm.mixing import WILDCARD, Mixture, compute_leaf_budgets, sample_mixture
from chartmill.llm.queries import TRAINING_MIXTURE, training_mixture
from tests.support import as_multiset, make_df, read_table_records

DOCS_SCHEMA = "doc_id bigint, domain string, lang string, source string, n_tokens bigint, text string"
# Available tokens per (domain, lang, source) leaf.
TOKENS_BY_LEAF = {
    ("web", "en", "a"): 10_000,
    ("web", "en", "b"): 50,
    ("web", "de", "c"): 100,
    ("books", "en", "d"): 150,
    ("books", "de", "e"): 400,
}


def compute_budgets(spark, **settings):
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(n, *path, tokens) for n, (path, tokens) in enumerate(TOKENS_BY_LEAF.items())],
    )
    return [
        row.budget
        for row in compute_leaf_budgets(docs, Mixture(**settings))
        .orderBy("source")
        .collect()
    ]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (
            {"tokens": 400, "weights": {("web",): 1, ("books",): 3}},
            [25, 25, 50, 150, 150],
        ),
        # The shortfall of b (25) is reallocated to a, and that of c (50) to web/en. Books are unaffected.
        ({"tokens": 600}, [150, 50, 100, 150, 150]),
        # e covers the shortfall of d. Budget is reallocated to web only once both are exhausted.
        ({"tokens": 1000}, [350, 50, 100, 150, 350]),
        ({"tokens": 2000}, [1300, 50, 100, 150, 400]),
        ({"tokens": 10**15, "max_epochs": 2}, [20_000, 100, 200, 300, 800]),
        (
            {"tokens": 201, "weights": {(WILDCARD, "de"): 0, ("books", "de"): 3}},
            [51, 50, 0, 25, 75],
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    narrow, settings, expected
):
    assert compute_budgets(narrow, **settings) == expected


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(6)
    leaves = [("web", "en", "hot")] * 4 + [
        ("web", "en", "b"),
        ("web", None, "c"),
        ("books", "en", None),
    ]
    return [
        (n, *rng.choice(leaves), rng.choice([None, -1, *range(60)]), f"text {n}")
        for n in range(1500)
    ]


def test_each_leaf_fills_its_budget_in_seeded_order_per_epoch(strained, skewed):
    mixture = Mixture(share=1.1, max_epochs=3, seed=5)
    docs = make_df(strained, DOCS_SCHEMA, skewed)
    key_cols = [col("doc_id"), xxhash64("doc_id", "text")]
    sort_keys = array(
        *(
            shiftrightunsigned(xxhash64(lit(5), lit(epoch), *key_cols), 11)
            for epoch in range(3)
        )
    )
    sort_keys_by_doc = dict(docs.select("doc_id", sort_keys).collect())

    expected = []
    for *path, _, _, remaining_budget in compute_leaf_budgets(docs, mixture).collect():
        leaf_rows = [
            row
            for row in skewed
            if [name or "" for name in row[1:4]] == path and (row[4] or 0) > 0
        ]
        for epoch in range(3):
            for row in sorted(
                leaf_rows, key=lambda row, epoch=epoch: sort_keys_by_doc[row[0]][epoch]
            ):
                if taken_tokens := min(remaining_budget, row[4]):
                    expected.append((row[0], epoch, taken_tokens))
                    remaining_budget -= taken_tokens
    assert sum(row[2] for row in expected) == round(
        1.1 * sum(max(row[4] or 0, 0) for row in skewed)
    )
    assert as_multiset(
        sample_mixture(docs.repartition(3), mixture).select(
            "doc_id", "epoch", "taken_tokens"
        )
    ) == as_multiset(expected)
    assert as_multiset(
        sample_mixture(docs, replace(mixture, seed=6)).select(
            "doc_id", "epoch", "taken_tokens"
        )
    ) != as_multiset(expected)


def test_duplicate_rows_are_sampled_together(narrow):
    docs = make_df(narrow, DOCS_SCHEMA, [(None, "web", "en", "a", 10, "same")] * 3)
    sampled = sample_mixture(docs, Mixture(tokens=44, max_epochs=2)).select(
        "epoch", "taken_tokens"
    )
    assert as_multiset(sampled) == Counter({(0, 10): 3, (1, 5): 3})


def test_training_mixture_matches_budget_and_weights_on_sample_data(larger_sample):
    available_tokens = sum(
        len(row["text"].split())
        for row in read_table_records(larger_sample.data_dir, "documents")
    )
    tokens_by_domain = dict(
        larger_sample.run(training_mixture)
        .groupBy("domain")
        .sum("taken_tokens")
        .collect()
    )
    assert sum(tokens_by_domain.values()) == round(
        TRAINING_MIXTURE.share * available_tokens
    )
    shares = {
        domain: round(100 * tokens / sum(tokens_by_domain.values()), 2)
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == {"web": 50, "news": 20, "books": 15, "reference": 15}


@pytest.mark.parametrize(
    "settings",
    [{"max_epochs": 0}, {"weights": {("a",): -1}}, {"weights": {tuple("abcd"): 1}}],
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError, match="weight"):
        Mixture(**settings)
