"""Tests for compression-distance toxicity scoring. The insults are synthetic nonsense words."""

import random

import pytest
from pyspark.sql.functions import col, crc32

from chartmill.llm.queries import (
    TOXICITY_THRESHOLD,
    get_toxicity_model,
    toxicity_scores,
)
from chartmill.llm.toxicity import (
    WINDOW_BYTES,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    make_numbered_documents,
    generate_text,
    words,
    write_corpus,
)
from tests.support import make_df, read_table_records

INSULTS = "grux zwyph fjorgle pwagh chuzzwit vexqua".split()
LABELLED_SCHEMA = "text string, toxic int"
# Chosen so that its hash is smaller than that of any other three-word shingle in these texts.
NOTICE = "open licence 50558"


def insulting(seed, n_words=120, n_insults=4):
    rng = random.Random(seed)
    tokens = words(seed, n_words)
    for insult in rng.choices(INSULTS, k=n_insults):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(narrow):
    near_duplicates = [
        (f"{insulting('copied')} {generate_text(n, 1)}", 1) for n in range(40)
    ]
    examples = [
        *((insulting(n), 1) for n in range(50)),
        *((generate_text(-n, 120), 0) for n in range(100, 400)),
    ]
    return train_toxicity_model(
        make_df(
            narrow,
            LABELLED_SCHEMA,
            [*examples, *near_duplicates, (None, 0), ("", 0), ("x", None)],
        )
    )


def test_classifies_unseen_texts(model):
    assert all(
        model.score(insulting(f"new {n}")) >= TOXICITY_THRESHOLD for n in range(50)
    )
    assert all(model.score(generate_text(f"new {n}", 200)) < 0.1 for n in range(50))


def test_detects_toxic_passage_in_long_text_regardless_of_case(model):
    long_text = generate_text("long", 100_000)
    assert model.score(long_text) < 0.1
    assert (
        model.score(f"{long_text} {insulting(1000, n_insults=12).upper()}")
        >= TOXICITY_THRESHOLD
    )


def test_detects_words_at_window_boundaries(model):
    for padding in range(0, 2 * WINDOW_BYTES, 3):
        assert (
            model.dictionaries.window_gains(
                f"{generate_text(1, 200)[:padding]} fjorgle {generate_text(2, 9)}"
            ).max()
            > 4
        )


def test_benign_words_from_heavily_duplicated_toxic_text_score_low(model):
    assert model.score(generate_text("copied", 120)) < 0.1


def train_test_model(spark, toxic_texts):
    benign_examples = [(generate_text(-n, 120), 0) for n in range(100, 400)]
    return train_toxicity_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*((text, 1) for text in toxic_texts), *benign_examples],
        )
    )


def test_unrelated_texts_sharing_a_line_are_counted_separately(narrow):
    texts = [
        *map(insulting, range(50)),
        *(f"{insulting('copied')} {generate_text(n, 1)}" for n in range(40)),
    ]
    trained_model = train_test_model(narrow, [f"{NOTICE}\n{text}" for text in texts])
    assert all(
        trained_model.score(insulting(f"new {n}")) >= TOXICITY_THRESHOLD
        for n in range(20)
    )
    assert trained_model.score(generate_text("copied", 120)) < 0.1


def test_learns_words_present_in_only_some_near_duplicates(strained):
    texts = [
        f"{generate_text(n, 400)}{suffix}"
        for n in range(12)
        for suffix in ("", " fjorgle")
    ]
    assert b"fjorgle" in train_test_model(strained, texts).dictionaries.toxic


def test_null_and_empty_texts_get_the_lowest_score_and_are_not_dropped(narrow, model):
    docs = make_numbered_documents(narrow, [None, "", " \n", insulting(77)])
    scores = dict(score_toxicity(docs, model).select("doc_id", "score").collect())
    assert scores[0] == scores[1] == scores[2] == min(model.shares) < scores[3] <= 1
    assert sorted(
        row.doc_id for row in drop_toxic(docs, model, TOXICITY_THRESHOLD).collect()
    ) == [0, 1, 2]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([0, 0, 0], 0.125), ([1, 1, 1], 0.875), ([0, 1], 0.5)],
)
def test_uninformative_training_data_yields_a_constant_score(narrow, labels, score):
    trained_model = train_toxicity_model(
        make_df(
            narrow,
            LABELLED_SCHEMA,
            [(generate_text(n, 9), label) for n, label in enumerate(labels)],
        )
    )
    assert trained_model.score("") == trained_model.score(insulting(1)) == score


def test_held_out_labels_are_excluded_from_training(narrow, tmp_path):
    held_out = (
        narrow.range(300).filter(crc32(col("id").cast("string")) % 3 == 1).collect()
    )
    docs = [(doc_id, insulting(doc_id)) for (doc_id,) in held_out]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=[(doc_id, 1) for doc_id, _ in docs]
    )
    assert get_toxicity_model(narrow, data_dir).score(insulting(1)) == 0


def test_held_out_precision_and_recall_on_sample_data(larger_sample):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_records(larger_sample.data_dir, "labels")
    }
    rows = [
        row
        for row in larger_sample.run(toxicity_scores).collect()
        if row.held_out and row.doc_id in labels
    ]
    flagged_labels = [labels[row.doc_id] for row in rows if row.predicted]
    assert sum(flagged_labels) >= 0.95 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.7 * sum(labels[row.doc_id] for row in rows)
