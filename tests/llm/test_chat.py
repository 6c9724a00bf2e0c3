"""Tests for prefix-target expansion of chat conversations. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chartmill.llm.__main__ import main
from chartmill.llm.chat import (
    EXAMPLES_PER_BLOCK,
    ChatTemplate,
    audit_examples,
    build_prefix_target_examples,
)
from tests.llm.support import with_clashing_columns
from tests.support import as_multiset, make_df, get_query_plan, read_table_records

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(conv_id, turns):
    replies = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
        len(replies),
        sha256(replies),
    )


def collect_audit_rows(examples):
    return as_multiset(audit_examples(examples).drop("formatted_chars", "n_examples"))


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(narrow):
    rows = [
        (1, 3, "user", "And?"),
        (1, 0, "system", "Be 🙂"),
        (1, 2, "assistant", "Hé"),
        (1, 1, "user", "Hi"),
    ]
    examples = build_prefix_target_examples(
        make_df(narrow, TURNS_SCHEMA, [*rows, (1, 4, "assistant", "Bye")])
    )
    first, second = examples.orderBy("n_turns").collect()
    assert first.text == (
        "<|im_start|>system\nBe 🙂<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé<|im_end|>\n"
    )
    assert (
        second.text
        == first.text
        + "<|im_start|>user\nAnd?<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hé",
        "Bye",
    ]
    assert [(row.trainable, row.is_last) for row in (first, second)] == [
        (True, False),
        (True, True),
    ]


def test_trailing_turns_are_kept_in_a_non_trainable_example(narrow):
    rows = [
        (1, 0, "user", "a"),
        (1, 1, "assistant", "b"),
        (1, 2, "user", "c"),
        (2, 0, "user", "alone"),
    ]
    examples = build_prefix_target_examples(make_df(narrow, TURNS_SCHEMA, rows))
    summary = examples.select(
        "conv_id", "n_turns", "trainable", col("loss_end") - col("loss_start")
    )
    assert as_multiset(summary) == as_multiset(
        [(1, 2, True, 1), (1, 3, False, 0), (2, 1, False, 0)]
    )


def test_text_and_role_cannot_inject_turn_markers(narrow):
    rng = random.Random(1)
    parts = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "$1",
        "%",
        "+",
        " ",
        "é",
        "\0",
        "<\\|",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randint(0, 7)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(150)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    examples = build_prefix_target_examples(make_df(narrow, TURNS_SCHEMA, rows))
    assert collect_audit_rows(examples) == as_multiset(
        expected_digests(*chat) for chat in enumerate(chats)
    )
    assert all(row.text.count("<|") == 2 * row.n_turns for row in examples.collect())


def test_handles_nulls_ties_duplicates_and_long_texts(narrow):
    long_text = "x🙂" * 500_000
    rows = [
        *[
            (1, None, "assistant", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 1, None, None),
        ],
        *[(2, 0, "assistant", "twice"), (2, 0, "assistant", "twice")],
        *[(None, 0, "user", long_text), (None, 1, "assistant", None)],
    ]
    assert collect_audit_rows(
        build_prefix_target_examples(
            with_clashing_columns(make_df(narrow, TURNS_SCHEMA, rows))
        )
    ) == as_multiset(
        [
            expected_digests(
                1, [("user", "a"), ("user", "b"), ("", ""), ("assistant", "last")]
            ),
            expected_digests(2, [("assistant", "twice")] * 2),
            expected_digests(None, [("user", long_text), ("assistant", "")]),
        ]
    )


def test_long_conversation_is_expanded_across_multiple_partitions(strained):
    turns = [
        (("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(10 * EXAMPLES_PER_BLOCK + 1)
    ]
    examples = build_prefix_target_examples(
        make_df(
            strained,
            TURNS_SCHEMA,
            [(7, turn, *message) for turn, message in enumerate(turns)],
        )
    )
    assert collect_audit_rows(examples) == as_multiset([expected_digests(7, turns)])
    assert len(set(examples.select(spark_partition_id()).collect())) > 1


def test_empty_input_yields_no_examples_and_plan_has_no_python_udfs(narrow, capsys):
    audit = audit_examples(
        build_prefix_target_examples(make_df(narrow, TURNS_SCHEMA, []))
    )
    assert audit.count() == 0
    assert "Python" not in get_query_plan(
        build_prefix_target_examples(
            make_df(narrow, TURNS_SCHEMA, [(1, 0, "user", "a")])
        ),
        capsys,
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate("[INST]", "[/INST]")


def test_cli_writes_one_example_per_reply(sample, tmp_path):
    main(
        [
            "chat_examples",
            "--data",
            sample.data_dir,
            "--output",
            str(tmp_path / "examples"),
        ]
    )
    n_replies = sum(
        turn["role"] == "assistant"
        for turn in read_table_records(sample.data_dir, "conversations")
    )
    assert sample.spark.read.parquet(str(tmp_path / "examples")).count() == n_replies
