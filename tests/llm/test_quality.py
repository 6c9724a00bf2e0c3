"""Tests for text signals against a pure-Python reference and for frequent-line removal against hand-computed rows."""

import random
import re
from collections import Counter

from chartmill.llm.quality import (
    SIGNALS,
    LineLimits,
    remove_frequent_lines,
    with_text_signals,
)
from chartmill.llm.queries import quality_verdicts
from chartmill.sources.landing import read_table
from tests.llm.support import (
    documents,
    make_numbered_documents,
    generate_text,
    write_corpus,
)
from tests.support import as_multiset, get_query_plan, read_table_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference(narrow, sample, capsys):
    rng = random.Random(7)
    parts = [
        "a",
        "b",
        "A",
        "é🙂",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(800)]
    texts += [
        None,
        "a a a",
        "a a a a",
        "la " * 100_000,
        generate_text(1, 100_000),
        "same line\n" * 50_000,
    ]
    texts += [
        document["text"]
        for document in read_table_records(sample.data_dir, "documents")
    ]
    signals = with_text_signals(make_numbered_documents(narrow, texts)).select(
        "doc_id", *SIGNALS
    )
    assert as_multiset(signals) == as_multiset(
        (n, *reference_signals(text or "")) for n, text in enumerate(texts)
    )
    assert not re.search("Python|Exchange", get_query_plan(signals, capsys))


def test_signals_are_computed_once_and_pruned_when_unused(sample, capsys):
    signals = with_text_signals(sample.run(read_table, "documents"))
    assert get_query_plan(signals, capsys).count("sort_array") == 1
    assert "sort_array" not in get_query_plan(signals.select("text"), capsys)
    assert get_query_plan(sample.run(quality_verdicts), capsys).count("sort_array") == 1


def test_line_frequency_counts_distinct_documents_per_host(strained):
    body = [generate_text(n, 6) for n in range(12)]
    expected = {
        # After normalization, the pagination line appears in three documents from host a.
        (0, f"Page 1 of 9\n{body[0]}\n\n--\nPAGE 22 OF 9!", "a"): (
            f"{body[0]}\n\n--",
            2,
            8,
            False,
        ),
        (None, f"{body[1]}\n\n--\n page 3 of 70 ", "a"): (
            f"{body[1]}\n\n--",
            1,
            4,
            False,
        ),
        (2, "page 5 of 6\nlittle\n--", "a"): ("little\n--", 1, 4, True),
        # It appears in only two documents from host b, although one repeats it many times.
        (3, "Page 1 of 2\n" * 5, "b"): ("Page 1 of 2\n" * 5, 0, 0, False),
        (0, f"Page 1 of 9\n{body[0]}\n\n--\nPAGE 22 OF 9!", "b"): None,
        # Exact duplicates count as one document.
        **{(n, body[5], "a"): None for n in range(5, 9)},
        **{
            (n, f"Sign up\n{body[n]}", None): (body[n], 1, 2, False)
            for n in range(9, 12)
        },
        (12, None, "a"): None,
    }
    docs = documents(
        strained, [(doc_id, text, "en", host) for doc_id, text, host in expected] * 2
    )
    cleaned = remove_frequent_lines(
        docs, limits=LineLimits(max_documents=2, min_words=3, min_word_share=0.3)
    )
    rows = [
        (doc_id, host, *(result or (text, 0, 0, False)))
        for (doc_id, text, host), result in expected.items()
    ]
    assert as_multiset(cleaned.drop("lang", "n_chars")) == as_multiset(rows * 2)


def test_line_is_removed_only_if_it_also_exceeds_max_share_per_host(narrow):
    docs = make_numbered_documents(
        narrow,
        [
            f"{'common' if n % 2 else 'rare' if n < 10 else n}\n{generate_text(n, 3)}"
            for n in range(40)
        ],
    )
    cleaned = remove_frequent_lines(
        docs, limits=LineLimits(max_documents=2, max_share=0.4)
    )
    assert sorted(
        row.doc_id for row in cleaned.filter("n_removed_lines > 0").collect()
    ) == list(range(1, 40, 2))


def test_verdicts_reject_short_repetitive_and_mostly_boilerplate_documents(
    narrow, tmp_path
):
    boilerplate = generate_text("terms", 60)
    rows = [
        (n, f"{generate_text(n, 5 if n == 0 else 80)}\n{boilerplate}", "en", "a")
        for n in range(12)
    ]
    rows += [(20, generate_text(20, 49)), (21, generate_text(21, 50))]
    rows += [
        (22, f"{generate_text(22, 30)} {'x ' * 31}"),
        (23, f"{generate_text(23, 30)} {'x ' * 30}"),
    ]
    verdicts = quality_verdicts(
        narrow, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id: row.base_failed for row in verdicts if not row.kept} == {
        0: False,
        20: True,
        22: True,
    }


def test_unrelated_documents_from_the_same_host_do_not_affect_verdicts(
    narrow, tmp_path
):
    boilerplate = generate_text("terms", 60)
    texts = [f"{generate_text(n, 5)}\n{boilerplate}" for n in range(11)]
    texts += [
        f"{generate_text(n, 5)}\n{generate_text('quoted', 60)}" for n in range(11, 21)
    ]
    rows = [
        (n, text, "en", host)
        for host in ("small", "large")
        for n, text in enumerate(texts)
    ]
    rows += [(n, generate_text(n, 4), "en", "large") for n in range(100, 12_100)]
    verdicts = quality_verdicts(narrow, write_corpus(tmp_path, documents=rows)).filter(
        "doc_id < 100"
    )
    expected = [
        (n, 1, True, False) if n < 11 else (n, 0, False, True) for n in range(21)
    ]
    assert as_multiset(
        verdicts.select("doc_id", "n_removed_lines", "depleted", "kept")
    ) == as_multiset(expected * 2)
