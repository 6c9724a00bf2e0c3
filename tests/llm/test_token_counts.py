"""Tests for chunked token counting, checked against encoding each text in a single pass."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartmill.llm.queries import VOCABULARY, document_tokens
from chartmill.llm.token_counts import count_tokens, load_vocabulary
from tests.llm.support import make_numbered_documents, generate_text, write_corpus
from tests.support import as_multiset, read_table_records


def reference_token_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_are_exact_for_edge_case_texts_with_small_chunks(narrow, name):
    rng = random.Random(10)
    parts = [" ", "\n", "\r\n", "a", "ab", "=", "-", "7", "é", "🫠", "漢字", "▁"]
    parts += ["'s", "<s>", "<|endoftext|>", " the", "ing"]

    def generate_fragment():
        return rng.choice(parts) * rng.choice([1, 1, 1, 2, 3, 17, 70])

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 40)))
        for _ in range(250)
    ]
    result = count_tokens(
        make_numbered_documents(narrow, texts),
        load_vocabulary(name),
        chunk_chars=61,
        overlap_chars=7,
    )
    count_reference_tokens = reference_token_counter(name)
    assert dict(result.select("doc_id", "n_tokens").collect()) == dict(
        enumerate(map(count_reference_tokens, texts))
    )


def test_overlaps_widen_only_where_chunks_do_not_align(narrow):
    texts = [
        "short",
        generate_text(1, 3000),
        f"{generate_text(2, 50)}{' ' * 1500}{generate_text(3, 3000)}",
    ]
    result = count_tokens(
        make_numbered_documents(narrow, texts),
        load_vocabulary(VOCABULARY),
        chunk_chars=1001,
        overlap_chars=40,
    )
    rows = result.orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == list(
        map(reference_token_counter(VOCABULARY), texts)
    )
    assert [row.overlap_chars for row in rows] == [None, 40, 2560]


def test_document_token_counts_match_reference(strained, sample, tmp_path):
    long_text = generate_text(1, 200_000)
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_records(sample.data_dir, "documents")
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (None, long_text),
        (None, long_text),
        (0, long_text[:50_001]),
        (-3, "a " * 4095),
        (-4, "a " * 4096),
    ]
    count_reference_tokens = reference_token_counter(VOCABULARY)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n := count_reference_tokens(text),
            n > 4096,
        )
        for doc_id, text in rows
    ]
    assert as_multiset(
        document_tokens(strained, write_corpus(tmp_path, documents=rows))
    ) == as_multiset(expected)


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("ranks.tiktoken")
