"""Compute exact token counts, splitting very large documents into overlapping chunks that are encoded in parallel.

Adjacent chunks are merged at an anchor: a token with the same id and offsets in both encodings. This is provably
exact for byte-pair encoding (BPE): a token sequence is the encoding of its text if and only if every adjacent pair
is the encoding of the text it covers (Berglund and van der Merwe, 2023), and every adjacent pair in the merged
sequence was adjacent in one of the chunks. If an overlap has no common anchor, for example within a long run of one
character, the document is re-chunked with larger overlaps, falling back to a single chunk if necessary.
"""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    get,
    isnull,
    lead,
    length,
    lit,
    make_valid_utf8,
    map_keys,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartmill.llm.corpus import (
    KEY,
    with_result_columns,
    join_results,
    alias_columns,
    null_to_empty,
    row_key,
)
from chartmill.llm.python_steps import apply_text_udf, iter_batch_rows
from chartmill.operators.frames import union_all, unique_column_name
from chartmill.scratch import intermediates, materialize
from chartmill.session import get_shuffle_parallelism

OVERLAP_GROWTH_FACTOR = 8

# A token at which chunks can be merged: (token index, start, end, token id), with offsets in code points.
Anchor = tuple[int, int, int, int]

# Anchors use string keys because Spark intersects arrays of structs by pairwise comparison.
_ANCHORS_TYPE = pa.map_(pa.string(), pa.int64())
_CHUNK_KEY_FIELDS = {name: pa.int64() for name in (*KEY, "start")}
_CHUNK_SCHEMA = pa.schema({**_CHUNK_KEY_FIELDS, "text": pa.string()})
_ENCODED_SCHEMA = pa.schema(
    {
        **_CHUNK_KEY_FIELDS,
        "n_tokens": pa.int64(),
        "head": _ANCHORS_TYPE,
        "tail": _ANCHORS_TYPE,
    }
)


class Vocabulary:
    """A BPE tokenizer model. Its content is serialized with the tasks, so executors do not need access to the file."""

    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self):
        return type(self), (self._content,)

    def count(self, text: str) -> int:
        """Return the token count, without BOS/EOS tokens, truncation or padding."""
        raise NotImplementedError

    def anchors(self, text: str) -> tuple[int, Iterable[Anchor]]:
        """Return the token count and the anchors: tokens for which chunk boundary effects cannot go undetected."""
        raise NotImplementedError


class _SentencePiece(Vocabulary):
    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def anchors(self, text: str) -> tuple[int, Iterable[Anchor]]:
        """Use all tokens as anchors except the first, which has a dummy prefix, and leading byte-fallback tokens."""
        encoding = self._model.encode_as_offset_mapping(text)
        tokens = enumerate(zip(encoding["offsets"], encoding["ids"], strict=True))
        return len(encoding["ids"]), (
            (index, *span, token)
            for index, (span, token) in tokens
            if 0 < span[0] < span[1]
        )


class _PreTokenized(Vocabulary):
    @cached_property
    def _model(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))

    def anchors(self, text: str) -> tuple[int, Iterable[Anchor]]:
        """Use the first token of each word as an anchor, since the pre-tokenizer pattern restarts there.

        Tokens near either end are excluded because the chunk boundary may have split a special token or a word.
        """
        encoding = self._model.encode(text, add_special_tokens=False)
        margin = 4 + max(
            (
                len(added.content)
                for added in self._model.get_added_tokens_decoder().values()
            ),
            default=0,
        )
        words = encoding.word_ids
        return len(encoding), (
            (index, start, end, token)
            for index, ((start, end), token) in enumerate(
                zip(encoding.offsets, encoding.ids, strict=True)
            )
            if index
            and words[index - 1] < words[index] < words[-1]
            and margin <= start < end <= len(text) - margin
        )


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a BPE model in SentencePiece (``.model``) or Tokenizers (``.json``) format.

    ``name`` is an absolute path or is relative to ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    classes_by_suffix = {".model": _SentencePiece, ".json": _PreTokenized}
    if path.suffix not in classes_by_suffix:
        raise ValueError(f"{name} is neither a .model nor a .json tokenizer")
    return classes_by_suffix[path.suffix](path.read_bytes())


def _encode_chunks(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``start``, ``n_tokens`` and anchor token indices in its ``head`` and ``tail`` overlaps."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *key, text in iter_batch_rows(batches):
            for start in range(0, max(len(text) - overlap, 1), stride):
                values = *key, start, text[start : start + stride + overlap]
                yield pa.record_batch(
                    [[value] for value in values], schema=_CHUNK_SCHEMA
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *key, offset, text in iter_batch_rows(batches):
            n_tokens, anchors = vocabulary.anchors(text)
            head, tail = {}, {}
            for index, start, end, token in anchors:
                if end <= overlap or start >= stride:
                    (head if end <= overlap else tail)[
                        f"{offset + start} {offset + end} {token}"
                    ] = index
            values = *key, offset, n_tokens, list(head.items()), list(tail.items())
            yield pa.record_batch([[value] for value in values], schema=_ENCODED_SCHEMA)

    chunks = texts.mapInArrow(split_into_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    repartitioned = chunks.repartition(
        get_shuffle_parallelism(texts.sparkSession), *_CHUNK_KEY_FIELDS
    ).dropDuplicates(list(_CHUNK_KEY_FIELDS))
    return repartitioned.mapInArrow(encode, from_arrow_schema(_ENCODED_SCHEMA))


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return ``n_tokens`` per document, or null if any two adjacent chunks have no common anchor.

    Each merge keeps the left chunk's tokens before the anchor and the right chunk's tokens from the anchor onward.
    """
    with_next_head = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy(*KEY).orderBy("start"))
    )
    anchor = get(array_intersect(map_keys("tail"), map_keys("next_head")), 0)
    index_delta = try_element_at("tail", "anchor") - try_element_at(
        "next_head", "anchor"
    )
    partial_count = when(isnull("next_head"), col("n_tokens")).otherwise(index_delta)
    partials = with_next_head.withColumn("anchor", anchor).select(
        *KEY, partial_count.alias("share")
    )
    return partials.groupBy(*KEY).agg(
        when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens")
    )


def _count_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    completed = []
    with intermediates(texts.sparkSession) as store:
        pending = texts
        while True:
            chunks = _encode_chunks(
                pending, vocabulary, max(chunk_chars, overlap), overlap
            )
            token_counts = store(_merge_chunk_counts(chunks))
            completed.append(
                token_counts.dropna().withColumn(
                    "overlap_chars", lit(overlap).cast("bigint")
                )
            )
            if (failed := token_counts.where(isnull("n_tokens"))).isEmpty():
                return materialize(union_all(completed))
            pending, overlap = (
                texts.join(failed, list(KEY), "left_semi"),
                overlap * OVERLAP_GROWTH_FACTOR,
            )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 50_000,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, equal to the count from encoding each full ``text`` in a single pass.

    Texts of up to ``chunk_chars`` code points are encoded without a shuffle and have a null ``overlap_chars``. For
    longer texts, that column records the overlap at which their chunks merged successfully. Null and empty texts
    have zero tokens. Special tokens within a text get the tokenizer's default handling. All rows and other columns
    are preserved, regardless of document ids.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    is_long = length(null_to_empty("text")) > chunk_chars
    count_col = unique_column_name(docs, "n_tokens")
    short_text = when(~is_long, col("text"))
    counted = docs.withColumn(
        count_col,
        apply_text_udf(docs.sparkSession, vocabulary.count, short_text, pa.int64()),
    )

    long_texts = docs.where(is_long).select(
        *alias_columns(row_key()), make_valid_utf8("text").alias("text")
    )
    joined, chunked = join_results(
        counted, _count_in_chunks(long_texts, vocabulary, chunk_chars, overlap_chars)
    )
    result_columns = {
        "n_tokens": coalesce(chunked["n_tokens"], count_col),
        "overlap_chars": chunked["overlap_chars"],
    }
    return with_result_columns(joined, docs.columns, result_columns)
