"""Shared helpers for operators that run Python on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from chartmill.llm.corpus import null_to_empty
from chartmill.session import limit_arrow_batches

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def tokenize_words(text: str) -> list[bytes]:
    """Split the text on whitespace and ASCII punctuation into lowercase, UTF-8 encoded words."""
    return text.lower().encode().translate(_ASCII_PUNCTUATION_TO_SPACE).split()


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[str], Any],
    text: Column | str,
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to each text using an Arrow UDF. Nulls are treated as empty strings."""
    limit_arrow_batches(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for the result.
    text_udf = arrow_udf(
        process_batch, from_arrow_type(return_type)
    ).asNondeterministic()
    return text_udf(make_valid_utf8(null_to_empty(text)))
