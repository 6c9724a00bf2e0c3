"""Shared helpers for document operators: row keys and result joins. Uses only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from chartmill.operators.frames import quoted, unique_column_name

KEY = ("key_id", "key_hash")


def null_to_empty(column: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(column, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("bigint")


def row_key(*extra_keys: Column | str) -> dict[str, Column]:
    """Build the two non-null numeric ``KEY`` columns, which identify documents even with null or duplicate ids.

    Rows share a key if they have the same ``doc_id``, ``text`` and ``extra_keys`` values.
    """
    key_columns = coalesce(col("doc_id").try_cast("bigint"), lit(0)), xxhash64(
        "doc_id", "text", *extra_keys
    )
    return dict(zip(KEY, key_columns, strict=True))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_result_columns(
    df: DataFrame, input_columns: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    """Select ``input_columns`` followed by ``results``, which replace any input columns of the same name."""
    return df.select(
        *(quoted(name) for name in input_columns if name.lower() not in results),
        *alias_columns(results)
    )


def join_results(
    docs: DataFrame, results: DataFrame, *extra_keys: Column | str
) -> tuple[DataFrame, Column]:
    """Left-join ``results``, which must have at most one row per ``KEY``, to the documents.

    Returns the joined DataFrame and a struct column holding the result row, or null if unmatched.
    The join key is computed before the join, so text is shuffled only if a later step reads it.
    """
    key_names = {name: unique_column_name(docs, name) for name in KEY}
    result_name = unique_column_name(docs, "found")
    packed = results.select(
        *(col(name).alias(key_names[name]) for name in KEY),
        struct("*").alias(result_name)
    )
    keyed_docs = docs.withColumns(
        {key_names[name]: column for name, column in row_key(*extra_keys).items()}
    )
    return keyed_docs.join(packed, list(key_names.values()), "left"), col(result_name)
