"""Strict JSON document parsing, and JSON Lines readers and writers."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pandas_udf,
    regexp_replace,
    split,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, VariantType

from chartmill.functions.text import escape_for_loader, unescape_from_loader
from chartmill.functions.variants import value_at
from chartmill.operators.frames import with_columns_evaluated_once
from chartmill.session import limit_arrow_batches
from chartmill.sources import json_fallback

cloudpickle.register_pickle_by_value(json_fallback)

# Inputs shorter than this cannot hit any of Spark's JSON parser limits.
_MIN_REJECTED_BYTES = 1000
_NON_DECIMAL_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE][+-]?[0-9]++\s*+[,}\]])"
)
_DOCUMENT_MEMBER = '"document":'


def _allow_duplicate_keys(spark: SparkSession) -> None:
    # JSON allows duplicate keys, with the last value taking precedence. Spark only has a session-level
    # setting for this and reads it at query planning time, so it must stay enabled.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_with_fallback(text: Column) -> Column:
    parse = json_fallback.parse_leniently

    def parse_batch(batch: pd.Series) -> pd.Series:
        return batch.map(parse, na_action="ignore")

    return pandas_udf(parse_batch, VariantType())(text)


def parse_documents(
    df: DataFrame, text: Column, *, exact_numbers: bool = False
) -> DataFrame:
    """Parse ``text`` into a ``document`` column, which is null unless the text is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped
    in an array with its checksum appended, and is accepted only if the second element matches that checksum.

    Only inputs that Spark may have rejected for their size or nesting depth go to the Python parser in
    :mod:`json_fallback`. With ``exact_numbers``, so do inputs containing a number that Spark would round, at the
    cost of a regex scan of every input.
    """
    _allow_duplicate_keys(df.sparkSession)
    limit_arrow_batches(df.sparkSession)
    raw_json = col("_text")
    checksum = xxhash64("_text").cast("string")
    wrapped = col("_wrapped")
    array_text = concat(lit("["), raw_json, lit(","), checksum, lit("]"))
    parsed = when(raw_json.rlike(r"\A[ \t\r\n]*+\{"), try_parse_json(array_text))
    with_array = with_columns_evaluated_once(
        df.withColumn("_text", text), {"_wrapped": parsed, "_checksum": checksum}
    )

    is_fully_parsed = try_variant_get(wrapped, "$[1]", "string") == col("_checksum")
    needs_fallback = wrapped.isNull() & (octet_length(raw_json) >= _MIN_REJECTED_BYTES)
    if exact_numbers:
        needs_fallback |= raw_json.rlike(_NON_DECIMAL_NUMBER_PATTERN)
    fallback_document = _parse_with_fallback(
        when(needs_fallback, make_valid_utf8(raw_json))
    )
    document = coalesce(
        fallback_document, when(is_fully_parsed, value_at(wrapped, "$[0]"))
    )
    return with_columns_evaluated_once(with_array, {"document": document}).select(
        *df.columns, "document"
    )


def filter_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the rows whose document parsed successfully."""
    return parsed.where(col("document").isNotNull())


def write_json_lines(df: DataFrame, path: str, json_column: str) -> None:
    """Write a column of single-line JSON strings to a new folder as JSON Lines.

    Any other columns are treated as metadata: each line is then an object with those fields and a ``document`` field.
    """
    line = col(json_column)
    if metadata_columns := [name for name in df.columns if name != json_column]:
        prefix = regexp_replace(
            to_json(struct(*metadata_columns), {"ignoreNullFields": "false"}),
            r"\}\z",
            ",",
        )
        line = concat(prefix, lit(_DOCUMENT_MEMBER), line, lit("}"))
    df.select(line).write.text(path)


def read_json_lines(
    spark: SparkSession,
    path: str,
    json_column: str,
    metadata_schema: StructType | None = None,
) -> DataFrame:
    """Read the output of :func:`write_json_lines`, returning the metadata and each document's JSON text verbatim."""
    lines = spark.read.text(path)
    if not metadata_schema:
        return lines.toDF(json_column)
    # Quotes inside metadata values are escaped, so the first match is the actual document key.
    prefix, remainder = (
        split("value", f",{_DOCUMENT_MEMBER}", 2)[index] for index in (0, 1)
    )
    parsed = lines.select(
        from_json(
            concat(prefix, lit("}")), metadata_schema, {"mode": "FAILFAST"}
        ).alias("labels"),
        left(remainder, length(remainder) - 1).alias(json_column),
    )
    return parsed.select("labels.*", json_column)


def loader_line(*columns: str) -> Column:
    """Serialize the columns as one escaped, tab-separated line for a text-format bulk loader."""
    return concat_ws(
        "\t", *(escape_for_loader(col(name).cast("string")) for name in columns)
    )


def split_loader_fields(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Split the bulk-loader lines in the ``value`` column into fields without unescaping them."""
    fields = split("value", "\t")
    return lines.select(
        *(fields[position].alias(name) for position, name in enumerate(column_names))
    )


def parse_loader_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines produced by :func:`loader_line` back into rows with the given schema."""
    values = (
        unescape_from_loader(col(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return split_loader_fields(lines, schema.names).select(*values)
