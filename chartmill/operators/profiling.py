"""Exact table statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from chartmill.functions.dates import format_timestamp
from chartmill.functions.numbers import nan_to_null, format_percent, integer_divide
from chartmill.operators.frames import quoted, union_with_label


def _normalise_missing(value: Column, data_type: DataType) -> Column:
    return (
        nan_to_null(value) if isinstance(data_type, DoubleType | FloatType) else value
    )


def _as_text(value: Column, data_type: DataType) -> Column:
    return (
        format_timestamp(value)
        if isinstance(data_type, TimestampType | TimestampNTZType)
        else value.cast("string")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``position``, ``type_name``, ``n_rows`` and ``n_present`` for each column.

    ``n_present`` counts the values that are neither null nor NaN.
    """
    counts = [
        count(_normalise_missing(col(quoted(field.name)), field.dataType))
        for field in df.schema
    ]
    totals_df = df.agg(count("*").alias("n_rows"), array(*counts).alias("counts"))
    index = col("index")
    return totals_df.select(
        "n_rows", posexplode("counts").alias("index", "n_present")
    ).select(
        lit(df.columns)[index].alias("column_name"),
        (index + 1).alias("position"),
        lit([type_name for _, type_name in df.dtypes])[index].alias("type_name"),
        "n_rows",
        "n_present",
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for each column, plus its min and max as a number or string.

    The table is unpivoted in one scan, with one value column (slot) per data type to avoid casts.
    Equal values are pre-aggregated before the shuffle, and all statistics are derived from those counts.
    IDs rarely repeat, so bigints are shuffled as bitmaps of 64 consecutive values. Keys are not assumed to be unique.
    """
    types = list(
        dict.fromkeys(
            field.dataType for field in df.schema if field.dataType != LongType()
        )
    )
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(types)}
    numeric_slots = [
        slot for slot, data_type in slots.items() if isinstance(data_type, NumericType)
    ]
    text_slots = [slot for slot in slots if slot not in numeric_slots]
    index = col("_index")

    def get_slot_value(data_type: DataType) -> Column:
        matching_fields = [
            (i, field)
            for i, field in enumerate(df.schema)
            if field.dataType == data_type
        ]
        values = (
            when(index == i, col(quoted(field.name))) for i, field in matching_fields
        )
        return coalesce(*values, lit(None).cast(data_type))

    def build_min_max_aggs(agg_fn: Callable[..., Column], prefix: str) -> list[Column]:
        numeric_aggs = [
            agg_fn(_normalise_missing(col(slot), slots[slot])).cast("double")
            for slot in numeric_slots
        ]
        text_aggs = [_as_text(agg_fn(slot), slots[slot]) for slot in text_slots]
        return [
            coalesce(*numeric_aggs, agg_fn(f"{prefix}_id").cast("double")).alias(
                f"{prefix}_number"
            ),
            coalesce(*text_aggs, lit(None).cast("string")).alias(f"{prefix}_text"),
        ]

    column_indexes = explode(sequence(lit(0), lit(len(df.columns) - 1))).alias("_index")
    slot_values = (
        get_slot_value(data_type).alias(slot)
        for slot, data_type in {"id": LongType(), **slots}.items()
    )
    unpivoted_df = df.select("*", column_indexes).select(index, *slot_values)
    id_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col("id").bitwiseAND(63).cast("int")
    )
    counts_df = unpivoted_df.groupBy(
        index, shiftright("id", 6).alias("id_block"), *slots
    ).agg(
        count("*").alias("count"),
        bit_count(bit_or(id_bit)).alias("n_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    # Add a zero-count row per column so that every column is listed even if the table is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        column_indexes, lit(0).alias("count")
    )
    counts_df = counts_df.unionByName(placeholder_df, allowMissingColumns=True)

    n_values = coalesce(
        "n_ids", *(when(col(slot).isNotNull(), 1) for slot in slots), lit(0)
    )
    stats_df = counts_df.groupBy(index).agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(n_values > 0, 0).otherwise(col("count"))).alias("n_null"),
        F.sum(n_values).alias("n_distinct"),
        *build_min_max_aggs(F.min, "min"),
        *build_min_max_aggs(F.max, "max"),
    )
    metric_cols = [
        "n_rows",
        "n_null",
        "n_distinct",
        "min_number",
        "max_number",
        "min_text",
        "max_text",
    ]
    return stats_df.select(lit(df.columns)[index].alias("column_name"), *metric_cols)


def profile_columns(schemas: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return ``table_name``, ``schema_name`` and ``n_rows`` for every table in every schema."""
    counts_by_schema = {
        schema: union_with_label(
            {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()},
            "table_name",
        )
        for schema, tables in schemas.items()
        if tables
    }
    return union_with_label(counts_by_schema, "schema_name").select(
        "table_name", "schema_name", "n_rows"
    )


def count_matrix(schemas: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Pivot row counts to one row per table and one column per schema, with null where a schema lacks the table."""
    return (
        profile_columns(schemas)
        .groupBy("table_name")
        .pivot("schema_name", list(schemas))
        .sum("n_rows")
    )


def share(df: DataFrame, condition: Column) -> DataFrame:
    """Return one row with the matching and total row counts, and their ratio as an integer and as a percentage."""
    n_matching = count_if(condition)
    n_total = count("*")
    return df.agg(
        n_matching.alias("part_rows"),
        n_total.alias("total_rows"),
        integer_divide(n_matching, n_total).alias("whole_ratio"),
        format_percent(n_matching, n_total).alias("share"),
    )


def count_rule_matches(
    df: DataFrame,
    group_cols: Sequence[Column],
    rules: Mapping[str, Column],
    repeats: str,
) -> DataFrame:
    """Count each group's rows (``n_rows``), matches per rule, and duplicates beyond the first occurrence."""
    n_occurrences = col("count")
    distinct_df = df.groupBy(*df.columns).count()
    return distinct_df.groupBy(*group_cols).agg(
        F.sum(n_occurrences).alias("n_rows"),
        *(
            F.sum(when(rule, n_occurrences).otherwise(0)).alias(name)
            for name, rule in rules.items()
        ),
        F.sum(n_occurrences - 1).alias(repeats),
    )
