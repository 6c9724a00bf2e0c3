"""Approximate table statistics, computed in one scan with a fixed-size sketch per task and column."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from chartmill.functions.numbers import nan_to_null
from chartmill.operators.frames import quoted

MERGE_GROUPS = 1024


def _build_partial_sketches(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return ``column_name`` and partial aggregates to merge, in at most ``MERGE_GROUPS`` rows per column.

    A global aggregation would send the sketches of every scan task, potentially a million, to a single reducer.
    """

    def build_summary(name: str) -> Column:
        aggs = build_aggs(col(quoted(name))).items()
        return struct(
            lit(name).alias("column_name"), *(expr.alias(alias) for alias, expr in aggs)
        )

    grouped = df.groupBy(spark_partition_id() % MERGE_GROUPS)
    return grouped.agg(array(*map(build_summary, columns)).alias("summaries")).select(
        inline("summaries")
    )


def estimate_distinct_counts(df: DataFrame, register_bits: int = 15) -> DataFrame:
    """Compute each column's exact non-null count (``n_present``) and HyperLogLog distinct count (``est_distinct``).

    The standard error is about ``2 ** (-register_bits / 2)``, which is 0.6% by default.
    """

    def build_aggs(value: Column) -> dict[str, Column]:
        hashed = when(value.isNotNull(), xxhash64(value))
        return {"n": count(value), "sketch": hll_sketch_agg(hashed, register_bits)}

    # An empty table produces no sketches, so add a zero-count row per column to ensure every column is listed.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("n")
    )
    partials_df = _build_partial_sketches(df, df.columns, build_aggs).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch", True)), F.sum("n"))
    return partials_df.groupBy("column_name").agg(
        F.sum("n").alias("n_present"), estimate.alias("est_distinct")
    )


def estimate_histogram_bounds(
    df: DataFrame, columns: Sequence[str], n_buckets: int = 100, sketch_size: int = 2000
) -> DataFrame:
    """Estimate the ``n_buckets + 1`` bounds of an equi-depth histogram for each numeric column that has values.

    The outer bounds are exact. The inner bounds come from a KLL sketch, with a rank error typically
    within 0.15% at the default size, and may vary between runs.
    """

    def build_aggs(column: Column) -> dict[str, Column]:
        value = nan_to_null(column.cast("double"))
        sketch = kll_sketch_agg_double(value, sketch_size)
        return {
            "n": count(value),
            "low": F.min(value),
            "high": F.max(value),
            "sketch": sketch,
        }

    partials_df = _build_partial_sketches(df, columns, build_aggs).filter(col("n") > 0)
    probabilities = lit(
        [bound_no / n_buckets for bound_no in range(1, n_buckets)]
    ).cast("array<double>")
    inner_bounds = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", sketch_size), probabilities
    )
    merged_df = partials_df.groupBy("column_name").agg(
        concat(array(F.min("low")), inner_bounds, array(F.max("high"))).alias("bounds"),
        F.sum("n").alias("n_values"),
    )
    return merged_df.select(
        "column_name", posexplode("bounds").alias("bound_no", "bound"), "n_values"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float, value_type: str
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_support`` of the rows, with estimated counts.

    There are no false negatives, but values with as little as half that support may also be returned.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = lit(10 * top_k)

    def build_aggs(column: Column) -> dict[str, Column]:
        partial_sketch = call_function(
            "approx_top_k_accumulate", column.cast(value_type), max_items_tracked
        )
        return {"n": count("*"), "sketch": partial_sketch}

    sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    frequent_items = call_function("approx_top_k_estimate", sketch, lit(top_k))
    partials_df = _build_partial_sketches(df, columns, build_aggs)
    merged_df = partials_df.groupBy("column_name").agg(
        frequent_items.alias("frequent"), F.sum("n").alias("n_rows")
    )
    values_df = merged_df.select(
        "column_name", inline("frequent").alias("value", "est_rows"), "n_rows"
    )
    return values_df.filter(
        col("value").isNotNull()
        & (col("est_rows") >= 0.75 * min_support * col("n_rows"))
    )
