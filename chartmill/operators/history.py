"""Build version histories from events with potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from chartmill.scratch import materialize


def with_validity(
    events: DataFrame, key: str, order_cols: Sequence[str], deleted_col: str
) -> DataFrame:
    """Add ``event_no``, ``version_no`` and ``valid_to`` to events that are unique by ``key`` and ``order_cols``.

    The first order column is the event time; nulls sort first. Both numbers start at 1 for each key, but delete
    events create no version and have a null ``version_no``. ``valid_to`` is the time of the key's next event.

    Events are range-partitioned, so a hot key can span several partitions. Each partition is numbered
    independently, then offset using one summary row per key and partition.
    """
    time_col = order_cols[0]
    is_upsert = ~col(deleted_col)
    partitioned = materialize(
        events.repartitionByRange(key, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )

    summary_window = Window.partitionBy(key).orderBy("_slice")
    n_events = count("*")
    n_versions = count_if(is_upsert)
    summaries = partitioned.groupBy(key, "_slice").agg(
        (F.sum(n_events).over(summary_window) - n_events).alias("_events_before"),
        (F.sum(n_versions).over(summary_window) - n_versions).alias("_versions_before"),
        lead(F.min(time_col)).over(summary_window).alias("_next_slice_time"),
    )

    event_window = Window.partitionBy(key, "_slice").orderBy(*order_cols)
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(summaries, [key, "_slice"]).select(
        *events.columns,
        (col("_events_before") + row_number().over(event_window)).alias("event_no"),
        when(
            is_upsert,
            col("_versions_before") + count_if(is_upsert).over(running_window),
        )
        .cast("int")
        .alias("version_no"),
        coalesce(lead(time_col).over(event_window), "_next_slice_time").alias(
            "valid_to"
        ),
    )
