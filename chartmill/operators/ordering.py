"""Operators that need a total order over a table, implemented without a single-partition shuffle.

Rows are range-partitioned, which splits even a skewed leading key. Each partition is processed
independently, and the results are combined using one summary value per partition.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    bool_and,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    from_json,
    get,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from chartmill.operators.frames import given
from chartmill.operators.joins import join_parent
from chartmill.scratch import materialize
from chartmill.session import get_shuffle_parallelism

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1
_QUANTILE_ERROR = 1e-3
_MIN_EPOCH_DAY = -(1 << 31)


def sort_rows(
    rows: DataFrame, columns: Sequence[str], descending: bool = False
) -> DataFrame:
    """Sort as relational databases do, with null as the greatest value. Spark's default is the opposite."""
    direction = desc_nulls_first if descending else asc_nulls_last
    return rows.orderBy(*map(direction, columns))


def _constant_array(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _get_slice_value(values: Sequence[int]) -> Column:
    return get(_constant_array(values), col("_slice"))


def repartition_by_date_range(
    rows: DataFrame, order: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Range-partition rows by the leading date column of ``order``, using the other columns to split skewed dates.

    ``repartitionByRange`` would evaluate the rows a second time to sample them. The bounds instead come from
    quantiles of ``reference_df``, a cheaper DataFrame with the same ``order`` columns, which affects only how
    balanced the partitions are. Rows with a null date come first.
    """
    epoch_day = coalesce(unix_date(order[0]), lit(_MIN_EPOCH_DAY)).cast("bigint")
    range_key = shiftleft(epoch_day, 20) + pmod(F.hash(*order), 1 << 20)
    n_ranges = get_shuffle_parallelism(rows.sparkSession)
    probabilities = [index / n_ranges for index in range(n_ranges)]
    quantiles = reference_df.select(range_key.alias("place")).approxQuantile(
        "place", probabilities, 0.1 / n_ranges
    )
    bounds = _constant_array([int(quantile) for quantile in quantiles[1:]])

    def find_partition_id(value: Column) -> Column:
        steps = lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])
        return aggregate(
            steps,
            lit(0),
            lambda low, step: when(
                get(bounds, low + step - 1) <= value, low + step
            ).otherwise(low),
        )

    return rows.repartitionById(n_ranges, given(range_key, find_partition_id))


def with_position(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, counting from ``start`` in the given total order."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rank = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    partitioned = materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_rank": rank})
    )

    # Safe to collect: there is at most one count per shuffle partition.
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
    )
    return partitioned.select(
        (_get_slice_value(offsets) + col("_rank")).alias(name), *rows.columns
    )


def with_reversed_position(
    numbered: DataFrame, leading_col: str, position_col: str, name: str
) -> DataFrame:
    """Add each row's position when the sort direction of ``leading_col`` is reversed and ties keep their order.

    ``position_col`` is 1-based. Each run of equal leading values shifts as a block, so no second sort is needed.
    """
    n_rows = numbered.count()
    keyed = numbered.withColumn("_run", struct(leading_col))
    shifts = keyed.groupBy("_run").agg(
        (n_rows + 1 - F.min(position_col) - F.max(position_col)).alias("_shift")
    )
    joined = join_parent(keyed, shifts, ["_run"], spread_by=[position_col])
    return joined.select(
        *numbered.columns, (col(position_col) + col("_shift")).alias(name)
    )


def first_by_key(
    rows: DataFrame, key: str, limit: int, index_col: str = "index"
) -> DataFrame:
    """Return the ``limit`` rows with the smallest values of a unique integer key, sorted and numbered from 0.

    ``ORDER BY ... LIMIT`` would send up to ``limit`` rows from every task to a single one. Instead, a
    quantile sketch finds an upper bound on the key that retains at least ``limit`` rows. Each pass keeps as
    little as a few thousandths of the rows, until only about twice the limit remain to be numbered.
    """
    n_previous, n_rows = math.inf, rows.count()
    while n_previous > n_rows > 2 * (limit + 1):
        (upper_bound,) = rows.approxQuantile(
            key, [(limit + 1) / n_rows + 2 * _QUANTILE_ERROR], _QUANTILE_ERROR
        )
        # The sketch stores keys as doubles. Round up to an integer so the filter can be pushed down to the scan.
        rows = rows.filter(
            col(key) <= min(math.ceil(math.nextafter(upper_bound, math.inf)), 2**63 - 1)
        )
        n_previous, n_rows = n_rows, rows.count()
    return (
        with_position(rows, [key], index_col, start=0)
        .filter(col(index_col) < limit)
        .orderBy(index_col)
    )


def find_next_event(
    probes: DataFrame, events: DataFrame, key: str, time: str, identity: str
) -> DataFrame:
    """Find the earliest event with the same key strictly after each probe (a forward as-of join).

    Both inputs must have the three named columns, with no nulls. Ties on time are broken by smallest
    ``identity``. Returns the probes with ``next_<time>`` and ``next_<identity>``, null if no event follows.
    """
    columns = [key, time, identity]
    timeline = events.select(*columns, lit(False).alias("_probe")).union(
        probes.select(*columns, lit(True))
    )
    order = [time, "_probe", identity]
    sliced = materialize(
        timeline.repartitionByRange(key, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # Each slice is one shuffle partition, so one row per slice is safe to collect and broadcast.
    has_events = dict(sliced.groupBy("_slice").agg(~bool_and("_probe")).collect())

    # Give each slice its own task; hash partitioning could send several slices of a hot key to the same one.
    event = when(~col("_probe"), struct(*columns))
    desc_window = Window.partitionBy("_slice", key).orderBy(*map(desc, order))
    next_in_slice = last(event, ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = sliced.repartitionById(max(has_events, default=0) + 1, "_slice")
    local_matches = repartitioned.withColumn("_in_slice", next_in_slice).filter(
        "_probe"
    )

    # A probe with no later event in its slice falls back to the first event of the next slice that has any.
    heads = (
        sliced.filter(~col("_probe"))
        .groupBy(col("_slice").alias("_later"))
        .agg(F.min(event).alias("_opener"))
    )
    next_slice_ids: list[int] = []
    for slice_id in sorted(filter(has_events.get, has_events)):
        next_slice_ids += [slice_id] * (slice_id - len(next_slice_ids))
    with_next_slice = local_matches.withColumn(
        "_later", _get_slice_value(next_slice_ids)
    )
    joined = with_next_slice.join(broadcast(heads), "_later", "left")

    matched = coalesce(
        "_in_slice", when(col("_opener")[key] == col(key), col("_opener"))
    )
    return joined.select(
        *columns,
        matched[time].alias(f"next_{time}"),
        matched[identity].alias(f"next_{identity}"),
    )
