"""Type repair for tables whose columns were all read as doubles."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    when,
)

from chartmill.functions import numbers
from chartmill.functions.numbers import SENTINEL, ZERO_THRESHOLD
from chartmill.operators.profiling import column_info


@dataclass(frozen=True)
class NumericRepair:
    """Repair rules for numeric columns, where ``integer_mask`` flags the integer columns by position.

    Integer columns are truncated, and missing or sentinel values become null. In the other columns, any value
    not above the threshold becomes 0; with ``artifacts_only``, only near-zero values do.
    """

    columns: Sequence[str]
    integer_mask: Sequence[bool]
    threshold: float = ZERO_THRESHOLD
    sentinel: int = SENTINEL
    artifacts_only: bool = False

    def __post_init__(self) -> None:
        if len(self.columns) != len(self.integer_mask):
            raise ValueError(
                f"the mask has {len(self.integer_mask)} entries for {len(self.columns)} columns"
            )

    def _mended(self, value: Column, is_integer: bool) -> Column:
        if is_integer:
            return numbers.restore_missing(
                numbers.truncate_to_bigint(value), self.sentinel
            )
        return (
            numbers.zero_if_tiny if self.artifacts_only else numbers.zero_unless_above
        )(value, self.threshold)

    def apply(self, df: DataFrame) -> DataFrame:
        """Repair the configured columns, leaving all others unchanged."""
        column_flags = zip(self.columns, self.integer_mask, strict=True)
        return df.withColumns(
            {
                name: self._mended(col(name), is_integer)
                for name, is_integer in column_flags
            }
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Report each column's type and non-missing count before and after the repair, in a single scan."""
        column_flags = zip(self.columns, self.integer_mask, strict=True)
        repaired = (
            self._mended(col(name), is_integer).alias(f"{name}_mended")
            for name, is_integer in column_flags
        )
        info_df = column_info(df.select(*self.columns, *repaired))
        position = col("position")
        comparison_df = info_df.groupBy(
            (position % len(self.columns)).alias("pair")
        ).agg(
            min_by("column_name", position).alias("column_name"),
            F.min(position).alias("position"),
            F.min("n_rows").alias("n_rows"),
            min_by("type_name", position).alias("type_before"),
            min_by("n_present", position).alias("present_before"),
            max_by("type_name", position).alias("type_after"),
            max_by("n_present", position).alias("present_after"),
        )
        return comparison_df.drop("pair")

    def audit(self, df: DataFrame) -> DataFrame:
        """Count the values per column that are missing, sentinels, near-zero artifacts, lost in the repair, or kept."""
        index, value = col("index"), col("value")
        is_integer = lit(list(self.integer_mask))[index]
        is_lossy = when(
            is_integer, ~numbers.truncate_to_bigint(value).eqNullSafe(value)
        ).otherwise(value < 0)
        categories = {
            "n_missing": numbers.is_missing(value),
            "n_sentinel": value == self.sentinel,
            "n_artifact": (value > 0) & (value <= self.threshold),
            "n_damaged": is_lossy & (is_integer | lit(not self.artifacts_only)),
            "n_kept": lit(True),
        }
        category = coalesce(
            *(
                when(condition, code)
                for code, condition in enumerate(categories.values())
            )
        )
        unpivoted_df = df.select(
            posexplode(array(*self.columns)).alias("index", "value")
        )
        # Add a row with a null category per column so that every column is listed even if the table is empty.
        indexes_df = df.sparkSession.range(len(self.columns), numPartitions=1)
        placeholder_df = indexes_df.select(col("id").cast("int"), lit(None))
        counts_df = (
            unpivoted_df.select(index, category.alias("verdict"))
            .union(placeholder_df)
            .groupBy(index)
            .agg(
                *(
                    count_if(col("verdict") == code).alias(name)
                    for code, name in enumerate(categories)
                )
            )
        )
        return counts_df.select(
            lit(list(self.columns))[index].alias("column_name"),
            when(is_integer, "bigint").otherwise("double").alias("target_type"),
            *categories,
        )


def _count_cells(
    columns: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    return size(F.filter(array(*columns), predicate))


def fill_missing(
    df: DataFrame, columns: Sequence[str], sentinel: float = SENTINEL
) -> DataFrame:
    """Replace null and NaN in ``columns`` with the sentinel; ``n_filled`` counts the replacements per row."""
    filled = {name: numbers.fill_missing(col(name), sentinel) for name in columns}
    return df.withColumns(
        {**filled, "n_filled": _count_cells(columns, numbers.is_missing)}
    )


def restore_missing(
    df: DataFrame, columns: Sequence[str], sentinel: float = SENTINEL
) -> DataFrame:
    """Replace the sentinel in ``columns`` with null; ``n_restored`` counts the replacements per row."""
    restored = {name: numbers.restore_missing(col(name), sentinel) for name in columns}
    return df.withColumns(
        {
            **restored,
            "n_restored": _count_cells(columns, lambda value: value == sentinel),
        }
    )
