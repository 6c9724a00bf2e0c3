"""Primary key, partitioning and sort order specifications for tables."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, raise_error

from chartmill.functions.dates import DateRange
from chartmill.operators.frames import quoted
from chartmill.operators.ordering import repartition_by_date_range
from chartmill.session import get_shuffle_parallelism

ROWS_PER_KEY_RANGE = 100_000_000
# Cap on a table's initial number of key ranges, with headroom for 16x growth.
MAX_KEY_RANGES = 4096
LAST_KEY_RANGE = 16 * MAX_KEY_RANGES
MAX_FILES_PER_TASK = 8


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a source column.

    ``formula`` is a SQL expression with a ``{}`` placeholder for the source column. It must be monotonically
    non-decreasing, so that a range of source values maps to a range of partitions.
    """

    column: str
    source: str
    formula: str

    @classmethod
    def by_year(cls, source: str, column: str) -> "Partitioning":
        """Partition by calendar year, using the year as the partition value."""
        return cls(column, source, "year({})")

    @classmethod
    def by_month(cls, source: str, column: str) -> "Partitioning":
        """Partition by month, using the first day of the month as the partition value."""
        return cls(column, source, "trunc({}, 'month')")

    @classmethod
    def by_day(cls, source: str, column: str) -> "Partitioning":
        """Partition by day."""
        return cls(column, source, "date({})")

    @classmethod
    def by_range(
        cls, source: str, column: str, lower_bound: float, width: float
    ) -> "Partitioning":
        """Partition a numeric column into equal-width ranges, numbered from 0 at ``lower_bound``.

        Increasing values create new partitions. All values below ``lower_bound`` share one partition,
        as do those beyond ``LAST_KEY_RANGE``.
        """
        index_expr = f"(double({{}}) - {float(lower_bound)}D) / {float(width)}D"
        return cls(
            column,
            source,
            f"int(floor(least(greatest({index_expr}, -1), {LAST_KEY_RANGE})))",
        )

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return expr(self.formula.format(quoted(self.source)))

    def overlaps(self, date_range: DateRange) -> Column:
        """Return a date range predicate on the partition column alone, which enables partition pruning."""

        def to_partition_value(day: date) -> Column:
            return expr(self.formula.format(f"DATE'{day.isoformat()}'"))

        return col(self.column).between(
            to_partition_value(date_range.first),
            to_partition_value(date_range.last or date.max),
        )

    def values_in(self, df: DataFrame) -> set[str]:
        """Return the distinct non-null partition values of ``df`` as strings."""
        values_df = (
            df.select(self.value().cast("string").alias(self.column))
            .dropna()
            .distinct()
        )
        return {value for (value,) in values_df.collect()}


@dataclass(frozen=True)
class Layout:
    """A table's primary key, partitioning and sort order, stored in its table properties.

    ``cluster_by`` acts as an index by enabling data skipping: files and row groups cover narrow ranges of
    its first column, so a range filter can skip the rest. Additional columns split up skewed values.
    """

    primary_key: Sequence[str] = ()
    partitioning: Partitioning | None = None
    cluster_by: Sequence[str] = ()

    @classmethod
    def in_key_ranges(
        cls, df: DataFrame, key: str, rows_per_range: int = ROWS_PER_KEY_RANGE
    ) -> "Layout":
        """Build a layout that is range-partitioned on a numeric primary key, with ranges sized from ``df``.

        Changes mostly affect recent keys, so a merge rewrites few partitions. With more than a few ranges,
        rows are also clustered by the key; otherwise every task would write one file per range.
        """
        min_key, max_key, n_rows = df.agg(F.min(key), F.max(key), count("*")).first()
        n_ranges = min(MAX_KEY_RANGES, max(1, math.ceil(n_rows / rows_per_range)))
        width = max(
            rows_per_range,
            math.nextafter(((max_key or 0) - (min_key or 0) + 1) / n_ranges, math.inf),
        )
        partitioning = Partitioning.by_range(key, "key_range", min_key or 0, width)
        return cls(
            (key,), partitioning, (key,) if n_ranges > MAX_FILES_PER_TASK else ()
        )

    def properties(self) -> dict[str, str]:
        """Serialize the layout to table properties."""
        properties = {
            "primary_key": ",".join(self.primary_key),
            "cluster_by": ",".join(self.cluster_by),
        }
        if self.partitioning:
            properties |= {
                f"partition.{name}": value
                for name, value in vars(self.partitioning).items()
            }
        return {name: value for name, value in properties.items() if value}

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> "Layout":
        """Parse a layout from table properties. This is the inverse of :meth:`properties`."""

        def parse_columns(name: str) -> tuple[str, ...]:
            return tuple(properties[name].split(",")) if name in properties else ()

        fields = [
            properties.get(f"partition.{name}")
            for name in ("column", "source", "formula")
        ]
        return cls(
            parse_columns("primary_key"),
            Partitioning(*fields) if all(fields) else None,
            parse_columns("cluster_by"),
        )

    def arrange(self, df: DataFrame, dates_like: DataFrame | None = None) -> DataFrame:
        """Partition and sort ``df`` for writing. A row with a null partition value fails the write.

        Without ``cluster_by``, each file is sorted by primary key, which avoids a shuffle and lets lookups skip
        most pages. If ``cluster_by`` starts with a date column, pass ``dates_like`` to avoid sampling an
        expensive ``df``; see :func:`repartition_by_date_range`.
        """
        partition_cols = []
        if self.partitioning:
            null_error = raise_error(
                f"no partition takes a row whose {self.partitioning.source} is null"
            )
            df = df.withColumn(
                self.partitioning.column,
                coalesce(self.partitioning.value(), null_error),
            )
            partition_cols = [self.partitioning.column]
        if not self.cluster_by:
            return (
                df.sortWithinPartitions(*partition_cols, *self.primary_key)
                if self.primary_key
                else df
            )
        if dates_like is None:
            repartitioned_df = df.repartitionByRange(
                get_shuffle_parallelism(df.sparkSession), *self.cluster_by
            )
        else:
            repartitioned_df = repartition_by_date_range(
                df, self.cluster_by, dates_like
            )
        return repartitioned_df.sortWithinPartitions(*partition_cols, *self.cluster_by)
