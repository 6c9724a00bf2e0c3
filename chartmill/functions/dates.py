"""Date range filters that support predicate pushdown, and timestamp helpers that ignore the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``, open-ended if ``last`` is None."""

    first: date
    last: date | None = None

    @classmethod
    def year(cls, year: int) -> "DateRange":
        """Return the range covering one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def since_year(cls, year: int) -> "DateRange":
        """Return the open-ended range starting on January 1 of the given year."""
        return cls(date(year, 1, 1))

    def covers(self, column: str) -> Column:
        """Return a predicate that checks whether a date or timestamp column is within the range.

        The column is compared directly with literals. Unlike ``year(column) = 2014``, this is pushed
        down to Parquet, which then skips row groups using their min/max statistics.
        """
        on_or_after_start = col(column) >= lit(self.first.isoformat()).cast("date")
        if self.last is None or self.last == date.max:
            return on_or_after_start
        return on_or_after_start & (
            col(column) < lit((self.last + timedelta(days=1)).isoformat()).cast("date")
        )


def time_of_day(timestamp: Column) -> Column:
    """Format the time of day as ``HH:mm:ss.SSSSSS``.

    ``date_format`` would first convert the value to the session time zone, which shifts any time that
    falls in a daylight saving gap.
    """
    hour, minute = (
        lpad(extract(timestamp).cast("string"), 2, "0")
        for extract in (F.hour, F.minute)
    )
    second = lpad(F.extract(lit("SECOND"), timestamp).cast("string"), 9, "0")
    return concat(hour, lit(":"), minute, lit(":"), second)


def split_timestamp(column: str, prefix: str) -> list[Column]:
    """Split a timestamp into ``<prefix>_date``, ``<prefix>_time`` and ``<prefix>_ts`` columns."""
    timestamp = col(column)
    return [
        timestamp.cast("date").alias(f"{prefix}_date"),
        time_of_day(timestamp).alias(f"{prefix}_time"),
        timestamp.alias(f"{prefix}_ts"),
    ]


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return concat(
        timestamp.cast("date").cast("string"), lit(" "), time_of_day(timestamp)
    )
