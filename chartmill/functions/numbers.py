"""Helpers for cleaning numeric columns and computing exact ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, isnan, lit, nullif, when

# Represents a missing value in systems that do not support null.
SENTINEL = -987987987
# Some transport-file readers decode zero as 2 ** -260; this threshold is just above that value.
ZERO_THRESHOLD = 5.397605346934028e-78

_BIGINT_LIMIT = 2.0**63


def is_missing(value: Column) -> Column:
    """Return whether a floating-point value is null or NaN."""
    return value.isNull() | isnan(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def null_outside_range(value: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range from ``low`` to ``high`` with null."""
    return when(value.between(low, high), value)


def fill_missing(value: Column, sentinel: float = SENTINEL) -> Column:
    """Replace null and NaN with the sentinel."""
    return when(is_missing(value), float(sentinel)).otherwise(value)


def restore_missing(value: Column, sentinel: float = SENTINEL) -> Column:
    """Replace the sentinel with null."""
    return nullif(value, lit(sentinel))


def truncate_to_bigint(value: Column) -> Column:
    """Truncate toward zero. Returns null if the value is missing or overflows a 64-bit integer."""
    return when(value < _BIGINT_LIMIT, value).try_cast("bigint")


def zero_unless_above(value: Column, threshold: float = ZERO_THRESHOLD) -> Column:
    """Keep values above the threshold and replace the rest with 0, including negative and missing values."""
    return when(nan_to_null(value) > threshold, value).otherwise(0.0)


def zero_if_tiny(value: Column, threshold: float = ZERO_THRESHOLD) -> Column:
    """Replace values within the threshold of zero with 0. Other negatives and nulls are kept; NaN becomes null."""
    return when(F.abs(value) <= threshold, 0.0).otherwise(nan_to_null(value))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero. Returns null if the divisor is 0."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def format_percent(part: Column, total: Column) -> Column:
    """Format the ratio of two counts as a percentage such as ``12.50%``. Returns null if the total is 0.

    Rounds half up using integer arithmetic, which avoids rounding an intermediate quotient.
    """
    part = part.cast("decimal(19,0)")
    total = total.cast("decimal(19,0)")
    basis_points = integer_divide(part * 20_000 + total, total * 2)
    return concat(
        (basis_points.cast("decimal(19,0)") / 100).cast("decimal(19,2)").cast("string"),
        lit("%"),
    )
