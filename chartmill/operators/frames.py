"""DataFrame helpers shared by the other operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, transform

from chartmill.functions.dates import DateRange


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def split_by_date(
    df: DataFrame, date_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` into consecutive date ranges, with each cutoff as the inclusive start of the next range."""
    splits = []
    for cutoff in sorted(cutoffs):
        on_or_after_cutoff = DateRange(cutoff).covers(date_col)
        splits.append(df.filter(~on_or_after_cutoff))
        df = df.filter(on_or_after_cutoff | col(date_col).isNull())
    return [*splits, df]


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that uses it. It cannot
    inline through a generator, so the values are wrapped in a single-row generator.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(values)))


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if referenced repeatedly or inside lambdas."""
    return transform(array(value), func)[0]


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key.

    Uses an aggregate instead of a window so that each task reduces a key to one row before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in version_cols
    ]
    latest = df.groupBy(*key).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_winner")
    )
    return latest.select(*key, "_winner.*").select(*df.columns)
