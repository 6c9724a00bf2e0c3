"""Table-level validation of primary and foreign key constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from chartmill.operators.joins import join_parent


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.parent_column``. ``parent_column`` and ``child_key`` must be unique."""

    child: str
    child_key: str
    column: str
    parent: str
    parent_column: str

    def parent_keys(self, parent: DataFrame) -> DataFrame:
        """Return the parent's keys, aliased to the foreign key column name."""
        return parent.select(col(self.parent_column).alias(self.column))

    def resolved(self, child: DataFrame, parent: DataFrame) -> DataFrame:
        """Return the child rows whose parent exists."""
        return join_parent(
            child,
            self.parent_keys(parent),
            [self.column],
            "left_semi",
            spread_by=[self.child_key],
        )

    def passing(self, child: DataFrame, parent: DataFrame) -> DataFrame:
        """Return the child rows whose foreign key is null or matches a parent."""
        return self.resolved(child, parent).union(
            child.filter(col(self.column).isNull())
        )

    def orphans(self, child: DataFrame, parent: DataFrame) -> DataFrame:
        """Return the child rows that reference a missing parent. Null foreign keys are not violations."""
        non_null = child.filter(col(self.column).isNotNull())
        return join_parent(
            non_null,
            self.parent_keys(parent),
            [self.column],
            "left_anti",
            spread_by=[self.child_key],
        )

    def audit(self, child: DataFrame, parent: DataFrame) -> DataFrame:
        """Return one summary row with counts of nulls, orphans, missing keys and unreferenced parents."""
        parent_keys = self.parent_keys(parent).withColumn("_listed", lit(True))
        key_counts = count_by_key(child, [self.column]).join(
            parent_keys, self.column, "full"
        )
        is_orphan = col(self.column).isNotNull() & col("_listed").isNull()
        summary = key_counts.agg(
            count_rows_where(lit(True)).alias("n_rows"),
            count_rows_where(col(self.column).isNull()).alias("n_null"),
            count_rows_where(is_orphan).alias("n_orphans"),
            count_if(is_orphan).alias("n_missing_keys"),
            count_if(col("n_rows").isNull()).alias("n_unused_parents"),
        )
        return summary.select(
            lit(self.child).alias("child_table"),
            lit(self.column).alias("child_column"),
            lit(self.parent).alias("parent_table"),
            "*",
            (col("n_orphans") == 0).alias("holds"),
        )


def has_null(key: Sequence[str]) -> Column:
    """Return a condition that is true when any key column is null."""
    return reduce(or_, (col(name).isNull() for name in key))


def count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows for each key as ``n_rows``."""
    return df.groupBy(*key).agg(count("*").alias("n_rows"))


def count_rows_where(condition: Column) -> Column:
    """Sum the ``n_rows`` counts from :func:`count_by_key` where the condition is true."""
    return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null and duplicate primary key values, each with ``problem`` and ``n_rows``."""
    violation = when(has_null(key), "null_key").when(col("n_rows") > 1, "duplicate_key")
    return (
        count_by_key(df, key)
        .select(*key, violation.alias("problem"), "n_rows")
        .filter(col("problem").isNotNull())
    )


def find_orphan_keys(
    child: DataFrame, fk_cols: Sequence[str], parent_keys: DataFrame
) -> DataFrame:
    """Return foreign key values with no matching parent and their ``n_rows``, ignoring keys that contain a null."""
    key_counts = count_by_key(child.filter(~has_null(fk_cols)), fk_cols)
    return key_counts.join(parent_keys.toDF(*fk_cols), list(fk_cols), "left_anti")


def find_existing_keys(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source keys that already exist in the target. A small source avoids shuffling the target."""
    return target.select(*key).join(
        source.select(*key).distinct(), list(key), "left_semi"
    )


def _flag_existing_keys(
    key_stats: DataFrame, target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    existing_keys = find_existing_keys(target, source, key).withColumn(
        "_taken", lit(True)
    )
    return join_parent(
        key_stats, existing_keys, key, "left", spread_by=key_stats.columns
    )


def classify_inserts(
    source: DataFrame, target: DataFrame, key: Sequence[str], seq_col: str
) -> DataFrame:
    """Add an ``outcome`` to each source row: ``null_key``, ``stored_key``, ``repeated_key`` or ``appended``.

    Among rows sharing a new key, the one with the smallest ``seq_col`` is appended. ``seq_col`` must be unique.
    """
    first_seen = source.groupBy(*key).agg(F.min(seq_col).alias("_first"))
    flagged = join_parent(
        source,
        _flag_existing_keys(first_seen, target, source, key),
        key,
        "left",
        spread_by=[seq_col],
    )
    outcome = (
        when(has_null(key), "null_key")
        .when(col("_taken"), "stored_key")
        .when(col(seq_col) > col("_first"), "repeated_key")
        .otherwise("appended")
    )
    return flagged.select(*source.columns, outcome.alias("outcome"))


def validate_batches(
    source: DataFrame, target: DataFrame, key: Sequence[str], batch_col: str
) -> DataFrame:
    """Count key violations per source batch and report whether inserting that batch alone would succeed."""
    key_stats = _flag_existing_keys(
        count_by_key(source, [batch_col, *key]), target, source, key
    )
    batch_stats = key_stats.groupBy(batch_col).agg(
        F.sum("n_rows").alias("n_inserts"),
        count_rows_where(has_null(key)).alias("n_null_key"),
        count_rows_where(col("_taken")).alias("n_stored_key"),
        count_rows_where(~has_null(key) & (col("n_rows") > 1)).alias("n_repeated_key"),
    )
    return batch_stats.withColumn(
        "accepted", greatest("n_null_key", "n_stored_key", "n_repeated_key") == 0
    )
