"""Updates, upserts and reconciliation for keyed tables.

The target table is only probed by key, so a small change set does not shuffle a large table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, struct, when

from chartmill.operators.frames import get_latest_records


def update_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Overwrite matched rows with the non-key columns of ``source``, including nulls, like ``UPDATE ... FROM``.

    ``source`` must have at most one row per key. Unmatched target rows are kept; unmatched source rows are ignored.
    """
    update_cols = [name for name in source.columns if name not in key]
    if unknown_cols := set(update_cols) - set(target.columns):
        raise ValueError(f"cannot update unknown columns {sorted(unknown_cols)}")
    joined = target.join(
        source.select(*key, struct(*update_cols).alias("_new")), list(key), "left"
    )
    new_row = col("_new")
    updates = {
        name: when(new_row.isNotNull(), new_row[name]).otherwise(col(name))
        for name in update_cols
    }
    return joined.withColumns(updates).select(*target.columns)


def replace_rows(
    target: DataFrame, deletes: DataFrame, inserts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop the target rows whose key is in ``deletes``, then append ``inserts``."""
    retained = target.join(deletes.select(*key), list(key), "left_anti")
    return retained.select(*target.columns).union(inserts.select(*target.columns))


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``source`` into ``target``, keeping the latest version per key. ``source`` must have unique keys."""
    matched = target.join(source.select(*key), list(key), "left_semi")
    return replace_rows(
        target,
        source,
        get_latest_records(matched.unionByName(source), key, version_cols),
        key,
    )


def preview_merge(
    target: DataFrame, changes: DataFrame, key: Sequence[str], deleted_col: str
) -> DataFrame:
    """Dry-run a merge, returning the ``outcome`` and comma-separated ``changed_columns`` per key in ``changes``.

    ``changes`` must have one row per key, with the target's columns and the boolean ``deleted_col``.
    """
    compare_cols = sorted(name for name in target.columns if name not in key)
    matched = target.join(changes.select(*key), list(key), "left_semi")
    joined = changes.join(
        matched.select(*key, struct(*compare_cols).alias("_old")), list(key), "left"
    )
    old_row = col("_old")
    changed_cols = concat_ws(
        ",",
        *(when(~old_row[name].eqNullSafe(col(name)), name) for name in compare_cols),
    )
    outcome = (
        when(col(deleted_col), when(old_row.isNull(), "absent").otherwise("removed"))
        .when(old_row.isNull(), "added")
        .when(changed_cols != "", "changed")
        .otherwise("unchanged")
    )
    preview = joined.select(
        *key, outcome.alias("outcome"), changed_cols.alias("changed_columns")
    )
    return preview.withColumn(
        "changed_columns", when(col("outcome") == "changed", col("changed_columns"))
    )


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in both tables, as ``in_source`` and ``in_target``.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    columns = source.columns
    combined = source.withColumn("_source", lit(True)).union(
        target.select(*columns, lit(False))
    )
    return combined.groupBy(*columns).agg(
        count_if("_source").alias("in_source"),
        count_if(~col("_source")).alias("in_target"),
    )


def find_differing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two tables."""
    return (
        count_row_occurrences(source, target)
        .filter(col("in_source") != col("in_target"))
        .select(*source.columns)
    )


def reconcile(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Compare source and target value by value and return a one-row reconciliation summary."""
    in_source = col("in_source")
    in_target = col("in_target")
    metrics = {
        "source_rows": in_source,
        "target_rows": in_target,
        "missing_rows": when(in_target == 0, in_source),
        "extra_rows": when(in_source == 0, in_target),
    }
    target_key = when(in_target > 0, col(key))
    return count_row_occurrences(source, target).agg(
        *(
            coalesce(F.sum(count), lit(0)).alias(name)
            for name, count in metrics.items()
        ),
        F.min(target_key).alias("min_key"),
        F.max(target_key).alias("max_key"),
    )
