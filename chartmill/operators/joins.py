"""Skew-aware joins between child and parent tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from chartmill.operators.frames import quoted, unique_column_name
from chartmill.operators.sketches import find_frequent_values
from chartmill.session import get_shuffle_parallelism

# A key is hot once it would fill this many tasks. The threshold is clamped to cap the sketch at 10,000 keys.
HOT_TASKS = 4
LEAST_HOT_SHARE, GREATEST_HOT_SHARE = 0.0002, 0.01
# Keep salt buckets much smaller than a task, so that a few hashing to the same partition do not cause skew.
SALT_BUCKETS_PER_TASK = 16
# Broadcast row limit. With a few numeric columns, the hash table takes tens of megabytes.
LOOKUP_ROWS = 500_000


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _joined_columns(
    child: DataFrame, parent: DataFrame, on: Sequence[str], how: str
) -> list[str]:
    parent_cols = (
        [name for name in parent.columns if name not in on]
        if how in ("inner", "left")
        else []
    )
    return [quoted(name) for name in (*child.columns, *parent_cols)]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= _get_broadcast_threshold(rows.sparkSession)


def hot_key_threshold(spark: SparkSession) -> float:
    """Return the fraction of rows at which a key is salted. Higher shuffle parallelism lowers it."""
    return min(
        max(HOT_TASKS / get_shuffle_parallelism(spark), LEAST_HOT_SHARE),
        GREATEST_HOT_SHARE,
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, float]:
    """Detect hot keys, including null, with a sketch and map each key's ``xxhash64`` to its fraction of rows."""
    hashes = rows.select(xxhash64(*key).alias("hash"))
    frequent = find_frequent_values(
        hashes, ["hash"], hot_key_threshold(rows.sparkSession), "bigint"
    )
    return {
        row.value: row.est_rows / row.n_rows
        for row in frequent.collect()
        if row.est_rows > 1
    }


def join_parent(
    child: DataFrame,
    parent: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each child row to its parent; ``how`` is inner, left, left_semi or left_anti.

    If the parent fits the broadcast threshold, the planner picks the strategy. Otherwise, child rows
    with hot keys are salted by their ``spread_by`` columns, and only those keys' parent rows are
    replicated. Adaptive query execution handles any milder skew. Hot keys are detected in
    ``keys_like`` if given, which avoids evaluating an expensive or streaming child.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted on its parent side")
    on = list(on)
    columns = _joined_columns(child, parent, on, how)
    hot_keys = (
        {}
        if fits_broadcast(parent)
        else find_hot_keys(child if keys_like is None else keys_like, on)
    )
    if not hot_keys:
        return child.join(parent, on, how).select(*columns)

    key_hash = xxhash64(
        *(col(name).try_cast(child.schema.toNullable()[name].dataType) for name in on)
    )
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(child.sparkSession)
    buckets_by_key = map_from_arrays(
        lit(list(hot_keys)),
        lit([math.ceil(share * total_buckets) for share in hot_keys.values()]),
    )
    n_buckets = when(key_hash.isin(list(hot_keys)), buckets_by_key[key_hash]).otherwise(
        1
    )
    salt_col = unique_column_name(child, "salt")
    salted_child = child.withColumn(salt_col, pmod(F.hash(*spread_by), n_buckets))
    replicated_parent = parent.withColumn(
        salt_col, explode(sequence(lit(0), n_buckets - 1))
    )
    return salted_child.join(replicated_parent, [*on, salt_col], how).select(*columns)


def lookup_join(
    child: DataFrame,
    parent: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`join_parent`, for a materialized parent with narrow, fixed-width rows, so row count bounds its size.

    The parent is broadcast if it has at most ``LOOKUP_ROWS`` rows, unless the session disables broadcasting.
    """
    should_broadcast = (
        _get_broadcast_threshold(child.sparkSession) >= 0
        and parent.count() <= LOOKUP_ROWS
    )
    if should_broadcast:
        return child.join(broadcast(parent), list(on), how).select(
            *_joined_columns(child, parent, on, how)
        )
    return join_parent(child, parent, on, how, spread_by=spread_by, keys_like=keys_like)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized keys under the same conditions as :func:`lookup_join`."""
    should_broadcast = (
        _get_broadcast_threshold(keys.sparkSession) >= 0 and keys.count() <= LOOKUP_ROWS
    )
    return broadcast(keys) if should_broadcast else keys


def parents_with_children(
    parent: DataFrame, child: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the parent rows referenced by at least one child row."""
    return parent.join(child.select(*on).distinct(), list(on), "left_semi")


def parents_without_children(
    parent: DataFrame, child: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the parent rows not referenced by any child row."""
    return parent.join(child.select(*on).distinct(), list(on), "left_anti")


def denormalize(
    parent: DataFrame,
    child: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    keep_childless: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per matched child, with the parent's columns followed by the child's non-join columns.

    With ``keep_childless``, the result equals ``parent LEFT JOIN child``. It is built as an inner
    join plus the childless parents, because an outer join can neither broadcast its preserved
    side nor split a hot key on the other side.
    """
    child_cols = [name for name in child.columns if name not in on]
    joined = join_parent(child, parent, on, spread_by=spread_by, keys_like=keys_like)
    matched = joined.select(*parent.columns, *child_cols)
    if not keep_childless:
        return matched
    return matched.unionByName(
        parents_without_children(parent, child, on), allowMissingColumns=True
    )
