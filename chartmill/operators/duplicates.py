"""Row deduplication that preserves referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from chartmill.operators.joins import join_parent


def find_duplicates(df: DataFrame, key: str, match_cols: Sequence[str]) -> DataFrame:
    """Map each duplicate row's ``key`` to its ``survivor``, the smallest key with the same ``match_cols`` values.

    Null equals null and NaN equals NaN. Only groups with duplicates are joined back to the input.
    """
    records = df.select(key, struct(*match_cols).alias("entry"))
    groups = records.groupBy("entry").agg(
        F.min(key).alias("survivor"), count("*").alias("size")
    )
    duplicate_groups = groups.filter(col("size") > 1)
    members = join_parent(records, duplicate_groups, ["entry"], spread_by=[key])
    return members.filter(col(key) != col("survivor")).select(key, "survivor")


def remap_foreign_key(
    child: DataFrame, duplicates: DataFrame, fk_col: str, child_key: str
) -> DataFrame:
    """Replace each ``fk_col`` value that references a duplicate with the surviving key."""
    joined = join_parent(
        child,
        duplicates.toDF(fk_col, "_survivor"),
        [fk_col],
        "left",
        spread_by=[child_key],
    )
    return joined.withColumn(fk_col, coalesce("_survivor", fk_col)).drop("_survivor")
