"""Survey estimation for stratified cluster samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    sqrt,
    var_pop,
    when,
)

from chartmill.operators.joins import join_parent
from chartmill.scratch import materialize


def estimate_weighted_shares(
    respondents: DataFrame, questions: Sequence[str]
) -> DataFrame:
    """Return ``n_respondents``, weighted ``share`` and ``std_error`` per question (``column_name``) and ``answer``.

    Each respondent has a ``weight``, a ``stratum`` and a ``cluster`` within it. Null answers are excluded. Standard
    errors use Taylor linearization of the ratio, based on the variance of cluster residuals within each stratum.
    Clusters where an answer does not occur still have a residual for it. These are derived from totals to avoid
    a cross join of clusters and answers.
    """
    design = ["stratum", "cluster"]
    answers = respondents.unpivot(
        [*design, "weight"], list(questions), "column_name", "answer"
    ).dropna(subset="answer")
    cells = materialize(
        answers.groupBy("column_name", "answer", *design).agg(
            count("*").alias("n"), F.sum("weight").alias("giving")
        )
    )

    def with_total(df: DataFrame, key: Sequence[str], output_col: str) -> DataFrame:
        totals = materialize(cells.groupBy(*key).agg(F.sum("giving").alias(output_col)))
        return join_parent(
            df, totals, key, spread_by=["answer", *design], keys_like=cells
        )

    cell_totals = with_total(cells, ["column_name", *design], "answering")
    cell_totals = with_total(
        with_total(cell_totals, ["column_name", "answer"], "all_giving"),
        ["column_name"],
        "total",
    )
    share = col("all_giving") / col("total")
    cluster_share = col("answering") / col("total")
    residual = col("giving") / col("total") - share * cluster_share

    def build_power_sums(prefix: str) -> list[Column]:
        return [
            F.sum(cluster_share**power).alias(f"{prefix}_{power}") for power in range(3)
        ]

    n_clusters = col("n_clusters")
    n_present = col("giving_0")

    def stratum_variance(sum_sq: Column) -> Column:
        """Return a stratum's variance contribution from its residuals' sum of squared deviations."""
        return when(
            n_clusters > 1, n_clusters / (n_clusters - 1) * greatest(sum_sq, lit(0.0))
        ).otherwise(0)

    clusters = cell_totals.dropDuplicates(["column_name", *design])
    stratum_sizes = respondents.groupBy("stratum").agg(
        count_distinct("cluster").alias("n_clusters")
    )
    strata = (
        clusters.groupBy("column_name", "stratum")
        .agg(*build_power_sums("answering"))
        .join(stratum_sizes, "stratum")
    )
    # Multiplied by the squared share, this is the variance contribution of a stratum where the answer is absent.
    absent_factor = stratum_variance(
        col("answering_2") - col("answering_1") ** 2 / n_clusters
    )
    strata = materialize(strata.withColumn("if_silent", absent_factor))
    all_strata = strata.groupBy("column_name").agg(
        count("*").alias("n_strata"), F.sum("if_silent").alias("silent")
    )
    answer_stats = cell_totals.groupBy("column_name", "answer", "stratum").agg(
        F.sum("n").alias("n"),
        F.max(share).alias("share"),
        avg(residual).alias("mean"),
        var_pop(residual).alias("variance"),
        *build_power_sums("giving"),
    )

    def sum_absent_residuals(power: int) -> Column:
        """Sum the residuals, each raised to ``power``, over the clusters where the answer is absent."""
        remainder = when(
            col("answering_0") > n_present,
            col(f"answering_{power}") - col(f"giving_{power}"),
        )
        return (-col("share")) ** power * coalesce(remainder, lit(0.0))

    mean = (n_present * col("mean") + sum_absent_residuals(1)) / n_clusters
    sum_sq = n_present * (col("variance") + (col("mean") - mean) ** 2)
    sum_sq += (
        sum_absent_residuals(2)
        - 2 * mean * sum_absent_residuals(1)
        + (n_clusters - n_present) * mean**2
    )
    absent_factor_sum = when(
        count("*") < F.max("n_strata"), F.max("silent") - F.sum("if_silent")
    )
    variance = F.sum(stratum_variance(sum_sq)) + F.max("share") ** 2 * greatest(
        absent_factor_sum, lit(0.0)
    )
    by_answer = answer_stats.join(strata, ["column_name", "stratum"]).join(
        all_strata, "column_name"
    )
    return by_answer.groupBy("column_name", "answer").agg(
        F.sum("n").alias("n_respondents"),
        F.max("share").alias("share"),
        sqrt(variance).alias("std_error"),
    )
