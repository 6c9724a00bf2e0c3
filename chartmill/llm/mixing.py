"""Mix sources to target weights by allocating a token budget hierarchically. Uses only built-in Spark functions."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from chartmill.llm.corpus import (
    KEY,
    with_result_columns,
    alias_columns,
    null_to_empty,
    row_key,
)
from chartmill.operators.frames import quoted, unique_column_name
from chartmill.operators.joins import join_parent
from chartmill.scratch import Materializer, intermediates, materialize

WILDCARD = "*"
# Weights are stored in millionths so that budget allocation uses exact integer arithmetic.
_WEIGHT_UNIT = 10**6


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a data mixture.

    ``levels`` lists the columns that form the hierarchy, from the top down. ``weights`` maps a node's path, such as
    ``("web", "en")``, to its weight relative to its siblings. ``WILDCARD`` matches any name, the entry with the
    fewest wildcards takes precedence, and the default weight is 1. The budget is ``tokens`` if set, otherwise
    ``share`` times the input token count. No document is sampled more than ``max_epochs`` times.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not self.levels or any(
            not 0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                "a weight's path needs one name for each level from the top"
            )
        if (
            min(
                self.share,
                self.tokens or 0,
                self.max_epochs - 1,
                *self.weights.values()
            )
            < 0
        ):
            raise ValueError(
                "weights and budgets must not be negative, and at least one epoch is needed"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight, in millionths, of the node identified by the first ``depth`` elements of ``path``."""
        cases = []
        for pattern in sorted(
            (p for p in self.weights if len(p) == depth),
            key=lambda p: p.count(WILDCARD),
        ):
            conditions = (
                path[level] == name
                for level, name in enumerate(pattern)
                if name != WILDCARD
            )
            cases.append(
                when(
                    reduce(operator.and_, conditions, lit(True)),
                    round(self.weights[pattern] * _WEIGHT_UNIT),
                )
            )
        return coalesce(*cases, lit(_WEIGHT_UNIT)).cast("bigint")


def _decimal_multiply(tokens: Column, weight: Column) -> Column:
    return tokens.cast("decimal(19,0)") * weight.cast("decimal(18,0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each ``parent``'s budget (``pot``) among its children, returning their ``path`` and ``budget``.

    Siblings are exhausted in order of ``capacity / weight``. Exhausted nodes are allocated their full capacity, and
    the others split the remainder by weight. Rounding the running total rather than each share keeps the sum exact.
    """
    weight = col("weight")
    capacity = col("capacity")
    sibling_window = Window.partitionBy("parent")
    running_window = sibling_window.orderBy(capacity / weight, "path").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = col("pot") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    flagged_nodes = nodes.withColumn(
        "dry",
        _decimal_multiply(capacity, remaining_weight)
        <= _decimal_multiply(remaining_budget, weight),
    )

    remainder = col("pot") - F.sum(when(col("dry"), capacity).otherwise(0)).over(
        sibling_window
    )
    active_weight_sum = F.sum(when(~col("dry"), weight))
    running_weight = active_weight_sum.over(running_window)
    total_weight = active_weight_sum.over(sibling_window)
    share = _integer_divide(
        _decimal_multiply(remainder, running_weight), total_weight
    ) - _integer_divide(
        _decimal_multiply(remainder, running_weight - weight), total_weight
    )
    return flagged_nodes.select(
        "path",
        when(col("dry"), capacity).otherwise(least(share, capacity)).alias("budget"),
    )


def _with_budgets(
    leaves: DataFrame, mixture: Mixture, store: Materializer
) -> DataFrame:
    """Add ``budget`` to materialized leaves, given their ``path`` and ``available`` tokens.

    A node's capacity is the sum of its leaves' capacities. A leaf's shortfall is therefore redistributed to its
    siblings first, and to the parent's siblings only when the parent's whole subtree is exhausted.
    """
    depths = range(1, len(mixture.levels) + 1)
    has_positive_weight = reduce(
        operator.and_, (mixture.weight(col("path"), depth) > 0 for depth in depths)
    )
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (leaves.agg(F.sum("available")).first()[0] or 0)
        )

    budgets = None
    for depth in depths:
        grouped = leaves.filter(has_positive_weight).groupBy(
            F.slice("path", 1, depth).alias("path")
        )
        nodes = grouped.agg(
            (F.sum("available") * mixture.max_epochs).alias("capacity")
        ).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": mixture.weight(col("path"), depth),
            }
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("pot", lit(total_budget))
            )
        else:
            budgets = _allocate_sibling_budgets(
                nodes.join(budgets.toDF("parent", "pot"), "parent")
            )
    return store(leaves.join(budgets, "path", "left").fillna({"budget": 0}))


def _sampling_columns(tokens: Column | str, mixture: Mixture) -> dict[str, Column]:
    """Return the per-document columns needed for sampling: leaf path, row key and token count."""
    path = array(
        *(null_to_empty(col(quoted(level)).cast("string")) for level in mixture.levels)
    )
    return {
        "path": path,
        **row_key(),
        "n_tokens": greatest(tokens, lit(0)).cast("bigint"),
    }


def _aggregate_leaves(doc_metadata: DataFrame) -> DataFrame:
    return doc_metadata.groupBy("path").agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("available")
    )


def _epoch_sort_key(seed: int, epoch: Column, key_cols: Sequence[Column]) -> Column:
    """Build an epoch's sort key: a seeded uniform ``draw`` in [0, 1), with the document key as tiebreaker."""
    draw = shiftrightunsigned(xxhash64(lit(seed), epoch, *key_cols), 11) / 2**53
    return struct(
        draw.alias("draw"),
        *(column.alias(name) for column, name in zip(key_cols, KEY, strict=True))
    )


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row per leaf where cumulative ``n_tokens`` reaches ``due``, setting ``due`` to that row's portion."""
    running_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_tokens = (
        col("due") - F.sum("n_tokens").over(running_window) + col("n_tokens")
    )
    return df.withColumn("due", remaining_tokens).filter(
        col("due").between(1, col("n_tokens"))
    )


def _find_epoch_cutoffs(
    doc_metadata: DataFrame, plans: DataFrame, seed: int, store: Materializer
) -> DataFrame:
    """Find the document ending each leaf's partial epoch: its sort key ``cut`` and the ``cut_tokens`` taken from it.

    To avoid a full sort, a leaf of n documents is split into √n slices by sort key range. Their token totals
    identify the slice containing the cutoff, and only that slice, of about √n documents, is sorted.
    """
    candidates = join_parent(
        doc_metadata, plans.filter("due > 0"), ["path"], spread_by=KEY
    )
    candidates = candidates.withColumn(
        "place", _epoch_sort_key(seed, col("full_epochs"), [col(name) for name in KEY])
    )
    sliced = candidates.withColumn("slice", floor(col("place.draw") * sqrt("n_docs")))
    slice_totals = sliced.groupBy("path", "slice", "due").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_slices = store(
        _find_cutoff_rows(slice_totals, "slice").select("path", "slice", "due")
    )

    cutoff_slice_docs = sliced.drop("due").join(cutoff_slices, ["path", "slice"])
    key_totals = cutoff_slice_docs.groupBy("path", "place", "due").agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("rows")
    )
    cutoff_tokens = _integer_divide(col("due") + col("rows") - 1, col("rows"))
    return _find_cutoff_rows(key_totals, "place").select(
        "path", col("place").alias("cut"), cutoff_tokens.alias("cut_tokens")
    )


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, tokens: Column | str = "n_tokens"
) -> DataFrame:
    """Preview a mixture by returning each leaf's level columns, ``n_docs``, ``available`` tokens and ``budget``."""
    with intermediates(docs.sparkSession) as store:
        leaves = _with_budgets(
            store(
                _aggregate_leaves(
                    docs.select(*alias_columns(_sampling_columns(tokens, mixture)))
                )
            ),
            mixture,
            store,
        )
        level_cols = (
            col("path")[level].alias(name) for level, name in enumerate(mixture.levels)
        )
        return materialize(leaves.select(*level_cols, "n_docs", "available", "budget"))


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | str = "n_tokens"
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with its ``taken_tokens``.

    Each leaf consumes its documents epoch by epoch, each epoch in its own seeded order, until its token budget
    is met. ``taken_tokens`` equals the document's ``tokens``, except for the document at the budget cutoff, whose
    text is not truncated. The result depends on the rows and the seed, not on partitioning. If the budget exceeds
    the total capacity, everything available is returned.

    Null level values are treated as "". Documents with zero, null or negative tokens are never sampled. Duplicate
    rows count separately but are sampled together; at the cutoff they split the remaining budget, rounded up.
    """
    sampling_cols = _sampling_columns(tokens, mixture)
    with intermediates(docs.sparkSession) as store:
        doc_metadata = store(docs.select(*alias_columns(sampling_cols)))
        budgeted_leaves = _with_budgets(
            store(_aggregate_leaves(doc_metadata)), mixture, store
        ).filter("budget > 0")
        full_epochs = (
            _integer_divide(col("budget"), col("available"))
            .cast("int")
            .alias("full_epochs")
        )
        plans = budgeted_leaves.select(
            "path",
            "n_docs",
            full_epochs,
            (col("budget") % col("available")).alias("due"),
        )
        plans = materialize(
            plans.join(
                _find_epoch_cutoffs(doc_metadata, plans, mixture.seed, store),
                "path",
                "left",
            )
        )

    path_col, plan_col, epoch_col = (
        unique_column_name(docs, base_name) for base_name in ("path", "plan", "epoch")
    )
    plan_lookup = plans.select(
        col("path").alias(path_col),
        struct("full_epochs", "cut", "cut_tokens").alias(plan_col),
    )
    docs_with_plan = join_parent(
        docs.withColumn(path_col, sampling_cols["path"]),
        plan_lookup,
        [path_col],
        spread_by=["doc_id", "text"],
    )

    full_epochs = col(plan_col)["full_epochs"]
    cutoff = col(plan_col)["cut"]
    sort_key = _epoch_sort_key(
        mixture.seed, full_epochs, [sampling_cols[name] for name in KEY]
    )
    last_epoch_tokens = when(sort_key < cutoff, sampling_cols["n_tokens"]).when(
        sort_key == cutoff, col(plan_col)["cut_tokens"]
    )
    tokens_by_epoch = array_append(
        array_repeat(when(full_epochs > 0, sampling_cols["n_tokens"]), full_epochs),
        last_epoch_tokens,
    )
    taken_col = unique_column_name(docs, "taken")
    sampled = docs_with_plan.select(
        "*", posexplode(tokens_by_epoch).alias(epoch_col, taken_col)
    ).filter(col(taken_col) > 0)
    return with_result_columns(
        sampled, docs.columns, {"epoch": col(epoch_col), "taken_tokens": col(taken_col)}
    )
