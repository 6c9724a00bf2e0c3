"""Graph algorithms that resolve transitive links between records in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so plans stay short and executor loss costs at most one iteration.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from chartmill.operators.joins import join_parent, lookup_join
from chartmill.scratch import Materializer, intermediates, materialize

SMALL_GRAPH_EDGES = 200_000


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the smallest hash among itself and its neighbours."""
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    priority_a = xxhash64(lit(seed), "a")
    priority_b = xxhash64(lit(seed), "b")
    candidate = when(priority_a < priority_b, col("a")).otherwise(col("b"))
    return endpoints.groupBy("node").agg(
        min_by(candidate, least(priority_a, priority_b)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        leader_lookup = leaders.toDF(endpoint, f"leader_{endpoint}")
        relabelled = lookup_join(
            relabelled, leader_lookup, [endpoint], spread_by=["a", "b"], keys_like=edges
        )
    leader_cols = ["leader_a", "leader_b"]
    ordered = relabelled.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find on a small graph in a single task, returning ``node`` and ``component``."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                low, high = sorted((find_root(a), find_root(b)))
                parents[high] = low
        if nodes := list(parents):
            yield pa.record_batch(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in ``edges``, which has two bigint columns.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into an adjacent
    leader, and the leaders form the next, smaller graph. The graph is expected to shrink by a
    constant factor per iteration, regardless of its diameter. Once at most ``max_local_edges``
    edges remain, a single task finishes it to avoid a long tail of nearly empty iterations.
    """
    with intermediates(edges.sparkSession) as checkpoint:
        edges, levels = checkpoint(edges.toDF("a", "b")), []
        while not levels or (n_edges := edges.count()) > max_local_edges:
            levels.append(checkpoint(_select_leaders(edges, len(levels))))
            edges = checkpoint(_contract_edges(edges, levels[-1]))

        components = checkpoint(_run_union_find(edges)) if n_edges else levels.pop()
        for level in reversed(levels):
            joined = join_parent(
                level,
                components.toDF("leader", "top"),
                ["leader"],
                "left",
                spread_by=["node"],
            )
            components = joined.select("node", coalesce("top", "leader"))
        return materialize(components.toDF("node", "component"))


def cluster_by_shared_values(df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """Cluster rows that share an element of ``array_col``, directly or transitively.

    Returns the bigint ``id_col``, ``cluster_id`` (the smallest ID in the cluster) and ``cluster_size``.
    Rows sharing a value are linked to one representative to avoid generating all pairs.
    """
    df = materialize(df.select(col(id_col).alias("node"), array_col))
    exploded = df.select("node", explode(array_col).alias("value"))
    node_ranges = exploded.groupBy("value").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    shared_values = node_ranges.filter(col("first") != col("last")).drop("last")
    edges = join_parent(exploded, shared_values, ["value"], spread_by=["node"]).filter(
        col("node") != col("first")
    )

    components = connected_components(edges.select("first", "node").distinct())
    clusters = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    assignments = join_parent(components, clusters, ["component"], spread_by=["node"])
    return df.join(assignments, "node", "left").select(
        col("node").alias(id_col),
        coalesce("smallest", "node").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def follow_successors(df: DataFrame, id_col: str, successor_col: str) -> DataFrame:
    """Resolve each row's successor chain, returning ``id_col``, ``status``, ``final_id`` and ``hops``.

    ``status`` is ``resolved`` if the last row has no successor, ``dangling`` if its successor does not
    exist, and ``cycle`` (with null ``final_id`` and ``hops``) if the chain never ends. Pointer jumping
    doubles the distance covered per iteration. Once an iteration completes no chain, only cycles remain.
    """
    with intermediates(df.sparkSession) as checkpoint:
        links = checkpoint(
            df.select(col(id_col).alias("node"), col(successor_col).alias("target"))
        )
        columns = (
            col("node").alias(id_col),
            "status",
            col("target").alias("final_id"),
            col("hops").cast("int"),
        )
        return materialize(_resolve_chains(links, checkpoint).select(*columns))


def _resolve_chains(links: DataFrame, checkpoint: Materializer) -> DataFrame:
    known_nodes = links.select(col("node").alias("target"), lit(True).alias("known"))
    status = when(col("target").isNull(), "resolved").when(
        col("known").isNull(), "dangling"
    )
    first_hop = join_parent(
        links, known_nodes, ["target"], "left", spread_by=["node"]
    ).select(
        "node",
        when(status.isNull(), col("target")).otherwise(col("node")).alias("target"),
        status.isNull().cast("bigint").alias("hops"),
        status.alias("status"),
    )

    is_pending = col("status").isNull()
    should_continue = bool_or(is_pending) & bool_or(~is_pending)
    chains = checkpoint(first_hop)
    completed = chains.filter(~is_pending)
    pending = chains.filter(is_pending)
    while chains.agg(should_continue).first()[0]:
        successors = completed.union(pending).toDF(
            "target", "next_target", "next_hops", "next_status"
        )
        advanced = join_parent(
            pending, successors, ["target"], spread_by=["node"]
        ).select("node", "next_target", col("hops") + col("next_hops"), "next_status")
        chains = checkpoint(advanced.toDF(*chains.columns))
        completed = completed.union(chains.filter(~is_pending))
        pending = chains.filter(is_pending)

    cycles = pending.select("node", lit("cycle").alias("status"))
    return completed.unionByName(cycles, allowMissingColumns=True)
