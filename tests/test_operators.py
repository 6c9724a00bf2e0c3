"""Test join, ordering and graph operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    lit,
    spark_partition_id,
    split,
    unix_date,
    when,
)

from chartmill.operators.changes import reconcile
from chartmill.operators.graphs import (
    cluster_by_shared_values,
    connected_components,
    follow_successors,
)
from chartmill.operators.history import with_validity
from chartmill.operators.joins import find_hot_keys, hot_key_threshold, join_parent
from chartmill.operators.ordering import (
    first_by_key,
    repartition_by_date_range,
    find_next_event,
    sort_rows,
    with_position,
)
from chartmill.operators.repair import NumericRepair
from chartmill.scratch import CHECKPOINT_SETTING, materialize
from tests.brute_force import compute_clusters, walk_successors
from tests.odd_tables import NAN
from tests.support import as_multiset, make_df, get_query_plan


def make_skewed_child_df(spark):
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    child_df = make_skewed_child_df(strained)
    parent_df = strained.range(400).selectExpr("int(id) AS key", "-id AS detail")
    joined_df = join_parent(child_df, parent_df, ["key"], how, spread_by=["id"])
    assert as_multiset(joined_df) == as_multiset(
        child_df.join(parent_df, "key", how).select(joined_df.columns)
    )


def test_salting_balances_hot_and_null_keys_across_partitions(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    child_df = make_skewed_child_df(session)
    parent_df = session.range(400).toDF("key")
    assert len(find_hot_keys(child_df, ["key"])) == 2
    partition_ids_df = join_parent(
        child_df, parent_df, ["key"], "left", spread_by=["id"]
    ).select(spark_partition_id())
    assert max(Counter(partition_ids_df.collect()).values()) < 0.07 * child_df.count()


def test_small_parent_is_broadcast_without_salting(spark, capsys):
    joined_df = join_parent(
        make_skewed_child_df(spark),
        spark.range(400).toDF("key"),
        ["key"],
        spread_by=["id"],
    )
    plan = get_query_plan(joined_df, capsys)
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_null_sorts_as_the_greatest_value(spark):
    df = make_df(spark, "x int", [(2,), (None,), (1,)])
    assert [x for (x,) in sort_rows(df, ["x"]).collect()] == [1, 2, None]
    assert [x for (x,) in sort_rows(df, ["x"], descending=True).collect()] == [
        None,
        2,
        1,
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 3, 6000])
def test_positions_are_consecutive_across_partitions(strained, n_rows):
    df = make_skewed_child_df(strained).filter(col("id") < n_rows).fillna(-1)
    sorted_rows = sorted(df.collect(), key=lambda row: (row.key, -row.id))
    expected = [(position, *row) for position, row in enumerate(sorted_rows, 5)]
    assert (
        sorted(with_position(df, ["key", desc("id")], "position", start=5).collect())
        == expected
    )


@pytest.mark.parametrize("limit", [0, 1, 777, 5000])
def test_first_by_key_is_exact_for_keys_beyond_double_precision(strained, limit):
    keys = [2**62 + 3 * n for n in range(3000)]
    df = materialize(
        make_df(strained, "key bigint", [(key,) for key in reversed(keys)]).repartition(
            3
        )
    )
    assert first_by_key(df, "key", limit).collect() == list(enumerate(keys[:limit]))


@pytest.mark.parametrize("n_events", [0, 3, 300])
def test_next_event_is_found_across_partitions_without_events(strained, n_events):
    rng = random.Random(n_events)
    probes, events = (
        [(rng.choice([1, 2, 2, 2, 2, 3]), rng.randrange(40), n) for n in range(size)]
        for size in (400, n_events)
    )
    expected = [
        (
            key,
            time,
            n,
            *min(
                ((t, m) for k, t, m in events if k == key and t > time),
                default=(None, None),
            ),
        )
        for key, time, n in probes
    ]
    input_dfs = (
        make_df(strained, "key int, time int, id int", rows)
        for rows in (probes, events)
    )
    assert as_multiset(find_next_event(*input_dfs, "key", "time", "id")) == as_multiset(
        expected
    )


def test_clustering_handles_long_chains_and_high_frequency_values(spark):
    ids = random.Random(1).sample(range(-5000, 5000), 900)
    values_by_node = {
        node: [f"link{n}", f"link{n + 1}"] for n, node in enumerate(ids[:300])
    }
    values_by_node |= {node: ["crowd"] for node in ids[300:600]} | {
        node: [f"few{node % 97}"] * (node % 3) for node in ids[600:]
    }
    df = make_df(
        spark,
        "id bigint, held string",
        [(node, " ".join(values)) for node, values in values_by_node.items()],
    )
    array_df = df.withColumn("held", array_remove(split("held", " "), ""))
    clustered_df = cluster_by_shared_values(array_df, "id", "held")
    assert as_multiset(clustered_df) == as_multiset(compute_clusters(values_by_node))


def test_date_range_partitioning_is_balanced_ordered_and_evaluates_each_row_once(spark):
    epoch_days = when(col("id") % 3 == 0, 10).when(
        col("id") % 3 == 1, col("id") % 400 - 200
    )
    df = spark.range(6000).withColumn(
        "day", date_from_unix_date(epoch_days.cast("int"))
    )
    observation = Observation()
    partitioned_df = repartition_by_date_range(
        df.observe(observation, count("*").alias("n_rows")), ["day", "id"], df
    )
    days_by_partition = {}
    for partition_id, day in partitioned_df.select(
        spark_partition_id(), coalesce(unix_date("day"), lit(-999))
    ).collect():
        days_by_partition.setdefault(partition_id, []).append(day)
    partitions = [days_by_partition[partition_id] for partition_id in range(8)]
    assert observation.get["n_rows"] == sum(map(len, partitions)) == 6000
    assert max(map(len, partitions)) <= 1.25 * 6000 / 8
    assert all(max(earlier) <= min(later) for earlier, later in pairwise(partitions))
    assert as_multiset(
        repartition_by_date_range(df, ["day", "id"], df.limit(0))
    ) == as_multiset(df)


def test_follow_successors_handles_long_chains_and_cycles(spark):
    successors = {n: n + 1 for n in range(130)} | {
        130: None,
        200: 9999,
        201: 200,
        300: 300,
    }
    successors |= (
        {400 + n: 400 + (n + 1) % 16 for n in range(16)}
        | {450: 400}
        | {n: 64 for n in range(500, 700)}
    )
    result_df = follow_successors(
        make_df(spark, "id int, successor int", successors.items()), "id", "successor"
    )
    assert as_multiset(result_df) == as_multiset(walk_successors(successors))


def test_follow_successors_cleans_up_intermediate_checkpoints(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    chain_df = make_df(session, "id int, successor int", [(0, 1), (1, 2), (2, None)])
    assert follow_successors(chain_df, "id", "successor").count() == 3
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


@pytest.mark.parametrize("small_graph", [0, 20])
def test_connected_components_are_independent_of_single_task_threshold(
    spark, small_graph
):
    edges_df = make_df(
        spark, "a bigint, b bigint", [(n, n + 1) for n in range(200) if n != 120]
    )
    components_df = (
        connected_components(edges_df, small_graph)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert as_multiset(components_df.select("min(node)", "count(1)")) == as_multiset(
        [(0, 121), (121, 80)]
    )


def test_hot_key_versions_are_numbered_across_partitions(strained):
    events_df = strained.range(900).selectExpr(
        "if(id < 800, 0, id) AS key", "id div 2 AS at", "id", "id % 4 = 3 AS gone"
    )
    versions_df = (
        with_validity(events_df, "key", ["at", "id"], "gone")
        .filter("key = 0")
        .orderBy("id")
    )
    expected = [
        (
            n + 1,
            None if n % 4 == 3 else n - n // 4 + 1,
            (n + 1) // 2 if n < 799 else None,
        )
        for n in range(800)
    ]
    assert (
        versions_df.select("event_no", "version_no", "valid_to").collect() == expected
    )


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    assert hot_key_threshold(session) * 20_000 == 4 and hot_key_threshold(spark) == 0.01


def test_reconcile_finds_missing_and_extra_rows(spark):
    source_df = make_df(
        spark, "id int, x double", [(1, NAN), (2, None), (3, 1.0), (4, 1.0)]
    )
    target_df = make_df(spark, "id int, x double", [(1, NAN), (2, None), (3, 2.0)])
    assert reconcile(source_df, target_df, "id").collect() == [(4, 3, 2, 1, 1, 3)]


def test_numeric_repair_validates_mask_length_and_is_idempotent(spark):
    with pytest.raises(ValueError, match="mask"):
        NumericRepair(["a", "b"], [True])
    repair = NumericRepair(["a", "b"], [True, False])
    repaired_df = repair.apply(
        make_df(spark, "a double, b double", [(-1.9, -1.9), (NAN, NAN), (2.0**62, 2.5)])
    )
    assert (
        as_multiset(repaired_df)
        == as_multiset(repair.apply(repaired_df))
        == as_multiset([(-1, 0), (None, 0), (2**62, 2.5)])
    )
