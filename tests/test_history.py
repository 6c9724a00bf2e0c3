"""Tests for incremental history loads: overhead for unchanged encounters and handling of edge-case messages."""

from datetime import datetime

import pytest
from pyspark.sql.functions import day

from chartmill import ConstraintViolation, Layout
from chartmill.operators import joins
from chartmill.operators.keys import key_violations
from chartmill.plans.history import merge_into_history, initialize_history
from tests.support import (
    SCHEMAS,
    as_multiset,
    make_df,
    get_query_plan,
    with_row_counter,
)

MONDAY = datetime(2016, 1, 4)
TUESDAY = datetime(2016, 1, 5)


def create_history_table(work, keys):
    return initialize_history(
        work.table("history"),
        make_df(work.spark, SCHEMAS["encounters"], [(key,) for key in keys]),
    )


def load(spark, *messages):
    return make_df(
        spark,
        SCHEMAS["encounter_feed"],
        [
            (message_id, 1, op, event_time, TUESDAY, key)
            for message_id, op, event_time, key in messages
        ],
    )


def test_merge_validates_keys_only_for_affected_encounters(spark, work, monkeypatch):
    table = create_history_table(work, range(100))
    row_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "chartmill.warehouse.table.key_violations",
        lambda df, key: key_violations(with_row_counter(df, row_counter), key),
    )
    assert (
        merge_into_history(table, load(spark, (1, "U", MONDAY, 7))).read().count()
        == 101
    )
    assert row_counter.value == 2


def test_rewrite_rejects_added_rows_with_null_or_duplicate_keys(spark, work):
    initial_df = make_df(spark, "id bigint, part int", [(1, 1)])
    table = work.table("t").replace(
        initial_df,
        Layout(["id", "part"], Layout.in_key_ranges(initial_df, "id").partitioning),
    )
    added_df = make_df(spark, "id bigint, part int", [(2, 1), (2, 1), (2, None)])
    with pytest.raises(ConstraintViolation) as exc_info:
        table.rewrite(
            lambda existing_df: existing_df.union(added_df),
            table.partitions_of(added_df),
            added=added_df,
        )
    assert exc_info.value.n_key_violations == 3
    assert as_multiset(table.read()) == as_multiset(initial_df)


def test_keys_are_broadcast_only_within_row_limit(spark, strained, monkeypatch, capsys):
    def is_broadcast(session, n_keys):
        keys_df = joins.broadcast_if_small(session.range(n_keys))
        return "Broadcast" in get_query_plan(
            session.range(100).join(keys_df, "id", "left_anti"), capsys
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "LOOKUP_ROWS", 5)
    assert [
        is_broadcast(session, 5),
        is_broadcast(session, 6),
        is_broadcast(strained, 5),
    ] == [True, False, False]


def test_merge_ignores_null_keys_duplicate_messages_and_empty_batches(spark, work):
    table = create_history_table(work, [1, 2])
    deletion = (2, "D", TUESDAY, 1)
    for messages in (
        [],
        [deletion, deletion, (3, "U", MONDAY, None)],
        [(1, "U", MONDAY, 1), deletion],
    ):
        merge_into_history(table, load(spark, *messages))
    events_df = table.read().select(
        "encounter_id", "event_no", "version_no", "message_id", day("valid_to")
    )
    assert as_multiset(events_df) == as_multiset(
        [
            (1, 1, 1, None, 4),
            (1, 2, 2, 1, 5),
            (1, 3, None, 2, None),
            (2, 1, 1, None, None),
        ]
    )


def test_initialize_history_rejects_duplicate_encounters(work):
    with pytest.raises(ConstraintViolation):
        create_history_table(work, [1, 1])
