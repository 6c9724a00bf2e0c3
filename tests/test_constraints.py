"""Tests for writes under key constraints: row evaluation counts and edge-case handling."""

from datetime import datetime

import pytest

from chartmill import ConstraintViolation, Layout
from chartmill.operators.keys import ForeignKey, key_violations
from chartmill.plans import constraints
from chartmill.scratch import materialize_if_any
from tests.support import as_multiset, make_df, with_row_counter, write_tables

OLD = datetime(2009, 12, 31)
RECENT = datetime(2010, 1, 1)


def test_failing_key_check_is_evaluated_once(spark, work, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "chartmill.warehouse.table.key_violations",
        lambda df, key: key_violations(with_row_counter(df, row_counter), key),
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        work.table("t").replace(
            make_df(spark, "id bigint", [(1,), (1,), (2,), (None,)]), Layout(["id"])
        )
    assert as_multiset(exc_info.value.violations) == as_multiset(
        [(1, "duplicate_key", 2), (None, "null_key", 1)]
    )
    assert (exc_info.value.n_key_violations, row_counter.value) == (3, 4)


def test_empty_result_leaves_no_scratch_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chartmill.scratch._shared_root", lambda _: str(tmp_path))
    assert materialize_if_any(spark.range(5).filter("id > 9")) is None
    assert not list(tmp_path.glob("*/*"))


def test_insert_is_evaluated_once_for_count_and_write(odd, monkeypatch):
    row_counter = odd.spark.sparkContext.accumulator(0)
    original_orphans = ForeignKey.orphans
    monkeypatch.setattr(
        ForeignKey,
        "orphans",
        lambda *args: with_row_counter(original_orphans(*args), row_counter),
    )
    first_write = (
        odd.run(constraints.writes_under_declared_keys).filter("write_no = 1").first()
    )
    assert first_write.n_rows == row_counter.value == 3


def test_accepted_write_counts_with_null_keys_and_duplicate_messages(spark, tmp_path):
    def make_insert_message(message_id, *encounter):
        return message_id, 1, "I", RECENT, RECENT, *encounter

    message = make_insert_message(1, 30, 3, RECENT)
    tables = {
        "patients": [(1,), (2,), (3,), (4,), (5,)],
        "encounters": [(10, 1, RECENT), (20, 2, RECENT)],
        "encounter_feed": [
            message,
            message,
            make_insert_message(2, 30, 4, OLD),
            make_insert_message(3, None, 4),
            make_insert_message(4, 40, 9),
        ],
    }
    assert sorted(
        constraints.writes_under_declared_keys(
            spark, write_tables(tmp_path, tables)
        ).collect()
    ) == [
        (1, 0, 0, 0, True, 5, 2),
        (2, 1, 0, 0, True, 5, 3),
        (3, 3, 0, 0, True, 5, 3),
        (4, 2, 0, 0, True, 3, 3),
        (5, 0, 0, 0, True, 3, 3),
        (6, 0, 0, 0, True, 3, 3),
    ]
