"""Tests for work tables: key constraints, replacement, partitioning and recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, udf, when

from chartmill import (
    ConstraintViolation,
    Layout,
    Partitioning,
    Table,
    TableExists,
    WorkSchema,
)
from chartmill.functions.dates import DateRange
from chartmill.warehouse import BufferedTable
from tests.support import as_multiset, make_df

COLUMNS = "id bigint, day date"
ROWS = [
    (1, date(2013, 12, 31)),
    (2, date(2014, 1, 1)),
    (3, date(2014, 12, 31)),
    (4, date(2015, 1, 1)),
]
KEYED_LAYOUT = Layout(("id",))
YEAR_PARTITIONED_LAYOUT = Layout(
    ("id",), Partitioning.by_year("day", "year"), ("day", "id")
)


@pytest.fixture
def rows(spark):
    return make_df(spark, COLUMNS, ROWS)


def list_versions(table):
    return {path.name for path in Path(table.folder.removeprefix("file:")).iterdir()}


def failing(rows):
    return rows.filter(when(col("id") == 3, raise_error("interrupted")).otherwise(True))


@pytest.mark.parametrize(
    "load",
    [[(9,), (9,)], [(9,), (None,)], [(9,), (1,)]],
    ids=["repeated", "null", "stored"],
)
def test_primary_key_violation_rejects_entire_insert(spark, work, rows, load):
    table = work.table("t").create(COLUMNS, KEYED_LAYOUT).insert(rows)
    with pytest.raises(ConstraintViolation):
        table.insert(make_df(spark, COLUMNS, load))
    assert as_multiset(table.read()) == as_multiset(ROWS)


def test_insert_matches_columns_by_position_or_by_name(spark, work):
    table = work.table("t").create("a bigint, b bigint, c string")
    table.insert(make_df(spark, "b int, a int, c string", [(1, 2, "x")]))
    table.insert(make_df(spark, "b int, a int", [(1, 2)]), by_name=True)
    assert as_multiset(table.read()) == as_multiset([(1, 2, "x"), (2, 1, None)])
    with pytest.raises(ValueError, match="no columns"):
        table.insert(make_df(spark, "d int", []), by_name=True)


def test_create_like_inherits_layout_unless_disabled(work, rows):
    source = work.table("source").create_as(rows, YEAR_PARTITIONED_LAYOUT)
    clone = work.table("clone").create_like(source)
    assert (clone.layout(), clone.read().dtypes, clone.read().count()) == (
        YEAR_PARTITIONED_LAYOUT,
        rows.dtypes,
        0,
    )
    assert (
        work.table("bare").create_like(source, including_layout=False).layout()
        == Layout()
    )


def test_create_as_rejects_existing_table_without_modifying_it(work, rows):
    table = work.table("t").create_as(rows)
    with pytest.raises(TableExists):
        table.create_as(rows.limit(1))
    assert table.read().count() == len(ROWS)


def test_add_primary_key_validates_existing_rows(spark, work):
    table = work.table("t").replace(make_df(spark, "a int, b int", [(1, 1), (1, 2)]))
    with pytest.raises(ConstraintViolation) as exc_info:
        table.add_primary_key(["a"])
    assert as_multiset(exc_info.value.violations) == as_multiset(
        [(1, "duplicate_key", 2)]
    )
    assert table.layout().primary_key == ()
    assert table.add_primary_key(["a", "b"]).layout().primary_key == ("a", "b")


def test_foreign_key_allows_nulls_and_rejects_orphans(spark, work, rows):
    parent = work.table("parent").replace(rows, KEYED_LAYOUT)
    child = work.table("child").replace(
        make_df(spark, "parent_id bigint", [(1,), (None,), (7,)])
    )
    with pytest.raises(ConstraintViolation):
        child.add_foreign_key(["parent_id"], parent)
    assert "foreign_key.parent_id" not in child.properties()
    child.rewrite(lambda df: df.filter("parent_id IS DISTINCT FROM 7")).add_foreign_key(
        ["parent_id"], parent
    )
    assert child.properties()["foreign_key.parent_id"] == "parent.id"


@pytest.mark.parametrize(
    "layout", [KEYED_LAYOUT, YEAR_PARTITIONED_LAYOUT], ids=["flat", "partitioned"]
)
def test_failed_write_preserves_existing_rows(work, rows, layout):
    table = work.table("t").replace(rows, layout)
    with pytest.raises(Exception, match="interrupted"):
        table.rewrite(failing)
    with pytest.raises(ConstraintViolation):
        table.replace(rows.union(rows), layout)
    table.vacuum()
    assert (as_multiset(table.read()), table.layout(), len(list_versions(table))) == (
        as_multiset(ROWS),
        layout,
        1,
    )


def test_null_partition_value_fails_load(spark, work):
    with pytest.raises(Exception, match="no partition takes a row"):
        work.table("t").replace(
            make_df(spark, COLUMNS, [*ROWS, (5, None)]), YEAR_PARTITIONED_LAYOUT
        )
    assert not work.table("t").exists()


def test_reads_prune_partitions(work, rows):
    table = work.table("t").replace(rows, YEAR_PARTITIONED_LAYOUT)
    for path in Path(table.location().removeprefix("file:")).glob(
        "year=201[35]/*.parquet"
    ):
        path.write_bytes(b"damaged on purpose, so that reading it would fail")
    assert (
        as_multiset(table.read_dates("day", DateRange.year(2014)))
        == as_multiset(table.read_partitions([2014]))
        == as_multiset(ROWS[1:3])
    )
    assert (
        table.read_partitions([1999]).count(),
        table.read_partitions([1999]).columns,
    ) == (0, rows.columns)


def move_first_row_to_2020(spark, table):
    moved_df = make_df(spark, COLUMNS, [(1, date(2020, 1, 1))])
    affected_df = moved_df.union(make_df(spark, COLUMNS, ROWS[:2]))
    table.rewrite(
        lambda df: df.filter("id > 2").union(moved_df), table.partitions_of(affected_df)
    )


def test_rewrite_adds_replaces_and_drops_only_affected_partitions(spark, work, rows):
    table = work.table("t").replace(rows, YEAR_PARTITIONED_LAYOUT)
    unaffected_files = {
        path for path in table.read().inputFiles() if "year=2015" in path
    }
    move_first_row_to_2020(spark, table)
    table.vacuum()
    assert as_multiset(table.read()) == as_multiset([(1, date(2020, 1, 1)), *ROWS[2:]])
    assert table.partitions() == {"2014", "2015", "2020"}
    assert unaffected_files < set(table.read().inputFiles())


@pytest.mark.parametrize("statements_before_the_stop", [1, 2, 3, 4])
def test_interrupted_partition_swap_completes_on_next_read(
    spark, work, rows, monkeypatch, statements_before_the_stop
):
    table = work.table("t").replace(rows, YEAR_PARTITIONED_LAYOUT)
    allowed_calls = iter(range(statements_before_the_stop))
    original_alter = Table._alter

    def alter_until_interrupted(self, action):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original_alter(self, action)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_alter", alter_until_interrupted)
        move_first_row_to_2020(spark, table)
    reopened = WorkSchema(spark, work.name, work.folder).table("t")
    assert as_multiset(reopened.read()) == as_multiset(
        [(1, date(2020, 1, 1)), *ROWS[2:]]
    )


def test_vacuum_retains_version_with_live_inserted_rows(spark, work, rows):
    table = (
        work.table("t")
        .replace(rows.filter("id = 1"), YEAR_PARTITIONED_LAYOUT)
        .insert(rows.filter("id = 4"))
    )
    table.rewrite(lambda df: df, ["2013"]).vacuum()
    assert (as_multiset(table.read()), len(list_versions(table))) == (
        as_multiset([ROWS[0], ROWS[3]]),
        2,
    )
    table.rewrite(lambda df: df).vacuum()
    assert (as_multiset(table.read()), len(list_versions(table))) == (
        as_multiset([ROWS[0], ROWS[3]]),
        1,
    )


def test_versions_from_previous_runs_are_listed_but_not_deleted(spark, work, rows):
    previous_location = (
        WorkSchema(spark, work.name, work.folder).table("t").replace(rows).location()
    )
    table = work.table("t").replace(rows, YEAR_PARTITIONED_LAYOUT)
    table.vacuum()
    assert (work.unused_folders(), len(list_versions(table))) == (
        [previous_location],
        2,
    )


def test_upserts_are_commutative_and_idempotent(spark, work):
    schema = "id int, version int, value string"
    old_df = make_df(spark, schema, [(1, 9, "old"), (2, 1, "only")])
    new_df = make_df(spark, schema, [(1, 10, None), (1, 2, "x")])
    for name, batches in {
        "forward": [old_df, new_df],
        "backward": [new_df, old_df, old_df],
    }.items():
        for batch_df in batches:
            work.table(name).upsert(batch_df, ["version"], KEYED_LAYOUT)
        assert as_multiset(work.table(name).read()) == as_multiset(
            [(1, 10, None), (2, 1, "only")]
        )


def test_serial_keys_continue_after_empty_insert(spark, work):
    table = work.table("t").create("id bigint, name string", KEYED_LAYOUT)
    for names in ("cb", "", "a"):
        table.insert(
            table.with_serial_key(make_df(spark, "name string", names), ["name"])
        )
    assert as_multiset(table.read()) == as_multiset([(1, "b"), (2, "c"), (3, "a")])


def test_range_partitions_are_bounded_for_sparse_keys_and_extend_for_larger_keys(spark):
    keys_df = make_df(spark, "id bigint", [(n**9,) for n in range(-100, 100)])
    partitioning = Layout.in_key_ranges(keys_df, "id", rows_per_range=50).partitioning
    assert sorted(partitioning.values_in(keys_df)) == ["0", "1", "2", "3"]
    new_keys_df = make_df(spark, "id bigint", [(-(2**63),), (10**18,), (2 * 10**18,)])
    assert sorted(partitioning.values_in(new_keys_df)) == ["-1", "4", "6"]


@pytest.mark.parametrize(
    "layout", [KEYED_LAYOUT, YEAR_PARTITIONED_LAYOUT], ids=["flat", "partitioned"]
)
def test_key_constraints_are_enforced_on_parent_and_child_writes(
    spark, work, rows, layout
):
    parent = work.table("parent").replace(rows, layout)
    child = (
        work.table("child")
        .replace(make_df(spark, "ref bigint", [(1,), (None,)]))
        .add_foreign_key(["ref"], parent)
    )
    partitions = ["2013"] if layout.partitioning else None
    for write, n_key_violations, n_orphans in (
        (lambda: child.insert(make_df(spark, "ref bigint", [(2,), (7,), (7,)])), 0, 2),
        (lambda: child.rewrite(lambda df: df.fillna(7)), 0, 1),
        (lambda: parent.rewrite(lambda df: df.filter("id > 1"), partitions), 0, 1),
        (lambda: parent.rewrite(lambda df: df.replace(1, 4), partitions), 2, 1),
    ):
        with pytest.raises(ConstraintViolation) as exc_info:
            write()
        assert (exc_info.value.n_key_violations, exc_info.value.n_orphans) == (
            n_key_violations,
            n_orphans,
        )
    assert (
        as_multiset(parent.read()),
        child.read().count(),
        len(list_versions(parent) | list_versions(child)),
    ) == (as_multiset(ROWS), 2, 2)
    assert parent.rewrite(lambda df: df.filter("id = 1")).read().count() == 1
    parent.replace(rows.limit(0), layout)
    assert "foreign_key.ref" not in child.properties()


def test_insert_evaluates_input_once_for_validation_and_write(spark, work, rows):
    evaluations = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda key: evaluations.add(1) or key + 10, "bigint"
    ).asNondeterministic()
    table = (
        work.table("t")
        .replace(rows, KEYED_LAYOUT)
        .insert(rows.withColumn("id", counting_udf("id")))
    )
    assert (evaluations.value, table.read().count()) == (len(ROWS), 2 * len(ROWS))


@pytest.mark.parametrize(
    "layout", [KEYED_LAYOUT, YEAR_PARTITIONED_LAYOUT], ids=["flat", "partitioned"]
)
@pytest.mark.parametrize(
    ("step", "expected"), [("_drop_entry", ROWS), ("_promote_successor", ROWS[:1])]
)
def test_replace_is_atomic_when_interrupted(
    spark, work, rows, monkeypatch, layout, step, expected
):
    def interrupt(_):
        raise InterruptedError

    table = work.table("t").replace(rows, layout)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, step, interrupt)
        table.replace(rows.filter("id = 1"), layout)
    assert as_multiset(
        WorkSchema(spark, work.name, work.folder).table("t").read()
    ) == as_multiset(expected)
    assert not table.drop().exists()


@pytest.mark.parametrize(
    "layout", [KEYED_LAYOUT, YEAR_PARTITIONED_LAYOUT], ids=["flat", "partitioned"]
)
def test_clustering_preserves_rows_and_keys(work, rows, layout):
    table = (
        work.table("t")
        .replace(rows, layout)
        .add_foreign_key(["id"], work.table("parent").replace(rows, KEYED_LAYOUT))
    )
    table.cluster(["day"])
    assert (as_multiset(table.read()), table.layout()) == (
        as_multiset(ROWS),
        Layout(("id",), layout.partitioning, ("day",)),
    )
    assert "foreign_key.id" in table.properties()


def test_small_batches_are_buffered_until_compaction(spark, work):
    base_df = spark.range(100).selectExpr("id", "'old' AS value")
    table = BufferedTable(work, "t").reset(
        base_df, Layout.in_key_ranges(base_df, "id", 50)
    )
    base_files, expected = table.base.read().inputFiles(), dict(base_df.collect())
    for batch_id in range(1, 5):
        changes = [
            (0, f"new {batch_id}", False),
            (batch_id, None, True),
            (100 * batch_id, "added", False),
        ]
        table.put(make_df(spark, "id bigint, value string, deleted boolean", changes))
        expected = {
            key: value
            for key, value in (expected | {row[0]: row[1] for row in changes}).items()
            if value
        }
        assert dict(table.read().collect()) == expected
        assert table.changes.read().count() == (3 * batch_id if batch_id < 4 else 0)
        assert (table.base.read().inputFiles() == base_files) == (batch_id < 4)
    assert dict(table.base.read().collect()) == expected


def test_unowned_managed_table_is_never_dropped(spark, work, rows):
    rows.write.saveAsTable(f"{work.name}.theirs")
    for drop in (work.table("theirs").drop, work.drop):
        with pytest.raises(PermissionError):
            drop()
    assert as_multiset(spark.table(f"{work.name}.theirs")) == as_multiset(ROWS)


def test_drop_schema_deletes_only_files_from_current_run(spark, work, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "source"))
    previous_run_table = (
        WorkSchema(spark, work.name, work.folder).table("earlier").replace(rows)
    )
    attached_table = work.table("attached").attach(str(tmp_path / "source"))
    current_run_table = work.table("own").replace(rows)
    with pytest.raises(PermissionError):
        attached_table.insert(rows)
    work.drop()
    assert not spark.catalog.databaseExists(work.name)
    assert (
        len(list_versions(current_run_table)),
        len(list_versions(previous_run_table)),
    ) == (0, 1)
    assert as_multiset(spark.read.parquet(str(tmp_path / "source"))) == as_multiset(
        ROWS
    )
